"""Load checks on built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from eventpulse.plans import ingest
from eventpulse.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

T = dt.datetime(2024, 4, 10, 12, 0)


def test_feed_reasons_and_tables(spark, tmp_path):
    # Made-up rows covering every rule, repeats and null-equal copies.
    rows = [
        (T, 1, "view", "iOS", 1), (T, 1, "view", "iOS", 1), (T, 1, "view", "iOS", 1),
        (T, 2, "like", None, None), (T, 2, "like", None, None),
        (T, None, "view", "iOS", 1), (None, 3, "view", "iOS", 1),
        (dt.datetime(1970, 1, 1, 3), 4, "view", "iOS", 1), (dt.datetime(2025, 4, 10), 4, "like", "iOS", 1),
        (T, 5, "View", "iOS", 1), (T, 5, " like", "iOS", 1), (T, 5, None, "iOS", 1),
        (T, 5, "View", "iOS", 1),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    counts = {r.reason: r.rows for r in ingest.ingest(
        feed, dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 29), clean, bad, ingest.FEED_ACTIONS).collect()}
    assert counts == {"ok": 2, "repeat": 3, "null_user": 1, "null_time": 1, "bad_time": 2, "bad_action": 4}
    assert sum(counts.values()) == len(rows)
    stored = spark.read.parquet(clean)
    assert "date" in stored.columns and stored.count() == 2
    repeats = spark.read.parquet(bad).where("reason = 'repeat'")
    assert repeats.agg({"copies": "sum"}).first()[0] == 3 and repeats.count() == 2


def test_message_reasons_keep_odd_values(spark, tmp_path):
    # Made-up messages: a null receiver and a self-message are still clean.
    rows = [(T, 1, None, "iOS"), (T, 2, 2, "ios"), (T, 2, 2, "ios"), (None, 3, 1, None)]
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    counts = {r.reason: r.rows for r in ingest.ingest(
        msgs, dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 29), str(tmp_path / "c"), str(tmp_path / "q"),
        None).collect()}
    assert counts == {"ok": 2, "repeat": 1, "null_time": 1}


def test_loads_without_clean_or_bad_rows(spark, tmp_path):
    import datetime as dt

    from eventpulse.plans.ingest import ingest

    schema = "time timestamp_ntz, user_id long, action string"
    good, bad = (dt.datetime(2024, 4, 2), 1, "like"), (dt.datetime(2024, 4, 2), None, "like")
    for name, rows, want in (("clean", [good], {("ok", 1)}), ("bad", [bad, bad], {("null_user", 2)}), ("empty", [], set())):
        got = ingest(spark.createDataFrame(rows, schema), dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1),
                     str(tmp_path / name / "clean"), str(tmp_path / name / "quarantine"), ("view", "like"))
        assert {tuple(r) for r in got.collect()} == want, name
