"""Streams equal the batch jobs and a restart adds nothing."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventpulse import jobs
from eventpulse.plans import metrics
from eventpulse.sources.tables import SCHEMAS, read_table
from eventpulse.streaming import slots
from eventpulse.streaming.sources import EndMarker, read_table_stream, run_available


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf001, tmp_path):
    start, end = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 29)
    feed = read_table_stream(spark, sf001, "feed_actions")
    msgs = read_table_stream(spark, sf001, "message_actions")
    marker = EndMarker(spark, str(tmp_path / "marker"))
    df = slots.stream_slot_metrics(feed, msgs, marker.stream(), start, end)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_available(df, out, ck)
    emitted_before_close = spark.read.parquet(out).count()
    marker.close(dt.datetime(2024, 4, 29), "3 days")
    run_available(df, out, ck)
    first = sorted(spark.read.parquet(out).collect())
    run_available(df, out, ck)
    assert sorted(spark.read.parquet(out).collect()) == first
    batch = metrics.slot_activity(read_table(spark, sf001, "feed_actions"),
                                  read_table(spark, sf001, "message_actions"), start, end)
    assert first == sorted(batch.collect())
    assert emitted_before_close < len(first)


def test_daily_stream_equals_batch_report(spark, sf001):
    got = sorted(jobs.stream_daily_kpis(spark, sf001).collect())
    from eventpulse.plans import reports
    want = reports.daily_product_report(read_table(spark, sf001, "feed_actions"),
                                        read_table(spark, sf001, "message_actions"), dt.date(2024, 4, 29), days=28)
    assert got == sorted(want.collect())


def test_stream_alerts_equal_backtest(spark, sf001):
    key = ["time", "slice", "group_level", "metric"]
    got = {tuple(r[k] for k in key): r for r in jobs.stream_alerts(spark, sf001).collect()}
    want = {tuple(r[k] for k in key): r for r in jobs._backtest(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        assert r.is_alert == want[k].is_alert, k
        assert abs(r.day_0_value - want[k].day_0_value) < 1e-9


def test_feed_stream_ingest_matches_load_check(spark, sf001):
    clean = jobs.feed_stream_ingest(spark, sf001)
    ok = {r.reason: r.rows for r in jobs.feed_actions_ingest_check(spark, sf001).collect()}["ok"]
    assert clean.count() == ok
    assert clean.distinct().count() == ok


def test_stream_alerts_restart_adds_no_key_twice(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from eventpulse.sources.sinks import ALERT_LOG_KEY
    from eventpulse.sources.tables import ALERTS_LOG_SCHEMA
    from eventpulse.streaming import alerts
    from eventpulse.streaming.sources import run_batches

    feed, msgs, catalog, checks = jobs._seasonal_inputs(spark, sf001)
    log = jobs._log(spark, sf001)
    log_path = str(tmp_path / "log")
    log.write.parquet(log_path)
    alerter = alerts.SlotAlerter(spark, feed, msgs, catalog, checks, str(tmp_path / "history"), log_path,
                                 jobs.SEASONAL_START)
    marker = EndMarker(spark, str(tmp_path / "marker"))
    closed = alerts.stream_user_slots(read_table_stream(spark, sf001, "feed_actions"),
                                      read_table_stream(spark, sf001, "message_actions"), marker.stream(),
                                      dt.datetime(2024, 3, 24), dt.datetime(2024, 4, 29))
    ck = str(tmp_path / "ck")
    run_batches(closed, alerter, ck)
    # A restart from the same checkpoint, and a replayed check of the same horizon.
    run_batches(closed, alerter, ck)
    alerter.check_until(alerter.history().agg(F.max("slot")).first()[0])
    marker.close(dt.datetime(2024, 4, 29), "3 days")
    run_batches(closed, alerter, ck)
    alerter.check_until(jobs.SEASONAL_END)
    stored = spark.read.schema(ALERTS_LOG_SCHEMA).parquet(log_path)
    assert stored.groupBy(*ALERT_LOG_KEY).count().where("count > 1").count() == \
        log.groupBy(*ALERT_LOG_KEY).count().where("count > 1").count()
    last = log.agg(F.max("time")).first()[0]
    added = {(r.time, r.slice, r.group_level, r.metric): r.is_alert
             for r in stored.where(F.col("time") > F.lit(last)).collect()}
    want = {(r.time, r.slice, r.group_level, r.metric): r.is_alert for r in jobs._backtest(spark, sf001).collect()}
    assert added == want


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    """The test tables with the events dealt in arrival order into unequal numbers of files."""
    folder = tmp_path_factory.mktemp("split")
    for source in Path(sf001).glob("*.parquet"):
        target = folder / source.name
        parts = {"feed_actions": 12, "message_actions": 3}.get(source.stem)
        if parts is None:
            target.symlink_to(source)
            continue
        rows = pq.read_table(source)
        target.mkdir()
        size = -(-rows.num_rows // parts)
        for i in range(parts):
            pq.write_table(rows.slice(i * size, size), target / f"part-{i:03}.parquet")
            os.utime(target / f"part-{i:03}.parquet", (i, i))
    return str(folder)


def test_streams_over_many_files_equal_batch(spark, sf001, split_tables):
    start, end = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 29)
    batch = metrics.slot_activity(read_table(spark, sf001, "feed_actions"),
                                  read_table(spark, sf001, "message_actions"), start, end)
    assert sorted(jobs.stream_slot_metrics(spark, split_tables).collect()) == sorted(batch.collect())
    key = ["time", "slice", "group_level", "metric"]
    got = {tuple(r[k] for k in key): r.is_alert for r in jobs.stream_alerts(spark, split_tables).collect()}
    want = {tuple(r[k] for k in key): r.is_alert for r in jobs._backtest(spark, sf001).collect()}
    assert got == want


def test_closed_stream_goes_on_with_later_events(spark, tmp_path):
    feed_schema, msg_schema = SCHEMAS["feed_actions"], SCHEMAS["message_actions"]
    feed_dir, msg_dir = str(tmp_path / "feed"), str(tmp_path / "msgs")

    def add(*times):
        rows = [(dt.datetime.fromisoformat(t), 1, "like", "iOS", 0) for t in times]
        spark.createDataFrame(rows, "time timestamp_ntz, user_id long, action string, os string, exp_group int") \
            .write.mode("append").parquet(feed_dir)

    add("2024-04-01 10:00:00")
    spark.createDataFrame([], msg_schema).write.parquet(msg_dir)
    marker = EndMarker(spark, str(tmp_path / "marker"))
    df = slots.stream_slot_metrics(
        spark.readStream.schema(feed_schema).parquet(feed_dir), spark.readStream.schema(msg_schema).parquet(msg_dir),
        marker.stream(), dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for day, later in ((2, "2024-04-02 09:00:00"), (3, None)):
        run_available(df, out, ck)
        marker.close(dt.datetime(2024, 4, day), "3 days")
        run_available(df, out, ck)
        if later:
            add(later)
    got = sorted((str(r.slot), r.likes) for r in spark.read.schema(df.schema).parquet(out).collect())
    assert got == [("2024-04-01 10:00:00", 1), ("2024-04-02 09:00:00", 1)]


def test_stopped_stream_goes_on_in_its_output_folder(spark, sf001, split_tables, tmp_path):
    tables = tmp_path / "tables"
    for name in ("feed_actions", "message_actions"):
        (tables / f"{name}.parquet").mkdir(parents=True)

    def arrive(first, last):
        for name in ("feed_actions", "message_actions"):
            for file in sorted(Path(split_tables, f"{name}.parquet").iterdir())[first:last]:
                (tables / f"{name}.parquet" / file.name).symlink_to(file)

    output = str(tmp_path / "output")
    arrive(0, 2)
    jobs.stream_slot_metrics(spark, str(tables), output, finished=False)
    arrive(2, None)
    got = jobs.stream_slot_metrics(spark, str(tables), output).collect()
    assert sorted(got) == sorted(jobs.stream_slot_metrics(spark, sf001).collect())


def test_replayed_batches_add_nothing(spark, sf001, tmp_path):
    from eventpulse.streaming.ingest import FeedIngester

    feed = read_table(spark, sf001, "feed_actions")
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    handler = FeedIngester(spark, clean, bad, jobs.LOAD_START, jobs.LOAD_END, ("view", "like"))
    counts = []
    for batch_id in (0, 0, 1, 1):
        handler(feed, batch_id)
        counts.append((spark.read.parquet(clean).count(), spark.read.parquet(bad).agg({"copies": "sum"}).first()[0]))
    assert counts[0] == counts[1] and counts[2] == counts[3]
    # A second batch with the same rows holds repeats only.
    assert counts[2] == (counts[0][0], counts[0][1] + feed.count())


def test_a_batch_is_compared_only_on_dates_that_earlier_batches_hold(spark, tmp_path, monkeypatch):
    from eventpulse import session
    from eventpulse.sources.tables import FEED_SCHEMA
    from eventpulse.streaming.ingest import FeedIngester

    def on(day, user):
        return dt.datetime(2024, 4, day, 9), user, "view", "iOS", None

    stored = []
    monkeypatch.setattr(session, "run_folder", lambda _, name: stored.append(str(tmp_path / f"{name}-{len(stored)}")) or stored[-1])
    handler = FeedIngester(spark, str(tmp_path / "clean"), str(tmp_path / "bad"), jobs.LOAD_START, jobs.LOAD_END, None)
    handler(spark.createDataFrame([on(2, 1), on(3, 1)], FEED_SCHEMA), 0)
    # One late copy, one late new row, and rows of a new day.
    handler(spark.createDataFrame([on(3, 1), on(3, 2), on(4, 1), on(4, 1), on(4, 2)], FEED_SCHEMA), 1)
    clean = spark.read.parquet(str(tmp_path / "clean")).select("time", "user_id").collect()
    assert sorted(map(tuple, clean)) == [on(d, u)[:2] for d, u in ((2, 1), (3, 1), (3, 2), (4, 1), (4, 2))]
    bad = spark.read.parquet(str(tmp_path / "bad")).select("time", "user_id", "reason", "copies").collect()
    assert sorted(map(tuple, bad)) == [(*on(3, 1)[:2], "repeat", 1), (*on(4, 1)[:2], "repeat", 1)]
    compared = spark.read.parquet(*[path for path in stored if "compared-rows" in path])
    assert sorted(r.time.day for r in compared.collect()) == [3, 3]


def test_a_slots_users_share_rows_of_state(spark, tmp_path):
    from eventpulse.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

    rows = [(dt.datetime(2024, 4, 2, 9), user, "view", "iOS", None) for user in range(1000)] * 2
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(str(tmp_path / "feed_actions.parquet"))
    spark.createDataFrame([(*rows[0][:2], 1, "iOS")], MESSAGE_SCHEMA).write.parquet(str(tmp_path / "message_actions.parquet"))
    marker = EndMarker(spark, str(tmp_path / "marker"))
    metrics_of = slots.stream_slot_metrics(
        read_table_stream(spark, str(tmp_path), "feed_actions"), read_table_stream(spark, str(tmp_path), "message_actions"),
        marker.stream(), dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 29))
    run_available(metrics_of, str(tmp_path / "out"), str(tmp_path / "ck"))
    marker.close(dt.datetime(2024, 4, 29), "3 days")
    query = metrics_of.writeStream.format("parquet").option("path", str(tmp_path / "out")).option(
        "checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    query.awaitTermination()
    held = [state["numRowsTotal"] for progress in query.recentProgress for state in progress["stateOperators"]]
    assert held and max(held) <= 2 * slots.USER_GROUPS
    got = spark.read.parquet(str(tmp_path / "out")).select("feed_users", "views", "msg_users", "messages").collect()
    assert [tuple(r) for r in got] == [(1000, 2000, 1, 1)]


def test_band_alerts_of_a_restarted_stream_equal_the_backtest(spark, sf001, split_tables, tmp_path):
    tables, output = tmp_path / "tables", str(tmp_path / "output")
    for name in ("feed_actions", "message_actions"):
        (tables / f"{name}.parquet").mkdir(parents=True)
    for first, last in ((0, 5), (5, None)):
        for name in ("feed_actions", "message_actions"):
            for file in sorted(Path(split_tables, f"{name}.parquet").iterdir())[first:last]:
                (tables / f"{name}.parquet" / file.name).symlink_to(file)
        jobs.stream_iqr_alerts(spark, str(tables), output, finished=False)
    got = jobs.stream_iqr_alerts(spark, str(tables), output).collect()
    want = jobs.iqr_slot_backtest(spark, sf001).where("is_alert = 1").select("metric", "slot", "value", "lower", "upper", "change")
    key = lambda r: (r.metric, r.slot)
    assert [tuple(r)[:-1] for r in sorted(got, key=key)] == [tuple(r) for r in sorted(want.collect(), key=key)]
    assert all(r.metric in r.message and f"{r.value:,.2f}" in r.message for r in got)


def test_many_small_files_make_one_batch(spark, split_tables, tmp_path):
    from eventpulse.streaming.sources import run_batches

    batches = []
    run_batches(read_table_stream(spark, split_tables, "feed_actions"),
                lambda batch, batch_id: batches.append(batch.count()), str(tmp_path / "ck"))
    assert len(batches) == 1 and batches[0] == read_table(spark, split_tables, "feed_actions").count()


def test_stream_state_is_kept_on_disk_whatever_the_session_says(spark, sf001, tmp_path):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before, on_heap = spark.conf.get(setting), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(setting, on_heap)
    try:
        jobs.stream_daily_kpis(spark, sf001, str(tmp_path / "daily"))
        assert spark.conf.get(setting) == on_heap
    finally:
        spark.conf.set(setting, before)
    assert "RocksDBStateStoreProvider" in (tmp_path / "daily/checkpoint/offsets/0").read_text()


def test_the_parts_of_a_streams_state_follow_the_cores(spark, sf001, tmp_path):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "200")
    try:
        jobs.stream_daily_kpis(spark, sf001, str(tmp_path / "daily"), finished=False)
        assert spark.conf.get(setting) == "200"
    finally:
        spark.conf.set(setting, before)
    parts = [d for d in (tmp_path / "daily/checkpoint/state/0").iterdir() if d.name.isdigit()]
    assert len(parts) == min(200, max(24, 2 * spark.sparkContext.defaultParallelism))


def test_a_batch_is_computed_once_when_appended(spark, tmp_path):
    from pyspark.sql import functions as F

    from eventpulse.sources.sinks import append_batch

    seen = spark.sparkContext.accumulator(0)

    def count(x):
        seen.add(1)
        return x

    rows = spark.range(3).select(F.udf(count, "long")("id").alias("id"))
    for batch_id in (0, 1):
        append_batch(rows, str(tmp_path / "table"), batch_id)
    assert seen.value == 6


def test_windows_across_batches_count_sparse_users_once(spark, tmp_path):
    from eventpulse.plans import seasonal
    from eventpulse.plans.metrics import FEED
    from eventpulse.sources.tables import ALERTS_LOG_SCHEMA, MONITOR_CHECKS_SCHEMA
    from eventpulse.streaming import alerts
    from pyspark.sql import functions as F

    at = lambda minute: dt.datetime(2024, 4, 2, 10) + dt.timedelta(minutes=minute)
    # Ids far apart, users who come back within 45 minutes, and one who changes systems within a slot.
    visits = [(0, 1, "iOS"), (0, 10**9, "iOS"), (15, 1, "Android"), (15, 1, "iOS"), (30, 3 * 10**9, None),
              (45, 1, "iOS"), (60, 10**9, "Android"), (60, 3 * 10**9, "iOS"), (90, 1, "iOS"), (105, 1, "iOS")]
    feed = spark.createDataFrame([(at(m), user, "like", os_name, 0) for m, user, os_name in visits], SCHEMAS["feed_actions"])
    msgs = spark.createDataFrame([], SCHEMAS["message_actions"])
    spark.createDataFrame([], ALERTS_LOG_SCHEMA).write.parquet(str(tmp_path / "log"))
    alerter = alerts.SlotAlerter(spark, feed, msgs, None, spark.createDataFrame([], MONITOR_CHECKS_SCHEMA),
                                 str(tmp_path / "history"), str(tmp_path / "log"), dt.datetime(2024, 5, 1))
    users = seasonal.user_slots(feed, msgs)[FEED].withColumn("source_table", F.lit(FEED))
    for batch_id, (first, last) in enumerate([(0, 15), (30, 30), (30, 30), (45, 105)]):
        # The batch with the slot at 30 minutes comes twice, as after a stop.
        alerter(users.where(F.col("slot").between(at(first), at(last))), batch_id - (batch_id > 1))
    columns = ["kind", "slice", "group_level", "slot", "users", "rows", "likes", "views"]
    got = sorted(map(tuple, alerter.history().select(*columns).collect()))
    want = seasonal.slot_window_totals(seasonal.user_slot_rows(feed, msgs)).withColumnRenamed("start", "slot")
    want = want.where((F.col("kind") == "slot") | (F.col("slot") <= at(75)))
    assert got == sorted(map(tuple, want.select(*columns).collect()))
