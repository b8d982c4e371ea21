"""User bitmaps: one stored table gives slots, windows and days with exact distinct users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventpulse import jobs
from eventpulse.plans import audience, metrics, seasonal

START, END = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 29)


def test_slots_windows_and_days_come_from_one_table(spark, sf001):
    feed, msgs = jobs._feed(spark, sf001), jobs._msgs(spark, sf001)
    rows = seasonal.user_slot_rows(feed, msgs, [(START, END)], not_before="00:00").cache()
    stored = audience.user_bitmaps(rows, ["source_table", "slot", "slice", "group_level"]).cache()
    columns = ["source_table", "slice", "group_level", "kind", "start", "users", "rows", "likes", "views"]
    merged, counted = audience.window_totals(stored), seasonal.slot_window_totals(rows)
    assert sorted(merged.select(*columns).collect()) == sorted(counted.select(*columns).collect())

    days = audience.merged_counts(stored.withColumn("date", F.to_date("slot")), ["source_table", "slice", "group_level", "date"])
    for source, events in (("feed_actions", feed), ("message_actions", msgs)):
        want = metrics.bucket_totals(events.where((F.col("time") >= F.lit(START)) & (F.col("time") < F.lit(END))),
                                     source, F.to_date("time"), sliced=True)
        got = days.where(F.col("source_table") == source)
        assert sorted(got.select("date", *columns[1:3], *columns[5:]).collect()) == \
            sorted(want.select("bucket", *columns[1:3], *columns[5:]).collect())


def test_ids_of_any_size_and_sign_are_counted_once(spark):
    ids = [0, 1, -1, 32_767, 32_768, 32_769, -32_768, 2**40, 2**40, 1]
    rows = spark.createDataFrame([("a", i) for i in ids], "part string, user_id long")
    got = audience.merged_counts(audience.user_bitmaps(rows, ["part"], []), ["part"], []).first()
    assert got.users == len(set(ids))


def test_rolling_users_without_events(spark):
    daily = spark.createDataFrame([], "product string, date date, bucket long, users binary")
    got = audience.rolling_active_users(daily, dt.date(2024, 4, 1), dt.date(2024, 4, 2)).collect()
    assert len(got) == 8 and all(r.mau == 0 and r.stickiness is None for r in got)
