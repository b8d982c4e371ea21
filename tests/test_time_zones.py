"""Results must not depend on the session time zone (zone-less event times)."""

from __future__ import annotations

import datetime as dt
import random

from eventpulse import jobs
from eventpulse.functions.columns import epoch_micros, epoch_seconds, from_epoch_micros
from eventpulse.plans import reports
from eventpulse.sources.tables import read_table
from eventpulse.streaming.sources import event_instant, wall_clock


def _with_zone(spark, zone, fn):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_conversions_ignore_daylight_saving(spark):
    rnd = random.Random(8)
    epoch = dt.datetime(1970, 1, 1)
    times = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 1, 30, 0, 250000),
             dt.datetime(1969, 12, 31, 23, 59, 59, 999999)] + \
        [epoch + dt.timedelta(microseconds=rnd.randrange(0, 2_000_000_000_000_000)) for _ in range(50)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")

    def run():
        return df.select("t", epoch_micros("t").alias("us"), epoch_seconds("t").alias("s"),
                         from_epoch_micros(epoch_micros("t")).alias("back"),
                         wall_clock(event_instant("t")).alias("round_trip")).collect()

    for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
        for r in _with_zone(spark, zone, run):
            want = (r.t - epoch) // dt.timedelta(microseconds=1)
            assert r.us == want and r.s == want // 1_000_000
            assert r.back == r.t and r.round_trip == r.t


def test_daily_stream_matches_batch_under_daylight_saving_zone(spark, sf001):
    want = sorted(reports.daily_product_report(read_table(spark, sf001, "feed_actions"),
                                               read_table(spark, sf001, "message_actions"),
                                               dt.date(2024, 4, 29), days=28).collect())
    got = sorted(_with_zone(spark, "America/New_York", lambda: jobs.stream_daily_kpis(spark, sf001).collect()))
    assert got == want


def test_batch_time_arithmetic_ignores_session_zone(spark, sf001):
    for job in (jobs.last_complete_slot, jobs.slot_activity, jobs.day_over_day_slot_monitor, jobs.alert_cooldown):
        utc = sorted(job(spark, sf001).collect())
        other = sorted(_with_zone(spark, "America/New_York", lambda: job(spark, sf001).collect()))
        assert other == utc, job.__name__
