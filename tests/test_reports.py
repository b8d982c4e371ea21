"""Daily reports against DuckDB reference SQL, hand-worked cases and the CSV round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Row
from pyspark.sql import functions as F

from eventpulse import jobs
from eventpulse.functions.columns import percent_deviation, round2
from eventpulse.plans import reports, reports_sql
from eventpulse.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA
from tests.conftest import assert_matches_sql


def test_daily_feed_report_matches_sql(spark, sf01):
    assert_matches_sql(jobs.daily_feed_report(spark, sf01), reports_sql.DAILY_FEED_REPORT, sf01)


def test_daily_message_report_matches_sql(spark, sf01):
    assert_matches_sql(jobs.daily_message_report(spark, sf01), reports_sql.DAILY_MESSAGE_REPORT, sf01)


def test_daily_product_report_matches_sql(spark, sf01):
    assert_matches_sql(jobs.daily_product_report(spark, sf01), reports_sql.DAILY_PRODUCT_REPORT, sf01)


def test_daily_product_report_legacy_matches_sql(spark, sf01):
    assert_matches_sql(jobs.daily_product_report_legacy(spark, sf01),
                       reports_sql.DAILY_PRODUCT_REPORT_LEGACY, sf01)


def test_shared_users_matches_sql(spark, sf01):
    assert_matches_sql(jobs.shared_users_daily(spark, sf01), reports_sql.SHARED_USERS_DAILY, sf01)


def test_period_comparisons_match_sql(spark, sf01):
    assert_matches_sql(jobs.feed_period_comparison(spark, sf01), reports_sql.FEED_PERIOD_COMPARISON, sf01)
    assert_matches_sql(jobs.product_period_comparison(spark, sf01),
                       reports_sql.PRODUCT_PERIOD_COMPARISON, sf01)


def test_scan_events_matches_sql(spark, sf01):
    assert_matches_sql(jobs.scan_feed_week(spark, sf01), reports_sql.SCAN_EVENTS, sf01)


def test_rounding_is_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (8.345,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [0.12, 0.38, 8.35]


def test_percent_deviation_hand_case(spark):
    df = spark.createDataFrame([(80.0, 100.0), (0.0, 5.0), (None, 5.0)], "older double, latest double")
    got = [r[0] for r in df.select(percent_deviation("older", "latest")).collect()]
    assert got == [-25.0, None, None]


def _events(spark, feed_rows, msg_rows):
    return (spark.createDataFrame(feed_rows, FEED_SCHEMA), spark.createDataFrame(msg_rows, MESSAGE_SCHEMA))


def test_product_report_keeps_days_of_one_product(spark):
    t = dt.datetime(2024, 4, 27, 10, 0)
    feed, msgs = _events(
        spark,
        [(t, 1, "like", "iOS", 1), (t, 1, "view", "iOS", 1), (t, 1, "view", "iOS", 1),
         (t, None, "view", "iOS", 1), (t, 2, "View", None, 0)],
        [(t - dt.timedelta(days=1), 3, 1, "iOS"), (t, 1, 2, "iOS")])
    got = {r.date: r for r in reports.daily_product_report(feed, msgs, dt.date(2024, 4, 29)).collect()}
    d26, d27 = got[dt.date(2024, 4, 26)], got[dt.date(2024, 4, 27)]
    assert (d26.likes, d26.views, d26.dau_feed, d26.dau_msg, d26.messages, d26.ctr_pct) == (0, 0, 0, 1, 1, None)
    assert (d27.likes, d27.views, d27.dau_feed, d27.dau_both, d27.actions) == (1, 2, 2, 1, 3)
    assert d27.ctr_pct == 50.0 and d27.lpu == 0.5 and d27.vpu == 1.0
    legacy = reports.daily_product_report(feed, msgs, dt.date(2024, 4, 29), legacy=True).collect()
    assert [r.date for r in legacy] == [dt.date(2024, 4, 27)]


def test_report_message_text_formats(spark):
    comp = spark.createDataFrame(
        [Row(report_date=dt.date(2024, 4, 28), metric="dau", latest=84.0, prev_day_pct=-25.0, six_days_pct=None),
         Row(report_date=dt.date(2024, 4, 28), metric="ctr_pct", latest=77.03, prev_day_pct=12.5,
             six_days_pct=3.0)])
    got = {r.metric: r for r in reports.report_message_text(comp).collect()}
    assert got["dau"].latest_text == "84" and got["dau"].prev_day_text == "-25.0%"
    assert got["dau"].six_days_text is None
    assert got["ctr_pct"].latest_text == "77.03" and got["ctr_pct"].prev_day_text == "12.5%"
    assert "2024-04-28" in got["dau"].header


def test_csv_export_round_trip(spark, sf01):
    exported = jobs.product_report_csv_export(spark, sf01).collect()
    report = {r.date: r for r in jobs.daily_product_report(spark, sf01).collect()}
    assert len(exported) == len(report)
    for row in exported:
        src = report[dt.date.fromisoformat(row.date)]
        assert int(row.likes) == src.likes and int(row.dau_both) == src.dau_both
        assert (float(row.ctr_pct) if row.ctr_pct is not None else None) == src.ctr_pct
        assert float(row.mpu) == src.mpu


def test_csv_export_never_replaces_an_earlier_one(spark, tmp_path):
    from eventpulse.sources.sinks import export_csv, read_csv_as_text
    path = str(tmp_path / "report_date=2024-04-28")
    df = spark.createDataFrame([(1, 2.5)], "a long, b double")
    export_csv(df, path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_csv(df.withColumn("a", F.lit(7).cast("long")), path)
    rows = read_csv_as_text(spark, path, ["a", "b"]).collect()
    assert [(r.a, r.b) for r in rows] == [("1", "2.5")]


def test_readers_get_the_newest_export(spark, tmp_path):
    from eventpulse.sources.sinks import latest_export, publish_export
    root = str(tmp_path)
    for name, value in (("monday", 1), ("tuesday", 2), ("monday", 3)):
        publish_export(spark.createDataFrame([(value,)], "a long"), root, name)
    assert [latest_export(spark, root, name, ["a"]).first().a for name in ("monday", "tuesday")] == ["3", "2"]
    assert len(list(tmp_path.glob("monday-*"))) == 2
    with pytest.raises(FileNotFoundError):
        latest_export(spark, root, "sunday", ["a"])
