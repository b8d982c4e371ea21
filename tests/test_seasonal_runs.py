"""The seasonal backtest equals repeated live runs, and log appends are idempotent."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from eventpulse.plans import seasonal
from eventpulse.sources.sinks import ALERT_LOG_KEY, append_alert_log
from eventpulse.sources.tables import ALERTS_LOG_SCHEMA, read_table


def _inputs(spark, data_dir):
    return [read_table(spark, data_dir, n) for n in
            ("feed_actions", "message_actions", "metric_catalog", "monitor_checks", "alerts_log")]


def test_backtest_equals_repeated_live_runs(spark, sf001, tmp_path):
    feed, msgs, catalog, checks, log = _inputs(spark, sf001)
    last = log.agg(F.max("time")).first()[0]
    slots = [last + dt.timedelta(minutes=15 * i) for i in range(1, 9)]
    back = seasonal.seasonal_monitor_backtest(feed, msgs, catalog, checks, log, slots[0], slots[-1])
    want = {(r.time, r.slice, r.group_level, r.metric): r for r in back.collect()}
    assert len(want) == 15 * len(slots)

    path = str(tmp_path / "log")
    log.write.parquet(path)
    for t in slots:
        current = spark.read.schema(ALERTS_LOG_SCHEMA).parquet(path)
        run = seasonal.seasonal_monitor_run(feed, msgs, catalog, checks, current, t)
        append_alert_log(run, path)
    stored = spark.read.schema(ALERTS_LOG_SCHEMA).parquet(path).where(F.col("time") > F.lit(last))
    got = {(r.time, r.slice, r.group_level, r.metric): r for r in stored.collect()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        w = want[k]
        assert r.is_alert == w.is_alert, k
        for c in ("day_0_value", "day_1_value", "day_7_value", "day_1_diff", "day_7_diff"):
            assert abs(r[c] - w[c]) < 1e-9, (k, c)


def test_alert_log_append_is_idempotent(spark, sf001, tmp_path):
    _, _, _, _, log = _inputs(spark, sf001)
    path = str(tmp_path / "log")
    log.write.parquet(path)
    before = log.count()
    t = log.agg(F.max("time")).first()[0] + dt.timedelta(minutes=15)
    new = log.where(F.col("time") == log.agg(F.max("time")).first()[0]).withColumn("time", F.lit(t)) \
        .dropDuplicates(ALERT_LOG_KEY)
    n_new = new.count()
    append_alert_log(new, path)
    append_alert_log(new, path)
    after = spark.read.schema(ALERTS_LOG_SCHEMA).parquet(path)
    assert after.count() == before + n_new
    assert after.where(F.col("time") == F.lit(t)).groupBy(*ALERT_LOG_KEY).count().where("count > 1").count() == 0


def test_overlapping_runs_log_and_pass_on_each_check_once(spark, sf001, tmp_path):
    from eventpulse import jobs
    path, sent = str(tmp_path / "log"), str(tmp_path / "sent")
    added = jobs.overlapping_monitor_runs(spark, sf001, path, sent).collect()
    want = jobs._backtest(spark, sf001).collect()
    assert sorted(added) == sorted(want)
    fired = sorted(tuple(r[c] for c in ALERT_LOG_KEY) for r in want if r.is_alert)
    assert sorted(tuple(r) for r in spark.read.parquet(sent).select(*ALERT_LOG_KEY).collect()) == fired
    # A third run adds nothing, so it has nothing to send.
    assert append_alert_log(spark.createDataFrame(want, ALERTS_LOG_SCHEMA), path).isEmpty()


def test_many_appends_at_once_add_each_key_once(spark, tmp_path):
    start = dt.datetime(2024, 4, 10)
    path = str(tmp_path / "log")

    def append(first):
        # Each run has four slots, and neighbouring runs share two of them.
        rows = [(start + dt.timedelta(minutes=15 * s), 1.0, 1.0, 1.0, 0.0, 0.0, "total", "total", "likes", "Likes", 0)
                for s in range(first, first + 4)]
        return append_alert_log(spark.createDataFrame(rows, ALERTS_LOG_SCHEMA), path).count()

    with ThreadPoolExecutor(6) as runs:
        added = sum(runs.map(append, range(0, 12, 2)))
    stored = spark.read.schema(ALERTS_LOG_SCHEMA).parquet(path)
    assert stored.count() == added == stored.select("time").distinct().count() == 14


def test_log_is_completed_after_a_run_that_stopped(spark, sf001, tmp_path):
    from eventpulse import jobs
    want = jobs._backtest(spark, sf001).collect()
    path = str(tmp_path / "log")
    _inputs(spark, sf001)[4].write.parquet(path)
    slots = sorted({r.time for r in want})
    part = [r for r in want if r.time <= slots[len(slots) // 3]]
    append_alert_log(spark.createDataFrame(part, ALERTS_LOG_SCHEMA), path)
    jobs.seasonal_monitor_backtest(spark, sf001, path)
    stored = spark.read.schema(ALERTS_LOG_SCHEMA).parquet(path).where(F.col("time") >= F.lit(slots[0]))
    assert sorted(stored.select(*want[0].__fields__).collect()) == sorted(want)


def test_alert_context_series_values(spark, sf001):
    from eventpulse import jobs
    from tests.conftest import duck
    rows = jobs.alert_context_series(spark, sf001).collect()
    assert rows, "expected fired alerts in the backtest"
    for r in rows:
        assert r.day_offset in (0, 1, 7)
        assert r.slot.date() == r.alert_time.date() - dt.timedelta(days=r.day_offset)
        assert r.day_offset != 0 or r.slot <= r.alert_time
        assert r.slot.hour >= 1
    con = duck(sf001)
    want = {}
    for slot, likes, views, users in con.sql("""
            SELECT time_bucket(INTERVAL 15 MINUTE, time), COUNT(*) FILTER (WHERE action = 'like'),
                   COUNT(*) FILTER (WHERE action = 'view'), COUNT(DISTINCT user_id)
            FROM feed_actions WHERE user_id IS NOT NULL AND hour(time) >= 1 GROUP BY 1""").fetchall():
        want[(slot, "likes")], want[(slot, "views")], want[(slot, "users_feed")] = likes, views, users
    checked = 0
    for r in rows:
        if r.slice == "total" and r.metric in ("likes", "views", "users_feed"):
            assert r.value == want[(r.slot, r.metric)]
            checked += 1
    assert checked > 0


def test_route_alerts_picks_owners_and_chart(spark):
    from eventpulse.sources.tables import METRIC_CATALOG_SCHEMA, MONITOR_CHECKS_SCHEMA
    # Made-up catalog rows and handles for the test.
    catalog = spark.createDataFrame(
        [("likes", "Likes", "feed_actions", True, "@feed_owner", "http://charts.test/total", None)],
        METRIC_CATALOG_SCHEMA)
    checks = spark.createDataFrame(
        [(1, "total", "total", "likes", 0.5, 3, None), (2, "os", "iOS", "likes", 0.5, 3, "@mobile")],
        MONITOR_CHECKS_SCHEMA)
    t = dt.datetime(2024, 4, 20, 10, 0)
    alerts = spark.createDataFrame(
        [(t, 40.0, 100.0, 90.0, 0.6, 0.555556, "total", "total", "likes", "Likes", 1),
         (t, 4.0, 10.0, 9.0, 0.6, 0.555556, "os", "iOS", "likes", "Likes", 1),
         (t, 4.0, 4.0, 4.0, 0.0, 0.0, "os", "iOS", "likes", "Likes", 0)], ALERTS_LOG_SCHEMA)
    got = {r.slice: r for r in seasonal.route_alerts(alerts, catalog, checks).collect()}
    assert set(got) == {"total", "os"}
    assert got["total"].chart_url == "http://charts.test/total" and got["total"].owner == "@feed_owner"
    assert got["os"].chart_url is None and got["os"].slice_owner == "@mobile"
    assert "Likes" in got["total"].message and "60.00%" in got["total"].message


def test_backtest_finds_known_incidents(spark, sf01):
    """The stored span has a feed outage at 2024-04-24 14:00 and a traffic surge at
    2024-04-21 19:00; the monitor must fire at their onset."""
    from eventpulse import jobs
    fired = {(r.time, r.group_level, r.metric) for r in jobs._backtest(spark, sf01).where("is_alert = 1").collect()}
    assert (dt.datetime(2024, 4, 24, 14, 0), "total", "views") in fired
    assert (dt.datetime(2024, 4, 21, 19, 0), "total", "views") in fired
    quiet_hour = {k for k in fired if dt.datetime(2024, 4, 24, 11, 0) <= k[0] < dt.datetime(2024, 4, 24, 12, 0)}
    assert len(quiet_hour) < len({k for k in fired if k[0] == dt.datetime(2024, 4, 24, 14, 0)})


def test_planted_ab_effect_is_found(spark):
    import random

    from eventpulse.plans import hypothesis_tests
    rnd = random.Random(4)
    rows = [("control", rnd.betavariate(2, 8)) for _ in range(800)] + \
        [("treatment", rnd.betavariate(2.6, 8)) for _ in range(800)]
    df = spark.createDataFrame(rows, "arm string, value double").withColumn("k", F.lit(1))
    assert hypothesis_tests.welch_ttest(df, ["k"]).first().p_value < 0.01
    assert hypothesis_tests.mann_whitney(df, ["k"]).first().p_value < 0.01
