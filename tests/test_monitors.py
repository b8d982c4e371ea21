"""Slot monitors and the seasonal monitor: hand-worked cases, brute force and laws."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventpulse.operators import windows
from eventpulse.plans import metrics, monitors, seasonal
from eventpulse.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, MONITOR_CHECKS_SCHEMA

T0 = dt.datetime(2024, 4, 20, 10, 0)


def _series(spark, values, metric="m"):
    rows = [(metric, T0 + dt.timedelta(minutes=15 * i), float(v) if v is not None else None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, slot timestamp_ntz, value double")


def _by_slot(df):
    return [r for r in df.orderBy("slot").collect()]


def test_iqr_band_hand_case(spark):
    rows = _by_slot(monitors.iqr_anomaly(_series(spark, [10, 12, 11, 13, 12, 40])))
    last = rows[-1]
    assert (round(last.lower, 6), round(last.upper, 6), last.is_alert) == (7.75, 15.75, 1)
    assert [r.is_alert for r in rows[:-1]] == [0] * 5
    band = _by_slot(monitors.iqr_band(_series(spark, [10, 12, 11, 13, 12, 40])))
    assert (band[-1].lo, band[-1].hi) == (10.0, 14.0)


def test_iqr_quiet_series_alerts_only_in_legacy_mode(spark):
    values = [10, 12, 11, 13, 12, 12]
    assert _by_slot(monitors.iqr_anomaly(_series(spark, values)))[-1].is_alert == 0
    assert _by_slot(monitors.iqr_anomaly(_series(spark, values), legacy=True))[-1].is_alert == 1


def test_rolling_quartiles_match_numpy_on_random_series(spark):
    import numpy as np
    rnd = random.Random(7)
    values = [rnd.choice([None, rnd.random() * 10, 3.0]) for _ in range(60)]
    got = _by_slot(windows.rolling_quartiles(_series(spark, values)))
    for i, row in enumerate(got):
        prev = values[max(0, i - 4):i]
        if len(prev) == 4 and all(v is not None for v in prev):
            assert abs(row.q25 - np.quantile(prev, 0.25)) < 1e-9
            assert abs(row.q75 - np.quantile(prev, 0.75)) < 1e-9
        else:
            assert row.q25 is None and row.q75 is None


def test_day_over_day_threshold_is_strict(spark):
    day = dt.timedelta(days=1)
    df = spark.createDataFrame(
        [("m", T0 - day, 100.0), ("m", T0, 75.0), ("m", T0 + day, 40.0), ("n", T0, 0.0), ("n", T0 + day, 0.0)],
        "metric string, slot timestamp_ntz, value double")
    got = {(r.metric, r.slot): r for r in monitors.day_over_day_anomaly(df, 0.25).collect()}
    assert got[("m", T0)].deviation == 0.25 and got[("m", T0)].is_alert == 0
    assert got[("m", T0 + day)].is_alert == 1
    assert got[("n", T0 + day)].deviation is None and got[("n", T0 + day)].is_alert == 0
    assert ("m", T0 - day) not in got


def test_slot_activity_counts_two_product_users_once(spark):
    t = T0 + dt.timedelta(minutes=3)
    feed = spark.createDataFrame([(t, 1, "like", "iOS", 1), (t, 1, "view", "iOS", 1), (t, 1, "view", "iOS", 1)],
                                 FEED_SCHEMA)
    msgs = spark.createDataFrame([(t, 1, 5, "iOS")], MESSAGE_SCHEMA)
    end = T0 + dt.timedelta(hours=1)
    row = metrics.slot_activity(feed, msgs, T0, end).first()
    assert (row.feed_users, row.likes, row.views, row.msg_users, row.messages) == (1, 1, 2, 1, 1)
    legacy = metrics.slot_activity(feed, msgs, T0, end, legacy=True).first()
    assert (legacy.feed_users, legacy.likes, legacy.views, legacy.msg_users, legacy.messages) == (2, 2, 4, 2, 2)
    assert row.hh_mm == "10:00" and row.ctr_pct == 50.0


def _monitor_checks(spark, threshold=0.5):
    return spark.createDataFrame([(1, "total", "total", "likes", threshold, 3, None)], MONITOR_CHECKS_SCHEMA)


def test_seasonal_anomaly_hand_cases(spark):
    base = spark.createDataFrame(
        [(T0, "total", "total", "likes", 40.0, 300 / 3, 270 / 3),
         (T0 + dt.timedelta(minutes=15), "total", "total", "likes", 100.0, 40.0, 250.0),
         (T0 + dt.timedelta(minutes=30), "total", "total", "likes", 100.0, None, 10.0)],
        "time timestamp_ntz, slice string, group_level string, metric string, day_0_value double, "
        "day_1_value double, day_7_value double")
    got = [r for r in seasonal.seasonal_anomaly(base, _monitor_checks(spark)).orderBy("time").collect()]
    assert round(got[0].day_1_diff, 6) == 0.6 and round(got[0].day_7_diff, 6) == 0.555556
    assert got[0].is_candidate == 1
    assert round(got[1].day_1_diff, 6) == 0.6 and round(got[1].day_7_diff, 6) == 0.6
    assert got[1].is_candidate == 0
    assert got[2].is_candidate == 0


def _cooldown(spark, times, log_rows=(), legacy=False):
    cand = spark.createDataFrame([(t, "total", "total", "likes", 1) for t in times],
                                 "time timestamp_ntz, slice string, group_level string, metric string, "
                                 "is_candidate int")
    log = spark.createDataFrame(
        [(t, "total", "total", "likes", a) for t, a in log_rows] or [(dt.datetime(2024, 1, 1), "x", "x", "x", 0)],
        "time timestamp_ntz, slice string, group_level string, metric string, is_alert int")
    out = seasonal.alert_cooldown(cand, log, _monitor_checks(spark), legacy=legacy)
    return {r.time: r.fired for r in out.collect()}


def test_cooldown_hand_case(spark):
    d = dt.datetime(2024, 4, 20)
    hm = lambda h, m=0, day=0: d + dt.timedelta(days=day, hours=h, minutes=m)
    times = [hm(10), hm(11), hm(12, 45), hm(13), hm(14), hm(14, day=1)]
    got = _cooldown(spark, times)
    assert [t for t in times if got[t] == 1] == [hm(10), hm(13), hm(14, day=1)]
    legacy = _cooldown(spark, times, legacy=True)
    assert [t for t in times if legacy[t] == 1] == [hm(10), hm(13)]


def test_cooldown_respects_logged_history(spark):
    d = dt.datetime(2024, 4, 20)
    got = _cooldown(spark, [d + dt.timedelta(hours=2), d + dt.timedelta(hours=3)],
                    log_rows=[(d, 1), (d + dt.timedelta(hours=1), 0)])
    assert got == {d + dt.timedelta(hours=2): 0, d + dt.timedelta(hours=3): 1}


def _greedy(times, history, cooldown_s=3 * 3600, legacy=False):
    last, out = history, {}
    for t in sorted(times):
        if last is not None:
            gap = (t - last).total_seconds()
            blocked = (gap % 86400 < cooldown_s) if legacy else (0 <= gap < cooldown_s)
            if blocked:
                out[t] = 0
                continue
        out[t], last = 1, t
    return out


def test_cooldown_matches_sequential_rule_on_random_candidates(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 4, 10)
    slots = sorted({base + dt.timedelta(minutes=15 * rnd.randrange(0, 600)) for _ in range(120)})
    history = base - dt.timedelta(hours=1)
    log = [(history, 1), (history + dt.timedelta(minutes=15), 0)]
    for legacy in (False, True):
        got = _cooldown(spark, slots, log, legacy=legacy)
        assert got == _greedy(slots, history, legacy=legacy)


def test_last_complete_slot_is_null_without_rows(spark):
    empty = spark.createDataFrame([], FEED_SCHEMA)
    assert seasonal.last_complete_slot(empty, dt.datetime(2024, 4, 26, 20, 40)).collect()[0].slot is None
    feed = spark.createDataFrame([(dt.datetime(2024, 4, 26, 20, 31), 1, "view", None, None),
                                  (dt.datetime(2025, 4, 26, 1, 0), 1, "view", None, None)], FEED_SCHEMA)
    assert seasonal.last_complete_slot(feed, dt.datetime(2024, 4, 26, 20, 40)).first().slot == \
        dt.datetime(2024, 4, 26, 20, 15)


def test_sliced_metrics_laws(spark, sf01):
    from eventpulse import jobs
    rows = jobs.sliced_slot_metrics(spark, sf01).groupBy("slot").pivot("group_level", ["total", "iOS", "Android"]) \
        .agg(F.first("users_feed")).collect()
    for r in rows:
        levels = [x or 0 for x in (r.iOS, r.Android)]
        assert r.total >= max(levels)


def test_null_action_counts_as_neither_like_nor_view(spark):
    t = T0 + dt.timedelta(minutes=1)
    feed = spark.createDataFrame([(t, 9, None, "iOS", 1)], FEED_SCHEMA)
    msgs = spark.createDataFrame([], MESSAGE_SCHEMA)
    row = metrics.slot_activity(feed, msgs, T0, T0 + dt.timedelta(hours=1)).first()
    assert (row.feed_users, row.likes, row.views, row.ctr_pct) == (1, 0, 0, None)
    totals = metrics.bucket_totals(feed, metrics.FEED, F.lit(1), sliced=True).collect()
    assert {(r.group_level, r.likes, r.views) for r in totals} == {("total", 0, 0), ("iOS", 0, 0)}


def test_window_distinct_users_match_brute_force(spark):
    rnd = random.Random(21)
    base = dt.datetime(2024, 4, 10, 0, 0)
    slot = lambda i: base + dt.timedelta(minutes=15 * i)
    rows = set()
    for user in range(40):
        start = rnd.randrange(0, 200)
        for i in range(start, start + rnd.choice([1, 2, 3, 5, 30])):
            if rnd.random() < 0.8:
                rows.add((i, user))
    data = [("feed_actions", slot(i), "total", "total", u, 1, rnd.randrange(0, 3), 1) for i, u in sorted(rows)]
    user_slots = spark.createDataFrame(
        data, "source_table string, slot timestamp_ntz, slice string, group_level string, user_id long, "
              "rows long, likes long, views long")
    start, end = slot(100), slot(230)
    values = seasonal.seasonal_values(seasonal.slot_window_totals(user_slots), start, end, 15, (1,))
    got = {(r.time, r.role): r.value for r in values.where("metric = 'users_feed'").collect()}
    shift = 24 * 4  # slots per day
    for t in range(100, 231):
        for role, first in (("day_0", t), ("day_1", t - shift - 1)):
            span = [first] if role == "day_0" else [first, first + 1, first + 2]
            users = {u for i, u in rows if i in span}
            if users:
                assert got[(slot(t), role)] == len(users), (t, role)
            else:
                assert (slot(t), role) not in got


def test_iqr_backtest_flags_known_outage(spark, sf01):
    from eventpulse import jobs
    outage = dt.datetime(2024, 4, 24, 14, 0)
    rows = {(r.metric, r.slot): r.is_alert for r in jobs.iqr_slot_backtest(spark, sf01)
            .where(F.col("metric") == "views").collect()}
    assert rows[("views", outage)] == 1
    share = sum(rows.values()) / len(rows)
    assert share < 0.2
