"""Values of jobs that have no reference SQL, against numpy, DuckDB or the laws they follow."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventpulse import jobs
from eventpulse.plans import experiments, monitors, resampling, seasonal
from eventpulse.sources.tables import EXPERIMENTS_SCHEMA, FEED_SCHEMA
from tests.conftest import duck


def welch(a, b):
    sa, sb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
    return (np.mean(a) - np.mean(b)) / math.sqrt(sa + sb), \
        (sa + sb)**2 / (sa**2 / (len(a) - 1) + sb**2 / (len(b) - 1))


def t_tail(t, df):
    """Two-sided p-value, by summing the density of the t distribution."""
    x = np.linspace(-abs(t), abs(t), 200_001)
    log_scale = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    return 1 - np.trapezoid(np.exp(log_scale - (df + 1) / 2 * np.log1p(x**2 / df)), x)


def rank_z(a, b):
    a, b = np.array(a), np.array(b)
    n, m = len(a), len(b)
    u = (a[:, None] > b[None, :]).sum() + 0.5 * (a[:, None] == b[None, :]).sum()
    _, ties = np.unique(np.concatenate([a, b]), return_counts=True)
    var = n * m / 12 * (n + m + 1 - (ties.astype(float)**3 - ties).sum() / ((n + m) * (n + m - 1)))
    return (abs(u - n * m / 2) - 0.5) / math.sqrt(var)


def assert_tests_equal(rows, values):
    """``values`` maps (variant, test) to both arms' values."""
    assert {k: (r.n_control, r.n_treatment) for k, r in rows.items()} == {k: (len(a), len(b)) for k, (a, b) in values.items()}
    for (variant, test), (a, b) in values.items():
        row = rows[variant, test]
        if test == "welch":
            t, df = welch(a, b)
            assert (row.statistic, row.df, row.p_value) == pytest.approx((t, df, t_tail(t, df)), abs=1e-6)
        else:
            z = rank_z(a, b)
            assert row.df is None and (row.statistic, row.p_value) == pytest.approx((z, math.erfc(z / math.sqrt(2))), abs=1e-6)


@pytest.fixture
def ab_units(spark):
    """Made-up units of one A/B experiment; some have no views."""
    rng = random.Random(8)
    rows = [(1, 1 + i % 2, i, rng.randrange(4), rng.choice([0, 3, 5, 9, 20])) for i in range(160)]
    units = spark.createDataFrame(rows, "experiment_id int, exp_group int, user_id long, likes long, views long")
    catalog = spark.createDataFrame([
        (1, "e", "ab", dt.date(2024, 4, 15), dt.date(2024, 4, 21), 1, 2),
        (2, "f", "aa", dt.date(2024, 4, 8), dt.date(2024, 4, 14), 1, 2)], EXPERIMENTS_SCHEMA)
    return rows, units.withColumn("ctr", F.try_divide("likes", "views")), catalog


def test_experiment_report(ab_units):
    rows, units, catalog = ab_units
    arms = [[r for r in rows if r[1] == arm] for arm in (1, 2)]
    rates = [sum(r[3] for r in own) / sum(r[4] for r in own) for own in arms]
    raw = [[r[3] / r[4] for r in own if r[4]] for own in arms]
    smoothed = [[(r[3] + 5 * g) / (r[4] + 5) for r in own] for own, g in zip(arms, rates)]
    linear = [[r[3] - rates[0] * r[4] for r in own] for own in arms]
    got = {(r.variant, r.test): r for r in experiments.experiment_report(units, catalog).collect()}
    assert_tests_equal(got, {("raw", "welch"): raw, ("raw", "mann_whitney"): raw, ("smoothed", "welch"): smoothed,
                             ("smoothed", "mann_whitney"): smoothed, ("linearized", "welch"): linear})


def test_bucketed_ab_test(ab_units):
    _, units, catalog = ab_units
    buckets = experiments.bucketed_ctr(units, 20).where("bucket_ctr is not null").collect()
    arms = [[r.bucket_ctr for r in buckets if r.exp_group == arm] for arm in (1, 2)]
    got = {("bucket", r.test): r for r in experiments.bucketed_ab_test(units, catalog, 20).collect()}
    assert_tests_equal(got, {("bucket", "welch"): arms, ("bucket", "mann_whitney"): arms})


def test_aa_run_keeps_experiments_apart(spark, tmp_path, monkeypatch):
    # Made-up events of two A/A weeks with different numbers of users.
    monkeypatch.setattr(jobs, "AA_REPLICATES", 200)
    monkeypatch.setattr(jobs, "AA_DRAWS", 40)
    rng = random.Random(2)
    events = [(dt.datetime(2024, 4, day, 12), user, rng.choice(["view", "view", "like"]), "iOS", user % 2)
              for day, users in ((2, 60), (9, 100)) for user in range(users) for _ in range(12)]
    spark.createDataFrame(events, FEED_SCHEMA).write.parquet(str(tmp_path / "feed_actions.parquet"))
    spark.createDataFrame([(1, "a", "aa", dt.date(2024, 4, 1), dt.date(2024, 4, 7), 0, 1),
                           (2, "b", "aa", dt.date(2024, 4, 8), dt.date(2024, 4, 14), 0, 1)], EXPERIMENTS_SCHEMA) \
        .write.parquet(str(tmp_path / "experiments.parquet"))
    got = sorted(jobs.aa_test_run(spark, str(tmp_path)).collect())
    assert [tuple(r)[:4] for r in got] == [(1, 30, 30, 200), (2, 50, 50, 200)]
    assert all(0 <= r.fpr_pct <= 20 for r in got)


def test_bootstrap_difference_and_interval(spark):
    reps = spark.createDataFrame([(1, 1, 0.2), (1, 2, 0.5), (2, 1, 0.4), (2, 2, 0.3)], "replicate int, exp_group int, ctr double")
    got = {r.replicate: r["diff"] for r in resampling.bootstrap_difference(reps, 1, 2).collect()}
    assert got == pytest.approx({1: 0.3, 2: -0.1})
    diffs = spark.range(101).select((F.col("id") - 20).cast("double").alias("diff"))
    row = resampling.bootstrap_interval(diffs, spark.createDataFrame([(30.0,)], "point double")).first()
    assert tuple(row) == pytest.approx((101, 30.0, -17.5, 77.5, 80 / 101))


def test_bootstrap_jobs(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "BOOTSTRAP_REPLICATES", 60)
    hist = jobs.bootstrap_histogram(spark, sf001).collect()
    reps = jobs.poisson_bootstrap(spark, sf001).collect()
    values = np.array([r.ctr for r in reps])
    edges = np.linspace(values.min(), values.max(), 51)
    for arm in (1, 2):
        own = sorted((r for r in hist if r.exp_group == arm), key=lambda r: r.bin)
        assert [r.bin for r in own] == list(range(1, 51)) and sum(r.replicates for r in own) == 60
        assert [r.bin_start for r in own] == pytest.approx(edges[:-1].tolist())
    row = jobs.bootstrap_ctr_interval(spark, sf001).first()
    likes, views = [{r.exp_group: r[c] for r in jobs.experiment_units(spark, sf001).where("experiment_id = 12")
                     .groupBy("exp_group").agg(F.sum(c).alias(c)).collect()} for c in ("likes", "views")]
    assert row.replicates == 60 and row.point == pytest.approx(likes[2] / views[2] - likes[1] / views[1])
    assert row.lo <= row.hi and 0 <= row.share_positive <= 1


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_ad_hoc_statement(spark, sf001, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {(r.os, r.action): r.events for r in jobs.sql_query(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = duck(sf001).sql("SELECT os, action, count(*) FROM feed_actions WHERE time::date = '2024-04-22' GROUP BY 1, 2")
    assert got == {(o, a): n for o, a, n in want.fetchall()}


def test_alert_text_for_newest_slots_only(spark):
    start = dt.datetime(2024, 4, 1)
    series = {"likes": [10, 11, 10, 12, 11, 10, 200], "views": [10, 11, 10, 12, 200, 10, 11]}
    rows = [(m, start + dt.timedelta(minutes=15 * i), float(v)) for m, own in series.items() for i, v in enumerate(own)]
    scored = monitors.iqr_anomaly(spark.createDataFrame(rows, "metric string, slot timestamp_ntz, value double"))
    text, = monitors.iqr_alert_messages(scored).collect()
    assert (text.metric, text.value, text.change) == ("likes", 200.0, pytest.approx(1 - 200 / 10))
    assert text.message == "Metric likes at 2024-04-01 01:30: value 200.00, change from the previous slot -1,900.00%"


def test_chart_series_and_daily_arm_rates(spark, sf001):
    report = {r.date: r for r in jobs.daily_product_report(spark, sf001).collect()}
    series = jobs.report_chart_series(spark, sf001).collect()
    assert len(series) == len(report) * len(jobs.CHARTED_METRICS)
    assert all(r.value == report[r.date][r.metric] for r in series)
    want = duck(sf001).sql("""
        SELECT experiment_id, exp_group, time::date, count(DISTINCT user_id),
               count(*) FILTER (action = 'like'), count(*) FILTER (action = 'view')
        FROM feed_actions JOIN experiments ON exp_group IN (control_group, treatment_group)
             AND time::date BETWEEN start_date AND end_date
        WHERE user_id IS NOT NULL GROUP BY 1, 2, 3""").fetchall()
    got = jobs.arm_daily_ctr(spark, sf001).collect()
    assert sorted(tuple(r)[:3] + (r.units, r.likes, r.views) for r in got) == sorted(want)
    assert all(r.ctr == pytest.approx(r.likes / r.views) for r in got if r.views)


def test_monitor_reruns_continue_one_log(spark, sf01, tmp_path):
    path = str(tmp_path / "log")
    first = jobs.seasonal_monitor_run(spark, sf01, log_path=path).count()
    held = spark.read.parquet(path).count()
    assert held == jobs._log(spark, sf01).count() + first
    jobs.seasonal_monitor_run(spark, sf01, log_path=path)
    assert spark.read.parquet(path).count() == held
    fired = jobs.seasonal_monitor_run(spark, sf01).where("is_alert = 1").select("metric", "group_level").collect()
    sent = jobs.seasonal_run_messages(spark, sf01).select("metric", "group_level", "message").collect()
    assert sorted(fired) == sorted((r.metric, r.group_level) for r in sent) and all("Alert:" in r.message for r in sent)


def test_split_check_and_prior_adjustment(spark):
    # Made-up events: an A/B week after a week without arms, and an experiment nobody saw.
    rng = random.Random(4)
    taste = [rng.random() for _ in range(200)]
    events = []
    for day in range(1, 15):
        for user in range(200):
            arm = None if day < 8 else 1 if user < 110 else 2
            for _ in range(rng.randrange(3)):
                events.append((dt.datetime(2024, 4, day, 23), user, "like" if rng.random() < taste[user] else "view", "iOS", arm))
    events += [(dt.datetime(2024, 4, 9), 0, "view", "iOS", 2), (dt.datetime(2024, 4, 9), None, "view", "iOS", None),
               *[(dt.datetime(2024, 4, 9), 5, "view", "iOS", None)] * 2]
    feed = spark.createDataFrame(events, FEED_SCHEMA)
    catalog = spark.createDataFrame([(1, "e", "ab", dt.date(2024, 4, 8), dt.date(2024, 4, 14), 1, 2),
                                     (2, "f", "ab", dt.date(2024, 5, 8), dt.date(2024, 5, 14), 1, 2)], EXPERIMENTS_SCHEMA)
    units = experiments.experiment_units(feed, catalog)
    rows = units.collect()
    sizes = [sum(r.exp_group == arm for r in rows) for arm in (1, 2)]
    got, empty = sorted(experiments.experiment_split_check(units, feed, catalog).collect())
    chi2 = (sizes[0] - sizes[1])**2 / sum(sizes)
    assert tuple(got) == pytest.approx((1, *sizes, 1, 2, chi2, math.erfc(math.sqrt(chi2 / 2))))
    assert tuple(empty) == (2, 0, 0, 0, 0, None, None)

    c = sum(r.likes for r in rows if r.exp_group == 1) / sum(r.views for r in rows if r.exp_group == 1)
    before = {user: 0.0 for user in range(200)}
    for time, user, action, *_ in events:
        if time.day < 8:
            before[user] += 1 if action == "like" else -c
    x, y, arm = (np.array(v) for v in zip(*((before[r.user_id], r.likes - c * r.views, r.exp_group) for r in rows)))
    theta = np.cov(x, y)[0, 1] / np.var(x, ddof=1)
    adjusted = y - theta * (x - x.mean())
    a, b = adjusted[arm == 1], adjusted[arm == 2]
    t, df = welch(a, b)
    got, empty = sorted(experiments.prior_adjusted_ttest(units, feed, catalog).collect())
    assert tuple(got) == pytest.approx(
        (1, *sizes, theta, b.mean() - a.mean(), t, df, t_tail(t, df), adjusted.var() / y.var()), abs=1e-6)
    assert got.variance_left < 0.9 and tuple(empty) == (2, 0, 0, *[None] * 6)


def test_incidents_join_candidates_within_the_cooldown(spark):
    # Made-up candidates: minutes after midnight, value and smaller deviation; both baselines are 10.
    rows = [(0, 20.0, 0.5), (15, 30.0, 0.7), (60, 1.0, 0.9), (194, 25.0, 0.6), (374, 40.0, 0.8), (400, 11.0, None)]
    start = dt.datetime(2024, 4, 10, 22)
    anomalies = spark.createDataFrame(
        [(start + dt.timedelta(minutes=m), "all", "all", "likes", v, 10.0, 10.0, d, 0.95, int(d is not None)) for m, v, d in rows],
        "time timestamp_ntz, slice string, group_level string, metric string, day_0_value double, day_1_value double, "
        "day_7_value double, day_1_diff double, day_7_diff double, is_candidate int")
    checks = spark.createDataFrame([("all", "all", "likes", 3)], "slice string, group_level string, metric string, cooldown_hours int")
    got = seasonal.alert_incidents(anomalies, checks).collect()
    at = {m: start + dt.timedelta(minutes=m) for m, *_ in rows}
    assert sorted(tuple(r)[3:] for r in got) == [
        ("down", at[60], at[60], 1, 0.9), ("up", at[0], at[194], 3, 0.7), ("up", at[374], at[374], 1, 0.8)]


def test_progress_day_by_day_equals_one_run(spark, tmp_path):
    # Made-up events; some users come on several days, and the last day has one arm only.
    rng = random.Random(6)
    events = [(dt.datetime(2024, 4, day, 9), user, rng.choice(["like", "view", "view", "share"]), "iOS", 1 + user % 2)
              for day in range(8, 13) for user in range(60) for _ in range(rng.randrange(4)) if day < 12 or user % 2]
    catalog = spark.createDataFrame([(1, "e", "ab", dt.date(2024, 4, 8), dt.date(2024, 4, 14), 1, 2)], EXPERIMENTS_SCHEMA)
    for last in (9, 12):
        folder = str(tmp_path / f"until-{last}")
        spark.createDataFrame([e for e in events if e[0].day <= last], FEED_SCHEMA).write.parquet(f"{folder}/feed_actions.parquet")
        catalog.write.parquet(f"{folder}/experiments.parquet")
    totals = str(tmp_path / "totals")
    for last in (9, 9, 12):
        continued = jobs.experiment_progress(spark, str(tmp_path / f"until-{last}"), totals).collect()
    got = sorted(jobs.experiment_progress(spark, str(tmp_path / "until-12")).collect())
    assert sorted(continued) == got and [r.date.day for r in got] == [8, 9, 10, 11, 12]
    for row in got:
        feed = spark.createDataFrame([e for e in events if e[0].day <= row.date.day], FEED_SCHEMA)
        units = experiments.experiment_units(feed, catalog).collect()
        arms = [[r for r in units if r.exp_group == arm] for arm in (1, 2)]
        rates = [sum(r.likes for r in own) / sum(r.views for r in own) for own in arms]
        t, df = welch(*([r.likes - rates[0] * r.views for r in own] for own in arms))
        assert tuple(row)[2:] == pytest.approx((*map(len, arms), *rates, t, df, t_tail(t, df)), abs=1e-6)
    # Events of stored days aren't read again.
    stored = spark.createDataFrame([(1, dt.date(2024, 4, day)) for day in range(8, 12)], "experiment_id int, date date")
    feed = spark.read.parquet(str(tmp_path / "until-12" / "feed_actions.parquet"))
    plan = experiments.user_day_totals(feed, catalog, stored)._jdf.queryExecution().executedPlan().toString()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "2024-04-12" in pushed and "2024-04-08" not in pushed
