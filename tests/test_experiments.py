"""Experiment statistics: hand-worked values, brute force and laws."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from eventpulse.operators.ranking import dense_position, running_total
from eventpulse.plans import experiments, hypothesis_tests, resampling
from eventpulse.sources.tables import EXPERIMENTS_SCHEMA


def _two_arms(spark, a, b):
    rows = [("control", float(x)) for x in a] + [("treatment", float(x)) for x in b]
    return spark.createDataFrame(rows, "arm string, value double").withColumn("k", F.lit(1))


def test_welch_hand_case(spark):
    r = hypothesis_tests.welch_ttest(_two_arms(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10]), ["k"]).first()
    assert round(r.t, 6) == -1.897367 and round(r.df, 6) == 5.882353 and round(r.p_value, 4) == 0.1075


def test_welch_null_when_too_few_units(spark):
    r = hypothesis_tests.welch_ttest(_two_arms(spark, [1], [2, 4]), ["k"]).first()
    assert r.t is None and r.p_value is None
    r = hypothesis_tests.welch_ttest(_two_arms(spark, [1, 1], [2, 2]), ["k"]).first()
    assert r.t is None


def test_mann_whitney_hand_case_and_symmetry(spark):
    a, b = [1, 2, 3, 4, 5], [2, 4, 6, 8, 10]
    r = hypothesis_tests.mann_whitney(_two_arms(spark, a, b), ["k"]).first()
    assert r.u == 5 and round(r.z, 6) == 1.471196 and round(r.p_value, 4) == 0.1412
    s = hypothesis_tests.mann_whitney(_two_arms(spark, b, a), ["k"]).first()
    assert r.u + s.u == len(a) * len(b)


def test_mann_whitney_matches_brute_force_ranks(spark):
    rnd = random.Random(11)
    a = [rnd.choice([0.0, 0.5, 1.0, rnd.random()]) for _ in range(300)]
    b = [rnd.choice([0.0, 0.25, rnd.random()]) for _ in range(250)]
    r = hypothesis_tests.mann_whitney(_two_arms(spark, a, b), ["k"], ranges=7).first()
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert abs(r.u - u) < 1e-6


def test_running_total_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(3), float(rnd.randrange(1000)), rnd.randrange(1, 5)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g int, v double, w int").dropDuplicates(["g", "v"]).repartition(5)
    got = {(r.g, r.v): r.below for r in running_total(df, ["g"], ["v"], "w", "below", ranges=9).collect()}
    kept = df.collect()
    for r in kept:
        want = sum(x.w for x in kept if x.g == r.g and x.v < r.v)
        assert got[(r.g, r.v)] == want
    pos = dense_position(df, [], ["v", "g"], "p", ranges=4).collect()
    assert sorted(r.p for r in pos) == list(range(len(kept)))


def _units(spark, rows):
    return spark.createDataFrame(rows, "experiment_id int, exp_group int, user_id long, likes long, views long") \
        .withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))


def _experiment(spark):
    import datetime as dt
    return spark.createDataFrame([(1, "e", "ab", dt.date(2024, 4, 15), dt.date(2024, 4, 21), 1, 2)],
                                 EXPERIMENTS_SCHEMA)


def test_smoothed_and_linearized_hand_cases(spark):
    units = _units(spark, [(1, 1, 1, 1, 2), (1, 1, 2, 3, 18), (1, 2, 3, 6, 10), (1, 2, 4, 2, 10)])
    sm = {r.user_id: r.smoothed_ctr for r in experiments.smoothed_ctr(units).collect()}
    assert round(sm[1], 6) == 0.285714 and round(sm[2], 6) == 0.173913
    lin = {r.user_id: r.linearized for r in experiments.linearized_likes(units, _experiment(spark)).collect()}
    assert [round(lin[u], 6) for u in (1, 2, 3, 4)] == [0.6, -0.6, 4.0, 0.0]
    pooled = {r.user_id: r.linearized
              for r in experiments.linearized_likes(units, _experiment(spark), "pooled").collect()}
    assert [round(pooled[u], 6) for u in (1, 2, 3, 4)] == [0.4, -2.4, 3.0, -1.0]


def test_exact_median_matches_numpy(spark):
    rnd = random.Random(2)
    rows = [(g, rnd.choice([rnd.random(), 0.5, None])) for g in range(3) for _ in range(101 + g)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r.median for r in experiments.exact_median(df, ["g"], "x", ranges=5).collect()}
    for g in range(3):
        vals = [x for gg, x in rows if gg == g and x is not None]
        assert abs(got[g] - float(np.median(vals))) < 1e-12


def test_bucket_laws(spark, sf01):
    from eventpulse import jobs
    units = jobs.experiment_units(spark, sf01)
    buckets = experiments.bucketed_ctr(units)
    per_arm = buckets.groupBy("experiment_id", "exp_group").agg(F.sum("users").alias("u"), F.sum("likes").alias("l"))
    totals = units.groupBy("experiment_id", "exp_group").agg(F.count("*").alias("u"), F.sum("likes").alias("l"))
    assert sorted(per_arm.collect()) == sorted(totals.collect())
    b = units.withColumn("b", experiments.hash_bucket("user_id", 50))
    assert b.groupBy("user_id").agg(F.count_distinct("b").alias("n")).where("n > 1").count() == 0


def test_histogram_counts_add_up(spark, sf01):
    from eventpulse import jobs
    hist = jobs.ctr_histogram(spark, sf01)
    assert hist.groupBy("experiment_id", "exp_group").count().where("count != 50").count() == 0
    units = jobs.experiment_units(spark, sf01).where("ctr IS NOT NULL")
    want = {(r.experiment_id, r.exp_group): r["count"] for r in units.groupBy("experiment_id", "exp_group").count().collect()}
    got = {(r.experiment_id, r.exp_group): r.n for r in hist.groupBy("experiment_id", "exp_group")
           .agg(F.sum("users").alias("n")).collect()}
    assert got == want


def test_aa_resampling_is_repeatable_and_calibrated(spark):
    rnd = random.Random(1)
    rows = [(i, "control" if i % 2 else "treatment", rnd.expovariate(4.0)) for i in range(4000)]
    values = spark.createDataFrame(rows, "user_id long, arm string, value double")
    a = resampling.aa_resample_ttests(spark, values, reps=400, size=100, seed=3)
    b = resampling.aa_resample_ttests(spark, values.repartition(7), reps=400, size=100, seed=3)
    # Same draws whatever the partitioning; only the summation order of the moments differs.
    ra = {r.replicate: r.p_value for r in a.collect()}
    rb = {r.replicate: r.p_value for r in b.collect()}
    assert ra.keys() == rb.keys() and all(abs(ra[k] - rb[k]) < 1e-9 for k in ra)
    assert len(ra) == 400 and all(0 <= p <= 1 for p in ra.values())
    rate = resampling.false_positive_rate(a).first()
    assert 1.0 <= rate.fpr_pct <= 10.0
    hist = resampling.pvalue_histogram(spark, a).collect()
    assert len(hist) == 20 and sum(r.replicates for r in hist) == 400


def test_poisson_bootstrap_laws(spark):
    rnd = random.Random(9)
    rows = [(12, 1 + (i % 2), i, rnd.randrange(0, 5), rnd.randrange(1, 20)) for i in range(2000)]
    units = _units(spark, rows)
    reps = resampling.poisson_bootstrap(units, reps=300, seed=1)
    again = resampling.poisson_bootstrap(units.repartition(5), reps=300, seed=1)
    key = lambda r: (r.replicate, r.exp_group)
    first, second = sorted(reps.collect(), key=key), sorted(again.collect(), key=key)
    assert [key(r) for r in first] == [key(r) for r in second]
    assert all(abs(x.ctr - y.ctr) < 1e-12 for x, y in zip(first, second))
    g = {r.exp_group: r.global_ctr for r in experiments.arm_totals(units).collect()}
    means = {r.exp_group: r.m for r in reps.groupBy("exp_group").agg(F.avg("ctr").alias("m")).collect()}
    for arm in (1, 2):
        assert abs(means[arm] / g[arm] - 1) < 0.02


def test_bootstrap_draws_once_for_equal_users(spark):
    # 40,000 users with six different pairs of values: the spread of the replicates is that of single draws.
    rows = [(12, 1, i, i % 2, 1 + i % 3) for i in range(40_000)]
    got = [r.ctr for r in resampling.poisson_bootstrap(_units(spark, rows), reps=2_000, seed=5).collect()]
    likes, views = (np.array([r[c] for r in rows], float) for c in (3, 4))
    ctr = likes.sum() / views.sum()
    spread = np.sqrt(((likes - ctr * views) ** 2).sum()) / views.sum()
    assert len(got) == 2_000 and abs(np.mean(got) - ctr) < 5 * spread / 2_000**0.5
    assert 0.93 < np.std(got) / spread < 1.07


def test_resampled_tests_have_the_spread_of_single_draws(spark):
    # A third of all users share one value.
    rng = np.random.default_rng(4)
    values = np.where(rng.random(6_000) < 1 / 3, 0.0, rng.random(6_000)).tolist()
    rows = [(i, "control" if i % 2 else "treatment", v) for i, v in enumerate(values)] + [(-1, "control", None)]
    got = resampling.aa_resample_ttests(spark, spark.createDataFrame(rows, "user_id long, arm string, value double"),
                                        reps=3_000, size=200, seed=8).toPandas()
    a, b = (np.array([v for _, arm, v in rows if arm == name and v is not None]) for name in ("control", "treatment"))
    shift = (a.mean() - b.mean()) / np.sqrt((a.var() + b.var()) / 200)
    assert len(got) == 3_000 and abs(got.t.mean() - shift) < 0.1 and 0.95 < got.t.std() < 1.05


def test_experiment_without_control_units_keeps_its_rows(spark):
    units = _units(spark, [(1, 2, 1, 1, 2), (1, 2, 2, 3, 18)])
    assert sorted(r.user_id for r in experiments.linearized_likes(units, _experiment(spark)).collect()) == [1, 2]
    full = experiments.experiment_report(units, _experiment(spark)).collect()
    none = experiments.experiment_report(units.where("false"), _experiment(spark)).collect()
    keys = [("linearized", "welch"), ("raw", "mann_whitney"), ("raw", "welch"), ("smoothed", "mann_whitney"), ("smoothed", "welch")]
    for report, treated in ((full, [0, 2, 2, 2, 2]), (none, [0] * 5)):
        assert sorted((r.variant, r.test) for r in report) == keys
        assert [r.n_treatment for r in sorted(report, key=lambda r: (r.variant, r.test))] == treated
        assert all(r.n_control == 0 and r.p_value is None for r in report)
