"""A/A and A/B experiment analysis of the feed's click-through rate.

All analyses start from the *unit table*: one row per (experiment, arm, user)
with likes, views and CTR over the experiment's dates.  Units are built in
one pass: feed rows are equi-joined on (exp_group, date) with the experiment
catalog expanded to one row per arm and day, so a
user in several experiments is counted in each, and the aggregation by
(experiment, arm, user) is partial per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.functions.columns import hash_bucket, ratio
from eventpulse.functions.stats import erfc
from eventpulse.operators.filters import filter_days, valid_events
from eventpulse.operators.histogram import shared_edge_histogram
from eventpulse.operators.ranking import running_total
from eventpulse.plans.hypothesis_tests import CONTROL, TREATMENT, mann_whitney, welch_from_moments, welch_ttest
from eventpulse.session import cut_lineage

UNIT_KEY = ["experiment_id", "exp_group", "user_id"]


def experiment_arms(experiments: DataFrame) -> DataFrame:
    """One row per experiment arm: ``experiment_id, kind, exp_group, arm``."""
    pairs = F.array(F.struct(F.col("control_group").alias("exp_group"), F.lit(CONTROL).alias("arm")),
                    F.struct(F.col("treatment_group").alias("exp_group"), F.lit(TREATMENT).alias("arm")))
    return (experiments.select("experiment_id", "kind", "start_date", "end_date", F.explode(pairs).alias("a"))
            .select("experiment_id", "kind", "start_date", "end_date", "a.exp_group", "a.arm"))


def experiment_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Likes, views and CTR per (experiment, arm, user) over the experiment's dates.

    Rows with a null user, time or arm are ignored; a user with only other
    actions is still a unit (with zeros and a null CTR).
    """
    units = _unit_events(feed, experiments).groupBy(*UNIT_KEY).agg(
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"))
    return units.withColumn("ctr", ratio("likes", "views"))


def arm_daily_ctr(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Units, likes, views and global CTR per (experiment, arm, date).

    Users are counted after one row per user and day is made, so the hottest
    account costs a row.
    """
    return user_day_totals(feed, experiments).groupBy("experiment_id", "exp_group", "date").agg(
        F.count(F.lit(1)).alias("units"), F.sum("likes").alias("likes"), F.sum("views").alias("views"),
    ).withColumn("ctr", ratio("likes", "views"))


def _unit_events(feed: DataFrame, experiments: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Attributable feed rows of every experiment's arms and dates, except the ``stored`` ones."""
    days = (experiment_arms(experiments)
            .withColumn("date", F.explode(F.sequence("start_date", "end_date")))
            .select("experiment_id", "exp_group", "date"))
    if stored is not None:
        days = days.join(stored, ["experiment_id", "date"], "left_anti")
    rows = _events_on(feed, days).where(F.col("exp_group").isNotNull())
    return rows.join(days, ["exp_group", "date"], "inner")


def with_arm(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Attach ``arm`` (control/treatment) and ``kind`` to unit rows."""
    arms = experiment_arms(experiments).select("experiment_id", "exp_group", "arm", "kind")
    return units.join(arms, ["experiment_id", "exp_group"], "inner")


def arm_totals(units: DataFrame) -> DataFrame:
    """Per (experiment, arm): units, summed likes and views, and the global CTR."""
    return (units.groupBy("experiment_id", "exp_group")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"))
            .withColumn("global_ctr", ratio("likes", "views")))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """``(likes + alpha * g) / (views + alpha)`` with ``g`` the global CTR of the unit's own arm."""
    return _with_smoothed_ctr(units, alpha).select(*UNIT_KEY, "smoothed_ctr")


def _with_smoothed_ctr(units: DataFrame, alpha: float) -> DataFrame:
    """Unit rows with ``smoothed_ctr``.

    The few arm totals are stored first: their size is then known, so they are
    broadcast and the unit table isn't shuffled by arm.
    """
    g = cut_lineage(arm_totals(units).select("experiment_id", "exp_group", "global_ctr"), "arm-totals")
    value = (F.col("likes") + alpha * F.col("global_ctr")) / (F.col("views") + alpha)
    return units.join(g, ["experiment_id", "exp_group"], "inner").withColumn("smoothed_ctr", value).drop("global_ctr")


def linearized_likes(units: DataFrame, experiments: DataFrame, baseline: str = "control") -> DataFrame:
    """``likes - c * views`` per unit, ``c`` the control arm's global CTR (or both arms
    pooled with ``baseline="pooled"``), so a t-test on it tracks the CTR ratio."""
    return _with_linearized(with_arm(units, experiments), baseline).select(*UNIT_KEY, "linearized")


def _with_linearized(armed: DataFrame, baseline: str = "control") -> DataFrame:
    """Unit rows with their arm and ``linearized``; the few baseline rates are stored first, as above."""
    source = armed.where(F.col("arm") == CONTROL) if baseline == "control" else armed
    c = cut_lineage(source.groupBy("experiment_id").agg(ratio(F.sum("likes"), F.sum("views")).alias("c")), "arm-rates")
    # Without views in the control arm there is no rate, and the values are null.
    return armed.join(c, "experiment_id", "left").withColumn(
        "linearized", F.col("likes") - F.col("c") * F.col("views")).drop("c")


def arm_global_ctr(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Global CTR per experiment for control, treatment and both pooled."""
    armed = with_arm(units, experiments)
    per_arm = armed.groupBy("experiment_id", "arm").agg(
        F.count(F.lit(1)).alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    pooled = per_arm.groupBy("experiment_id").agg(
        F.lit("pooled").alias("arm"), F.sum("users").alias("users"),
        F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    both = per_arm.unionByName(pooled)
    return both.select("experiment_id", "arm", F.col("users").cast("long"), F.col("likes").cast("long"),
                       F.col("views").cast("long"), ratio("likes", "views").alias("ctr"))


def exact_median(df: DataFrame, keys: list[str], value: str, ranges: int | None = None) -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values for even counts).

    Computed from distinct values and their distributed running counts, so no
    task ever holds a whole group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))
    ranked = running_total(counts, keys, [value], "c", "below", ranges)
    sizes = cut_lineage(counts.groupBy(*keys).agg(F.sum("c").alias("n")), "group-sizes")
    ranked = ranked.join(sizes, keys, "inner")
    lo_rank = F.floor((F.col("n") - 1) / 2)
    hi_rank = F.ceil((F.col("n") - 1) / 2)
    covers = lambda r: (F.col("below") <= r) & (r < F.col("below") + F.col("c"))
    return ranked.groupBy(*keys).agg(
        ((F.max(F.when(covers(lo_rank), F.col(value))) + F.max(F.when(covers(hi_rank), F.col(value)))) / 2.0)
        .alias("median"))


def arm_mean_user_ctr(units: DataFrame) -> DataFrame:
    """Mean and median of per-user CTR per arm, beside the arm's global CTR."""
    stats = units.groupBy("experiment_id", "exp_group").agg(
        F.count("ctr").alias("users_with_views"), F.avg("ctr").alias("mean_ctr"))
    med = exact_median(units, ["experiment_id", "exp_group"], "ctr").withColumnRenamed("median", "median_ctr")
    g = arm_totals(units).select("experiment_id", "exp_group", "global_ctr")
    return (stats.join(med, ["experiment_id", "exp_group"], "left").join(g, ["experiment_id", "exp_group"], "left")
            .select("experiment_id", "exp_group", "users_with_views", "mean_ctr", "median_ctr", "global_ctr"))


def bucketed_ctr(units: DataFrame, buckets: int = 50) -> DataFrame:
    """Pool each arm's users into ``buckets`` stable hash buckets; CTR of each bucket."""
    b = units.withColumn("bucket", hash_bucket("user_id", buckets))
    return (b.groupBy("experiment_id", "exp_group", "bucket")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"))
            .withColumn("bucket_ctr", ratio("likes", "views")))


def _welch_long(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    return welch_ttest(values, keys, value).select(
        *keys, F.lit("welch").alias("test"), "n_control", "n_treatment",
        F.col("t").alias("statistic"), "df", "p_value")


def _mann_whitney_long(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    return mann_whitney(values, keys, value).select(
        *keys, F.lit("mann_whitney").alias("test"), "n_control", "n_treatment",
        F.col("z").alias("statistic"), F.lit(None).cast("double").alias("df"), "p_value")


def bucketed_ab_test(units: DataFrame, experiments: DataFrame, buckets: int = 50) -> DataFrame:
    """Both tests on bucket CTRs of each A/B experiment."""
    b = with_arm(bucketed_ctr(units, buckets), experiments).where(F.col("kind") == "ab")
    b = cut_lineage(b.select("experiment_id", "arm", "bucket_ctr"), "bucket-rates")
    return _welch_long(b, ["experiment_id"], "bucket_ctr").unionByName(
        _mann_whitney_long(b, ["experiment_id"], "bucket_ctr"))


def experiment_report(units: DataFrame, experiments: DataFrame, alpha: float = 5.0) -> DataFrame:
    """Tests of each A/B experiment: Welch and Mann-Whitney on raw and smoothed CTR,
    Welch on linearized likes.  Every unit row carries its arm and all three
    values, so the long form needs no join, and each test is a single
    aggregation grouped by (experiment, variant).  An experiment without units or
    without values to test keeps its rows, with counts of 0 and no statistics."""
    ab = with_arm(units, experiments).where(F.col("kind") == "ab")
    values = {"raw": "ctr", "smoothed": "smoothed_ctr", "linearized": "linearized"}
    long = _with_linearized(_with_smoothed_ctr(ab, alpha)).select(
        "experiment_id", "arm", *[F.col(c).alias(variant) for variant, c in values.items()],
    ).unpivot(["experiment_id", "arm"], list(values), "variant", "value")
    long = cut_lineage(long, "report-values")
    keys = ["experiment_id", "variant"]
    ranked = long.where(F.col("variant") != "linearized")
    tested = _welch_long(long, keys, "value").unionByName(_mann_whitney_long(ranked, keys, "value"))
    planned = F.array(*[F.struct(F.lit(variant).alias("variant"), F.lit(test).alias("test"))
                        for variant in values for test in ("welch", "mann_whitney")
                        if (variant, test) != ("linearized", "mann_whitney")])
    rows = experiments.where(F.col("kind") == "ab").select("experiment_id", F.inline(planned))
    return rows.join(tested, [*keys, "test"], "left").fillna(0, ["n_control", "n_treatment"]).select(
        "experiment_id", "variant", "test", "n_control", "n_treatment", "statistic", "df", "p_value")


def experiment_split_check(units: DataFrame, feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Whether traffic was split as planned, one row per experiment: users per arm and in
    both, events without an arm, and a chi-square test for arms of equal size."""
    in_arm = {a: F.max(F.when(F.col("arm") == a, 1).otherwise(0)).alias(a) for a in (CONTROL, TREATMENT)}
    users = with_arm(units, experiments).groupBy("experiment_id", "user_id").agg(*in_arm.values())
    users = users.groupBy("experiment_id").agg(
        F.sum(CONTROL).alias("users_control"), F.sum(TREATMENT).alias("users_treatment"),
        F.sum(F.col(CONTROL) * F.col(TREATMENT)).alias("users_in_both"))
    days = experiments.select("experiment_id", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    # Counted per day first, so a day's events are read once for all experiments.
    armless = (_events_on(feed, days).where(F.col("exp_group").isNull()).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
               .join(days, "date").groupBy("experiment_id").agg(F.sum("rows").alias("rows_without_arm")))
    counts = ["users_control", "users_treatment", "users_in_both", "rows_without_arm"]
    out = experiments.select("experiment_id").join(users, "experiment_id", "left").join(armless, "experiment_id", "left")
    a, b = F.col("users_control"), F.col("users_treatment")
    return out.fillna(0, counts).select(
        "experiment_id", *counts, F.try_divide(((a - b) * (a - b)).cast("double"), (a + b).cast("double")).alias("chi2"),
    ).withColumn("p_value", erfc(F.sqrt(F.col("chi2") / 2)))


def user_day_totals(feed: DataFrame, experiments: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Likes and views per (experiment, arm, user, date), from which running experiments are followed.

    Days in ``stored`` (``experiment_id, date``) are left out and their events aren't read.
    """
    return _unit_events(feed, experiments, stored).groupBy(*UNIT_KEY, "date").agg(
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"))


def experiment_progress(user_days: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch test of linearized likes on all data so far, per A/B experiment and date.

    A user's day changes the arm's sums of likes, views, their squares and their
    product by a known amount, so the sums of every date are running totals of
    these changes, and no user is copied to the dates that follow.
    """
    so_far = Window.partitionBy(*UNIT_KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    changes = user_days.select(
        *UNIT_KEY, "date", "likes", "views", F.coalesce(F.sum("likes").over(so_far), F.lit(0)).alias("l"),
        F.coalesce(F.sum("views").over(so_far), F.lit(0)).alias("v"),
        F.when(F.row_number().over(Window.partitionBy(*UNIT_KEY).orderBy("date")) == 1, 1).otherwise(0).alias("users"))
    likes, views, l, v = (F.col(c) for c in ("likes", "views", "l", "v"))
    sums = {"users": F.col("users"), "likes": likes, "views": views, "likes2": likes * (likes + 2 * l),
            "views2": views * (views + 2 * v), "both": (likes + l) * (views + v) - l * v}
    days = with_arm(changes, experiments).where(F.col("kind") == "ab").groupBy("experiment_id", "date").agg(*[
        F.sum(F.when(F.col("arm") == arm, change).otherwise(0)).alias(f"{name}_{arm}")
        for arm in (CONTROL, TREATMENT) for name, change in sums.items()])
    dates = Window.partitionBy("experiment_id").orderBy("date")
    totals = days.select("experiment_id", "date", *[
        F.sum(c).over(dates).alias(c) for c in days.columns if c not in ("experiment_id", "date")])
    for arm in (CONTROL, TREATMENT):
        totals = totals.withColumn(f"ctr_{arm}", ratio(f"likes_{arm}", f"views_{arm}"))
    return welch_from_moments(totals.select("*", *_linearized_moments(CONTROL), *_linearized_moments(TREATMENT))).select(
        "experiment_id", "date", *[F.col(f"n_{arm}").alias(f"users_{arm}") for arm in (CONTROL, TREATMENT)],
        "ctr_control", "ctr_treatment", "t", "df", "p_value")


def _linearized_moments(arm: str) -> list[Column]:
    """Size, mean and variance of ``likes - ctr_control * views`` from an arm's sums."""
    n, likes, views, likes2, views2, both = (
        F.col(f"{c}_{arm}").cast("double") for c in ("users", "likes", "views", "likes2", "views2", "both"))
    c = F.col("ctr_control")
    parts = (n * likes2 - likes * likes) + c * c * (n * views2 - views * views)
    spread = parts - 2 * c * (n * both - likes * views)
    # What is left of equal values is rounding.
    spread = F.when(spread > 1e-12 * parts, spread).when(spread.isNotNull(), 0.0)
    return [F.col(f"users_{arm}").alias(f"n_{arm}"), F.try_divide(likes - c * views, n).alias(f"mean_{arm}"),
            F.try_divide(spread, n * (n - 1)).alias(f"var_{arm}")]


def prior_adjusted_ttest(units: DataFrame, feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch test of linearized likes, adjusted for each user's behaviour before the experiment.

    The same value is computed from the user's events on as many days just
    before the start, and the part of the variance that it explains is taken
    out, so smaller effects show.  One row per A/B experiment.
    """
    ab = experiments.where(F.col("kind") == "ab")
    length = F.date_diff("end_date", "start_date") + 1
    days = ab.select("experiment_id", F.explode(F.sequence(
        F.date_sub("start_date", length), F.date_sub("start_date", 1))).alias("date"))
    earlier = _events_on(feed, days).join(days, "date").groupBy("experiment_id", "user_id").agg(
        F.count_if(F.col("action") == "like").alias("earlier_likes"),
        F.count_if(F.col("action") == "view").alias("earlier_views"))
    armed = with_arm(units, ab)
    rates = cut_lineage(armed.where(F.col("arm") == CONTROL).groupBy("experiment_id").agg(
        ratio(F.sum("likes"), F.sum("views")).alias("c")), "arm-rates")
    values = armed.join(rates, "experiment_id", "left").join(earlier, ["experiment_id", "user_id"], "left").select(
        "experiment_id", "arm", (F.col("likes") - F.col("c") * F.col("views")).alias("y"),
        (F.coalesce("earlier_likes", F.lit(0)) - F.col("c") * F.coalesce("earlier_views", F.lit(0))).alias("x"))
    values = cut_lineage(values, "adjusted-values")
    spread = F.var_pop("x")
    fit = cut_lineage(values.groupBy("experiment_id").agg(
        F.when(spread == 0, 0.0).otherwise(F.try_divide(F.covar_pop("x", "y"), spread)).alias("theta"),
        F.avg("x").alias("mean_x")), "adjustment")
    adjusted = F.col("y") - F.col("theta") * (F.col("x") - F.col("mean_x"))
    moments = []
    for arm in (CONTROL, TREATMENT):
        own = F.when(F.col("arm") == arm, F.col("adjusted"))
        moments += [F.count_if(F.col("arm") == arm).alias(f"n_{arm}"), F.avg(own).alias(f"mean_{arm}"),
                    F.var_samp(own).alias(f"var_{arm}")]
    tested = values.join(fit, "experiment_id").withColumn("adjusted", adjusted).groupBy("experiment_id", "theta").agg(
        *moments, F.try_divide(F.var_pop("adjusted"), F.var_pop("y")).alias("variance_left"))
    tested = ab.select("experiment_id").join(tested, "experiment_id", "left").fillna(0, ["n_control", "n_treatment"])
    return welch_from_moments(tested).select(
        "experiment_id", "n_control", "n_treatment", "theta",
        (F.col("mean_treatment") - F.col("mean_control")).alias("effect"), "t", "df", "p_value", "variance_left")


def _events_on(feed: DataFrame, days: DataFrame) -> DataFrame:
    """Valid feed rows of the few ``days``, with their ``date``; no other day is read."""
    dates = [r["date"] for r in days.select("date").distinct().collect()]
    return valid_events(filter_days(feed, dates)).select("user_id", "exp_group", "action", F.to_date("time").alias("date"))


def arm_spine(experiments: DataFrame, kind: str | None = None) -> DataFrame:
    arms = experiment_arms(experiments)
    if kind:
        arms = arms.where(F.col("kind") == kind)
    return arms.select("experiment_id", "exp_group")


def ctr_histogram(units: DataFrame, experiments: DataFrame, bins: int = 50) -> DataFrame:
    """Per-user CTR bin counts by arm, edges shared by both arms of an experiment."""
    return shared_edge_histogram(units, ["experiment_id"], ["exp_group"], "ctr", bins,
                                 arm_spine(experiments), "users")


def linearized_histogram(units: DataFrame, experiments: DataFrame, bins: int = 50) -> DataFrame:
    """Linearized-likes bin counts by arm for each A/B experiment."""
    lin = linearized_likes(units, experiments)
    ab = arm_spine(experiments, "ab")
    lin = lin.join(ab.select("experiment_id").distinct(), "experiment_id", "left_semi")
    return shared_edge_histogram(lin, ["experiment_id"], ["exp_group"], "linearized", bins, ab, "users")
