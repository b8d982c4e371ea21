"""Resampling for experiments: the A/A t-test simulation and the Poisson bootstrap.

Random numbers come from streams that are named by the seed and the values they
are for, so results do not depend on partitioning, task retries or executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.columns import ratio
from eventpulse.plans.hypothesis_tests import CONTROL, TREATMENT, welch_from_moments
from eventpulse.session import cut_lineage


def aa_resample_ttests(spark: SparkSession, values: DataFrame, reps: int = 10_000, size: int = 500,
                       seed: int = 0, value: str = "value", arm: str = "arm") -> DataFrame:
    """Per replicate, ``size`` draws with replacement from each arm and a Welch t-test.

    Users with equal values are one row with a count, and these rows are dealt
    to parts.  How many of a replicate's draws fall into which part is one
    multinomial split of ``size``, the same wherever it is computed.  So every
    part makes its own draws, and only sums per replicate leave it.
    """
    parts = max(16, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    alike = values.where(F.col(value).isNotNull()).groupBy(F.col(arm).alias("arm"), F.col(value).alias("value")).agg(
        F.count(F.lit(1)).alias("users")).withColumn("part", F.pmod(F.xxhash64("value"), F.lit(parts)).cast("int"))
    alike = cut_lineage(alike, "equal-values")
    held = {a: np.zeros(parts) for a in (CONTROL, TREATMENT)}
    totals = alike.groupBy("arm", "part").agg(
        F.sum("users").alias("users"), F.sum(F.col("users") * F.col("value")).alias("total")).collect()
    for row in totals:
        held[row["arm"]][row["part"]] = row["users"]
    center = sum(row["total"] for row in totals) / max(sum(row["users"] for row in totals), 1)

    def draw(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        own, part = key
        stream = list(held).index(own)
        shares = held[own] / held[own].sum()
        times = np.random.default_rng([seed, stream]).multinomial(size, shares, reps)[:, part]
        group = group.sort_values("value")
        last = group["users"].cumsum().to_numpy()
        picked = np.random.default_rng([seed, stream, part]).integers(0, last[-1], times.sum())
        # Sums about the overall mean lose no digits.
        x = group["value"].to_numpy()[np.searchsorted(last, picked, "right")] - center
        replicate = np.repeat(np.arange(reps), times)
        drawn = pd.DataFrame({"replicate": np.arange(1, reps + 1), "arm": own, "n": times,
                              "s": np.bincount(replicate, x, reps), "s2": np.bincount(replicate, x * x, reps)})
        return drawn[drawn["n"] > 0]

    sums = alike.groupBy("arm", "part").applyInPandas(draw, "replicate int, arm string, n long, s double, s2 double")
    moments = sums.groupBy("replicate").agg(*[
        F.coalesce(F.sum(F.when(F.col("arm") == a, F.col(c))), F.lit(0)).alias(f"{c}_{a}") for a in held for c in ("n", "s", "s2")])
    for a in held:
        n, s, s2 = (F.col(f"{c}_{a}") for c in ("n", "s", "s2"))
        spread = F.try_divide(s2 - F.try_divide(s * s, n), n - 1)
        moments = moments.withColumns({f"mean_{a}": center + F.try_divide(s, n),
                                       f"var_{a}": F.when(spread > 1e-12 * s2 / n, spread).when(spread.isNotNull(), 0.0)})
    return welch_from_moments(moments).select("replicate", "t", "p_value")


def false_positive_rate(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Replicate count and percent of replicates with ``p <= alpha``."""
    return pvalues.agg(F.count(F.lit(1)).alias("replicates"),
                       (100.0 * F.count_if(F.col("p_value") <= alpha) / F.count(F.lit(1))).alias("fpr_pct"))


def pvalue_histogram(spark: SparkSession, pvalues: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of p-values in ``bins`` equal bins of [0, 1] (1 falls in the last bin)."""
    binned = pvalues.where(F.col("p_value").isNotNull()).select(
        F.least(F.lit(bins), 1 + F.floor(bins * F.col("p_value"))).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("replicates"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(counts, "bin", "left")
            .select("bin", ((F.col("bin") - 1) / float(bins)).alias("bin_start"),
                    F.coalesce("replicates", F.lit(0)).cast("long").alias("replicates")))


def poisson_bootstrap(units: DataFrame, reps: int = 2000, seed: int = 0, group: str = "exp_group") -> DataFrame:
    """Per replicate and arm, ``sum(w * likes) / sum(w * views)`` with Poisson(1) weights ``w`` of all units.

    The weights of ``n`` units with equal likes and views add up to a
    Poisson(n) variable, so such units are one row and share one draw.  The
    work grows with the number of different values, not of users.  A task adds
    up its rows before anything is shuffled.
    """
    alike = units.groupBy(F.col(group).cast("int").alias("arm"), "likes", "views").agg(F.count(F.lit(1)).alias("users"))
    alike = alike.withColumn("stream", F.xxhash64("arm", "likes", "views"))

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for arm, likes, views, users, stream in batch.itertuples(index=False):
                weights = np.random.default_rng([seed, stream % 2**64]).poisson(users, reps)
                own = sums.setdefault(arm, np.zeros((2, reps), np.int64))
                own += np.array([[likes], [views]]) * weights
        for arm, (likes, views) in sums.items():
            yield pd.DataFrame({"replicate": np.arange(1, reps + 1), "arm": arm, "likes": likes, "views": views})

    parts = alike.mapInPandas(resample, "replicate int, arm int, likes long, views long")
    return parts.groupBy("replicate", F.col("arm").alias(group)).agg(
        ratio(F.sum("likes"), F.sum("views")).alias("ctr"))


def bootstrap_difference(replicates: DataFrame, control: int, treatment: int,
                         group: str = "exp_group") -> DataFrame:
    """Per replicate, treatment CTR minus control CTR."""
    return replicates.groupBy("replicate").agg(
        (F.max(F.when(F.col(group) == treatment, F.col("ctr")))
         - F.max(F.when(F.col(group) == control, F.col("ctr")))).alias("diff"))


def bootstrap_interval(diffs: DataFrame, point: DataFrame, level: float = 0.95) -> DataFrame:
    """Percentile interval and share of positive replicates; ``point`` is a one-row
    DataFrame with the exact difference of the global CTRs."""
    tail = (1 - level) / 2
    stats = diffs.agg(F.count(F.lit(1)).alias("replicates"),
                      F.percentile("diff", tail).alias("lo"), F.percentile("diff", 1 - tail).alias("hi"),
                      (F.count_if(F.col("diff") > 0) / F.count(F.lit(1))).alias("share_positive"))
    joined = stats.withColumn("_one", F.lit(1)).join(point.withColumn("_one", F.lit(1)), "_one")
    return joined.select("replicates", "point", "lo", "hi", "share_positive")
