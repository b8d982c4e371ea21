"""Two-sample tests as aggregations over long ``(keys..., arm, value)`` tables.

``arm`` holds ``'control'`` or ``'treatment'``.  Both tests group by ``keys``
(an experiment, a variant, a resampling replicate), so any number of tests
run in one job.  Only per-key moments or per-distinct-value counts travel
through shuffles; p-values are evaluated on the final one-row-per-test output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.stats import normal_two_sided_p, t_two_sided_p
from eventpulse.operators.ranking import running_total

CONTROL, TREATMENT = "control", "treatment"


def welch_from_moments(df: DataFrame) -> DataFrame:
    """Welch statistics from ``n_*``, ``mean_*`` and ``var_*`` columns of both arms."""
    sa = F.try_divide(F.col("var_control"), F.col("n_control").cast("double"))
    sb = F.try_divide(F.col("var_treatment"), F.col("n_treatment").cast("double"))
    se2 = sa + sb
    t = F.try_divide(F.col("mean_control") - F.col("mean_treatment"), F.sqrt(se2))
    dof = F.try_divide(se2 * se2, sa * sa / (F.col("n_control") - 1) + sb * sb / (F.col("n_treatment") - 1))
    enough = (F.col("n_control") >= 2) & (F.col("n_treatment") >= 2) & (se2 > 0)
    return (df.withColumn("t", F.when(enough, t))
            .withColumn("df", F.when(enough, dof))
            .withColumn("p_value", t_two_sided_p("t", "df")))


def welch_ttest(df: DataFrame, keys: list[str], value: str = "value", arm: str = "arm") -> DataFrame:
    """Two-sided unequal-variance t-test per ``keys``; null values are left out."""
    data = df.where(F.col(value).isNotNull())
    aggs = []
    for a in (CONTROL, TREATMENT):
        x = F.when(F.col(arm) == a, F.col(value))
        aggs += [F.count(x).alias(f"n_{a}"), F.avg(x).alias(f"mean_{a}"), F.var_samp(x).alias(f"var_{a}")]
    moments = data.groupBy(*keys).agg(*aggs)
    return welch_from_moments(moments).select(
        *keys, "n_control", "n_treatment", "mean_control", "mean_treatment", "t", "df", "p_value")


def mann_whitney(df: DataFrame, keys: list[str], value: str = "value", arm: str = "arm",
                 ranges: int | None = None) -> DataFrame:
    """Two-sided Mann-Whitney U test per ``keys`` in its normal form.

    Equal values share the mean of their ranks; the variance carries the tie
    correction and ``z`` the 0.5 continuity correction.  Ranks come from a
    distributed running count over the distinct values (never a global
    single-task window): rank of a tie group = values below it + (size + 1)/2.
    """
    data = df.where(F.col(value).isNotNull())
    ties = data.groupBy(*keys, value).agg(
        F.count_if(F.col(arm) == CONTROL).alias("c_a"),
        F.count_if(F.col(arm) == TREATMENT).alias("c_b"))
    ties = ties.withColumn("c", F.col("c_a") + F.col("c_b"))
    ranked = running_total(ties, keys, [value], "c", "below", ranges)
    mid_rank = F.col("below") + (F.col("c") + 1) / 2.0
    c = F.col("c").cast("double")
    sums = ranked.groupBy(*keys).agg(
        F.sum(F.col("c_a") * mid_rank).alias("r_a"),
        F.sum("c_a").alias("n_control"), F.sum("c_b").alias("n_treatment"),
        F.sum(c * c * c - c).alias("tie_term"))
    na, nb = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    n = na + nb
    u = F.col("r_a") - na * (na + 1) / 2.0
    var = na * nb / 12.0 * ((n + 1) - F.try_divide(F.col("tie_term"), n * (n - 1)))
    z = F.try_divide(F.abs(u - na * nb / 2.0) - 0.5, F.sqrt(var))
    ok = (F.col("n_control") > 0) & (F.col("n_treatment") > 0) & (var > 0)
    return sums.select(
        *keys, F.col("n_control").cast("long").alias("n_control"),
        F.col("n_treatment").cast("long").alias("n_treatment"),
        F.when(F.col("n_control") > 0, u).alias("u"), F.when(ok, z).alias("z")) \
        .withColumn("p_value", normal_two_sided_p("z"))
