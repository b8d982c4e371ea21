"""Distributed running totals and ranks.

A window with an ORDER BY but no PARTITION BY runs in a single task, which
does not scale.  ``running_total`` instead splits the ordering key into
approximately equal ranges (from ``percentile_approx`` boundaries), computes
the running sum inside each range in parallel, and adds the total of all
earlier ranges.  The boundary and offset tables have ``groups x ranges`` rows;
they are joined back without a broadcast hint, so adaptive execution
broadcasts them only when their measured size is small.  The result is exact;
the boundaries only affect balance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.session import cut_lineage


def running_total(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  weight_col: str | None, out_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``weight_col`` over the rows of the same group that
    sort strictly before this row by ``order_cols`` (a count when ``weight_col`` is None).

    Rows must be totally ordered within a group by ``order_cols``; the first
    order column must be numeric and rows sharing its value stay in one range.
    Null group keys form a group of their own.  ``ranges`` defaults to twice the
    session's shuffle partitions, so parallelism follows the data's size.
    """
    ranges = ranges or max(16, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lead = order_cols[0]
    w = F.lit(1).cast("long") if weight_col is None else F.col(weight_col)
    data = df.withColumn("_rt_w", w)
    single = not group_cols
    if single:
        data = data.withColumn("_rt_g", F.lit(0))
        group_cols = ["_rt_g"]

    probs = [i / ranges for i in range(1, ranges)]
    bounds = data.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(lead).cast("double"), probs, 10_000).alias("_rt_bounds"))
    if single:
        # One short array for the whole table, so it is a literal and not a join.
        found = bounds.first()
        data = data.withColumn("_rt_bounds", F.array(*map(F.lit, (found and found["_rt_bounds"]) or []))
                               .cast("array<double>"))
    else:
        data = _join_null_safe(data, cut_lineage(bounds, "rank-bounds"), group_cols)
    data = data.withColumn(
        "_rt_range",
        F.size(F.filter("_rt_bounds", lambda b: b < F.col(lead).cast("double"))),
    ).drop("_rt_bounds")

    totals = data.groupBy(*group_cols, "_rt_range").agg(F.sum("_rt_w").alias("_rt_total"))
    by_range = Window.partitionBy(*group_cols).orderBy("_rt_range") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_rt_range",
        F.coalesce(F.sum("_rt_total").over(by_range), F.lit(0)).alias("_rt_offset"))

    inside = Window.partitionBy(*group_cols, "_rt_range").orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    data = data.withColumn("_rt_local", F.coalesce(F.sum("_rt_w").over(inside), F.lit(0)))
    data = _join_null_safe(data, offsets, [*group_cols, "_rt_range"])
    data = data.withColumn(out_col, F.col("_rt_offset") + F.col("_rt_local")) \
        .drop("_rt_w", "_rt_range", "_rt_local", "_rt_offset")
    return data.drop("_rt_g") if single else data


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` in which null equals null."""
    right = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(right, same, "inner").drop(*[f"_r_{k}" for k in keys])


def dense_position(df: DataFrame, group_cols: list[str], order_cols: list[str],
                   out_col: str = "position", ranges: int | None = None) -> DataFrame:
    """0-based position of each row within its group in ``order_cols`` order."""
    return running_total(df, group_cols, order_cols, None, out_col, ranges)
