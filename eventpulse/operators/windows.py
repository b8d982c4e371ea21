"""Row windows over metric series (one row per slot or day and metric).

The series are aggregates whose length is bounded by the time span and grain,
not by the event volume, so partitioning the windows by series key is cheap
at any input size.  Windows count rows: an absent slot is skipped, not filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.functions.columns import relative_change


def _ordered(keys: list[str], order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def previous_slot_change(series: DataFrame, keys=("metric",), order: str = "slot",
                         value: str = "value", out: str = "change") -> DataFrame:
    """``1 - x[t] / x[t-1]`` against the previous present row of the same series."""
    prev = F.lag(value).over(_ordered(list(keys), order))
    return series.withColumn(out, relative_change(F.col(value), prev))


def rolling_quartiles(series: DataFrame, n: int = 4, keys=("metric",), order: str = "slot",
                      value: str = "value") -> DataFrame:
    """Interpolated q25 and q75 of the previous ``n`` rows, null unless all ``n`` are present.

    The row's own value never enters its quartiles.  Spark's ``percentile``
    interpolates linearly between order statistics like numpy's default.
    """
    frame = _ordered(list(keys), order).rowsBetween(-n, -1)
    full = F.count(value).over(frame) == n
    return (series
            .withColumn("q25", F.when(full, F.percentile(value, 0.25).over(frame)))
            .withColumn("q75", F.when(full, F.percentile(value, 0.75).over(frame))))


def centered_mean(series: DataFrame, n: int = 4, keys=("metric",), order: str = "slot",
                  value: str = "value", out: str = "smoothed") -> DataFrame:
    """Mean of the non-null values of rows ``i - n//2 .. i + (n-1)//2`` (needs only one)."""
    frame = _ordered(list(keys), order).rowsBetween(-(n // 2), (n - 1) // 2)
    return series.withColumn(out, F.avg(value).over(frame))
