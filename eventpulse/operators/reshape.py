"""Wide/long reshaping of metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def metrics_to_long(wide: DataFrame, ids: list[str], metrics: list[str],
                    name: str = "metric", value: str = "value") -> DataFrame:
    """One row per input row and metric, the value cast to double (nulls kept)."""
    casted = wide.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return casted.unpivot(ids, metrics, name, value)


def pivot_periods(long: DataFrame, key: str, period: str, values: list[str],
                  value: str = "value") -> DataFrame:
    """Metrics as rows and the listed periods as columns."""
    return long.groupBy(key).pivot(period, values).agg(F.first(value))
