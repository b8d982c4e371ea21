"""Exact time-offset lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.functions.columns import epoch_seconds

def join_time_offset(series: DataFrame, keys: list[str], offsets: dict[str, str],
                     time_col: str = "slot", value_col: str = "value") -> DataFrame:
    """Add, per offset, the value of the same series exactly ``offset`` earlier.

    ``offsets`` maps an output column to an interval such as ``"1 day"``.  A
    range frame on the time in seconds that holds exactly the row at
    ``time - offset`` (never a nearer one), so a missing earlier slot yields
    null.  The series is read once, unlike a self-join.
    """
    out = series.withColumn("_secs", epoch_seconds(time_col))
    for name, interval in offsets.items():
        secs = interval_seconds(interval)
        frame = Window.partitionBy(*keys).orderBy("_secs").rangeBetween(-secs, -secs)
        out = out.withColumn(name, F.first(value_col).over(frame))
    return out.drop("_secs")


def with_row_at_offset(series: DataFrame, keys: list[str], interval: str, name: str,
                       time_col: str = "slot", value_col: str = "value") -> DataFrame:
    """Like ``join_time_offset`` for one offset, plus ``<name>_present``: whether a row
    (possibly with a null value) exists exactly ``interval`` earlier."""
    secs = interval_seconds(interval)
    frame = Window.partitionBy(*keys).orderBy("_secs").rangeBetween(-secs, -secs)
    return (series.withColumn("_secs", epoch_seconds(time_col))
            .withColumn(name, F.first(value_col).over(frame))
            .withColumn(f"{name}_present", F.count(F.lit(1)).over(frame) > 0)
            .drop("_secs"))


def interval_seconds(interval: str) -> int:
    """Seconds in an interval written as ``'<n> minutes|hours|days'``."""
    n, unit = interval.split()
    per = {"minute": 60, "hour": 3600, "day": 86400}
    return int(n) * per[unit.rstrip("s").lower()]
