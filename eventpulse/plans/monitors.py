"""Slot monitors: the interquartile band monitor and the day-over-day monitor.

Both score every slot of the series they are given, so the same call serves a
live check (the newest slot) and a backtest over a whole span.  The series are
slot aggregates, bounded by the span and grain rather than the event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.functions.columns import symmetric_deviation
from eventpulse.operators.joins import with_row_at_offset
from eventpulse.operators.reshape import metrics_to_long
from eventpulse.operators.windows import previous_slot_change, rolling_quartiles
from eventpulse.plans.metrics import SLOT_ACTIVITY_METRICS


def slot_metrics_long(activity: DataFrame, metrics=SLOT_ACTIVITY_METRICS) -> DataFrame:
    """Each activity metric as its own ``(slot, metric, value)`` series."""
    return metrics_to_long(activity, ["slot"], list(metrics))


def iqr_band(series: DataFrame, a: float = 3.5, n: int = 4) -> DataFrame:
    """Raw band edges ``lo = q25 - a*IQR`` and ``hi = q75 + a*IQR`` from the previous ``n`` rows."""
    q = rolling_quartiles(series, n)
    iqr = F.col("q75") - F.col("q25")
    return q.withColumn("lo", F.col("q25") - a * iqr).withColumn("hi", F.col("q75") + a * iqr)


def iqr_anomaly(series: DataFrame, a: float = 3.5, n: int = 4, legacy: bool = False) -> DataFrame:
    """Flag values outside a smoothed interquartile band of the previous ``n`` rows.

    The band edges are averaged over rows ``i - n//2 .. i`` (causal, so a
    backtest gives the same flag a live run gave).  ``legacy=True`` reproduces
    the old monitor: edges swapped and averaged over the centred rows
    ``i - n//2 .. i + (n-1)//2``, which flags any value once the band has width.
    """
    band = iqr_band(series, a, n)
    w = Window.partitionBy("metric").orderBy("slot")
    if legacy:
        frame = w.rowsBetween(-(n // 2), (n - 1) // 2)
        lower, upper = F.avg("hi").over(frame), F.avg("lo").over(frame)
    else:
        frame = w.rowsBetween(-(n // 2), 0)
        lower, upper = F.avg("lo").over(frame), F.avg("hi").over(frame)
    scored = band.withColumn("lower", lower).withColumn("upper", upper)
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    scored = scored.withColumn("is_alert", F.coalesce(outside, F.lit(False)).cast("int"))
    scored = previous_slot_change(scored)
    cols = ["metric", "slot", "value", "lower", "upper", "is_alert"]
    return scored.select(*cols) if legacy else scored.select(*cols, "change")


def iqr_alert_message() -> Column:
    """Text of an interquartile alert, with its value and change."""
    return F.format_string(
        "Metric %s at %s: value %s, change from the previous slot %s",
        F.col("metric"), F.date_format("slot", "yyyy-MM-dd HH:mm"),
        F.format_number("value", 2),
        F.coalesce(F.concat(F.format_number(F.col("change") * 100, 2), F.lit("%")), F.lit("n/a")))


def iqr_alert_messages(scored: DataFrame) -> DataFrame:
    """One text row per metric whose newest slot alerts, quoting its value and change."""
    newest = Window.partitionBy("metric").orderBy(F.col("slot").desc())
    last = scored.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1 AND is_alert = 1")
    return last.select("metric", "slot", "value", "change", iqr_alert_message().alias("message"))


def day_over_day_anomaly(series: DataFrame, threshold: float = 0.1, lag: str = "1 day") -> DataFrame:
    """Compare each slot with the same slot ``lag`` earlier; alert when the symmetric
    deviation is strictly above ``threshold``.

    Slots whose earlier slot has no row are absent, while an earlier row with a
    null value is kept (and never alerts).  The earlier value comes from an
    exact-offset range frame, so the series is computed once.
    """
    paired = with_row_at_offset(series, ["metric"], lag, "value_day_before")
    paired = paired.where(F.col("value_day_before_present"))
    dev = symmetric_deviation("value", "value_day_before")
    return paired.select(
        "metric", "slot", "value", "value_day_before", dev.alias("deviation"),
        F.coalesce(dev > threshold, F.lit(False)).cast("int").alias("is_alert"))
