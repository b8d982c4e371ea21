"""The seasonal and the interquartile monitor driven by the event streams.

For the seasonal monitor, the streams are reduced, per closed 15-minute slot, to
one row per (source, slot, user) in append mode under a watermark, so each slot
arrives once, after its allowed lateness.  Each micro-batch reduces its slots to
the totals of slots and baseline windows, which are all that later checks read.
Only the users of the last two slots are kept, for the windows that reach into
the next batch.  Then every slot up to the newest closed one is checked.
Cooldown state lives in the alert log itself and appends skip logged keys, so a
replayed or restarted batch adds nothing twice.

The interquartile monitor gets closed slots with their metrics.  It keeps them
in a table of a row per slot and scores each new one against the few before it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.operators.filters import not_before_time_of_day, ts
from eventpulse.plans.metrics import (
    COUNTERS,
    FEED,
    MESSAGES,
    OS_LEVELS,
    SLOT_ACTIVITY_METRICS,
    event_counts,
    user_counts,
)
from eventpulse.plans.monitors import iqr_alert_message, iqr_anomaly, slot_metrics_long
from eventpulse.plans.seasonal import level_window_totals, seasonal_monitor_backtest, seasonal_ranges
from eventpulse.session import cut_lineage
from eventpulse.sources.sinks import append_alert_log, append_batch, table_exists
from eventpulse.sources.tables import ALERTS_LOG_SCHEMA
from eventpulse.streaming.slots import in_span
from eventpulse.streaming.sources import event_instant, wall_clock, with_watermark

BAND_ALERT_COLUMNS = ["metric", "slot", "value", "lower", "upper", "change", "message"]
TOTALS_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()), T.StructField("slice", T.StringType()),
    T.StructField("group_level", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("slot", T.TimestampNTZType()), T.StructField("users", T.LongType()),
    *[T.StructField(c, T.LongType()) for c in COUNTERS], T.StructField("batch_id", T.LongType()),
])


def stream_user_slots(feed: DataFrame, msgs: DataFrame, marker: DataFrame, start, end,
                      lateness: str = "3 days", minutes: int = 15, not_before: str = "01:00",
                      levels=OS_LEVELS) -> DataFrame:
    """Closed-slot rows of both event streams: one per (source, slot, user), with the counters of
    every level side by side."""
    def counted(stream, source):
        rows = in_span(stream, start, end).where(not_before_time_of_day("time", not_before))
        return event_counts(rows, source).select(event_instant("time").alias("event_time"), "user_id", "os",
                                                 F.lit(source).alias("source_table"), *COUNTERS)

    events = with_watermark(counted(feed, FEED), marker, lateness).unionByName(
        with_watermark(counted(msgs, MESSAGES), marker, lateness))
    users = user_counts(events, [F.window("event_time", f"{minutes} minutes"), "source_table"], True, levels)
    return users.where("rows_0 > 0").withColumn("slot", wall_clock(F.col("window.start"))).drop("window")


class SlotAlerter:
    """``foreachBatch`` handler: store closed slots, then check them into the log."""

    def __init__(self, spark: SparkSession, feed: DataFrame, msgs: DataFrame, catalog: DataFrame,
                 checks: DataFrame, history_path: str, log_path: str, first_slot, minutes: int = 15):
        self.spark, self.feed, self.msgs = spark, feed, msgs
        self.catalog, self.checks = catalog, checks
        self.totals_path, self.users_path = f"{history_path}/totals", f"{history_path}/last_users"
        self.log_path = log_path
        self.first_slot, self.minutes = first_slot, minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        closed = cut_lineage(batch, "closed-slots")
        horizon = closed.agg(F.max("slot")).first()[0]
        if horizon is None:
            return
        step = dt.timedelta(minutes=self.minutes)
        first_window = None
        users = closed
        if table_exists(self.spark, self.totals_path):
            before = self.history().where((F.col("batch_id") < batch_id) & (F.col("kind") == "slot")).agg(F.max("slot")).first()[0]
            if before is not None:
                # Windows that begin in the last two slots before this batch reach into it.
                first_window = before - step
                held = self.spark.read.schema(T.StructType([*closed.schema, TOTALS_SCHEMA["batch_id"]])).parquet(self.users_path)
                users = closed.unionByName(held.where((F.col("batch_id") < batch_id) & (F.col("slot") >= ts(first_window)))
                                           .drop("batch_id"))
        totals = level_window_totals({source: users.where(F.col("source_table") == source).drop("source_table")
                                      for source in (FEED, MESSAGES)}, self.minutes).withColumnRenamed("start", "slot")
        is_slot = F.col("kind") == "slot"
        complete = ~is_slot & (F.col("slot") <= ts(horizon - 2 * step))
        if first_window is not None:
            is_slot, complete = is_slot & (F.col("slot") > ts(before)), complete & (F.col("slot") >= ts(first_window))
        append_batch(closed.where(F.col("slot") >= ts(horizon - step)), self.users_path, batch_id)
        append_batch(totals.where(is_slot | complete), self.totals_path, batch_id)
        self.check_until(horizon)

    def history(self) -> DataFrame:
        """The stored totals of closed slots and of windows that hold closed slots only."""
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(self.totals_path)

    def check_until(self, horizon: dt.datetime) -> None:
        """Check every slot after each key's last logged slot up to ``horizon``."""
        if not table_exists(self.spark, self.totals_path):
            return
        log = self.spark.read.schema(ALERTS_LOG_SCHEMA).parquet(self.log_path)
        # A check that was never logged starts at the first slot.
        key = ["slice", "group_level", "metric"]
        latest = log.groupBy(*key).agg(F.max("time").alias("t"))
        before = self.first_slot - dt.timedelta(minutes=self.minutes)
        resume = self.checks.select(*key).join(latest, key, "left").agg(
            F.min(F.coalesce("t", F.lit(str(before)).cast("timestamp_ntz")))).first()[0]
        start = self.first_slot if resume is None else \
            max(self.first_slot, resume + dt.timedelta(minutes=self.minutes))
        if start > horizon:
            return
        # Only the slots of the pending checks and of their baseline windows.
        wanted = reduce(or_, [(F.col("slot") >= ts(lo)) & (F.col("slot") < ts(hi))
                              for lo, hi in seasonal_ranges(start, horizon, self.minutes)])
        totals = self.history().where(wanted).drop("batch_id").withColumnRenamed("slot", "start")
        rows = seasonal_monitor_backtest(self.feed, self.msgs, self.catalog, self.checks, log, start, horizon,
                                         self.minutes, totals=totals)
        append_alert_log(rows, self.log_path)


class BandAlerter:
    """``foreachBatch`` handler of closed slots: score them with the interquartile monitor and store the alerts."""

    # The edges of a slot's band are means over three slots, each with the quartiles of the four before it.
    SLOTS_BEFORE = 6

    def __init__(self, spark: SparkSession, slots_path: str, alerts_path: str):
        self.spark, self.slots_path, self.alerts_path = spark, slots_path, alerts_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        slots = batch.select("slot", *SLOT_ACTIVITY_METRICS)
        append_batch(slots, self.slots_path, batch_id)
        stored = self.spark.read.schema(T.StructType([*slots.schema, TOTALS_SCHEMA["batch_id"]])).parquet(self.slots_path)
        new = stored.where(F.col("batch_id") == batch_id)
        first = new.agg(F.min("slot")).first()[0]
        if first is None:
            return
        before = stored.where(F.col("slot") < F.lit(str(first)).cast("timestamp_ntz"))
        before = before.orderBy(F.col("slot").desc()).limit(self.SLOTS_BEFORE)
        scored = iqr_anomaly(slot_metrics_long(before.unionByName(new)))
        alerts = scored.where((F.col("slot") >= F.lit(str(first)).cast("timestamp_ntz")) & (F.col("is_alert") == 1))
        append_batch(alerts.select(*BAND_ALERT_COLUMNS[:-1], iqr_alert_message().alias("message")),
                     self.alerts_path, batch_id)
