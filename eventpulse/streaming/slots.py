"""Tumbling-window activity metrics over the event tables read as streams.

Distinct-user counts are exact: a first windowed aggregation reduces the
stream to one row per (window, user) and a second one counts those
rows per window.  Slots hold many users with few events each, so the activity
metrics keep a slot's users as sets, one for each of some groups of users: that
takes far fewer rows of state.  Both aggregations run in append mode under one watermark, so each window
is emitted once, after it closes (allowed lateness is a parameter), and the
state of a window is dropped when it is emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.columns import action_flag, hash_bucket, ratio, rounded_ratio, slot_label
from eventpulse.operators.filters import ts
from eventpulse.plans.metrics import OS_LEVELS, level_totals, user_counts
from eventpulse.plans.reports import PRODUCT_REPORT_COLUMNS
from eventpulse.streaming.sources import event_instant, wall_clock, with_watermark

COUNTERS = ["feed_rows", "likes", "views", "messages"]
# Sets of users that are kept for each slot and product.
USER_GROUPS = 64


def in_span(stream: DataFrame, start, end) -> DataFrame:
    """Attributable rows with ``start <= time < end``."""
    return stream.where(F.col("user_id").isNotNull() & F.col("time").isNotNull()
                        & (F.col("time") >= ts(start)) & (F.col("time") < ts(end)))


def tagged_activity(feed: DataFrame, msgs: DataFrame, marker: DataFrame, start, end, lateness: str) -> DataFrame:
    """Both event streams, each with the marker, as ``event_time, user_id`` plus counters."""
    f = in_span(feed, start, end).select(
        event_instant("time").alias("event_time"), "user_id", F.lit(1).alias("feed_rows"),
        action_flag("like").alias("likes"),
        action_flag("view").alias("views"), F.lit(0).alias("messages"))
    m = in_span(msgs, start, end).select(
        event_instant("time").alias("event_time"), "user_id", F.lit(0).alias("feed_rows"),
        F.lit(0).alias("likes"), F.lit(0).alias("views"), F.lit(1).alias("messages"))
    return with_watermark(f, marker, lateness).unionByName(with_watermark(m, marker, lateness))


def _per_user_window(events: DataFrame, width: str) -> DataFrame:
    return (events.groupBy(F.window("event_time", width), "user_id")
            .agg(*[F.sum(c).alias(c) for c in COUNTERS])
            .where("feed_rows > 0 or messages > 0"))


def stream_slot_metrics(feed: DataFrame, msgs: DataFrame, marker: DataFrame, start, end,
                        lateness: str = "3 days", minutes: int = 15) -> DataFrame:
    """Per closed slot: feed users, likes, views, messenger users, messages, CTR %."""
    events = tagged_activity(feed, msgs, marker, start, end, lateness)
    slot_users = [F.window("event_time", f"{minutes} minutes"), hash_bucket("user_id", USER_GROUPS).alias("user_group")]
    groups = events.groupBy(*slot_users).agg(
        *[F.sum(c).alias(c) for c in COUNTERS],
        F.size(F.collect_set(F.when(F.col("feed_rows") > 0, F.col("user_id")))).alias("feed_users"),
        F.size(F.collect_set(F.when(F.col("messages") > 0, F.col("user_id")))).alias("msg_users"))
    slots = groups.where("feed_rows > 0 or messages > 0").groupBy("window").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("feed_users", "likes", "views", "msg_users", "messages")])
    slot = wall_clock(F.col("window.start"))
    return slots.select(slot.alias("slot"), slot_label(slot).alias("hh_mm"), "feed_users", "likes", "views",
                        "msg_users", "messages", rounded_ratio("likes", "views", 100.0).alias("ctr_pct"))


def stream_daily_kpis(feed: DataFrame, msgs: DataFrame, marker: DataFrame, start, end,
                      lateness: str = "3 days") -> DataFrame:
    """Per closed day: the eleven metrics of the joint daily product report."""
    users = _per_user_window(tagged_activity(feed, msgs, marker, start, end, lateness), "1 day")
    days = users.groupBy("window").agg(
        F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views"),
        F.count_if(F.col("feed_rows") > 0).alias("dau_feed"), F.count_if(F.col("messages") > 0).alias("dau_msg"),
        F.count_if((F.col("feed_rows") > 0) & (F.col("messages") > 0)).alias("dau_both"),
        F.sum("messages").cast("long").alias("messages"))
    out = (days.withColumn("date", F.to_date(wall_clock(F.col("window.start"))))
           .withColumn("ctr_pct", rounded_ratio("likes", "views", 100.0))
           .withColumn("actions", F.col("likes") + F.col("views"))
           .withColumn("lpu", rounded_ratio("likes", "dau_feed"))
           .withColumn("vpu", rounded_ratio("views", "dau_feed"))
           .withColumn("mpu", rounded_ratio("messages", "dau_msg")))
    return out.select(*PRODUCT_REPORT_COLUMNS)


def stream_sliced_slot_metrics(feed: DataFrame, marker: DataFrame, start, end, lateness: str = "3 days",
                               minutes: int = 15, levels=OS_LEVELS) -> DataFrame:
    """Per closed slot and level (total and each exact OS level): users, likes, views, CTR."""
    f = in_span(feed, start, end).select(
        event_instant("time").alias("event_time"), "user_id", "os", F.lit(1).alias("rows"),
        action_flag("like").alias("likes"), action_flag("view").alias("views"))
    users = user_counts(with_watermark(f, marker, lateness), [F.window("event_time", f"{minutes} minutes")], True, levels)
    slots = level_totals(users, ["window"], True, levels)
    return slots.select(wall_clock(F.col("window.start")).alias("slot"), "group_level",
                        F.col("users").alias("users_feed"), "likes", "views", ratio("likes", "views").alias("ctr"))
