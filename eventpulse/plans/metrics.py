"""Metric catalog and slot/day metric tables.

Distinct-user metrics cannot be added across slots, levels or tables, so every
metric here is computed from user-level rows: events are first reduced to one
row per (time bucket, user) with that user's counts at every level side by
side, then per (time bucket, level).  Users rarely repeat within a slot, so
reducing rows before the shuffle would only fill memory: events are dealt over
all shuffle partitions first, and a task's memory follows its share of them.
An account holding a large share of all events is spread by time bucket.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.columns import action_flag, ratio, rounded_ratio, slot_label, time_slot
from eventpulse.operators.filters import filter_time_range, valid_events
from eventpulse.session import partitions_for

FEED = "feed_actions"
MESSAGES = "message_actions"
OS_LEVELS = ("iOS", "Android")
COUNTERS = ["rows", "likes", "views"]


@dataclass(frozen=True)
class Metric:
    """A catalog metric: its source table and a formula over per-bucket totals.

    Totals available to a formula: ``users`` (distinct users), ``rows``,
    ``likes`` and ``views``.
    """
    name: str
    source: str
    formula: Callable[[], Column]
    is_count: bool


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name).cast("double")


def _r(num: str, den: str) -> Callable[[], Column]:
    return lambda: ratio(num, den)


# The metric formulas, keyed by catalog name.
METRICS: dict[str, Metric] = {m.name: m for m in [
    Metric("users_feed", FEED, _c("users"), True),
    Metric("likes", FEED, _c("likes"), True),
    Metric("views", FEED, _c("views"), True),
    Metric("ctr", FEED, _r("likes", "views"), False),
    Metric("lpu", FEED, _r("likes", "users"), False),
    Metric("vpu", FEED, _r("views", "users"), False),
    Metric("users_msg", MESSAGES, _c("users"), True),
    Metric("messages", MESSAGES, _c("rows"), True),
    Metric("mpu", MESSAGES, _r("rows", "users"), False),
]}


def event_counts(events: DataFrame, source: str) -> DataFrame:
    """Per-row counters of a source table: ``rows``, ``likes``, ``views`` (0/1 each)."""
    if source == FEED:
        likes = action_flag("like")
        views = action_flag("view")
    else:
        likes = views = F.lit(0)
    return events.withColumns({"rows": F.lit(1), "likes": likes, "views": views})


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by key over partitions whose number follows the size of the tables read.

    A grouping by these keys then needs no other shuffle and holds only its own
    share of the groups in memory, however large the files are and however many.
    """
    return rows.repartition(partitions_for(rows), *keys)


def user_counts(rows: DataFrame, keys: list, sliced: bool, levels=OS_LEVELS) -> DataFrame:
    """One row per (keys, user_id) with the sums of ``COUNTERS`` at every level as columns of their own.

    Every row is in the total; rows whose ``os`` is exactly one of ``levels`` are
    also in that level (other spellings only in the total).
    """
    sums = [F.sum(c).alias(f"{c}_0") for c in COUNTERS]
    for i, level in enumerate(levels if sliced else (), 1):
        sums += [F.sum(F.when(F.col("os") == level, F.col(c)).otherwise(0)).alias(f"{c}_{i}") for c in COUNTERS]
    return rows.groupBy(*keys, "user_id").agg(*sums)


def level_rows(counts: DataFrame, keys: list[str], counters: list[str], sliced: bool, levels=OS_LEVELS) -> DataFrame:
    """Counters that stand side by side as one row per level that has any: ``keys, slice, group_level, counters``."""
    named = [("total", "total"), *(("os", level) for level in (levels if sliced else ()))]
    parts = F.array(*[F.struct(F.lit(kind).alias("slice"), F.lit(level).alias("group_level"),
                               *[F.col(f"{c}_{i}").alias(c) for c in counters])
                      for i, (kind, level) in enumerate(named)])
    return counts.select(*keys, F.inline(parts)).where("rows > 0")


def level_totals(users: DataFrame, keys: list[str], sliced: bool, levels=OS_LEVELS) -> DataFrame:
    """Distinct users and summed counters per (keys, level) of the rows of ``user_counts``."""
    sums = []
    for i in range(1 + (len(levels) if sliced else 0)):
        sums += [F.count_if(F.col(f"rows_{i}") > 0).alias(f"users_{i}"),
                 *[F.sum(f"{c}_{i}").alias(f"{c}_{i}") for c in COUNTERS]]
    return level_rows(users.groupBy(*keys).agg(*sums), keys, ["users", *COUNTERS], sliced, levels)


def bucket_totals(events: DataFrame, source: str, bucket: Column, sliced: bool,
                  levels=OS_LEVELS) -> DataFrame:
    """Per (bucket, slice, group_level): distinct users, rows, likes and views."""
    rows = event_counts(valid_events(events), source).select(
        bucket.alias("bucket"), "user_id", *COUNTERS, *(["os"] if sliced else []))
    return level_totals(user_counts(spread(rows, "bucket", "user_id"), ["bucket"], sliced, levels), ["bucket"],
                        sliced, levels)


def metrics_long(totals: DataFrame, metrics: list[Metric]) -> DataFrame:
    """One row per input row and metric: ``metric``, ``value``."""
    pairs = F.array(*[F.struct(F.lit(m.name).alias("metric"), m.formula().alias("value")) for m in metrics])
    return totals.withColumn("_m", F.explode(pairs)).select("*", "_m.*").drop("_m")


def catalog_metric_names(catalog: DataFrame) -> DataFrame:
    """The catalog's metric keys with their source table (size-checked broadcast)."""
    return catalog.select("metric", "source_table")


def catalog_metrics(feed: DataFrame, msgs: DataFrame, catalog: DataFrame, bucket: Column,
                    bucket_name: str, sliced: bool, levels=OS_LEVELS) -> DataFrame:
    """Every catalog metric per time bucket and level, in long form.

    Each metric reads its own ``source_table`` from the catalog; a metric whose
    source has no rows in a bucket and level is absent there.
    """
    parts = []
    for source, events in ((FEED, feed), (MESSAGES, msgs)):
        metrics = [m for m in METRICS.values() if m.source == source]
        totals = bucket_totals(events, source, bucket, sliced, levels)
        parts.append(metrics_long(totals, metrics).withColumn("source_table", F.lit(source)))
    long = parts[0].unionByName(parts[1])
    long = long.join(catalog_metric_names(catalog), ["metric", "source_table"], "inner")
    return long.select(F.col("bucket").alias(bucket_name), "slice", "group_level", "metric", "value")


def catalog_slot_metrics(feed: DataFrame, msgs: DataFrame, catalog: DataFrame, start, end,
                         minutes: int = 15) -> DataFrame:
    """All catalog metrics per slot for all traffic, slots in ``[start, end)``."""
    feed, msgs = filter_time_range(feed, start, end), filter_time_range(msgs, start, end)
    out = catalog_metrics(feed, msgs, catalog, time_slot("time", minutes), "slot", sliced=False)
    return out.select("slot", "metric", "value")


def daily_sliced_metrics(feed: DataFrame, msgs: DataFrame, catalog: DataFrame, start, end,
                         levels=OS_LEVELS) -> DataFrame:
    """All catalog metrics per day for all traffic and each OS level, days ``start``..``end``."""
    end_excl = end + dt.timedelta(days=1)
    feed, msgs = filter_time_range(feed, start, end_excl), filter_time_range(msgs, start, end_excl)
    return catalog_metrics(feed, msgs, catalog, F.to_date("time"), "date", sliced=True, levels=levels)


def sliced_slot_metrics(feed: DataFrame, start, end, minutes: int = 15, levels=OS_LEVELS) -> DataFrame:
    """Feed users, likes, views and CTR per slot for all traffic and each OS level."""
    totals = bucket_totals(filter_time_range(feed, start, end), FEED, time_slot("time", minutes),
                           sliced=True, levels=levels)
    return totals.select(F.col("bucket").alias("slot"), "group_level",
                         F.col("users").cast("long").alias("users_feed"),
                         F.col("likes").cast("long").alias("likes"),
                         F.col("views").cast("long").alias("views"),
                         ratio("likes", "views").alias("ctr"))


SLOT_ACTIVITY_METRICS = ["feed_users", "likes", "views", "msg_users", "messages", "ctr_pct"]


def slot_activity(feed: DataFrame, msgs: DataFrame, start, end, minutes: int = 15,
                  legacy: bool = False) -> DataFrame:
    """Per slot in ``[start, end)``: feed users, likes, views, messenger users, messages, CTR %.

    Both tables are tagged and unioned, reduced to one row per (slot, user) and
    then per slot, so a user active in both products counts once in each
    count.  ``legacy=True`` reproduces the old double counting: such a user
    contributes twice to every count of the slot.
    """
    def tagged(df, is_feed):
        df = valid_events(filter_time_range(df, start, end))
        return df.select(
            time_slot("time", minutes).alias("slot"), "user_id",
            F.lit(1 if is_feed else 0).alias("feed_rows"),
            (action_flag("like") if is_feed else F.lit(0)).alias("likes"),
            (action_flag("view") if is_feed else F.lit(0)).alias("views"),
            F.lit(0 if is_feed else 1).alias("messages"))

    users = (spread(tagged(feed, True).unionByName(tagged(msgs, False)), "slot", "user_id")
             .groupBy("slot", "user_id")
             .agg(F.sum("feed_rows").alias("feed_rows"), F.sum("likes").alias("likes"),
                  F.sum("views").alias("views"), F.sum("messages").alias("messages")))
    both = (F.col("feed_rows") > 0) & (F.col("messages") > 0)
    weight = F.when(both, 2).otherwise(1) if legacy else F.lit(1)
    out = users.groupBy("slot").agg(
        F.sum(weight * (F.col("feed_rows") > 0).cast("int")).cast("long").alias("feed_users"),
        F.sum(weight * F.col("likes")).cast("long").alias("likes"),
        F.sum(weight * F.col("views")).cast("long").alias("views"),
        F.sum(weight * (F.col("messages") > 0).cast("int")).cast("long").alias("msg_users"),
        F.sum(weight * F.col("messages")).cast("long").alias("messages"))
    return out.select("slot", slot_label("slot").alias("hh_mm"), "feed_users", "likes", "views",
                      "msg_users", "messages", rounded_ratio("likes", "views", 100.0).alias("ctr_pct"))
