"""Daily KPI reports for the feed and the messenger, and their period comparisons.

Every report is one aggregation over user-level rows: events are first
reduced to one row per (date, user) (map-side partial aggregation keeps even
a crawler account to one row per task), then per date.  Distinct-user counts
are therefore exact and the only shuffle is keyed by (date, user_id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.functions.columns import (
    action_flag,
    percent_deviation,
    percent_text,
    rounded_ratio,
    whole_or_decimal_text,
)
from eventpulse.operators.filters import as_date, filter_date_range, filter_trailing_days, valid_events
from eventpulse.operators.reshape import metrics_to_long

FEED_REPORT_COLUMNS = ["date", "dau", "likes", "views", "ctr_pct"]
MESSAGE_REPORT_COLUMNS = ["date", "messages", "dau", "mpu"]
PRODUCT_REPORT_COLUMNS = ["date", "likes", "views", "ctr_pct", "dau_feed", "dau_msg", "dau_both",
                          "actions", "lpu", "vpu", "messages", "mpu"]
# Metrics shown beside the joint report, in the order they are sent.
PRODUCT_COMPARISON_METRICS = ["dau_feed", "dau_msg", "dau_both", "actions", "lpu", "vpu",
                              "messages", "mpu"]
FEED_COMPARISON_METRICS = ["dau", "likes", "views", "ctr_pct"]
WHOLE_NUMBER_METRICS = ["dau", "likes", "views", "dau_feed", "dau_msg", "dau_both", "actions",
                        "messages"]


def is_like() -> F.Column:
    return F.col("action") == "like"


def is_view() -> F.Column:
    return F.col("action") == "view"


def daily_feed_report(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per day of the ``days`` before ``as_of``: DAU, likes, views and CTR in percent."""
    rows = valid_events(filter_trailing_days(feed, as_of, days))
    return (rows.groupBy(F.to_date("time").alias("date"))
            .agg(F.count_distinct("user_id").alias("dau"),
                 F.count_if(is_like()).alias("likes"),
                 F.count_if(is_view()).alias("views"))
            .withColumn("ctr_pct", rounded_ratio("likes", "views", 100.0))
            .select(*FEED_REPORT_COLUMNS))


def daily_message_report(msgs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per day of the ``days`` before ``as_of``: messages, senders and messages per sender."""
    rows = valid_events(filter_trailing_days(msgs, as_of, days))
    return (rows.groupBy(F.to_date("time").alias("date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("user_id").alias("dau"))
            .withColumn("mpu", rounded_ratio("messages", "dau"))
            .select(*MESSAGE_REPORT_COLUMNS))


def user_day_activity(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """One row per (date, user) with the user's feed rows, likes, views and messages.

    The two tables are tagged and unioned, so a single shuffle by
    (date, user_id) serves every count, and a user active in both products
    is one row.
    """
    feed_rows = valid_events(feed).select(
        F.to_date("time").alias("date"), "user_id",
        F.lit(1).alias("feed_rows"), action_flag("like").alias("likes"),
        action_flag("view").alias("views"), F.lit(0).alias("messages"))
    msg_rows = valid_events(msgs).select(
        F.to_date("time").alias("date"), "user_id",
        F.lit(0).alias("feed_rows"), F.lit(0).alias("likes"), F.lit(0).alias("views"),
        F.lit(1).alias("messages"))
    return (feed_rows.unionByName(msg_rows)
            .groupBy("date", "user_id")
            .agg(F.sum("feed_rows").alias("feed_rows"), F.sum("likes").alias("likes"),
                 F.sum("views").alias("views"), F.sum("messages").alias("messages")))


def daily_product_report(feed: DataFrame, msgs: DataFrame, as_of, days: int = 7,
                         legacy: bool = False) -> DataFrame:
    """Eleven daily metrics of both products for the ``days`` before ``as_of``.

    A day with rows in either table is kept, with zeros for the silent
    product.  ``legacy=True`` keeps only days that have likes, views, messages
    and shared users, as the original inner-joined report did.
    """
    users = user_day_activity(filter_trailing_days(feed, as_of, days),
                              filter_trailing_days(msgs, as_of, days))
    report = (users.groupBy("date")
              .agg(F.sum("likes").cast("long").alias("likes"),
                   F.sum("views").cast("long").alias("views"),
                   F.count_if(F.col("feed_rows") > 0).alias("dau_feed"),
                   F.count_if(F.col("messages") > 0).alias("dau_msg"),
                   F.count_if((F.col("feed_rows") > 0) & (F.col("messages") > 0)).alias("dau_both"),
                   F.sum("messages").cast("long").alias("messages"))
              .withColumn("ctr_pct", rounded_ratio("likes", "views", 100.0))
              .withColumn("actions", F.col("likes") + F.col("views"))
              .withColumn("lpu", rounded_ratio("likes", "dau_feed"))
              .withColumn("vpu", rounded_ratio("views", "dau_feed"))
              .withColumn("mpu", rounded_ratio("messages", "dau_msg")))
    if legacy:
        report = report.where((F.col("likes") > 0) & (F.col("views") > 0)
                              & (F.col("messages") > 0) & (F.col("dau_both") > 0))
    return report.select(*PRODUCT_REPORT_COLUMNS)


def shared_users_daily(feed: DataFrame, msgs: DataFrame, start, end) -> DataFrame:
    """Per day from ``start`` to ``end``, distinct users active in both products."""
    users = user_day_activity(filter_date_range(feed, start, end), filter_date_range(msgs, start, end))
    return (users.where((F.col("feed_rows") > 0) & (F.col("messages") > 0))
            .groupBy("date").agg(F.count(F.lit(1)).alias("users_both")))


def period_comparison(daily: DataFrame, metrics: list[str], lags=(1, 6)) -> DataFrame:
    """The latest day's value of each metric and its percent deviation ``lags`` days earlier.

    Deviation is ``100 * (x[L - lag] - x[L]) / x[L - lag]``, so positive means the
    latest day is lower.  Rows are found by date: a missing day or a zero gives
    null.  Each metric's days are gathered into a date -> value map (one entry
    per report day), so the report is read once.
    """
    long = metrics_to_long(daily, ["date"], metrics)
    per_metric = long.groupBy("metric").agg(
        F.max("date").alias("report_date"),
        F.map_from_entries(F.collect_list(F.struct("date", "value"))).alias("_by_day"))
    at = lambda lag: F.element_at("_by_day", F.date_sub("report_date", lag))
    out = per_metric.withColumn("latest", at(0))
    names = {1: "prev_day_pct", 6: "six_days_pct"}
    for lag in lags:
        out = out.withColumn(names.get(lag, f"lag_{lag}_pct"), percent_deviation(at(lag), "latest"))
    order = F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric"))
    return out.drop("_by_day").select("report_date", "metric", "latest",
                                      *[names.get(lag, f"lag_{lag}_pct") for lag in lags]).orderBy(order)


def report_message_text(comparison: DataFrame, title: str = "Feed report") -> DataFrame:
    """Display strings for the report message, one row per metric."""
    whole = F.col("metric").isin(WHOLE_NUMBER_METRICS)
    return comparison.select(
        "report_date", "metric",
        whole_or_decimal_text("latest", whole).alias("latest_text"),
        percent_text("prev_day_pct").alias("prev_day_text"),
        percent_text("six_days_pct").alias("six_days_text"),
        F.format_string(f"{title} for %s", F.date_format("report_date", "yyyy-MM-dd")).alias("header"),
    )


def preview_day(feed: DataFrame, day, n: int = 10) -> DataFrame:
    """The first ``n`` rows of one day in a total order (time, user, action, os, arm;
    nulls first), numbered from 1; identical rows take consecutive positions."""
    rows = filter_date_range(feed, day, day)
    order = [F.col(c).asc_nulls_first() for c in ("time", "user_id", "action", "os", "exp_group")]
    top = rows.orderBy(*order).limit(n)
    numbered = top.withColumn("n", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("n", "time", "user_id", "action", "os", "exp_group")


def report_date_of(as_of) -> dt.date:
    """The last full day a report for ``as_of`` covers."""
    return as_date(as_of) - dt.timedelta(days=1)


__all__ = ["daily_feed_report", "daily_message_report", "daily_product_report",
           "shared_users_daily", "period_comparison", "report_message_text", "preview_day"]
