"""Forecast of each user's likes in the coming week from their activity in the last one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.operators.filters import filter_date_range, valid_events
from eventpulse.plans.validation import product_sums
from eventpulse.session import cut_lineage

FEATURES = ["views", "likes", "active_days", "ios"]


def weekly_activity(feed: DataFrame, start, end) -> DataFrame:
    """``(user_id, week, features)`` for each user and week with a feed row; ``week`` counts from that of ``start``."""
    date = F.to_date("time")
    week = F.floor(F.date_diff(date, F.trunc(F.lit(start), "week")) / 7).cast("int")
    rows = valid_events(filter_date_range(feed, start, end))
    return rows.groupBy("user_id", week.alias("week")).agg(
        F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes"),
        # One bit per weekday, so distinct dates are counted without a second shuffle.
        F.bit_count(F.bit_or(F.expr("shiftleft(1, weekday(to_date(time)))"))).cast("int").alias("active_days"),
        F.max(F.when(F.col("os") == "iOS", 1).otherwise(0)).alias("ios"))


def weekly_likes_forecast(feed: DataFrame, start, end) -> DataFrame:
    """Expected likes in the week after ``end`` for every user of the last week.

    A least-squares regression learns from all earlier weeks how a week's
    features lead to the next week's likes (0 for users who stay away); of several
    solutions the one with the smallest coefficients is taken, so without earlier weeks all
    forecasts are 0.  ``start`` is a Monday and ``end`` a Sunday.
    """
    weeks = cut_lineage(weekly_activity(feed, start, end), "weekly-activity")
    last = (end - start).days // 7
    following = Window.partitionBy("user_id").orderBy("week").rangeBetween(1, 1)
    labelled = weeks.withColumn("label", F.coalesce(F.first("likes").over(following), F.lit(0))).filter(F.col("week") < last)
    training = labelled.select(F.lit(0).alias("fold"), "label", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"))
    products = np.zeros((len(FEATURES) + 2, len(FEATURES) + 2))
    # One row per feature comes back, however many users there are.
    for row in product_sums(training, len(FEATURES), F.lit(True)).collect():
        products[row["i"]] = row["sums"]
    first, *slopes = (np.linalg.pinv(products[:-1, :-1], hermitian=True) @ products[:-1, -1]).tolist()
    predicted = sum((F.col(c) * slope for c, slope in zip(FEATURES, slopes)), F.lit(first))
    return weeks.filter(F.col("week") == last).select("user_id", *FEATURES, predicted.alias("predicted"))
