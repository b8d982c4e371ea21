"""Exact distinct users over any period, from mergeable user bitmaps.

Distinct counts don't add up, but sets of users can be united.  Events are
reduced once to a bitmap of users per period, level and range of 32,768 user
ids; a longer period is the union of its parts' bitmaps, so days, weeks and
sliding windows all come from one small table, and no event or user row is
read again.  User ids should be dense (numbered accounts): a bitmap takes
4 KB however few of its users are active.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.operators.filters import filter_date_range, valid_events
from eventpulse.plans.metrics import FEED, MESSAGES

COUNTERS = ["rows", "likes", "views"]
PRODUCTS = {FEED: "feed", MESSAGES: "messenger"}


def user_bitmaps(user_rows: DataFrame, keys: list[str], counters: list[str] = COUNTERS) -> DataFrame:
    """``(keys, bucket, users, counters)``: the users of each group as bitmaps, with summed counters.

    ``user_rows`` may hold a user several times.
    """
    return user_rows.groupBy(*keys, F.bitmap_bucket_number("user_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"),
        *[F.sum(c).alias(c) for c in counters])


def merged_counts(bitmaps: DataFrame, keys: list[str], counters: list[str] = COUNTERS) -> DataFrame:
    """``(keys, users, counters)``: distinct users and summed counters of groups of bitmaps."""
    merged = bitmaps.groupBy(*keys, "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("users")).alias("users"), *[F.sum(c).alias(c) for c in counters])
    return merged.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("users", *counters)])


def window_totals(slots: DataFrame, minutes: int = 15, window_slots: int = 3) -> DataFrame:
    """Totals of every slot (kind ``slot``) and of every window of slots (kind ``window``), by its first slot.

    ``slots`` holds the bitmaps of ``(source_table, slice, group_level, slot)``.
    """
    parts = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(k * minutes).alias("shift"))
                      for kind, k in [("slot", 0), *(("window", k) for k in range(window_slots))]])
    copies = slots.select("*", F.inline(parts)).withColumn(
        "start", F.col("slot") - F.make_dt_interval(F.lit(0), F.lit(0), F.col("shift")))
    return merged_counts(copies, ["source_table", "slice", "group_level", "kind", "start"])


def product_events(feed: DataFrame, msgs: DataFrame, start, end) -> DataFrame:
    """``(product, date, user_id)`` of both products' valid events from ``start`` to ``end``, both included."""
    rows = None
    for events, source in ((feed, FEED), (msgs, MESSAGES)):
        own = valid_events(filter_date_range(events, start, end)).select(
            F.lit(PRODUCTS[source]).alias("product"), F.to_date("time").alias("date"), "user_id")
        rows = own if rows is None else rows.unionByName(own)
    return rows


def daily_audience(feed: DataFrame, msgs: DataFrame, start, end) -> DataFrame:
    """User bitmaps ``(product, date, bucket, users)`` of both products from ``start`` to ``end``, both included."""
    return user_bitmaps(product_events(feed, msgs, start, end), ["product", "date"], [])


def retention_cohorts(feed: DataFrame, msgs: DataFrame, start, end) -> DataFrame:
    """Users by the first day they were seen, and how many of them were active each day after, up to ``end``.

    The first cohort also holds users from before ``start``.  A user's dates are
    collected as a set, one entry per day at most, so a hot account stays small.
    """
    users = product_events(feed, msgs, start, end).groupBy("product", "user_id").agg(F.collect_set("date").alias("dates"))
    active = users.select("product", F.array_min("dates").alias("cohort_date"), F.explode("dates").alias("date")).groupBy(
        "product", "cohort_date", F.date_diff("date", "cohort_date").alias("day_offset")).agg(F.count(F.lit(1)).alias("n"))
    # Days on which nobody came back are shown too.
    cohorts = active.groupBy("product", "cohort_date").agg(
        F.map_from_entries(F.collect_list(F.struct("day_offset", "n"))).alias("counts"))
    days = F.sequence(F.lit(0), F.date_diff(F.lit(end), F.col("cohort_date")))
    return cohorts.select("*", F.explode(days).alias("day_offset")).select(
        "product", "cohort_date", "day_offset", F.try_element_at("counts", F.lit(0)).alias("cohort_users"),
        F.coalesce(F.try_element_at("counts", F.col("day_offset")), F.lit(0)).alias("active_users"),
    ).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def rolling_active_users(daily: DataFrame, start, end, days: dict[str, int] | None = None) -> DataFrame:
    """Distinct users over the days that end with each date, per product and for any and both of them.

    ``days`` names the window lengths; the defaults are a day, a week and four
    weeks.  ``stickiness`` is the first one's users as a share of the last one's.
    """
    days = days or {"dau": 1, "wau": 7, "mau": 28}
    dates = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    either = daily.groupBy("date", "bucket").agg(F.bitmap_or_agg("users").alias("users"))
    sets = daily.unionByName(either.withColumn("product", F.lit("any")))
    # Each id range slides over all dates, also over those on which none of its users is active.
    grid = sets.select("product", "bucket").distinct().select("*", dates)
    filled = grid.join(sets, ["product", "bucket", "date"], "left").withColumn("day", F.unix_date("date"))
    own = Window.partitionBy("product", "bucket").orderBy("day")

    def users(length: int) -> Column:
        return F.bitmap_count(F.bitmap_or_agg("users").over(own.rangeBetween(1 - length, 0)))

    counts = filled.select("product", "date", *[users(n).alias(name) for name, n in days.items()]).groupBy(
        "date", "product").agg(*[F.sum(name).alias(name) for name in days])
    shown = daily.sparkSession.range(1).select(dates).select("date", F.explode(F.array(
        *map(F.lit, [*PRODUCTS.values(), "any"]))).alias("product"))
    counts = shown.join(counts, ["date", "product"], "left").fillna(0, list(days))
    # Who used both is in the sum of the products twice and in their union once.
    sign = F.when(F.col("product") == "any", -1).otherwise(1)
    both = counts.groupBy("date").agg(F.lit("both").alias("product"), *[F.sum(sign * F.col(c)).alias(c) for c in days])
    first, *_, last = days
    return counts.unionByName(both).withColumn(
        "stickiness", F.try_divide(F.col(first).cast("double"), F.col(last).cast("double")))
