"""Validation of raw event loads: clean rows to a date-partitioned table, the rest
to a quarantine table with the first reason that applies, and counts per reason.

Identical rows are grouped once (a shuffle on all columns, partial per task, after
the rows were dealt evenly over all tasks), so the first copy of a clean row is kept and later copies become ``repeat``,
however far apart they arrived.  The quarantine table stores each distinct
row once per reason with its number of ``copies``: nothing is lost, and a
group of copies holding a large share of the input never turns into one task
writing all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.operators.filters import ts
from eventpulse.plans.metrics import spread
from eventpulse.session import cut_lineage, shuffle_partitions

FEED_ACTIONS = ("view", "like")


def reason(start, end, actions: tuple[str, ...] | None) -> Column:
    """First failing rule of a row: null_user, null_time, bad_time, bad_action, else ok."""
    r = (F.when(F.col("user_id").isNull(), "null_user")
         .when(F.col("time").isNull(), "null_time")
         .when((F.col("time") < ts(start)) | (F.col("time") >= ts(end)), "bad_time"))
    if actions is not None:
        r = r.when(F.col("action").isNull() | ~F.col("action").isin(list(actions)), "bad_action")
    return r.otherwise("ok")


def classify_rows(events: DataFrame, start, end, actions: tuple[str, ...] | None) -> DataFrame:
    """Distinct rows with ``copies`` and ``reason`` (nulls compare equal when grouping)."""
    columns = events.columns
    # By running number, as the copies of one row would all go to one task otherwise.
    dealt = spread(events.withColumn("_number", F.monotonically_increasing_id()), "_number")
    grouped = dealt.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.withColumn("reason", reason(start, end, actions))


def ingest(events: DataFrame, start, end, clean_path: str, quarantine_path: str,
           actions: tuple[str, ...] | None = None) -> DataFrame:
    """Write clean and quarantined rows; return ``reason, rows`` counts of what was written.

    Both paths must be new: tables of an earlier load are never replaced.
    Clean: one row per distinct ``ok`` row plus its ``date``, partitioned by
    date.  Quarantine: every other row with its reason and number of copies; a
    clean row's extra copies are quarantined as ``repeat``.
    """
    spark = events.sparkSession
    columns = events.columns
    rows = cut_lineage(classify_rows(events, start, end, actions), "classified-rows")
    clean = rows.where(F.col("reason") == "ok").select(*columns, F.to_date("time").alias("date"))
    # In ranges, a task writes its share of one or two dates and sorts no more than that.
    clean.repartitionByRange(shuffle_partitions(spark), "date", "user_id", "time").write.partitionBy("date").parquet(clean_path)
    bad = rows.where(F.col("reason") != "ok").select(*columns, "reason", "copies")
    repeats = rows.where((F.col("reason") == "ok") & (F.col("copies") > 1)).select(
        *columns, F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("copies"))
    bad.unionByName(repeats).write.partitionBy("reason").parquet(quarantine_path)
    # A load may have no clean or no bad rows, so the schemas are stated.
    stored_clean = spark.read.schema(clean.schema).parquet(clean_path)
    stored_bad = spark.read.schema(bad.schema).parquet(quarantine_path)
    counts = stored_clean.agg(F.lit("ok").alias("reason"), F.count(F.lit(1)).alias("rows")) \
        .unionByName(stored_bad.groupBy("reason").agg(F.sum("copies").cast("long").alias("rows")))
    return counts.where(F.col("rows") > 0)
