"""Streaming load of raw feed events into a clean, date-partitioned table.

Each micro-batch classifies its rows with the same rules as the batch load
check.  A clean row is new only if no identical row (all columns, nulls
equal) is in the clean table from an earlier batch, so copies are repeats
however far apart they arrive.  Quarantined rows are stored once per reason
with their number of copies.  Outputs carry their batch id, and a replayed
batch adds only the rows that are missing, so a restart never writes a row
twice.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.plans.ingest import classify_rows
from eventpulse.session import cut_lineage, shuffle_partitions
from eventpulse.sources.sinks import append_batch, table_exists


class FeedIngester:
    """``foreachBatch`` handler writing clean and quarantine tables."""

    def __init__(self, spark: SparkSession, clean_path: str, quarantine_path: str, start, end,
                 actions: tuple[str, ...] | None):
        self.spark, self.clean_path, self.quarantine_path = spark, clean_path, quarantine_path
        self.start, self.end, self.actions = start, end, actions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        columns = batch.columns
        # Stored once: both tables are written from it.
        rows = cut_lineage(classify_rows(batch, self.start, self.end, self.actions)
                           .withColumn("date", F.to_date("time")), "classified-rows")
        rows = self.compare(rows, columns, batch_id)
        is_new = (F.col("reason") == "ok") & ~F.col("seen")
        # In ranges, a task writes its share of one or two dates and sorts no more than that.
        clean = rows.where(is_new).select(*columns, "date").repartitionByRange(
            shuffle_partitions(self.spark), "date", "user_id", "time")
        append_batch(clean, self.clean_path, batch_id, ("date",))
        # Each distinct row once per reason, with its number of copies.
        bad = rows.select(*columns, F.when(F.col("reason") == "ok", "repeat").otherwise(F.col("reason")).alias("reason"),
                          (F.col("copies") - F.when(is_new, 1).otherwise(0)).alias("copies"))
        append_batch(bad.where("copies > 0"), self.quarantine_path, batch_id)

    def compare(self, rows: DataFrame, columns: list[str], batch_id: int) -> DataFrame:
        """The batch's rows with ``seen``: whether the clean table has the same row from an earlier batch.

        Only rows of dates that an earlier batch has written can be there.  Events
        arrive nearly in order, so most rows are of new dates and are not compared.
        """
        unseen = rows.withColumn("seen", F.lit(False))
        if not table_exists(self.spark, self.clean_path):
            return unseen
        schema = T.StructType([*rows.select(*columns, "date").schema.fields, T.StructField("batch_id", T.LongType())])
        earlier = self.spark.read.schema(schema).parquet(self.clean_path).where(F.col("batch_id") < batch_id)
        is_ok = F.col("reason") == "ok"
        dates = [r[0] for r in rows.where(is_ok).select("date").distinct().join(
            earlier.select("date").distinct(), "date").collect()]
        if not dates:
            return unseen
        shared = is_ok & F.col("date").isin(dates)
        earlier = earlier.where(F.col("date").isin(dates)).select(*columns, "date", F.lit(True).alias("seen"))
        late = rows.where(shared)
        same = reduce(and_, [late[c].eqNullSafe(earlier[c]) for c in [*columns, "date"]])
        compared = late.join(earlier, same, "left").select(
            *[late[c] for c in late.columns], F.coalesce("seen", F.lit(False)).alias("seen"))
        return unseen.where(~shared).unionByName(cut_lineage(compared, "compared-rows"))
