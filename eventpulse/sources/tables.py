"""Declared schemas of the event tables and catalogs, and the readers.

Readers always pass a declared schema, so a file with a drifted type fails
loudly instead of silently changing a column, and Spark never samples files
to infer one.  Column selection and date predicates are applied directly on
the scan so that Parquet reads only the needed columns and row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("os", T.StringType()),
])

ALERTS_LOG_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("day_0_value", T.DoubleType()),
    T.StructField("day_1_value", T.DoubleType()),
    T.StructField("day_7_value", T.DoubleType()),
    T.StructField("day_1_diff", T.DoubleType()),
    T.StructField("day_7_diff", T.DoubleType()),
    T.StructField("slice", T.StringType()),
    T.StructField("group_level", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("is_alert", T.IntegerType()),
])

METRIC_CATALOG_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("scaled_baseline", T.BooleanType()),
    T.StructField("owner", T.StringType()),
    T.StructField("chart_total", T.StringType()),
    T.StructField("chart_sliced", T.StringType()),
])

MONITOR_CHECKS_SCHEMA = T.StructType([
    T.StructField("check_id", T.IntegerType()),
    T.StructField("slice", T.StringType()),
    T.StructField("group_level", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("cooldown_hours", T.IntegerType()),
    T.StructField("slice_owner", T.StringType()),
])

EXPERIMENTS_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("control_group", T.IntegerType()),
    T.StructField("treatment_group", T.IntegerType()),
])

MODEL_ROWS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.DoubleType()),
    T.StructField("in_subset", T.BooleanType()),
])

SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "alerts_log": ALERTS_LOG_SCHEMA,
    "metric_catalog": METRIC_CATALOG_SCHEMA,
    "monitor_checks": MONITOR_CHECKS_SCHEMA,
    "experiments": EXPERIMENTS_SCHEMA,
    "model_rows": MODEL_ROWS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def scan_events(spark: SparkSession, data_dir: str, table: str = "feed_actions",
                columns: list[str] | None = None,
                start: dt.date | str | None = None,
                end: dt.date | str | None = None) -> DataFrame:
    """Chosen columns of an event table for whole days ``start``..``end`` (inclusive).

    The bounds are written as a half-open range on the raw ``time`` column so
    that Parquet min/max statistics can skip row groups; rows with a null time
    fall outside any range.  Every stored row in range is kept as it is.
    """
    df = read_table(spark, data_dir, table)
    if start is not None:
        df = df.where(F.col("time") >= F.to_timestamp_ntz(F.lit(str(start))))
    if end is not None:
        next_day = F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz")
        df = df.where(F.col("time") < next_day)
    return df.select(*(columns or df.columns))


def register_event_views(spark: SparkSession, data_dir: str,
                         names: tuple[str, ...] = ("feed_actions", "message_actions", "alerts_log")) -> None:
    """Register the tables as temporary views under their own names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def sql_query(spark: SparkSession, data_dir: str, statement: str,
              args: dict | None = None) -> DataFrame:
    """Run an ad-hoc SQL statement over the event tables with named parameters.

    Parameters are bound by Spark (``:name`` markers), never pasted into the
    text, so user values cannot change the statement.
    """
    register_event_views(spark, data_dir)
    return spark.sql(statement, args=args or {})
