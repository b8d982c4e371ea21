"""Sinks: report tables, CSV exports and the append-only alert log."""

from __future__ import annotations

import time
import uuid
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.session import run_folder
from eventpulse.sources.tables import ALERTS_LOG_SCHEMA

ALERT_LOG_KEY = ["time", "slice", "group_level", "metric"]
EXPORTS_SCHEMA = "name string, path string, finished long"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the table as stored.

    An existing table is never replaced; writing to its path is an error.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_batch(rows: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Append the rows of one stream batch to a table, marked by a ``batch_id`` column.

    A batch that is replayed after a stop has the same rows again: those that the
    earlier attempt stored are skipped, so nothing is stored twice or replaced.
    Otherwise the rows are computed once only.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if table_exists(spark, path):
        held = spark.read.schema(rows.schema).parquet(path).where(F.col("batch_id") == batch_id)
        if not held.isEmpty():
            same = reduce(and_, [rows[c].eqNullSafe(held[c]) for c in rows.columns])
            rows = rows.join(held, same, "left_anti")
    rows.write.mode("append").partitionBy(*partition_by, "batch_id").parquet(path)


def export_csv(report: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write a small report as one CSV file with a header row and no index column.

    ``path`` must be new: an earlier export is never replaced.  Reports are
    bounded by their period (one row per day), so writing them as a single file
    for spreadsheet users costs nothing.
    """
    out = report.select(*(columns or report.columns))
    (out.coalesce(1).write
        .option("header", True).option("nullValue", "").option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path))


def publish_export(report: DataFrame, root: str, name: str, columns: list[str] | None = None) -> None:
    """Export a report under ``root`` and note it as the newest export called ``name``.

    Every export is a folder of its own and stays.  The note is added to a small
    table once the export is complete, so readers never see half of one.
    """
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    export_csv(report, path, columns)
    report.sparkSession.createDataFrame([(name, path, time.time_ns())], EXPORTS_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{root}/exports")


def latest_export(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """The newest complete export called ``name``, every column as text."""
    notes = spark.read.schema(EXPORTS_SCHEMA).parquet(f"{root}/exports").where(F.col("name") == name)
    newest = notes.agg(F.max_by("path", F.struct("finished", "path"))).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no export {name} in {root}")
    return read_csv_as_text(spark, newest, columns)


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.option("header", True).schema(schema).csv(path)


def as_alert_log_rows(checks: DataFrame) -> DataFrame:
    """Project check rows onto the alert-log columns; missing numbers are written as 0."""
    numbers = ["day_0_value", "day_1_value", "day_7_value", "day_1_diff", "day_7_diff"]
    cols = []
    for field in ALERTS_LOG_SCHEMA.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in numbers:
            c = F.coalesce(c, F.lit(0.0))
        if field.name == "is_alert":
            c = F.coalesce(c, F.lit(0))
        cols.append(c.alias(field.name))
    return checks.select(*cols)


def append_alert_log(checks: DataFrame, log_path: str) -> DataFrame:
    """Append check rows to the stored log, skipping any key already logged.

    The key is ``(time, slice, group_level, metric)``: a rerun or a restart
    after a partial run adds nothing twice, and rows already in the log
    (repeats included) are never rewritten.  Returns the rows written.

    Runs may overlap.  An append is one file with the next number, published
    only if no other run has taken that number meanwhile; if one has, the keys
    are compared with the log again.  So a key is added by one run alone, and a
    run that stops midway has added all of its rows or none.
    """
    spark = checks.sparkSession
    rows = as_alert_log_rows(checks).dropDuplicates(ALERT_LOG_KEY)
    folder, fs = _path(spark, log_path)
    fs.mkdirs(folder)
    while True:
        appended = [status.getPath().getName() for status in fs.globStatus(_path(spark, f"{log_path}/append-*.parquet")[0])]
        number = max((int(name.split("-")[1].split(".")[0]) for name in appended), default=0) + 1
        logged = spark.read.schema(ALERTS_LOG_SCHEMA).parquet(log_path).select(*ALERT_LOG_KEY)
        stage = run_folder(spark, "alert-log-stage")
        rows.join(logged, ALERT_LOG_KEY, "left_anti").coalesce(1).write.parquet(stage)
        rows = spark.read.schema(ALERTS_LOG_SCHEMA).parquet(stage)
        if rows.isEmpty():
            return rows
        file = fs.globStatus(_path(spark, f"{stage}/part-*.parquet")[0])[0].getPath()
        if publish_once(spark, file.toString(), f"{log_path}/append-{number:08}.parquet"):
            return spark.read.schema(ALERTS_LOG_SCHEMA).parquet(f"{log_path}/append-{number:08}.parquet")


def publish_once(spark: SparkSession, file: str, target: str) -> bool:
    """Give a complete file its final name unless that is taken; true for exactly one of all callers that try."""
    source, fs = _path(spark, file)
    if fs.getUri().getScheme() != "file":
        return fs.rename(source, _path(spark, target)[0])
    # A local rename would replace the other file; a link can't.
    java = spark.sparkContext._jvm.java
    places = [java.io.File(_path(spark, p)[0].toUri().getPath()).toPath() for p in (target, file)]
    try:
        java.nio.file.Files.createLink(*places)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if a Parquet table (file or folder) exists at ``path``."""
    hpath, fs = _path(spark, path)
    return fs.exists(hpath)


def _path(spark: SparkSession, path: str) -> tuple:
    """The path and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
