"""Stream readers, event-time conversion, the end-of-input marker and a runner.

Event tables store zone-less timestamps, while watermarks need TIMESTAMP
values.  ``event_instant`` maps a wall-clock time to the instant with the same
UTC wall clock (arithmetic, no session-zone dependence) and ``wall_clock``
maps it back, so 15-minute and daily windows line up with the stored clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventpulse.functions.columns import epoch_micros, from_epoch_micros
from eventpulse.session import DEFAULT_CONF, shuffle_partitions
from eventpulse.sources.tables import SCHEMAS, table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# A stream may start before all executors are there.
LEAST_STATE_PARTITIONS = 24
MARKER_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
])


def event_instant(time: str | Column) -> Column:
    """TIMESTAMP with the same UTC wall clock as a zone-less ``time``."""
    return F.timestamp_micros(epoch_micros(time))


def wall_clock(instant: str | Column) -> Column:
    """Zone-less timestamp of an instant's UTC wall clock (inverse of ``event_instant``)."""
    i = F.col(instant) if isinstance(instant, str) else instant
    return from_epoch_micros(F.unix_micros(i))


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or a folder.

    The file source lists a folder; a single file is addressed through a glob
    that matches exactly that file.
    """
    return f"{path[:-1]}[{path[-1]}]" if path.endswith(".parquet") else path


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      batch_bytes: int = 256 << 20) -> DataFrame:
    """A table read as a stream in file order, with its declared schema.

    A batch takes files up to ``batch_bytes`` (one at least): every batch has
    fixed costs, so their number must follow the data and not the file count.
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(stream_path(table_path(data_dir, name))))


class EndMarker:
    """End-of-input signal for event-time streams.

    Appending one marker row, later than the span by more than the allowed
    lateness, advances the watermark past every window of the span, so the next
    run emits all of them.  Events after the span are still accepted, so the
    same checkpoint can go on with the next one.  Marker rows count nothing and
    are filtered from the output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        empty = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in MARKER_SCHEMA]).limit(0)
        empty.write.mode("append").parquet(folder)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(MARKER_SCHEMA).parquet(self.folder)

    def close(self, end, lateness: str) -> None:
        """Close all windows that end by ``end`` (a zone-less time), given the streams' lateness."""
        after = F.lit(str(end)).cast("timestamp_ntz") + F.expr(f"INTERVAL {lateness}") + F.expr("INTERVAL 1 SECOND")
        row = self.spark.range(1).select(event_instant(after).alias("event_time"),
                                         F.lit(-1).cast("long").alias("user_id"))
        row.write.mode("append").parquet(self.folder)


def with_watermark(events: DataFrame, marker: DataFrame, lateness: str) -> DataFrame:
    """One source's events and the end marker under a watermark of their own.

    Sources are marked before they are united: the stream's watermark is then
    that of the slowest source, so none loses rows because another is ahead.
    """
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in events.schema.fields
              if f.name not in marker.columns]
    return events.unionByName(marker.select("*", *absent)).withWatermark("event_time", lateness)


def run_available(df: DataFrame, sink_path: str, checkpoint: str, output_mode: str = "append",
                  partition_by: list[str] | None = None) -> None:
    """Process everything available now into a Parquet sink, exactly once per checkpoint."""
    writer = df.writeStream.format("parquet").option("path", sink_path).outputMode(output_mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _run(df.sparkSession, writer, checkpoint)


def run_batches(df: DataFrame, handler, checkpoint: str, keeps_state: bool = True) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``.

    Without state (no windows, no grouping before the handler) the batches have the
    session's own shuffle partitions.
    """
    _run(df.sparkSession, df.writeStream.foreachBatch(handler), checkpoint, keeps_state)


def _run(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, keeps_state: bool = True) -> None:
    """Run a stream over all available input; one that keeps state has the settings of ``state_settings``.

    A query takes the settings over when it starts (one that goes on keeps the
    store and the partitions of its checkpoint), so the session's are put back at once.
    """
    settings = state_settings(spark) if keeps_state else {}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    query.awaitTermination()


def state_settings(spark: SparkSession) -> dict[str, str]:
    """How a stream that starts keeps its state.

    Days of per-user windows don't fit the heap, where Spark keeps state by
    default, so they lie on local disk.  Every batch opens and saves every
    partition of the state, empty ones too, so their number follows the cores
    and is no larger than that of the session's shuffles.
    """
    partitions = max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.shuffle.partitions": str(min(shuffle_partitions(spark), partitions))}
    if spark.conf.get(STATE_STORE).endswith("HDFSBackedStateStoreProvider"):
        settings[STATE_STORE] = DEFAULT_CONF[STATE_STORE]
    return settings
