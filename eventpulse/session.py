"""Spark session helpers and run-scoped output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streams keep days of per-user window state (allowed lateness); RocksDB
    # keeps it on local disk with checkpointed changes instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Stored bytes of events that one task groups: about half a million events.
PARTITION_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "eventpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC session zone.

    Event times are stored without a zone, so the session zone only matters
    for the streaming jobs, which convert them to TIMESTAMP for watermarks.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions the session's shuffles have."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(rows: DataFrame) -> int:
    """How many partitions to deal the rows of stored event tables over.

    As many as the session's shuffles have, and more where the files are large, so
    that a partition's share stays the same however much is stored.
    """
    spark = rows.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in rows.inputFiles()]
    stored = sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)
    return max(shuffle_partitions(spark), -(-stored // PARTITION_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  When
    it is unset and Spark runs in local mode (tests, notebooks) a fresh local
    folder is created and registered; on a cluster an unset value is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="eventpulse-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint root.

    Each call returns a path that did not exist before, so jobs never write
    over (or remove) data they did not create.
    """
    return f"{checkpoint_root(spark)}/eventpulse/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, name: str = "stage"):
    """Materialise ``df`` as a Parquet table in the checkpoint folder and read it back.

    Later stages then start from stored files instead of recomputing the plan,
    and the files live in shared storage, so they survive the loss of an
    executor.  (A reliable ``DataFrame.checkpoint`` would compute the plan twice:
    once to count it and once more to write it.)
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
