"""What the streaming jobs share: reading a log as a stream, running it to the
end of what is there, and the rows that its micro-batches changed."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from memberflow.session import shared_root
from memberflow.sources import snapshots

# State is kept in RocksDB, so that it may outgrow an executor's memory. Counting
# its rows would add a lookup to every write.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_root(spark: SparkSession, name: str, source: str, root: str | None = None) -> str:
    """Folder for the checkpoint and results of a stream that reads ``source``.

    Without ``root`` the stream starts afresh, in a new folder below the shared
    one. With it the stream resumes where that folder's last run ended; a
    folder that holds the state of another source is refused.
    """
    if not root:
        root = os.path.join(shared_root(spark), "memberflow-streams", f"{name}-{uuid.uuid4().hex}")
    marker = os.path.join(root, "_SOURCE")
    if not snapshots.exists(spark, marker):
        snapshots.write_marker(spark, marker, source)
    elif (known := snapshots.read_marker(spark, marker)) != source:
        raise ValueError(f"{root} holds the state of a stream over {known}, not {source}")
    return root


def log_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log read as a stream of Parquet files (oldest first)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_as_glob(spark, path))


def _as_glob(spark: SparkSession, path: str) -> str:
    """A file stream reads folders; a single file is given as a glob that
    matches only itself."""
    fs, p = snapshots._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile() and path and path[-1] not in "*]":
        return path[:-1] + "[" + path[-1] + "]"
    return path


def run_to_end(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Apply everything that the source holds, then stop."""
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    query.awaitTermination()


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution inside the block. Spark turns it off in the session of a
    stream; without it every join and union of a micro-batch's own queries keeps all
    shuffle partitions, and their number multiplies."""
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def add_changes(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Append the rows that a micro-batch changed. A batch that runs again after a
    failure adds its rows again, which ``latest_changes`` sees as one."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(folder)


def latest_changes(spark: SparkSession, folder: str, schema: StructType, key: str,
                   below: int | None = None) -> DataFrame:
    """The newest row of each ``key``, of the batches before ``below`` if given."""
    if not snapshots.exists(spark, folder):
        # Known to be empty, so that joins with it cost nothing.
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).filter(F.lit(False))
    rows = spark.read.schema(StructType([*schema.fields]).add("batch_id", LongType())).parquet(folder)
    if below is not None:
        rows = rows.filter(F.col("batch_id") < below)
    newest = F.max(F.struct("batch_id", *[c for c in schema.names if c != key])).alias("r")
    return rows.groupBy(key).agg(newest).select(*[key if c == key else f"r.{c}" for c in schema.names])
