"""Versioned snapshot writes.

A job never overwrites the table it read: it writes the next snapshot of
each table under a fresh version folder and returns the paths, so a failed
or retried run leaves earlier snapshots untouched.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_version() -> str:
    return time.strftime("v%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def snapshot_path(root: str, table: str, version: str) -> str:
    return os.path.join(root, table, version)


def write_snapshot(df: DataFrame, root: str, table: str, version: str,
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as ``root/table/version`` (Parquet) and return the path."""
    path = snapshot_path(root, table, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_tables(root: str, version: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write several snapshots of one version; returns table -> path."""
    return {name: write_snapshot(df, root, name, version) for name, df in tables.items()}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (any Hadoop file system)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a completion marker) atomically enough for
    a single writer: the data of a step is written before its marker. An
    existing file is never replaced."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    text = reader.readLine()
    reader.close()
    return text
