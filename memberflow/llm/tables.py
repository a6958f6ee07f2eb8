"""Intermediate results kept as Parquet tables in the cluster's shared folder.

A written table cuts the lineage of a multi-step job and survives the loss of
any executor, and unlike a persisted one it takes no executor memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberflow.session import checkpoint_root


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or a folder in the warehouse where the
    session names none."""
    return (checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir") + "/work").rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: Column | str, name: str = "rank") -> DataFrame:
    """``df`` with the place of each row in the given order, from 1, as column
    ``name``. Rows are sorted by range, so no task holds them all."""
    placed = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33)      # the upper bits are the partition, the lower ones the place in it
    sizes = placed.groupBy(part.alias("_part")).count()     # one row per partition
    before = sizes.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_part", "_at", "_before"))


def unnamed(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns called c0, c1, ..., which clash with nothing, and
    the new name of each. ``toDF(*df.columns)`` undoes it."""
    names = [f"c{i}" for i in range(len(df.columns))]
    return df.toDF(*names), dict(zip(df.columns, names, strict=True))
