"""Tables kept in a relational database, read and written over JDBC.

Reads are split on a numeric column so that executors fetch disjoint id
ranges in parallel; the declared schema of the table is applied afterwards
so that the jobs see the same types as from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.sources.tables import SCHEMAS


def read_jdbc_table(spark: SparkSession, url: str, name: str, partition_column: str = "id",
                    lower: int = 0, upper: int = 1_000_000_000, partitions: int = 64,
                    properties: dict | None = None, db_table: str | None = None) -> DataFrame:
    """Parallel typed scan of one of the site's tables from a database."""
    df = spark.read.jdbc(url, db_table or name, column=partition_column, lowerBound=lower,
                         upperBound=upper, numPartitions=partitions, properties=properties or {})
    schema = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc_table(df: DataFrame, url: str, db_table: str, mode: str = "append",
                     properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a database table in batches (``append``), or create the
    table and fail if it exists (``errorifexists``). Existing rows are never
    replaced: a new snapshot goes to a new table."""
    if mode not in ("append", "errorifexists"):
        raise ValueError("write_jdbc_table appends or creates; it never replaces a table")
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, db_table, mode=mode, properties=props)
