"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, one row per
distinct text seen so far. A new batch is first reduced to one row per digest.
A sort-merge anti-join with the index, which stays where it is, leaves the texts
that are new; these are kept and appended. Later batches therefore cost a scan
of 40 bytes per known text, whatever the texts' lengths were.

Each entry names the batch that brought it. A batch that runs again, because its
output was lost, passes over its own entries and keeps the same rows as before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.llm.tables import new_path, stored, unnamed

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def open_index(spark: SparkSession, path: str, buckets: int = 64) -> str:
    """Name of the index table kept at ``path``, which is created if it holds
    nothing yet. ``buckets`` has to stay the same over the life of an index;
    about one bucket per 10 million distinct texts keeps its files handy."""
    name = f"text_digests_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def text_digest(text: str) -> F.Column:
    """SHA-256 of a text without its ASCII white space; null counts as empty."""
    bare = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")
    return F.unhex(F.sha2(bare, 256))


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text",
                batch: str | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``docs``,
    whose new texts are added to the ``index`` table.

    Texts are equal when they differ in ASCII white space only. ``keep_id`` is
    the id that an earlier batch kept for the text, or else that of the row
    with the most characters, then the smallest id; null ids come last.
    ``group_size`` counts the rows of this batch with the text. Only one row is
    kept where rows repeat an id as well. Null and empty texts form one group.
    Other columns of ``docs`` are not read.

    ``batch`` names the batch. Running a batch again under its name gives the
    same result; by default the name is drawn from the ids and texts. Give names
    where the same rows may come again as a batch of their own.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), text_digest(text_col).alias("digest"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("chars"),
        F.monotonically_increasing_id().alias("row")), "batch-digests")
    if batch is None:
        batch = "-".join(map(str, rows.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("doc_id", "digest").cast("decimal(38,0)"))).first()))
    # Smallest first: most characters, then a known id, then the smallest one.
    order = F.struct((-F.col("chars")).alias("c"), F.col("doc_id").isNull().alias("n"), "doc_id", "row")
    groups = stored(rows.groupBy("digest").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size")),
                    "digest-groups")
    earlier = spark.table(index).where(~F.col("batch").eqNullSafe(batch)).select("digest", "keep_id")
    new = stored(groups.join(earlier, "digest", "left_anti").select(
        "digest", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")), "new-digests")
    old = stored(groups.join(earlier, "digest").select(
        "digest", "group_size", "keep_id", F.lit(None).cast("long").alias("keep_row")), "known-digests")
    append_new(new.select("digest", "keep_id"), index, batch)
    return (rows.join(new.unionByName(old), "digest")
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"), "digest"))


def distinct_texts(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text",
                   batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` that ``deduplicate`` keeps, with all columns. Of
    kept rows that repeat their id and text, one stays."""
    kept = (deduplicate(docs, index, id_col, text_col, batch).where("kept")
            .select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest")))
    rows, name = unnamed(docs)
    rows = rows.withColumn("digest", text_digest(name[text_col]))
    same = F.col(name[id_col]).eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    return (rows.join(kept, same, "left_semi").dropDuplicates([name[id_col], "digest"]).drop("digest")
            .toDF(*docs.columns))


def append_new(digests: DataFrame, index: str, batch: str) -> None:
    """Append the rows of ``digests`` (digest, keep_id) that the index lacks.
    Running it again after a failure adds nothing twice."""
    spark = digests.sparkSession
    fresh = digests.join(spark.table(index), "digest", "left_anti")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first().data_type)
    (fresh.repartition(buckets, "digest").select("digest", "keep_id", F.lit(batch).alias("batch"))
     .write.insertInto(index))
    spark.catalog.refreshTable(index)


def fresh_index(spark: SparkSession, buckets: int = 64) -> str:
    """An empty index in the shared folder."""
    return open_index(spark, new_path(spark, "digest-index"), buckets)
