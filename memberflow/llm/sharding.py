"""A uniform shuffle of a table into shards of exactly equal row counts.

The rows of every block are put in random order. How many of them go to each
shard is drawn beforehand from the multivariate hypergeometric distribution,
which is what a shuffle of the whole table would give, so every shard gets its
exact size and no shard has to be rebalanced. After the exchange the rows of
each shard are put in random order again.

The draw deals the numbers 0 to rows - 1 by a keyed permutation and counts, block
by block, where they land. Blocks are dealt side by side, in tasks, and the law
is the same at every size.

All randomness comes from hashes of the rows and a seed: a task that runs again
after an executor is lost sends every row to the same place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberflow.llm.tables import stored
from memberflow.llm.word_hashes import mix

# What one task puts in order, whichever is reached first.
BLOCK_ROWS, BLOCK_BYTES = 500_000, 64 << 20
ROUNDS = 8
DEALT = 1 << 16     # numbers dealt at once


def permuted(x: np.ndarray, total: int, seed: int) -> np.ndarray:
    """The places of the numbers ``x`` in a permutation of 0 to total - 1: a
    Feistel network over the next even number of bits, applied again to what
    lands outside."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed], dtype=np.int64).view(np.uint64)) * np.uint64(ROUNDS + 1))
    out = x.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for key in keys:
            left, right = right, left ^ (mix(right + key) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def _deal(total: int, shards: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    ends = np.cumsum(sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for first, rows in zip(batch.column("first").to_pylist(), batch.column("rows").to_pylist(), strict=True):
                sent = np.zeros(shards, dtype=np.int64)
                for at in range(first, first + rows, DEALT):
                    places = permuted(np.arange(at, min(at + DEALT, first + rows)), total, seed)
                    sent += np.bincount(np.searchsorted(ends, places, side="right"), minlength=shards)
                counts.append(np.cumsum(sent))
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(counts, pa.list_(pa.int64()))],
                                             names=["block", "ends"])
    return run


def communication_matrix(spark: SparkSession, block_rows: list[int], shards: int, seed: int = 0) -> DataFrame:
    """(block, ends): the rows that each block sends to each shard, summed up
    from the first shard on. Over all blocks, shard sizes are at most one apart."""
    firsts = np.cumsum([0, *block_rows])
    blocks = spark.createDataFrame([(i, int(firsts[i]), n) for i, n in enumerate(block_rows)],
                                   "block int, first long, rows long")
    return blocks.repartition(min(len(block_rows), 1 + int(firsts[-1]) // BLOCK_ROWS), "block").mapInArrow(
        _deal(int(firsts[-1]), shards, seed), "block int, ends array<long>")


def shard_documents(docs: DataFrame, shards: int = 40, seed: int = 0, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``shard`` (0 to shards - 1) and ``slot``,
    the row's place in its shard, without gaps from 0.

    Shard sizes differ by one row at most. Which shard and slot a row gets
    depends on its values, the seed and the other rows. Rows that are equal in
    all columns share a block but are placed separately. Nulls are ordinary values.
    Columns of ``docs`` named shard or slot are replaced.
    """
    spark = docs.sparkSession
    rest = [F.to_json(F.struct(F.col(f"`{c}`"))) if "map<" in kind else F.col(f"`{c}`")      # maps have no hash
            for c, kind in docs.dtypes if c not in (id_col, text_col)]
    chance = lambda step: F.xxhash64(F.lit(f"{seed} {step}"), F.col(id_col), F.col(text_col), *rest)
    # Blocks take rows by hash, so their membership doesn't depend on how the input is split.
    n, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()
    n_blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // BLOCK_ROWS, size // BLOCK_BYTES)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), chance("block").alias("a"),
                       chance("exchange").alias("b"), chance("shard").alias("c"))
    block = F.pmod("a", F.lit(n_blocks)).cast("int")
    counts = dict(rows.groupBy(block.alias("block")).count().collect())     # one number per block
    # One short row per block, far fewer than the table has rows.
    ends = stored(communication_matrix(spark, [counts.get(i, 0) for i in range(n_blocks)], shards, seed), "shard-counts")
    place = F.row_number().over(Window.partitionBy("block").orderBy("b"))
    sent = (rows.withColumn("block", block).withColumn("place", place).join(F.broadcast(ends), "block")
            .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place")))))

    # A shard is ordered in parts of random rows, one after the other.
    parts = max(1, n // shards // BLOCK_ROWS, size // shards // BLOCK_BYTES)
    part: Column = F.pmod("c", F.lit(parts)).cast("int")
    sizes = sent.groupBy("shard", part.alias("part")).count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    slot = F.row_number().over(Window.partitionBy("shard", "part").orderBy(F.xxhash64("c", "b"))) - 1
    return (sent.withColumn("part", part).withColumn("slot", slot)
            .join(F.broadcast(sizes.select("shard", "part", before.alias("before"))), ["shard", "part"])
            .select(*(F.col(f"row.`{c}`") for c in docs.columns if c not in ("shard", "slot")), "shard",
                    (F.col("slot") + F.col("before")).alias("slot")))
