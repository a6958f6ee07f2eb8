"""Drawing documents that resemble a target corpus (importance resampling).

Texts are described by counts of hashed word n-grams. Each hash bucket gets a
gain, the logarithm of how much more often the target uses it than the documents
do, and a document's weight is the sum of its gains. Adding Gumbel noise to the
weights and taking the highest ones draws documents without replacement, with
probabilities in proportion to their importance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.gram_checksums import gram_checksums
from memberflow.llm.tables import numbered, stored
from memberflow.llm.word_hashes import folded_blocks

BUCKETS = 10_000
LONGEST = 3         # words per n-gram


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per bucket over all texts of a task."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for block in folded_blocks(batch.column("text")):
            for _, crc in gram_checksums(block, LONGEST):
                total += np.bincount(crc % BUCKETS, minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    rows = (docs.select(F.col(text_col).alias("text")).mapInArrow(_count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())        # a row per bucket at most
    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the two shares of each bucket, each with
    one n-gram added, rounded down."""
    in_target, in_corpus = int(target.sum()) + BUCKETS, int(corpus.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for t, s in zip(target.tolist(), corpus.tolist(), strict=True)], dtype=np.int64)


def _weigh(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, grams, weight = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
            for block in folded_blocks(batch.column("text")):
                here = slice(block.low, block.high)
                size = block.high - block.low
                words[here] = np.diff(block.first)
                for text, crc in gram_checksums(block, LONGEST):
                    grams[here] += np.bincount(text, minlength=size)
                    # Sums of whole numbers, exact in doubles.
                    weight[here] += np.bincount(text, weights=gains[crc % BUCKETS], minlength=size).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(grams), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"])
    return run


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                     id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``docs``.

    ``percent`` percent of the documents with at least ``min_words`` words are
    drawn, those with the highest ``score``, then the smallest id; ``rank``
    counts them from 1 and is null for all others. Words are runs of ASCII
    letters, digits and characters beyond ASCII, in lower case. Null and empty
    texts have no n-grams and weigh 0. The noise depends on id and seed only, so
    rows that repeat an id share it; null ids share theirs and come last among
    equal scores. An empty target is a corpus without n-grams. Other columns are
    not read.
    """
    gains = bucket_gains(bucket_counts(target, target_text_col), bucket_counts(docs, text_col))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    weighed = stored(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance)))), "weights")
    eligible = weighed.where(F.col("n_words") >= min_words)
    drawn = percent * eligible.count() // 100
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = numbered(eligible, *order)
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(weighed.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))))
