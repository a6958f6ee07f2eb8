"""Near-duplicate documents: a Jaccard similarity join on word n-grams.

MinHash signatures are cut into bands, and texts that agree in any band become
candidates. The number of bands and the rows in each follow from the wanted
recall at the threshold. Candidates that hang together are verified together on
their full n-gram sets: a task compares them in memory and reports how many
links each text has and one link that ties it to its class, never the pairs. So
a group of n near copies gives n rows, and no link is lost. Groups too large
for a task are split into blocks, and every two blocks meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.components import connected_components
from memberflow.llm.tables import stored, unnamed
from memberflow.llm.word_hashes import Block, Spans, blocks, mix, word_hashes
from memberflow.session import broadcast_if_small

MAX_HASHES = 320
# Bounds of one block of a group, two of which are compared in one task: its n-grams, and these times its texts.
BLOCK_GRAMS, BLOCK_WORK = 500_000, 20_000_000


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands, hence the fewest false candidates,
    that find pairs at the threshold with the wanted recall."""
    best = (max_hashes, 1)
    for rows in range(1, 65):
        bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


def _grams(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of a block, and where each text's begin. A text
    of fewer than ``n`` words has one gram that holds them all."""
    size = np.diff(block.first)
    at = np.arange(len(block.starts))
    end = np.repeat(block.first[1:], size)
    head = np.repeat(block.first[:-1], size)
    start = np.flatnonzero((at + n <= end) | (at == head))
    grams = Spans(word_hashes(block)).hash(start, np.minimum(start + n, end[start]))
    return grams, np.searchsorted(start, block.first)


def _sign(n: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    factors = (mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                grams, first = _grams(block, n)
                count = np.diff(first)
                some = np.flatnonzero(count)
                short = (grams >> np.uint64(32)).astype(np.uint32)
                keys = np.zeros((len(some), bands), dtype=np.uint64)
                for k, factor in enumerate(factors if len(some) else ()):
                    lowest = np.minimum.reduceat(short * factor, first[some])
                    keys[:, k // rows] = mix(keys[:, k // rows] + lowest + np.uint64(k + 1))
                offsets = np.zeros(len(count) + 1, dtype=np.int32)
                offsets[1:] = np.cumsum((count > 0) * bands)
                part = batch.slice(block.low, block.high - block.low)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("a"), part.column("b"), pa.array(count.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))],
                    names=["doc_id", "a", "b", "grams", "bands"])
    return run


def _gram_sets(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                grams, first = _grams(block, n)
                sets = [np.unique(grams[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
                part = batch.slice(block.low, block.high - block.low)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("grp", "parts", "node", "copies")] + [pa.array(sets, pa.list_(pa.int64()))],
                    names=["grp", "parts", "node", "copies", "grams"])
    return run


def similar_in_group(sets: list[np.ndarray], side: np.ndarray, copies: np.ndarray, threshold: float,
                     across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Compare sets with each other, or only those of different ``side`` if
    ``across``. Returns the copies linked to each set and, as one link per
    set, the index of a linked set that comes before it (or itself)."""
    if across and side.min() == side.max():     # the other block is empty
        return np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    side, weight = side[order], copies[order]
    values, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    begin = np.cumsum(size) - size
    links, lead = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
    inside = np.zeros(len(values), dtype=bool)

    def root(i: int) -> int:
        while lead[i] != i:
            lead[i] = lead[lead[i]]
            i = lead[i]
        return i

    for i in range(len(sets) - 1):
        # Sets are sorted by size; one more than 1/threshold times as large can't be similar enough.
        last = int(np.searchsorted(size, size[i] / threshold + 1e-9, side="right"))
        if last <= i + 1:
            continue
        own = codes[begin[i]:begin[i] + size[i]]
        inside[own] = True
        common = np.add.reduceat(inside[codes[begin[i + 1]:begin[last - 1] + size[last - 1]]].astype(np.int64),
                                 begin[i + 1:last] - begin[i + 1])
        inside[own] = False
        near = common >= threshold * (size[i] + size[i + 1:last] - common) - 1e-9
        if across:
            near &= side[i + 1:last] != side[i]
        found = np.flatnonzero(near) + i + 1
        links[i] += weight[found].sum()
        links[found] += weight[i]
        for j in found.tolist():
            a, b = root(i), root(j)
            lead[max(a, b)] = min(a, b)
    out_links, out_lead = np.empty_like(links), np.empty_like(lead)
    out_links[order], out_lead[order] = links, order[[root(i) for i in range(len(sets))]]
    return out_links, out_lead


def _verify(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")       # rows that repeat both id and text
        node = group["node"].to_numpy()
        links, lead = similar_in_group(group["grams"].tolist(), group["part"].to_numpy(), group["copies"].to_numpy(),
                                       threshold, across=group["x"].iat[0] != group["y"].iat[0])
        return pd.DataFrame({"node": node, "lead": node[lead], "links": links})
    return run


def near_duplicates(docs: DataFrame, threshold: float = 0.8, ngram: int = 5, recall: float = 0.999,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, class_id, n_links, text_hash) for every row of ``docs``;
    ``text_hash`` is the row's ``xxhash64(text)``.

    Two documents are linked when the Jaccard similarity of their sets of word
    ``ngram``-grams is at least ``threshold``; pairs at the threshold are found
    with probability ``recall``, closer ones with more. ``n_links`` counts the
    documents linked to a row, copies included. ``class_id`` is the smallest id
    among all documents connected by links, the row's own where it has none.
    Equal texts are always linked. A text of fewer words than ``ngram`` counts
    as one n-gram; null counts as empty, and empty texts are linked only to each
    other. Each row counts as a document, also where ids repeat. Other columns
    are not read.
    """
    bands, rows = choose_bands(threshold, recall)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                        F.xxhash64(text).alias("a"), F.hash(text).alias("b"))
    signed = keyed.mapInArrow(_sign(ngram, bands, rows), "doc_id long, a long, b int, grams long, bands array<long>")
    texts = stored(signed.groupBy("a", "b").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("grams").alias("grams"),
        F.first("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id()), "distinct-texts")

    keys = texts.select("node", F.posexplode("bands").alias("band", "key"))
    agreeing = (keys.groupBy("band", "key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                .where("low < high").select("band", "key", "low"))
    candidates = keys.join(agreeing, ["band", "key"]).select(F.col("node").alias("a"), F.col("low").alias("b"))
    groups = connected_components(candidates).withColumnRenamed("lead", "grp")

    members = texts.drop("bands").join(groups, "node")
    sizes = members.groupBy("grp").agg(F.ceil(F.greatest(
        F.sum("grams") / BLOCK_GRAMS, F.sqrt(F.sum("grams") * F.count(F.lit(1)) / BLOCK_WORK))).cast("int").alias("parts"))
    members = stored(members.join(sizes, "grp").select("a", "b", "first", "node", "grp", "parts", "copies"), "candidates")
    sets = (keyed.join(broadcast_if_small(members, 200_000), ["a", "b"]).where(F.col("doc_id").eqNullSafe(F.col("first")))
            .select("grp", "parts", "node", "copies", "text")
            .mapInArrow(_gram_sets(ngram), "grp long, parts int, node long, copies long, grams array<long>"))
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("x"), F.greatest("part", other).alias("y")))
    verified = stored(
        sets.withColumn("part", part).withColumn("m", F.explode(meetings))
        .select("grp", "m.x", "m.y", "node", "part", "copies", "grams")
        .groupBy("grp", "x", "y").applyInPandas(_verify(threshold), "node long, lead long, links long"), "verified")

    classes = connected_components(verified.select(F.col("node").alias("a"), F.col("lead").alias("b")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    known = (texts.select("a", "b", "node", "first", "copies").join(classes, "node", "left").join(links, "node", "left")
             .withColumn("lead", F.coalesce("lead", "node")))
    lowest = known.groupBy("lead").agg(F.min("first").alias("class_id"))
    result = known.join(lowest, "lead").select(
        "a", "b", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return keyed.select("doc_id", "a", "b").join(result, ["a", "b"]).select(
        "doc_id", "class_id", "n_links", F.col("a").alias("text_hash"))


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates of rows with smaller ids,
    with all columns. ``options`` are those of ``near_duplicates``."""
    dropped = (near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
               .where(~F.col("doc_id").eqNullSafe(F.col("class_id")))
               .select("doc_id", "text_hash"))
    rows, name = unnamed(docs)
    same = F.col(name[id_col]).eqNullSafe(F.col("doc_id")) & (
        F.xxhash64(F.coalesce(F.col(name[text_col]), F.lit(""))) == F.col("text_hash"))
    return (rows.join(broadcast_if_small(stored(dropped, "near-copies"), 200_000), same, "left_anti")
            .toDF(*docs.columns))
