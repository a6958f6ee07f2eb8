"""Finding text of evaluation benchmarks in a corpus, by winnowing.

Winnowing keeps, of every ``window`` consecutive words, the n-gram with the
smallest hash. Texts that share ``window`` words therefore share a kept n-gram,
wherever the shared span begins, so no span of that length is missed.

1. *Fingerprints.* The kept n-grams of the benchmark go into a bit filter whose
   size follows their number, up to a fixed bound.
2. *Join.* Each document is read once. Kept n-grams that pass the filter are
   extended to all windows that they stand for, and these are joined with the
   windows of the benchmark on 128 bits of hash. What the filter lets through
   by chance ends here.
3. *Spans.* Windows that hit are merged into spans of words.

Items shorter than a window are windows of their own length. Winnowing promises
nothing for those, so every run of so many words is tested.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.tables import stored
from memberflow.llm.word_hashes import Spans, folded_blocks, sliding_min, word_hashes
from memberflow.session import broadcast_if_small

ANCHOR_WORDS = 5
FILTER_BITS_PER_ENTRY = 64
MAX_FILTER_BITS = 1 << 28       # 32 MB; beyond it more windows reach the join, which stays exact
_MAP_BITS = 1 << 15             # bits of one piece of Spark's bitmap functions

_WINDOWS = "struct<start:int,words:int,anchor:long,a:long,b:long>"


def _windows(words: np.ndarray, first: np.ndarray, window: int, short: list[int],
             passes: Callable[[np.ndarray], np.ndarray]) -> list[tuple[np.ndarray, ...]]:
    """(start, words, anchor, a, b) of all windows whose anchor ``passes``.
    ``first`` bounds the texts; ``short`` lists further window lengths, whose
    windows are anchored by themselves."""
    spans, again, n = Spans(words), Spans(words, seed=1), len(words)
    text_end = np.repeat(first[1:], np.diff(first))
    out = []

    def add(start: np.ndarray, size: int, anchor: np.ndarray) -> None:
        found = passes(anchor)
        start, anchor = start[found], anchor[found]
        out.append((start, np.full(len(start), size), anchor, spans.hash(start, start + size),
                    again.hash(start, start + size)))

    if n >= window:
        gram = min(ANCHOR_WORDS, window)
        at = np.arange(n - gram + 1)
        lowest = sliding_min(spans.hash(at, at + gram), window - gram + 1)
        start = np.flatnonzero(np.arange(len(lowest)) + window <= text_end[:len(lowest)])
        add(start, window, lowest[start])
    for size in short:
        start = np.flatnonzero(np.arange(n) + size <= text_end)
        add(start, size, spans.hash(start, start + size))
    return out


def _window_lists(first: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> pa.Array:
    """One list of windows per text, with starts counted from its first word."""
    start, size, anchor, a, b = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, int)] * 5
    order = np.argsort(start, kind="stable")
    start = start[order]
    text = np.searchsorted(first, start, side="right") - 1
    signed = lambda x: pa.array(x[order].astype(np.uint64).view(np.int64))
    values = pa.StructArray.from_arrays(
        [pa.array((start - first[text]).astype(np.int32)), pa.array(size[order].astype(np.int32)), signed(anchor),
         signed(a), signed(b)], names=["start", "words", "anchor", "a", "b"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first).astype(np.int32)), values)


def _scan(window: int, short: list[int], bits: np.ndarray | None, whole: bool = False,
          ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words and windows of each text. With ``whole``, a text shorter than a
    window is one window."""
    def passes(anchor: np.ndarray) -> np.ndarray:
        if bits is None:
            return np.ones(len(anchor), dtype=bool)
        at = anchor & np.uint64(len(bits) * 8 - 1)
        return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in folded_blocks(batch.column("text")):
                size = np.diff(block.first)
                words = word_hashes(block)
                found = _windows(words, block.first, window, short, passes)
                if whole:
                    one = np.flatnonzero((size > 0) & (size < window))
                    start, end = block.first[one], block.first[one + 1]
                    a = Spans(words).hash(start, end)
                    found.append((start, size[one], a, a, Spans(words, seed=1).hash(start, end)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.low, block.high - block.low), pa.array(size.astype(np.int64)),
                     _window_lists(block.first, found)], names=["id", "n_words", "windows"])
    return run


def _filter_bits(anchors: DataFrame) -> np.ndarray:
    """A bit for the lower end of every anchor."""
    size = _MAP_BITS
    while size < min(anchors.count() * FILTER_BITS_PER_ENTRY, MAX_FILTER_BITS):
        size *= 2
    bit = F.col("anchor").bitwiseAND(size - 1)
    pieces = (anchors.groupBy(F.floor(bit / _MAP_BITS).alias("piece"))
              .agg(F.bitmap_construct_agg(bit % _MAP_BITS).alias("bits")).collect())     # size / 8 bytes in all
    out = np.zeros((size // _MAP_BITS, _MAP_BITS // 8), dtype=np.uint8)
    for piece, bits in pieces:
        out[piece] = np.frombuffer(bits, dtype=np.uint8)
    return out.ravel()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans that the windows of each row cover; windows that touch merge."""
    for batch in batches:
        if not batch.num_rows:
            continue
        windows = batch.column("windows")
        size = np.diff(windows.offsets.to_numpy())
        start, words = (windows.flatten().field(k).to_numpy().astype(np.int64) for k in ("start", "words"))
        shift = np.repeat(np.arange(len(size)) << 32, size)     # keeps the rows apart
        order = np.argsort(start + shift, kind="stable")
        start = (start + shift)[order]
        end = np.maximum.accumulate(start + words[order])
        new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
        last = np.append(new[1:], len(start)) - 1
        low = (1 << 32) - 1
        spans = pa.StructArray.from_arrays([pa.array((start[new] & low).astype(np.int32)),
                                            pa.array((end[last] & low).astype(np.int32))], names=["start", "end"])
        at = np.searchsorted(start[new] >> 32, np.arange(len(size) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(pa.array(at), spans)],
                                         names=["row", "spans"])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                        text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, spans, items) for every row of ``docs``.

    A document hits an item when it holds ``window`` consecutive words of it, or
    the whole item if that has fewer words. ``spans`` are the runs of words so
    covered (start, end; counted from 0), ``n_hit`` is their length in all, and
    ``items`` the ids of the items as sorted strings. Words are runs of ASCII
    letters, digits and characters beyond ASCII, in lower case. Null and empty
    texts have no words. Every row counts by itself, also where ids repeat; items
    that share an id are listed once, and those without an id not at all, though
    their text is marked. Other columns are not read.
    """
    items = stored(benchmark.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
                   .mapInArrow(_scan(window, [], None, whole=True), f"id string, n_words long, windows array<{_WINDOWS}>")
                   .select("id", F.explode("windows").alias("w")).select("id", "w.words", "w.anchor", "w.a", "w.b"),
                   "benchmark-windows")
    short = sorted(r.words for r in items.where(F.col("words") < window).select("words").distinct().collect())
    bits = _filter_bits(items.select("anchor").distinct())
    scanned = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                     .mapInArrow(_scan(window, short, bits), f"id long, n_words long, windows array<{_WINDOWS}>")
                     .withColumn("row", F.monotonically_increasing_id()), "document-windows")

    key = ["words", "a", "b"]
    windows = scanned.select("row", F.explode("windows").alias("w")).select("row", "w.start", *(f"w.{k}" for k in key))
    hits = stored(windows.join(broadcast_if_small(items.select(*key).distinct(), 200_000), key), "benchmark-hits")
    spans = (hits.groupBy("row").agg(F.collect_list(F.struct("start", "words")).alias("windows"))
             .mapInArrow(_merge, "row long, spans array<struct<start:int,end:int>>"))
    # A window's items are looked up once per document, however often it occurs there.
    named = (hits.select("row", *key).distinct().join(items.select("id", *key).distinct(), key)
             .groupBy("row").agg(F.sort_array(F.collect_set("id")).alias("items")))
    out = scanned.select("id", "n_words", "row").join(spans, "row", "left").join(named, "row", "left")
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select(F.col("id").alias("doc_id"), "n_words", F.coalesce(length, F.lit(0)).alias("n_hit"),
                      F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items"))
