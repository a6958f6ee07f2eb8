"""Removal of passages that occur earlier in a corpus (substring dedup).

Seed and extend, without pairing copies with each other:

1. *Seeds.* Winnowing picks, in every window of ``window`` words, the n-gram
   with the smallest hash as the window's anchor. Equal windows have equal
   anchors, and only about one word in seven starts one.
2. *Extend.* Each anchor is extended to both sides over all windows it stands
   for. Sorting the extended anchors puts equal ones side by side: every
   later copy of the same extent is a repeat as a whole.
3. Where one anchor has several extents (the edges of a repeated passage), the
   first of each extent is cut into its windows, which are compared one by one.
4. *Maximal repeats.* Overlapping repeats of a document merge, and the words
   they cover are removed.

The sort is by range, so an anchor or passage shared by a third of all
documents is spread over many tasks. A range can start or end inside a group
of copies; the extents at such edges go through step 3, which is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.tables import stored
from memberflow.llm.word_hashes import Spans, blocks, mix, sliding_min, word_hashes

# Words per anchor. Longer anchors repeat less by chance, shorter ones are
# sparser: one is kept about every (window - ANCHOR_WORDS + 2) / 2 words.
ANCHOR_WORDS = 8

_ANCHORS = "anchor long, extent long, doc long, version int, start int, windows int"
_MARKS = "doc long, version int, start int, windows int, repeated boolean"
_WINDOWS = "hash_a long, hash_b long, doc long, version int, start int"


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    names = [part.split()[0] for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _anchors(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    gram = min(ANCHOR_WORDS, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc").to_numpy(zero_copy_only=False)
            version = batch.column("version").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                words = word_hashes(block)
                n = len(words)
                if n < window:
                    continue
                spans = Spans(words)
                at = np.arange(n - gram + 1)
                order = (spans.hash(at, at + gram) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
                lowest = sliding_min(order, window - gram + 1)
                text_end = np.repeat(block.first[1:], np.diff(block.first))[:len(lowest)]
                starts = np.flatnonzero(np.arange(len(lowest)) + window <= text_end)
                if not len(starts):
                    continue
                anchor = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
                first = starts[new]
                count = np.diff(np.append(new, len(starts)))
                anchor = anchor[new]
                extent = spans.hash(first, first + count - 1 + window)
                extent = mix(extent + (anchor - first + 1).astype(np.uint64))
                text = block.text_of(first)
                yield _batch(_ANCHORS, _signed(spans.hash(anchor, anchor + gram)), _signed(extent),
                             doc[block.low + text], version[block.low + text],
                             (first - block.first[text]).astype(np.int32), count.astype(np.int32))
    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over anchors sorted by (anchor, extent, doc, version, start): marks
    every later copy of an extent as repeated, and passes on the first copy
    of an extent whose anchor also has another extent. Keeps one row between
    batches."""
    names = [part.split()[0] for part in _ANCHORS.split(", ")]
    held = None          # first row of the extent that is still open
    held_near = True     # whether an extent before it has the same anchor, or may have
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
        if held is not None:
            cols = [np.concatenate([h, c]) for h, c in zip(held, cols, strict=True)]
        anchor, extent, doc, version, start, windows = cols
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (extent[1:] != extent[:-1])])
        firsts = np.flatnonzero(new)
        lead = firsts[np.cumsum(new) - 1]
        repeated = (doc != doc[lead]) | (version != version[lead]) | (start != start[lead])
        same = anchor[firsts[1:]] == anchor[firsts[:-1]]
        near = np.concatenate([[held_near], same])
        near[:-1] |= same
        go_on = firsts[:-1][near[:-1]]
        take = np.concatenate([np.flatnonzero(repeated), go_on])
        if len(take):
            yield _batch(_MARKS, doc[take], version[take], start[take], windows[take],
                         np.arange(len(take)) < len(take) - len(go_on))
        held, held_near = [c[firsts[-1]:firsts[-1] + 1] for c in cols], bool(near[-1])
    if held is not None:
        yield _batch(_MARKS, *held[2:], np.array([False]))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row index and value of every entry of a list column."""
    sizes = np.diff(column.offsets.to_numpy())
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False)


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of the single windows that the marks of each text stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc").to_numpy(zero_copy_only=False)
            version = batch.column("version").to_numpy(zero_copy_only=False)
            row, start = _flat(batch.column("starts"))
            _, windows = _flat(batch.column("counts"))
            for block in blocks(batch.column("text")):
                words = word_hashes(block)
                a, b = np.searchsorted(row, [block.low, block.high])
                text = np.repeat(row[a:b], windows[a:b])
                inner = np.arange(len(text)) - np.repeat(np.cumsum(windows[a:b]) - windows[a:b], windows[a:b])
                own = np.repeat(start[a:b], windows[a:b]) + inner
                at = own + block.first[text - block.low]
                if len(at):
                    yield _batch(_WINDOWS, _signed(Spans(words).hash(at, at + window)),
                                 _signed(Spans(words, seed=1).hash(at, at + window)),
                                 doc[text], version[text], own.astype(np.int32))
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text outside its marked runs, joined by one space."""
    for batch in batches:
        size, removed, kept = [], [], []
        texts, starts, ends = (batch.column(n) for n in ("text", "starts", "ends"))
        for i in range(batch.num_rows):
            words = (texts[i].as_py() or b"").split()
            size.append(len(words))
            if starts[i].is_valid:
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edge, starts[i].values.to_numpy(), 1)
                np.add.at(edge, ends[i].values.to_numpy(), -1)
                stay = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
                words = [words[k] for k in stay.tolist()]
            removed.append(size[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs``.

    A word goes when it lies in a run of ``window`` words that also starts
    earlier: in a document with a smaller id, or earlier in the same one. Null
    ids come first. Null and empty texts have no words and keep an empty text.
    Rows that share both id and text are one document and get the same result;
    rows that share only the id are told apart by a hash of their text, which
    also orders them. Other columns of ``docs`` are not read.
    """
    keyed = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("doc"),
        F.hash(text_col).alias("version"), F.col(text_col).alias("text"))
    texts = keyed.select("doc", "version", "text")
    anchors = texts.mapInArrow(_anchors(window), _ANCHORS)
    order = ["anchor", "extent", "doc", "version", "start"]
    marks = stored(anchors.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_settle, _MARKS),
                   "passage-marks")

    open_marks = (marks.where(~F.col("repeated")).groupBy("doc", "version")
                  .agg(F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("m"))
                  .select("doc", "version", F.col("m.start").alias("starts"), F.col("m.windows").alias("counts")))
    windows = stored(texts.join(open_marks, ["doc", "version"]).mapInArrow(_cut(window), _WINDOWS),
                     "passage-windows")
    hashes = ["hash_a", "hash_b"]
    place = F.struct("doc", "version", "start")
    earliest = (windows.groupBy(*hashes).agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first != last").select(*hashes, "first"))
    later = windows.join(earliest, hashes).where(place != F.col("first"))

    runs = (marks.where("repeated").select("doc", "version", "start", "windows")
            .unionByName(later.select("doc", "version", "start", F.lit(1).alias("windows")))
            .groupBy("doc", "version").agg(F.collect_list(F.struct("start", "windows")).alias("m"))
            .select("doc", "version", F.col("m.start").alias("starts"),
                    F.transform("m", lambda x: x["start"] + x["windows"] + (window - 1)).alias("ends")))
    return (keyed.join(runs, ["doc", "version"], "left")
            .select("id", F.col("text").cast("binary").alias("text"), "starts", "ends")
            .mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept_text string"))
