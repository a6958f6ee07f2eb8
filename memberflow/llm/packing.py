"""Packing tokenised documents into training sequences of even cost.

A piece of n tokens costs n for the linear layers plus a share of n squared for
attention, which stays within the piece. Pieces go, longest first, to the
cheapest sequence that still has room for them, so sequences end up alike in
work as well as in length. What fits nowhere whole is cut into the remaining
gaps. Each task packs its own documents in groups of a few million tokens:
nothing is shuffled, and memory depends on the group or the longest document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The vocabulary's own split of a text into words; it never backtracks over long runs.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
END_OF_TEXT = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 1
GROUP_TOKENS = 4_000_000
# Squared tokens that cost as much as one token's linear layers: six model widths (of 4,096).
QUADRATIC = 1 / (6 * 4096)

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@cache
def tokenizer(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary ``byte_bpe_50k`` in ``folder``."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def pack(lengths: np.ndarray, capacity: int, quadratic: float = QUADRATIC) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that place every token
    of documents with these ``lengths``, in as few sequences as hold them: all
    gaps together are shorter than one sequence."""
    full = lengths // capacity
    doc = np.repeat(np.arange(len(lengths)), full)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    pieces = [np.stack([doc, start, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), int)], axis=1)]

    rest = lengths - full * capacity
    n = -(-int(rest.sum()) // capacity)
    used, cost = np.zeros(n, dtype=np.int64), np.zeros(n)
    rows, uncut = [], []
    for i in np.argsort(-rest, kind="stable")[:np.count_nonzero(rest)].tolist():
        size = int(rest[i])
        to = int(np.where(used <= capacity - size, cost, np.inf).argmin())
        if used[to] > capacity - size:
            uncut.append(i)
            continue
        rows.append((i, full[i] * capacity, size, len(doc) + to, used[to]))
        used[to] += size
        cost[to] += size + quadratic * size * size
    gaps = iter(np.argsort(cost, kind="stable").tolist())
    to = next(gaps, 0)
    for i in uncut:
        at = int(full[i]) * capacity
        while at < lengths[i]:
            while used[to] == capacity:
                to = next(gaps)
            size = min(int(lengths[i]) - at, capacity - int(used[to]))
            rows.append((i, at, size, len(doc) + to, used[to]))
            used[to] += size
            at += size
    pieces.append(np.array(rows, dtype=np.int64).reshape(-1, 5))
    return np.concatenate(pieces)


def _pack(folder: str, capacity: int, quadratic: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [part.split()[0] for part in PIECES.split(", ")]

    def packed(ids: list, docs: list[np.ndarray], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.fromiter(map(len, docs), dtype=np.int64, count=len(docs))
        doc, start, length, sequence, offset = pack(lengths, capacity, quadratic).T
        parts = [docs[d][a:a + n].tobytes() for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
        columns = [pa.array(ids, pa.int64()).take(pa.array(doc)), start, length, lengths[doc], sequence + first_sequence,
                   offset, pa.array(parts, pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names), int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(folder).encode_to_numpy
        # Sequence numbers of one task never meet another's, and a repeated attempt gives the same ones.
        sequence = TaskContext.get().partitionId() << 40
        ids, docs, held, known = [], [], 0, {}
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                text = text.as_py() or ""
                if text not in known:       # copies are tokenised once in a group
                    known[text] = np.append(encode(text, allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                ids.append(doc_id.as_py())
                docs.append(known[text])
                held += len(docs[-1])
                if held >= GROUP_TOKENS:
                    out, n = packed(ids, docs, sequence)
                    yield out
                    sequence += n
                    ids, docs, held, known = [], [], 0, {}
        if docs:
            yield packed(ids, docs, sequence)[0]
    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, quadratic: float = QUADRATIC,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents: (doc_id, start, length, doc_tokens,
    sequence_id, offset, ids), ``ids`` as little-endian unsigned 32-bit numbers.

    A document's tokens end with id 1, so null and empty texts have one token.
    Every token lies in exactly one piece; the pieces of a sequence follow each
    other from offset 0 without gaps. The padding of a whole group of documents
    is less than one sequence. Each row counts as a document of its own, also
    where ids repeat or are null. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_pack(tokenizer_dir, capacity, quadratic), PIECES)
