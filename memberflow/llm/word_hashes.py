"""Word and n-gram hashes of whole Arrow string columns, computed with numpy.

A word is a run of bytes other than the six ASCII white-space characters.
Texts are worked through in blocks of about a megabyte, so memory depends on
the longest single text, not on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_NO_LETTER = np.zeros(256, dtype=bool)
_NO_LETTER[:128] = [not chr(c).isalnum() for c in range(128)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_powers: dict[str, np.ndarray] = {}


def _power_table(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base ("up") or of its inverse ("down"),
    modulo 2**64; the table is kept and doubled when it is too short."""
    table = _powers.get(kind)
    if table is None or len(table) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, BLOCK_BYTES + 1) * (1 if table is None else 2), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.cumprod(steps)
    return table


@dataclass
class Block:
    """Some consecutive texts of one column. ``first[i]`` is the index of the
    first word of text ``i``; one more entry closes the last text."""
    low: int
    high: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """Index (within the block) of the text that holds each word."""
        return np.searchsorted(self.first, words, side="right") - 1


def blocks(column: pa.Array, separators: np.ndarray = _IS_SPACE, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks and find the words of each. Null texts
    count as empty. ``separators`` marks the byte values between words."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + block_bytes, side="right")) - 1)
        at = offsets[low:high + 1] - offsets[low]
        part = data[offsets[low]:offsets[high]]
        inside = ~separators[part]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        edges = at[(at > 0) & (at < len(part))]
        begins[edges] = inside[edges]
        finishes[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(begins)
        yield Block(low, high, part, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, at))
        low = high


def folded_blocks(column: pa.Array) -> Iterator[Block]:
    """As ``blocks``, with A-Z in lower case and words of ASCII letters, digits
    and all characters beyond ASCII."""
    for block in blocks(column, separators=_NO_LETTER):
        yield replace(block, data=_LOWER[block.data])


def word_hashes(block: Block) -> np.ndarray:
    """A 64-bit hash of every word of a block; equal words hash equally in
    every block, task and run."""
    out = np.empty(len(block.starts), dtype=np.uint64)
    low = 0
    while low < len(out):
        base = block.starts[low]
        high = max(low + 1, int(np.searchsorted(block.ends, base + BLOCK_BYTES, side="right")))
        part = block.data[base:block.ends[high - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _power_table("up", len(part))[:len(part)], out=sums[1:])
        a, b = block.starts[low:high] - base, block.ends[low:high] - base
        out[low:high] = mix((sums[b] - sums[a]) * _power_table("down", len(part) + 1)[a])
        low = high
    return out


class Spans:
    """Hashes of arbitrary runs of words, from prefix sums over the words."""

    def __init__(self, words: np.ndarray, seed: int = 0):
        if seed:
            words = mix(words + _U(seed))
        n = len(words)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(words * _power_table("up", n + 1)[:n], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _power_table("down", len(self.sums))[start])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbours, by doubling."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:len(out) - step], out[step:])
        have += step
    return out
