"""CRC-32 checksums of all word n-grams of a text, without reading any n-gram.

Each text is brought to its words with one space between them and scanned once,
which gives the running CRC at every byte. CRCs are linear over GF(2): shifting
the running CRC at an n-gram's start by the n-gram's length and cancelling it
from the one at its end leaves the checksum of the n-gram itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from memberflow.llm.word_hashes import Block

POLYNOMIAL = 0xEDB88320     # that of zlib.crc32, lowest power first
_ONES = np.uint32(0xFFFFFFFF)
_DIGIT_BITS = 6             # lengths are shifted by digits of base 64
COLUMNS = 256               # bytes scanned one after the other; all rows of so many bytes are scanned side by side

_STEP = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _STEP = np.where(_STEP & 1, (_STEP >> 1) ^ np.uint32(POLYNOMIAL), _STEP >> 1)
_shifts: list[np.ndarray] = []


def _apply(table: np.ndarray, crc: np.ndarray, row: np.ndarray | int = 0) -> np.ndarray:
    """Look the four bytes of each CRC up in row ``row`` of a shift table."""
    at = (np.asarray(row, dtype=np.uint32) << np.uint32(10)) | (crc & np.uint32(255))
    out = table[at]
    for k in (1, 2, 3):
        at = (np.asarray(row, dtype=np.uint32) << np.uint32(10)) | np.uint32(k << 8) | (
            (crc >> np.uint32(8 * k)) & np.uint32(255))
        out ^= table[at]
    return out


def _shift_table(digit: int) -> np.ndarray:
    """What 0 to 63 times 64**digit zero bytes turn each byte of a CRC into."""
    while len(_shifts) <= digit:
        plain = (np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * np.uint32(8))[:, None]).ravel()
        if _shifts:             # one step is 64 steps of the table before
            one = _apply(_shifts[-1], _apply(_shifts[-1], plain, 63), 1)
        else:
            one = _STEP[plain & np.uint32(255)] ^ (plain >> np.uint32(8))
        rows = [plain]
        for _ in range((1 << _DIGIT_BITS) - 1):
            rows.append(_apply(one, rows[-1]))
        _shifts.append(np.concatenate(rows))
    return _shifts[digit]


def shifted(crc: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """The CRCs after ``zeros`` more zero bytes each."""
    out = _apply(_shift_table(0), crc, zeros & 63)
    digit, rest = 1, zeros >> _DIGIT_BITS
    while (some := np.flatnonzero(rest)).size:
        out[some] = _apply(_shift_table(digit), out[some], rest[some] & 63)
        digit, rest = digit + 1, rest >> _DIGIT_BITS
    return out


def running_crcs(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """CRC register, from 0, after the first ``at`` bytes of ``data``."""
    rows = len(data) // COLUMNS + 1
    grid = np.zeros(rows * COLUMNS, dtype=np.uint8)
    grid[:len(data)] = data
    grid = np.ascontiguousarray(grid.reshape(rows, COLUMNS).T)

    def scan(crc: np.ndarray, out: np.ndarray | None) -> np.ndarray:
        for k in range(COLUMNS):
            if out is not None:
                out[k] = crc
            crc = _STEP[(crc ^ grid[k]) & np.uint32(255)] ^ (crc >> np.uint32(8))
        return crc

    # Each row's own CRC, then what all rows before it bring, by doubling.
    carry = scan(np.zeros(rows, dtype=np.uint32), None)
    reach = 1
    while reach < rows:
        carry[reach:] ^= shifted(carry[:-reach], np.full(rows - reach, reach * COLUMNS))
        reach *= 2
    crcs = np.empty((COLUMNS, rows), dtype=np.uint32)
    scan(np.concatenate([np.zeros(1, dtype=np.uint32), carry[:-1]]), crcs)
    return crcs[at % COLUMNS, at // COLUMNS]


def gram_checksums(block: Block, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n-grams of 1 to ``longest`` words, joined by one space: the text
    (within the block) and the checksum of each, as ``zlib.crc32`` gives it."""
    if not len(block.starts):
        return
    edge = np.zeros(len(block.data) + 1, dtype=np.int8)
    edge[block.starts] += 1
    edge[block.ends] -= 1
    keep = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    gaps = block.ends[block.ends < len(block.data)]
    gaps = gaps[~keep[gaps]]        # none between two texts that touch; no n-gram spans them
    data = block.data.copy()
    data[gaps] = ord(" ")
    keep[gaps] = True
    place = np.cumsum(keep)
    start = place[block.starts] - 1
    end = start + (block.ends - block.starts)
    data = data[keep]
    at_start, at_end = running_crcs(data, start) ^ _ONES, running_crcs(data, end)
    text = np.repeat(np.arange(len(block.first) - 1), np.diff(block.first))
    for n in range(1, longest + 1):
        first = np.flatnonzero(text[:len(text) - n + 1] == text[n - 1:])
        last = first + n - 1
        yield text[first], at_end[last] ^ shifted(at_start[first], end[last] - start[first]) ^ _ONES
