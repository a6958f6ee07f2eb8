"""Allow and block rules for URLs, matched by a bit-parallel glob automaton.

All rules together form one Shift-And automaton: each rule owns a run of bits,
one per character of its pattern plus one for its start, packed into 64-bit
words. Reading one character moves every rule of every URL in a batch at once
with a shift and two masks. ``*`` keeps a state alive while characters pass,
``?`` lets any one character through; in the host part neither crosses a ``/``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# State words of one batch part: bounds memory for any number of rules.
STATE_WORDS = 1 << 20


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` (a glob) and its subdomains when the URL's path starts
    with ``path`` (a glob). ``verdict`` is ``allow`` or ``block``."""
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class GlobAutomaton:
    """``step[c]``: states that a character c may enter; ``stay[c]``: states
    that it leaves alive; ``final_rule``: rank of the rule that a bit ends."""
    start: np.ndarray
    step: np.ndarray
    stay: np.ndarray
    final: np.ndarray
    final_rule: np.ndarray


def compile_rules(rules: Sequence[UrlRule]) -> GlobAutomaton:
    """Pack ``rules``, best first, into one automaton over ``.host/path``."""
    size = sum(len(r.name.encode()) + 2 for r in rules)
    words = max(1, -(-size // 64))
    start, final = np.zeros(words, np.uint64), np.zeros(words, np.uint64)
    step, stay = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
    final_rule = np.full(words * 64, len(rules))
    anything = np.arange(256)
    in_host = anything[anything != ord("/")]
    at = 0

    def mark(table: np.ndarray, chars, bit: int) -> None:
        table[chars, bit // 64] |= np.uint64(1 << (bit % 64))

    for rank, rule in enumerate(rules):
        start[at // 64] |= np.uint64(1 << (at % 64))
        mark(stay, in_host, at)
        for part, free in ((b"." + rule.host.encode(), in_host), (rule.path.encode(), anything)):
            for char in part:
                if char == ord("*"):
                    mark(stay, free, at)
                else:
                    at += 1
                    mark(step, free if char == ord("?") else char, at)
        mark(stay, anything, at)
        final[at // 64] |= np.uint64(1 << (at % 64))
        final_rule[at] = rank
        at += 1
    return GlobAutomaton(start, step, stay, final, final_rule)


def best_rules(urls: Sequence[bytes], automaton: GlobAutomaton) -> np.ndarray:
    """Rank of the best rule that fits each ``.host/path``; the number of
    rules where none does."""
    none = int(automaton.final_rule.max(initial=0))
    best = np.full(len(urls), none)
    words = len(automaton.start)
    lengths = np.fromiter(map(len, urls), dtype=np.int64, count=len(urls))
    by_length = np.argsort(-lengths, kind="stable")
    rows = max(1, STATE_WORDS // words)
    for low in range(0, len(urls), rows):
        part = by_length[low:low + rows]
        size = lengths[part]
        text = np.frombuffer(b"".join(urls[i] for i in part), dtype=np.uint8)
        begin = np.cumsum(size) - size
        state = np.tile(automaton.start, (len(part), 1))
        for k in range(int(size.max(initial=0))):
            live = int(np.searchsorted(-size, -k, side="left"))   # URLs longer than k
            char, now = text[begin[:live] + k], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & automaton.step[char]) | (now & automaton.stay[char])
        hits = state & automaton.final
        row, word = np.nonzero(hits)
        found, bit = np.nonzero((hits[row, word][:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1))
        np.minimum.at(best, part[row[found]], automaton.final_rule[word[found] * 64 + bit])
    return best


def _judge(rules: Sequence[UrlRule], default: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compile_rules(rules)
        names = pa.array([r.name for r in rules] + [None], pa.string())
        verdicts = pa.array([r.verdict for r in rules] + [default], pa.string())
        for batch in batches:
            hosts, paths = (batch.column(n).cast(pa.binary()).to_pylist() for n in ("host", "path"))
            best = pa.array(best_rules([b"." + h + p for h, p in zip(hosts, paths, strict=True)], automaton))
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(best), verdicts.take(best)],
                                             names=["page_id", "host", "path", "rule", "verdict"])
    return run


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and
    is lower-cased; the path follows up to ``?`` or ``#``. Both are empty for
    null URLs and those without ``://``. The longest rule that fits decides (of
    equally long ones, a block), or ``default`` where none fits; then ``rule``
    is null. Other columns of ``pages`` are not read.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "block", r.name))
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"))
    return parts.mapInArrow(_judge(ranked, default),
                            "page_id long, host string, path string, rule string, verdict string")
