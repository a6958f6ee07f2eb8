"""Repeated-passage removal against a plain-Python version."""

from __future__ import annotations

import random
import re

import pytest

from memberflow.llm.repeated_passages import remove_repeated_passages


def plain(rows, window):
    """Every window in (id, start) order; later copies mark their words."""
    seen, out = set(), []
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0))
    for i in order:
        words = re.findall(r"[^\x20\x09-\x0D]+", rows[i][1] or "")
        gone = set()
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            if key in seen:
                gone.update(range(s, s + window))
            seen.add(key)
        out.append((rows[i][0], len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Random word soup with shared passages, copies, self-repeats and odd texts."""
    rnd = random.Random(seed)
    soup = lambda n: " ".join(rnd.choice("ab cd ef gh ij kl".split()) for _ in range(n))
    passages = [soup(rnd.randint(8, 60)) for _ in range(6)]
    texts = [None, "", "   ", "one", " x y z", soup(3000), passages[0] * 3]
    for _ in range(60):
        texts.append("\n".join(rnd.choice([soup(rnd.randint(0, 30)), rnd.choice(passages)]) for _ in range(4)))
    texts += texts[10:20]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    return rows + [(None, texts[12])]


@pytest.mark.parametrize("window,partitions", [(9, 1), (12, 7), (20, 3), (5, 40)])
def test_matches_plain_version(spark, window, partitions):
    rows = made_up_rows(window)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        got = remove_repeated_passages(df, window=window).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, got), key=str) == plain(rows, window)


def test_repeated_rows_clashing_columns_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(1, text, 5), (1, text, 6), (2, text, 7), (2, "other", 7)],
                               "doc_id long, text string, start int")
    got = sorted((r.doc_id, r.n_removed) for r in remove_repeated_passages(df).collect())
    assert got == [(1, 0), (1, 0), (2, 0), (2, 30)]
    assert remove_repeated_passages(df.limit(0)).count() == 0
