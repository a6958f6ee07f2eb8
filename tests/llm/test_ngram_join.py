"""The n-gram join against comparing every two documents."""

from __future__ import annotations

import random

import pytest

from memberflow.llm import ngram_join
from memberflow.llm.components import connected_components
from memberflow.llm.ngram_join import choose_bands, near_duplicates, one_of_each_class


def plain(rows, threshold=0.8):
    sets = []
    for _, text in rows:
        words = (text or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {text or ""})
    n = len(rows)
    linked = [[j for j in range(n) if j != i and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])]
              for i in range(n)]
    out = {}
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            for j in linked[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out[rows[i][0]] = (min(rows[j][0] for j in seen), len(linked[i]))
    return out


@pytest.mark.parametrize("block_grams", [500_000, 3_000])
def test_matches_comparing_all(spark, monkeypatch, block_grams):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", block_grams)
    rnd = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "", " ", "a b", "a b", "a  b", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = [rnd.choice(words) for _ in range(rnd.randint(60, 300))]
        for _ in range(rnd.randint(1, 25)):
            copy = list(base)
            for _ in range(rnd.randint(0, len(base) // 40)):    # edits
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    rows = list(enumerate(texts, start=10))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(df, recall=0.9999).collect()}
    assert got == plain(rows)


def test_long_texts_in_one_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 500)
    rows = []
    for pair in range(12):          # each pair is a group of two blocks; in about half of them one stays empty
        text = " ".join(f"p{pair}w{i}" for i in range(400))
        rows += [(2 * pair, text), (2 * pair + 1, text + " end")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(df).collect()}
    assert got == {i: (i // 2 * 2, 1) for i in range(24)}


def test_repeated_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "c"), (None, "d")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(df.selectExpr("*", "1 AS a")).drop("text_hash").collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (1, 1, 1), (None, 1, 1), (None, None, 0)]
    assert near_duplicates(df.limit(0)).count() == 0
    assert sorted(map(tuple, one_of_each_class(df).collect()), key=str) == [(1, "a b"), (1, "a b"), (1, "c"), (None, "d")]


def test_components_and_bands(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 30)] + [(3, 3), (50, 40), (40, 50)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 30)} | {40: 40, 50: 40}
    bands, rows = choose_bands(0.8, 0.999)
    assert bands * rows <= 320 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_one_of_each_class_with_clashing_names(spark):
    text = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(1, text, 5, "x"), (2, text + " more", 6, "y"), (3, "other", 7, None)],
                               "doc_id long, text string, _id int, text_hash string")
    out = one_of_each_class(df)
    assert out.columns == df.columns and sorted(r.doc_id for r in out.collect()) == [1, 3]
