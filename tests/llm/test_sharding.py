"""Sharding: exact sizes, gapless slots, no row lost, and a uniform spread."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from memberflow.llm import sharding
from memberflow.llm.queries import shuffled_shards
from memberflow.llm.sharding import communication_matrix, permuted, shard_documents


def check(rows, out, shards):
    assert sorted((r.doc_id, r.text, r.slot_type) for r in out if r.doc_id is not None) == sorted(
        r for r in rows if r[0] is not None)
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("block_rows", [500_000, 50])
def test_sizes_slots_and_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    rows = [(i, f"text {i % 7}", i) for i in range(1003)] + [(5, "same", 1)] * 300 + [(None, "same", 1), (7, "", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot_type long")
    out = shard_documents(df, shards=7).collect()
    check(rows, out, 7)
    again = {(r.doc_id, r.text, r.shard, r.slot) for r in shard_documents(df.repartition(5), shards=7).collect()}
    assert again == {(r.doc_id, r.text, r.shard, r.slot) for r in out}
    assert shard_documents(df.limit(0)).count() == 0
    check(rows[:3], shard_documents(df.limit(3), shards=7).collect(), 7)


def test_permutation_has_no_gaps():
    for total in (1, 2, 3, 10, 1000, 65_537):
        assert sorted(permuted(np.arange(total), total, 5).tolist()) == list(range(total))
    large = 7 * 10**11
    some = permuted(np.arange(large - 200_000, large), large, 5)
    assert len(set(some.tolist())) == 200_000 and some.min() >= 0 and some.max() < large
    assert abs(some.mean() / large - 0.5) < 0.005


def test_counts_follow_the_hypergeometric_law():
    # Of 10 rows, the first 4 are a block and the first 5 places a shard.
    drawn = Counter(int((permuted(np.arange(4), 10, seed) < 5).sum()) for seed in range(6000))
    expected = {k: v / 210 for k, v in {0: 5, 1: 50, 2: 100, 3: 50, 4: 5}.items()}
    assert all(abs(drawn[k] / 6000 - p) < 0.025 for k, p in expected.items())


def test_matrix_matches_a_plain_deal(spark):
    blocks, shards = [70_000, 0, 5, 31_234], 7
    got = {r.block: list(r.ends) for r in communication_matrix(spark, blocks, shards, seed=3).collect()}
    total, first = sum(blocks), 0
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    shard_of = np.repeat(np.arange(shards), sizes)
    for i, rows in enumerate(blocks):
        sent = Counter(shard_of[permuted(np.arange(first, first + rows), total, 3)].tolist())
        assert np.diff([0, *got[i]]).tolist() == [sent[s] for s in range(shards)]
        first += rows
    assert np.sum([np.diff([0, *e]) for e in got.values()], axis=0).tolist() == sizes


def test_query_columns(spark, scratch_dir):
    docs = [(i, [None, "", "é\n", "x" * i][i % 4]) for i in range(83)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    out = shuffled_shards(spark, scratch_dir).collect()
    body = {i: (t or "").encode() for i, t in docs}
    assert sorted((r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in out) == [
        (i, len(b) + 16, zlib.crc32(b), "rows", None) for i, b in sorted(body.items())]
    assert sorted(Counter(r.shard for r in out).values()) == [2] * 37 + [3] * 3


def test_rows_that_differ_only_elsewhere(spark):
    df = spark.createDataFrame([(1, "a", {"k": i}, i % 3) for i in range(60)], "doc_id long, text string, m map<string,int>, shard int")
    out = shard_documents(df, shards=4)
    assert sorted(r.m["k"] for r in out.collect()) == list(range(60))
    place = lambda d: {(r.m["k"], r.shard, r.slot) for r in d.collect()}
    assert place(shard_documents(df.repartition(7), shards=4)) == place(out)
