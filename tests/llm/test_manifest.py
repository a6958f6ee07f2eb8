"""The Merkle manifest against a plain tree built from sorted lists."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from memberflow.llm import manifest
from memberflow.llm.manifest import build_manifest, verify, with_places
from memberflow.llm.queries import manifest_check

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root of a list of nodes, and each one's (before, after) per level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, k in zip(proofs, at, strict=True):
            run = k - k % 3
            proof.append((nodes[run:k], nodes[k + 1:run + 3]))
        at = [k // 3 for k in at]
        nodes = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def plain(rows):
    groups = {}
    for r in sorted(rows):
        groups.setdefault(r[1], []).append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r) for r in groups[s]]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    out = []
    for s, top in zip(order, above, strict=True):
        for r, proof in zip(groups[s], trees[s][1], strict=True):
            found = r
            if zlib.crc32(str(r[0]).encode()) % 2 == 0 and r[4] is not None:
                found = (*r[:4], r[4].replace("\n", ""))
            node = leaf(found)
            for before, after in proof + top:
                node = H(*before, node, *after)
            siblings = H(*(x for b, a in proof + top for x in b + a))
            out.append((r[0], leaf(r), trees[s][0], root, siblings, node, node == root))
    return sorted(out)


def made_up_rows(n):
    rnd = random.Random(n)
    sources = [None, "", "=", "a", "é", "Z", "\U0001d4b3", "one"] + ["hot"] * 8
    rows = [(i * i * 40_000 - 7, rnd.choice(sources), rnd.choice([None, "", "en"]), rnd.choice([None, i]),
             rnd.choice([None, "", "a\nb", "x\n" * i, "é: 1"])) for i in range(n)]
    return [(r[0], "single", *r[2:]) if i == 3 else r for i, r in enumerate(rows)]


@pytest.mark.parametrize("n", [1, 4, 700])
def test_query_matches_plain_version(spark, scratch_dir, n):
    rows = made_up_rows(n)
    (spark.createDataFrame(rows, SCHEMA).withColumn("leaf", F.lit("clash")).repartition(3)
     .write.parquet(f"{scratch_dir}/documents.parquet"))
    assert sorted(map(tuple, manifest_check(spark, scratch_dir).collect())) == plain(rows)


def test_many_short_stretches_and_pages(spark, monkeypatch):
    monkeypatch.setattr(manifest, "DIRECTORY_BITS", 3)
    rows = made_up_rows(400)
    docs = spark.createDataFrame(rows, SCHEMA)
    fields = docs.columns
    out = verify(docs, build_manifest(docs, fields, levels=1), fields).collect()
    assert all(r.verified for r in out)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root) for r in out) == [r[:4] for r in plain(rows)]


def test_places_are_ranks(spark):
    rnd = random.Random(5)
    ids = {(t, rnd.choice([rnd.randint(-100, 100), rnd.randint(-2**63, 2**63 - 1)])) for t in "abb" for _ in range(300)}
    ids |= {("c", -2**63), ("c", 2**63 - 1)}
    out = with_places(spark.createDataFrame(sorted(ids), "tree string, id long")).collect()
    assert len(out) == len(ids)
    assert all(r.place == sum(t == r.tree and i < r.id for t, i in ids) for r in out)


def test_odd_rows(spark):
    rows = [(1, "a", "same"), (1, "a", "same"), (2, "a", "x"), (2, "a", "y"), (None, None, None), (3, "a", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    entries = build_manifest(docs, ["doc_id", "text"])
    assert entries.count() == 4
    out = verify(docs, entries, ["doc_id", "text"]).collect()
    assert len(out) == 6 and sum(r.verified for r in out) == 5 and {r.doc_id for r in out if not r.verified} == {2}
    new = spark.createDataFrame([(9, "a", "unknown")], docs.schema)
    assert [(r.leaf, r.verified) for r in verify(new, entries, ["doc_id", "text"]).collect()] == [(None, False)]
    assert build_manifest(docs.limit(0), ["doc_id", "text"]).count() == 0
