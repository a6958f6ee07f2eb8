"""Importance resampling against a plain version that hashes every n-gram."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from memberflow.llm.gram_checksums import gram_checksums
from memberflow.llm.importance_sample import draw_like_target
from memberflow.llm.queries import target_like_documents
from memberflow.llm.word_hashes import folded_blocks


def features(text):
    folded = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return len(words), [zlib.crc32(b" ".join(words[i:i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target, percent=5):
    counts = lambda texts: Counter(c % 10_000 for t in texts for c in features(t)[1])
    s, t = counts(x for _, x in docs), counts(target)
    total_s, total_t = s.total() + 10_000, t.total() + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(10_000)]
    rows = []
    for i, text in docs:
        words, grams = features(text)
        weight = sum(gain[c % 10_000] for c in grams)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, words, len(grams), weight, weight + noise))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(order[:percent * len(order) // 100], 1)}
    return sorted((i, grams, weight, score, rank.get(i)) for i, _, grams, weight, score in rows)


def made_up_texts(n, seed):
    rnd = random.Random(seed)
    words = ["Alpha", "beta", "über", "x9", "don't", "你好", "A", "-", "\x0b", "é", "\U0001d4b3"]
    return [rnd.choice([" ", ", ", "\n\n"]).join(rnd.choices(words, k=rnd.randint(0, 60))) for _ in range(n)]


def test_checksums_of_all_runs_of_words():
    rnd = random.Random(3)
    texts = [None, "", "a", ".", *made_up_texts(100, 1), "".join(rnd.choices("aZ9é .\n", k=70_000)), "w" * 300_000 + " y z"]
    found = [[] for _ in texts]
    for block in folded_blocks(pa.array(texts)):
        for text, crc in gram_checksums(block, 3):
            for i, c in zip(text.tolist(), crc.tolist(), strict=True):
                found[block.low + i].append(c)
    assert [sorted(f) for f in found] == [sorted(features(t)[1]) for t in texts]


def test_query_matches_plain_version(spark, scratch_dir):
    docs = list(enumerate([None, "", "one", "long word " * 30_000, *made_up_texts(400, 2)]))
    docs += [(len(docs) + i, docs[10][1]) for i in range(30)]       # copies
    target = [None, *made_up_texts(20, 5)]
    (spark.createDataFrame(docs, "doc_id long, text string").withColumn("weight", F.lit("clash")).repartition(3)
     .write.parquet(f"{scratch_dir}/documents.parquet"))
    spark.createDataFrame([(t,) for t in target], "text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert sorted(map(tuple, target_like_documents(spark, scratch_dir).collect()), key=lambda r: r[0]) == plain(docs, target)


def test_odd_rows(spark):
    text = "w " * 25
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    out = draw_like_target(docs, docs.limit(0), percent=100).collect()
    assert sorted(r.rank for r in out if r.rank) == [1, 2, 3, 4] and len(out) == 5
    assert len({r.score for r in out if r.doc_id == 1}) == 1
    assert draw_like_target(docs.limit(0), docs).count() == 0
