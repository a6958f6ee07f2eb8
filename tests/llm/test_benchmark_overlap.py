"""Benchmark text in documents, against a plain version that slides over every window."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from memberflow.llm.benchmark_overlap import find_benchmark_text
from memberflow.llm.queries import benchmark_hits


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def plain(docs, items, window=10):
    known = {}
    for i, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for k in range(len(words) - size + 1) if words else ():
            known.setdefault(tuple(words[k:k + size]), set()).add(str(i))
    sizes, out = {len(w) for w in known}, []
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if (w := tuple(words[k:k + size])) in known:
                    hit |= set(range(k, k + size))
                    found |= known[w]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((i, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(out)


def made_up_tables():
    rnd = random.Random(12)
    vocabulary = [f"w{i}" for i in range(30)] + ["Été", "Don't", "你好", "A"]
    text = lambda n: rnd.choice([" ", ", ", " \n- "]).join(rnd.choices(vocabulary, k=n))
    items = [(i, text(rnd.choice([9, 10, 11, 25, 60]))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "W3 w4"), (43, "Été"), (44, items[3][1]), (45, "w1 " * 30), (3, items[5][1])]
    docs = [(0, None), (1, ""), (2, "w1 " * 40_000), (3, "w3")]
    for i in range(4, 400):
        part = words_of(rnd.choice(items[:40])[1])
        cut = rnd.randint(0, max(0, len(part) - 5))
        docs.append((i, " ".join([text(rnd.randint(0, 40)), *part[cut:cut + rnd.randint(1, 40)], text(rnd.randint(0, 9))])))
    return docs + [(400 + i, docs[9][1]) for i in range(50)], items


def test_query_matches_plain_version(spark, scratch_dir):
    docs, items = made_up_tables()
    (spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clash")).repartition(3)
     .write.parquet(f"{scratch_dir}/documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = sorted(map(tuple, benchmark_hits(spark, scratch_dir).collect()))
    assert got == plain(docs, items) and 50 < sum(r[5] for r in got) < 450


def test_spans_and_odd_rows(spark):
    item = " ".join(f"q{i}" for i in range(12))
    text = f"a b {item} c {item} {item} d"
    docs = spark.createDataFrame([(None, text), (7, text), (7, "x"), (8, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, item), (1, item), (1, item)], "item_id long, text string")
    out = find_benchmark_text(docs, items).collect()
    assert sorted((r.n_hit, [tuple(s) for s in r.spans], r["items"]) for r in out) == [
        (0, [], []), (0, [], []), *[(36, [(2, 14), (15, 39)], ["1"])] * 2]
    assert find_benchmark_text(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert find_benchmark_text(docs.limit(0), items).count() == 0
