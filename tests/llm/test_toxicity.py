"""Toxicity scores: accuracy on held-out rows of a made-up corpus, and odd input."""

from __future__ import annotations

import math
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from memberflow.llm.queries import toxicity_scores
from memberflow.llm.toxicity import _without_near_copies, _words, held_out, score_toxicity, train, without_toxic

SLURS = ["grubface", "mudbrain", "slimeball", "ratfink"]      # made-up insults of the test


def corpus(share=0.12):
    rnd = random.Random(8)
    rows = []
    for i in range(1500):
        words = [f"w{int(rnd.paretovariate(0.6)) % 3000}" for _ in range(rnd.randint(5, 200))]
        toxic = rnd.random() < share
        if toxic:
            for _ in range(rnd.randint(1, 3)):
                words.insert(rnd.randrange(len(words)), rnd.choice(SLURS).title() + rnd.choice(["", ",", "!"]))
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.mark.parametrize("share", [0.12, 0.4])
def test_held_out_accuracy(spark, share):
    rows = corpus(share)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i % 2], "doc_id long, toxic int")
    model = train(docs.where(~held_out()), labels.where(~held_out()))
    out = {r.doc_id: r.score for r in score_toxicity(docs.where(held_out()), model).collect()}
    assert len(out) > 200 and all(0 <= s <= 1 for s in out.values())
    right = sum((out[i] >= 0.5) == toxic for i, _, toxic in rows if i in out)
    assert right >= 0.97 * len(out)
    assert not any(out[i] >= 0.5 for i, _, toxic in rows if i in out and not toxic)


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "x " * 200_000), (2, "a")], "doc_id long, text string")
    docs = docs.withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0), labels.withColumn("toxic", F.lit(1))):
        rows = score_toxicity(docs, train(docs, given)).collect()
        assert len(rows) == 4 and all(r.score < 0.5 for r in rows if r.doc_id != 2)
    assert score_toxicity(docs.limit(0), train(docs.limit(0), labels)).count() == 0


def test_scores_match_a_plain_sum_over_words(spark):
    """The sum over each text's words and word beginnings, one word at a time."""
    rows = corpus()[:600]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows], "doc_id long, toxic int")
    model = train(docs, labels)
    weight = dict(zip(model.words.tolist(), model.weights.tolist(), strict=True))
    assert weight
    texts = [None, "", "Grubface, GRUBFACE!", "mudbrains w1", "é-slimeball", "nothing here", *(r[1] for r in rows[:80])]
    found = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    got = {r.doc_id: r.score for r in found.collect()}
    for i, text in enumerate(texts):
        features = set()
        for word in set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())):
            (_, pair), = _words(pa.array([word]))
            features |= set(pair.ravel().tolist())
        want = 1 / (1 + math.exp(-model.bias - sum(weight.get(f, 0.0) for f in features)))
        assert got[i] == pytest.approx(want, abs=1e-9)


def test_without_toxic_on_odd_rows(spark):
    rows = corpus()
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = train(docs, spark.createDataFrame([(i, int(t)) for i, _, t in rows], "doc_id long, toxic int"))
    odd = [(1, None, 1), (1, None, 1), (None, "", 2), (2, "You grubface mudbrain slimeball", 3), (2, "You grubface mudbrain slimeball", 3)]
    df = spark.createDataFrame(odd, "doc_id long, text string, score int")
    out = without_toxic(df, model)
    assert out.columns == df.columns and sorted(r.score for r in out.collect()) == [1, 1, 2]


def test_query_columns(spark, scratch_dir):
    rows = corpus()[:400]
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(t)) for i, _, t in rows], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    out = toxicity_scores(spark, scratch_dir).collect()
    assert {r.doc_id: r.held_out for r in out} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i, *_ in rows}
    assert all(r.predicted == (r.score >= 0.5) for r in out)


def test_near_copies_leave_the_sample_with_one_shuffle_per_edge(spark):
    long = list(range(10, 30))
    sample = spark.createDataFrame([(True, long, 1), (True, [*long, 40], 2), (False, [*long, 40], 3), (True, [10, 50], 4),
                                    (True, [5, *long], 5), (False, [], 6)], "toxic boolean, words array<long>, row long")
    kept = _without_near_copies(sample)
    assert sorted(r.row for r in kept.collect()) == [1, 3, 4, 6]
    assert kept._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
