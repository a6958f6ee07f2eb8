"""Exact deduplication in one batch and over several."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from memberflow.llm.exact_index import deduplicate, distinct_texts, fresh_index, open_index
from memberflow.llm.queries import exact_duplicates
from memberflow.llm.tables import new_path


def plain(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    out = []
    for text, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(members), i == keep, digest) for _, i in members]
    return sorted(out)


def collected(df):
    return sorted(map(tuple, df.withColumn("digest", F.lower(F.hex("digest"))).collect()))


def test_one_batch_matches_plain_version(spark):
    rnd = random.Random(1)
    texts = [None, "", " \n", "a b", "ab", "a\x0bb ", "a\u00a0b", "é ü", "𝒳 y", "𝒳y  "]
    texts += [" ".join("xyz"[: rnd.randint(1, 3)]) + " " * rnd.randint(0, 3) for _ in range(80)] + ["long " * 50_000]
    rows = list(enumerate(texts))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    assert collected(deduplicate(df, fresh_index(spark, 4))) == plain(rows)


def test_later_batches_keep_earlier_texts(spark):
    path = new_path(spark, "digest-index")
    first = spark.createDataFrame([(5, "a b"), (6, "c")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "a  b"), (2, "d"), (2, "d"), (None, "d")], "doc_id long, text string")
    deduplicate(first, open_index(spark, path, 4)).collect()
    index = open_index(spark, path, 4)          # as a later session would
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in deduplicate(second, index).collect()]
    assert sorted(got, key=str) == [(1, 5, 1, False), (2, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    assert spark.table(index).count() == 3
    repeated = deduplicate(second, index)       # the same batch once more, as if its output had been lost
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in repeated.collect()), key=str) == sorted(got, key=str)
    again = deduplicate(second, index, batch="a later one with the same rows")
    assert again.where("kept").count() == 0 and spark.table(index).count() == 3
    assert deduplicate(first.limit(0), index).count() == 0


def test_distinct_texts_with_clashing_names(spark):
    names = "doc_id long, text string, _id int, digest string, kept_id int"
    df = spark.createDataFrame([(1, "a", 5, "x", 1), (2, "a ", 6, "y", 2), (3, None, 7, None, 3)], names)
    out = distinct_texts(df, fresh_index(spark, 4))
    assert out.columns == df.columns and sorted(tuple(r) for r in out.collect()) == [(2, "a ", 6, "y", 2), (3, None, 7, None, 3)]


def test_query_columns(spark, scratch_dir):
    rows = [(1, "a b"), (2, "ab  "), (3, None), (4, "c")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert sorted(map(tuple, exact_duplicates(spark, scratch_dir).collect())) == plain(rows)
