"""The whole corpus pipeline on a small table, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline
from memberflow.llm.tables import stored


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, before, folder), "stage")
        assert after.columns == docs.columns, name
        assert after.join(before, docs.columns, "left_anti").count() == 0, name
        assert 0 < after.count() <= before.count(), name
        before = after
    assert before.select("text").distinct().count() == before.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, before, folder)
    assert pieces.select("doc_id").distinct().count() == before.count()


def test_no_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
