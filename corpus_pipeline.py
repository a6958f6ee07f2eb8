"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir), works
on all documents that the step before it kept, and is written as Parquet before
the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from memberflow.llm.exact_index import distinct_texts, fresh_index
from memberflow.llm.ngram_join import one_of_each_class
from memberflow.llm.packing import pack_documents
from memberflow.llm.queries import draw_mix
from memberflow.llm.tables import stored
from memberflow.llm.toxicity import held_out, train, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones lets pass."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return without_toxic(docs, train(docs.where(~held_out()), labels.where(~held_out())))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return distinct_texts(docs, fresh_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every class of near duplicates: five words, similarity 0.8."""
    return one_of_each_class(docs, threshold=0.8, ngram=5)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A draw with the wanted shares of sources, languages and topics."""
    return draw_mix(docs).where("mix_drawn").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens, by the vocabulary in $TOKENIZER_DIR."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
