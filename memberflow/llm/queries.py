"""The training-data operators applied to whole tables of a data folder.

Each function takes (spark, data_dir), runs one operator with production
parameters and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.llm.benchmark_overlap import find_benchmark_text
from memberflow.llm.exact_index import deduplicate, fresh_index
from memberflow.llm.importance_sample import draw_like_target
from memberflow.llm.line_rules import clean_lines
from memberflow.llm.manifest import build_manifest, proof_siblings, verify
from memberflow.llm.ngram_join import near_duplicates
from memberflow.llm.packing import pack_documents
from memberflow.llm.repeated_passages import remove_repeated_passages
from memberflow.llm.sharding import shard_documents
from memberflow.llm.source_mix import MixTargets, mix_sources
from memberflow.llm.tables import new_path
from memberflow.llm.toxicity import held_out, score_toxicity, train
from memberflow.llm.url_rules import UrlRule, judge_urls
from memberflow.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after removing runs of 20 words that occur
    earlier in the corpus."""
    out = remove_repeated_passages(_table(spark, data_dir, "documents"), window=20)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of every group of equal texts stays, from a first batch into
    a fresh digest index."""
    out = deduplicate(_table(spark, data_dir, "documents"), fresh_index(spark))
    return out.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


SITE_RULES = (UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
              UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(_table(spark, data_dir, "pages"), SITE_RULES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record reads after writing all pages to archives."""
    archives = write_archives(_table(spark, data_dir, "pages"), new_path(spark, "warc"))
    page = lambda c: F.regexp_extract(c, "^urn:page:(.+)$", 1)
    number = lambda c: F.when(page(c) != "", page(c).cast("long"))
    return read_archives(archives, payloads=False).where(F.col("problem").isNull()).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 tokens, with a
    checksum of each piece's ids. The vocabulary is read from $TOKENIZER_DIR."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle into 40 shards
    of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return shard_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), shards=40).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether
    it is kept after line cleaning."""
    return clean_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_words")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()), _table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document in a similarity join on
    sets of five words, at a Jaccard similarity of 0.8."""
    return near_duplicates(_table(spark, data_dir, "documents"), threshold=0.8, ngram=5).drop("text_hash")


CORPUS_MIX = MixTargets(languages={"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1},
                        topics={"licensing": 0.05, "contacts": 0.05, "other": 0.9}, source_power=0.7)


def draw_mix(docs: DataFrame, keep: float | None = None) -> DataFrame:
    """The largest draw of ``docs`` that meets CORPUS_MIX. Topics go by key words; a token is
    taken to be four bytes."""
    topic = F.when(F.col("text").rlike("[Ll]icen[cs]e|[Cc]opyright"), "licensing").when(
        F.col("text").rlike("[A-Za-z0-9]@[a-z0-9]"), "contacts")
    return mix_sources(docs, CORPUS_MIX, topic=topic, tokens=F.ceil(F.octet_length("text") / 4), keep=keep)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and outcome of the draw for every document."""
    return draw_mix(_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "lang", F.col("mix_topic").alias("topic"), F.col("mix_tokens").alias("tokens"),
        F.col("mix_probability").alias("probability"), F.col("mix_drawn").alias("drawn"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document towards the benchmark texts, and the twentieth
    of the documents that is drawn by it."""
    out = draw_like_target(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=5)
    return out.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, ten in a
    row, and how many items they come from."""
    out = find_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                      (F.col("n_hit") > 0).alias("contaminated"))


LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest entry of every document, checked against a copy of the
    table in which about half of the texts lost their line breaks."""
    docs = _table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = docs.withColumn("text", F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    return verify(copy, build_manifest(docs, LEAF_FIELDS), LEAF_FIELDS).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_siblings(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", "verified")
