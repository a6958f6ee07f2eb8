"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Only some documents are labelled, and most toxic ones are not. The classifiers
are trained by non-negative positive-unlabelled learning: the share of toxic
texts among the unlabelled ones (the class prior) corrects the risk estimate,
and the corrected part may not fall below zero, which keeps the model from
learning the unlabelled texts by heart.

Features are words, lower-cased and without punctuation, and beginnings of words
that toxic texts use more often than others; a beginning also covers inflected
forms that the sample lacks. The fit uses bounded samples; scoring reads every whole
text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from memberflow.llm.tables import stored, unnamed
from memberflow.llm.word_hashes import Block, folded_blocks, mix, word_hashes

# Bounds of the fit: texts per sample, words in the vocabulary, classifiers averaged.
SAMPLE_TOXIC, SAMPLE_UNLABELLED = 5_000, 20_000
VOCABULARY = 5_000
MEMBERS = 3
MIN_TEXTS = 3       # toxic texts that have to use a word
# How much more often toxic texts have to use a word than unlabelled ones do, and its log-likelihood ratio
# against equal use, so that no word gets in by chance. Cross-validation within the sample picks one of each.
LIFTS, EVIDENCES = (2.5, 4.0, 5.5, 8.0), (6.0, 10.0, 16.0)
# Unlabelled texts are partly toxic, so no word's lift exceeds 1 / prior. With many toxic texts it is
# enough that this share of the unlabelled texts with the word are toxic.
MIN_SHARE = 0.6
FOLDS = 3
NEAR = 0.8          # shared part of the features from which a text counts as a near copy
AS_GOOD = 0.99      # settings this close to the best count as equal, and the strictest one is taken

STEM_BYTES = 5      # length of a word's beginning


def _words(column: pa.Array) -> Iterator[tuple[Block, np.ndarray]]:
    """Two rows of features per block: its words, and how each word begins."""
    for block in folded_blocks(column):
        stems = word_hashes(replace(block, ends=np.minimum(block.ends, block.starts + STEM_BYTES)))
        yield block, np.stack([word_hashes(block), mix(stems + np.uint64(1))])


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each text."""
    for batch in batches:
        for block, words in _words(batch.column("text")):
            sets = [np.unique(words[:, a:b]).view(np.int64) for a, b in zip(block.first[:-1], block.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").slice(block.low, block.high - block.low), pa.array(sets, pa.list_(pa.int64()))],
                names=["toxic", "words"])


@dataclass(frozen=True)
class ToxicityModel:
    """``words`` (sorted hashes) with a weight each, and the bias; a text
    scores as the logistic function of the sum over its distinct words."""
    words: np.ndarray
    weights: np.ndarray
    bias: float


def fit_positive_unlabelled(x: np.ndarray, width: int, positive: np.ndarray, prior: float, seed: int,
                            steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) of a linear classifier with logistic
    loss. ``x`` holds (row, column) pairs of a 0/1 matrix with ``width`` columns, ``positive`` marks the
    rows known to be positive; the others are unlabelled."""
    rng = np.random.default_rng(seed)
    keep = rng.random(len(positive)) < 0.8      # each classifier sees its own part of the sample
    if not (keep & positive).any() or not (keep & ~positive).any():
        keep[:] = True
    x = x[keep[x[:, 0]]]
    w, m, v = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    w[-1] = np.log(prior / (1 - prior))
    p, u = keep & positive, keep & ~positive
    for step in range(1, steps + 1):
        f = np.bincount(x[:, 0], weights=w[x[:, 1]], minlength=len(positive)) + w[-1]
        s = 1 / (1 + np.exp(-np.clip(f, -30, 30)))
        # Loss of calling a text negative is log(1 + e^f), its slope s; of calling it positive, slope s - 1.
        loss = np.logaddexp(0, f)
        negative_risk = loss[u].mean() - prior * loss[p].mean()
        slope = np.zeros(len(f))
        if negative_risk >= 0:
            slope[u] = s[u] / u.sum()
            slope[p] = prior * (s[p] - 1 - s[p]) / p.sum()
        else:                                   # step back until the corrected risk is possible again
            slope[u] = -s[u] / u.sum()
            slope[p] = prior * s[p] / p.sum()
        grad = np.append(np.bincount(x[:, 1], weights=slope[x[:, 0]], minlength=width), slope.sum()) + decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def telling(x: np.ndarray, width: int, positive: np.ndarray, prior: float, lift: float, evidence: float) -> np.ndarray:
    """Which columns of a 0/1 matrix toxic texts use so much more often than
    unlabelled ones that they tell them apart."""
    t = np.bincount(x[positive[x[:, 0]], 1], minlength=width)
    o = np.bincount(x[~positive[x[:, 0]], 1], minlength=width)
    ratio = np.maximum((t / max(positive.sum(), 1)) / ((o + 1) / max((~positive).sum(), 1)), 1e-9)
    return (t >= MIN_TEXTS) & (ratio >= min(lift, MIN_SHARE / prior)) & (t * (np.log(ratio) - 1 + 1 / ratio) >= evidence)


def _with_columns(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    return np.stack([x[:, 0], np.cumsum(chosen)[x[:, 1]] - 1], axis=1)[chosen[x[:, 1]]]


def choose_bounds(x: np.ndarray, width: int, positive: np.ndarray, prior: float) -> tuple[float, float]:
    """(lift, evidence) by cross-validation. As the unlabelled texts hide toxic
    ones, settings are compared by recall**2 over the share of unlabelled texts
    called toxic, which orders them as the F-measure would."""
    fold = np.random.default_rng(0).permutation(len(positive)) % FOLDS
    scores = {}
    for lift in LIFTS:
        for evidence in EVIDENCES:
            called = np.zeros(len(positive), dtype=bool)
            for k in range(FOLDS):
                learn = x[fold[x[:, 0]] != k]
                rows = np.flatnonzero(fold != k)
                learn = np.stack([np.searchsorted(rows, learn[:, 0]), learn[:, 1]], axis=1)
                chosen = telling(learn, width, positive[rows], prior, lift, evidence)
                w = fit_positive_unlabelled(_with_columns(learn, chosen), int(chosen.sum()), positive[rows], prior, seed=k,
                                            steps=150)
                seen = _with_columns(x, chosen)
                f = np.bincount(seen[:, 0], weights=w[seen[:, 1]], minlength=len(positive)) + w[-1]
                called |= (f >= 0) & (fold == k)
            scores[lift, evidence] = called[positive].mean() ** 2 / max(called[~positive].mean(), 1 / len(positive))
    best = max(scores.values())
    return max(bounds for bounds, score in scores.items() if score >= AS_GOOD * best)


def _without_near_copies(sample: DataFrame) -> DataFrame:
    """``sample`` (toxic, words, row) without texts that share four fifths of
    their features with another one on their side: copies of a text would make
    all its words look telling. Such texts mostly share their lowest or their
    highest hash, and each is compared with the first text that has it."""
    for edge in (F.array_min, F.array_max):
        sample = sample.withColumn("edge", F.coalesce(edge("words"), F.lit(0)))
        # One shuffle per edge: the first text comes along in the window, as the word sets are most of the sample.
        group = Window.partitionBy("toxic", "edge").orderBy("row")
        sample = sample.select("*", F.first("row").over(group).alias("first"), F.first("words").over(group).alias("other"))
        both = F.size(F.array_intersect("words", "other"))
        near = both >= NEAR * (F.size("words") + F.size("other") - both)
        sample = sample.where((F.col("row") == F.col("first")) | ~near).select("toxic", "words", "row")
    return sample


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Fit on the texts of ``docs`` whose ids ``labels`` marks 1, and on a
    sample of all of them as unlabelled. The class prior is the share of 1
    among the labels. Ids labelled several times count as toxic if one label
    says so; null ids and labels are left out. Without any toxic text, or
    any word that tells toxic texts from others, the model scores every text
    near 0."""
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(label_col).alias("toxic")))
    total, toxic = known.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -7.0)
    if not toxic:
        return nothing
    prior = min(max(toxic / total, 1e-4), 0.5)

    chance = lambda c: F.xxhash64(F.lit("toxicity sample"), c)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    picked = known.where("toxic = 1").select("id").orderBy(chance("id"), "id").limit(SAMPLE_TOXIC)
    some = texts.select("id").orderBy(chance("id"), "id").limit(SAMPLE_UNLABELLED)
    chosen = picked.withColumn("toxic", F.lit(True)).unionByName(some.distinct().withColumn("toxic", F.lit(False)))
    sample = stored(_without_near_copies(stored(
        texts.join(F.broadcast(chosen), "id").mapInArrow(_word_sets, "toxic boolean, words array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "toxicity-texts")), "toxicity-sample")
    n_toxic, n_other = sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_toxic or not n_other:
        return nothing

    words = sample.select("row", "toxic", F.explode("words").alias("word"))
    lift = (F.col("t") / n_toxic) / ((F.col("o") + 1) / n_other)
    evidence = F.col("t") * (F.ln(lift) - 1 + 1 / lift)
    vocabulary = (words.groupBy("word").agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("o"))
                  .where((F.col("t") >= MIN_TEXTS) & (lift >= min(LIFTS[0], MIN_SHARE / prior)) & (evidence >= EVIDENCES[0]))
                  .orderBy(F.desc(evidence), "word").limit(VOCABULARY).select("word"))
    vocabulary = np.sort(np.array([r.word for r in vocabulary.collect()], dtype=np.int64).view(np.uint64))
    if not len(vocabulary):
        return nothing
    # At most one row per sampled text, and the few vocabulary words that it has.
    listed = F.array(*(F.lit(int(w)) for w in vocabulary.view(np.int64))).cast("array<long>")
    rows = sample.orderBy("row").select("toxic", F.array_intersect("words", listed).alias("words")).toPandas()
    lengths = rows["words"].map(len).to_numpy()
    found = np.concatenate([np.asarray(w, dtype=np.int64) for w in rows["words"]]).view(np.uint64)
    x = np.stack([np.repeat(np.arange(len(rows)), lengths), np.searchsorted(vocabulary, found)], axis=1)
    positive = rows["toxic"].to_numpy()
    chosen_words = telling(x, len(vocabulary), positive, prior, *choose_bounds(x, len(vocabulary), positive, prior))
    if not chosen_words.any():
        return nothing
    x, vocabulary = _with_columns(x, chosen_words), vocabulary[chosen_words]
    weights = np.mean([fit_positive_unlabelled(x, len(vocabulary), positive, prior, seed) for seed in range(MEMBERS)], axis=0)
    return ToxicityModel(vocabulary, weights[:-1], float(weights[-1]))


def _score(model: ToxicityModel, text: str, drop: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.words)
        for batch in batches:
            total = np.full(batch.num_rows, model.bias)
            for block, words in _words(batch.column(text)) if size else ():
                at = np.searchsorted(model.words, words)
                hit = np.nonzero(model.words[np.minimum(at, size - 1)] == words)
                pairs = np.unique((block.text_of(hit[1]) + block.low) * size + at[hit])
                np.add.at(total, pairs // size, model.weights[pairs % size])
            score = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
            names = [n for n in batch.schema.names if not (drop and n == text)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(score)], names=[*names, "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``: 0 to 1, higher if the text is
    likelier toxic. Only the text counts; null and empty texts get the score of
    a text without any telling word. Other columns are not read."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_score(model, "text", drop=True), "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all columns.
    Null and empty texts stay, and rows that repeat a text share its fate."""
    numbered, name = unnamed(docs)
    text = name[text_col]
    schema = StructType([*numbered.schema.fields, StructField("score", DoubleType())])
    return (numbered.mapInArrow(_score(model, text, drop=False), schema)
            .where(F.col("score") < threshold).drop("score").toDF(*docs.columns))


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Rows set aside for measuring: a fixed fifth of the ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))
