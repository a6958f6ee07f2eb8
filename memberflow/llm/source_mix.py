"""Mixing a corpus to target shares by iterative proportional fitting, with
DataFrame functions only.

Token counts are summed per source, language and topic. Weights for these cells
are raked until the weighted tokens have the wanted marginal share of every
source, language and topic at once, and each document is then drawn with the
probability that its cell's weight calls for.

Languages and topics are few and named by the caller; sources may be millions.
So a source's factor is worked out in its own row, and only the sums per
language and topic, a handful of numbers, come back in each round.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.llm.tables import stored
from memberflow.session import broadcast_if_small

OTHER = "other"
MIX_COLUMNS = ("mix_topic", "mix_tokens", "mix_probability", "mix_drawn")
# Where targets contradict each other, this part of the way back to what the source shares alone would give.
EASE = 0.1


@dataclass(frozen=True)
class MixTargets:
    """Wanted shares of tokens. Languages or topics that are not named count as
    ``other``. If no share is given for ``other``, it keeps the one that its
    sources bring, and the named ones divide the rest. A source's share is its
    present one to the power ``source_power``: 1 leaves sources as they are, 0
    makes them equal."""
    languages: Mapping[str, float]
    topics: Mapping[str, float]
    source_power: float = 0.7


def _index(value: Column, names: list[str]) -> Column:
    """Position of a value among ``names``, the last of which is the rest."""
    out = F.lit(len(names) - 1)
    for i, name in reversed(list(enumerate(names[:-1]))):
        out = F.when(value == name, i).otherwise(out)
    return out


def _shares(wanted: Mapping[str, float | None], plain: np.ndarray) -> np.ndarray:
    """Targets of the values that have tokens at all, adding up to 1. ``plain``
    are their shares if only sources are weighted; the last value keeps its own
    if None is wanted for it."""
    share = np.array([x or 0.0 for x in wanted.values()])
    share = np.where(plain > 0, np.maximum(share, 1e-9), 0)
    if wanted[OTHER] is None:
        share[-1] = 0
        share *= (1 - plain[-1]) / max(share.sum(), 1e-9)
        share[-1] = plain[-1]
    return share / share.sum()


def mix_sources(docs: DataFrame, targets: MixTargets, topic: Column, tokens: Column, keep: float | None = None,
                seed: int = 0, source: str = "source", language: str = "lang", id_col: str = "doc_id",
                tolerance: float = 1e-3, slack: float = 0.01, max_rounds: int = 50) -> DataFrame:
    """All columns of ``docs`` with ``mix_topic``, ``mix_tokens``,
    ``mix_probability`` and ``mix_drawn``.

    The draw is as large as the targets allow: until the share of a language or
    topic would be more than ``slack`` off its target. Give ``keep`` for a draw of
    about that share of all tokens instead. No document is drawn
    twice, so a cell that is too small for its target is taken whole and the
    others make up for it. Where the targets can't all be met, sources get
    theirs, and languages and topics come as near as leaves every document a
    chance. The draw depends on id and seed only. Null sources
    form one source; null languages and topics count as ``other``. Documents
    without tokens are drawn with probability 0. Columns with those four names
    are replaced.
    """
    languages = {**targets.languages, OTHER: targets.languages.get(OTHER)}
    topics = {**targets.topics, OTHER: targets.topics.get(OTHER)}
    languages, topics = ({k: d[k] for k in [*(k for k in d if k != OTHER), OTHER]} for d in (languages, topics))
    n_topics, n_cells = len(topics), len(languages) * len(topics)
    cell = _index(F.col(language), [*languages]) * n_topics + _index(topic, [*topics])
    kept = [c for c in docs.columns if c not in MIX_COLUMNS]
    # The document's own columns travel as one, so that no name can clash.
    keyed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("id"),
        F.element_at(F.array(*map(F.lit, topics)), _index(topic, [*topics]) + 1).alias("mix_topic"),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("mix_tokens"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_origin"), cell.alias("_cell"))

    def opened(df: DataFrame) -> DataFrame:
        return df.select(*(F.col(f"row.`{c}`") for c in kept), *MIX_COLUMNS)

    # One row per source, with its tokens per cell.
    cells = keyed.groupBy("_origin", "_cell").agg(F.sum("mix_tokens").cast("double").alias("n"))
    sources = stored(cells.where("n > 0").groupBy("_origin").agg(
        F.collect_list(F.struct("_cell", "n")).alias("cells"), F.pow(F.sum("n"), F.lit(targets.source_power)).alias("t")),
        "mix-sources")
    scale = sources.agg(F.sum("t")).first()[0]
    if scale is None:
        return opened(keyed.withColumns({"mix_probability": F.lit(0.0), "mix_drawn": F.lit(False)}))

    factor = np.ones((len(languages), n_topics))

    def source_factor(f: np.ndarray) -> Column:
        weights = F.array(*(F.lit(float(x)) for x in f.ravel()))
        reach = F.aggregate("cells", F.lit(0.0), lambda a, c: a + c["n"] * F.element_at(weights, c["_cell"] + 1))
        return F.col("t") / scale / reach

    def sums(value: Column) -> np.ndarray:
        """Sum of ``value`` over all sources per language and topic."""
        rows = (sources.withColumn("f", source_factor(factor)).select("f", F.explode("cells").alias("c"))
                .groupBy("c._cell").agg(F.sum(value)).collect())
        out = np.zeros(n_cells)
        for k, x in rows:
            out[k] = x
        return out.reshape(factor.shape)

    def shares(mass: np.ndarray) -> np.ndarray:
        return np.concatenate([mass.sum(axis=1), mass.sum(axis=0)])

    unraked = sums(F.col("f") * F.col("c.n"))
    plain = shares(unraked)
    goal = np.concatenate([_shares(languages, unraked.sum(axis=1)), _shares(topics, unraked.sum(axis=0))])
    for eased in (False, True):
        factor, mass, now = np.ones_like(factor), unraked, plain
        for _ in range(max_rounds):
            if abs(now - goal).max() < tolerance:
                break
            for axis, part in ((1, goal[:len(languages)]), (0, goal[len(languages):])):
                have = mass.sum(axis=axis)
                step = np.expand_dims(np.divide(part, have, out=np.ones(len(part)), where=have > 0), axis)
                factor, mass = factor * step, mass * step
            factor = np.maximum(factor / factor.max(), 1e-100)
            mass = sums(F.col("f") * F.col("c.n")) * factor
            last, now = now, shares(mass)
            if abs(now - last).max() * max_rounds < abs(now - goal).max():
                break       # stands still short of the goal: the targets contradict each other
        if eased or abs(now - goal).max() < tolerance:
            break
        # The nearest shares that can be had would take some cells' weight to 0.
        goal = (1 - EASE) * now + EASE * plain

    # Probabilities are weight times budget, at most 1.
    weights = F.array(*(F.lit(float(x)) for x in factor.ravel()))
    weight = F.col("f") * F.element_at(weights, F.col("c._cell") + 1)

    def drawn(budget: float) -> np.ndarray:
        """Expected tokens of the draw per language and topic."""
        return sums(F.least(F.lit(1.0), weight * budget) * F.col("c.n"))

    flat = sources.withColumn("f", source_factor(factor)).select("f", F.explode("cells").alias("c"))
    total, least, most = flat.agg(F.sum("c.n"), F.min(weight), F.max(weight)).first()
    if keep is None:
        fits = lambda mass: abs(shares(mass) / mass.sum() - goal).max() <= slack
    else:
        fits = lambda mass: mass.sum() <= keep * total
    # Up to 1 / most nothing is cut off at 1; from 1 / least on everything is drawn.
    low, high = math.log((1 if keep is None else keep) / most), -math.log(least)
    if fits(drawn(math.exp(high))):
        low = high
    while high - low > tolerance:
        middle = (low + high) / 2
        low, high = (middle, high) if fits(drawn(math.exp(middle))) else (low, middle)
    budget = math.exp(low)

    factors = broadcast_if_small(sources.select("_origin", source_factor(factor).alias("_f")), 100_000)
    chance = F.pmod(F.xxhash64(F.lit(f"mix {seed}"), F.col("id")), F.lit(1 << 53)) / float(1 << 53)
    probability = F.when(F.col("mix_tokens") > 0, F.least(
        F.lit(1.0), F.col("_f") * F.element_at(weights, F.col("_cell") + 1) * budget)).otherwise(0.0)
    return opened(keyed.join(factors, "_origin", "left")
                  .withColumn("mix_probability", F.coalesce(probability, F.lit(0.0)))
                  .withColumn("mix_drawn", chance < F.col("mix_probability")))
