"""Source mixing: the draw has the wanted shares of every marginal."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from memberflow.llm.source_mix import MixTargets, mix_sources

TARGETS = MixTargets({"en": 0.5, "de": 0.3, "fr": 0.2}, {"law": 0.4, "other": 0.6}, source_power=0.5)


def test_expected_tokens_have_the_target_shares(spark):
    rnd = random.Random(6)
    rows = [(i, rnd.choice("aaaaaabc"), rnd.choice(["en"] * 6 + ["de", "de", "fr"]), rnd.choice(["law", "x", None]),
             rnd.randint(1, 900)) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, kind string, n long")
    out = mix_sources(df, TARGETS, topic=F.col("kind"), tokens=F.col("n"), keep=0.2).toPandas()
    assert len(out) == len(rows) and out["mix_probability"].between(0, 1).all()
    out["expected"] = out["n"] * out["mix_probability"]
    total = out["expected"].sum()
    assert total == pytest.approx(0.2 * out["n"].sum(), rel=0.01)
    share = lambda by: (out.groupby(by)["expected"].sum() / total).to_dict()
    assert share("lang") == pytest.approx(TARGETS.languages, abs=0.005)
    assert share("mix_topic") == pytest.approx(TARGETS.topics, abs=0.005)
    now = out.groupby("source")["n"].sum() ** 0.5
    assert share("source") == pytest.approx((now / now.sum()).to_dict(), abs=0.005)
    drawn = out[out["mix_drawn"]]
    assert drawn["n"].sum() == pytest.approx(total, rel=0.08)
    assert (drawn.groupby("lang")["n"].sum() / drawn["n"].sum()).to_dict() == pytest.approx(TARGETS.languages, abs=0.05)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 5), (1, None, None, None, 5), (None, "a", "xx", "law", None), (3, "a", "en", "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, kind string, mix_tokens long")
    out = mix_sources(df, TARGETS, topic=F.col("kind"), tokens=F.col("mix_tokens"), keep=1.0).collect()
    assert sorted(r.mix_probability for r in out) == pytest.approx([0, 0, 1, 1])
    assert mix_sources(df.limit(0), TARGETS, topic=F.col("kind"), tokens=F.lit(1)).count() == 0
    assert mix_sources(df, TARGETS, topic=F.col("kind"), tokens=F.lit(0)).where("mix_drawn").count() == 0


def test_unlisted_languages_keep_their_share(spark):
    # Source "c" has nothing but unlisted languages, and "a" has some of them.
    rows = [(i, "aaaaaaabbc"[i % 10], ("xx", None)[i // 10 % 2] if i % 10 in (5, 6, 9) else ("en", "de", "fr")[i % 3],
             100) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long")
    out = mix_sources(df, TARGETS, topic=F.lit("law"), tokens=F.col("n"), keep=0.3).toPandas()
    out["listed"] = out["lang"].isin(["en", "de", "fr"])
    source = out.groupby("source")["mix_probability"].sum() / out["mix_probability"].sum()
    wanted = source["c"] + source["a"] * 2 / 7
    assert out.loc[~out["listed"], "mix_probability"].sum() / out["mix_probability"].sum() == pytest.approx(wanted, abs=0.01)
    assert out["mix_probability"].min() > 0.02


@pytest.mark.parametrize("other", [0.0, 0.01])
def test_contradicting_targets_leave_every_document_a_chance(spark, other):
    # The share of source "c" alone is above the one wanted for its language.
    rows = [(i, "aaaaaaabbc"[i % 10], "xx" if i % 10 in (6, 9) else ("en", "de", "fr")[i % 3], 100) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long")
    targets = MixTargets({**TARGETS.languages, "other": other}, TARGETS.topics, source_power=0.5)
    out = mix_sources(df, targets, topic=F.lit("law"), tokens=F.col("n"), keep=0.3).toPandas()
    share = out.groupby("source")["mix_probability"].sum() / out["mix_probability"].sum()
    now = out.groupby("source")["n"].sum() ** 0.5
    assert share.to_dict() == pytest.approx((now / now.sum()).to_dict(), abs=0.01)
    assert out["mix_probability"].min() > 0.01


def test_the_draw_is_as_large_as_the_targets_allow(spark):
    # English is half of what is wanted for it, so about half of everything can be drawn.
    rows = [(i, "ab"[i % 2], "en" if i % 4 == i % 2 else ("de", "fr")[i % 10 < 4], 100, "kept") for i in range(8000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long, _cell string")
    out = mix_sources(df, MixTargets({"en": 0.8, "de": 0.12, "fr": 0.08}, {}), topic=F.lit("x"), tokens=F.col("n"))
    assert out.columns[:5] == df.columns and {r[0] for r in out.select("_cell").distinct().collect()} == {"kept"}
    got = out.toPandas()
    share = got.groupby("lang")["mix_probability"].sum() / got["mix_probability"].sum()
    now = (got["lang"] == "en").mean()
    assert share["en"] == pytest.approx(0.79, abs=0.002) and got["mix_probability"].mean() == pytest.approx(now / 0.79, abs=0.01)
    even = MixTargets({k: float((got["lang"] == k).mean()) for k in ("en", "de", "fr")}, {}, source_power=1)
    assert mix_sources(df, even, topic=F.lit("x"), tokens=F.col("n")).where("not mix_drawn").count() == 0
