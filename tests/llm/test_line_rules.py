"""Word, symbol, line and repetition counts against a plain-Python version,
and the verdicts on typical documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from memberflow.llm.line_rules import clean_lines



def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            n < 50 or 100 * len(covered) > 50 * n)


def test_counts_match_plain_version(spark):
    rnd = random.Random(3)
    soup = lambda n, k: " ".join(rnd.choice(["a", "b*", "é", "𝒳#", " ", "dd", "x|y"][:k]) for _ in range(n))
    texts = [None, "", " \n\t", "one", "a b c", "a b c a b c", "a\nb\nb \nb", " lead\x0btail ", "\n".join(["x y"] * 50)]
    texts += [soup(rnd.randint(0, 120), rnd.randint(2, 7)) + "\n" + soup(3, 2) for _ in range(150)]
    texts += [" ".join(map(str, range(60_000))) + " 1 2 3", "z " * 40_000]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in clean_lines(df).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_verdicts_and_clean_text(spark):
    prose = "\n".join(f"Member {i} met office {i * 7} in March, and case{i} was closed{i}." for i in range(12))
    menu = "\n".join(f"Home | News {i} | Sport {i} | Weather {i} | Contact {i}" for i in range(12))
    shout = " ".join(f"WORD{i}!!" for i in range(80))
    cases = {1: (prose, True), 2: (menu, False), 3: (shout, False), 4: (" ".join(f"w{i}###" for i in range(90)), False),
             5: (prose + "\nAll rights reserved.\nHome | About | Help", True), 6: (prose + "\n" + menu, False)}
    df = spark.createDataFrame([(i, t) for i, (t, _) in cases.items()], "doc_id long, text string")
    got = {r.doc_id: r for r in clean_lines(df).collect()}
    assert {i: r.kept for i, r in got.items()} == {i: keep for i, (_, keep) in cases.items()}
    assert got[5].clean_text == prose and got[5].lost_words == 8
    assert clean_lines(df.limit(0)).count() == 0
