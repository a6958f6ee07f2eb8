"""Line-first cleaning of documents, with DataFrame functions only.

Every line is judged by itself: a line of symbols, of menu entries, of a stock
phrase or a short fragment without closing punctuation goes. A document that
loses too large a share of its words that way is rejected, as is one that is
very short or that mostly repeats itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE, NO_SPACE = "[\\x20\\x09-\\x0D]+", "[^\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
# Characters that prose uses rarely; a line with one for every six characters is no sentence.
MARKS, MARKS_PER_CHAR = "[#*$%&|<>!=_~^{}\\\\\\[\\]]+", 1 / 6
CLOSING = "[.!?:;\u2026\u3002\uFF01\uFF1F][\"'\u201D\u2019\u00BB)]*$"
SEPARATORS = " [|>\u00BB\u00B7\u2022/] "
STOCK_PHRASES = ("(?i)all rights reserved|cookie policy|privacy policy|terms of (use|service)|accept (all )?cookies"
                 "|sign up for our|subscribe to our|enable javascript|skip to (main )?content")
# Longer lines are paragraphs: a stock phrase inside one is quoted or discussed.
STOCK_LINE_CHARS = 300


def _count(text: Column | str, chars: str) -> Column:
    """Number of characters of ``text`` that the class ``chars`` matches."""
    return F.length(text) - F.length(F.regexp_replace(text, chars, ""))


def _bad_line(line: Column, fragment_words: int) -> Column:
    """Whether a line fails the punctuation, navigation or boilerplate rule."""
    words = F.regexp_count(line, F.lit(NO_SPACE))
    symbols = _count(line, MARKS) > F.length(line) * MARKS_PER_CHAR
    fragment = (F.length(line) < 20 * fragment_words) & ~F.substring(F.rtrim(line), -4, 4).rlike(CLOSING) & (
        words < fragment_words)
    menu = line.rlike(SEPARATORS) & (F.regexp_count(line, F.lit(SEPARATORS)) * 5 >= words)
    stock = (F.length(line) < STOCK_LINE_CHARS) & line.rlike(STOCK_PHRASES)
    return symbols | fragment | menu | stock


def _with_repeated_runs(rows: DataFrame) -> DataFrame:
    """Adds ``_repeated``: positions of the runs of three ``_words`` that
    occur at least twice in a text.

    Runs are sorted by a hash of 64 bits and their position, so that equal runs
    are neighbours, and neighbours with equal hashes are compared word by word.
    The steps are separate columns because a lambda would evaluate a nested array
    for every element.
    """
    word = lambda run, k: F.get("_words", run["at"] + k)

    def same(x: Column, y: Column) -> Column:
        return reduce(Column.__and__, [x["hash"] == y["hash"], *(word(x, k) == word(y, k) for k in range(3))])

    return (rows
            .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
            .withColumn("_sorted", F.sort_array(F.transform("_hashes", lambda x, i: F.struct(
                F.xxhash64(x, F.get("_hashes", i + 1), F.get("_hashes", i + 2)).alias("hash"), i.alias("at")))))
            .withColumn("_repeated", F.transform(
                F.filter("_sorted", lambda x, i: same(x, F.get("_sorted", i + 1)) | same(x, F.get("_sorted", i - 1))),
                lambda x: x["at"])))


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                max_repeat_percent: int = 50, max_lost_percent: int = 40, fragment_words: int = 6) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, lost_words, kept, clean_text) for every row of ``docs``.

    ``clean_text`` holds the lines that pass. ``base_failed`` is set for
    fewer than ``min_words`` words or more than ``max_repeat_percent`` percent
    of them in repeated runs of three; ``kept`` needs that to be false and at
    most ``max_lost_percent`` percent of the words lost with failed lines.
    Null and empty texts have no words and are rejected. Rows are judged one
    by one, so repeated ids are no matter; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
    rows = _with_repeated_runs(rows)
    rows = rows.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(NO_SPACE)))
    rows = rows.withColumn("_bad", F.filter("_lines", lambda x: _bad_line(x, fragment_words)))
    out = rows.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", SPACE, "")).cast("long").alias("word_chars"),
        _count("_text", SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(F.flatten(F.transform("_repeated", lambda p: F.array(p, p + 1, p + 2)))))
        .cast("long").alias("n_repeat_words"),
        F.regexp_count(F.array_join("_bad", "\n"), F.lit(NO_SPACE)).cast("long").alias("lost_words"),
        F.array_join(F.filter("_lines", lambda x: ~_bad_line(x, fragment_words)), "\n").alias("clean_text"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    return out.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_words") * 100 <= F.col("n_words") * max_lost_percent))
