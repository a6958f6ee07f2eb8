"""Table readers: a log kept as JSON lines reads back exactly as the Parquet
table it was written from, with the declared types."""

from __future__ import annotations

import os

import pytest

from compare import diff, rows_of_spark
from memberflow.functions.text import js_trim
from memberflow.sources.tables import SCHEMAS, load_json_log, load_table
from test_replays import _folder


@pytest.mark.parametrize("name", ["webhook_events", "account_commands", "credential_events"])
def test_json_log_round_trip(spark, data_root, tmp_path, name):
    f = _folder(data_root, "odd")
    table = load_table(spark, f, name)
    path = os.path.join(str(tmp_path), name)
    # Logs carry microseconds; the JSON writer keeps milliseconds unless told.
    table.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    back = load_json_log(spark, path, name)
    assert back.schema == SCHEMAS[name]
    a, b = diff(_hashable(rows_of_spark(back)), _hashable(rows_of_spark(table)))
    assert not a and not b


def _hashable(rows):
    return [tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in rows]


def test_old_extract_gets_the_added_columns(spark, scratch_dir):
    from memberflow.plans import startup
    old = spark.createDataFrame([(1, "ebook_abundance", 3), (2, "ebook_abundance", 0)],
                                "user_id long, content_key string, current_unit int")
    old.write.parquet(os.path.join(scratch_dir, "content_progress.parquet"))
    rows = startup.conform_schema(spark, scratch_dir).collect()
    assert sorted((r.user_id, r.current_unit, r.resume_unit, r.resume_updated_at) for r in rows) == [
        (1, 3, 0, None), (2, 0, 0, None)]


def test_trim_takes_script_white_space_only(spark):
    space = "\t\n\x0b\x0c\r \xa0\u1680\u2000\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
    texts = [f"{space}a {space} b{space}", space, "", "\u200ba\x85", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", js_trim("t")).collect()
    assert [t for _, t in sorted(got)] == [f"a {space} b", "", "", "\u200ba\x85", None]
