"""The range- and chunk-splitting paths, forced on small tables by lowering
the row bounds, give the same results as the single-range path and the
sequential models."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

import models
from compare import diff, rows_of_duckdb, rows_of_spark
from memberflow.operators import chains, ordered, profiles
from memberflow.operators import progress as prog
from memberflow.plans import pricing
from memberflow.sources.tables import Tables
from test_replays import _folder, _rows


def test_gate_timeline_over_many_ranges(spark, data_root, monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 37)
    f = _folder(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW payments AS SELECT * FROM read_parquet('{os.path.join(f, 'payments.parquet')}')")
    df = pricing.gate_timeline(spark, f)
    a, b = diff(rows_of_spark(df), rows_of_duckdb(con, pricing.GATE_TIMELINE_SQL, df.columns))
    assert not a and not b


def test_profile_patches_over_many_ranges(spark, data_root, monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 7)
    f = _folder(data_root, "sf0.01")
    t = Tables(spark, f)
    patches = _rows(f, "account_commands", "WHERE kind = 'update_profile'")
    for p in patches:
        p["patch"] = dict(p["patch"]) if p["patch"] is not None else None
    outs, _ = models.apply_profile_patches(_rows(f, "members"), patches)
    got, _ = profiles.apply_profile_patches(t.members, t.account_commands.filter("kind = 'update_profile'"))
    assert {r.seq: (r.outcome, None if r.outcome != "updated" else (r.full_name, r.phone, r.country, r.lang))
            for r in got.collect()} == outs


def test_progress_chains_over_many_chunks(spark, data_root, monkeypatch):
    monkeypatch.setattr(chains, "CHUNK_ROWS", 53)
    f = _folder(data_root, "sf0.001")
    seen = {}
    for r in _rows(f, "content_progress"):
        seen[(r["user_id"], r["content_key"])] = r
    state, outs = models.replay_progress(list(seen.values()), _rows(f, "content_catalog"),
                                         _rows(f, "progress_commands"))
    t = Tables(spark, f)
    res = prog.replay_progress_log(t.content_progress, t.content_catalog, t.progress_commands)
    assert {r.seq: r.outcome for r in res.outcomes.collect()} == outs
    cols = ["current_unit", "status", "completed_at", "updated_at", "resume_unit"]
    assert {(r.user_id, r.content_key): tuple(r[c] for c in cols) for r in res.progress.collect()} == \
        {k: tuple(v[c] for c in cols) for k, v in state.items()}


def test_credentials_over_many_ranges(spark, data_root, monkeypatch):
    from memberflow.operators import credentials
    monkeypatch.setattr(ordered, "RANGE_ROWS", 13)
    f = _folder(data_root, "sf0.01")
    t = Tables(spark, f)
    outs, _ = models.replay_credentials(_rows(f, "members"), _rows(f, "credential_events"))
    got, _ = credentials.replay_credentials(t.members, t.credential_events)
    assert {r.seq: (r.kind, r.user_id, r.outcome) for r in got.collect()} == outs


def test_gate_at_checkout_requests_over_many_ranges(spark, data_root, monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 31)
    f = _folder(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("payments", "public_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(f, name + '.parquet')}')")
    df = pricing.gate_at_checkout_requests(spark, f)
    a, b = diff(rows_of_spark(df), rows_of_duckdb(con, pricing.GATE_AT_CHECKOUT_REQUESTS_SQL, df.columns))
    assert not a and not b


def test_checkout_recovery_over_many_ranges(spark, data_root, monkeypatch):
    from memberflow.plans import checkouts
    monkeypatch.setattr(ordered, "RANGE_ROWS", 23)
    f = _folder(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW checkouts AS SELECT * FROM read_parquet('{os.path.join(f, 'checkouts.parquet')}')")
    df = checkouts.checkout_recovery(spark, f)
    a, b = diff(rows_of_spark(df), rows_of_duckdb(con, checkouts.CHECKOUT_RECOVERY_SQL, df.columns))
    assert not a and not b


def test_ranges_follow_the_rows(spark, monkeypatch):
    """Thousands of ranges, none above its size; rows with equal values stay together."""
    monkeypatch.setattr(ordered, "RANGE_ROWS", 10)
    df = spark.range(60_000).select(F.pmod(F.xxhash64("id"), F.lit(10**12)).alias("v"))
    bucket, ranges = ordered.range_bucket(df, "v")
    sizes = df.groupBy(bucket.alias("r")).agg(F.count("*").alias("n"), F.min("v").alias("a"), F.max("v").alias("b"))
    rows = sorted(sizes.collect())
    assert ranges > 4096 and len(rows) > 4096 and max(r.n for r in rows) <= 10
    assert all(x.b < y.a for x, y in zip(rows, rows[1:]))


def test_binary_search_of_bounds(spark):
    values = [None, -5.0, 1.0, 1.5, 2.0, 7.25, 9.0, 1e300]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for bounds in ([1.0], [1.0, 2.0], [-7.5, 1.0, 2.0, 7.25, 1e15]):
        got = [r[1] for r in df.select("v", ordered.bounds_at_or_below(F.col("v"), bounds)).collect()]
        assert got == [0 if v is None else sum(b <= v for b in bounds) for v in values]
