"""Where learners stop in a course, against a plain-Python count."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from memberflow.operators import ordered
from memberflow.operators.progress import replay_progress_log, unit_dropoff
from memberflow.plans import progress
from memberflow.sources.tables import Tables
from tables import CATALOG, at, table


def expected(position: dict, advanced: dict, totals: dict) -> dict:
    """``position`` and ``advanced`` are keyed by (user, content) and (user, content, unit)."""
    rows = {}
    for key, total in totals.items():
        here = Counter(min(n, total) for (_, k), n in position.items() if k == key)
        for unit in range(1, total + 1):
            took = [(t - advanced[u, k, n - 1]) // dt.timedelta(microseconds=1) for (u, k, n), t in advanced.items()
                    if k == key and n == unit and (u, k, n - 1) in advanced]
            rows[key, unit] = (sum(c for n, c in here.items() if n >= unit), here[unit] if unit < total else 0,
                               round(2 * statistics.median(took)) if took else None)
    return rows


def result(df) -> dict:
    """Medians in half microseconds, as the middle of two times may lie between."""
    return {(r.content_key, r.unit): (r.reached, r.stopped, r.median_seconds and round(2e6 * r.median_seconds))
            for r in df.collect()}


@pytest.mark.parametrize("range_rows", [None, 20])
def test_whole_log(spark, data_root, monkeypatch, range_rows):
    if range_rows:
        monkeypatch.setattr(ordered, "RANGE_ROWS", range_rows)
    folder = os.path.join(data_root, "sf0.01")
    t = Tables(spark, folder)
    res = replay_progress_log(t.content_progress, t.content_catalog, t.progress_commands)
    position = {(r.user_id, r.content_key): r.current_unit for r in res.progress.collect()}
    advanced = {(r.user_id, r.k, int(r.x)): r.ts for r in res.outcomes.where("outcome = 'advanced'").collect()}
    totals = {r.content_key: r.total_units for r in t.content_catalog.where("is_active").collect()}
    assert result(progress.unit_dropoff(spark, folder)) == expected(position, advanced, totals)


def test_nobody_and_past_the_end(spark):
    catalog = table(spark, "content_catalog", CATALOG)
    rows = [dict(user_id=1, content_key="ebook_abundance", current_unit=99, status="completed", updated_at=at())]
    outcomes = spark.createDataFrame([(1, "ebook_abundance", 2, at(), "repeat")],
                                     "user_id long, k string, x int, ts timestamp, outcome string")
    out = unit_dropoff(table(spark, "content_progress", rows), outcomes, catalog)
    assert out.where(F.col("content_key") == "truth_path").agg(F.sum("reached")).first()[0] == 0
    assert result(out)["ebook_abundance", 10] == (1, 0, None) and out.count() == 50
