"""Weekly learning velocity against a plain-Python count over the outcomes
of the sequential progress model."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

import models
from memberflow.plans import progress
from test_replays import FOLDERS, _folder, _rows


def _weekly(progress_rows, catalog, commands):
    seen = {}
    for r in progress_rows:
        seen[(r["user_id"], r["content_key"])] = r
    _, outs = models.replay_progress(list(seen.values()), catalog, commands)
    totals = {c["content_key"]: c["total_units"] for c in catalog}
    weeks = defaultdict(list)
    for c in commands:
        if outs.get(c["seq"]) != "advanced":
            continue
        day = c["ts"].date()
        monday = day - dt.timedelta(days=day.weekday())
        key = models.js_trim(c["content_key"] or "").lower()
        weeks[(c["user_id"], monday)].append((key, models.js_number(c["unit"]) == totals[key], c["ts"]))
    out = {}
    by_user = defaultdict(list)
    for (uid, monday), rows in weeks.items():
        by_user[uid].append((monday, rows))
    for uid, items in by_user.items():
        running, prev = 0, None
        for monday, rows in sorted(items):
            running += len(rows)
            out[(uid, monday)] = (len(rows), len({k for k, _, _ in rows}), sum(f for _, f, _ in rows), running,
                                  None if prev is None else (monday - prev).days // 7,
                                  min(t for _, _, t in rows), max(t for _, _, t in rows))
            prev = monday
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_weekly_velocity_matches_brute_force(spark, data_root, folder):
    f = _folder(data_root, folder)
    want = _weekly(_rows(f, "content_progress"), _rows(f, "content_catalog"), _rows(f, "progress_commands"))
    got = {(r.user_id, r.week_start): (r.units_completed, r.contents_advanced, r.contents_finished, r.units_to_date,
                                       r.weeks_since_previous, r.first_at, r.last_at)
           for r in progress.progress_velocity_weekly(spark, f).collect()}
    assert got == want
