"""Merging accounts and comparing payments, against plain Python and by hand."""

from __future__ import annotations

import json
import os

import pytest
from tables import at, member, table
from test_onboarding import rows

import models
from memberflow.operators.account_merge import STATUS_ORDER, merge_accounts
from memberflow.plans.accounts import merge_duplicate_accounts


def merged_progress(progress, survivor):
    out = {}
    for r in progress:
        out.setdefault((survivor.get(r["user_id"], r["user_id"]), r["content_key"]), []).append(r)
    some = lambda f, rs, c: f((r[c] for r in rs if r[c] is not None), default=None)
    rank = lambda s: STATUS_ORDER.index(s) if s in STATUS_ORDER else -1
    return {k: (some(max, rs, "current_unit"), min((r["status"] for r in rs), key=lambda s: (-rank(s), s)),
                *(some(min, rs, c) for c in ("unlocked_at", "started_at", "completed_at")),
                *(some(max, rs, c) for c in ("updated_at", "resume_unit", "resume_updated_at"))) for k, rs in out.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_merge_matches_plain_version(spark, data_root, scratch_dir, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root), folder)
    members, aliases, checkouts = (rows(path, t) for t in ("members", "email_aliases", "checkouts"))
    ids, clusters = {m["id"] for m in members}, {}
    for user, (cluster, _) in models.identity_clusters(members, aliases, checkouts).items():
        clusters.setdefault(cluster, []).append(user)
    survivor = {u: min(us, key=lambda i: (i not in ids, i)) for us in clusters.values() for u in us}

    got = {(r.user_id, r.content_key): tuple(r)[2:] for r in merge_duplicate_accounts(spark, path, scratch_dir).collect()}
    assert got == merged_progress(rows(path, "content_progress"), survivor)
    table_of = lambda name: spark.read.parquet(f"{scratch_dir}/{name}/*")
    assert {r.user_id: r.survivor_id for r in table_of("merged_accounts").collect()} == {
        u: s for u, s in survivor.items() if u != s}
    assert {r.id for r in table_of("members").collect()} == {i for i in ids if survivor[i] == i}
    known = {e["email"].lower() for e in aliases}
    held = {(r.user_id, r.email.lower()) for r in table_of("email_aliases").collect()}
    assert held >= {(survivor[a["user_id"]], a["email"].lower()) for a in aliases}
    assert {e for _, e in held} == known | {m["email"].lower() for m in members
                                            if m["email"] and m["email"].strip() and survivor[m["id"]] != m["id"]}
    assert {r.id: r.user_id for r in table_of("checkouts").collect()} == {
        c["id"]: survivor.get(c["user_id"]) for c in checkouts}

    # Merging the merged tables changes nothing.
    again = merge_accounts(*(table_of(t) for t in ("members", "email_aliases", "checkouts", "content_progress")))
    assert again.survivors.count() == 0
    for name, df in (("members", again.members), ("email_aliases", again.aliases), ("checkouts", again.checkouts),
                     ("content_progress", again.progress)):
        before = table_of(name)
        assert df.exceptAll(before).count() == before.exceptAll(df).count() == 0, name


def test_codes_and_credits_follow_the_survivor(spark):
    people = [member(1, email="a@x.com", referrals=2), member(5, email=" A@X.com", referrals=3, refid="OLD"),
              member(6, email="c@x.com", referredby=" old"), member(7, email="d@x.com", referredby="REF1", referrals=None)]
    none = {t: table(spark, t, []) for t in ("email_aliases", "checkouts", "content_progress")}
    out = merge_accounts(table(spark, "members", people), *none.values())
    assert {r.id: (r.referrals, r.referredby) for r in out.members.collect()} == {
        1: (5, None), 6: (0, "REF1"), 7: (None, "REF1")}
    assert merge_accounts(table(spark, "members", []), *none.values()).members.count() == 0


