"""Search result pages against a plain-Python paging of the matched rows,
through the per-term group limit and through the range-numbered path used
for deep pages."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from memberflow.operators import members as ops
from memberflow.plans.members import page_members
from memberflow.sources.tables import Tables
from tables import T0, member, table
from test_replays import _folder


def _brute_pages(req, hits):
    by_term = defaultdict(list)
    for h in hits:
        by_term[h["term"]].append(h)
    oldest = dt.datetime.min
    for rows in by_term.values():
        # Newest first with missing creation times ahead of all, then by id.
        rows.sort(key=lambda r: (r["created_at"] is not None, -(r["created_at"] or oldest).timestamp()
                                 if r["created_at"] else 0, r["id"]))
    out = set()
    for r in req:
        rows = by_term.get(r["term"], [])
        lo = (r["page"] - 1) * r["page_size"]
        for pos in range(lo, min(lo + r["page_size"], len(rows))):
            out.add((r["seq"], pos + 1, rows[pos]["id"]))
    return out


def _check(spark, parsed, members):
    req = [r.asDict() for r in ops.search_requests(parsed).collect()]
    hits = [r.asDict() for r in ops.match_terms(members.select("id", "created_at", "full_name", "email", "refid"),
                                                ops.search_requests(parsed)).collect()]
    got = {(r.seq, r.position, r.id) for r in ops.page_members(parsed, members).collect()}
    assert got == _brute_pages(req, hits)


def test_terms_found_by_pieces_match_a_full_comparison(spark, data_root):
    people = Tables(spark, _folder(data_root, "sf0.01")).members.select("id", "full_name", "email", "refid")
    terms = ["", "a", "ma", "mar", "maria", "m%a", "mar%a", "ana_", "%", "__", "example.com", "b\\_c", "\\", "a%%b", "é",
             "josé", "garc_a", "no such name", "l%z%com", "ñ a", "ar\\"]
    df = spark.createDataFrame([(t,) for t in terms + terms[:4]], "term string")
    got = sorted((r.term, r.id) for r in ops.match_terms(people, df).collect())
    want = sorted((t, r.id) for t in terms for r in ops.search_members(people, t).collect())
    assert got == want and len({t for t, _ in got}) > 8


def test_a_negative_page_fails_alone(spark, scratch_dir):
    bodies = ['{"search": "member", "page": 1}', '{"search": "member", "page": -1}', '{"search": "", "pageSize": "-5"}']
    table(spark, "public_requests", [dict(seq=i + 1, ts=T0, route="search_members", body=b) for i, b in enumerate(bodies)]
          ).write.parquet(f"{scratch_dir}/in/public_requests.parquet")
    table(spark, "members", [member(1), member(2)]).write.parquet(f"{scratch_dir}/in/members.parquet")
    out = page_members(spark, f"{scratch_dir}/in", out_root=f"{scratch_dir}/out").collect()
    assert {(r.seq, r.id) for r in out} == {(1, 1), (1, 2)}
    rejected = spark.read.parquet(f"{scratch_dir}/out/rejected_searches/*").collect()
    assert {(r.seq, r.page, r.page_size) for r in rejected} == {(2, -1, 20), (3, 1, -5)}
