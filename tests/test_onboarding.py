"""The onboarding replay against a one-by-one replay in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import duckdb
import pytest
from tables import at, member, table

import models
from memberflow.operators import onboarding, ordered
from memberflow.plans.onboarding import replay_onboarding


def rows(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = f"{folder}/{name}.parquet"
    cur = con.execute(f"SELECT * FROM read_parquet('{path + '/*.parquet' * os.path.isdir(path)}')")
    names = [d[0] for d in cur.description]
    plain_time = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
    return [dict(zip(names, map(plain_time, r), strict=True)) for r in cur.fetchall()]


def plain(folder):
    """Outcomes, and the state of every session, after one request at a time."""
    stored = {}
    for c in rows(folder, "checkouts"):
        stored.setdefault(c["stripe_session_id"], c)
    events, deliveries = {}, rows(folder, "webhook_events")
    sessions = {seq: r[2] for seq, r in models.route_events(deliveries).items()}
    for e in deliveries:
        events.setdefault(sessions.get(e["seq"]), []).append(e)
    members = rows(folder, "members")
    emails = [m["email"] for m in members if m["email"] is not None]
    exact, lower = set(emails), {e.lower() for e in emails}
    users, codes = {m["username"] for m in members}, {m["refid"].upper() for m in members if m["refid"] is not None}
    requests = {r["seq"]: r for r in rows(folder, "public_requests") if r["route"] in ("verify_session", "create_account")}
    used, out = {}, {}
    for seq, d in sorted(models.parse_requests(requests.values()).items()):
        ts, route = requests[seq]["ts"], requests[seq]["route"]
        raw, verify = d["session_id"], route == "verify_session"
        sid = models.js_trim(raw or "")[:255] if verify else models.js_trim(raw or "")
        known = [e for e in events.get(sid, []) if e["received_at"] <= ts]
        c = models.ingest_webhooks([stored[sid]] if sid in stored else [], known).get(sid)
        user = None
        if not (sid if verify else raw or "").startswith("cs_"):
            o = "invalid_session"
        elif not verify and not d["password_hash"]:
            o = "password_required"
        elif c is None:
            o = "not_found"
        elif c["payment_status"] != "paid":
            o = "not_paid"
        elif c["signup_used"] or sid in used:
            o = "already_used"
        elif verify:
            o = "account_exists" if (c["email"] or "").lower() in lower else "authorized"
            if o == "account_exists":
                used[sid] = (None, c["signup_used_at"] or ts)
        else:
            email = models.js_trim(c["email"] or "").lower()
            name, phone, code = models.derive_identity(d["username"], c["email"], c["phone"], ts)
            if not (models.js_trim(c["full_name"] or "") and email and phone):
                o = "incomplete"
            elif email in exact:
                o = "email_taken"
            elif name in users:
                o = "username_taken"
            elif code.upper() in codes:
                o = "refid_taken"
            else:
                o, user = "accepted", d["new_user_id"]
                exact.add(email)
                lower.add(email)
                users.add(name)
                codes.add(code.upper())
                used[sid] = (user, ts)
        out[seq] = (route, o, user)
    final = models.ingest_webhooks(stored.values(), deliveries)
    state = {s: (used[s][0] or c["user_id"], True, used[s][1]) if s in used else
             (c["user_id"], c["signup_used"], c["signup_used_at"]) for s, c in final.items()}
    return out, state


def check(spark, folder, out_root):
    want, state = plain(folder)
    got = {r.seq: (r.route, r.outcome, r.user_id) for r in replay_onboarding(spark, folder, out_root=out_root).collect()}
    assert got == want
    next_checkouts = spark.read.parquet(f"{out_root}/checkouts/*")
    assert {r.stripe_session_id: (r.user_id, r.signup_used, r.signup_used_at) for r in next_checkouts.collect()} == state
    opened = [u for _, o, u in want.values() if o == "accepted"]
    members = [r.id for r in spark.read.parquet(f"{out_root}/members/*").select("id").collect()]
    assert len(members) == len(rows(folder, "members")) + len(opened) and set(opened) <= set(members)
    return want


@pytest.mark.parametrize("range_rows", [500_000, 300])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_one_by_one_replay(spark, data_root, scratch_dir, monkeypatch, folder, range_rows):
    monkeypatch.setattr(ordered, "RANGE_ROWS", range_rows)
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root), folder)
    check(spark, path, scratch_dir + "/out")


def test_notices_between_requests(spark, scratch_dir):
    """Made-up buyers whose requests come before, between and after the notices."""
    def notice(seq, minute, session, kind="completed", status="paid", email=None):
        body = {"id": f"evt_{seq}", "type": f"checkout.session.{kind}", "data": {"object": {
            "id": session, "payment_status": status, "customer_email": email or f"{session[3:]}@example.com",
            "metadata": {"fullName": "Buyer", "phone": "5550001"}}}}
        return dict(seq=seq, received_at=at(minute), event_type=body["type"], signature_ok=True, body=json.dumps(body))

    def verify(seq, minute, session):
        return dict(seq=seq, ts=at(minute), route="verify_session", body=json.dumps({"session_id": session}))

    def signup(seq, minute, session, user):
        return dict(seq=seq, ts=at(minute), route="create_account", body=json.dumps(
            {"sessionId": session, "username": f"user{user}", "passwordHash": "h", "newUserId": user}))

    requests = [
        signup(1, 0, "cs_a", 100),                                # before any notice
        signup(2, 2, "cs_a", 101), signup(3, 4, "cs_a", 102),     # unpaid, then paid
        verify(4, 5, "cs_a"), verify(5, 5, "cs_b"),               # the same buyer's second purchase
        verify(6, 6, "cs_b"), signup(7, 7, "cs_b", 103),
        verify(8, 8, "cs_c"), verify(9, 8, "cs_c"), signup(10, 9, "cs_c", 104), verify(11, 12, "cs_d"),
        signup(12, 12, "cs_e", 105),                              # address in capitals: a check uses it up, a signup doesn't
        verify(13, 12, "cs_f"), signup(14, 12, "cs_f", 106)]
    notices = [notice(1, 1, "cs_a", status="unpaid"), notice(2, 3, "cs_a"), notice(3, 3, "cs_b", email="a@example.com"),
               notice(4, 3, "cs_c"), notice(5, 10, "cs_d", "expired"), notice(7, 11, "cs_d", "expired"), notice(6, 12, "cs_d"),
               notice(8, 3, "cs_e", email="old@example.com"), notice(9, 3, "cs_f", email="old@example.com")]
    tables = {"public_requests": requests, "webhook_events": notices, "checkouts": [], "email_aliases": [],
              "members": [member(1, email="Old@Example.com")]}
    for name, data in tables.items():
        table(spark, name, data).coalesce(1).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    want = check(spark, scratch_dir + "/in", scratch_dir + "/out")
    assert [want[k][1] for k in range(1, 15)] == [
        "not_found", "not_paid", "accepted", "already_used", "account_exists", "already_used", "already_used",
        "authorized", "authorized", "accepted", "not_paid", "accepted", "account_exists", "already_used"]


def test_odd_requests_and_one_read_of_the_tables(spark, scratch_dir, monkeypatch):
    """Made-up requests without a session, password or known buyer, and a delivery logged twice."""
    def ask(seq, route, **body):
        return dict(seq=seq, ts=at(seq), route=route, body=json.dumps(body))

    paid = {"id": "evt_1", "type": "checkout.session.completed", "data": {"object": {
        "id": "cs_a", "payment_status": "paid", "customer_email": "a@example.com", "metadata": {"fullName": "A", "phone": "5550001"}}}}
    notice = dict(seq=1, received_at=at(0), event_type=paid["type"], signature_ok=True, body=json.dumps(paid))
    stored = dict(id=1, stripe_session_id="cs_old", email="", lang="es", payment_status="paid", signup_used=False,
                  created_at=at(0), updated_at=at(0))
    tables = {"webhook_events": [notice, notice], "checkouts": [stored], "email_aliases": [], "members": [member(1, email=None)],
              "public_requests": [
                  ask(1, "verify_session"), ask(2, "create_account", passwordHash="h", newUserId=7), ask(3, "create_account"),
                  ask(4, "create_account", sessionId=" cs_a", passwordHash="h", newUserId=8),
                  ask(5, "verify_session", sessionId=" cs_a "), ask(6, "create_account", sessionId="cs_a"),
                  ask(7, "create_account", sessionId="cs_old", passwordHash="h", newUserId=9),
                  ask(8, "create_account", sessionId="cs_a ", passwordHash="h", newUserId=10),
                  ask(9, "verify_session", sessionId="cs_a")]}
    for name, data in tables.items():
        table(spark, name, data).coalesce(1).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    results = []
    replay = onboarding.replay_onboarding
    monkeypatch.setattr(onboarding, "replay_onboarding", lambda *args: results.append(replay(*args)) or results[-1])
    want = check(spark, scratch_dir + "/in", scratch_dir + "/out")
    assert [want[k][1] for k in range(1, 10)] == [
        "invalid_session", "invalid_session", "invalid_session", "invalid_session", "authorized", "password_required",
        "incomplete", "accepted", "already_used"]
    # The next checkouts come from one scan of the stored ones and one of the deliveries.
    plan = results[0][3]._jdf.queryExecution().analyzed().toString()
    assert len(re.findall(r"Relation \[id#\d+L,stripe_session_id#", plan)) == 1
    assert len(re.findall(r"Relation \[seq#\d+L,received_at#", plan)) == 1
