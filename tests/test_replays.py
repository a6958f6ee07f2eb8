"""Replays against hand-written cases and against the sequential models of
``models.py`` over whole test tables (sf0.001 and the odd tables)."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import models
from memberflow.operators import credentials, email_changes, graph, ordered, profiles, purchases
from memberflow.operators import progress as prog
from memberflow.operators import reconcile
from memberflow.plans.email import member_history
from memberflow.sources.tables import SCHEMAS, Tables
from tables import CATALOG, T0, at, member, table


def _cmd(seq, kind, key, unit, uid=1, answers=None, minutes=None):
    return dict(seq=seq, ts=at(minutes if minutes is not None else seq), user_id=uid, kind=kind,
                content_key=key, unit=unit, answers=answers)


def test_units_advance_one_at_a_time(spark):
    cmds = table(spark, "progress_commands", [_cmd(i + 1, "complete", "ebook_abundance", u)
                                              for i, u in enumerate(["1", "3", "2", "2", "4", "3"])])
    res = prog.replay_progress_log(table(spark, "content_progress", []),
                                   table(spark, "content_catalog", CATALOG), cmds)
    got = [r.outcome for r in res.outcomes.orderBy("seq").collect()]
    assert got == ["advanced", "PROGRESS_OUT_OF_SEQUENCE", "advanced", "unchanged", "PROGRESS_OUT_OF_SEQUENCE",
                   "advanced"]
    assert res.progress.first().current_unit == 3


def test_resume_limits(spark):
    stored = table(spark, "content_progress", [dict(user_id=1, content_key="truth_path", current_unit=39,
                                                    status="unlocked", updated_at=T0, resume_unit=0)])
    cmds = table(spark, "progress_commands", [_cmd(1, "resume", "truth_path", "41"),
                                              _cmd(2, "resume", "ebook_abundance", "11"),
                                              _cmd(3, "resume", " Truth_Path ", "40"),
                                              _cmd(4, "resume", "workshop", "1"),
                                              _cmd(5, "Complete", "ebook_abundance", "1")])
    res = prog.replay_progress_log(stored, table(spark, "content_catalog", CATALOG), cmds)
    got = [r.outcome for r in res.outcomes.orderBy("seq").collect()]
    assert got == ["RESUME_OUT_OF_SEQUENCE", "INVALID_RESUME_UNIT", "saved", "UNSUPPORTED_CONTENT", "unknown_kind"]


def test_units_far_beyond_the_total(spark):
    progress = table(spark, "content_progress", [
        dict(user_id=1, content_key="truth_path", current_unit=2, status="in_progress"),
        dict(user_id=2, content_key="truth_path", current_unit=2, status="paused")])
    log = table(spark, "progress_commands", [
        _cmd(1, "resume", "truth_path", "3000000000"), _cmd(2, "complete", "truth_path", "1e30"),
        _cmd(3, "resume", "truth_path", "2"), _cmd(4, "resume", "truth_path", "2", uid=2)])
    res = prog.replay_progress_log(progress, table(spark, "content_catalog", CATALOG), log)
    assert {r.seq: r.outcome for r in res.outcomes.collect()} == {
        1: "RESUME_OUT_OF_SEQUENCE", 2: "INVALID_PROGRESS_UNIT", 3: "saved", 4: "CONTENT_LOCKED"}


def test_passed_quiz_unlocks_gated_program(spark):
    right = {f"q{i}": a for i, a in enumerate("CCBBBCC", 1)}
    rows = [_cmd(1, "quiz", None, None, answers=right), _cmd(2, "complete", "truth_path", "1")]
    rows += [_cmd(10 + u, "complete", "ebook_abundance", str(u)) for u in range(1, 11)]
    rows += [_cmd(30, "quiz", None, None, answers=right), _cmd(31, "complete", "truth_path", "1")]
    res = prog.replay_progress_log(table(spark, "content_progress", []), table(spark, "content_catalog", CATALOG),
                                   table(spark, "progress_commands", rows))
    got = {r.seq: r.outcome for r in res.outcomes.collect()}
    assert (got[1], got[2], got[30], got[31]) == ("EBOOK_NOT_COMPLETED", "CONTENT_LOCKED", "passed", "advanced")
    tp = res.progress.filter(F.col("content_key") == "truth_path").first()
    assert (tp.status, tp.current_unit, tp.unlocked_at, tp.started_at) == ("in_progress", 1, at(30), at(31))


def test_program_openings_are_found_once(spark):
    """Members without an account row, blank keys and a stored row that comes twice."""
    stored = dict(user_id=1, content_key="truth_path", current_unit=3, status="in_progress", updated_at=T0, resume_unit=0)
    log = [_cmd(1, "complete", "truth_path", "4"), _cmd(2, "complete", "truth_path", "1", uid=2),
           _cmd(3, "resume", "truth_path", None), _cmd(4, "complete", None, "1"), _cmd(5, "resume", "truth_path", "5"),
           _cmd(6, "quiz", None, None, uid=2), _cmd(7, "resume", "truth_path", "1", uid=2)]
    res = prog.replay_progress_log(table(spark, "content_progress", [stored, stored]),
                                   table(spark, "content_catalog", CATALOG), table(spark, "progress_commands", log))
    assert {r.seq: r.outcome for r in res.outcomes.collect()} == {
        1: "advanced", 2: "CONTENT_LOCKED", 3: "bad_request", 4: "bad_request", 5: "saved", 6: "QUIZ_INCOMPLETE",
        7: "CONTENT_LOCKED"}
    assert [(r.user_id, r.current_unit, r.resume_unit) for r in res.progress.collect()] == [(1, 4, 5)]
    # Passed quizzes meet the stored statuses in a full join, which no result repeats.
    assert "FullOuter" not in res.outcomes._jdf.queryExecution().analyzed().toString()


def test_replay_reads_the_catalog_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(item):
        reads.add(1)
        return tuple(item.get(name) for name in SCHEMAS["content_catalog"].names)
    catalog = spark.createDataFrame(spark.sparkContext.parallelize(CATALOG, 1).map(read), SCHEMAS["content_catalog"])
    res = prog.replay_progress_log(table(spark, "content_progress", []), catalog,
                                   table(spark, "progress_commands", [_cmd(1, "complete", "ebook_abundance", "1")]))
    assert [r.outcome for r in res.outcomes.collect()] == ["advanced"]
    assert res.progress.count() == 1 and reads.value == len(CATALOG)


def test_checkout_merge_keeps_paid_at_after_expiry(spark):
    up = spark.createDataFrame(
        [(1, at(1), "cs_1", "pi_1", "a@x.com", "Ana", "", "MX", "", "es", 49500, "usd", "paid", True),
         (2, at(2), "cs_1", None, "a@x.com", "", "", "", "", "es", 49500, "usd", "paid", True)],
        "seq long, received_at timestamp, session_id string, payment_intent string, email string, "
        "full_name string, phone string, country string, ref_code string, lang string, amount_total long, "
        "currency string, payment_status string, valid boolean")
    notes = spark.createDataFrame([(3, at(3), "cs_1", "set_expired"), (0, at(0), "cs_2", "set_failed"),
                                   (4, at(4), "cs_unknown", "set_failed")],
                                  "seq long, received_at timestamp, session_id string, action string")
    out = reconcile.apply_checkout_events(table(spark, "checkouts", []), reconcile.checkout_events(up, notes))
    rows = {r.stripe_session_id: r for r in out.collect()}
    assert set(rows) == {"cs_1"}
    r = rows["cs_1"]
    assert (r.payment_status, r.paid_at, r.full_name, r.stripe_payment_intent, r.updated_at, r.created_at) == \
        ("expired", at(1), "Ana", "pi_1", at(3), at(1))


def test_signups_compete_for_keys(spark):
    # Made-up account requests and purchases.
    co = table(spark, "checkouts", [dict(stripe_session_id=f"cs_{i}", email=e, full_name="N", phone="5551234",
                                         payment_status="paid", signup_used=False, ref_code="")
                                    for i, e in [(1, "a@x.com"), (2, "b@x.com"), (3, "b@x.com")]])
    req = spark.createDataFrame([(1, at(1), "cs_1", "x", "h", 101), (2, at(2), "cs_2", "x", "h", 102),
                                 (3, at(3), "cs_3", "y", "h", 103)],
                                "seq long, ts timestamp, session_id string, username string, "
                                "password_hash string, new_user_id long")
    out, m, a, c = purchases.provision_members(req, co, table(spark, "members", []), table(spark, "email_aliases", []))
    got = {r.seq: r.outcome for r in out.collect()}
    assert got == {1: "accepted", 2: "username_taken", 3: "accepted"}
    assert m.count() == 2 and a.count() == 2
    assert c.filter("signup_used").count() == 2


def _email_state(spark, cmds, pending=None):
    members = table(spark, "members", [member(1), member(2)])
    return email_changes.replay_email_log(table(spark, "account_commands", cmds), members,
                                          table(spark, "email_aliases", []), table(spark, "checkouts", []),
                                          table(spark, "pending_changes", pending or []))


def _req(seq, secs, email, uid=1, send=True, h="h1"):
    return dict(seq=seq, ts=at(seconds=secs), user_id=uid, kind="request_email_change", new_email=email,
                password_ok=True, send_ok=send, code_hash=h)


def _conf(seq, secs, code="123456", uid=1, h="h1"):
    return dict(seq=seq, ts=at(seconds=secs), user_id=uid, kind="confirm_email_change", code=code, code_hash=h)


def test_email_cooldown_applies_to_the_same_address(spark):
    res = _email_state(spark, [_req(1, 0, "n@x.com"), _req(2, 59, "n@x.com"), _req(3, 60, "n@x.com"),
                               _req(4, 61, "o@x.com")])
    assert [r.outcome for r in res.outcomes.orderBy("seq").collect()] == ["issued", "cooldown", "issued", "issued"]


def test_five_wrong_codes_lock_the_request(spark):
    cmds = [_req(1, 0, "n@x.com")] + [_conf(2 + i, 10 + i, h="bad") for i in range(5)] + [_conf(9, 30)]
    res = _email_state(spark, cmds)
    got = [r.outcome for r in res.outcomes.orderBy("seq").collect()]
    assert got == ["issued"] + ["wrong_code"] * 5 + ["too_many_attempts"]
    assert res.pending.count() == 0


def test_code_expires_at_fifteen_minutes(spark):
    res = _email_state(spark, [_req(1, 0, "n@x.com"), _conf(2, 900)])
    assert [r.outcome for r in res.outcomes.orderBy("seq").collect()] == ["issued", "expired"]


def test_first_confirmation_keeps_a_contested_address(spark):
    cmds = [_req(1, 0, "n@x.com", uid=1), _req(2, 1, "n@x.com", uid=2, h="h2"),
            _conf(3, 5, uid=2, h="h2"), _conf(4, 6, uid=1), _req(5, 7, "m1@example.com", uid=1)]
    res = _email_state(spark, cmds)
    got = [r.outcome for r in res.outcomes.orderBy("seq").collect()]
    assert got == ["issued", "issued", "changed", "member_conflict", "same_email"]
    emails = {r.id: r.email for r in res.members.collect()}
    assert emails == {1: "m1@example.com", 2: "n@x.com"}


def test_a_busy_member_is_folded_in_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(email_changes, "STRETCH_ROWS", 5)
    cmds = []
    for i in range(20):         # ask, get the code wrong once, confirm; the next address each time
        cmds += [_req(3 * i + 1, 200 * i, f"new{i}@example.com"), _conf(3 * i + 2, 200 * i + 5, h="bad"),
                 _conf(3 * i + 3, 200 * i + 9)]
    cmds.append(_req(61, 5000, "new5@example.com", uid=2))
    res = _email_state(spark, cmds)
    assert [r.outcome for r in res.outcomes.orderBy("seq").collect()] == [
        "issued", "wrong_code", "changed"] * 20 + ["alias_conflict"]
    assert {r.id: r.email for r in res.members.collect()}[1] == "new19@example.com"


def test_members_who_share_no_address_are_folded_once(spark, monkeypatch):
    monkeypatch.setattr(email_changes, "STRETCH_ROWS", 4)
    res = _email_state(spark, [_req(1, 0, "a@example.com"), _req(2, 1, "b@example.com", uid=2), _conf(3, 5),
                               _conf(4, 6, uid=2), _req(5, 100, "c@example.com"), _conf(6, 105)])
    assert [r.outcome for r in res.outcomes.orderBy("seq").collect()] == ["issued"] * 2 + ["changed"] * 2 + ["issued", "changed"]
    assert {r.id: r.email for r in res.members.collect()} == {1: "c@example.com", 2: "b@example.com"}
    assert res.rounds == 1


def test_later_rounds_leave_out_members_who_meet_nobody(spark, monkeypatch):
    seen, disturbed = [], email_changes._disturbed
    monkeypatch.setattr(email_changes, "_disturbed", lambda asked, *moves: seen.append(
        {r.user_id for r in asked.collect()}) or disturbed(asked, *moves))
    cmds = [_req(1, 0, "n@x.com"), _req(2, 1, "n@x.com", uid=2), _req(3, 2, "o@x.com", uid=3), _conf(4, 5), _conf(5, 6, uid=2),
            _conf(6, 7, uid=3)]
    res = email_changes.replay_email_log(
        table(spark, "account_commands", cmds), table(spark, "members", [member(i) for i in (1, 2, 3)]),
        *[table(spark, name, []) for name in ("email_aliases", "checkouts", "pending_changes")])
    assert [r.outcome for r in res.outcomes.orderBy("seq").collect()] == ["issued"] * 3 + [
        "changed", "member_conflict", "changed"]
    assert {r.id: r.email for r in res.members.collect()} == {1: "n@x.com", 2: "m2@example.com", 3: "o@x.com"}
    assert seen and all(users == {1, 2} for users in seen)


def test_versions_are_dated_by_their_commands(spark):
    times = table(spark, "account_commands", [_conf(7, 30)])
    moves = spark.createDataFrame([(7, 1, "n@x.com")], "seq long, user_id long, new_address string")
    got = profiles.contact_history(table(spark, "members", [member(1), member(2)]), times.limit(0), moves, times)
    assert {(r.user_id, r.version, r.email, r.changed_at is None) for r in got.collect()} == {
        (1, 1, "m1@example.com", True), (1, 2, "n@x.com", False), (2, 1, "m2@example.com", True)}


def test_member_returns_to_old_address(spark):
    cmds = [_req(1, 0, "n@x.com"), _conf(2, 5), _req(3, 100, "m1@example.com", h="h2"), _conf(4, 105, h="h2")]
    res = _email_state(spark, cmds)
    assert [r.outcome for r in res.outcomes.orderBy("seq").collect()] == ["issued", "changed", "issued", "changed"]


def test_reset_tokens_work_once_and_newest_wins(spark):
    members = table(spark, "members", [member(1)])
    ev = table(spark, "credential_events", [
        dict(seq=1, ts=at(0), kind="forgot", email=" M1@Example.com ", token="a"),
        dict(seq=2, ts=at(1), kind="forgot", email="m1@example.com", token="b"),
        dict(seq=3, ts=at(2), kind="reset", token="a", new_password_hash="p1"),
        dict(seq=4, ts=at(3), kind="reset", token="b", new_password_hash="p2"),
        dict(seq=5, ts=at(4), kind="reset", token="b", new_password_hash="p3"),
        dict(seq=6, ts=at(70), kind="forgot", email="m1@example.com", token="c"),
        dict(seq=7, ts=at(131), kind="reset", token="c", new_password_hash="p4")])
    out, nxt = credentials.replay_credentials(members, ev)
    got = [r.outcome for r in out.orderBy("seq").collect()]
    assert got == ["issued", "issued", "invalid_or_expired", "reset", "invalid_or_expired", "issued",
                   "invalid_or_expired"]
    assert nxt.first().password_hash == "p2"


def test_shared_tokens_and_a_busy_member(spark, monkeypatch):
    from memberflow.operators import ordered
    monkeypatch.setattr(ordered, "RANGE_ROWS", 3)
    ms = [member(1), member(2)]
    # Made-up reset tokens: member 1 asks ten times; "x" is issued to both members.
    ev = [dict(seq=i + 1, ts=at(i), kind="forgot", email="m1@example.com", token=f"t{i}") for i in range(10)]
    ev += [dict(seq=11, ts=at(10), kind="forgot", email="m2@example.com", token="t5"),
           dict(seq=12, ts=at(11), kind="reset", token="t9", new_password_hash="p1"),
           dict(seq=13, ts=at(12), kind="reset", token="t3", new_password_hash="p2"),
           dict(seq=14, ts=at(13), kind="reset", token="t5", new_password_hash="p3"),
           dict(seq=15, ts=at(14), kind="reset", token="t5", new_password_hash="p4"),
           dict(seq=16, ts=at(15), kind="forgot", email="m1@example.com", token="x"),
           dict(seq=17, ts=at(16), kind="forgot", email="m2@example.com", token="x"),
           dict(seq=18, ts=at(17), kind="reset", token="x", new_password_hash="p5"),
           dict(seq=19, ts=at(18), kind="reset", token="x", new_password_hash="p6"),
           dict(seq=20, ts=at(19), kind="reset", token="x", new_password_hash="p7")]
    out, _ = credentials.replay_credentials(table(spark, "members", ms), table(spark, "credential_events", ev))
    got = {r.seq: (r.kind, r.user_id, r.outcome) for r in out.collect()}
    want, _ = models.replay_credentials(ms, ev)
    assert got == want
    assert [got[s][1:] for s in (12, 13, 14, 15, 18, 19, 20)] == [
        (1, "reset"), (None, "invalid_or_expired"), (2, "reset"), (None, "invalid_or_expired"),
        (1, "reset"), (2, "reset"), (None, "invalid_or_expired")]


def test_referral_cycles(spark):
    rows = [member(1, refid="A"), member(2, refid="B", referredby="a"), member(3, refid="C", referredby=" b "),
            member(4, refid="D", referredby="E"), member(5, refid="E", referredby="D"),
            member(6, refid="F", referredby="e"), member(7, refid="G", referredby="G")]
    m = table(spark, "members", rows)
    depth = {r.id: (r.sponsor_id, r.depth, r.root_id) for r in graph.referral_depth(m).collect()}
    assert depth == {1: (None, 0, 1), 2: (1, 1, 1), 3: (2, 2, 1), 4: (5, None, None), 5: (4, None, None),
                     6: (5, None, None), 7: (None, 0, 7)}
    down = {r.id: (r.direct, r.downline, r.levels) for r in graph.referral_downline(m).collect()}
    assert down == {1: (1, 2, 2), 2: (1, 1, 1), 3: (0, 0, 0), 4: (1, 2, None), 5: (2, 2, None),
                    6: (0, 0, 0), 7: (0, 0, 0)}


# ------------------------------------------------------------ whole tables

def _rows(folder, name, where=""):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet') {where}")
    cols = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        d = dict(zip(cols, r))
        for k, v in d.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                d[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(d)
    return out


def _folder(data_root, name):
    p = os.path.join(data_root, name)
    return p if os.path.isdir(p) else os.path.join(os.path.dirname(data_root), name)


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_progress_replay_matches_model(spark, data_root, folder):
    f = _folder(data_root, folder)
    seen = {}
    for r in _rows(f, "content_progress"):
        seen[(r["user_id"], r["content_key"])] = r
    state, outs = models.replay_progress(list(seen.values()), _rows(f, "content_catalog"),
                                         _rows(f, "progress_commands"))
    t = Tables(spark, f)
    res = prog.replay_progress_log(t.content_progress, t.content_catalog, t.progress_commands)
    got = {r.seq: r.outcome for r in res.outcomes.collect()}
    assert got == outs
    cols = ["current_unit", "status", "unlocked_at", "started_at", "completed_at", "updated_at", "resume_unit",
            "resume_updated_at"]
    got_state = {(r.user_id, r.content_key): tuple(r[c] for c in cols) for r in res.progress.collect()}
    assert got_state == {k: tuple(v[c] for c in cols) for k, v in state.items()}


@pytest.mark.parametrize("stretch_rows", [500_000, 60])
@pytest.mark.parametrize("folder", FOLDERS)
def test_email_replay_matches_model(spark, data_root, monkeypatch, folder, stretch_rows):
    monkeypatch.setattr(email_changes, "STRETCH_ROWS", stretch_rows)
    f = _folder(data_root, folder)
    kinds = "('request_email_change', 'confirm_email_change')"
    outs, mem, _, pend = models.replay_email_changes(
        _rows(f, "account_commands", f"WHERE kind IN {kinds}"), _rows(f, "members"), _rows(f, "email_aliases"),
        _rows(f, "checkouts"), _rows(f, "pending_changes"))
    t = Tables(spark, f)
    res = email_changes.replay_email_log(t.account_commands, t.members, t.email_aliases, t.checkouts,
                                         t.pending_changes)
    assert {r.seq: r.outcome for r in res.outcomes.collect()} == outs
    assert {r.id: r.email for r in res.members.collect()} == {i: m["email"] for i, m in mem.items()}
    assert {r.user_id: (r.new_email, r.attempts) for r in res.pending.collect()} == \
        {u: (p["new_email"], p["attempts"]) for u, p in pend.items()}


def _plain_history(f):
    """Versions of every member from a one-by-one replay of all commands."""
    commands, members = _rows(f, "account_commands"), _rows(f, "members")
    outs, *_ = models.replay_email_changes(commands, members, _rows(f, "email_aliases"), _rows(f, "checkouts"),
                                           _rows(f, "pending_changes"))
    now, asked = {m["id"]: dict(m) for m in members}, {p["user_id"]: p["new_email"] for p in _rows(f, "pending_changes")}
    detail = lambda m: tuple(m[c] for c in profiles.CONTACT)
    versions = {i: [(None, None, detail(m))] for i, m in now.items()}
    for c in sorted(commands, key=lambda c: c["seq"]):
        m = now.get(c["user_id"])
        if outs.get(c["seq"]) == "issued":
            asked[m["id"]] = c["new_email"]
        elif outs.get(c["seq"]) == "changed":
            m["email"] = models.js_trim(asked[m["id"]]).lower()
        elif c["kind"] == "update_profile" and m is not None:
            patch = {**c, "patch": dict(c["patch"] or {})}
            now[m["id"]] = m = models.apply_profile_patches([m], [patch])[1][m["id"]]
        if m is not None and detail(m) != versions[m["id"]][-1][2]:
            versions[m["id"]].append((c["seq"], c["ts"], detail(m)))
    return {(i, k + 1): (seq, vs[k + 1][0] if k + 1 < len(vs) else None, ts, *d)
            for i, vs in versions.items() for k, (seq, ts, d) in enumerate(vs)}


@pytest.mark.parametrize("range_rows", [500_000, 50])
@pytest.mark.parametrize("folder", FOLDERS)
def test_member_history_matches_model(spark, data_root, scratch_dir, monkeypatch, folder, range_rows):
    monkeypatch.setattr(ordered, "RANGE_ROWS", range_rows)
    f = _folder(data_root, folder)
    got = {(r.user_id, r.version): tuple(r)[2:] for r in member_history(spark, f, scratch_dir).collect()}
    want = _plain_history(f)
    assert got == want and max(v for _, v in want) > 2
    members = spark.read.parquet(f"{scratch_dir}/members/*").collect()
    assert {r.id: tuple(r[c] for c in profiles.CONTACT) for r in members} == {
        i: v[3:] for (i, _), v in want.items() if v[1] is None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_account_replays_match_models(spark, data_root, folder):
    f = _folder(data_root, folder)
    t = Tables(spark, f)
    outs, _ = models.replay_credentials(_rows(f, "members"), _rows(f, "credential_events"))
    got, _ = credentials.replay_credentials(t.members, t.credential_events)
    assert {r.seq: (r.kind, r.user_id, r.outcome) for r in got.collect()} == outs
    patches = _rows(f, "account_commands", "WHERE kind = 'update_profile'")
    for p in patches:
        p["patch"] = dict(p["patch"]) if p["patch"] is not None else None
    outs, _ = models.apply_profile_patches(_rows(f, "members"), patches)
    got, _ = profiles.apply_profile_patches(t.members, t.account_commands.filter("kind = 'update_profile'"))
    assert {r.seq: (r.outcome, None if r.outcome != "updated" else (r.full_name, r.phone, r.country, r.lang))
            for r in got.collect()} == outs


@pytest.mark.parametrize("folder", FOLDERS)
def test_graphs_match_models(spark, data_root, folder):
    f = _folder(data_root, folder)
    t = Tables(spark, f)
    mem = _rows(f, "members")
    assert {r.id: (r.sponsor_id, r.depth, r.root_id) for r in graph.referral_depth(t.members).collect()} == \
        models.referral_depth(mem)
    assert {r.id: (r.direct, r.downline, r.levels) for r in graph.referral_downline(t.members).collect()} == \
        models.referral_downline(mem)
    assert {r.user_id: (r.cluster_id, r.cluster_size) for r in
            graph.identity_clusters(t.members, t.email_aliases, t.checkouts).collect()} == \
        models.identity_clusters(mem, _rows(f, "email_aliases"), _rows(f, "checkouts"))


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.01"])
def test_referral_tree_revenue_matches_model(spark, data_root, folder):
    from memberflow.plans import identity
    f = _folder(data_root, folder)
    want = models.referral_tree_revenue(_rows(f, "members"), _rows(f, "checkouts"))
    got = {(r.id, r.currency): (r.own_sales, r.own_revenue_cents, r.downline_sales, r.downline_revenue_cents)
           for r in identity.referral_tree_revenue(spark, f).collect()}
    assert got == want


def test_referral_tree_revenue_with_cycles(spark):
    # Made-up members: a chain 4 -> 3 -> 2 -> 1 and a cycle 5 <-> 6 that 7 runs into.
    ms = [member(1), member(2, referredby="ref1"), member(3, referredby="ref2"), member(4, referredby=" REF3 "),
          member(5, referredby="REF6"), member(6, referredby="REF5"), member(7, referredby="REF6")]
    co = []
    for i, (code, amount, cur) in enumerate([("REF4", 100, "usd"), ("ref3", 200, None), ("REF2", None, "USD"),
                                             ("REF7", 50, "mxn"), ("REF5", 10, "usd"), ("REF6", 1, "usd")]):
        co.append(dict(id=i, stripe_session_id=f"cs_{i}", email="a@example.com", ref_code=code, amount_total=amount,
                       currency=cur, payment_status="paid", lang="es", signup_used=False, created_at=T0,
                       updated_at=T0))
    co.append(dict(id=99, stripe_session_id="cs_99", email="b@example.com", ref_code="REF4", amount_total=7,
                   currency="usd", payment_status="expired", lang="es", signup_used=False, created_at=T0,
                   updated_at=T0))
    from memberflow.operators import referrals
    result = referrals.referral_tree_revenue(table(spark, "checkouts", co), table(spark, "members", ms))
    got = {(r.id, r.currency): (r.own_sales, r.own_revenue_cents, r.downline_sales, r.downline_revenue_cents)
           for r in result.collect()}
    assert got == {
        (4, "usd"): (1, 100, 0, 0), (3, "usd"): (1, 200, 1, 100), (2, "usd"): (1, 0, 2, 300),
        (1, "usd"): (0, 0, 3, 300),
        (7, "mxn"): (1, 50, 0, 0), (5, "usd"): (1, 10, 1, 1), (5, "mxn"): (0, 0, 1, 50),
        (6, "usd"): (1, 1, 1, 10), (6, "mxn"): (0, 0, 1, 50),
    }
    assert models.referral_tree_revenue(ms, co) == got


def test_identity_cluster_of_a_long_chain(spark):
    # Made-up accounts: member i holds an alias that member i + 1 uses as its email.
    n = 40
    ms = [member(i, email=f"m{i}@example.com") for i in range(1, n + 1)]
    al = [dict(id=i, user_id=i, email=f"m{i + 1}@example.com", created_at=T0) for i in range(1, n)]
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in graph.identity_clusters(
        table(spark, "members", ms), table(spark, "email_aliases", al), table(spark, "checkouts", [])).collect()}
    assert got == {i: (1, n) for i in range(1, n + 1)}


def test_downline_of_a_deep_chain(spark):
    # Made-up members: a chain of 37 sponsors, plus a branch off member 5.
    n = 37
    ms = [member(1)] + [member(i, referredby=f"REF{i - 1}") for i in range(2, n + 1)]
    ms += [member(100, referredby="REF5"), member(101, referredby="ref100")]
    want = models.referral_downline(ms)
    got = {r.id: (r.direct, r.downline, r.levels)
           for r in graph.referral_downline(table(spark, "members", ms)).collect()}
    assert got == want
    assert got[1] == (1, n - 1 + 2, n - 1)
