"""Plain-Python sequential models of the site's rules, used as brute-force
references in the tests. They apply commands one at a time, exactly in seq
order, the way the site handles one request after another."""

from __future__ import annotations

import math
import re

WS = ("\t\n\x0b\x0c\r \xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000\ufeff")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def js_trim(s):
    return None if s is None else s.strip(WS)


def js_number(s):
    if s is None:
        return None
    t = js_trim(s)
    if t == "":
        return 0.0
    if DEC.match(t):
        return float(t)
    return None


def is_int(x):
    return x is not None and math.isfinite(x) and x == math.floor(x)


ENTRY, GATED = "ebook_abundance", "truth_path"
KEY = ("C", "C", "B", "B", "B", "C", "C")


def score(answers):
    ans = []
    for i in range(1, 8):
        v = (answers or {}).get(f"q{i}")
        ans.append((js_trim(v) if v is not None else "").upper())
    complete = all(a in ("A", "B", "C", "D") for a in ans)
    sc = sum(1 for a, k in zip(ans, KEY) if a == k) if complete else None
    return complete, sc, bool(complete and sc >= 6)


def replay_progress(progress_rows, catalog_rows, commands):
    """progress_rows: dicts of the table; catalog_rows: dicts; commands:
    dicts with seq, ts, user_id, kind, content_key, unit, answers.
    Returns (state dict keyed by (user_id, key), outcomes dict seq -> outcome)."""
    cat = {r["content_key"]: r for r in catalog_rows}
    state = {}
    for r in progress_rows:
        state[(r["user_id"], r["content_key"])] = dict(r)
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        uid, ts, kind = c["user_id"], c["ts"], c["kind"]
        k = (js_trim(c["content_key"]) if c["content_key"] is not None else "").lower()
        x = js_number(c["unit"])
        ok_int = is_int(x)
        ci = cat.get(k)
        row = state.get((uid, k))
        if kind == "complete":
            if k == "" or not ok_int:
                o = "bad_request"
            elif ci is None or not ci["is_active"]:
                o = "CONTENT_NOT_FOUND"
            elif x < 1 or x > ci["total_units"]:
                o = "INVALID_PROGRESS_UNIT"
            elif (row is not None and row["status"] == "locked") or (row is None and k != ENTRY):
                o = "CONTENT_LOCKED"
            else:
                cur = row["current_unit"] if row else 0
                u = int(x)
                if u > cur + 1:
                    o = "PROGRESS_OUT_OF_SEQUENCE"
                elif u <= cur:
                    o = "unchanged"
                else:
                    o = "advanced"
                    total = ci["total_units"]
                    if row is None:
                        row = dict(user_id=uid, content_key=k, current_unit=0, status="in_progress",
                                   unlocked_at=None, started_at=None, completed_at=None, updated_at=None,
                                   resume_unit=0, resume_updated_at=None)
                        state[(uid, k)] = row
                    row["current_unit"] = u
                    row["status"] = "completed" if u >= total else "in_progress"
                    row["updated_at"] = ts
                    row["unlocked_at"] = row["unlocked_at"] or ts
                    row["started_at"] = row["started_at"] or ts
                    if u >= total:
                        row["completed_at"] = row["completed_at"] or ts
        elif kind == "resume":
            if k not in (ENTRY, GATED):
                o = "UNSUPPORTED_CONTENT"
            elif not ok_int:
                o = "bad_request"
            elif ci is None or not ci["is_active"]:
                o = "CONTENT_NOT_FOUND"
            elif k == GATED and (row is None or row["status"] not in ("unlocked", "in_progress", "completed")):
                o = "CONTENT_LOCKED"
            elif k == GATED and x > min(ci["total_units"], row["current_unit"] + 1):
                o = "RESUME_OUT_OF_SEQUENCE"
            elif x < 0 or x > ci["total_units"]:
                o = "INVALID_RESUME_UNIT"
            else:
                o = "saved"
                u = int(x)
                if row is None:
                    row = dict(user_id=uid, content_key=k, current_unit=0, status="in_progress",
                               unlocked_at=ts, started_at=ts, completed_at=None, updated_at=ts,
                               resume_unit=u, resume_updated_at=ts)
                    state[(uid, k)] = row
                else:
                    row["resume_unit"] = u
                    row["resume_updated_at"] = ts
        elif kind == "quiz":
            complete, sc, passed = score(c.get("answers"))
            er = state.get((uid, ENTRY))
            eci = cat.get(ENTRY)
            eligible = (er is not None and eci is not None and eci["is_active"]
                        and er["status"] == "completed" and er["current_unit"] >= eci["total_units"])
            if not complete:
                o = "QUIZ_INCOMPLETE"
            elif not eligible:
                o = "EBOOK_NOT_COMPLETED"
            elif not passed:
                o = "failed"
            else:
                o = "passed"
                g = state.get((uid, GATED))
                if g is None:
                    state[(uid, GATED)] = dict(user_id=uid, content_key=GATED, current_unit=0,
                                               status="unlocked", unlocked_at=ts, started_at=None,
                                               completed_at=None, updated_at=ts, resume_unit=0,
                                               resume_updated_at=None)
                else:
                    if g["status"] == "locked":
                        g["status"] = "unlocked"
                    g["unlocked_at"] = g["unlocked_at"] or ts
                    g["updated_at"] = ts
        else:
            o = "unknown_kind"
        out[c["seq"]] = o
    return state, out


def sponsor_links(members):
    owners = {}
    for m in members:
        if m["refid"] is not None:
            k = m["refid"].upper()
            owners[k] = min(owners.get(k, m["id"]), m["id"])
    links = {}
    for m in members:
        code = js_trim(m["referredby"]).upper() if m["referredby"] is not None else ""
        own = m["refid"].upper() if m["refid"] is not None else None
        sp = owners.get(code) if code and code != own else None
        links[m["id"]] = sp
    return links


def referral_depth(members):
    links = sponsor_links(members)
    out = {}
    for mid in links:
        seen = {mid}
        cur, d = mid, 0
        while links.get(cur) is not None:
            cur = links[cur]
            d += 1
            if cur in seen:
                d, cur = None, None
                break
            seen.add(cur)
        out[mid] = (links[mid], d, cur)
    return out


def referral_downline(members):
    links = sponsor_links(members)
    direct = {m: 0 for m in links}
    reach = {m: set() for m in links}
    levels = {m: 0 for m in links}
    cyc = set()
    for m, sp in links.items():
        if sp is not None:
            direct[sp] += 1
        cur, d, seen = m, 0, {m}
        while links.get(cur) is not None:
            cur = links[cur]
            d += 1
            if cur == m:
                cyc.add(m)
                break
            if cur in seen:
                break
            seen.add(cur)
            reach[cur].add(m)
            levels[cur] = max(levels[cur], d)
    return {m: (direct[m], len(reach[m]), None if m in cyc else (levels[m] if reach[m] else 0))
            for m in links}


def identity_clusters(members, aliases, checkouts):
    def norm(e):
        return (js_trim(e) if e is not None else "").lower()
    nodes = set(m["id"] for m in members) | set(a["user_id"] for a in aliases)
    nodes |= set(c["user_id"] for c in checkouts if c["user_id"] is not None)
    by_addr = {}
    for uid, e in ([(m["id"], m["email"]) for m in members] + [(a["user_id"], a["email"]) for a in aliases]
                   + [(c["user_id"], c["email"]) for c in checkouts if c["user_id"] is not None]):
        a = norm(e)
        if a:
            by_addr.setdefault(a, set()).add(uid)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for us in by_addr.values():
        us = list(us)
        for u in us[1:]:
            ra, rb = find(us[0]), find(u)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    out = {}
    for members_ in comp.values():
        cid = min(members_)
        for n in members_:
            out[n] = (cid, len(members_))
    return out


def replay_credentials(members, events):
    import datetime as dt
    mem = {m["id"]: dict(m) for m in members}
    out = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        k = e["kind"]
        if k == "forgot":
            if e["email"] is None or e["email"] == "":
                out[e["seq"]] = ("forgot", None, "bad_request")
                continue
            key = js_trim(e["email"]).lower()
            hits = sorted(i for i, m in mem.items() if m["email"] == key)
            if hits:
                m = mem[hits[0]]
                m["reset_token"] = e["token"]
                m["reset_token_expires"] = e["ts"] + dt.timedelta(hours=1)
                out[e["seq"]] = ("forgot", hits[0], "issued")
            else:
                out[e["seq"]] = ("forgot", None, "unknown_email")
        elif k == "reset":
            if not e["token"] or not e["new_password_hash"]:
                out[e["seq"]] = ("reset", None, "bad_request")
                continue
            hits = sorted(i for i, m in mem.items() if m["reset_token"] == e["token"]
                          and m["reset_token_expires"] is not None and m["reset_token_expires"] > e["ts"])
            if hits:
                m = mem[hits[0]]
                m["password_hash"] = e["new_password_hash"]
                m["reset_token"] = None
                m["reset_token_expires"] = None
                out[e["seq"]] = ("reset", hits[0], "reset")
            else:
                out[e["seq"]] = ("reset", None, "invalid_or_expired")
        elif k == "change":
            if e["password_ok"] is None or not e["new_password_hash"]:
                o = "bad_request"
            elif e["user_id"] not in mem:
                o = "not_found"
            elif not e["password_ok"]:
                o = "wrong_password"
            else:
                o = "changed"
                mem[e["user_id"]]["password_hash"] = e["new_password_hash"]
            out[e["seq"]] = ("change", e["user_id"] if o == "changed" else None, o)
        else:
            out[e["seq"]] = (k, None, "unknown_kind")
    return out, mem


def apply_profile_patches(members, patches):
    mem = {m["id"]: dict(m) for m in members}
    out = {}
    for p in sorted(patches, key=lambda p: p["seq"]):
        m = mem.get(p["user_id"])
        patch = dict(p["patch"] or {})
        if m is None:
            out[p["seq"]] = ("not_found", None)
            continue
        ev = patch.get("email")
        cur = (js_trim(m["email"]) if m["email"] is not None else "").lower()
        if "email" in patch and ev not in (None, "") and js_trim(ev).lower() != "" and js_trim(ev).lower() != cur:
            out[p["seq"]] = ("EMAIL_REQUIRES_VERIFICATION", None)
            continue
        if "fullName" in patch and (patch["fullName"] is None or js_trim(patch["fullName"]) == ""):
            out[p["seq"]] = ("name_required", None)
            continue
        if "fullName" in patch:
            m["full_name"] = js_trim(patch["fullName"])
        if "phone" in patch:
            m["phone"] = "".join(ch for ch in (patch["phone"] or "") if ch in "0123456789")
        if "country" in patch:
            m["country"] = js_trim(patch["country"] or "").upper()[:8]
        if "lang" in patch:
            m["lang"] = "en" if (patch["lang"] or "").lower() == "en" else "es"
        out[p["seq"]] = ("updated", (m["full_name"], m["phone"], m["country"], m["lang"]))
    return out, mem


def _digits(s):
    return "".join(ch for ch in (s or "") if "0" <= ch <= "9")


def _epoch_ms(ts):
    import calendar
    return calendar.timegm(ts.timetuple()) * 1000 + ts.microsecond // 1000


def derive_identity(username, checkout_email, checkout_phone, ts):
    u = (js_trim(username) if username is not None else "").lower()
    if not u:
        local = (js_trim(checkout_email) if checkout_email is not None else "").lower().split("@")[0]
        local = "".join(ch for ch in local if ch.isascii() and (ch.isalnum() or ch in "._-"))
        u = local or f"user{_epoch_ms(ts)}"
    base = u or "user"
    head = "".join(ch for ch in base if ch.isascii() and ch.isalnum()).upper()[:8]
    d = _digits(checkout_phone)
    return u, d, head + (d[-3:] if d else "000")


def provision_members(requests, checkouts, members):
    """requests: parsed create_account rows. Returns seq -> (outcome, user_id)."""
    cos = {}
    for c in checkouts:
        cos.setdefault(c["stripe_session_id"], dict(c))
    emails = {m["email"] for m in members if m["email"] is not None}
    users = {m["username"] for m in members if m["username"] is not None}
    refids = {m["refid"].upper() for m in members if m["refid"] is not None}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        raw = r["session_id"]
        if raw is None or not raw.startswith("cs_"):
            out[r["seq"]] = ("invalid_session", None)
            continue
        if not r["password_hash"]:
            out[r["seq"]] = ("password_required", None)
            continue
        c = cos.get(js_trim(raw))
        if c is None:
            out[r["seq"]] = ("not_found", None)
            continue
        if c["payment_status"] != "paid":
            out[r["seq"]] = ("not_paid", None)
            continue
        if c["signup_used"]:
            out[r["seq"]] = ("already_used", None)
            continue
        if (js_trim(c["full_name"] or "") == "" or js_trim(c["email"] or "") == ""
                or _digits(c["phone"]) == ""):
            out[r["seq"]] = ("incomplete", None)
            continue
        email = js_trim(c["email"]).lower()
        u, d, refid = derive_identity(r["username"], c["email"], c["phone"], r["ts"])
        if email in emails:
            o = "email_taken"
        elif u in users:
            o = "username_taken"
        elif refid.upper() in refids:
            o = "refid_taken"
        else:
            o = "accepted"
            emails.add(email)
            users.add(u)
            refids.add(refid.upper())
            c["signup_used"] = True
        out[r["seq"]] = (o, r["new_user_id"] if o == "accepted" else None)
    return out


def verify_purchases(requests, checkouts, members):
    cos = {}
    for c in checkouts:
        cos.setdefault(c["stripe_session_id"], dict(c))
    accounts = {m["email"].lower() for m in members if m["email"] is not None}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        s = js_trim(r["session_id"] or "")[:255]
        if s == "" or not s.startswith("cs_"):
            o = "invalid_session"
        elif s not in cos:
            o = "not_found"
        else:
            c = cos[s]
            if c["payment_status"] != "paid":
                o = "not_paid"
            elif c["signup_used"]:
                o = "already_used"
            elif c["email"] is not None and c["email"].lower() in accounts:
                o = "account_exists"
                c["signup_used"] = True
            else:
                o = "authorized"
        out[r["seq"]] = o
    return out


def mock_payments(requests, payments):
    import bisect
    times = sorted(p["created_at"] for p in payments)
    accepted = 0
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        x = js_number(r["amount"])
        cents = None if x is None else math.floor(x * 100.0 + 0.5)
        if x is None or x == 0 or cents < 100:
            out[r["seq"]] = ("rejected", None, None)
            continue
        n = bisect.bisect_right(times, r["ts"]) + accepted
        phase = 1 if n < 7 else 4
        accepted += 1
        out[r["seq"]] = ("accepted", cents, phase)
    return out


EMAIL_RE = re.compile("^[^@" + re.escape(WS) + "]+@[^@" + re.escape(WS) + "]+\\.[^@" + re.escape(WS) + "]+$")


def replay_email_changes(commands, members, aliases, checkouts, pending):
    """Global one-by-one replay. Returns (seq -> outcome, members, aliases, pending)."""
    import datetime as dt
    mem = {m["id"]: dict(m) for m in members}
    als = [dict(a) for a in aliases]
    pend = {p["user_id"]: dict(p) for p in pending}
    paid = [c for c in checkouts if c["payment_status"] == "paid" and c["email"] is not None]

    def norm(s):
        return (js_trim(s) if s is not None else "").lower()

    def conflict(uid, a, stage):
        if any(i != uid and m["email"] is not None and m["email"].lower() == a for i, m in mem.items()):
            return "member_conflict"
        if any(x["user_id"] != uid and x["email"] is not None and x["email"].lower() == a for x in als):
            return "alias_conflict"
        if stage == "request" and any(c["email"].lower() == a and (c["user_id"] is None or c["user_id"] != uid)
                                      for c in paid):
            return "purchase_conflict"
        return None
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        uid, ts = c["user_id"], c["ts"]
        m = mem.get(uid)
        row = pend.get(uid)
        if c["kind"] == "request_email_change":
            e = norm(c["new_email"])
            if m is None:
                o = "not_found"
            elif not EMAIL_RE.match(e):
                o = "invalid_email"
            elif c["password_ok"] is None:
                o = "password_required"
            elif e == norm(m["email"]):
                o = "same_email"
            elif not c["password_ok"]:
                o = "wrong_password"
            else:
                o = conflict(uid, e, "request")
                if o is None:
                    if row is not None and norm(row["new_email"]) == e and \
                            0 <= math.floor((ts - row["last_sent_at"]).total_seconds()) <= 59:
                        o = "cooldown"
                    elif not c["send_ok"]:
                        o = "send_failed"
                        pend.pop(uid, None)
                    else:
                        o = "issued"
                        pend[uid] = {"user_id": uid, "new_email": e, "code_hash": c["code_hash"], "attempts": 0,
                                     "expires_at": ts + dt.timedelta(minutes=15), "last_sent_at": ts,
                                     "created_at": row["created_at"] if row is not None else ts, "updated_at": ts}
        elif c["kind"] == "confirm_email_change":
            code = js_trim(c["code"] or "")
            if not re.fullmatch("[0-9]{6}", code):
                o = "malformed_code"
            elif m is None:
                o = "not_found"
            elif row is None:
                o = "no_request"
            elif row["expires_at"] <= ts:
                o = "expired"
                pend.pop(uid)
            elif row["attempts"] >= 5:
                o = "too_many_attempts"
                pend.pop(uid)
            elif c["code_hash"] != row["code_hash"]:
                o = "wrong_code"
                row["attempts"] += 1
                row["updated_at"] = ts
            else:
                a = norm(row["new_email"])
                o = conflict(uid, a, "confirm")
                if o is None:
                    if m["email"] is None:
                        o = "error"
                    else:
                        o = "changed"
                        held = {x["email"].lower() for x in als if x["email"] is not None}
                        for addr in (m["email"].lower(), a):
                            if addr not in held:
                                als.append({"user_id": uid, "email": addr, "created_at": ts})
                                held.add(addr)
                        m["email"] = a
                        pend.pop(uid)
        else:
            continue
        out[c["seq"]] = o
    return out, mem, als, pend


ACTIONS = {"checkout.session.completed": "upsert", "checkout.session.async_payment_succeeded": "upsert_paid",
           "checkout.session.async_payment_failed": "set_failed", "checkout.session.expired": "set_expired"}


def _text(v):
    """A JSON value as the parsers read it: strings as is, others as JSON text."""
    import json
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict) or p not in d:
            return None
        d = d[p]
    return d


def route_events(events):
    """seq -> (received_at, event_id, session_id, action, body dict) for accepted deliveries."""
    import json
    out = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["seq"] in out or e["signature_ok"] is not True:
            continue
        try:
            body = json.loads(e["body"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        act = ACTIONS.get(_text(body.get("type")))
        if act is None:
            continue
        out[e["seq"]] = (e["received_at"], _text(body.get("id")), _text(_get(body, "data", "object", "id")), act,
                         body)
    return out


def flatten(action, body):
    s = _get(body, "data", "object") or {}
    m = s.get("metadata") if isinstance(s, dict) else None

    def first(*vals):
        for v in vals:
            t = _text(v)
            if t is not None and t != "":
                return t
        return None

    def clean(v, n):
        return js_trim(v if v is not None else "")[:n]
    email = clean(first(_get(s, "customer_details", "email"), _get(s, "customer_email"), _get(m, "email")),
                  320).lower()
    amount = s.get("amount_total") if isinstance(s, dict) else None
    amount = amount if isinstance(amount, int) and not isinstance(amount, bool) else 49500
    pi = s.get("payment_intent") if isinstance(s, dict) else None
    status = "paid" if action == "upsert_paid" else clean(first(_get(s, "payment_status")) or "pending", 40)
    lang = _text(_get(m, "lang"))
    return dict(
        session_id=_text(s.get("id")) if isinstance(s, dict) else None,
        payment_intent=pi if isinstance(pi, str) else None, email=email,
        full_name=clean(first(_get(s, "customer_details", "name"), _get(m, "fullName")), 180),
        phone=clean(first(_get(m, "phone")), 60), country=clean(first(_get(m, "country")), 8).upper(),
        ref_code=clean(first(_get(m, "refCode")), 80).upper(),
        lang="en" if lang is not None and js_trim(lang).lower() == "en" else "es",
        amount_total=amount, currency=clean(first(_get(s, "currency")) or "usd", 10).lower(),
        payment_status=status, valid=email != "")


def ingest_webhooks(checkouts, events, use_upserts=True, use_notices=True):
    """Sequential application of deliveries; returns session -> row dict."""
    rows = {}
    for c in checkouts:
        rows.setdefault(c["stripe_session_id"], dict(c))
    for seq, (recv, _, sid, act, body) in sorted(route_events(events).items()):
        if act in ("upsert", "upsert_paid"):
            if not use_upserts:
                continue
            f = flatten(act, body)
            if not f["valid"] or f["session_id"] is None:
                continue
            r = rows.get(f["session_id"])
            if r is None:
                r = dict(stripe_session_id=f["session_id"], stripe_payment_intent=None, user_id=None,
                         full_name="", phone="", country="", ref_code="", paid_at=None, signup_used=False,
                         signup_used_at=None, created_at=recv)
                rows[f["session_id"]] = r
            if f["payment_intent"] is not None:
                r["stripe_payment_intent"] = f["payment_intent"]
            for k in ("full_name", "phone", "country", "ref_code"):
                if f[k] != "":
                    r[k] = f[k]
            for k in ("email", "lang", "amount_total", "currency", "payment_status"):
                r[k] = f[k]
            r["updated_at"] = recv
            if r["paid_at"] is None and f["payment_status"] == "paid":
                r["paid_at"] = recv
        else:
            if not use_notices:
                continue
            r = rows.get(sid)
            if r is None:
                continue
            r["payment_status"] = "failed" if act == "set_failed" else "expired"
            r["updated_at"] = recv
    return rows


REQUEST_FIELDS = [("full_name", ["fullName"]), ("email", ["email"]), ("phone", ["phone"]), ("country", ["country"]),
                  ("ref_code", ["refCode"]), ("lang", ["lang"]), ("session_id", ["sessionId", "session_id"]),
                  ("username", ["username"]), ("password_hash", ["passwordHash"]), ("refid", ["refid"]),
                  ("amount", ["amount"]), ("search", ["search"]), ("page", ["page"]), ("page_size", ["pageSize"])]


def parse_requests(requests):
    """seq -> dict of route fields for bodies that are JSON objects."""
    import json
    out = {}
    for r in requests:
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        d = {}
        for col, names in REQUEST_FIELDS:
            d[col] = None
            for n in names:
                v = _text(body.get(n))
                if v is not None:
                    d[col] = v
                    break
        nu = body.get("newUserId")
        d["new_user_id"] = nu if isinstance(nu, int) and not isinstance(nu, bool) else None
        out[r["seq"]] = d
    return out


def clean_contacts(parsed):
    out = {}
    for seq, d in parsed.items():
        def c(k, n):
            return js_trim(d[k] or "")[:n]
        row = dict(full_name=c("full_name", 180), email=c("email", 320).lower(), phone=c("phone", 60),
                   country=c("country", 8).upper(), ref_code=c("ref_code", 80).upper())
        row["phone_digits"] = _digits(row["phone"])
        row["lang"] = "en" if c("lang", 5).lower() == "en" else "es"
        row["complete"] = all(row[k] for k in ("full_name", "email", "phone", "country", "ref_code"))
        row["email_ok"] = bool(EMAIL_RE.match(row["email"]))
        out[seq] = row
    return out


def status_transitions(checkouts, events):
    """seq -> (session, from, to, from_seq, from_source, regression) for each
    delivery that changes its session's status, applying deliveries in seq
    order; notices for sessions not yet known are ignored."""
    status = {}
    for c in checkouts:
        if c["stripe_session_id"] is not None:
            status.setdefault(c["stripe_session_id"], (c["payment_status"], None, "stored"))
    out = {}
    for seq, (recv, _, sid, act, body) in sorted(route_events(events).items()):
        if act in ("upsert", "upsert_paid"):
            f = flatten(act, body)
            if not f["valid"] or f["session_id"] is None:
                continue
            sid, new = f["session_id"], f["payment_status"]
        else:
            if sid is None or sid not in status:
                continue
            new = "failed" if act == "set_failed" else "expired"
        prev = status.get(sid)
        if prev is None:
            out[seq] = (sid, None, new, None, "new", False)
        elif prev[0] != new:
            out[seq] = (sid, prev[0], new, prev[1], prev[2], prev[0] == "paid")
        status[sid] = (new, seq, "event")
    return out


def referral_tree_revenue(members, checkouts):
    """(id, currency) -> (own sales, own cents, downline sales, downline cents)."""
    links = sponsor_links(members)
    owners = {}
    for m in members:
        if m["refid"] is not None:
            code = m["refid"].upper()
            owners[code] = min(owners.get(code, m["id"]), m["id"])
    own = {}
    for c in checkouts:
        code = js_trim(c["ref_code"] or "").upper()
        if c["payment_status"] != "paid" or code == "" or code not in owners:
            continue
        cur = js_trim(c["currency"] or "").lower() or "usd"
        s = own.setdefault((owners[code], cur), [0, 0])
        s[0] += 1
        s[1] += c["amount_total"] or 0
    out = {k: [v[0], v[1], 0, 0] for k, v in own.items()}
    for m in links:
        cur, seen = m, {m}
        while links.get(cur) is not None:
            cur = links[cur]
            if cur in seen:
                break
            seen.add(cur)
            for (i, currency), (n, cents) in own.items():
                if i == m:
                    t = out.setdefault((cur, currency), [0, 0, 0, 0])
                    t[2] += n
                    t[3] += cents
    return {k: tuple(v) for k, v in out.items()}


def screen_signups(requests, checkouts, members):
    """requests: parsed create_account rows with seq and ts. Each request
    against the tables as given; seq -> (session_id, email, username, outcome)."""
    cos = {}
    for c in checkouts:
        cos.setdefault(c["stripe_session_id"], c)
    emails = {m["email"] for m in members if m["email"] is not None}
    users = {m["username"] for m in members if m["username"] is not None}
    out = {}
    for r in requests:
        raw = r["session_id"]
        sid = js_trim(raw) if raw is not None else None
        c = cos.get(sid) if sid is not None else None
        email = js_trim(c["email"] or "").lower() if c is not None else None
        user = derive_identity(r["username"], c["email"], c["phone"], r["ts"])[0] if c is not None else None
        if raw is None or not raw.startswith("cs_"):
            o = "invalid_session"
        elif not r["password_hash"]:
            o = "password_required"
        elif c is None:
            o = "not_found"
        elif c["payment_status"] != "paid":
            o = "not_paid"
        elif c["signup_used"]:
            o = "already_used"
        elif js_trim(c["full_name"] or "") == "" or js_trim(c["email"] or "") == "" or _digits(c["phone"]) == "":
            o = "incomplete"
        elif email in emails:
            o = "email_taken"
        elif user in users:
            o = "username_taken"
        else:
            o = "accepted"
        out[r["seq"]] = (sid, email, user, o)
    return out


def credit_referrals(screened, checkouts, members):
    """id -> (referrals_before, credits, referrals_after) from accepted signups."""
    cos = {}
    for c in checkouts:
        cos.setdefault(c["stripe_session_id"], c)
    codes = {}
    for sid, _, _, o in screened.values():
        if o == "accepted":
            code = js_trim(cos[sid]["ref_code"] or "").upper()
            if code:
                codes[code] = codes.get(code, 0) + 1
    out = {}
    for m in members:
        n = codes.get(m["refid"].upper(), 0) if m["refid"] is not None else 0
        before = m["referrals"]
        out[m["id"]] = (before, n, (before or 0) + n if n > 0 else before)
    return out
