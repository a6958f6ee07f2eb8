"""Purchases turning into accounts: session verification, mock ledger
payments and account provisioning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.numbers import js_number, round_half_up
from memberflow.functions.phases import DEFAULT_PHASES, phase_columns
from memberflow.functions.text import clean_text, digits, js_trim
from memberflow.operators.checkouts import screen_signups
from memberflow.operators.identity import fresh_ids
from memberflow.operators.ordered import running_sum
from memberflow.session import cut_lineage, materialize
from memberflow.sources.tables import CHECKOUT_COLUMNS


def verify_purchases(verify_requests: DataFrame, checkouts: DataFrame, members: DataFrame):
    """Replay session checks in seq order. Returns (outcomes, next checkouts).

    A paid, unused purchase whose email already has an account is consumed
    by its first verification (account_exists); later ones see it used.
    Nothing else changes state, so the replay is a join plus a first-per-
    session aggregate.
    """
    s = F.substring(js_trim(F.coalesce(F.col("session_id"), F.lit(""))), 1, 255)
    r = verify_requests.select("seq", "ts", s.alias("s"))
    c = checkouts.select(F.col("stripe_session_id").alias("s"), F.lit(True).alias("found"), "payment_status",
                         "signup_used", F.lower("email").alias("ekey"), "full_name", "email", "phone",
                         "country", "ref_code", "lang", "amount_total", "currency")
    accounts = (members.filter(F.col("email").isNotNull()).select(F.lower("email").alias("ekey")).distinct()
                .withColumn("has_account", F.lit(True)))
    c = c.join(accounts, "ekey", "left")
    j = r.join(c.dropDuplicates(["s"]), "s", "left")
    consumable = (F.col("found").isNotNull() & (F.col("payment_status") == "paid")
                  & ~F.coalesce(F.col("signup_used"), F.lit(False)) & F.col("has_account").isNotNull()
                  & (F.col("s") != "") & F.col("s").startswith("cs_"))
    first = (j.filter(consumable).groupBy("s").agg(F.min_by(F.struct("seq", "ts"), "seq").alias("first")))
    j = j.join(first, "s", "left")
    outcome = (F.when((F.col("s") == "") | ~F.col("s").startswith("cs_"), "invalid_session")
               .when(F.col("found").isNull(), "not_found")
               .when(F.col("payment_status") != "paid", "not_paid")
               .when(F.coalesce(F.col("signup_used"), F.lit(False)), "already_used")
               .when(F.col("first").isNotNull() & (F.col("seq") > F.col("first.seq")), "already_used")
               .when(F.col("has_account").isNotNull(), "account_exists")
               .otherwise("authorized"))
    j = j.withColumn("outcome", outcome)
    ok = F.col("outcome") == "authorized"

    def blank(c, default=""):
        v = F.col(c)
        return F.when(ok, F.when(v.isNull() | (v == ""), F.lit(default)).otherwise(v) if default
                      else F.coalesce(v, F.lit("")))
    outcomes = j.select(
        "seq", F.col("s").alias("session_id"), "outcome",
        blank("full_name").alias("full_name"), blank("email").alias("email"), blank("phone").alias("phone"),
        blank("country").alias("country"), blank("ref_code").alias("ref_code"),
        blank("lang", "es").alias("lang"), F.when(ok, F.col("amount_total")).alias("amount_total"),
        blank("currency", "usd").alias("currency"))
    consumed = first.select(F.col("s").alias("_s"), F.col("first.ts").alias("_ts"))
    cj = checkouts.join(consumed, checkouts["stripe_session_id"] == consumed["_s"], "left")
    hit = F.col("_s").isNotNull()
    cols = {c: F.col(c) for c in CHECKOUT_COLUMNS}
    cols["signup_used"] = F.when(hit, F.lit(True)).otherwise(F.col("signup_used"))
    cols["signup_used_at"] = F.when(hit, F.coalesce("signup_used_at", "_ts")).otherwise(F.col("signup_used_at"))
    cols["updated_at"] = F.when(hit, F.col("_ts")).otherwise(F.col("updated_at"))
    return outcomes, cj.select(*[cols[c].alias(c) for c in CHECKOUT_COLUMNS])


def ingest_mock_payments(payment_requests: DataFrame, payments: DataFrame, phases=DEFAULT_PHASES):
    """Ledger rows from mock payment requests. Returns (outcomes, new rows).

    The phase of an accepted request counts the ledger payments up to its
    time plus the accepted requests before it; both are running counts over
    one global order, computed range by range (no single-partition window).
    """
    x = js_number(F.col("amount"))
    cents = round_half_up(x * F.lit(100.0))
    req = payment_requests.select("seq", "ts", x.alias("x"), cents.alias("cents"))
    ok = F.col("x").isNotNull() & ~F.isnan("x") & (F.col("x") != 0) & (F.col("cents") >= 100)
    req = materialize(req.withColumn("accepted", F.coalesce(ok, F.lit(False))))
    # Requests before them in seq order that were accepted.
    req = running_sum(req.withColumn("_w", F.col("accepted").cast("int")), "seq", "_w", "prior_accepted",
                      inclusive=False)
    # Ledger payments up to each request's time: merge both on one time key,
    # payments first among equal times.
    key = F.unix_micros("t") * F.lit(2) + F.col("is_req")
    merged = (payments.select(F.col("created_at").alias("t"), F.lit(0).alias("is_req"),
                              F.lit(None).cast("bigint").alias("seq"), F.lit(1).alias("_w"))
              .unionByName(req.select(F.col("ts").alias("t"), F.lit(1).alias("is_req"), "seq", F.lit(0).alias("_w")))
              .withColumn("_k", key))
    merged = running_sum(merged, "_k", "_w", "ledger_before", inclusive=True).filter(F.col("is_req") == 1)
    req = req.join(merged.select("seq", "ledger_before"), "seq")
    n = F.col("ledger_before") + F.col("prior_accepted")
    pc = phase_columns(n, phases)
    acc = F.col("accepted")
    outcomes = req.select(
        "seq", F.when(acc, "accepted").otherwise("rejected").alias("outcome"),
        F.when(acc, F.col("cents")).alias("amount_cents"),
        F.when(acc, F.lit("usd")).alias("currency"),
        F.when(acc, pc["phase"]).alias("phase"),
        F.when(acc, F.col("ts")).alias("created_at"))
    new_rows = outcomes.filter(F.col("outcome") == "accepted").select(
        fresh_ids(payments, "id").alias("id"), "amount_cents", "currency", "phase", "created_at")
    return outcomes, new_rows


_KEYS = ("k_session", "k_email", "k_username", "k_refid")


def _key_rows(df: DataFrame) -> DataFrame:
    """(seq, kt, kv): one row per claimed key of each candidate."""
    keys = F.array(*[F.struct(F.lit(i).alias("kt"), F.col(k).cast("string").alias("kv"))
                     for i, k in enumerate(_KEYS)])
    return df.select("seq", F.explode(keys).alias("k")).select("seq", "k.kt", "k.kv")


def settle_claims(cands: DataFrame, checks: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Which signups are accepted when all requests are taken in seq order.

    Each of ``cands`` claims its session, email, username and refid: it is
    accepted when no earlier request holds any of its keys. ``checks`` are
    session verifications (seq, session, email, since): one of them uses its
    session up if an account with that email exists by then, either since
    ``since`` (an earlier seq) or from a signup accepted here. Returns the
    accepted signups with their keys, and the checks (seq, session) that used
    up a session.

    Each round accepts every undecided request that is the earliest
    undecided holder of all keys it claims, then drops the undecided ones
    that share a key with them. A check waits while an earlier signup with its
    email is undecided, and is dropped once none is left that could make it
    count. The earliest undecided request is always settled, so rounds end;
    conflict chains are short in practice. Keys are handled as (key type, value)
    rows, so a round is one aggregate and a few joins whatever the number of keys.
    """
    undecided = cut_lineage(_key_rows(cands))
    if checks is not None:
        checks = cut_lineage(checks)
    accepted, used = [], []
    while not undecided.isEmpty() or (checks is not None and not checks.isEmpty()):
        claims = undecided
        if checks is not None:
            waiting = (undecided.filter(F.col("kt") == _KEYS.index("k_email"))
                       .groupBy(F.col("kv").alias("email")).agg(F.min("seq").alias("_signup")))
            sure = F.coalesce(F.col("since") < F.col("seq"), F.lit(False))
            checks = materialize(checks.join(waiting, "email", "left").withColumn("sure", sure)
                                 .filter(F.col("sure") | (F.col("_signup") < F.col("seq"))).drop("_signup"))
            claims = undecided.unionByName(_session_rows(checks))
        first = claims.groupBy("kt", "kv").agg(F.min("seq").alias("first"))
        lead = (undecided.join(first, ["kt", "kv"])
                .groupBy("seq").agg(F.min((F.col("first") == F.col("seq")).cast("int")).alias("lead"))
                .filter(F.col("lead") == 1).select("seq"))
        won = materialize(undecided.join(lead, "seq", "left_semi"))
        accepted.append(won.select("seq").distinct())
        taken = won.select("kt", "kv")
        if checks is not None:
            session = first.filter(F.col("kt") == 0).select(F.col("kv").alias("session"), "first")
            spent = materialize(checks.filter("sure").join(session, "session").filter(F.col("first") == F.col("seq"))
                                .select("seq", "session"))
            used.append(spent)
            taken = taken.unionByName(_session_rows(spent).select("kt", "kv"))
            closed = taken.filter(F.col("kt") == 0).select(F.col("kv").alias("session"))
            opened = won.filter(F.col("kt") == _KEYS.index("k_email")).select(
                F.col("kv").alias("email"), F.col("seq").alias("_opened"))
            checks = cut_lineage(checks.join(closed, "session", "left_anti").join(opened, "email", "left")
                                 .select("seq", "session", "email", F.coalesce("since", "_opened").alias("since")))
        blocked = undecided.join(taken, ["kt", "kv"], "left_semi").select("seq").distinct()
        undecided = cut_lineage(undecided.join(blocked, "seq", "left_anti"))
    won = reduce(DataFrame.unionByName, accepted) if accepted else cands.select("seq").limit(0)
    spent = reduce(DataFrame.unionByName, used) if used else checks and checks.select("seq", "session")
    return won.join(cands.select("seq", *_KEYS), "seq"), spent


def _session_rows(checks: DataFrame) -> DataFrame:
    return checks.select("seq", F.lit(0).alias("kt"), F.col("session").alias("kv"))


def signup_keys(screened: DataFrame, members: DataFrame) -> DataFrame:
    """Screened signups with the keys they claim and ``static_outcome``, the
    first check that they fail whatever other requests do."""
    refids = (members.filter(F.col("refid").isNotNull()).select(F.upper("refid").alias("k_refid")).distinct()
              .withColumn("_refid_taken", F.lit(True)))
    s = (screened.withColumn("k_session", F.col("session_id")).withColumn("k_email", F.col("email"))
         .withColumn("k_username", F.col("username")).withColumn("k_refid", F.upper("refid"))
         .join(refids, "k_refid", "left"))
    static = F.when((F.col("outcome") == "accepted") & F.col("_refid_taken").isNotNull(), "refid_taken") \
        .otherwise(F.col("outcome"))
    return materialize(s.withColumn("static_outcome", static))


def signup_outcomes(s: DataFrame, won: DataFrame, spent: DataFrame | None = None) -> DataFrame:
    """``s`` with ``final``, the outcome after all earlier requests."""
    s = s.join(won.select("seq", F.lit(True).alias("_won")), "seq", "left")
    # For rejected requests, the earlier accepted request holding a key.
    for k in _KEYS:
        holders = won.select(F.col(k), F.col("seq").alias("_by_" + k))
        if k == "k_session" and spent is not None:
            holders = holders.unionByName(spent.select(F.col("session").alias(k), F.col("seq").alias("_by_" + k)))
        s = s.join(holders, k, "left")

    def before(k):
        return F.coalesce(F.col("_by_" + k) < F.col("seq"), F.lit(False))
    so = F.col("static_outcome")
    early = ("invalid_session", "password_required", "not_found", "not_paid", "already_used")
    outcome = (F.when(so.isin(*early), so)
               .when(before("k_session"), "already_used")
               .when(so == "incomplete", so)
               .when((so == "email_taken") | before("k_email"), "email_taken")
               .when((so == "username_taken") | before("k_username"), "username_taken")
               .when((so == "refid_taken") | before("k_refid"), "refid_taken")
               .when(F.col("_won").isNotNull(), "accepted"))
    return materialize(s.withColumn("final", outcome))


def provision_members(signups: DataFrame, checkouts: DataFrame, members: DataFrame, aliases: DataFrame):
    """Replay account creation in seq order. Returns (outcomes, members,
    aliases, checkouts) as the next snapshots."""
    # The static screen stops at the first failing check against the stored
    # tables; later checks also depend on earlier accepted requests.
    s = signup_keys(screen_signups(signups, checkouts, members), members)
    won, _ = settle_claims(s.filter(F.col("static_outcome") == "accepted"))
    s = signup_outcomes(s, won)
    outcomes = s.select("seq", F.col("final").alias("outcome"),
                        F.when(F.col("final") == "accepted", F.col("new_user_id")).alias("user_id"))
    acc = s.filter(F.col("final") == "accepted")
    next_members, next_aliases = open_accounts(acc, members, aliases)
    used = acc.select(F.col("session_id").alias("session"), "ts", F.col("new_user_id").alias("user_id"))
    return outcomes, next_members, next_aliases, use_purchases(checkouts, used)


def open_accounts(acc: DataFrame, members: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next members and aliases after the accepted signups ``acc``."""
    code = F.upper(clean_text("c_ref_code"))
    country = F.upper(clean_text("c_country"))
    new_members = acc.select(
        F.col("new_user_id").alias("id"), clean_text("c_full_name").alias("full_name"),
        F.col("email"), F.coalesce(digits("c_phone"), F.lit("")).alias("phone"),
        F.col("username"), "password_hash", "refid",
        F.when(code == "", None).otherwise(code).alias("referredby"),
        F.lit(0).alias("referrals"), F.lit(False).alias("is_admin"),
        F.when(F.lower("c_lang") == "en", "en").otherwise("es").alias("lang"),
        F.when(country == "", None).otherwise(country).alias("country"),
        F.col("ts").alias("created_at"), F.lit(None).cast("string").alias("reset_token"),
        F.lit(None).cast("timestamp").alias("reset_token_expires"), F.col("seq").alias("_created_seq"))
    credits = acc.select(code.alias("_code"), F.col("seq").alias("_cseq")).filter(F.col("_code") != "")
    old = members.withColumn("_created_seq", F.lit(-1).cast("bigint"))
    allm = old.unionByName(new_members.select(*old.columns))
    cred = (allm.select("id", F.upper("refid").alias("_code"), "_created_seq")
            .join(credits, "_code")
            .filter(F.col("_cseq") >= F.col("_created_seq"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("_credits")))
    allm = allm.join(cred, "id", "left")
    c = F.coalesce(F.col("_credits"), F.lit(0))
    allm = allm.withColumn("referrals", F.when(c > 0, F.coalesce(F.col("referrals"), F.lit(0)) + c)
                           .otherwise(F.col("referrals")).cast("int"))
    next_members = allm.select(*members.columns)
    held = aliases.select(F.lower("email").alias("_a")).filter(F.col("_a").isNotNull()).distinct()
    new_alias = (acc.select(F.col("new_user_id").alias("user_id"), F.lower("email").alias("email"),
                            F.col("ts").alias("created_at"))
                 .join(held, F.col("email") == F.col("_a"), "left_anti"))
    next_aliases = aliases.select("id", "user_id", "email", "created_at").unionByName(
        new_alias.select(fresh_ids(aliases, "id").alias("id"), "user_id", "email", "created_at"))
    return next_members, next_aliases


def use_purchases(checkouts: DataFrame, used: DataFrame) -> DataFrame:
    """``checkouts`` after accounts were opened with the sessions in ``used``
    (session, ts, user_id)."""
    used = used.select(F.col("session").alias("_s"), F.col("user_id").alias("_uid"), F.col("ts").alias("_ts"))
    cj = checkouts.join(used, checkouts["stripe_session_id"] == used["_s"], "left")
    hit = F.col("_s").isNotNull()
    cols = {k: F.col(k) for k in CHECKOUT_COLUMNS}
    cols["user_id"] = F.when(hit, F.col("_uid")).otherwise(F.col("user_id"))
    cols["signup_used"] = F.when(hit, F.lit(True)).otherwise(F.col("signup_used"))
    cols["signup_used_at"] = F.when(hit, F.col("_ts")).otherwise(F.col("signup_used_at"))
    cols["updated_at"] = F.when(hit, F.col("_ts")).otherwise(F.col("updated_at"))
    return cj.select(*[cols[k].alias(k) for k in CHECKOUT_COLUMNS])
