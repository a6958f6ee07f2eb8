"""Purchases turning into members while their payment notices still arrive.

Session checks and signups are replayed together in request order, and each
sees its purchase as it stood at that moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.text import js_trim
from memberflow.operators.checkouts import SESSION_LEN, judge_signups
from memberflow.operators.ordered import running_max
from memberflow.operators.purchases import open_accounts, settle_claims, signup_keys, signup_outcomes
from memberflow.operators.reconcile import apply_checkout_events
from memberflow.session import cut_lineage, materialize
from memberflow.sources.requests import requests_for
from memberflow.sources.tables import CHECKOUT_COLUMNS

_TEXTS = ("full_name", "phone", "country", "ref_code")


def purchases_as_of(requests: DataFrame, checkouts: DataFrame, events: DataFrame) -> DataFrame:
    """``requests`` (seq, ts, route, session_id, ...) with the checkout of their
    session as ``c_`` columns, after the deliveries received up to each request's time.

    ``events`` are checkout events as the ingest applies them, in seq order.
    They needn't arrive in that order, so "the last by seq of those received so
    far" is a running maximum over arrival time. It cuts each session into
    ranges of time: a session with very many deliveries or requests is spread
    over many tasks.
    """
    def by_seq(when, *cols):
        return F.when(when, F.struct("seq", *cols))
    up = F.col("is_upsert")
    news = events.select(
        "session_id", (F.unix_micros("received_at") * 2).alias("_o"),
        by_seq(F.lit(True), "payment_status").alias("status"), by_seq(up, "email", "lang").alias("upsert"),
        *[by_seq(up & (F.col(c) != ""), c).alias(c) for c in _TEXTS])
    asked = requests.select(F.col("session_id"), (F.unix_micros("ts") * 2 + 1).alias("_o"), F.col("seq").alias("_asked"), "route")
    rows = materialize(news.unionByName(asked, allowMissingColumns=True).filter(F.col("session_id").isNotNull()))
    seen = (running_max(rows, ["session_id"], "_o", ["status", "upsert", *_TEXTS], suffix="_now")
            .filter(F.col("_asked").isNotNull())
            .select(F.col("_asked").alias("seq"), "route", *[F.col(f"{c}_now").alias(f"n_{c}") for c in ("status", "upsert", *_TEXTS)]))
    stored = (checkouts.dropDuplicates(["stripe_session_id"])
              .select(F.col("stripe_session_id").alias("session_id"), F.lit(True).alias("s_found"),
                      *[F.col(c).alias("s_" + c) for c in ("email", "lang", "payment_status", "signup_used", *_TEXTS)]))
    j = requests.join(seen, ["seq", "route"], "left").join(stored, "session_id", "left")
    found = F.col("s_found") | F.col("n_upsert").isNotNull()
    newest = lambda c: F.when(F.col("n_upsert").isNotNull(), F.col(f"n_upsert.{c}")).otherwise(F.col("s_" + c))
    return j.select(
        *requests.columns, F.when(found, F.lit(True)).alias("c_found"), newest("email").alias("c_email"),
        newest("lang").alias("c_lang"), F.coalesce("n_status.payment_status", "s_payment_status").alias("c_status"),
        F.coalesce("s_signup_used", F.lit(False)).alias("c_used"),
        *[F.coalesce(f"n_{c}.{c}", "s_" + c).alias("c_" + c) for c in _TEXTS])


def replay_onboarding(requests: DataFrame, checkouts: DataFrame, events: DataFrame, members: DataFrame,
                      aliases: DataFrame):
    """Replay ``requests``, parsed session checks and signups, in one seq order.
    Returns (outcomes, members, aliases, checkouts): one row (seq, route, outcome,
    user_id) per request, and the next snapshots."""
    checked = F.substring(js_trim(F.coalesce("session_id", F.lit(""))), 1, SESSION_LEN)
    session = F.when(F.col("route") == "verify_session", checked).otherwise(js_trim("session_id"))
    # Both kinds look up their purchases in one pass over the requests, deliveries and checkouts.
    asked = cut_lineage(purchases_as_of(requests.select(
        "seq", "ts", "route", F.col("session_id").alias("raw_session"), session.alias("session_id"), "username",
        "password_hash", "new_user_id"), checkouts, events))
    s = signup_keys(judge_signups(requests_for(asked, "create_account"), members), members)

    accounts = members.filter(F.col("email").isNotNull()).select(
        F.lower("email").alias("email"), F.lit(-1).cast("bigint").alias("since")).distinct()
    v = materialize(requests_for(asked, "verify_session")
                    .select("seq", "ts", "session_id", "c_found", "c_status", "c_used", F.lower("c_email").alias("email"))
                    .join(accounts, "email", "left"))
    usable = (F.col("session_id").startswith("cs_") & F.col("c_found") & (F.col("c_status") == "paid") & ~F.col("c_used")
              & F.col("email").isNotNull())
    won, spent = settle_claims(s.filter(F.col("static_outcome") == "accepted"),
                               v.filter(usable).select("seq", F.col("session_id").alias("session"), "email", "since"))
    # Nearly every later step reads these two; without a cut, each would repeat the whole plan behind them.
    won, spent = cut_lineage(won), cut_lineage(spent)

    s = signup_outcomes(s, won, spent)
    acc = s.filter(F.col("final") == "accepted")
    used = won.select("seq", F.col("k_session").alias("session")).unionByName(spent)
    judged = (v.join(used.select(F.col("session").alias("session_id"), F.col("seq").alias("_used")), "session_id", "left")
              .join(won.select(F.col("k_email").alias("email"), F.col("seq").alias("_opened")), "email", "left"))
    outcome = (F.when(~F.col("session_id").startswith("cs_"), "invalid_session")
               .when(F.col("c_found").isNull(), "not_found")
               .when(F.coalesce("c_status", F.lit("")) != "paid", "not_paid")
               .when(F.col("c_used") | (F.col("_used") < F.col("seq")), "already_used")
               .when(F.col("since").isNotNull() | (F.col("_opened") < F.col("seq")), "account_exists")
               .otherwise("authorized"))
    outcomes = materialize(judged.select(
        "seq", F.lit("verify_session").alias("route"), outcome.alias("outcome"),
        F.lit(None).cast("bigint").alias("user_id")).unionByName(
        s.select("seq", F.lit("create_account").alias("route"), F.col("final").alias("outcome"),
                 F.when(F.col("final") == "accepted", F.col("new_user_id")).alias("user_id"))))

    next_members, next_aliases = open_accounts(acc, members, aliases)
    uses = acc.select(F.col("session_id").alias("_s"), F.col("ts").alias("_ts"), F.col("new_user_id").alias("_uid")).unionByName(
        v.join(spent.select("seq"), "seq", "left_semi").select(
            F.col("session_id").alias("_s"), F.col("ts").alias("_ts"), F.lit(None).cast("bigint").alias("_uid")))
    return outcomes, next_members, next_aliases, _after_uses(checkouts, events, uses)


def _after_uses(checkouts: DataFrame, events: DataFrame, uses: DataFrame) -> DataFrame:
    """The next checkouts: all ``events`` applied, and the sessions in ``uses``
    (_s, _ts, _uid) used up. Deliveries that came after the use set updated_at."""
    j = apply_checkout_events(checkouts, events, news_at="_news").join(
        uses, F.col("stripe_session_id") == F.col("_s"), "left")
    hit, signup = F.col("_s").isNotNull(), F.col("_uid").isNotNull()
    cols = {c: F.col(c) for c in CHECKOUT_COLUMNS}
    cols["user_id"] = F.coalesce("_uid", "user_id")
    cols["signup_used"] = F.col("signup_used") | hit
    cols["signup_used_at"] = F.when(signup, F.col("_ts")).otherwise(F.coalesce("signup_used_at", "_ts"))
    cols["updated_at"] = F.when(hit, F.greatest("_ts", "_news")).otherwise(F.col("updated_at"))
    return j.select(*[cols[c].alias(c) for c in CHECKOUT_COLUMNS])
