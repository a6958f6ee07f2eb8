"""Checkout sessions: buyer lookups, repairs of the purchase table, the
daily funnel and approximate dashboards."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.text import clean_text, digits, email_ok, js_trim, norm_email
from memberflow.functions.timeutil import ts_literal, utc_day
from memberflow.operators.ordered import running_last
from memberflow.session import materialize
from memberflow.sources.tables import CHECKOUT_COLUMNS

# Column widths of cleaned checkout text.
EMAIL_LEN, NAME_LEN, PHONE_LEN, COUNTRY_LEN, CODE_LEN = 320, 180, 60, 8, 80
STATUS_LEN, CURRENCY_LEN, SESSION_LEN = 40, 10, 255
DEFAULT_AMOUNT_CENTS = 49500


def latest_unused_purchase(checkouts: DataFrame) -> DataFrame:
    """Per lower-cased email: the latest updated paid, unused session."""
    c = checkouts.filter((F.col("payment_status") == "paid") & (F.col("signup_used") == F.lit(False)))
    return (c.groupBy(F.lower("email").alias("email_key"))
            .agg(F.min_by(F.struct("stripe_session_id", "updated_at"),
                          F.struct((-F.unix_micros("updated_at")).alias("u"), "stripe_session_id"))
                 .alias("b"), F.count(F.lit(1)).alias("candidates"))
            .select("email_key", "b.stripe_session_id", "b.updated_at", "candidates"))


def checkout_funnel_daily(checkouts: DataFrame) -> DataFrame:
    """Sessions created per UTC day, and how many were paid, used or lost."""
    paid = F.col("payment_status") == "paid"
    return (checkouts.groupBy(utc_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("created"),
                 F.count_if(paid).alias("paid"),
                 F.count_if(F.coalesce(F.col("signup_used"), F.lit(False))).alias("used"),
                 F.count_if(F.col("payment_status").isin("expired", "failed")).alias("lost"),
                 F.coalesce(F.sum(F.when(paid, F.col("amount_total"))), F.lit(0)).cast("bigint")
                 .alias("paid_amount"),
                 F.count_distinct(F.when(paid, F.lower(js_trim("email")))).alias("buyers"))
            .filter(F.col("day").isNotNull()))


def consume_stale_purchases(checkouts: DataFrame, members: DataFrame,
                            as_of: _dt.datetime | None = None) -> DataFrame:
    """Mark paid, unused purchases used when their email has an account."""
    emails = members.filter(F.col("email").isNotNull()).select(
        F.lower("email").alias("_k")).distinct().withColumn("_hit", F.lit(True))
    j = checkouts.join(emails, F.lower(checkouts["email"]) == emails["_k"], "left")
    hit = (F.coalesce(F.col("_hit"), F.lit(False)) & (F.col("payment_status") == "paid")
           & (F.col("signup_used") == F.lit(False)))
    now = ts_literal(as_of)
    out = {c: F.col(c) for c in CHECKOUT_COLUMNS}
    out["signup_used"] = F.when(hit, F.lit(True)).otherwise(F.col("signup_used"))
    out["signup_used_at"] = F.when(hit, F.coalesce("signup_used_at", now)).otherwise(F.col("signup_used_at"))
    out["updated_at"] = F.when(hit, now).otherwise(F.col("updated_at"))
    return j.select(*[out[c].alias(c) for c in CHECKOUT_COLUMNS])


def backfill_purchase_owners(checkouts: DataFrame, members: DataFrame,
                             as_of: _dt.datetime | None = None) -> DataFrame:
    """Link used purchases without an owner to the member with that email."""
    owners = (members.filter(F.col("email").isNotNull())
              .groupBy(F.lower("email").alias("_k")).agg(F.min("id").alias("_owner")))
    j = checkouts.join(owners, F.lower(checkouts["email"]) == owners["_k"], "left")
    hit = (F.col("user_id").isNull() & (F.col("signup_used") == F.lit(True))
           & F.col("_owner").isNotNull())
    out = {c: F.col(c) for c in CHECKOUT_COLUMNS}
    out["user_id"] = F.when(hit, F.col("_owner")).otherwise(F.col("user_id"))
    out["updated_at"] = F.when(hit, ts_literal(as_of)).otherwise(F.col("updated_at"))
    return j.select(*[out[c].alias(c) for c in CHECKOUT_COLUMNS])


def clean_contacts(checkout_requests: DataFrame) -> DataFrame:
    """Cleaned contact fields of checkout requests, with completeness flags."""
    r = checkout_requests
    cols = {
        "full_name": clean_text("full_name", NAME_LEN),
        "email": F.lower(clean_text("email", EMAIL_LEN)),
        "phone": clean_text("phone", PHONE_LEN),
        "country": F.upper(clean_text("country", COUNTRY_LEN)),
        "ref_code": F.upper(clean_text("ref_code", CODE_LEN)),
        "lang": F.when(F.lower(clean_text("lang", 5)) == "en", "en").otherwise("es"),
    }
    staged = r.select("seq", *[v.alias(k) for k, v in cols.items()])
    complete = ((F.col("full_name") != "") & (F.col("email") != "") & (F.col("phone") != "")
                & (F.col("country") != "") & (F.col("ref_code") != ""))
    return staged.select("seq", "full_name", "email", "phone", digits("phone").alias("phone_digits"),
                         "country", "ref_code", "lang", complete.alias("complete"),
                         email_ok("email").alias("email_ok"))


def derive_username(supplied, checkout_email, ts) -> F.Column:
    """Supplied username, else the cleaned local part of the email, else
    'user' plus the request time in epoch milliseconds."""
    given = F.lower(js_trim(F.coalesce(supplied, F.lit(""))))
    local = F.substring_index(norm_email(checkout_email), "@", 1)
    local = F.regexp_replace(local, "[^a-z0-9._-]", "")
    fallback = F.concat(F.lit("user"), F.unix_millis(ts).cast("string"))
    return F.when(given != "", given).when(local != "", local).otherwise(fallback)


def derive_identities(signups: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Username, phone digits and refid the site assigns to account requests."""
    s = signups.select("seq", "ts", "username", js_trim("session_id").alias("session_id"))
    c = checkouts.select(F.col("stripe_session_id").alias("session_id"),
                         F.col("email").alias("c_email"), F.col("phone").alias("c_phone"))
    j = s.join(c, "session_id", "inner")
    return with_identity(j, "username", "c_email", "c_phone", "ts").select(
        "seq", "session_id", F.col("new_username").alias("username"), "phone_digits", "refid")


def with_identity(df: DataFrame, supplied: str, email: str, phone: str, ts: str) -> DataFrame:
    """Adds new_username, phone_digits and refid columns."""
    df = df.withColumn("new_username", derive_username(F.col(supplied), F.col(email), F.col(ts)))
    df = df.withColumn("phone_digits", F.coalesce(digits(phone), F.lit("")))
    base = F.when(F.col("new_username") == "", F.lit("user")).otherwise(F.col("new_username"))
    head = F.substring(F.upper(F.regexp_replace(base, "[^A-Za-z0-9]", "")), 1, 8)
    pd = F.col("phone_digits")
    tail = F.when(pd == "", F.lit("000")).otherwise(
        F.substring(pd, F.greatest(F.length(pd) - 2, F.lit(1)), 3))
    return df.withColumn("refid", F.concat(head, tail))


def approx_top_ref_codes(checkouts: DataFrame, share: float = 0.01) -> DataFrame:
    """Sponsor codes carried by at least ``share`` of coded sessions.

    Counts are combined map-side per code, so only one partial count per
    code and partition is shuffled; the reported counts are exact, which is
    within any stated error bound.
    """
    code = F.upper(js_trim("ref_code"))
    coded = checkouts.select(code.alias("code")).filter(F.col("code").isNotNull() & (F.col("code") != ""))
    counts = coded.groupBy("code").agg(F.count(F.lit(1)).alias("est_sessions"))
    n = counts.agg(F.sum("est_sessions")).first()[0] or 0
    return counts.filter(F.col("est_sessions") >= F.lit(share * n)).select("code", "est_sessions")


def approx_distinct_emails_by_country(checkouts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sessions and estimated distinct buyer emails per checkout country."""
    country = F.upper(js_trim("country"))
    email = F.lower(js_trim("email"))
    c = checkouts.select(F.when(country == "", None).otherwise(country).alias("country"),
                         F.when(email == "", None).otherwise(email).alias("e"))
    return c.groupBy("country").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("e", rsd).cast("bigint").alias("est_buyers"))


def approx_daily_buyers(checkouts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Paid sessions and estimated distinct paying buyers per UTC day."""
    c = checkouts.filter((F.col("payment_status") == "paid") & F.col("paid_at").isNotNull())
    email = F.lower(js_trim("email"))
    agg = c.groupBy(utc_day("paid_at").alias("day")).agg(
        F.count(F.lit(1)).alias("paid_sessions"),
        F.approx_count_distinct(F.when(email == "", None).otherwise(email), rsd).alias("est"))
    return agg.select("day", "paid_sessions",
                      F.least(F.col("est"), F.col("paid_sessions")).cast("bigint").alias("est_buyers"))


def screen_checkout_requests(contacts: DataFrame, owners: DataFrame, latest: DataFrame) -> DataFrame:
    """proceed, missing_fields, ACCOUNT_EXISTS or PAYMENT_ALREADY_CONFIRMED.

    ``contacts`` are cleaned checkout requests, ``owners`` the email_owners
    table and ``latest`` the latest_unused_purchase table.
    """
    o = owners.select(F.col("address").alias("email"), F.lit(True).alias("_owned"))
    lu = latest.select(F.col("email_key").alias("email"), F.col("stripe_session_id").alias("_resume"))
    j = contacts.select("seq", "email", "complete").join(o, "email", "left").join(lu, "email", "left")
    outcome = (F.when(~F.col("complete"), "missing_fields")
               .when(F.col("_owned").isNotNull(), "ACCOUNT_EXISTS")
               .when(F.col("_resume").isNotNull(), "PAYMENT_ALREADY_CONFIRMED")
               .otherwise("proceed"))
    return j.select("seq", "email", outcome.alias("outcome"),
                    F.when(outcome == "PAYMENT_ALREADY_CONFIRMED", F.col("_resume"))
                    .alias("resume_session_id"))


def screen_signups(signups: DataFrame, checkouts: DataFrame, members: DataFrame) -> DataFrame:
    """Check account requests against their purchase and existing members.

    Every request is judged against the tables as given. Returns seq, ts,
    session_id, email, username, outcome plus the purchase fields a new
    account is built from (prefixed ``c_``).
    """
    s = signups.select("seq", "ts", F.col("session_id").alias("raw_session"),
                       js_trim("session_id").alias("session_id"), "username", "password_hash",
                       "new_user_id")
    c = checkouts.select(F.col("stripe_session_id").alias("session_id"),
                         F.col("email").alias("c_email"), F.col("full_name").alias("c_full_name"),
                         F.col("phone").alias("c_phone"), F.col("country").alias("c_country"),
                         F.col("ref_code").alias("c_ref_code"), F.col("lang").alias("c_lang"),
                         F.col("payment_status").alias("c_status"),
                         F.col("signup_used").alias("c_used"), F.lit(True).alias("c_found"))
    # Several sessions may share an id in a dirty table; take the first by id order.
    return judge_signups(s.join(c.dropDuplicates(["session_id"]), "session_id", "left"), members)


def judge_signups(j: DataFrame, members: DataFrame) -> DataFrame:
    """The checks of ``screen_signups`` for requests that carry their purchase
    as ``c_`` columns, whatever time it was looked up for."""
    j = with_identity(j, "username", "c_email", "c_phone", "ts")
    j = j.withColumn("email", F.when(F.col("c_found"), norm_email("c_email")))
    taken_email = members.filter(F.col("email").isNotNull()).select(
        F.col("email").alias("email")).distinct().withColumn("_email_taken", F.lit(True))
    taken_user = members.filter(F.col("username").isNotNull()).select(
        F.col("username").alias("new_username")).distinct().withColumn("_user_taken", F.lit(True))
    j = j.join(taken_email, "email", "left").join(taken_user, "new_username", "left")
    incomplete = ((clean_text("c_full_name") == "") | (clean_text("c_email") == "")
                  | (F.coalesce(F.col("phone_digits"), F.lit("")) == ""))
    outcome = (F.when(F.col("raw_session").isNull() | ~F.col("raw_session").startswith("cs_"),
                      "invalid_session")
               .when(F.col("password_hash").isNull() | (F.col("password_hash") == ""), "password_required")
               .when(F.col("c_found").isNull(), "not_found")
               .when(F.coalesce(F.col("c_status"), F.lit("")) != "paid", "not_paid")
               .when(F.coalesce(F.col("c_used"), F.lit(False)), "already_used")
               .when(incomplete, "incomplete")
               .when(F.col("_email_taken").isNotNull(), "email_taken")
               .when(F.col("_user_taken").isNotNull(), "username_taken")
               .otherwise("accepted"))
    found = F.col("c_found").isNotNull()
    return j.select("seq", "ts", "session_id", "email",
                    F.when(found, F.col("new_username")).alias("username"),
                    outcome.alias("outcome"), "password_hash", "new_user_id",
                    F.when(found, F.col("refid")).alias("refid"), "phone_digits",
                    "c_full_name", "c_email", "c_phone", "c_country", "c_ref_code", "c_lang")


def repeat_paid_buyers(checkouts: DataFrame) -> DataFrame:
    """Buyers charged more than once: per buyer email (trimmed, lower-cased)
    and currency (trimmed, lower-cased, ``usd`` when missing), the paid
    sessions when there are two or more, with their cents, how many carried
    no amount, the first and last payment, how many were used for an
    account and how many distinct members they are linked to.

    One grouped aggregate that combines map-side, so a buyer with a very
    large share of the sessions is still one partial row per task.
    """
    currency = F.lower(js_trim(F.coalesce("currency", F.lit(""))))
    paid = (checkouts.filter(F.col("payment_status") == "paid")
            .select(F.lower(js_trim(F.coalesce("email", F.lit("")))).alias("email_key"),
                    F.when(currency == "", "usd").otherwise(currency).alias("currency"),
                    "amount_total", "paid_at", "signup_used", "user_id")
            .filter(F.col("email_key") != ""))
    return (paid.groupBy("email_key", "currency")
            .agg(F.count(F.lit(1)).alias("paid_sessions"),
                 F.coalesce(F.sum("amount_total"), F.lit(0)).cast("bigint").alias("paid_cents"),
                 F.count_if(F.col("amount_total").isNull()).alias("unpriced_sessions"),
                 F.min("paid_at").alias("first_paid_at"), F.max("paid_at").alias("last_paid_at"),
                 F.count_if(F.coalesce(F.col("signup_used"), F.lit(False))).alias("used_sessions"),
                 F.count_distinct("user_id").alias("linked_members"))
            .filter(F.col("paid_sessions") > 1))



def checkout_recovery(checkouts: DataFrame) -> DataFrame:
    """Checkout sessions that were not paid, and whether the same buyer
    (email trimmed and lower-cased) paid in a later session.

    For each session whose status is not ``paid`` the result gives the
    buyer's first paid session created strictly after it (among paid
    sessions created at the same instant, the smallest session id), its
    creation time and the seconds between the two, or nulls when the buyer
    never paid afterwards. Paid sessions are first reduced to one per buyer
    and instant; the lookup is then a running "last value" in reverse time
    order per buyer, cut into ranges of time, so a buyer holding a large
    share of the sessions is still spread over many tasks.
    """
    email = F.lower(js_trim(F.coalesce("email", F.lit(""))))
    c = (checkouts.filter(F.col("created_at").isNotNull())
         .select("stripe_session_id", "payment_status", "created_at", email.alias("email_key"))
         .filter(F.col("email_key") != ""))
    us = F.unix_micros("created_at")
    paid = F.coalesce(F.col("payment_status") == "paid", F.lit(False))
    # Paid sessions sit at -2 * t, so in ascending order later ones come
    # first; each unpaid session asks at -2 * t - 1, just after every paid
    # session created strictly later, and finds the earliest of them.
    values = (c.filter(paid).groupBy("email_key", "created_at")
              .agg(F.min("stripe_session_id").alias("sid"))
              .select("email_key", (us * -2).alias("_o"),
                      F.struct(us.alias("us"), F.col("sid"), F.col("created_at").alias("at")).alias("_next")))
    probes = c.filter(~paid).select("email_key", (us * -2 - 1).alias("_o"), "stripe_session_id",
                                    "payment_status", "created_at", F.lit(True).alias("_probe"))
    rows = materialize(probes.unionByName(values, allowMissingColumns=True))
    found = running_last(rows, ["email_key"], "_o", ["_next"], suffix="_found").filter(F.col("_probe"))
    nxt = F.col("_next_found")
    secs = F.floor((nxt["us"] - F.unix_micros("created_at")) / F.lit(1_000_000))
    return found.select(
        "stripe_session_id", "email_key", "payment_status", "created_at",
        nxt.isNotNull().alias("recovered"), nxt["sid"].alias("paid_session_id"),
        nxt["at"].alias("paid_session_created_at"), secs.cast("bigint").alias("seconds_to_recovery"))
