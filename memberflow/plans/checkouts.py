"""Checkout queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.functions import sql_text as sq
from memberflow.operators import checkouts as ops
from memberflow.operators import identity, purchases
from memberflow.operators import referrals as refs
from memberflow.session import output_root
from memberflow.sources import snapshots
from memberflow.sources.requests import parse_requests, requests_for
from memberflow.sources.tables import Tables


def latest_unused_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_unused_purchase(Tables(spark, data_dir).checkouts)


def checkout_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.checkout_funnel_daily(Tables(spark, data_dir).checkouts)


def checkout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid sessions and the buyer's next paid session, if any, to judge
    follow-up mail."""
    return ops.checkout_recovery(Tables(spark, data_dir).checkouts)


def repeat_paid_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers with more than one paid session, to refund or link them."""
    return ops.repeat_paid_buyers(Tables(spark, data_dir).checkouts)


def consume_stale_purchases(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.consume_stale_purchases(t.checkouts, t.members, as_of)


def backfill_purchase_owners(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.backfill_purchase_owners(t.checkouts, t.members, as_of)


def _requests(spark, data_dir, route):
    return requests_for(parse_requests(Tables(spark, data_dir).public_requests), route)


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_contacts(_requests(spark, data_dir, "create_checkout"))


def derive_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.derive_identities(_requests(spark, data_dir, "create_account"), t.checkouts)


def approx_top_ref_codes(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return ops.approx_top_ref_codes(Tables(spark, data_dir).checkouts, share)


def approx_distinct_emails_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_emails_by_country(Tables(spark, data_dir).checkouts)


def approx_daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_daily_buyers(Tables(spark, data_dir).checkouts)


def screen_checkout_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    contacts = ops.clean_contacts(_requests(spark, data_dir, "create_checkout"))
    owners = identity.email_owners(t.members, t.email_aliases)
    latest = ops.latest_unused_purchase(t.checkouts)
    return ops.screen_checkout_requests(contacts, owners, latest)


def screen_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = ops.screen_signups(_requests(spark, data_dir, "create_account"), t.checkouts, t.members)
    return out.select("seq", "session_id", "email", "username", "outcome")


def credit_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    screened = ops.screen_signups(_requests(spark, data_dir, "create_account"), t.checkouts, t.members)
    accepted = screened.filter(F.col("outcome") == "accepted").select(
        refs.sponsor_code("c_ref_code").alias("code"))
    return refs.credit_referrals(t.members, accepted)


def verify_purchases(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Replay session verifications; writes the next checkouts snapshot and
    per-outcome counts when an output folder is known."""
    t = Tables(spark, data_dir)
    outcomes, nxt = purchases.verify_purchases(_requests(spark, data_dir, "verify_session"), t.checkouts, t.members)
    root = out_root or output_root(spark)
    if root:
        snapshots.write_tables(root, snapshots.new_version(), {
            "checkouts": nxt, "verify_outcome_counts": outcomes.groupBy("outcome").count()})
    return outcomes


def ingest_mock_payments(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Ledger rows from logged payment submissions; appends accepted rows to
    a new payments snapshot and reports accepted/rejected counts."""
    t = Tables(spark, data_dir)
    outcomes, new_rows = purchases.ingest_mock_payments(_requests(spark, data_dir, "mock_payment"), t.payments)
    root = out_root or output_root(spark)
    if root:
        snapshots.write_tables(root, snapshots.new_version(), {
            "payments": t.payments.unionByName(new_rows),
            "mock_payment_counts": outcomes.groupBy("outcome").count()})
    return outcomes


def provision_members(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole job: purchases into members, each purchase at most once."""
    t = Tables(spark, data_dir)
    outcomes, m, a, c = purchases.provision_members(_requests(spark, data_dir, "create_account"), t.checkouts,
                                                    t.members, t.email_aliases)
    root = out_root or output_root(spark)
    if root:
        snapshots.write_tables(root, snapshots.new_version(), {
            "members": m, "email_aliases": a, "checkouts": c,
            "provision_outcome_counts": outcomes.groupBy("outcome").count()})
    return outcomes


# Reference SQL of the checkout queries.
_CHECKOUT_COLS_SQL = ("id, stripe_session_id, stripe_payment_intent, {user_id} AS user_id, email, full_name, "
                      "phone, country, ref_code, lang, amount_total, currency, payment_status, "
                      f"{sq.utc('paid_at')} AS paid_at, {{signup_used}} AS signup_used, "
                      "{signup_used_at} AS signup_used_at, " + f"{sq.utc('created_at')} AS created_at, "
                      "{updated_at} AS updated_at")

LATEST_UNUSED_PURCHASE_SQL = f"""
SELECT lower(email) AS email_key,
       arg_min(stripe_session_id, (-epoch_us(updated_at), stripe_session_id)) AS stripe_session_id,
       {sq.utc('max(updated_at)')} AS updated_at, count(*) AS candidates
FROM checkouts WHERE payment_status = 'paid' AND signup_used = false
GROUP BY lower(email)
"""

CHECKOUT_FUNNEL_DAILY_SQL = f"""
SELECT {sq.day('created_at')} AS day, count(*) AS created,
       count(*) FILTER (WHERE payment_status = 'paid') AS paid,
       count(*) FILTER (WHERE coalesce(signup_used, false)) AS used,
       count(*) FILTER (WHERE payment_status IN ('expired', 'failed')) AS lost,
       CAST(coalesce(sum(amount_total) FILTER (WHERE payment_status = 'paid'), 0) AS BIGINT) AS paid_amount,
       count(DISTINCT CASE WHEN payment_status = 'paid' THEN lower({sq.trim('email')}) END) AS buyers
FROM checkouts WHERE created_at IS NOT NULL GROUP BY 1
"""

CONSUME_STALE_PURCHASES_SQL = "WITH acc AS (SELECT DISTINCT lower(email) AS k FROM members WHERE email IS NOT NULL), " \
    "c AS (SELECT checkouts.*, (payment_status = 'paid' AND signup_used = false AND lower(email) IN " \
    "(SELECT k FROM acc)) AS hit FROM checkouts) SELECT " + _CHECKOUT_COLS_SQL.format(
        user_id="user_id", signup_used="CASE WHEN coalesce(hit, false) THEN true ELSE signup_used END",
        signup_used_at=f"CASE WHEN coalesce(hit, false) THEN coalesce({sq.utc('signup_used_at')}, "
                       f"{sq.utc(sq.AS_OF_SQL)}) ELSE {sq.utc('signup_used_at')} END",
        updated_at=f"CASE WHEN coalesce(hit, false) THEN {sq.utc(sq.AS_OF_SQL)} ELSE {sq.utc('updated_at')} END") \
    + " FROM c"

BACKFILL_PURCHASE_OWNERS_SQL = "WITH o AS (SELECT lower(email) AS k, min(id) AS owner FROM members " \
    "WHERE email IS NOT NULL GROUP BY 1), c AS (SELECT checkouts.*, o.owner, (checkouts.user_id IS NULL AND " \
    "signup_used = true AND o.owner IS NOT NULL) AS hit FROM checkouts LEFT JOIN o ON lower(checkouts.email) = o.k) " \
    "SELECT " + _CHECKOUT_COLS_SQL.format(
        user_id="CASE WHEN coalesce(hit, false) THEN owner ELSE user_id END", signup_used="signup_used",
        signup_used_at=sq.utc("signup_used_at"),
        updated_at=f"CASE WHEN coalesce(hit, false) THEN {sq.utc(sq.AS_OF_SQL)} ELSE {sq.utc('updated_at')} END") \
    + " FROM c"

APPROX_TOP_REF_CODES_SQL = f"""
WITH c AS (SELECT upper({sq.trim('ref_code')}) AS code FROM checkouts WHERE ref_code IS NOT NULL),
     k AS (SELECT code, count(*) AS n FROM c WHERE code <> '' GROUP BY code)
SELECT code, n AS est_sessions FROM k WHERE n >= 0.01 * (SELECT sum(n) FROM k)
"""

REPEAT_PAID_BUYERS_SQL = f"""
WITH p AS (SELECT {sq.norm_email('email')} AS email_key,
                  coalesce(nullif(lower({sq.trim("coalesce(currency, '')")}), ''), 'usd') AS currency,
                  amount_total, paid_at, signup_used, user_id
           FROM checkouts WHERE payment_status = 'paid')
SELECT email_key, currency, count(*) AS paid_sessions, CAST(coalesce(sum(amount_total), 0) AS BIGINT) AS paid_cents,
       count(*) FILTER (WHERE amount_total IS NULL) AS unpriced_sessions,
       {sq.utc('min(paid_at)')} AS first_paid_at, {sq.utc('max(paid_at)')} AS last_paid_at,
       count(*) FILTER (WHERE coalesce(signup_used, false)) AS used_sessions,
       count(DISTINCT user_id) AS linked_members
FROM p WHERE email_key <> '' GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECKOUT_RECOVERY_SQL = f"""
WITH c AS (SELECT stripe_session_id, payment_status, created_at, {sq.norm_email('email')} AS email_key
           FROM checkouts WHERE created_at IS NOT NULL),
     p AS (SELECT email_key, created_at, min(stripe_session_id) AS sid FROM c
           WHERE email_key <> '' AND payment_status = 'paid' GROUP BY 1, 2),
     u AS (SELECT * FROM c WHERE email_key <> '' AND payment_status IS DISTINCT FROM 'paid'),
     m AS (SELECT u.*, (SELECT min(p.created_at) FROM p
                        WHERE p.email_key = u.email_key AND p.created_at > u.created_at) AS nt FROM u)
SELECT m.stripe_session_id, m.email_key, m.payment_status, {sq.utc('m.created_at')} AS created_at,
       m.nt IS NOT NULL AS recovered, p.sid AS paid_session_id, {sq.utc('m.nt')} AS paid_session_created_at,
       CAST(floor((epoch_us(m.nt) - epoch_us(m.created_at)) / 1e6) AS BIGINT) AS seconds_to_recovery
FROM m LEFT JOIN p ON p.email_key = m.email_key AND p.created_at = m.nt
"""
