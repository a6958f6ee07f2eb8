"""Identity, lookup and referral queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.functions import sql_text as sq
from memberflow.operators import graph
from memberflow.operators import identity as ops
from memberflow.operators import referrals as refs
from memberflow.plans.members import MEMBER_PROFILES_SQL
from memberflow.sources.requests import parse_requests, requests_for
from memberflow.sources.tables import Tables


def email_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.email_owners(t.members, t.email_aliases)


def lookup_members(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    forgot = t.credential_events.filter(F.col("kind") == "forgot")
    return ops.lookup_members(forgot, t.members)


def lookup_members_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signed-in member's own profile beside each account command."""
    t = Tables(spark, data_dir)
    return ops.lookup_members_by_id(t.account_commands, t.members)


def match_reset_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    resets = t.credential_events.filter(F.col("kind") == "reset")
    return ops.match_reset_tokens(resets, t.members)


def duplicate_member_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_member_groups(Tables(spark, data_dir).members)


def reserve_emails(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.reserve_emails(t.email_aliases, t.members, as_of)


def email_conflicts(spark: SparkSession, data_dir: str, stage: str = "request") -> DataFrame:
    t = Tables(spark, data_dir)
    req = t.account_commands.filter(F.col("kind") == "request_email_change")
    return ops.email_conflicts(req, t.members, t.email_aliases, t.checkouts, stage)


def resolve_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    req = requests_for(parse_requests(t.public_requests), "validate_ref")
    return refs.resolve_sponsors(req, t.members)


def referral_credit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return refs.referral_credit_audit(Tables(spark, data_dir).members)


def sponsor_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return refs.sponsor_conversion(t.checkouts, t.members)


def referral_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.referral_depth(Tables(spark, data_dir).members)


def referral_downline(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.referral_downline(Tables(spark, data_dir).members)


def referral_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid sales credited to each member's own code and to its downline."""
    t = Tables(spark, data_dir)
    return refs.referral_tree_revenue(t.checkouts, t.members)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return graph.identity_clusters(t.members, t.email_aliases, t.checkouts)


# Reference SQL of the identity and referral queries.
EMAIL_OWNERS_SQL = """
WITH cand AS (
  SELECT lower(email) AS address, id AS user_id, email AS current_email, 0 AS r FROM members
  WHERE email IS NOT NULL
  UNION ALL
  SELECT lower(a.email), m.id, m.email, 1 FROM email_aliases a JOIN members m ON a.user_id = m.id
  WHERE a.email IS NOT NULL)
SELECT address, arg_min(user_id, (r, user_id)) AS user_id, arg_min(current_email, (r, user_id)) AS current_email,
       CASE WHEN min(r) = 0 THEN 'member' ELSE 'alias' END AS source
FROM cand GROUP BY address
"""

LOOKUP_MEMBERS_SQL = f"""
WITH r AS (SELECT seq, {sq.norm_email('email')} AS email_key FROM credential_events WHERE kind = 'forgot'),
     m AS (SELECT email, min(id) AS id FROM members WHERE email IS NOT NULL GROUP BY email)
SELECT r.seq, r.email_key, (r.email_key <> '' AND mm.id IS NOT NULL) AS found,
       CASE WHEN r.email_key <> '' THEN mm.id END AS user_id,
       CASE WHEN r.email_key <> '' AND mm.id IS NOT NULL THEN mm.full_name END AS full_name,
       CASE WHEN r.email_key <> '' AND mm.id IS NOT NULL THEN
            CASE WHEN mm.lang IS NULL OR mm.lang = '' THEN 'es' ELSE mm.lang END END AS lang
FROM r LEFT JOIN m ON r.email_key = m.email LEFT JOIN members mm ON mm.id = m.id
"""

LOOKUP_MEMBERS_BY_ID_SQL = f"""
SELECT c.seq, c.user_id, p.id IS NOT NULL AS found, p.* EXCLUDE (id)
FROM (SELECT DISTINCT ON (seq) seq, user_id FROM account_commands) c
LEFT JOIN ({MEMBER_PROFILES_SQL}) p ON p.id = c.user_id
"""

MATCH_RESET_TOKENS_SQL = """
SELECT r.seq, min(m.id) IS NOT NULL AS matched, min(m.id) AS user_id
FROM credential_events r
LEFT JOIN members m ON m.reset_token = r.token AND r.token <> '' AND m.reset_token_expires > r.ts
WHERE r.kind = 'reset'
GROUP BY r.seq
"""

REFERRAL_CREDIT_AUDIT_SQL = f"""
WITH named AS (SELECT upper({sq.trim('referredby')}) AS code, count(*) AS n FROM members
               WHERE referredby IS NOT NULL GROUP BY 1)
SELECT m.id, m.refid, m.referrals AS stored, CAST(coalesce(n.n, 0) AS BIGINT) AS recomputed,
       CAST(coalesce(n.n, 0) - coalesce(m.referrals, 0) AS BIGINT) AS difference
FROM members m LEFT JOIN named n ON upper(m.refid) = n.code
WHERE coalesce(n.n, 0) <> coalesce(m.referrals, 0)
"""

SPONSOR_CONVERSION_SQL = f"""
WITH c AS (SELECT upper({sq.trim("coalesce(ref_code, '')")}) AS code, payment_status, signup_used, email
           FROM checkouts),
     o AS (SELECT upper(refid) AS code, min(id) AS sponsor_id FROM members WHERE refid IS NOT NULL GROUP BY 1)
SELECT c.code, count(*) AS sessions, count(*) FILTER (WHERE payment_status = 'paid') AS paid,
       count(*) FILTER (WHERE coalesce(signup_used, false)) AS used,
       count(DISTINCT CASE WHEN payment_status = 'paid' THEN lower({sq.trim('email')}) END) AS buyers,
       any_value(o.sponsor_id) AS sponsor_id
FROM c LEFT JOIN o ON c.code = o.code
WHERE c.code <> ''
GROUP BY c.code
"""

DUPLICATE_MEMBER_GROUPS_SQL = f"""
WITH k AS (
  SELECT id, 'email' AS reason, lower({sq.trim('email')}) AS value FROM members
  UNION SELECT id, 'username', lower({sq.trim('username')}) FROM members
  UNION SELECT id, 'phone', CASE WHEN length(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g')) >= 7
                                 THEN regexp_replace(phone, '[^0-9]', '', 'g') END FROM members)
SELECT reason, value, id, count(*) OVER w AS group_size, min(id) OVER w AS first_id
FROM k WHERE value <> '' WINDOW w AS (PARTITION BY reason, value) QUALIFY count(*) OVER w > 1
"""

RESOLVE_SPONSORS_SQL = f"""
WITH r AS (SELECT seq, upper({sq.trim("coalesce(json_extract_string(body, '$.refid'), '')")}) AS code
           FROM public_requests WHERE route = 'validate_ref' AND json_valid(body)
             AND json_type(body) = 'OBJECT'),
     o AS (SELECT upper(refid) AS code, arg_min(id, id) AS id, arg_min(full_name, id) AS name,
                  arg_min(refid, id) AS refid
           FROM members WHERE refid IS NOT NULL GROUP BY 1)
SELECT r.seq, r.code,
       CASE WHEN r.code = '' THEN 'missing_code' WHEN o.id IS NOT NULL THEN 'valid' ELSE 'invalid' END AS outcome,
       CASE WHEN r.code <> '' THEN o.id END AS sponsor_id,
       CASE WHEN r.code <> '' THEN o.name END AS sponsor_name,
       CASE WHEN r.code <> '' THEN o.refid END AS sponsor_refid
FROM r LEFT JOIN o ON r.code = o.code
"""

EMAIL_CONFLICTS_SQL = f"""
WITH r AS (SELECT c.seq, c.user_id, {sq.norm_email('c.new_email')} AS address
           FROM account_commands c JOIN members m ON m.id = c.user_id
           WHERE c.kind = 'request_email_change')
SELECT seq, user_id, address,
  CASE WHEN EXISTS (SELECT 1 FROM members m WHERE lower(m.email) = r.address AND m.id <> r.user_id)
         THEN 'member_conflict'
       WHEN EXISTS (SELECT 1 FROM email_aliases a WHERE lower(a.email) = r.address AND a.user_id <> r.user_id)
         THEN 'alias_conflict'
       WHEN EXISTS (SELECT 1 FROM checkouts c WHERE lower(c.email) = r.address AND c.payment_status = 'paid'
                    AND (c.user_id IS NULL OR c.user_id <> r.user_id))
         THEN 'purchase_conflict' END AS conflict
FROM r
"""
