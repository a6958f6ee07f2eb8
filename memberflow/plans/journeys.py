"""Reports that follow buyers and members across tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberflow.functions import sql_text as sq
from memberflow.functions.phases import phase_case_sql
from memberflow.operators import journeys as ops
from memberflow.operators.checkouts import clean_contacts
from memberflow.operators.identity import email_owners
from memberflow.operators.pricing import gate_at_requests
from memberflow.operators.progress import progress_matrix
from memberflow.plans.identity import EMAIL_OWNERS_SQL
from memberflow.plans.progress import PROGRESS_MATRIX_SQL
from memberflow.sources.requests import parse_requests, requests_for
from memberflow.sources.tables import Tables


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new members still active in every later month."""
    t = Tables(spark, data_dir)
    return ops.cohort_retention(t.members, t.progress_commands)


def gate_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the requests that a closed sales gate turned away for good."""
    t = Tables(spark, data_dir)
    requests = requests_for(parse_requests(t.public_requests), "create_checkout")
    return ops.gate_lost_sales(clean_contacts(requests), gate_at_requests(requests.select("seq", "ts"), t.payments),
                               t.checkouts)


def member_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, referred sales and course progress of every member."""
    t = Tables(spark, data_dir)
    return ops.member_lifetime_value(t.members, email_owners(t.members, t.email_aliases), t.checkouts,
                                     progress_matrix(t.members, t.content_catalog, t.content_progress))


def buyer_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the first request of every buyer address to the finished book."""
    t = Tables(spark, data_dir)
    requests = requests_for(parse_requests(t.public_requests), "create_checkout")
    return ops.buyer_journey(clean_contacts(requests), requests, t.checkouts, email_owners(t.members, t.email_aliases),
                             t.members, t.content_progress)


# Reference SQL of these reports.
COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT id, CAST(date_trunc('month', {sq.utc('created_at')}) AS DATE) AS cohort FROM members
           WHERE created_at IS NOT NULL),
     a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', {sq.utc('ts')}) AS DATE) AS month FROM progress_commands),
     span AS (SELECT min(month) AS lo, max(month) AS hi FROM a),
     months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
     size AS (SELECT cohort, count(*) AS members FROM m GROUP BY 1)
SELECT s.cohort, CAST(date_diff('month', s.cohort, months.month) AS INTEGER) AS months_since,
       any_value(s.members) AS members, count(a.user_id) AS active, count(a.user_id) / any_value(s.members) AS share
FROM size s JOIN months ON months.month >= s.cohort
JOIN m ON m.cohort = s.cohort LEFT JOIN a ON a.user_id = m.id AND a.month = months.month
GROUP BY s.cohort, months.month
"""


def _field(name: str, length: int) -> str:
    return f"""left({sq.trim(f"coalesce(json_extract_string(body, '$.{name}'), '')")}, {length})"""


_CONTACTS_SQL = f"""
SELECT seq, ts, lower({_field('email', 320)}) AS email,
       {_field('fullName', 180)} <> '' AND {_field('email', 320)} <> '' AND {_field('phone', 60)} <> ''
       AND {_field('country', 8)} <> '' AND {_field('refCode', 80)} <> '' AS complete
FROM (SELECT * FROM public_requests WHERE route = 'create_checkout' AND json_valid(body))
WHERE json_type(body) = 'OBJECT'
"""

GATE_LOST_SALES_SQL = f"""
WITH r AS (SELECT *, (SELECT count(*) FROM payments p WHERE p.created_at <= c.ts) AS n,
                  (SELECT count(*) FROM payments p
                   WHERE p.created_at BETWEEN c.ts - INTERVAL 60 MINUTE AND c.ts) AS last_hour
           FROM ({_CONTACTS_SQL}) c WHERE complete),
     g AS (SELECT *, last_hour >= {phase_case_sql('n', 'limit_per_hour')} AS closed FROM r),
     x AS (SELECT *, closed AND NOT EXISTS (SELECT 1 FROM checkouts c WHERE {sq.norm_email('c.email')} = g.email
                                              AND c.paid_at >= g.ts) AS lost FROM g)
SELECT {sq.day('ts')} AS day, count(*) AS requests, count(*) FILTER (WHERE closed) AS closed_requests,
       count(*) FILTER (WHERE lost) AS lost_requests, count(DISTINCT email) FILTER (WHERE lost) AS lost_buyers
FROM x GROUP BY 1
"""

MEMBER_LIFETIME_VALUE_SQL = f"""
WITH RECURSIVE owners AS ({EMAIL_OWNERS_SQL}),
  codes AS (SELECT upper(refid) AS code, min(id) AS id FROM members WHERE refid <> '' GROUP BY 1),
  sales AS (SELECT coalesce(c.user_id, o.user_id) AS buyer, k.id AS sponsor,
                   CASE WHEN lower(coalesce(currency, '')) IN ('usd', '') THEN coalesce(amount_total, 0) ELSE 0 END AS cents
            FROM checkouts c LEFT JOIN owners o ON c.user_id IS NULL AND o.address = lower(c.email)
            LEFT JOIN codes k ON k.code = upper({sq.trim('c.ref_code')})
            WHERE payment_status = 'paid'),
  own AS (SELECT buyer AS id, count(*) AS n, sum(cents) AS cents FROM sales GROUP BY 1),
  code AS (SELECT sponsor AS id, count(*) AS n, sum(cents) AS cents FROM sales GROUP BY 1),
  links AS (SELECT m.id, k.id AS sponsor FROM members m JOIN codes k ON k.code = upper({sq.trim('m.referredby')})
            WHERE k.id <> m.id),
  below AS (SELECT sponsor AS top, id FROM links
            UNION SELECT b.top, l.id FROM below b JOIN links l ON l.sponsor = b.id),
  down AS (SELECT top AS id, sum(n) AS n, sum(cents) AS cents FROM below JOIN code USING (id) WHERE top <> below.id
           GROUP BY 1),
  course AS (SELECT user_id AS id, count(*) FILTER (WHERE status = 'completed') AS done, sum(current_unit) AS units
             FROM ({PROGRESS_MATRIX_SQL}) GROUP BY 1)
SELECT m.id, coalesce(own.n, 0) AS own_sales, coalesce(own.cents, 0) AS own_cents, coalesce(code.n, 0) AS code_sales,
       coalesce(code.cents, 0) AS code_cents, coalesce(down.n, 0) AS downline_sales,
       coalesce(down.cents, 0) AS downline_cents, coalesce(done, 0) AS contents_completed,
       coalesce(units, 0) AS units_done
FROM members m LEFT JOIN own ON own.id = m.id LEFT JOIN code ON code.id = m.id LEFT JOIN down ON down.id = m.id
LEFT JOIN course ON course.id = m.id
"""

BUYER_JOURNEY_SQL = f"""
WITH owners AS ({EMAIL_OWNERS_SQL}),
  r AS (SELECT email AS address, min(ts) AS ts FROM ({_CONTACTS_SQL}) GROUP BY 1),
  s AS (SELECT {sq.norm_email('email')} AS address, min(created_at) AS opened, min(paid_at) AS paid FROM checkouts
        GROUP BY 1),
  b AS (SELECT DISTINCT ON (user_id) * FROM content_progress WHERE content_key = 'ebook_abundance')
SELECT address, {sq.utc('r.ts')} AS first_request_at, {sq.utc('s.opened')} AS first_session_at,
       {sq.utc('s.paid')} AS first_paid_at, o.user_id, {sq.utc('m.created_at')} AS joined_at,
       {sq.utc('b.started_at')} AS started_at, {sq.utc('b.completed_at')} AS completed_at,
       CASE WHEN b.completed_at IS NOT NULL THEN 'completed' WHEN b.started_at IS NOT NULL THEN 'started'
            WHEN o.user_id IS NOT NULL THEN 'joined' WHEN s.paid IS NOT NULL THEN 'paid'
            WHEN s.address IS NOT NULL THEN 'opened' ELSE 'requested' END AS stage
FROM r FULL JOIN s USING (address) LEFT JOIN owners o USING (address) LEFT JOIN members m ON m.id = o.user_id
LEFT JOIN b ON b.user_id = o.user_id
WHERE address <> ''
"""
