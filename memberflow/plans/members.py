"""Member reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberflow.functions import sql_text as sq
from memberflow.operators import members as ops
from memberflow.session import output_root
from memberflow.sources import snapshots
from memberflow.sources.requests import parse_requests
from memberflow.sources.tables import Tables


def top_referrers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_referrers(Tables(spark, data_dir).members, k)


def member_stats(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return ops.member_stats(Tables(spark, data_dir).members, as_of)


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.member_profiles(Tables(spark, data_dir).members)


def admin_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with administrator rights, as the admin sign-in returns them."""
    return ops.member_profiles(Tables(spark, data_dir).members, view="admin")


def member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accounts in the columns of the admin's member list."""
    return ops.member_profiles(Tables(spark, data_dir).members, view="listing")


def search_members(spark: SparkSession, data_dir: str, term: str = ops.DEFAULT_SEARCH_TERM) -> DataFrame:
    return ops.search_members(Tables(spark, data_dir).members, term)


def search_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.search_totals(parse_requests(t.public_requests), t.members)


def page_members(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The page that each admin search asked for. Requests with a negative page
    or page size fail by themselves and are written as a list."""
    t = Tables(spark, data_dir)
    parsed = parse_requests(t.public_requests)
    snapshots.write_tables(out_root or output_root(spark), snapshots.new_version(), {
        "rejected_searches": ops.search_requests(parsed).filter("rejected").select("seq", "ts", "page", "page_size")})
    return ops.page_members(parsed, t.members)


def member_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.member_growth_daily(Tables(spark, data_dir).members)


def flag_allowed_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flag_allowed_countries(Tables(spark, data_dir).members)


# Reference SQL of the member reports, over tables registered by name.
TOP_REFERRERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY referrals DESC, id) AS INTEGER) AS position,
       id, full_name, email, refid, referrals
FROM members WHERE referrals > 0
ORDER BY referrals DESC, id LIMIT 10
"""

MEMBER_STATS_SQL = f"""
SELECT count(*) AS total_users, CAST(coalesce(sum(referrals), 0) AS BIGINT) AS total_referrals,
       count(*) FILTER (WHERE created_at >= {sq.AS_OF_SQL} - INTERVAL 168 HOUR) AS users_last_7_days
FROM members
"""

MEMBER_PROFILES_SQL = f"""
SELECT id, full_name, email, phone, username, refid, referredby,
       coalesce(referrals, 0) AS referrals, coalesce(is_admin, false) AS is_admin,
       {sq.utc('created_at')} AS created_at,
       CASE WHEN lang IS NULL OR lang = '' THEN 'es' ELSE lang END AS lang,
       CASE WHEN country = '' THEN NULL ELSE country END AS country
FROM members
"""

ADMIN_MEMBERS_SQL = "SELECT id, full_name, email, refid, is_admin FROM members WHERE is_admin"

MEMBER_LISTING_SQL = f"""
SELECT id, full_name, email, phone, refid, referredby, coalesce(referrals, 0) AS referrals, is_admin,
       {sq.utc('created_at')} AS created_at, lang, country
FROM members
"""

SEARCH_MEMBERS_SQL = """
SELECT id, full_name, email, refid FROM members
WHERE lower(full_name) LIKE '%ma%' OR lower(email) LIKE '%ma%' OR lower(refid) LIKE '%ma%'
"""

MEMBER_GROWTH_DAILY_SQL = f"""
WITH d AS (
  SELECT {sq.day('created_at')} AS day, count(*) AS new_members,
         count(*) FILTER (WHERE coalesce({sq.trim('referredby')}, '') <> '') AS referred
  FROM members WHERE created_at IS NOT NULL GROUP BY 1)
SELECT day, new_members, referred,
       CAST(sum(new_members) OVER (ORDER BY day) AS BIGINT) AS running_total
FROM d
"""

FLAG_ALLOWED_COUNTRIES_SQL = f"""
SELECT id, country,
       coalesce(upper({sq.trim('country')}) IN ('US', 'MX', 'BR', 'CL', 'CO', 'PE', 'CA'), false) AS allowed
FROM members
"""
