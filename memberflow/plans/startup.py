"""Start-up and maintenance jobs: schema upgrades, catalog upserts,
email reservations, purchase owner backfill, constraint audits and the
admin dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.functions import sql_text as sq
from memberflow.operators import checkouts as co
from memberflow.operators import identity
from memberflow.operators import members as mem
from memberflow.operators import migration as mig
from memberflow.operators import pricing
from memberflow.plans import members as members_plans
from memberflow.plans import pricing as pricing_plans
from memberflow.session import output_root
from memberflow.sources import snapshots
from memberflow.sources.tables import Tables, table_path


def _as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with the columns its files have: an old extract lacks later ones."""
    return spark.read.parquet(table_path(data_dir, name))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return mig.conform_schema(_as_stored(spark, data_dir, "content_progress"), "content_progress")


def upsert_catalog(spark: SparkSession, data_dir: str, definitions=mig.DEFAULT_DEFINITIONS,
                   as_of=None) -> DataFrame:
    return mig.upsert_catalog(Tables(spark, data_dir).content_catalog, definitions, as_of)


def reopen_completed(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return mig.reopen_completed(t.content_progress, t.content_catalog, as_of)


def startup_migration(spark: SparkSession, data_dir: str, as_of=None, out_root: str | None = None,
                      definitions=mig.DEFAULT_DEFINITIONS) -> DataFrame:
    """Whole start-up job; one summary row per table written."""
    t = Tables(spark, data_dir)
    progress_in = mig.conform_schema(_as_stored(spark, data_dir, "content_progress"), "content_progress")
    checkouts_in = mig.conform_schema(_as_stored(spark, data_dir, "checkouts"), "checkouts")
    aliases_in = t.email_aliases
    catalog_in = t.content_catalog
    aliases_out = identity.reserve_emails(aliases_in, t.members, as_of)
    checkouts_out = co.backfill_purchase_owners(checkouts_in, t.members, as_of)
    catalog_out = mig.upsert_catalog(catalog_in, definitions, as_of)
    progress_out = mig.reopen_completed(progress_in, catalog_out, as_of)
    pairs = {"content_catalog": (catalog_in, catalog_out), "content_progress": (progress_in, progress_out),
             "email_aliases": (aliases_in, aliases_out), "checkouts": (checkouts_in, checkouts_out)}
    root = out_root or output_root(spark)
    if root:
        version = snapshots.new_version()
        paths = snapshots.write_tables(root, version, {k: v[1] for k, v in pairs.items()})
        pairs = {k: (v[0], snapshots.read_snapshot(spark, paths[k], v[1].schema)) for k, v in pairs.items()}
    rows = None
    for name, (before, after) in pairs.items():
        counts = (before.agg(F.count(F.lit(1)).alias("rows_in"))
                  .join(after.agg(F.count(F.lit(1)).alias("rows_out")), how="inner")
                  .join(mig.rows_changed(before, after), how="inner"))
        r = counts.select(F.lit(name).alias("table_name"), "rows_in", "rows_out", "rows_changed")
        rows = r if rows is None else rows.unionByName(r)
    return rows


def _audit_tables(t: Tables) -> dict:
    return {n: getattr(t, n) for n in ("checkouts", "email_aliases", "pending_changes", "content_catalog",
                                       "content_progress", "members")}


def audit_constraints(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Violation list; with an output folder also written with per-rule counts."""
    out = mig.audit_constraints(_audit_tables(Tables(spark, data_dir)))
    root = out_root or output_root(spark)
    if not root:
        return out
    version = snapshots.new_version()
    path = snapshots.write_snapshot(out, root, "constraint_violations", version)
    written = snapshots.read_snapshot(spark, path, out.schema)
    snapshots.write_snapshot(written.groupBy("table_name", "rule").count(), root,
                             "constraint_violation_counts", version)
    return written


def admin_dashboard(spark: SparkSession, data_dir: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """One row of dashboard figures from one read of members and payments."""
    t = Tables(spark, data_dir)
    m = t.members
    stats = mem.member_stats(m, as_of)
    gate = pricing.gate_status(t.payments, as_of)
    # Both sides are single-row aggregates.
    row = stats.join(gate, how="inner").select(
        "total_users", "total_referrals", "users_last_7_days", "total_payments", "phase", "price",
        "reward", "limit_per_hour", "open", "last_hour", "retry_seconds")
    root = out_root or output_root(spark)
    if root:
        version = snapshots.new_version()
        snapshots.write_tables(root, version, {"admin_dashboard": row,
                                               "admin_top_referrers": mem.top_referrers(m)})
    return row


# Reference SQL of the maintenance steps (default as_of and definitions).
_PROGRESS_COLS_SQL = ", ".join(
    f"{sq.utc(c)} AS {c}" if c.endswith("_at") else c
    for c in ("user_id", "content_key", "current_unit", "status", "unlocked_at", "started_at", "completed_at",
              "updated_at", "resume_unit", "resume_updated_at"))

CONFORM_SCHEMA_SQL = f"SELECT {_PROGRESS_COLS_SQL} FROM content_progress"

REOPEN_COMPLETED_SQL = f"""
SELECT p.user_id, p.content_key, p.current_unit,
       CASE WHEN p.status = 'completed' AND p.current_unit < c.total_units THEN 'in_progress' ELSE p.status END
         AS status,
       {sq.utc('p.unlocked_at')} AS unlocked_at, {sq.utc('p.started_at')} AS started_at,
       CASE WHEN p.status = 'completed' AND p.current_unit < c.total_units THEN NULL
            ELSE {sq.utc('p.completed_at')} END AS completed_at,
       CASE WHEN p.status = 'completed' AND p.current_unit < c.total_units THEN {sq.utc(sq.AS_OF_SQL)}
            ELSE {sq.utc('p.updated_at')} END AS updated_at,
       p.resume_unit, {sq.utc('p.resume_updated_at')} AS resume_updated_at
FROM content_progress p LEFT JOIN content_catalog c ON c.content_key = p.content_key
"""

_DEFS_SQL = ", ".join(f"('{d.content_key}', '{d.content_type}', '{d.title_es}', '{d.title_en}', {d.total_units}, "
                      f"{d.sort_order})" for d in mig.DEFAULT_DEFINITIONS)

UPSERT_CATALOG_SQL = f"""
WITH d AS (SELECT * FROM (VALUES {_DEFS_SQL}) AS t(k, typ, tes, ten, units, so))
SELECT coalesce(c.content_key, d.k) AS content_key,
       CASE WHEN d.k IS NOT NULL THEN d.typ ELSE c.content_type END AS content_type,
       CASE WHEN d.k IS NOT NULL THEN d.tes ELSE c.title_es END AS title_es,
       CASE WHEN d.k IS NOT NULL THEN d.ten ELSE c.title_en END AS title_en,
       CAST(CASE WHEN d.k IS NOT NULL THEN d.units ELSE c.total_units END AS INTEGER) AS total_units,
       CAST(CASE WHEN d.k IS NOT NULL THEN d.so ELSE c.sort_order END AS INTEGER) AS sort_order,
       CASE WHEN d.k IS NOT NULL THEN true ELSE c.is_active END AS is_active,
       CASE WHEN c.content_key IS NOT NULL THEN {sq.utc('c.created_at')} ELSE {sq.utc(sq.AS_OF_SQL)} END
         AS created_at,
       CASE WHEN d.k IS NOT NULL THEN {sq.utc(sq.AS_OF_SQL)} ELSE {sq.utc('c.updated_at')} END AS updated_at
FROM content_catalog c FULL OUTER JOIN d ON c.content_key = d.k
"""

ADMIN_DASHBOARD_SQL = f"""
SELECT s.total_users, s.total_referrals, s.users_last_7_days, g.total_payments, g.phase, g.price, g.reward,
       g.limit_per_hour, g.open, g.last_hour, g.retry_seconds
FROM ({members_plans.MEMBER_STATS_SQL}) s CROSS JOIN ({pricing_plans.GATE_STATUS_SQL}) g
"""


def _audit_sql() -> str:
    """One SELECT per rule, the rows that break it, as a distinct union."""
    first = {"checkouts": "CAST(id AS VARCHAR)", "email_aliases": "CAST(id AS VARCHAR)",
             "pending_changes": "CAST(user_id AS VARCHAR)", "content_catalog": "content_key",
             "members": "CAST(id AS VARCHAR)",
             "content_progress": "concat_ws('|', CAST(user_id AS VARCHAR), content_key)"}
    parts = []

    def rule(table, name, column, where):
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS rule, '{column}' AS column_name, "
                     f"{first[table]} AS row_key FROM {table} WHERE {where}")
    not_null = {
        "checkouts": "stripe_session_id email lang payment_status signup_used created_at updated_at",
        "email_aliases": "user_id email created_at",
        "pending_changes": "user_id new_email code_hash attempts expires_at last_sent_at created_at updated_at",
        "content_catalog": "content_key content_type title_es title_en total_units sort_order is_active "
                           "created_at updated_at",
        "content_progress": "user_id content_key current_unit status updated_at resume_unit",
    }
    for table, cols in not_null.items():
        for c in cols.split():
            rule(table, "not_null", c, f"{c} IS NULL")
    unique = [("checkouts", "id", "id"), ("checkouts", "stripe_session_id", "stripe_session_id"),
              ("email_aliases", "id", "id"), ("email_aliases", "email", "lower(email)"),
              ("pending_changes", "user_id", "user_id"), ("content_catalog", "content_key", "content_key"),
              ("members", "id", "id"), ("members", "email", "email"), ("members", "username", "username"),
              ("members", "refid", "refid")]
    for table, column, expr in unique:
        rule(table, "unique", column, f"{expr} IN (SELECT {expr} FROM {table} WHERE {expr} IS NOT NULL "
                                      f"GROUP BY 1 HAVING count(*) > 1)")
    rule("content_progress", "unique", "user_id,content_key",
         "(user_id, content_key) IN (SELECT (user_id, content_key) FROM content_progress "
         "WHERE user_id IS NOT NULL AND content_key IS NOT NULL GROUP BY user_id, content_key HAVING count(*) > 1)")
    rule("content_catalog", "check", "total_units", "total_units <= 0")
    rule("content_progress", "check", "current_unit", "current_unit < 0")
    rule("content_progress", "check", "status", "status NOT IN ('locked', 'unlocked', 'in_progress', 'completed')")
    rule("content_progress", "foreign_key", "content_key",
         "content_key IS NOT NULL AND content_key NOT IN "
         "(SELECT content_key FROM content_catalog WHERE content_key IS NOT NULL)")
    return "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(parts) + ")"


AUDIT_CONSTRAINTS_SQL = _audit_sql()
