"""Start-up maintenance of the stored tables: schema upgrades, catalog
definitions, reopening grown content, and constraint audits."""

from __future__ import annotations

import datetime as _dt
import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.functions.timeutil import ts_literal
from memberflow.session import broadcast_if_small
from memberflow.sources.tables import CATALOG_COLUMNS, SCHEMAS


class ContentDefinition(NamedTuple):
    content_key: str
    content_type: str
    title_es: str
    title_en: str
    total_units: int
    sort_order: int


# The site's content definitions (key, type, titles, units, sort order).
DEFAULT_DEFINITIONS = (
    ContentDefinition("ebook_abundance", "ebook", "Libro de inicio", "Entry book", 10, 10),
    ContentDefinition("truth_path", "program", "Programa guiado", "Guided program", 40, 20),
)

# Columns added by later versions of the schema, with the value old rows get.
ADDED_COLUMNS = {
    "content_progress": {"resume_unit": 0, "resume_updated_at": None},
    "checkouts": {"user_id": None},
}


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Every column of the current schema, in order and type; missing added
    columns get their defaults (other missing columns are null)."""
    schema: T.StructType = SCHEMAS[table]
    present = set(df.columns)
    defaults = ADDED_COLUMNS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def upsert_catalog(catalog: DataFrame, definitions=DEFAULT_DEFINITIONS,
                   as_of: _dt.datetime | None = None) -> DataFrame:
    """Insert or overwrite the definitions, reactivated; keep created_at and
    every item not defined."""
    spark = catalog.sparkSession
    defs = spark.createDataFrame(
        [tuple(d) for d in definitions],
        "d_key string, d_type string, d_title_es string, d_title_en string, d_total int, d_sort int")
    now = ts_literal(as_of)
    j = catalog.join(F.broadcast(defs), catalog["content_key"] == defs["d_key"], "full_outer")
    d = F.col("d_key").isNotNull()
    out = {
        "content_key": F.coalesce("content_key", "d_key"),
        "content_type": F.when(d, F.col("d_type")).otherwise(F.col("content_type")),
        "title_es": F.when(d, F.col("d_title_es")).otherwise(F.col("title_es")),
        "title_en": F.when(d, F.col("d_title_en")).otherwise(F.col("title_en")),
        "total_units": F.when(d, F.col("d_total")).otherwise(F.col("total_units")),
        "sort_order": F.when(d, F.col("d_sort")).otherwise(F.col("sort_order")),
        "is_active": F.when(d, F.lit(True)).otherwise(F.col("is_active")),
        "created_at": F.when(F.col("content_key").isNotNull(), F.col("created_at")).otherwise(now),
        "updated_at": F.when(d, now).otherwise(F.col("updated_at")),
    }
    return j.select(*[out[c].alias(c) for c in CATALOG_COLUMNS])


# Largest catalog joined to progress rows by broadcast.
MAX_BROADCAST_CATALOG = 100_000


def reopen_completed(progress: DataFrame, catalog: DataFrame,
                     as_of: _dt.datetime | None = None) -> DataFrame:
    """Completed rows below their content's total go back to in_progress."""
    totals = catalog.select(F.col("content_key").alias("_k"), F.col("total_units").alias("_total"))
    totals = broadcast_if_small(totals, MAX_BROADCAST_CATALOG)
    j = progress.join(totals, progress["content_key"] == totals["_k"], "left")
    hit = (F.col("status") == "completed") & (F.col("current_unit") < F.col("_total"))
    hit = F.coalesce(hit, F.lit(False))
    cols = []
    for c in progress.columns:
        if c == "status":
            cols.append(F.when(hit, F.lit("in_progress")).otherwise(F.col(c)).alias(c))
        elif c == "completed_at":
            cols.append(F.when(hit, F.lit(None).cast("timestamp")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, ts_literal(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def rows_changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """One-row count of rows of ``after`` that have no identical row in
    ``before`` (as multisets): changed rows plus new rows."""
    return after.exceptAll(before.select(*after.columns)).agg(F.count(F.lit(1)).alias("rows_changed"))


NOT_NULL = {
    "checkouts": ["stripe_session_id", "email", "lang", "payment_status", "signup_used", "created_at", "updated_at"],
    "email_aliases": ["user_id", "email", "created_at"],
    "pending_changes": [f.name for f in SCHEMAS["pending_changes"].fields],
    "content_catalog": [f.name for f in SCHEMAS["content_catalog"].fields],
    "content_progress": ["user_id", "content_key", "current_unit", "status", "updated_at", "resume_unit"],
}
CHECKS = {
    "content_catalog": {"total_units": "total_units <= 0"},
    "content_progress": {"current_unit": "current_unit < 0",
                         "status": "status NOT IN ('locked', 'unlocked', 'in_progress', 'completed')"},
}
# Columns that are unique together, as expressions.
UNIQUE = {
    "checkouts": {"id": ["id"], "stripe_session_id": ["stripe_session_id"]},
    "email_aliases": {"id": ["id"], "email": ["lower(email)"]},
    "pending_changes": {"user_id": ["user_id"]},
    "content_catalog": {"content_key": ["content_key"]},
    "content_progress": {"user_id,content_key": ["user_id", "content_key"]},
    "members": {"id": ["id"], "email": ["email"], "username": ["username"], "refid": ["refid"]},
}


# Values of unique rules that one task counts and sorts in memory.
COUNTED_VALUES = 250_000


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking NOT NULL, CHECK, unique or foreign-key rules.

    One scan of a table tests all rules that a row can break by itself. All
    unique rules of a table are counted together, as (rule, value) rows, and
    the rows that hold a repeated value are found in a second scan.
    """
    parts = []

    def row_key(table: str) -> F.Column:
        if table == "content_progress":
            return F.concat_ws("|", F.col("user_id").cast("string"), F.col("content_key"))
        return F.col(SCHEMAS[table].fields[0].name).cast("string")

    for table, df in tables.items():
        name, key = F.lit(table).alias("table_name"), row_key(table).alias("row_key")
        rules = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
        rules += [("check", c, F.expr(broken)) for c, broken in CHECKS.get(table, {}).items()]
        if table == "content_progress":
            items = tables["content_catalog"].select("content_key", F.lit(True).alias("_listed")).dropDuplicates(["content_key"])
            df = df.join(broadcast_if_small(items, MAX_BROADCAST_CATALOG), "content_key", "left")
            rules.append(("foreign_key", "content_key", F.col("content_key").isNotNull() & F.col("_listed").isNull()))
        if rules:
            broken = F.array_compact(F.array(*(F.when(test, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
                                               for rule, c, test in rules)))
            parts.append(df.select(name, F.explode(broken).alias("b"), key).select("table_name", "b.*", "row_key"))
        if table in UNIQUE:
            values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.array(
                *(F.expr(e).cast("string") for e in keys)).alias("value")) for c, keys in UNIQUE[table].items())))
            held = tables[table].select(name, values.alias("u"), key).select("table_name", "u.*", "row_key").filter(
                ~F.exists("value", F.isnull))
            parts_needed = math.ceil(tables[table].count() * len(UNIQUE[table]) / COUNTED_VALUES)
            # Nearly all values differ, so counting them before the shuffle would only fill memory.
            held = held.repartition(parts_needed or 1, "column_name", "value")
            repeated = held.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
            parts.append(held.join(repeated, ["column_name", "value"], "left_semi")
                         .select("table_name", F.lit("unique").alias("rule"), "column_name", "row_key"))
    return reduce(DataFrame.unionByName, parts).distinct()
