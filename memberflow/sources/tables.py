"""Explicit schemas for every table and log, and typed scans of them.

Nothing is inferred: each table is read with its declared schema so that a
scan prunes columns and pushes filters into Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _B, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(
        ("id", _L), ("full_name", _S), ("email", _S), ("phone", _S), ("username", _S),
        ("password_hash", _S), ("refid", _S), ("referredby", _S), ("referrals", _I),
        ("is_admin", _B), ("lang", _S), ("country", _S), ("created_at", _TS),
        ("reset_token", _S), ("reset_token_expires", _TS)),
    "email_aliases": _schema(("id", _L), ("user_id", _L), ("email", _S), ("created_at", _TS)),
    "pending_changes": _schema(
        ("user_id", _L), ("new_email", _S), ("code_hash", _S), ("attempts", _I),
        ("expires_at", _TS), ("last_sent_at", _TS), ("created_at", _TS), ("updated_at", _TS)),
    "checkouts": _schema(
        ("id", _L), ("stripe_session_id", _S), ("stripe_payment_intent", _S), ("user_id", _L),
        ("email", _S), ("full_name", _S), ("phone", _S), ("country", _S), ("ref_code", _S),
        ("lang", _S), ("amount_total", _L), ("currency", _S), ("payment_status", _S),
        ("paid_at", _TS), ("signup_used", _B), ("signup_used_at", _TS), ("created_at", _TS),
        ("updated_at", _TS)),
    "content_catalog": _schema(
        ("content_key", _S), ("content_type", _S), ("title_es", _S), ("title_en", _S),
        ("total_units", _I), ("sort_order", _I), ("is_active", _B), ("created_at", _TS),
        ("updated_at", _TS)),
    "content_progress": _schema(
        ("user_id", _L), ("content_key", _S), ("current_unit", _I), ("status", _S),
        ("unlocked_at", _TS), ("started_at", _TS), ("completed_at", _TS), ("updated_at", _TS),
        ("resume_unit", _I), ("resume_updated_at", _TS)),
    "payments": _schema(("id", _L), ("amount_cents", _L), ("currency", _S), ("phase", _I),
                        ("created_at", _TS)),
    "webhook_events": _schema(("seq", _L), ("received_at", _TS), ("event_type", _S),
                              ("signature_ok", _B), ("body", _S)),
    "public_requests": _schema(("seq", _L), ("ts", _TS), ("route", _S), ("body", _S)),
    "progress_commands": _schema(
        ("seq", _L), ("ts", _TS), ("user_id", _L), ("kind", _S), ("content_key", _S),
        ("unit", _S), ("answers", T.MapType(_S, _S))),
    "account_commands": _schema(
        ("seq", _L), ("ts", _TS), ("user_id", _L), ("kind", _S), ("new_email", _S),
        ("password_ok", _B), ("send_ok", _B), ("code", _S), ("code_hash", _S),
        ("patch", T.MapType(_S, _S))),
    "credential_events": _schema(
        ("seq", _L), ("ts", _TS), ("kind", _S), ("user_id", _L), ("email", _S), ("token", _S),
        ("password_ok", _B), ("new_password_hash", _S)),
}

# Column lists of the snapshot tables, in their stored order.
CHECKOUT_COLUMNS = [f.name for f in SCHEMAS["checkouts"].fields]
PROGRESS_COLUMNS = [f.name for f in SCHEMAS["content_progress"].fields]
MEMBER_COLUMNS = [f.name for f in SCHEMAS["members"].fields]
ALIAS_COLUMNS = [f.name for f in SCHEMAS["email_aliases"].fields]
PENDING_COLUMNS = [f.name for f in SCHEMAS["pending_changes"].fields]
CATALOG_COLUMNS = [f.name for f in SCHEMAS["content_catalog"].fields]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Typed scan of one table (Parquet, with the declared schema)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_json_log(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Typed scan of a log kept as JSON lines."""
    return spark.read.schema(SCHEMAS[name]).json(path)


class Tables:
    """Lazy accessor for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
