"""Account jobs: credential log replay, profile patches and merging accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.operators import account_merge, credentials, profiles
from memberflow.session import output_root
from memberflow.sources import snapshots
from memberflow.sources.tables import Tables


def _write_members(spark, out_root, members, extra=None):
    root = out_root or output_root(spark)
    if root:
        tables = {"members": members}
        tables.update(extra or {})
        snapshots.write_tables(root, snapshots.new_version(), tables)


def replay_credentials(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    outcomes, nxt = credentials.replay_credentials(t.members, t.credential_events)
    _write_members(spark, out_root, nxt)
    return outcomes


def apply_profile_patches(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    patches = t.account_commands.filter(F.col("kind") == "update_profile")
    outcomes, nxt = profiles.apply_profile_patches(t.members, patches)
    _write_members(spark, out_root, nxt)
    return outcomes


def merge_duplicate_accounts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole job: one account per person, where shared addresses tell that several
    accounts are the same one. Writes the next members, aliases, checkouts and
    progress, and each merged id with its survivor; returns the progress."""
    t = Tables(spark, data_dir)
    merged = account_merge.merge_accounts(t.members, t.email_aliases, t.checkouts, t.content_progress)
    paths = snapshots.write_tables(out_root or output_root(spark), snapshots.new_version(), {
        "merged_accounts": merged.survivors, "members": merged.members, "email_aliases": merged.aliases,
        "checkouts": merged.checkouts, "content_progress": merged.progress})
    return snapshots.read_snapshot(spark, paths["content_progress"], merged.progress.schema)
