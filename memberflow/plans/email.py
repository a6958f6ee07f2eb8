"""Email-change jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.functions.timeutil import utc_day
from memberflow.operators import email_changes as ec
from memberflow.operators import profiles
from memberflow.session import output_root
from memberflow.sources import snapshots
from memberflow.sources.tables import Tables


def _replay(spark: SparkSession, data_dir: str, kinds) -> tuple[ec.EmailReplay, DataFrame]:
    t = Tables(spark, data_dir)
    cmds = t.account_commands.filter(F.col("kind").isin(*kinds))
    res = ec.replay_email_log(cmds, t.members, t.email_aliases, t.checkouts, t.pending_changes)
    return res, cmds


def _write(spark, out_root, res: ec.EmailReplay, cmds: DataFrame, aliases: DataFrame, tables):
    root = out_root or output_root(spark)
    if not root:
        return
    out = {}
    if "members" in tables:
        out["members"] = res.members
    if "email_aliases" in tables:
        out["email_aliases"] = ec.finish_aliases(aliases, res.aliases, cmds)
    if "pending_changes" in tables:
        out["pending_changes"] = res.pending
    out["email_change_outcome_counts"] = res.outcomes.groupBy("kind", "outcome").count()
    snapshots.write_tables(root, snapshots.new_version(), out)


def apply_email_requests(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    res, cmds = _replay(spark, data_dir, (ec.REQUEST,))
    _write(spark, out_root, res, cmds, Tables(spark, data_dir).email_aliases, ("pending_changes",))
    return res.outcomes.select("seq", "user_id", "outcome")


def apply_email_confirmations(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    res, cmds = _replay(spark, data_dir, (ec.CONFIRM,))
    _write(spark, out_root, res, cmds, Tables(spark, data_dir).email_aliases,
           ("members", "email_aliases", "pending_changes"))
    return res.outcomes.select("seq", "user_id", "outcome")


def replay_email_changes(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole job: every request and confirmation in one seq order."""
    res, cmds = _replay(spark, data_dir, (ec.REQUEST, ec.CONFIRM))
    _write(spark, out_root, res, cmds, Tables(spark, data_dir).email_aliases,
           ("members", "email_aliases", "pending_changes"))
    return res.outcomes.select("seq", "user_id", "kind", "outcome")


def email_change_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    res, _ = _replay(spark, data_dir, (ec.REQUEST, ec.CONFIRM))
    return (res.outcomes.groupBy(utc_day("ts").alias("day"), "kind", "outcome")
            .agg(F.count(F.lit(1)).alias("commands"), F.count_distinct("user_id").alias("members")))


def member_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole job: every version of each member's contact details along the
    account commands, with the commands that began and ended it. Writes the
    history and the next members; email changes and profile patches count in one order."""
    t = Tables(spark, data_dir)
    res, _ = _replay(spark, data_dir, (ec.REQUEST, ec.CONFIRM))
    patches = t.account_commands.filter(F.col("kind") == "update_profile")
    history = profiles.contact_history(t.members, patches, res.moves, t.account_commands).select(
        "user_id", "version", "from_seq", "until_seq", "changed_at", *profiles.CONTACT)
    root, version = out_root or output_root(spark), snapshots.new_version()
    history = snapshots.read_snapshot(
        spark, snapshots.write_snapshot(history, root, "member_history", version), history.schema)
    current = history.filter(F.col("until_seq").isNull()).select(F.col("user_id").alias("id"), *profiles.CONTACT)
    members = t.members.drop(*profiles.CONTACT).join(current, "id").select(*t.members.columns)
    snapshots.write_snapshot(members, root, "members", version)
    return history
