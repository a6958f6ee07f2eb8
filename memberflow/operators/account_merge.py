"""Merging the accounts of one person into one."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.functions.text import js_trim
from memberflow.operators.graph import identity_clusters
from memberflow.operators.identity import reserve_emails
from memberflow.session import materialize

# From nothing done to all done; a status that isn't listed counts as less than the first.
STATUS_ORDER = ("locked", "unlocked", "in_progress", "completed")


@dataclass(frozen=True)
class MergedTables:
    """``survivors`` (user_id, survivor_id) lists the merged accounts only."""
    survivors: DataFrame
    members: DataFrame
    aliases: DataFrame
    checkouts: DataFrame
    progress: DataFrame


def surviving_accounts(members: DataFrame, aliases: DataFrame, checkouts: DataFrame) -> DataFrame:
    """(user_id, survivor_id) of every account that gives way to another one:
    accounts linked by shared addresses are one person, and the smallest id
    with a member row survives, or the smallest id if none has one."""
    known = members.select(F.col("id").alias("user_id"), F.lit(0).alias("missing")).distinct()
    clusters = materialize(identity_clusters(members, aliases, checkouts).filter(F.col("cluster_size") > 1)
                           .join(known, "user_id", "left"))
    first = clusters.groupBy("cluster_id").agg(
        F.min(F.struct(F.coalesce("missing", F.lit(1)).alias("missing"), "user_id")).alias("first"))
    return (clusters.join(first, "cluster_id").select("user_id", F.col("first.user_id").alias("survivor_id"))
            .filter(F.col("user_id") != F.col("survivor_id")))


def _moved(df: DataFrame, survivors: DataFrame) -> DataFrame:
    """``df`` with each merged user_id replaced by its survivor."""
    columns = [F.coalesce("survivor_id", "user_id").alias("user_id") if c == "user_id" else F.col(c) for c in df.columns]
    return df.join(survivors, "user_id", "left").select(*columns)


def merge_progress(progress: DataFrame) -> DataFrame:
    """One row per user_id and content_key, none of whose progress is lost: the
    highest units, the furthest status, the first time of each step and the
    last update."""
    rank = F.array_position(F.array(*map(F.lit, STATUS_ORDER)), F.col("status"))
    furthest = F.min_by("status", F.struct(-rank, "status"))
    rules = {"current_unit": F.max("current_unit"), "status": furthest, "unlocked_at": F.min("unlocked_at"),
             "started_at": F.min("started_at"), "completed_at": F.min("completed_at"),
             "updated_at": F.max("updated_at"), "resume_unit": F.max("resume_unit"),
             "resume_updated_at": F.max("resume_updated_at")}
    return progress.groupBy("user_id", "content_key").agg(*[rule.alias(c) for c, rule in rules.items()])


def merge_members(members: DataFrame, survivors: DataFrame) -> DataFrame:
    """``members`` without the merged accounts. The survivor keeps its own
    details and takes over the referrals counted for the others, and members
    who named a merged account's code as sponsor now name the survivor's."""
    merged = members.join(survivors, members["id"] == survivors["user_id"], "left_semi")
    gained = (merged.join(survivors, merged["id"] == survivors["user_id"])
              .groupBy(F.col("survivor_id").alias("id")).agg(F.sum("referrals").alias("_gained")))
    code = lambda c: F.upper(js_trim(c))
    # A code that several accounts hold belongs to the smallest id.
    holders = members.filter(F.col("refid").isNotNull()).groupBy(F.upper("refid").alias("_code")).agg(
        F.min("id").alias("user_id"))
    renamed = (holders.join(survivors, "user_id")
               .join(members.select(F.col("id").alias("survivor_id"), F.col("refid").alias("_new")), "survivor_id")
               .filter(F.col("_new").isNotNull()).select("_code", "_new"))
    kept = members.join(merged.select("id"), "id", "left_anti").join(gained, "id", "left")
    out: dict[str, Column | str] = dict.fromkeys(members.columns)
    for c in out:
        out[c] = F.col(c)
    out["referrals"] = F.when(F.col("_gained").isNotNull(), F.coalesce("referrals", F.lit(0)) + F.col("_gained")).otherwise(
        F.col("referrals")).cast("int")
    out["referredby"] = F.coalesce("_new", "referredby")
    return kept.join(renamed, code("referredby") == F.col("_code"), "left").select(*[v.alias(c) for c, v in out.items()])


def merge_accounts(members: DataFrame, aliases: DataFrame, checkouts: DataFrame, progress: DataFrame,
                   as_of: _dt.datetime | None = None) -> MergedTables:
    """All tables after the merge. No address is lost: emails of merged accounts
    become aliases of the survivor. Merging the result again changes nothing."""
    survivors = materialize(surviving_accounts(members, aliases, checkouts))
    gone = members.join(survivors, members["id"] == survivors["user_id"], "left_semi")
    return MergedTables(survivors, merge_members(members, survivors),
                        _moved(reserve_emails(aliases, gone, as_of), survivors), _moved(checkouts, survivors),
                        merge_progress(_moved(progress, survivors)))
