"""Email identity: who holds which address, lookups by email or token,
duplicate accounts and address reservations."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.text import digits, js_trim, norm_email
from memberflow.functions.timeutil import ts_literal
from memberflow.operators.members import member_profiles
from memberflow.session import materialize


def email_owners(members: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per lower-cased address: its holder and their current email.

    A member's own current address beats an alias; then the lowest id wins.
    Aliases of ids without a member row drop out.
    """
    m = members.select("id", "email")
    own = m.filter(F.col("email").isNotNull()).select(
        F.lower("email").alias("address"), F.col("id").alias("user_id"),
        F.col("email").alias("current_email"), F.lit(0).alias("rank"))
    held = (aliases.select("user_id", F.col("email").alias("alias_email"))
            .join(m.withColumnRenamed("id", "user_id"), "user_id", "inner")
            .select(F.lower("alias_email").alias("address"), "user_id",
                    F.col("email").alias("current_email"), F.lit(1).alias("rank")))
    cand = own.unionByName(held).filter(F.col("address").isNotNull())
    best = (cand.groupBy("address")
            .agg(F.min_by(F.struct("user_id", "current_email", "rank"),
                          F.struct("rank", "user_id")).alias("b")))
    return best.select("address", "b.user_id", "b.current_email",
                       F.when(F.col("b.rank") == 0, "member").otherwise("alias").alias("source"))


def lookup_members_by_id(commands: DataFrame, members: DataFrame) -> DataFrame:
    """The profile of the member behind each command (seq, user_id); ``found``
    is false, and the profile null, where no account has the id."""
    profiles = member_profiles(members).withColumnRenamed("id", "user_id").withColumn("found", F.lit(True))
    return (commands.select("seq", "user_id").dropDuplicates(["seq"]).join(profiles, "user_id", "left")
            .select("seq", "user_id", F.coalesce("found", F.lit(False)).alias("found"),
                    *[c for c in profiles.columns if c not in ("user_id", "found")]))


def lookup_members(forgot: DataFrame, members: DataFrame) -> DataFrame:
    """Attach the member whose stored email equals the normalized request email."""
    req = forgot.select("seq", norm_email("email").alias("email_key"))
    by_email = (members.filter(F.col("email").isNotNull())
                .groupBy(F.col("email").alias("email_key"))
                .agg(F.min_by(F.struct(F.col("id").alias("user_id"), "full_name", "lang"),
                              F.col("id")).alias("m")))
    j = req.join(by_email, "email_key", "left")
    found = (F.col("email_key") != "") & F.col("m").isNotNull()
    lang = F.col("m.lang")
    return j.select("seq", "email_key", found.alias("found"),
                    F.when(found, F.col("m.user_id")).alias("user_id"),
                    F.when(found, F.col("m.full_name")).alias("full_name"),
                    F.when(found, F.when(lang.isNull() | (lang == ""), "es").otherwise(lang))
                    .alias("lang"))


def match_reset_tokens(resets: DataFrame, members: DataFrame) -> DataFrame:
    """Match reset attempts to the member holding a token still valid at ts."""
    req = resets.select("seq", "ts", "token")
    holders = (members.filter(F.col("reset_token").isNotNull() & (F.col("reset_token") != ""))
               .select(F.col("reset_token").alias("token"), F.col("id").alias("holder"),
                       "reset_token_expires"))
    j = (req.join(holders, "token", "left")
         .withColumn("ok", F.col("reset_token_expires") > F.col("ts")))
    agg = j.groupBy("seq").agg(F.min(F.when(F.col("ok"), F.col("holder"))).alias("user_id"))
    return agg.select("seq", F.col("user_id").isNotNull().alias("matched"), "user_id")


def duplicate_member_groups(members: DataFrame) -> DataFrame:
    """Accounts sharing an email, a username or phone digits: one row per
    reason, value and account, with the group's size and smallest id.

    Every account of a group is named once, so the rows grow with the table
    and not with the square of a group, however many accounts share a value.
    """
    keys = members.select(
        "id",
        F.lower(js_trim("email")).alias("email"),
        F.lower(js_trim("username")).alias("username"),
        digits("phone").alias("phone"))
    stacked = keys.select("id", F.explode(F.array(
        F.struct(F.lit("email").alias("reason"), F.col("email").alias("value")),
        F.struct(F.lit("username").alias("reason"), F.col("username").alias("value")),
        F.struct(F.lit("phone").alias("reason"),
                 F.when(F.length("phone") >= 7, F.col("phone")).alias("value")),
    )).alias("k")).select("id", "k.reason", "k.value")
    stacked = stacked.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    groups = (stacked.groupBy("reason", "value")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("id").alias("first_id"))
              .filter(F.col("group_size") > 1))
    return stacked.join(groups, ["reason", "value"]).select("reason", "value", "id", "group_size", "first_id")


def reserve_emails(aliases: DataFrame, members: DataFrame,
                   as_of: _dt.datetime | None = None) -> DataFrame:
    """Add every member's lower-cased email as an alias unless already held."""
    cand = (members.filter(F.col("email").isNotNull() & (js_trim("email") != ""))
            .groupBy(F.lower("email").alias("email"))
            .agg(F.min("id").alias("user_id")))
    held = aliases.select(F.lower("email").alias("email")).filter(F.col("email").isNotNull())
    new = cand.join(held, "email", "left_anti")
    new = new.select(fresh_ids(aliases, "id").alias("id"), "user_id", "email",
                     ts_literal(as_of).alias("created_at"))
    return aliases.select("id", "user_id", "email", "created_at").unionByName(new)


def fresh_ids(existing: DataFrame, id_col: str = "id") -> F.Column:
    """Ids for new rows that no existing row uses: above the current largest
    id, unique across partitions (not dense)."""
    top = existing.select(F.max(id_col)).first()[0] or 0
    return F.lit(int(top) + 1) + F.monotonically_increasing_id()


def address_holders(members: DataFrame, aliases: DataFrame, checkouts: DataFrame | None) -> DataFrame:
    """Per lower-cased address and kind of holding (member, alias, purchase):
    the smallest and largest holder id, and whether some holder is unknown.

    Purchases count only when paid; an unlinked purchase has no holder id.
    """
    parts = [
        members.filter(F.col("email").isNotNull()).select(
            F.lower("email").alias("address"), F.col("id").alias("holder"), F.lit(1).alias("kind")),
        aliases.filter(F.col("email").isNotNull()).select(
            F.lower("email").alias("address"), F.col("user_id").alias("holder"), F.lit(2).alias("kind")),
    ]
    if checkouts is not None:
        parts.append(checkouts.filter((F.col("payment_status") == "paid") & F.col("email").isNotNull())
                     .select(F.lower("email").alias("address"), F.col("user_id").alias("holder"),
                             F.lit(3).alias("kind")))
    allh = parts[0]
    for p in parts[1:]:
        allh = allh.unionByName(p)
    return allh.groupBy("address", "kind").agg(
        F.min("holder").alias("lo"), F.max("holder").alias("hi"),
        F.max(F.col("holder").isNull().cast("int")).alias("unknown"))


CONFLICT_NAMES = {1: "member_conflict", 2: "alias_conflict", 3: "purchase_conflict"}


def conflict_name(rank_col) -> F.Column:
    out = None
    for k, v in CONFLICT_NAMES.items():
        out = F.when(rank_col == k, v) if out is None else out.when(rank_col == k, v)
    return out


def first_conflict(req: DataFrame, holders: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Adds ``conflict_rank`` (1 member, 2 alias, 3 purchase, null none) to
    requests with ``address``: the first kind held by someone else."""
    j = req.join(holders, "address", "left")
    uid = F.col(user_col)
    other = ((F.col("unknown") == 1) | (F.col("lo") != uid) | (F.col("hi") != uid))
    rank = F.when(F.col("kind").isNotNull() & other, F.col("kind"))
    keys = [c for c in req.columns]
    return j.groupBy(*keys).agg(F.min(rank).alias("conflict_rank"))


def email_conflicts(requests: DataFrame, members: DataFrame, aliases: DataFrame,
                    checkouts: DataFrame, stage: str = "request") -> DataFrame:
    """For each email-change request: the first kind of conflict, if any.

    ``requests`` has seq, user_id and new_email; only requests of members
    are kept. At the confirm stage purchases are not consulted.
    """
    req = (requests.join(members.select(F.col("id").alias("user_id")), "user_id", "left_semi")
           .select("seq", "user_id", norm_email("new_email").alias("address")))
    holders = address_holders(members, aliases, checkouts if stage == "request" else None)
    out = first_conflict(req, holders)
    return out.select("seq", "user_id", "address", conflict_name(F.col("conflict_rank")).alias("conflict"))
