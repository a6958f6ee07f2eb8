"""Profile patches, and the history of members' contact details.

A patch never changes the email, so its outcome depends only on the
member row as stored; the values a member shows after each patch are the
last value each field received, carried forward in seq order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.functions.text import digits, js_trim, norm_email
from memberflow.operators.ordered import keyed_row_number, next_in_order, running_last
from memberflow.session import materialize
from memberflow.sources.tables import MEMBER_COLUMNS

FIELDS = ("full_name", "phone", "country", "lang")
CONTACT = ("full_name", "email", "phone", "country", "lang")


def _has(key: str) -> F.Column:
    return F.coalesce(F.map_contains_key(F.col("patch"), F.lit(key)), F.lit(False))


def _val(key: str) -> F.Column:
    return F.try_element_at(F.col("patch"), F.lit(key))


def judge_patches(patches: DataFrame, members: DataFrame) -> DataFrame:
    """(seq, user_id, outcome, m_*, and the value that an accepted patch sets for
    each field) per patch. A column ``email_now`` of ``patches``, where it isn't
    null, takes the place of the member's stored email."""
    m = members.select(F.col("id").alias("user_id"), F.col("email").alias("m_email"),
                       F.col("full_name").alias("m_full_name"), F.col("phone").alias("m_phone"),
                       F.col("country").alias("m_country"), F.col("lang").alias("m_lang"),
                       F.lit(True).alias("known"))
    p = patches.join(m, "user_id", "left")
    if "email_now" in patches.columns:
        p = p.withColumn("m_email", F.coalesce("email_now", "m_email"))
    email_v = _val("email")
    new_email = norm_email(email_v)
    email_change = (_has("email") & email_v.isNotNull() & (email_v != "") & (new_email != "")
                    & (new_email != norm_email("m_email")))
    name_v = _val("fullName")
    name_bad = _has("fullName") & (name_v.isNull() | (js_trim(name_v) == ""))
    outcome = (F.when(F.col("known").isNull(), "not_found")
               .when(email_change, "EMAIL_REQUIRES_VERIFICATION")
               .when(name_bad, "name_required").otherwise("updated"))
    p = p.withColumn("outcome", outcome)
    upd = F.col("outcome") == "updated"
    return p.select(
        "seq", "user_id", "outcome", "m_full_name", "m_phone", "m_country", "m_lang",
        F.when(upd & _has("fullName"), js_trim(name_v)).alias("full_name"),
        F.when(upd & _has("phone"), F.coalesce(digits(_val("phone")), F.lit(""))).alias("phone"),
        F.when(upd & _has("country"), F.coalesce(F.substring(F.upper(js_trim(_val("country"))), 1, 8),
                                                 F.lit(""))).alias("country"),
        F.when(upd & _has("lang"), F.when(F.lower(_val("lang")) == "en", "en").otherwise("es")).alias("lang"))


def apply_profile_patches(members: DataFrame, patches: DataFrame):
    """Returns (outcomes, next members)."""
    p = judge_patches(patches.select("seq", "user_id", "patch"), members)
    upd = F.col("outcome") == "updated"
    p = running_last(p, ["user_id"], "seq", list(FIELDS))
    after = {f: F.coalesce(F.col(f + "_last"), F.col("m_" + f)) for f in FIELDS}
    outcomes = p.select("seq", "user_id", "outcome",
                        *[F.when(upd, after[f]).alias(f) for f in FIELDS])
    last = (p.filter(upd).groupBy("user_id")
            .agg(*[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias("n_" + f) for f in FIELDS]))
    nxt = members.join(last.withColumnRenamed("user_id", "id"), "id", "left")
    cols = {c: F.col(c) for c in MEMBER_COLUMNS}
    for f in FIELDS:
        cols[f] = F.coalesce(F.col("n_" + f), F.col(f))
    return outcomes, nxt.select(*[cols[c].alias(c) for c in MEMBER_COLUMNS])


def contact_history(members: DataFrame, patches: DataFrame, moves: DataFrame, times: DataFrame) -> DataFrame:
    """Every version of each member's contact details, numbered from the stored
    one: (user_id, version, from_seq, until_seq, changed_at, full_name, email,
    phone, country, lang).

    ``patches`` are profile patches and ``moves`` completed email changes (seq,
    user_id, new_address); ``times`` tells the ts of each command by its seq. A patch is judged by the email that the member had by
    then. What a command finds is the last value that each field received before
    it; a command that changes none starts no version. All running values cut a
    member's log into ranges, so a busy member is spread over many tasks.
    """
    asked = patches.select("seq", "user_id", "patch", (F.col("seq") * 2 - 1).alias("_o"))
    held = moves.select("user_id", (F.col("seq") * 2).alias("_o"), F.col("new_address").alias("email"))
    dated = running_last(materialize(asked.unionByName(held, allowMissingColumns=True)), ["user_id"], "_o", ["email"],
                         suffix="_now").filter(F.col("seq").isNotNull())
    accepted = judge_patches(dated.select("seq", "user_id", "patch", "email_now"), members).filter(
        F.col("outcome") == "updated")
    news = accepted.select("seq", "user_id", *FIELDS).unionByName(
        moves.select("seq", "user_id", F.col("new_address").alias("email")), allowMissingColumns=True)

    # Each command is placed twice: it looks at what came before, then leaves its own values.
    put = news.select("user_id", (F.col("seq") * 2).alias("_o"), *CONTACT)
    look = news.select("user_id", (F.col("seq") * 2 - 1).alias("_o"), "seq", F.struct(*CONTACT).alias("news"))
    seen = running_last(materialize(put.unionByName(look, allowMissingColumns=True)), ["user_id"], "_o", list(CONTACT),
                        suffix="_was").filter(F.col("seq").isNotNull())
    stored = members.select(F.col("id").alias("user_id"), *[F.col(c).alias("m_" + c) for c in CONTACT])
    j = seen.join(stored, "user_id")
    was = {c: F.coalesce(c + "_was", "m_" + c) for c in CONTACT}
    now = {c: F.coalesce(f"news.{c}", was[c]) for c in CONTACT}
    same = reduce(Column.__and__, [now[c].eqNullSafe(was[c]) for c in CONTACT])
    changes = materialize(j.filter(~same).select("user_id", "seq", *[now[c].alias(c) for c in CONTACT]))

    later = keyed_row_number(changes, ["user_id"], "seq", [F.col("seq")], "version")
    # Only later versions look up their command: stored ones have none, and would all meet in one task.
    later = next_in_order(later, ["user_id"], "seq", "until_seq").join(times.select("seq", "ts"), "seq", "left").select(
        "user_id", (F.col("version") + 1).cast("int").alias("version"), F.col("seq").alias("from_seq"), "until_seq",
        F.col("ts").alias("changed_at"), *CONTACT)
    first = (members.select(F.col("id").alias("user_id"), *CONTACT)
             .join(changes.groupBy("user_id").agg(F.min("seq").alias("until_seq")), "user_id", "left")
             .select("user_id", F.lit(1).alias("version"), F.lit(None).cast("bigint").alias("from_seq"), "until_seq",
                     F.lit(None).cast("timestamp").alias("changed_at"), *CONTACT))
    return first.unionByName(later)
