"""Password reset and change log: one-hour tokens that work once and are
replaced by newer ones, and password changes.

Member emails do not change in this log, so which member a reset request
reaches is fixed. Every issued token is valid from its issue until the
member's next issue (or its expiry); a reset presenting it succeeds if it
is the first presentation in that span before expiry. Only presentations of
the same token interact: a token inside a single span is settled by a
grouped minimum; the rare token held by several spans streams over
partitions sorted by token.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.text import norm_email
from memberflow.operators.ordered import next_in_order
from memberflow.session import materialize
from memberflow.sources.tables import MEMBER_COLUMNS

# The fold below runs in Python workers; ship this module's code with it so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN_SECONDS = 3600
_FAR = 9_000_000_000_000_000_000


def _blank(c) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _pick_resets(batches):
    """Candidate (reset, span) rows sorted by (token, seq, member): resets of
    one token in seq order each take the smallest-id member whose span holds
    them and whose token they have not yet used up."""
    token = None
    used = set()
    last_seq = None
    seqs, winners = [], []
    for pdf in batches:
        for tok, seq, member, span in zip(pdf["token"], pdf["seq"], pdf["member"], pdf["span"]):
            if tok != token:
                token, used, last_seq = tok, set(), None
            if seq == last_seq:
                continue
            if span in used:
                continue
            used.add(span)
            last_seq = seq
            seqs.append(int(seq))
            winners.append(int(member))
        if len(seqs) >= 10000:
            yield pd.DataFrame({"seq": seqs, "member": winners}, dtype="int64")
            seqs, winners = [], []
    if seqs:
        yield pd.DataFrame({"seq": seqs, "member": winners}, dtype="int64")


def replay_credentials(members: DataFrame, events: DataFrame):
    """Returns (outcomes, next members). Outcomes: seq, kind, user_id, outcome."""
    m = members.select("id", "email", "reset_token", "reset_token_expires")
    by_email = (m.filter(F.col("email").isNotNull()).groupBy(F.col("email").alias("key"))
                .agg(F.min("id").alias("member")))
    forgot = events.filter(F.col("kind") == "forgot").select(
        "seq", "ts", "token", norm_email("email").alias("key"), _blank("email").alias("bad"))
    forgot = forgot.join(by_email, "key", "left")
    issued = forgot.filter(~F.col("bad") & F.col("member").isNotNull())
    # Token spans: the stored token, then each issue, until the member's next issue.
    spans = (m.filter(F.col("reset_token").isNotNull()).select(
        F.col("id").alias("member"), F.lit(-1).cast("bigint").alias("start"),
        F.col("reset_token").alias("token"), F.col("reset_token_expires").alias("expires"))
        .unionByName(issued.select("member", F.col("seq").alias("start"), "token",
                                   (F.col("ts") + F.expr(f"INTERVAL {TOKEN_SECONDS} SECONDS")).alias("expires"))))
    spans = next_in_order(spans, ["member"], "start", "_next")
    spans = spans.withColumn("end", F.coalesce(F.col("_next"), F.lit(_FAR).cast("bigint"))).drop("_next")
    spans = spans.withColumn("span", F.concat_ws(":", F.col("member").cast("string"), F.col("start").cast("string")))
    resets = events.filter(F.col("kind") == "reset").select(
        "seq", "ts", "token", (_blank("token") | _blank("new_password_hash")).alias("bad"), "new_password_hash")
    cand = (resets.filter(~F.col("bad")).join(spans.filter(F.col("token").isNotNull()), "token")
            .filter((F.col("start") < F.col("seq")) & (F.col("seq") < F.col("end"))
                    & (F.col("expires") > F.col("ts"))))
    cand = materialize(cand.select("token", "seq", "member", "span"))
    spans_of_token = cand.groupBy("token").agg(F.count_distinct("span").alias("_spans"))
    # A token inside one span only: the first presentation in it wins, a
    # grouped minimum however often the token is presented.
    single = cand.join(spans_of_token.filter(F.col("_spans") == 1), "token", "left_semi")
    single_winners = single.groupBy("span").agg(F.min("seq").alias("seq"), F.min("member").alias("member"))
    # A token held by several spans: presentations settle in seq order;
    # those of one token are contiguous after this sort.
    shared = cand.join(spans_of_token.filter(F.col("_spans") > 1), "token", "left_semi")
    shared_winners = (shared.repartition("token").sortWithinPartitions("token", "seq", "member")
                      .mapInPandas(_pick_resets, "seq long, member long"))
    winners = single_winners.select("seq", "member").unionByName(shared_winners)
    resets = resets.join(winners, "seq", "left")
    changes = events.filter(F.col("kind") == "change").select(
        "seq", "ts", "user_id", "password_ok", "new_password_hash")
    changes = changes.join(m.select(F.col("id").alias("user_id"), F.lit(True).alias("known")), "user_id", "left")
    change_out = (F.when(F.col("password_ok").isNull() | _blank("new_password_hash"), "bad_request")
                  .when(F.col("known").isNull(), "not_found")
                  .when(~F.col("password_ok"), "wrong_password").otherwise("changed"))
    outcomes = (
        forgot.select("seq", F.lit("forgot").alias("kind"),
                      F.when(~F.col("bad"), F.col("member")).alias("user_id"),
                      F.when(F.col("bad"), "bad_request").when(F.col("member").isNotNull(), "issued")
                      .otherwise("unknown_email").alias("outcome"))
        .unionByName(resets.select("seq", F.lit("reset").alias("kind"), F.col("member").alias("user_id"),
                                   F.when(F.col("bad"), "bad_request").when(F.col("member").isNotNull(), "reset")
                                   .otherwise("invalid_or_expired").alias("outcome")))
        .unionByName(changes.select("seq", F.lit("change").alias("kind"),
                                    F.when(change_out == "changed", F.col("user_id")).alias("user_id"),
                                    change_out.alias("outcome"))))
    other = events.filter(~F.col("kind").isin("forgot", "reset", "change")).select(
        "seq", "kind", F.lit(None).cast("bigint").alias("user_id"), F.lit("unknown_kind").alias("outcome"))
    outcomes = outcomes.unionByName(other)
    # Member updates: the last token event and the last password event per member.
    tok = (issued.select(F.col("member").alias("id"), "seq", "token",
                         (F.col("ts") + F.expr(f"INTERVAL {TOKEN_SECONDS} SECONDS")).alias("exp"))
           .unionByName(resets.filter(F.col("member").isNotNull()).select(
               F.col("member").alias("id"), "seq", F.lit(None).cast("string").alias("token"),
               F.lit(None).cast("timestamp").alias("exp")))
           .groupBy("id").agg(F.max_by(F.struct("token", "exp"), "seq").alias("t")))
    pw = (resets.filter(F.col("member").isNotNull()).select(F.col("member").alias("id"), "seq", "new_password_hash")
          .unionByName(changes.filter(change_out == "changed").select(F.col("user_id").alias("id"), "seq",
                                                                        "new_password_hash"))
          .groupBy("id").agg(F.max_by("new_password_hash", "seq").alias("pw")))
    nxt = members.join(tok, "id", "left").join(pw, "id", "left")
    cols = {c: F.col(c) for c in MEMBER_COLUMNS}
    cols["password_hash"] = F.when(F.col("pw").isNotNull(), F.col("pw")).otherwise(F.col("password_hash"))
    cols["reset_token"] = F.when(F.col("t").isNotNull(), F.col("t.token")).otherwise(F.col("reset_token"))
    cols["reset_token_expires"] = F.when(F.col("t").isNotNull(), F.col("t.exp")).otherwise(
        F.col("reset_token_expires"))
    return outcomes, nxt.select(*[cols[c].alias(c) for c in MEMBER_COLUMNS])
