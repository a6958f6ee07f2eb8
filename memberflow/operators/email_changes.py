"""Email-change requests and confirmations.

Each member's commands form a small state machine (one open change with a
code, a cooldown, an attempt counter), folded in seq order within the
member's group. Members only meet through addresses: a confirmation that
succeeds moves its member's email and can create a conflict for anyone who
later asks for one of the two addresses. The job therefore runs in rounds:

* round 0 folds every member against the stored holders of each address;
* members who ask for no address that anyone else asks for or uses are done then,
  and later rounds leave their rows alone;
* each later round folds again, now also seeing the address moves made by
  the successful confirmations of the previous round, but only the members who
  ask for an address that someone else has moved to or from since;
* when there are none, every outcome is consistent with a one-by-one replay in
  seq order.

The log of a very busy member is cut into stretches of seq, so a member who sent a
third of all commands is folded by many tasks. Each stretch starts from the state
that the one before it ended with in the previous round; at first that is the stored
state. Everyone else's log is one stretch, which starts right at once.

Each round is one ``mapInArrow`` over partitions sorted by member and
stretch: the state at its start, the holders of the few addresses it asks for and
then its commands arrive in that order, and the commands are applied as they
stream by, so no log is held in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberflow.functions.text import EMAIL_SHAPE, js_trim, norm_email
from memberflow.operators.identity import fresh_ids
from memberflow.operators.ordered import range_bucket
from memberflow.session import broadcast_if_small, cut_lineage, materialize
from memberflow.sources.tables import ALIAS_COLUMNS, MEMBER_COLUMNS, PENDING_COLUMNS

# The fold below runs in Python workers; ship this module's code with it so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST = "request_email_change"
CONFIRM = "confirm_email_change"
CODE_SECONDS = 15 * 60
COOLDOWN_SECONDS = 60
MAX_ATTEMPTS = 5
# Commands of a member in one stretch.
STRETCH_ROWS = 500_000
# Most members who meet others whose ids are joined by broadcast.
MAX_BROADCAST_KEYS = 500_000

_US = 1_000_000

STRETCH = ["user_id", "stretch"]
_STATE = ["email", "p_new_email", "p_code_hash", "p_attempts", "p_expires_us", "p_last_sent_us", "p_created_us",
          "p_updated_us"]

FOLD_SCHEMA = ("rec string, seq long, ts_us long, user_id long, stretch int, kind string, outcome string, old_address string, "
               "new_address string, p_new_email string, p_code_hash string, p_attempts int, "
               "p_expires_us long, p_last_sent_us long, p_created_us long, p_updated_us long, "
               "meets boolean")


@dataclass
class EmailReplay:
    outcomes: DataFrame     # (seq, ts, user_id, kind, outcome) of every command
    members: DataFrame
    aliases: DataFrame
    pending: DataFrame
    moves: DataFrame        # (seq, user_id, old_address, new_address) of every completed change
    rounds: int


def _prepare_commands(commands: DataFrame, members: DataFrame) -> DataFrame:
    e = norm_email("new_email")
    code = js_trim(F.coalesce(F.col("code"), F.lit("")))
    known = members.select(F.col("id").alias("user_id"), F.lit(True).alias("is_member")).distinct()
    c = commands.filter(F.col("kind").isin(REQUEST, CONFIRM)).select(
        "seq", "user_id", "kind", F.unix_micros("ts").alias("ts_us"), e.alias("e"),
        F.coalesce(e.rlike(EMAIL_SHAPE), F.lit(False)).alias("shape_ok"),
        "password_ok", F.coalesce(F.col("send_ok"), F.lit(False)).alias("send_ok"),
        code.rlike(r"^[0-9]{6}$").alias("code_ok"), "code_hash")
    return c.join(known, "user_id", "left").withColumn("is_member", F.coalesce("is_member", F.lit(False)))


def _address_holders(members: DataFrame, aliases: DataFrame, checkouts: DataFrame) -> DataFrame:
    """(a, role, holder) for stored holdings: 'm' member email, 'al' alias,
    'p' paid purchase (holder null when the purchase has no owner)."""
    m = members.filter(F.col("email").isNotNull()).select(
        F.lower("email").alias("a"), F.lit("m").alias("role"), F.col("id").alias("holder"))
    al = aliases.filter(F.col("email").isNotNull()).select(
        F.lower("email").alias("a"), F.lit("al").alias("role"), F.col("user_id").alias("holder"))
    p = (checkouts.filter((F.col("payment_status") == "paid") & F.col("email").isNotNull())
         .select(F.lower("email").alias("a"), F.lit("p").alias("role"), F.col("user_id").alias("holder")))
    return m.unionByName(al).unionByName(p)


class MemberFold:
    """One member's email-change state machine: its open change, its current
    email and the holders of the addresses it asks for. Commands are applied
    one at a time in seq order with ``step``; those that ``_stateless_outcome``
    settles never get here."""

    def __init__(self, uid: int, stretch: int, info: dict | None, addrs: list):
        self.uid, self.stretch = uid, stretch
        self.email = None
        self.pending = None
        self.meets = info is not None and bool(info["meets"])
        if info is not None:
            self.email = info["email"]
            if info["p_new_email"] is not None:
                self.pending = {
                    "new_email": info["p_new_email"], "code_hash": info["p_code_hash"],
                    "attempts": info["p_attempts"] or 0,
                    "expires": info["p_expires_us"], "last_sent": info["p_last_sent_us"],
                    "created": info["p_created_us"], "updated": info["p_updated_us"]}
        self.book = {}
        for r in addrs:
            d = self.book.setdefault(r["a"], {"m": set(), "al": set(), "p": set(), "p_unknown": False, "ev": []})
            holder = r["holder"]
            if r["ev_seq"] is None:
                if r["role"] == "p":
                    if holder is None:
                        d["p_unknown"] = True
                    else:
                        d["p"].add(holder)
                elif holder is not None:
                    d[r["role"]].add(holder)
            else:
                d["ev"].append((r["ev_seq"], r["role"], holder))
        for d in self.book.values():
            d["ev"].sort(key=lambda x: (x[0], x[1]))

    def conflict(self, a, seq, stage):
        """The first kind of holding of ``a`` by someone else just before seq."""
        d = self.book.get(a)
        if d is None:
            return None
        m, al = set(d["m"]), set(d["al"])
        for s_, op, h in d["ev"]:
            if s_ >= seq:
                break
            if op == "m_remove":
                m.discard(h)
            elif op == "m_add":
                m.add(h)
            elif op == "al_add" and not al:
                al.add(h)
        if m - {self.uid}:
            return "member_conflict"
        if al - {self.uid}:
            return "alias_conflict"
        if stage == "request" and (d["p_unknown"] or (d["p"] - {self.uid})):
            return "purchase_conflict"
        return None

    def step(self, r: dict) -> tuple:
        seq, ts = r["seq"], r["ts_us"]
        old_a = new_a = None
        pending, email = self.pending, self.email
        if r["kind"] == REQUEST:
            e = r["e"]
            if e == ("" if email is None else _trim_lower(email)):
                o = "same_email"
            elif not r["password_ok"]:
                o = "wrong_password"
            else:
                o = self.conflict(e, seq, "request")
                if o is None:
                    if (pending is not None and _trim_lower(pending["new_email"]) == e
                            and 0 <= (ts - pending["last_sent"]) // _US < COOLDOWN_SECONDS):
                        o = "cooldown"
                    elif not r["send_ok"]:
                        o = "send_failed"
                        pending = None
                    else:
                        o = "issued"
                        pending = {"new_email": e, "code_hash": r["code_hash"], "attempts": 0,
                                   "expires": ts + CODE_SECONDS * _US, "last_sent": ts,
                                   "created": pending["created"] if pending is not None else ts,
                                   "updated": ts}
        else:
            if pending is None:
                o = "no_request"
            elif pending["expires"] <= ts:
                o = "expired"
                pending = None
            elif pending["attempts"] >= MAX_ATTEMPTS:
                o = "too_many_attempts"
                pending = None
            elif r["code_hash"] != pending["code_hash"]:
                o = "wrong_code"
                pending["attempts"] += 1
                pending["updated"] = ts
            else:
                target = _trim_lower(pending["new_email"])
                o = self.conflict(target, seq, "confirm")
                if o is None:
                    if email is None:
                        o = "error"
                    else:
                        o = "changed"
                        old_a, new_a = email.lower(), target
                        email = target
                        pending = None
        self.pending, self.email = pending, email
        return ("cmd", seq, ts, self.uid, self.stretch, r["kind"], o, old_a, new_a) + (None,) * 7 + (self.meets,)

    def finish(self) -> tuple:
        """The state at the end; the member's email travels as ``new_address``."""
        p = self.pending
        head = ("pending", None, None, self.uid, self.stretch, None, None, None, self.email)
        if p is None:
            return head + (None,) * 7 + (self.meets,)
        return head + (p["new_email"], p["code_hash"],
                p["attempts"], p["expires"], p["last_sent"], p["created"], p["updated"], self.meets)


_ARROW = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}
_FOLD_FIELDS = [(name, _ARROW[kind]) for name, kind in map(str.split, FOLD_SCHEMA.split(", "))]


def _batch(out: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*out), _FOLD_FIELDS)],
                                      names=[name for name, _ in _FOLD_FIELDS])


def _fold_partition(batches):
    """Rows arrive sorted by (user_id, stretch, tag, seq): tag 0 is the state at
    the start, 1 the address book, 2 the commands. The state is built
    from the first rows and the commands are applied as they stream by, so
    no log is held in memory."""
    key = None
    info, addrs, fold = None, [], None
    out = []
    for batch in batches:
        names = batch.schema.names
        for values in zip(*(column.to_pandas(integer_object_nulls=True).tolist() for column in batch.columns)):
            r = dict(zip(names, values))
            now = r["user_id"], r["stretch"]
            if now != key:
                if fold is not None:
                    out.append(fold.finish())
                key, info, addrs, fold = now, None, [], None
            tag = r["tag"]
            if tag == 0:
                info = r
            elif tag == 1:
                addrs.append(r)
            else:
                if fold is None:
                    fold = MemberFold(*key, info, addrs)
                out.append(fold.step(r))
            if len(out) >= 10000:
                yield _batch(out)
                out = []
    if fold is not None:
        out.append(fold.finish())
    if out:
        yield _batch(out)


_WS = ("\t\n\x0b\x0c\r \xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
       + "\u2028\u2029\u202f\u205f\u3000\ufeff")


def _trim_lower(s) -> str:
    return "" if s is None else s.strip(_WS).lower()


def replay_email_log(commands: DataFrame, members: DataFrame, aliases: DataFrame, checkouts: DataFrame,
                     pending: DataFrame) -> EmailReplay:
    """Replay email-change requests and confirmations in seq order."""
    prepared = materialize(_prepare_commands(commands, members))
    # Outcomes fixed by the command alone change no state; they are settled
    # here, so a member flooding bad commands does not lengthen its fold.
    pre = _stateless_outcome()
    stateless = prepared.filter(pre.isNotNull()).select("seq", "ts_us", "user_id", "kind", pre.alias("outcome"))
    cmds, busy = _in_stretches(prepared.filter(pre.isNull()).drop("is_member", "shape_ok", "code_ok"))
    starts = materialize(
        cmds.select(*STRETCH).distinct().join(members.select(F.col("id").alias("user_id"), "email"), "user_id")
        .join(pending.select("user_id", F.col("new_email").alias("p_new_email"),
                             F.col("code_hash").alias("p_code_hash"), F.col("attempts").alias("p_attempts"),
                             F.unix_micros("expires_at").alias("p_expires_us"),
                             F.unix_micros("last_sent_at").alias("p_last_sent_us"),
                             F.unix_micros("created_at").alias("p_created_us"),
                             F.unix_micros("updated_at").alias("p_updated_us")), "user_id", "left")
        .select(*STRETCH, *_STATE))
    asked = materialize(_asked(cmds, starts))
    meeting = materialize(_meeting(asked, starts))
    stored = materialize(_address_holders(members, aliases, checkouts).join(asked.select("a").distinct(), "a", "left_semi"))
    marked = starts.join(meeting.withColumn("meets", F.lit(True)), "user_id", "left")
    first = cut_lineage(_fold_all(cmds, marked, asked.join(_few_holders(stored, None), "a")))
    settled, result = first.filter(~F.col("meets")), first.filter("meets")
    rounds = 1
    if not meeting.isEmpty():
        # The later rounds work on small tables: what concerns the members who meet others.
        few = broadcast_if_small(meeting, MAX_BROADCAST_KEYS)
        cmds, starts, asked = (cut_lineage(df.join(few, "user_id", "left_semi")) for df in (cmds, starts, asked))
        sought = asked.select("a").distinct()
        stored = cut_lineage(stored.join(sought, "a", "left_semi"))
        passing = cut_lineage(_ends(_moves(settled)).join(sought, "a", "left_semi").drop("a").distinct())
        result, rounds = _settle(cmds, starts, asked, stored, passing, result, busy)
    result = settled.unionByName(result)
    outcomes = (result.filter(F.col("rec") == "cmd").select("seq", "ts_us", "user_id", "kind", "outcome")
                .unionByName(stateless)
                .select("seq", F.timestamp_micros("ts_us").alias("ts"), "user_id", "kind", "outcome"))
    return _snapshots(result, materialize(_moves(result)), outcomes, members, aliases, pending, rounds)


def _settle(cmds: DataFrame, starts: DataFrame, asked: DataFrame, stored: DataFrame, passing: DataFrame,
            result: DataFrame, busy: bool) -> tuple[DataFrame, int]:
    """Fold again until no stretch would see other moves than it did; returns the
    last results and the number of rounds. ``passing`` are the moves of members whose
    results are final."""
    used, rounds = None, 1      # the moves that the latest fold was given
    while True:
        moves = materialize(_moves(result).unionByName(passing))
        again = _disturbed(asked, moves, used)
        if busy:
            moved_starts = cut_lineage(_next_starts(starts, result))
            again = again.unionByName(moved_starts.exceptAll(starts).select(*STRETCH)).distinct()
        again = materialize(_keys(again))
        if again.isEmpty():
            return result, rounds
        rounds += 1
        used = moves
        if busy:
            starts = moved_starts
            asked = materialize(_asked(cmds, starts))
        wanted = materialize(asked.join(again, STRETCH, "left_semi"))
        sought = wanted.select("a").distinct()
        book = _few_holders(stored.join(sought, "a", "left_semi"), used).unionByName(_move_events(used))
        part = _fold_all(cmds.join(again, STRETCH, "left_semi"), starts.join(again, STRETCH, "left_semi"),
                         wanted.join(book, "a"))
        result = cut_lineage(result.join(again, STRETCH, "left_anti").unionByName(part))


def _moves(result: DataFrame) -> DataFrame:
    return (result.filter((F.col("rec") == "cmd") & (F.col("outcome") == "changed"))
            .select("seq", "user_id", "old_address", "new_address"))


def _ends(moves: DataFrame) -> DataFrame:
    """Each move once per address, ``a``, that it leaves or takes."""
    return moves.withColumn("a", F.explode(F.array("old_address", "new_address")))


def _meeting(asked: DataFrame, starts: DataFrame) -> DataFrame:
    """The members who may fold differently once others have moved: those who ask for
    an address that someone else asks for or has as email, as nobody moves to or from
    any other. Members with several stretches are among them: theirs start
    differently once the one before has been folded."""
    emails = starts.select("user_id", F.lower("email").alias("a")).filter(F.col("a").isNotNull())
    shared = (asked.select("user_id", "a").unionByName(emails).groupBy("a")
              .agg(F.min("user_id").alias("low"), F.max("user_id").alias("high")).filter(F.col("low") != F.col("high")))
    return (asked.join(shared, "a", "left_semi").select(F.col("user_id").alias("user_id"))
            .unionByName(starts.filter(F.col("stretch") > 0).select("user_id")).distinct())


def _in_stretches(cmds: DataFrame) -> tuple[DataFrame, bool]:
    """``cmds`` with their ``stretch``, and whether any member has several: only
    one with more than ``STRETCH_ROWS`` commands."""
    # At most one member per STRETCH_ROWS commands.
    busy = materialize(cmds.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > STRETCH_ROWS)
                       .select("user_id", F.lit(True).alias("busy")))
    if busy.isEmpty():
        return cmds.withColumn("stretch", F.lit(0)), False
    marked = materialize(cmds.join(F.broadcast(busy), "user_id", "left"))
    stretch, _ = range_bucket(marked.filter("busy"), "seq", STRETCH_ROWS)
    return materialize(marked.withColumn("stretch", F.when(F.col("busy"), stretch).otherwise(0)).drop("busy")), True


def _keys(df: DataFrame) -> DataFrame:
    """The stretches in ``df``, as new columns: the tables they are joined to share their origin."""
    return df.select(*[F.col(c).alias(c) for c in STRETCH])


def _disturbed(asked: DataFrame, moves: DataFrame, before: DataFrame | None) -> DataFrame:
    """The stretches that can fold differently as the moves were ``before`` (null:
    none) and are now ``moves``: those that ask for an address with changed moves,
    unless all its moves are the member's own. Nobody is in conflict with themselves."""
    every = moves if before is None else moves.unionByName(before)
    movers = _ends(every).groupBy("a").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
    if before is not None:
        changed = moves.exceptAll(before).unionByName(before.exceptAll(moves))
        movers = movers.join(_ends(changed).select("a").distinct(), "a", "left_semi")
    return (asked.join(movers, "a").filter((F.col("low") != F.col("user_id")) | (F.col("high") != F.col("user_id")))
            .select(*STRETCH).distinct())


def _asked(cmds: DataFrame, starts: DataFrame) -> DataFrame:
    """Addresses that a stretch may be checked against: those it asks for, and the
    open change it starts with."""
    own = cmds.filter(F.col("kind") == REQUEST).select(*STRETCH, F.col("e").alias("a"))
    opened = starts.filter(F.col("p_new_email").isNotNull())
    return own.unionByName(opened.select(*STRETCH, norm_email("p_new_email").alias("a"))).distinct()


def _few_holders(stored: DataFrame, moves: DataFrame | None) -> DataFrame:
    """The stored holders of each address, as few as tell whether someone other
    than a given member holds it: those who ever leave it, and of the others the
    lowest and the highest id. So an address shared by very many accounts costs
    its askers no more than any other."""
    rest, leaving = stored, None
    if moves is not None:
        left = moves.select(F.col("old_address").alias("a"), F.col("user_id").alias("holder")).distinct()
        leaving = stored.join(left, ["a", "holder"], "left_semi").select("a", "role", "holder")
        rest = stored.join(left, ["a", "holder"], "left_anti")
    ends = rest.groupBy("a", "role").agg(F.min("holder").alias("x"), F.max("holder").alias("y"),
                                         F.bool_or(F.col("holder").isNull()).alias("unknown"))
    few = F.array_union(F.array_distinct(F.array("x", "y")), F.when(F.col("unknown"), F.array(F.lit(None).cast("bigint")))
                        .otherwise(F.array().cast("array<bigint>")))
    out = ends.select("a", "role", F.explode(few).alias("holder"))
    out = out if leaving is None else out.unionByName(leaving)
    return out.withColumn("ev_seq", F.lit(None).cast("bigint"))


def _next_starts(starts: DataFrame, result: DataFrame) -> DataFrame:
    """``starts`` with each stretch's state taken from the end of the member's
    stretch before it. One row per member and stretch reaches the window."""
    ends = result.filter(F.col("rec") == "pending").select(
        *STRETCH, F.struct(F.col("new_address").alias("email"), *_STATE[1:]).alias("end"))
    before = F.lag("end").over(Window.partitionBy("user_id").orderBy("stretch"))
    j = starts.join(ends, STRETCH).withColumn("before", before)
    return j.select(*STRETCH, *[F.when(F.col("before").isNotNull(), F.col(f"before.{c}")).otherwise(F.col(c)).alias(c)
                                for c in _STATE])


def _stateless_outcome() -> F.Column:
    """The outcome of a prepared command when the command alone decides it, else
    null. These are the site's first checks; ``MemberFold.step`` makes the others."""
    request = F.col("kind") == REQUEST
    return (F.when(request & ~F.col("is_member"), "not_found")
            .when(request & ~F.col("shape_ok"), "invalid_email")
            .when(request & F.col("password_ok").isNull(), "password_required")
            .when(~request & ~F.col("code_ok"), "malformed_code")
            .when(~request & ~F.col("is_member"), "not_found"))


def _fold_all(cmds: DataFrame, info: DataFrame, book: DataFrame) -> DataFrame:
    """Fold every stretch's commands with its start and address book.

    The three inputs are stacked with a tag, hash-partitioned by stretch and
    sorted by (stretch, tag, seq), then folded partition by partition, so a
    stretch's rows are contiguous and each task streams through its stretches.
    """
    nulls = {"seq": "bigint", "kind": "string", "ts_us": "bigint", "e": "string",
             "password_ok": "boolean", "send_ok": "boolean", "code_hash": "string", "meets": "boolean", "email": "string", "p_new_email": "string", "p_code_hash": "string",
             "p_attempts": "int", "p_expires_us": "bigint", "p_last_sent_us": "bigint", "p_created_us": "bigint",
             "p_updated_us": "bigint", "a": "string", "role": "string", "holder": "bigint", "ev_seq": "bigint"}

    def shape(df, tag):
        cols = [*map(F.col, STRETCH), F.lit(tag).alias("tag")]
        for c, t in nulls.items():
            v = F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t)
            cols.append(v.alias(c))
        if "seq" in df.columns:
            cols.append(F.col("seq").alias("_order"))
        else:
            cols.append(F.lit(None).cast("bigint").alias("_order"))
        return df.select(*cols)
    rows = shape(info, 0).unionByName(shape(book, 1)).unionByName(shape(cmds, 2))
    rows = rows.repartition(*STRETCH).sortWithinPartitions(*STRETCH, "tag", "_order").drop("_order")
    return rows.mapInArrow(_fold_partition, FOLD_SCHEMA)


def _move_events(moves: DataFrame) -> DataFrame:
    """Address book events of successful changes: the member leaves its old
    address and takes the new one; both may become its aliases."""
    parts = []
    for col, role in (("old_address", "m_remove"), ("new_address", "m_add"),
                      ("old_address", "al_add"), ("new_address", "al_add")):
        parts.append(moves.select(F.col(col).alias("a"), F.lit(role).alias("role"),
                                  F.col("user_id").alias("holder"), F.col("seq").alias("ev_seq")))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def _snapshots(result, moves, outcomes, members, aliases, pending, rounds) -> EmailReplay:
    last = moves.groupBy("user_id").agg(F.max_by("new_address", "seq").alias("_new"))
    mj = members.join(last.withColumnRenamed("user_id", "id"), "id", "left")
    mcols = {c: F.col(c) for c in MEMBER_COLUMNS}
    mcols["email"] = F.coalesce(F.col("_new"), F.col("email"))
    next_members = mj.select(*[mcols[c].alias(c) for c in MEMBER_COLUMNS])
    ts = F.timestamp_micros
    # Alias rows: each moved address is added once, by its earliest move, unless stored.
    cand = (moves.select("seq", "user_id", F.col("old_address").alias("email"))
            .unionByName(moves.select("seq", "user_id", F.col("new_address").alias("email")))
            .filter(F.col("email").isNotNull()))
    held = aliases.select(F.lower("email").alias("email")).filter(F.col("email").isNotNull()).distinct()
    first = (cand.join(held, "email", "left_anti").groupBy("email")
             .agg(F.min_by(F.struct("user_id", "seq"), "seq").alias("w")))
    new_alias = first.select(F.col("w.user_id").alias("user_id"), "email", F.col("w.seq").alias("seq"))
    next_aliases_new = new_alias
    pend = result.filter(F.col("rec") == "pending")
    last = pend.groupBy("user_id").agg(F.max("stretch").alias("stretch"))
    pend = pend.join(last, STRETCH, "left_semi")
    kept = pending.join(pend.select("user_id"), "user_id", "left_anti")
    folded = pend.filter(F.col("p_new_email").isNotNull()).select(
        "user_id", F.col("p_new_email").alias("new_email"), F.col("p_code_hash").alias("code_hash"),
        F.col("p_attempts").alias("attempts"), ts("p_expires_us").alias("expires_at"),
        ts("p_last_sent_us").alias("last_sent_at"), ts("p_created_us").alias("created_at"),
        ts("p_updated_us").alias("updated_at"))
    next_pending = kept.select(*PENDING_COLUMNS).unionByName(folded)
    return EmailReplay(outcomes, next_members, next_aliases_new, next_pending, moves, rounds)


def finish_aliases(aliases: DataFrame, new_alias: DataFrame, commands: DataFrame) -> DataFrame:
    """Stored aliases plus the added ones, stamped with their command's ts."""
    return aliases.select(*ALIAS_COLUMNS).unionByName(added_aliases(aliases, new_alias, commands))


def added_aliases(aliases: DataFrame, new_alias: DataFrame, commands: DataFrame) -> DataFrame:
    ts = commands.select("seq", F.col("ts").alias("created_at"))
    return new_alias.join(ts, "seq").select(fresh_ids(aliases, "id").alias("id"), "user_id", "email", "created_at")
