"""Folding payment webhooks into the checkout table.

Every rule of the merge is "last (or first) by seq" for some column, so a
whole log of upserts and status notices reduces to one grouped aggregate
per session, followed by one full outer join with the current snapshot.
No ordered replay is needed, and the result does not depend on how the
log was split into batches, as long as batches are applied in seq order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.operators.ordered import running_last
from memberflow.session import materialize
from memberflow.sources.json_bodies import field_integer
from memberflow.sources.tables import CHECKOUT_COLUMNS
from memberflow.sources.webhooks import NOTICE_ACTIONS, UPSERT_ACTIONS, flatten_routed, session_status

_TEXT_KEEP = ("full_name", "phone", "country", "ref_code")
_LAST = ("email", "lang", "amount_total", "currency")


def checkout_events(upserts: DataFrame | None, notices: DataFrame | None) -> DataFrame:
    """Union of flattened upserts (valid only) and status notices."""
    parts = []
    if upserts is not None:
        parts.append(upserts.filter(F.col("valid")).select(
            "seq", "received_at", "session_id", F.lit(True).alias("is_upsert"), "payment_intent",
            "email", "full_name", "phone", "country", "ref_code", "lang", "amount_total",
            "currency", "payment_status"))
    if notices is not None:
        n = notices.filter(F.col("action").isin(*NOTICE_ACTIONS))
        parts.append(n.select(
            "seq", "received_at", "session_id", F.lit(False).alias("is_upsert"),
            *[F.lit(None).cast(t).alias(c) for c, t in (
                ("payment_intent", "string"), ("email", "string"), ("full_name", "string"),
                ("phone", "string"), ("country", "string"), ("ref_code", "string"),
                ("lang", "string"), ("amount_total", "bigint"), ("currency", "string"))],
            F.when(F.col("action") == "set_failed", "failed").otherwise("expired").alias("payment_status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("session_id").isNotNull())


def deliveries_as_events(routed: DataFrame) -> DataFrame:
    """``checkout_events`` of routed deliveries, from one pass over their bodies."""
    rows = flatten_routed(routed, UPSERT_ACTIONS + NOTICE_ACTIONS)
    upsert = F.col("action").isin(*UPSERT_ACTIONS)
    details = ("payment_intent", "email", "full_name", "phone", "country", "ref_code", "lang", "amount_total", "currency")
    return rows.filter(F.col("session_id").isNotNull() & (~upsert | F.col("valid"))).select(
        "seq", "received_at", "session_id", upsert.alias("is_upsert"), *[F.when(upsert, F.col(c)).alias(c) for c in details],
        _status_set().alias("payment_status"))


def _status_set() -> F.Column:
    """The status that a flattened delivery gives its session."""
    return (F.when(F.col("action") == "set_failed", "failed").when(F.col("action") == "set_expired", "expired")
            .otherwise(F.col("payment_status")))


def summarize_events(events: DataFrame) -> DataFrame:
    """One row per session with every per-column 'last/first by seq' value.

    Repeated events change nothing, and events may come in any order, so this
    also runs as a streaming aggregate."""
    u = F.col("is_upsert")
    useq = F.when(u, F.col("seq"))
    aggs = [
        F.max(u.cast("int")).alias("has_upsert"),
        F.max_by(F.struct("payment_status", "received_at"), F.col("seq")).alias("last_event"),
        F.max_by(F.struct(*_LAST), useq).alias("last_upsert"),
        F.min_by("received_at", useq).alias("first_upsert_at"),
        F.min(useq).alias("first_upsert_seq"),
        F.max_by("payment_intent", F.when(u & F.col("payment_intent").isNotNull(), F.col("seq")))
        .alias("pi"),
        F.min_by("received_at", F.when(u & (F.col("payment_status") == "paid"), F.col("seq")))
        .alias("first_paid_at"),
    ]
    for c in _TEXT_KEEP:
        aggs.append(F.max_by(c, F.when(u & (F.col(c) != ""), F.col("seq"))).alias("k_" + c))
    return events.groupBy("session_id").agg(*aggs)


def apply_checkout_events(checkouts: DataFrame, events: DataFrame, news_at: str | None = None) -> DataFrame:
    """The next checkout snapshot after applying ``events`` in seq order.

    A notice for a session the table does not hold yet (and that no earlier
    upsert created) is lost; every other rule follows the per-column table of
    the site: intents keep the last non-null, contact text the last
    non-empty, email/lang/amount/currency the last upsert, status and
    updated_at the last event, paid_at the first paid upsert. ``news_at`` names
    an extra column: when the session's last event came, null if none did.
    """
    return apply_summary(checkouts, summarize_events(events), news_at)


def apply_summary(checkouts: DataFrame, summary: DataFrame, news_at: str | None = None) -> DataFrame:
    """``checkouts`` after the events summed up in ``summary``. A new session's id
    is the table's largest plus the seq that opened it, so it stays the same each
    time the table is derived."""
    top = checkouts.agg(F.max("id")).first()[0] or 0
    cur = checkouts.select(*CHECKOUT_COLUMNS).withColumn("_exists", F.lit(True))
    j = cur.join(summary, cur["stripe_session_id"] == summary["session_id"], "full_outer")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    has_u = F.coalesce(F.col("has_upsert"), F.lit(0)) == 1
    j = j.filter(exists | has_u)
    touched = F.col("last_event").isNotNull()
    out = {c: F.col(c) for c in CHECKOUT_COLUMNS}
    out["stripe_session_id"] = F.coalesce("stripe_session_id", "session_id")
    out["stripe_payment_intent"] = F.coalesce(F.col("pi"), F.col("stripe_payment_intent"))
    for c in _TEXT_KEEP:
        out[c] = F.coalesce(F.col("k_" + c),
                            F.when(exists, F.col(c)).otherwise(F.lit("")))
    for c in _LAST:
        out[c] = F.when(F.col("last_upsert").isNotNull(), F.col("last_upsert." + c)).otherwise(F.col(c))
    out["payment_status"] = F.when(touched, F.col("last_event.payment_status")).otherwise(F.col("payment_status"))
    out["updated_at"] = F.when(touched, F.col("last_event.received_at")).otherwise(F.col("updated_at"))
    out["paid_at"] = F.coalesce(F.col("paid_at"), F.col("first_paid_at"))
    out["created_at"] = F.when(exists, F.col("created_at")).otherwise(F.col("first_upsert_at"))
    out["user_id"] = F.when(exists, F.col("user_id"))
    out["signup_used"] = F.when(exists, F.col("signup_used")).otherwise(F.lit(False))
    out["signup_used_at"] = F.when(exists, F.col("signup_used_at"))
    out["id"] = F.when(exists, F.col("id")).otherwise(F.lit(top) + 1 + F.col("first_upsert_seq"))
    if news_at:
        out[news_at] = F.col("last_event.received_at")
    return j.select(*[col.alias(c) for c, col in out.items()])


# Order of the stored snapshot status: before every logged delivery.
_STORED_ORDER = -(2 ** 62)


def status_transitions(checkouts: DataFrame, routed: DataFrame) -> DataFrame:
    """Every delivery that changes the status of its session.

    The status a delivery replaces is the one set by the latest earlier
    status-setting delivery of the session (a valid upsert or a failed or
    expired notice, by seq), else the stored status; a session new to the
    table starts from null, and notices for sessions not yet known are
    ignored, as the merge ignores them. Statuses are placed at order 2 * seq and each
    delivery looks up the last one strictly before it from 2 * seq - 1, with
    a running "last value" that cuts each session into seq ranges, so no
    session is held by one task. ``regression`` marks a paid session moving
    to any other status.
    """
    # Read several times below; keeping these narrow rows parses each body once.
    upsert = F.col("action").isin(*UPSERT_ACTIONS)
    sent = materialize(flatten_routed(routed, UPSERT_ACTIONS + NOTICE_ACTIONS)
                       .filter(F.col("session_id").isNotNull() & (~upsert | F.col("valid")))
                       .select("session_id", "seq", "event_id", "received_at", "action", _status_set().alias("payment_status")))
    upserts = sent.filter(upsert)
    # A notice only acts on a session the table holds or an earlier upsert
    # created; one row per session, so the join stays even under a hot one.
    known = (upserts.groupBy("session_id").agg(F.min("seq").alias("_first"))
             .join(checkouts.filter(F.col("stripe_session_id").isNotNull())
                   .select(F.col("stripe_session_id").alias("session_id"), F.lit(True).alias("_stored"))
                   .dropDuplicates(["session_id"]), "session_id", "full_outer"))
    notices = (sent.filter(~upsert).join(known, "session_id")
               .filter(F.col("_stored").isNotNull() | (F.col("_first") < F.col("seq")))
               .select(*sent.columns))
    setters = upserts.unionByName(notices)
    values = setters.select(
        "session_id", (F.col("seq") * 2).alias("_o"),
        F.struct(F.col("payment_status").alias("st"), F.col("seq").alias("st_seq"),
                 F.col("event_id").alias("st_event"), F.col("received_at").alias("st_at")).alias("_set"))
    stored = checkouts.filter(F.col("stripe_session_id").isNotNull()).select(
        F.col("stripe_session_id").alias("session_id"), F.lit(_STORED_ORDER).cast("bigint").alias("_o"),
        F.struct(F.col("payment_status").alias("st"), F.lit(None).cast("bigint").alias("st_seq"),
                 F.lit(None).cast("string").alias("st_event"),
                 F.col("updated_at").alias("st_at")).alias("_set"))
    probes = setters.select(
        "session_id", (F.col("seq") * 2 - 1).alias("_o"), "seq", "event_id", "received_at", "action",
        F.col("payment_status").alias("to_status"))
    # The running lookup reads its input several times (size, ranges, windows).
    rows = materialize(probes.unionByName(values.unionByName(stored), allowMissingColumns=True))
    last = running_last(rows, ["session_id"], "_o", ["_set"], suffix="_prev")
    prev = F.col("_set_prev")
    changed = last.filter(F.col("action").isNotNull()
                          & (prev.isNull() | ~prev["st"].eqNullSafe(F.col("to_status"))))
    secs = F.floor((F.unix_micros("received_at") - F.unix_micros(prev["st_at"])) / F.lit(1_000_000))
    return changed.select(
        "session_id", "seq", "event_id", "action", "received_at",
        prev["st"].alias("from_status"), F.col("to_status"),
        prev["st_seq"].alias("from_seq"), prev["st_event"].alias("from_event_id"),
        F.when(prev.isNull(), "new").when(prev["st_seq"].isNull(), "stored").otherwise("event")
        .alias("from_source"),
        secs.cast("bigint").alias("seconds_since_previous"),
        F.coalesce((prev["st"] == "paid") & (F.col("to_status") != "paid"), F.lit(False)).alias("regression"))


def payment_differences(checkouts: DataFrame, routed: DataFrame) -> DataFrame:
    """Sessions on which the checkout table and the payment provider disagree.

    The provider's view of a session is its newest event by the event's own
    time, then by arrival, so that late and repeated deliveries don't hide newer
    news. One grouped aggregate finds it, however many events a session has.
    Issues, the first that applies: ``not_stored``, ``not_reported`` (a paid
    session without events), ``status`` and ``amount``.
    """
    status = (F.when(F.col("action") == "set_failed", "failed").when(F.col("action") == "set_expired", "expired")
              .otherwise(session_status()))
    # A null sorts below every number, so events without a time count as the earliest.
    newest = F.max(F.struct(field_integer("_v", "$.created").alias("created"), "seq", status.alias("status"),
                            field_integer("_v", "$.data.object.amount_total").alias("amount"))).alias("e")
    reported = routed.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(newest).select(
        "session_id", F.lit(True).alias("reported"), F.col("e.status").alias("provider_status"),
        F.col("e.amount").alias("provider_amount"))
    stored = checkouts.select(F.col("stripe_session_id").alias("session_id"), F.lit(True).alias("stored"),
                              F.col("payment_status").alias("stored_status"), F.col("amount_total").alias("stored_amount"))
    j = stored.join(reported, "session_id", "full_outer")
    issue = (F.when(F.col("stored").isNull(), "not_stored")
             .when(F.col("reported").isNull(), F.when(F.col("stored_status") == "paid", "not_reported"))
             .when(~F.col("stored_status").eqNullSafe(F.col("provider_status")), "status")
             .when(F.col("provider_amount").isNotNull() & ~F.col("stored_amount").eqNullSafe(F.col("provider_amount")), "amount"))
    return j.select("session_id", issue.alias("issue"), "stored_status", "provider_status", "stored_amount",
                    "provider_amount").filter(F.col("issue").isNotNull())
