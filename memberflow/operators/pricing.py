"""Price phases, the hourly sales gate and the payments ledger."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.phases import DEFAULT_PHASES, GATE_WINDOW_SECONDS, phase_columns
from memberflow.functions.timeutil import ts_literal, utc_day, utc_hour_start
from memberflow.operators.ordered import running_last, running_sum
from memberflow.session import materialize

_WINDOW_MICROS = GATE_WINDOW_SECONDS * 1_000_000


def current_phase(payments: DataFrame, phases=DEFAULT_PHASES) -> DataFrame:
    """One row: all-time payment count and the phase it selects."""
    n = payments.agg(F.count(F.lit(1)).alias("total_payments"))
    pc = phase_columns("total_payments", phases)
    return n.select("total_payments", pc["phase"].alias("phase"),
                    pc["limit_per_hour"].alias("limit_per_hour"),
                    pc["price"].alias("price"), pc["reward"].alias("reward"))


def _retry_seconds(open_col, earliest, at) -> F.Column:
    secs = (F.unix_micros(earliest) + F.lit(_WINDOW_MICROS) - F.unix_micros(at)) / F.lit(1e6)
    closed = F.when(earliest.isNull(), F.lit(GATE_WINDOW_SECONDS).cast("bigint")).otherwise(
        F.greatest(F.round(secs, 0), F.lit(0.0)).cast("bigint"))
    return F.when(open_col, F.lit(0).cast("bigint")).otherwise(closed)


def gate_status(payments: DataFrame, as_of: _dt.datetime | None = None,
                phases=DEFAULT_PHASES) -> DataFrame:
    """One row: whether the hourly gate is open at ``as_of``, and when not,
    the seconds until the oldest payment of the last hour leaves it."""
    at = ts_literal(as_of)
    since = F.timestamp_micros(F.unix_micros(at) - F.lit(_WINDOW_MICROS))
    recent = F.col("created_at") >= since
    agg = payments.agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.count_if(recent).alias("last_hour"),
        F.min(F.when(recent, F.col("created_at"))).alias("earliest"))
    pc = phase_columns("total_payments", phases)
    staged = agg.select("*", *[v.alias(k) for k, v in pc.items()])
    open_ = F.col("last_hour") < F.col("limit_per_hour")
    return staged.select(
        open_.alias("open"), "last_hour",
        _retry_seconds(open_, F.col("earliest"), at).alias("retry_seconds"),
        "total_payments", "phase", "limit_per_hour", "price", "reward")


def gate_at(payments: DataFrame, instants: DataFrame, phases=DEFAULT_PHASES) -> DataFrame:
    """The gate at each of many instants: ``instants`` holds (id, at), one
    row per id; the result adds the all-time count of payments up to ``at``
    (ties included), the payments of the hour before it, the phase, whether
    the gate is open and, when closed, the seconds until the oldest payment
    of that hour leaves it.

    Everything is a running aggregate over one time order, computed range
    by range (``operators.ordered``), so no task holds more than one range
    of the ledger however the sales cluster in time. Payments sit at
    2 * t + 1; each instant asks at its own 2 * t + 1 for the count up to
    it (ties included) and at 2 * (t - 60 min) for the count before its
    hour; the first payment at or after t - 60 min is read by a running
    "last value" in reverse order.
    """
    pay = payments.select(F.unix_micros("created_at").alias("us"))
    at = F.unix_micros("at")
    data = pay.select((F.col("us") * 2 + 1).alias("k"), F.lit(1).alias("w"), F.col("us").alias("v"),
                      F.lit(None).cast("bigint").alias("id"), F.lit(0).alias("ask"))
    ends = instants.select((at * 2 + 1).alias("k"), F.lit(0).alias("w"), F.lit(None).cast("bigint").alias("v"),
                           "id", F.lit(1).alias("ask"))
    starts = instants.select(((at - F.lit(_WINDOW_MICROS)) * 2).alias("k"), F.lit(0).alias("w"),
                             F.lit(None).cast("bigint").alias("v"), "id", F.lit(2).alias("ask"))
    merged = materialize(data.unionByName(ends).unionByName(starts))
    cum = running_sum(merged, "k", "w", "cum", inclusive=True).filter(F.col("ask") != 0)
    total = cum.filter(F.col("ask") == 1).select("id", F.col("cum").alias("total_payments"))
    before = cum.filter(F.col("ask") == 2).select("id", F.col("cum").alias("before"))
    first = (running_last(merged.filter(F.col("ask") != 1).withColumn("rk", -F.col("k")), [], "rk", ["v"])
             .filter(F.col("ask") == 2).select("id", F.col("v_last").alias("earliest_us")))
    j = instants.join(total, "id").join(before, "id").join(first, "id")
    j = j.withColumn("last_hour", (F.col("total_payments") - F.col("before")).cast("bigint"))
    pc = phase_columns("total_payments", phases)
    j = j.withColumn("phase", pc["phase"]).withColumn("limit_per_hour", pc["limit_per_hour"])
    open_ = F.col("last_hour") < F.col("limit_per_hour")
    secs = (F.col("earliest_us") + F.lit(_WINDOW_MICROS) - F.unix_micros("at")) / F.lit(1e6)
    retry = F.when(open_, F.lit(0)).otherwise(F.greatest(F.round(secs, 0), F.lit(0.0))).cast("bigint")
    return j.select("*", open_.alias("open"), retry.alias("retry_seconds")).drop("before", "earliest_us")


def gate_timeline(payments: DataFrame, phases=DEFAULT_PHASES) -> DataFrame:
    """For every payment, the gate just after it, over the whole ledger."""
    g = gate_at(payments, payments.select("id", F.col("created_at").alias("at")), phases)
    return g.select("id", F.col("at").alias("created_at"), "total_payments", "phase", "limit_per_hour",
                    "last_hour", "open", "retry_seconds")


def gate_at_requests(requests: DataFrame, payments: DataFrame, phases=DEFAULT_PHASES) -> DataFrame:
    """The gate as its status endpoint showed it when each request arrived
    (``requests`` holds seq and ts)."""
    g = gate_at(payments, requests.select(F.col("seq").alias("id"), F.col("ts").alias("at")), phases)
    return g.select(F.col("id").alias("seq"), F.col("at").alias("ts"), "total_payments", "phase",
                    "limit_per_hour", "last_hour", "open", "retry_seconds")


def daily_ledger_by_phase(payments: DataFrame) -> DataFrame:
    """Payments and amount per UTC day and stamped phase."""
    return (payments.groupBy(utc_day("created_at").alias("day"), F.col("phase"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount_cents").cast("bigint").alias("amount_cents"),
                 F.count_if(F.lower("currency") == "usd").alias("usd_rows")))


def gate_closed_hours(timeline: DataFrame) -> DataFrame:
    """Per UTC day: payments, how many closed the gate, the busiest hour."""
    closed = ~F.col("open")
    return (timeline.groupBy(utc_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_if(closed).alias("closed_after"),
                 F.max("last_hour").alias("peak_last_hour"),
                 F.count_distinct(F.when(closed, utc_hour_start("created_at"))).alias("closed_hours")))
