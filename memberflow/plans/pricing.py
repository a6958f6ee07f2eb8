"""Ledger, phase and gate queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.functions import sql_text as sq
from memberflow.functions.phases import phase_case_sql
from memberflow.operators import pricing as ops
from memberflow.sources.tables import Tables


def current_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_phase(Tables(spark, data_dir).payments)


def gate_status(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return ops.gate_status(Tables(spark, data_dir).payments, as_of)


def gate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.gate_timeline(Tables(spark, data_dir).payments)


def gate_at_checkout_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales gate as it stood when each checkout request arrived, to
    count the purchases started while sales showed as closed."""
    t = Tables(spark, data_dir)
    requests = t.public_requests.filter(F.col("route") == "create_checkout").select("seq", "ts")
    return ops.gate_at_requests(requests, t.payments)


def daily_ledger_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_ledger_by_phase(Tables(spark, data_dir).payments)


def gate_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.gate_closed_hours(ops.gate_timeline(Tables(spark, data_dir).payments))


# Reference SQL of the ledger queries (default phases).
_PHASE = {f: phase_case_sql("n", f) for f in ("phase", "limit_per_hour", "price", "reward")}

CURRENT_PHASE_SQL = f"""
WITH t AS (SELECT count(*) AS n FROM payments)
SELECT n AS total_payments, CAST({_PHASE['phase']} AS INTEGER) AS phase,
       CAST({_PHASE['limit_per_hour']} AS INTEGER) AS limit_per_hour,
       CAST({_PHASE['price']} AS DECIMAL(10,2)) AS price, CAST({_PHASE['reward']} AS DECIMAL(10,2)) AS reward
FROM t
"""

GATE_STATUS_SQL = f"""
WITH t AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE created_at >= {sq.AS_OF_SQL} - INTERVAL 60 MINUTE) AS last_hour,
                  min(created_at) FILTER (WHERE created_at >= {sq.AS_OF_SQL} - INTERVAL 60 MINUTE) AS earliest
           FROM payments),
     p AS (SELECT *, CAST({_PHASE['limit_per_hour']} AS INTEGER) AS limit_per_hour FROM t)
SELECT last_hour < limit_per_hour AS open, last_hour,
       CAST(CASE WHEN last_hour < limit_per_hour THEN 0
                 WHEN earliest IS NULL THEN 3600
                 ELSE greatest(round((epoch_us(earliest) + 3600000000 - epoch_us({sq.AS_OF_SQL})) / 1e6), 0)
            END AS BIGINT) AS retry_seconds,
       n AS total_payments, CAST({_PHASE['phase']} AS INTEGER) AS phase, limit_per_hour,
       CAST({_PHASE['price']} AS DECIMAL(10,2)) AS price, CAST({_PHASE['reward']} AS DECIMAL(10,2)) AS reward
FROM p
"""

GATE_TIMELINE_SQL = f"""
WITH w AS (
  SELECT id, created_at,
         count(*) OVER (ORDER BY created_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n,
         count(*) OVER (ORDER BY created_at RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW) AS last_hour,
         min(created_at) OVER (ORDER BY created_at RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW)
           AS earliest
  FROM payments),
  p AS (SELECT *, CAST({_PHASE['limit_per_hour']} AS INTEGER) AS limit_per_hour,
               CAST({_PHASE['phase']} AS INTEGER) AS phase FROM w)
SELECT id, {sq.utc('created_at')} AS created_at, n AS total_payments, phase, limit_per_hour, last_hour,
       last_hour < limit_per_hour AS open,
       CAST(CASE WHEN last_hour < limit_per_hour THEN 0
                 ELSE greatest(round((epoch_us(earliest) + 3600000000 - epoch_us(created_at)) / 1e6), 0) END
            AS BIGINT) AS retry_seconds
FROM p
"""

DAILY_LEDGER_BY_PHASE_SQL = f"""
SELECT {sq.day('created_at')} AS day, phase, count(*) AS payments, CAST(sum(amount_cents) AS BIGINT) AS amount_cents,
       count(*) FILTER (WHERE lower(currency) = 'usd') AS usd_rows
FROM payments GROUP BY 1, 2
"""

GATE_CLOSED_HOURS_SQL = f"""
WITH t AS ({GATE_TIMELINE_SQL})
SELECT CAST(created_at AS DATE) AS day, count(*) AS payments, count(*) FILTER (WHERE NOT open) AS closed_after,
       max(last_hour) AS peak_last_hour,
       count(DISTINCT CASE WHEN NOT open THEN date_trunc('hour', created_at) END) AS closed_hours
FROM t GROUP BY 1
"""

GATE_AT_CHECKOUT_REQUESTS_SQL = f"""
WITH r AS (SELECT seq, ts FROM public_requests WHERE route = 'create_checkout'),
     w AS (SELECT r.seq, r.ts,
                  (SELECT count(*) FROM payments p WHERE p.created_at <= r.ts) AS n,
                  (SELECT count(*) FROM payments p
                   WHERE p.created_at >= r.ts - INTERVAL 60 MINUTE AND p.created_at <= r.ts) AS last_hour,
                  (SELECT min(p.created_at) FROM payments p
                   WHERE p.created_at >= r.ts - INTERVAL 60 MINUTE AND p.created_at <= r.ts) AS earliest
           FROM r),
     p AS (SELECT *, CAST({_PHASE['limit_per_hour']} AS INTEGER) AS limit_per_hour,
                  CAST({_PHASE['phase']} AS INTEGER) AS phase FROM w)
SELECT seq, {sq.utc('ts')} AS ts, n AS total_payments, phase, limit_per_hour, last_hour,
       last_hour < limit_per_hour AS open,
       CAST(CASE WHEN last_hour < limit_per_hour THEN 0
                 ELSE greatest(round((epoch_us(earliest) + 3600000000 - epoch_us(ts)) / 1e6), 0) END
            AS BIGINT) AS retry_seconds
FROM p
"""
