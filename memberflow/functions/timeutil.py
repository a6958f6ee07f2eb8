"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from memberflow.functions.text import col_

DEFAULT_AS_OF = _dt.datetime(2025, 12, 1, tzinfo=_dt.timezone.utc)


def ts_literal(value: _dt.datetime | None = None) -> Column:
    """A timestamp literal for an instant (UTC when naive)."""
    value = value or DEFAULT_AS_OF
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_day(c) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(c)) / 86400).cast("int"))


def utc_hour_start(c) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(c)) / 3600) * 3600)


def micros(c) -> Column:
    return F.unix_micros(col_(c))


def plus_seconds(c, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(col_(c)) + F.lit(seconds * 1_000_000))


def floor_seconds_between(start, end) -> Column:
    """Whole seconds from start to end, floored."""
    diff = F.unix_micros(col_(end)) - F.unix_micros(col_(start))
    return F.floor(diff / F.lit(1_000_000)).cast("bigint")


def utc_week_start(c) -> Column:
    """Monday of the UTC calendar week holding a timestamp."""
    day = utc_day(c)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
