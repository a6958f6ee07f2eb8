"""Price phases of the sales gate.

A phase applies to an all-time payment count n: the first phase whose cap is
set and above n, else the last phase. With the site's caps (7, 2, 2, none),
0-6 payments give phase 1 and 7 or more give phase 4.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Phase(NamedTuple):
    phase: int
    limit_per_hour: int
    price: Decimal
    reward: Decimal
    cap: int | None


# The site's phases: (phase, payments per hour, price, reward, count cap).
DEFAULT_PHASES = (
    Phase(1, 4, Decimal("497.00"), Decimal("177.30"), 7),
    Phase(2, 2, Decimal("777.00"), Decimal("177.30"), 2),
    Phase(3, 2, Decimal("1270.00"), Decimal("250.00"), 2),
    Phase(4, 2, Decimal("1970.00"), Decimal("447.00"), None),
)

GATE_WINDOW_SECONDS = 3600


def _pick(n: Column, phases, field: str, cast: str) -> Column:
    out = None
    for p in phases[:-1]:
        if p.cap is None:
            continue
        value = F.lit(getattr(p, field)).cast(cast)
        out = F.when(n < F.lit(p.cap), value) if out is None else out.when(n < F.lit(p.cap), value)
    last = F.lit(getattr(phases[-1], field)).cast(cast)
    return last if out is None else out.otherwise(last)


def phase_columns(n, phases=DEFAULT_PHASES) -> dict[str, Column]:
    """phase, limit_per_hour, price and reward for a count column."""
    n = F.col(n) if isinstance(n, str) else n
    return {
        "phase": _pick(n, phases, "phase", "int"),
        "limit_per_hour": _pick(n, phases, "limit_per_hour", "int"),
        "price": _pick(n, phases, "price", "decimal(10,2)"),
        "reward": _pick(n, phases, "reward", "decimal(10,2)"),
    }


def phase_case_sql(n: str, field: str, phases=DEFAULT_PHASES) -> str:
    """The same rule as SQL text, for reference queries."""
    parts = [f"WHEN {n} < {p.cap} THEN {getattr(p, field)}" for p in phases[:-1] if p.cap is not None]
    return "CASE " + " ".join(parts) + f" ELSE {getattr(phases[-1], field)} END"
