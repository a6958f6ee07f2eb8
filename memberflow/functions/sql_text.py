"""SQL text for the same column rules, used by the reference queries that
state query results in plain SQL (run by DuckDB in the tests)."""

from __future__ import annotations

# The JavaScript white-space class (see functions.text), in RE2 syntax.
WS_SQL = r"[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
AS_OF_SQL = "TIMESTAMPTZ '2025-12-01 00:00:00+00'"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_SQL}+|{WS_SQL}+$', '', 'g')"


def norm_email(x: str) -> str:
    return f"lower({trim(f'coalesce({x}, {chr(39)}{chr(39)})')})"


def utc(x: str) -> str:
    """A stored instant as a plain UTC timestamp."""
    return f"({x} AT TIME ZONE 'UTC')"


def day(x: str) -> str:
    return f"CAST({utc(x)} AS DATE)"
