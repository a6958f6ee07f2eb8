"""Parsing of raw JSON bodies (request logs and payment webhooks).

Bodies are parsed once into a VARIANT column; fields are read from it by
path. A JSON string is returned as is, any other JSON value as its JSON
text, and an absent key or JSON null as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.functions.text import col_


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once per row. Spark copies the
    expression of a plain column into every filter and column that uses it, so a
    body would be parsed again for each; it doesn't do so across ``inline``."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def parse_body(c) -> Column:
    """VARIANT of a JSON text, null when the text is not JSON."""
    return F.try_parse_json(col_(c))


def json_kind(v) -> Column:
    """Top-level JSON kind: 'OBJECT', 'ARRAY', 'STRING', ... (null if not JSON)."""
    return F.regexp_extract(F.schema_of_variant(col_(v)), r"^([A-Z]+)", 1)


def field_text(v, path: str) -> Column:
    """A field as text: strings kept exactly, other values as JSON text.

    Fractional numbers are written as doubles ("777.0", "1.5"), the way a
    JSON parser that reads them as floating point writes them back.
    """
    text, t = F.try_variant_get(col_(v), path, "string"), field_type(v, path)
    # Only what starts like a number can be one; finding a field's type costs more than reading it.
    fractional = (text >= "-") & (text < ":") & (t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"))
    return F.when(fractional, F.try_variant_get(col_(v), path, "double").cast("string")).otherwise(text)


def field_type(v, path: str) -> Column:
    """The JSON type of a field ('STRING', 'BIGINT', 'DECIMAL(4,3)', 'VOID'...),
    null when the key is absent."""
    return F.schema_of_variant(F.variant_get(col_(v), path, "variant"))


def field_string_only(v, path: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(field_type(v, path) == "STRING", field_text(v, path))


def field_integer(v, path: str) -> Column:
    """The field as bigint when it is a JSON integer, else null."""
    t = field_type(v, path)
    return F.when(t == "BIGINT", F.try_variant_get(col_(v), path, "bigint"))
