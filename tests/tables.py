"""Small hand-built tables with the stored schemas, for the tests."""

from __future__ import annotations

import datetime as dt

from memberflow.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def at(minutes: float = 0, seconds: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``name``'s schema; missing fields are null."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def member(i, **kw):
    base = dict(id=i, full_name=f"Member {i}", email=f"m{i}@example.com", phone="5550001",
                username=f"m{i}", password_hash="h", refid=f"REF{i}", referredby=None, referrals=0,
                is_admin=False, lang="es", country="MX", created_at=T0, reset_token=None,
                reset_token_expires=None)
    base.update(kw)
    return base


CATALOG = [
    dict(content_key="ebook_abundance", content_type="ebook", title_es="a", title_en="a", total_units=10,
         sort_order=10, is_active=True, created_at=T0, updated_at=T0),
    dict(content_key="truth_path", content_type="program", title_es="b", title_en="b", total_units=40,
         sort_order=20, is_active=True, created_at=T0, updated_at=T0),
]
