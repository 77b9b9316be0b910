"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def normalize_value(value, digits=9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize_value(v, digits) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return normalize_value(value.item(), digits)
    return value


def rows_of(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(normalize_value(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(sql, tables_dir, tables, columns, views=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    for name, body in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {body}")
    result = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})").fetchall()
    return Counter(tuple(normalize_value(v) for v in row) for row in result)


def assert_same_rows(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
