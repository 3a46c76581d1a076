"""Normalizing result rows so Spark and DuckDB output compare as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df, json_cols=()):
    out = []
    for r in df.collect():
        vals = [_norm(x) for x in r]
        out.append(tuple(_json(v) if c in json_cols else v for c, v in zip(df.columns, vals)))
    return out


def duck_rows(con, sql, json_cols=()):
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for r in rel.fetchall():
        vals = [_norm(x) for x in r]
        out.append(tuple(_json(v) if c in json_cols else v for c, v in zip(cols, vals)))
    return cols, out


def _json(v):
    return None if v is None else json.dumps(json.loads(v), sort_keys=True)


def diff(a, b, limit=5):
    """Rows only in ``a`` and only in ``b`` (as multisets)."""
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
