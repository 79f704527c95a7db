"""Row comparison helpers for Spark results against DuckDB or hand values."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("ratings", "movies", "user_tags", "genome_tags", "genome_scores", "movie_counters")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return ("ts", v.timestamp())
        return ("ts", v.replace(tzinfo=dt.timezone.utc).timestamp())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        if a and a[0] == "ts" and b and b[0] == "ts":
            return abs(a[1] - b[1]) < 1e-3
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def normalise_rows(rows, ltz_columns=()):
    out = []
    for r in rows:
        vals = list(r)
        out.append(tuple(_norm(v) for v in vals))
    return out


def assert_same_rows(actual, expected, ordered=False, rel=1e-9, abs_=1e-9, context=""):
    a = normalise_rows(actual)
    e = normalise_rows(expected)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{context}: row {i} width {len(x)} != {len(y)}"
        assert all(_close(p, q, rel, abs_) for p, q in zip(x, y)), f"{context}: row {i}\n  got      {x}\n  expected {y}"
