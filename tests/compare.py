"""Run a plain-SQL statement in DuckDB over the test tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("geo_events", "cities", "raw_cities", "tz_shapes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _plain(v):
    """A value of either engine as plain Python data."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(map(_plain, v))
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return _plain(v.asDict(recursive=True)) if hasattr(v, "asDict") else v


def _close(a, b) -> bool:
    """Equal, but for the last digits of floating-point numbers."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    return a == b


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(actual, expected, label: str = ""):
    """Both hold the same rows in any order. Rows are lined up by everything but floating-point numbers, then by those."""

    def key(row):
        return [(x is None, str(x)) for x in row if not isinstance(x, float)], [x for x in row if isinstance(x, float)]

    a, e = (sorted(map(_plain, rows), key=key) for rows in (actual, expected))
    if len(a) != len(e) or not all(map(_close, a, e)):
        missing, extra = ([r for r in x if not any(_close(r, o) for o in y)][:5] for x, y in ((e, a), (a, e)))
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
