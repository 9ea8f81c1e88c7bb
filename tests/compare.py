"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCES = ["tracking_events", "product_crawl", "ip_geo", "currency_rates"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 17):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f) or f == 0.0:
            return 0.0 if f == 0.0 else "nan"
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):  # a Spark struct (a tuple subclass): compare by field name, as DuckDB's dicts
        return norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(records) -> list:
    rows = [tuple(norm(x) for x in r) for r in records]
    return sorted(rows, key=lambda r: repr(tuple(norm(x, 6) for x in r)))


def close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(spark_rows, duck_rows, name: str) -> None:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    assert len(a) == len(b), f"{name}: {len(a)} Spark rows vs {len(b)} reference rows"
    diff = [(x, y) for x, y in zip(a, b) if not close(x, y)]
    assert not diff, f"{name}: first differences {diff[:3]}"
