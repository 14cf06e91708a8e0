"""Comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shop_users", "shop_products", "shop_orders", "flat_orders", "users_transformed",
          "app_logs", "event_messages"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def sort_key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duck(tables_dir).execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(tables_dir, sql)
    got = spark_rows(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    if not ordered:
        got, expected = sorted(got, key=sort_key), sorted(expected, key=sort_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y)), (a, b)
            else:
                assert x == y, (a, b)
