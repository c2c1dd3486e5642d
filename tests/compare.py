"""Comparison of a Spark result with a DuckDB result, with or without the order of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = (
    "shop_orders",
    "shop_customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "category_translation",
    "sellers",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')"
        )
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("", None)
    return ("s", v)


def _key(row):
    return tuple((k[0], round(k[1], 6)) if k[0] == "f" else k for k in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ ({columns}):\n spark  {a}\n duckdb {b}"


def check_against_sql(spark, query, sql: str, folder: str, ordered: bool = False):
    df = query(spark, folder)
    got = df.collect()
    con = duck(folder)
    want = con.execute(sql).fetchall()
    assert_same_rows(got, want, df.columns)
    if ordered:
        for place, (mine, other) in enumerate(zip(got, want)):
            assert all(_close(_norm(a), _norm(b)) for a, b in zip(mine, other)), f"row order differs at {place}: {mine}, {other}"
    return got
