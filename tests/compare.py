"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ("buyers", "merchants", "category_names", "products", "purchases", "order_lines",
                 "order_payments", "order_reviews", "zip_points", "product_updates",
                 "merchant_updates")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(spark_rows: list[tuple], duck_rows_: list[tuple]) -> None:
    assert len(spark_rows) == len(duck_rows_), (len(spark_rows), len(duck_rows_))
    for a, b in zip(spark_rows, duck_rows_):
        assert a == b, (a, b)
