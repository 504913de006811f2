"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

TABLES = ("feed_files", "card_lines", "hotel_invoice_lines", "hotel_expense_lines", "feed_text")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.0001"))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def diff(spark_rows, duck_rows, limit=10):
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck


def assert_same(df, con, sql, limit=10):
    s = rows_of_spark(df)
    d = rows_of_duck(con, sql)
    only_spark, only_duck = diff(s, d, limit)
    assert not only_spark and not only_duck, (
        f"{len(s)} spark rows vs {len(d)} duckdb rows\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )
