"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ("broker_trades", "exchange_trades", "break_ledger", "break_actions", "instruments")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(left: collections.Counter, right: collections.Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return (f"spark rows {sum(left.values())}, sql rows {sum(right.values())}\n"
            f"only in spark: {only_l}\nonly in sql: {only_r}")
