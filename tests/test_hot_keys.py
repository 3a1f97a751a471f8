"""A trade id holding a large share of all rows is staged and matched like any other.

The input is the small table set plus one made-up trade id repeated in many
rows: verbatim copies, corrections in later loads and differing prices on
both feeds. Results must equal the cross-check SQL.
"""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duck, rows_of, sql_rows
from tradetally import jobs, sqlspec
from tradetally.schemas import TRADE_SCHEMA

HOT = "HOT-TRADE-0001"


def _hot_rows(load_days, copies, price_of):
    rows = []
    for i, day in enumerate(load_days):
        loaded = dt.datetime(2026, 3, 2 + day, 16, 30)
        for c in range(copies):
            rows.append((HOT, "WD", "BUY", 100 + (c % 3) * 100, D(price_of(i, c)),
                         dt.datetime(2026, 3, 2, 11, 0), loaded))
    return rows


@pytest.fixture(scope="module")
def hot_root(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="hot-keys-")
    for t in ("break_ledger", "break_actions", "instruments"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    broker_hot = _hot_rows([0, 1, 2], 400, lambda i, c: "20.00" if c % 2 else "20.50")
    exchange_hot = _hot_rows([0, 3], 300, lambda i, c: "20.00" if i else "21.75")
    for feed, extra in (("broker_trades", broker_hot), ("exchange_trades", exchange_hot)):
        base = spark.read.schema(TRADE_SCHEMA).parquet(os.path.join(src, f"{feed}.parquet"))
        out = base.unionByName(spark.createDataFrame(extra, TRADE_SCHEMA))
        tmp = os.path.join(root, f"_{feed}")
        out.coalesce(1).write.parquet(tmp)
        part = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
        shutil.move(os.path.join(tmp, part), os.path.join(root, f"{feed}.parquet"))
    return root


@pytest.mark.parametrize("name,build", [
    ("break_report", lambda t: t.report()),
    ("reconciliation_summary", lambda t: t.summary()),
    ("stage_broker_trades", lambda t: t.broker),
    ("stage_exchange_trades", lambda t: t.exchange),
])
def test_hot_trade_matches_sql(spark, hot_root, name, build):
    t = jobs.Tables(spark, hot_root)
    got = rows_of(build(t))
    want = sql_rows(duck(hot_root), getattr(sqlspec, name.upper() + "_SQL"))
    assert got == want, diff(got, want)


def test_copies_reach_the_matching_as_few_rows(spark, hot_root):
    rows = jobs.Tables(spark, hot_root).versions("broker").filter(F.col("trade_id") == HOT).collect()
    assert len(rows) == 6 and sum(row.copies for row in rows) == 400


def test_nightly_run_with_hot_key(spark, hot_root):
    from tradetally.plans import daily
    from tradetally.sources.store import TableStore

    t = jobs.Tables(spark, hot_root)
    store = TableStore(spark, tempfile.mkdtemp(prefix="hot-nightly-"))
    result = daily.run_end_of_day(t.inputs(), store, jobs.RUN_AS_OF)
    con = duck(hot_root)
    for name, df in (("reconciliation_summary", result.summary),
                     ("break_report", result.tables["break_report"]),
                     ("stage_broker_trades", result.tables["staged_broker"])):
        got, want = rows_of(df), sql_rows(con, getattr(sqlspec, name.upper() + "_SQL"))
        assert got == want, (name, diff(got, want))
