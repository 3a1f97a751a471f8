"""Approximate answers stay within their stated error against exact DuckDB answers."""

import math
import os

import pytest

from tests.compare import duck
from tradetally import jobs, sqlspec


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_trade_ids_within_two_percent(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    exact = {(f, d): (n, k) for f, d, n, k in duck(root).execute("""
        SELECT feed, CAST(ingested_at AS DATE), count(*), count(DISTINCT trade_id) FROM (
            SELECT 'broker' AS feed, * FROM broker_trades
            UNION ALL SELECT 'exchange', * FROM exchange_trades)
        WHERE ingested_at IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = {(r["feed"], r["load_date"]): (r["row_count"], r["distinct_trade_ids"])
           for r in jobs.approx_distinct_trades_by_day(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (rows, distinct) in exact.items():
        assert got[key][0] == rows
        assert abs(got[key][1] - distinct) <= 0.02 * distinct, (key, got[key], distinct)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    con = duck(root)
    diffs = {}
    for prio, d in con.execute("WITH " + sqlspec.STAGED.strip() + ",\n" + sqlspec.REPORT.strip()
                               + """
            SELECT priority, difference FROM break_report
            WHERE break_type IN ('PRICE_MISMATCH', 'PRICE_AND_QTY_MISMATCH')""").fetchall():
        diffs.setdefault(prio, []).append(d)
    rows = {r["priority"]: r for r in jobs.break_amount_quantiles(spark, root).collect()}
    assert set(rows) == set(diffs)
    for prio, values in diffs.items():
        values.sort()
        n = len(values)
        assert rows[prio]["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == rows[prio][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (prio, col)
