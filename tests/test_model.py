"""Staging and matching against a plain-Python model on random dirty feeds.

Hypothesis draws small feeds with NULLs, padded and lower-case codes, tabs,
invalid quantities and prices, repeated rows and several loads (all values
are made up for the test). The model stages and matches them row by row;
the Spark break report, summary and chunked expansion must agree with it.
"""

import collections
import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import rows_of
from tradetally.config import BROKER, EXCHANGE
from tradetally.operators import matching, staging, summaries
from tradetally.operators.matching import expand
from tradetally.schemas import TRADE_SCHEMA

AS_OF = dt.datetime(2024, 2, 1)
LOADS = [None, dt.datetime(2024, 1, 29, 17), dt.datetime(2024, 1, 30, 17),
         dt.datetime(2024, 1, 31, 17)]
TRADED = dt.datetime(2024, 1, 29, 11)

rows = st.tuples(
    st.sampled_from(["T1", "T2", "T3", "T4", "t1", None]),
    st.sampled_from(["PTT", " ptt ", "\tAOT", "", None]),
    st.sampled_from(["BUY", "sell", " Buy", "B", None]),
    st.sampled_from([None, -1, 0, 100, 200]),
    st.sampled_from([None, D("0.00"), D("30.00"), D("30.10"), D("31.20")]),
    st.just(TRADED),
    st.sampled_from(LOADS),
)
feeds = st.tuples(st.lists(rows, max_size=12), st.lists(rows, max_size=12))


def model_stage(raw):
    ok = [r for r in raw if r[0] is not None and r[1] is not None and r[3] is not None
          and r[3] > 0 and r[4] is not None and r[4] > 0 and r[6] is not None]
    norm = [(r[0], r[1].strip(" ").upper(), None if r[2] is None else r[2].strip(" ").upper(),
             r[3], r[4], r[5], r[6]) for r in ok]
    latest = {}
    for r in norm:
        latest[r[0]] = max(latest.get(r[0], r[6]), r[6])
    return [r for r in norm if r[6] == latest[r[0]]]


def model_report(b, e):
    out, matched = [], 0
    b_ids, e_ids = {r[0] for r in b}, {r[0] for r in e}
    for x in b:
        for y in e:
            if x[0] != y[0]:
                continue
            if x[4] == y[4] and x[3] == y[3]:
                matched += 1
                continue
            kind = ("PRICE_AND_QTY_MISMATCH" if x[4] != y[4] and x[3] != y[3]
                    else "PRICE_MISMATCH" if x[4] != y[4] else "QTY_MISMATCH")
            diff = abs(x[4] - y[4])
            prio = "HIGH" if diff > D("1.00") else "MEDIUM" if diff > D("0.10") else "LOW"
            out.append((x[0], x[1], x[2], x[5], kind, prio, x[4], y[4], diff, "PRICE/QTY",
                        {"HIGH": 1, "MEDIUM": 2, "LOW": 3}[prio]))
    for x in b:
        if x[0] not in e_ids:
            out.append((x[0], x[1], x[2], x[5], "MISSING_FROM_EXCHANGE", "HIGH", x[4], None,
                        None, "MISSING", 1))
    for y in e:
        if y[0] not in b_ids:
            out.append((y[0], y[1], y[2], y[5], "MISSING_FROM_BROKER", "HIGH", y[4], None,
                        None, "MISSING", 1))
    return out, matched


def _norm(rows_):
    return collections.Counter(
        tuple(v.normalize() if isinstance(v, D) else v for v in r) for r in rows_)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds)
def test_report_and_summary_match_model(spark, pair):
    b_raw, e_raw = pair
    b = staging.stage_trades(spark.createDataFrame(b_raw, TRADE_SCHEMA), BROKER)
    e = staging.stage_trades(spark.createDataFrame(e_raw, TRADE_SCHEMA), EXCHANGE)
    want_report, want_matched = model_report(model_stage(b_raw), model_stage(e_raw))
    assert rows_of(matching.break_report(b, e)) == _norm(want_report)
    s = summaries.reconciliation_summary(b, e, AS_OF).first()
    assert (s["matched_count"], s["total_breaks"]) == (want_matched, len(want_report))


def test_expansion_is_exact_across_chunks(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 250_001), ("d", 100_000)],
                               "k string, weight long")
    got = {r["k"]: r["n"] for r in expand(df).groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert got == {"a": 1, "b": 3, "c": 250_001, "d": 100_000}
