"""Edge cases of matching, rates, SLA grading, landing and risk scoring on hand-built rows.

All trade ids, symbols, ledger rows and histories here are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tradetally.config import BROKER, EXCHANGE
from tradetally.operators import matching, ordering, quality, resolution, risk, staging, summaries, worklist
from tradetally.schemas import LEDGER_SCHEMA, TRADE_SCHEMA
from tradetally.sources.feeds import land_trades, read_trades

AS_OF = dt.datetime(2024, 2, 1)
T = dt.datetime(2024, 1, 31, 10, 0, 0)
LOAD = dt.datetime(2024, 1, 31, 17, 0, 0)


def trade(tid, symbol="PTT", side="BUY", qty=100, price="30.00", traded=T, loaded=LOAD):
    return (tid, symbol, side, qty, None if price is None else D(price), traded, loaded)


def staged(spark, rows, source):
    return staging.stage_trades(spark.createDataFrame(rows, TRADE_SCHEMA), source)


@pytest.fixture(scope="module")
def feeds(spark):
    broker = [trade("A01", " ptt ", "buy"), trade("A02"), trade("A03"), trade("A04"),
              trade("A05"), trade("A06"), trade("A07"), trade("A08"), trade("A09"),
              trade("A11", qty=0), trade("A12", price="0.00"), trade("A13"), trade(None)]
    exchange = [trade("A01"), trade("A02", "AOT", "SELL"), trade("A03", price="30.10"),
                trade("A04", price="30.11"), trade("A05", price="29.00"),
                trade("A06", price="31.01"), trade("A07", qty=9000),
                trade("A08", qty=200, price="30.50"), trade("A10", price="31.00"),
                trade("A11"), trade("A12", price="-1.00"), trade("A13", symbol=None)]
    return staged(spark, broker, BROKER), staged(spark, exchange, EXCHANGE)


def test_matching_outcomes(feeds):
    b, e = feeds
    rep = {r["trade_id"]: r for r in matching.break_report(b, e).collect()}
    expect = {
        "A03": ("PRICE_MISMATCH", "LOW", D("0.10")),
        "A04": ("PRICE_MISMATCH", "MEDIUM", D("0.11")),
        "A05": ("PRICE_MISMATCH", "MEDIUM", D("1.00")),
        "A06": ("PRICE_MISMATCH", "HIGH", D("1.01")),
        "A07": ("QTY_MISMATCH", "LOW", D("0.00")),
        "A08": ("PRICE_AND_QTY_MISMATCH", "MEDIUM", D("0.50")),
        "A09": ("MISSING_FROM_EXCHANGE", "HIGH", None),
        "A10": ("MISSING_FROM_BROKER", "HIGH", None),
        "A11": ("MISSING_FROM_BROKER", "HIGH", None),
        "A13": ("MISSING_FROM_EXCHANGE", "HIGH", None),
    }
    assert set(rep) == set(expect)
    for tid, (kind, prio, diff) in expect.items():
        assert (rep[tid]["break_type"], rep[tid]["priority"], rep[tid]["difference"]) == \
            (kind, prio, diff), tid
    assert rep["A10"]["broker_value"] == D("31.00") and rep["A10"]["exchange_value"] is None
    matched = {r["trade_id"] for r in matching.matched_trades(b, e).collect()}
    assert matched == {"A01", "A02"}
    s = summaries.reconciliation_summary(b, e, AS_OF).first()
    assert (s["total_trades"], s["matched_count"], s["total_breaks"], s["match_rate"],
            s["status"]) == (12, 2, 10, D("16.67"), "CRITICAL")
    digest = summaries.alert_digest(matching.break_report(b, e),
                                    summaries.reconciliation_summary(b, e, AS_OF), AS_OF).first()
    assert digest["alert_level"] == "Breaks Detected" and digest["high_count"] == 5
    assert "16.67%" in digest["message"] and "2024-02-01" in digest["message"]


def test_swapping_feeds_swaps_missing_types(feeds):
    b, e = feeds
    ex = {r["trade_id"] for r in matching.missing_from_exchange(b, e).collect()}
    br = {r["trade_id"] for r in matching.missing_from_broker(e, b).collect()}
    assert ex == br


def _summary_for(spark, matched, total):
    b = [trade(f"M{i}") for i in range(matched)] + \
        [trade(f"X{i}") for i in range(total - matched)]
    e = [trade(f"M{i}") for i in range(matched)]
    return summaries.reconciliation_summary(staged(spark, b, BROKER), staged(spark, e, EXCHANGE),
                                            AS_OF).first()


def test_rate_rounding_and_status(spark):
    s = _summary_for(spark, 19, 20)
    assert (s["match_rate"], s["status"]) == (D("95.00"), "WARNING")
    s = _summary_for(spark, 0, 0)
    assert (s["total_trades"], s["match_rate"], s["status"]) == (0, None, "CRITICAL")
    empty = spark.createDataFrame([], "match_rate decimal(5,2), total_trades bigint, "
                                      "total_breaks bigint, summary_date date")
    no_breaks = spark.createDataFrame([], "trade_id string, priority string")
    d = summaries.alert_digest(no_breaks, empty, AS_OF).first()
    assert d["alert_level"] == "All Clear" and "n/a" in d["message"]


def test_rate_rounds_half_away_from_zero_exactly(spark):
    from tradetally.functions.arithmetic import rate_hundredths
    df = spark.createDataFrame([(19799, 20000), (9899499999, 10**10), (1, 3), (2, 3)],
                               "m long, t long")
    got = [r[0] for r in df.select(rate_hundredths("m", "t")).collect()]
    assert got == [9900, 9899, 3333, 6667]


def test_duplicate_id_is_two_breaks(spark):
    b = staged(spark, [trade("D1"), trade("D1")], BROKER)
    e = staged(spark, [trade("OTHER")], EXCHANGE)
    rep = matching.break_report(b, e)
    assert rep.filter("trade_id = 'D1'").count() == 2
    assert quality.check_unique(b, "trade_id").first()["cnt"] == 2
    assert quality.check_duplicate_breaks(rep).first()["trade_id"] == "D1"


def _ledger_row(i, prio, status, age, duration):
    detected = None if age is None else AS_OF - age
    resolved = None if (duration is None or detected is None) else detected + duration
    return (i, f"S{i}", "PRICE_MISMATCH", prio, detected, resolved, None, None, status)


H = dt.timedelta(hours=1)
SLA_CASES = [
    ("HIGH", "RESOLVED", 10 * H, 4 * H, D("4.0"), 4, "MET"),
    ("HIGH", "RESOLVED", 10 * H, 4 * H + dt.timedelta(seconds=1), D("4.0"), 4, "BREACHED"),
    ("MEDIUM", "IN_PROGRESS", 24 * H, None, D("24.0"), 24, "ON_TRACK"),
    ("MEDIUM", "OPEN", 24 * H + dt.timedelta(minutes=1), None, D("24.0"), 24, "BREACHED"),
    ("LOW", "OPEN", dt.timedelta(minutes=15), None, D("0.3"), 72, "ON_TRACK"),
    ("HIGH", "RESOLVED", 1 * H, None, D("1.0"), 4, "BREACHED"),
    ("URGENT", "OPEN", 50 * H, None, D("50.0"), None, "ON_TRACK"),
    ("HIGH", "IN_PROGRESS", 10 * H, 1 * H, D("1.0"), 4, "BREACHED"),
    ("LOW", "OPEN", None, None, None, 72, "ON_TRACK"),
]


def test_sla_grading(spark):
    rows = [_ledger_row(i, p, s, a, d) for i, (p, s, a, d, *_) in enumerate(SLA_CASES)]
    led = spark.createDataFrame(rows, LEDGER_SCHEMA)
    got = {r["break_id"]: r for r in resolution.sla_report(led, AS_OF).collect()}
    for i, (_, _, _, _, hours, target, grade) in enumerate(SLA_CASES):
        assert (got[i]["hours_open"], got[i]["sla_target_hours"], got[i]["sla_status"]) == \
            (hours, target, grade), SLA_CASES[i]


def test_worklist_clock_keeps_running(spark):
    b = staged(spark, [trade("W1", price="30.00"), trade("W2")], BROKER)
    e = staged(spark, [trade("W1", price="35.00"), trade("W2", qty=300)], EXCHANGE)
    rep = matching.break_report(b, e)
    led = spark.createDataFrame([
        (1, "W1", "PRICE_MISMATCH", "HIGH", AS_OF - 10 * H, AS_OF - 6 * H, "ops1", "ok",
         "RESOLVED"),
        (2, "W2", "QTY_MISMATCH", "LOW", AS_OF - 72 * H, None, None, None, "OPEN")],
        LEDGER_SCHEMA)
    wl = {r["trade_id"]: r for r in worklist.break_worklist(rep, led, AS_OF).collect()}
    assert wl["W1"]["sla_remaining_hours"] == D("-6.0")
    assert wl["W2"]["sla_remaining_hours"] == D("0.0")
    kpis = worklist.worklist_kpis(worklist.break_worklist(rep, led, AS_OF)).first()
    assert (kpis["resolved"], kpis["breached"]) == (1, 1)


def test_landing_rules(spark):
    raw = spark.createDataFrame([
        trade("L1"), trade("L2" + "x" * 40), trade("L3", symbol="ABCDEFGHIJK"),
        trade("L4", side=" Buy "), trade("L5", side="SELL"), trade(None), trade("L6", qty=None)],
        TRADE_SCHEMA)
    landed, rejected = land_trades(raw, AS_OF)
    assert sorted(r["trade_id"] for r in landed.collect()) == ["L1", "L5"]
    reasons = {r["trade_id"]: r["reason"] for r in rejected.collect()}
    assert reasons["L3"] == "symbol too long" and reasons["L4"] == "side too long"
    assert reasons[None] == "null trade_id" and reasons["L6"] == "null quantity"
    assert {r["ingested_at"] for r in landed.collect()} == {AS_OF}


def test_incremental_load_cases(spark):
    t = dt.datetime(2024, 1, 30, 18)
    base = staged(spark, [trade("X1", loaded=t), trade("X2", loaded=t)], BROKER)

    def run(rows):
        raw = spark.createDataFrame(rows, TRADE_SCHEMA)
        out = staging.stage_trades(raw, BROKER, base)
        return sorted((r["trade_id"], str(r["price"])) for r in out.collect())

    later = t + H
    assert run([trade("X3", loaded=later)]) == [("X1", "30.00"), ("X2", "30.00"), ("X3", "30.00")]
    assert run([trade("X1", price="31.00", loaded=later)]) == [("X1", "31.00"), ("X2", "30.00")]
    for when in (t, t - H, None):
        assert run([trade("X3", loaded=when)]) == [("X1", "30.00"), ("X2", "30.00")]
    assert run([trade("X1", qty=0, loaded=later)]) == [("X1", "30.00"), ("X2", "30.00")]
    assert run([trade("X3", loaded=later), trade("X3", loaded=later)]) == \
        [("X1", "30.00"), ("X2", "30.00"), ("X3", "30.00"), ("X3", "30.00")]
    assert run([]) == [("X1", "30.00"), ("X2", "30.00")]
    empty = base.limit(0)
    out = staging.stage_trades(spark.createDataFrame([trade("X9", loaded=t - H)], TRADE_SCHEMA),
                               BROKER, empty)
    assert [r["trade_id"] for r in out.collect()] == ["X9"]


def test_breach_risk_held_out(spark):
    """Learned on one half of a made-up history, the scores rank the other half."""
    import random
    rnd = random.Random(3)
    rows, i = [], 0
    for prio, p_breach in (("HIGH", 0.8), ("LOW", 0.1)):
        for _ in range(200):
            target = 4 if prio == "HIGH" else 72
            took = target * (1.5 if rnd.random() < p_breach else 0.5)
            detected = AS_OF - dt.timedelta(hours=400 + rnd.random() * 100)
            rows.append((i, f"R{i}", "PRICE_MISMATCH", prio, detected,
                         detected + dt.timedelta(hours=took), "ops", "done", "RESOLVED"))
            i += 1
    rnd.shuffle(rows)
    train, held = rows[:200], rows[200:]
    fresh = [(r[0], r[1], r[2], r[3], AS_OF - dt.timedelta(minutes=30), None, None, None, "OPEN")
             for r in held]
    led = spark.createDataFrame(train + fresh, LEDGER_SCHEMA)
    scores = {r["break_id"]: float(r["breach_probability"])
              for r in risk.breach_risk_scores(led, AS_OF).collect()}
    truth = {r[0]: (r[5] - r[4]) > dt.timedelta(hours=4 if r[3] == "HIGH" else 72) for r in held}
    brier = sum((scores[k] - truth[k]) ** 2 for k in truth) / len(truth)
    base_rate = sum(truth.values()) / len(truth)
    brier_base = sum((base_rate - t) ** 2 for t in truth.values()) / len(truth)
    assert brier < brier_base * 0.7
    assert all(0.0 <= v <= 1.0 for v in scores.values())


def test_sparse_kinds_lean_on_their_target(spark):
    """A kind without history takes over what its SLA target and then all breaks show."""
    done = [(k, f"S{k}", "PRICE_MISMATCH", "HIGH" if k < 50 else "LOW", AS_OF - 900 * H,
             AS_OF - (890 if k < 50 else 899) * H, "ops", "done", "RESOLVED") for k in range(100)]
    fresh = [(900 + k, f"N{k}", "QTY_MISMATCH", priority, AS_OF, None, None, None, "OPEN")
             for k, priority in enumerate(("HIGH", "LOW"))]
    rows = risk.breach_risk_scores(spark.createDataFrame(done + fresh, LEDGER_SCHEMA), AS_OF).collect()
    scores = {r["priority"]: float(r["breach_probability"]) for r in rows}
    assert scores["HIGH"] > 0.9 and scores["LOW"] < 0.1
    assert {r["history_size"] for r in rows} == {0}


def test_landing_quarantines_values_that_do_not_cast(spark):
    # Made-up text input, partly broken.
    rows = [("T1", "WD", "BUY", "100", "20.00", "2026-06-01 10:00:00"), ("T2", "WD", "BUY", "abc", "20.00", "2026-06-01 10:00:00"),
            ("T3", "WD", "BUY", "100", "dear", "2026-06-01 10:00:00"), ("T4", "WD", "BUY", "100", "20.00", "yesterday"),
            ("T5", "WD", "BUY", None, "20.00", "2026-06-01 10:00:00")]
    raw = spark.createDataFrame(rows, "trade_id string, symbol string, side string, quantity string, price string, traded_at string")
    landed, rejected = land_trades(raw, AS_OF)
    assert [r["trade_id"] for r in landed.collect()] == ["T1"]
    assert {r["trade_id"]: r["reason"] for r in rejected.collect()} == {
        "T2": "invalid quantity", "T3": "invalid price", "T4": "invalid traded_at", "T5": "null quantity"}


@pytest.mark.parametrize("column,kind", [
    ("traded_at", "date"), ("ingested_at", "timestamp"), ("quantity", "smallint"), ("price", "decimal(8,2)")])
def test_feed_of_another_type_is_refused(spark, tmp_path, column, kind):
    rows = spark.createDataFrame([trade("L1")], TRADE_SCHEMA)
    rows.withColumn(column, rows[column].cast(kind)).write.parquet(str(tmp_path / "feed"))
    with pytest.raises(ValueError, match=column):
        read_trades(spark, str(tmp_path / "feed"))


def test_one_file_of_another_type_among_many_is_noticed(spark, tmp_path):
    rows = spark.createDataFrame([], TRADE_SCHEMA)
    for _ in range(3):
        rows.write.mode("append").parquet(str(tmp_path / "feed"))
    assert read_trades(spark, str(tmp_path / "feed")).schema == TRADE_SCHEMA
    rows.withColumn("quantity", rows.quantity.cast("long")).write.mode("append").parquet(str(tmp_path / "feed"))
    with pytest.raises(ValueError, match="differ"):
        read_trades(spark, str(tmp_path / "feed"))


def test_many_versions_of_a_trade_are_counted_without_pairs(spark):
    from pyspark.sql import functions as F
    side = spark.range(20_000).select(F.lit("V1").alias("trade_id"), (F.col("id") / 100).cast("decimal(10,2)").alias("price"),
                                      F.lit(100).alias("quantity"))
    row = summaries.reconciliation_summary(side, side, AS_OF).first()
    assert (row["matched_count"], row["total_breaks"]) == (20_000, 20_000 ** 2 - 20_000)


def test_breakdowns_come_in_order(spark, data_root):
    import os
    from tradetally import jobs
    root = os.path.join(data_root, "sf0.001")
    assert [r["priority_order"] for r in jobs.breaks_by_priority(spark, root).collect()] == [1, 2, 3]
    types = [(-r["break_count"], r["break_type"]) for r in jobs.breaks_by_type(spark, root).collect()]
    assert len(types) > 2 and types == sorted(types)


def test_materialize_view_and_table(spark):
    import tempfile
    from tradetally.sources.sinks import materialize
    from tradetally.sources.store import TableStore
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert materialize(df, "made_up_view", "view").count() == 2
    store = TableStore(spark, tempfile.mkdtemp(prefix="materialize-"))
    first = materialize(df, "t", "table", store).collect()
    second = materialize(df.filter("k = 1"), "t", "table", store).collect()
    assert len(first) == 2 and len(second) == 1 and store.versions("t") == [1, 2]


def test_late_pages_continue_the_early_ones(spark, monkeypatch):
    rows = spark.range(1000).selectExpr("id", "id % 7 AS kind").repartition(5)
    order = [F.desc("kind"), F.asc("id")]
    want = [[tuple(row) for row in ordering.paginate(rows, order, page, 30).collect()] for page in (1, 20, 34, 35)]
    assert [len(page) for page in want] == [30, 30, 10, 0]
    monkeypatch.setattr(ordering, "MOST_GATHERED", 50)
    assert [[tuple(row) for row in ordering.paginate(rows, order, page, 30).collect()]
            for page in (1, 20, 34, 35)] == want
