"""Pairs of one-sided trades, alerts across restarts, and planted patterns among breaks."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.test_streaming import _drop, _split_by_load
from tradetally import jobs
from tradetally.operators import assignment, matching, outcomes, pairing
from tradetally.sources.store import TableStore
from tradetally.streaming import stream_arrivals
from tradetally.streaming.arrival_stream import arrivals, overdue_trades

MISSING = "trade_id string, symbol string, side string, quantity int, price decimal(10,2), traded_at timestamp_ntz"


def settle_one_by_one(ours, theirs):
    """Go through all candidates from the best to the worst and take each trade once."""
    best = {}
    for x in ours:
        for y in theirs:
            apart = abs(x.traded_at - y.traded_at) / dt.timedelta(seconds=1)
            if (x.symbol, x.side) == (y.symbol, y.side) and apart <= 60 and (x.price == y.price or x.quantity == y.quantity):
                rank = abs(x.price - y.price), abs(x.quantity - y.quantity), apart
                key = x.trade_id, y.trade_id
                best[key] = min(best.get(key, rank), rank)
    pairs, used = set(), set()
    for rank, x, y in sorted((rank, *key) for key, rank in best.items()):
        if ("x", x) not in used and ("y", y) not in used:
            used |= {("x", x), ("y", y)}
            pairs.add((x, y, rank[0], rank[1], round(rank[2], 6)))
    return pairs


def _pairs(df):
    return {(*row[:4], float(row[4])) for row in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_missing_trades_pair_like_one_by_one(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    rows = jobs.missing_trades(spark, root).collect()
    ours, theirs = ([row for row in rows if row.break_type == kind] for kind in ("MISSING_FROM_EXCHANGE", "MISSING_FROM_BROKER"))
    found = jobs.pair_missing_trades(spark, root)
    assert _pairs(found) == settle_one_by_one(ours, theirs) and found.count() == len(_pairs(found))


def test_trades_that_wait_for_each_other(spark):
    pick, start = random.Random(2), dt.datetime(2026, 6, 1, 10)
    # Few values and times, so that most trades have many partners.
    feeds = [spark.createDataFrame(
        [(f"{side}{k}", "AAA", "BUY", pick.choice([100, 200, 300]), pick.choice([10, 11]),
          start + dt.timedelta(seconds=pick.randrange(150), microseconds=pick.randrange(3))) for k in range(40)] * 2,
        MISSING.replace("decimal(10,2)", "int")).withColumn("price", F.col("price").cast("decimal(10,2)")) for side in "be"]
    want = settle_one_by_one(*(feed.collect() for feed in feeds))
    assert _pairs(pairing.pair_missing_trades(*feeds)) == want and len(want) > 20
    assert pairing.pair_missing_trades(feeds[0], feeds[1].limit(0)).count() == 0


def test_alerts_survive_restarts_in_any_file_order(spark, data_root):
    root, work = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="alert-test-")
    store, landings, drops = TableStore(spark, os.path.join(work, "store")), [], []
    for seed, feed in enumerate(("broker", "exchange")):
        os.makedirs(parts := os.path.join(work, f"{feed}-parts"))
        os.makedirs(landing := os.path.join(work, feed))
        files = _split_by_load(spark, os.path.join(root, f"{feed}_trades.parquet"), parts)
        random.Random(seed).shuffle(files)
        landings.append(landing)
        drops.append([files[:30], files[30:]])
    for k in range(2):
        for landing, files in zip(landings, drops):
            _drop(files[k], landing)
        stream_arrivals(spark, *landings, store, os.path.join(work, "ckpt"), max_files_per_batch=20).awaitTermination()
    found = overdue_trades(arrivals(store).current(), jobs.RUN_AS_OF)
    assert rows_of(found) == rows_of(jobs.unmatched_after_delay(spark, root))
    # Swapping the feeds changes only where a trade is present.
    swapped = arrivals(store).current().select("trade_id", F.col("exchange_at").alias("broker_at"), F.col("broker_at").alias("exchange_at"))
    other = overdue_trades(swapped, jobs.RUN_AS_OF)
    assert rows_of(other.drop("present_in")) == rows_of(found.drop("present_in"))
    assert not set(map(tuple, other.select("trade_id", "present_in").collect())) & set(
        map(tuple, found.select("trade_id", "present_in").collect()))


def _feeds(spark, rows):
    """Both feeds with the same invented trades; ``wrong`` ones have another price on the exchange."""
    trades = spark.createDataFrame(rows, "trade_id string, symbol string, side string, traded_at timestamp_ntz, wrong boolean")
    broker = trades.select("*", F.lit(100).alias("quantity"), F.lit(5).cast("decimal(10,2)").alias("price"))
    return broker, broker.withColumn("price", F.when(F.col("wrong"), F.lit(7)).otherwise(F.lit(5)).cast("decimal(10,2)"))


def test_planted_driver_and_shift_are_found(spark):
    start = dt.datetime(2026, 6, 1, 9)
    # AAA breaks when sold at ten; BBB breaks more from the eleventh day on; CCC never changes.
    rows = [(f"{symbol}{day}-{k}", symbol, side := "SELL" if k % 2 else "BUY", start + dt.timedelta(days=day, hours=k % 3),
             (symbol == "AAA" and side == "SELL" and k % 3 == 1) or (symbol == "BBB" and day >= 10 and k % 4 == 0) or k == 5)
            for symbol in ("AAA", "BBB", "CCC") for day in range(20) for k in range(24)]
    pairs = matching.reconcile_pairs(*_feeds(spark, rows))
    instruments = spark.createDataFrame([("AAA", "MAIN"), ("BBB", "MAIN"), ("CCC", "GROWTH")], "symbol string, board string")
    found = outcomes.break_drivers(pairs, instruments).orderBy(F.desc("break_rate")).first()
    assert (found.symbol, found.side, found.trade_hour, found.board, found.break_rate) == ("AAA", "SELL", 10, None, 100)
    changes = {row.symbol: row for row in outcomes.break_rate_changes(pairs).collect()}
    assert changes["BBB"].changed and changes["BBB"].changed_on == dt.date(2026, 6, 11)
    assert not changes["AAA"].changed and not changes["CCC"].changed


def test_breaks_go_to_whoever_has_least_to_do(spark):
    loads, busy = {"ann": 5, "bob": 0, "Cat": 2, "dan": 2}, []
    for name, load in loads.items():
        busy += [(f"{name}{k}", name, "IN_PROGRESS") for k in range(load)] + [(f"{name}-done", name, "RESOLVED")]
    ledger = spark.createDataFrame(busy + [("t3", None, "OPEN"), ("x", "", "IN_PROGRESS")], "trade_id string, resolved_by string, status string")
    report = spark.createDataFrame([(f"t{k}", 1 + k % 3, dt.datetime(2026, 6, 1 + k % 7)) for k in range(30)] * 2,
                                   "trade_id string, priority_order int, traded_at timestamp_ntz")
    line = sorted((1 + k % 3, k % 7, f"t{k}") for k in range(30) if k != 3)
    want = []
    for position, (*_, trade) in enumerate(line, 1):
        name = min(loads, key=lambda name: (loads[name], name))
        loads[name] += 1
        want.append((position, trade, name, loads[name]))
    assert sorted(map(tuple, assignment.assign_breaks(report, ledger).collect())) == want
    assert assignment.assign_breaks(report, ledger.where("status = 'OPEN'")).count() == 0
