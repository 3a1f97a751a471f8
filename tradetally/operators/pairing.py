"""Pairing one-sided trades that look like one trade booked under two ids.

A broker trade without an exchange counterpart and an exchange trade without a broker
counterpart are alike if they agree on symbol, side, and price or quantity, and were
traded within a minute. Every trade may have several such partners but can be paired
once. Pairs that are the best choice of both their trades are settled, these trades
leave, and the rest choose again, which gives the same pairs as going through all
candidates from the best to the worst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.functions.arithmetic import idiv, micros_between
from tradetally.sources.store import store_root

MAX_SECONDS_APART = 60
_EPOCH = "1970-01-01 00:00:00"
_RANK = ["price_difference", "quantity_difference", "seconds_apart", "broker_trade_id", "exchange_trade_id"]


def _keyed(missing: DataFrame, prefix: str, nearby: tuple[int, ...]) -> DataFrame:
    """Distinct rows, once for each value that a like row may share and each minute it may lie in."""
    minute = idiv(micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), "traded_at"), F.lit(MAX_SECONDS_APART * 1_000_000))
    shared = F.explode(F.array(F.struct(F.col("price").cast("string").alias("price"), F.lit(None).cast("int").alias("quantity")),
                               F.struct(F.lit(None).cast("string").alias("price"), "quantity")))
    return (missing.select("trade_id", "symbol", "side", "quantity", "price", "traded_at").distinct()
            .withColumn("shared", shared).withColumn("minute", F.explode(F.array(*(minute + k for k in nearby))))
            .select("symbol", "side", F.coalesce("shared.price", F.lit("")).alias("shared_price"),
                    F.coalesce("shared.quantity", F.lit(-1)).alias("shared_quantity"), "minute",
                    *(F.col(name).alias(f"{prefix}_{name}") for name in ("trade_id", "price", "quantity", "traded_at"))))


def pairing_candidates(missing_from_exchange: DataFrame, missing_from_broker: DataFrame) -> DataFrame:
    """Every two trades with alike rows, with the differences of their best alike rows."""
    keys = ["symbol", "side", "shared_price", "shared_quantity", "minute"]
    both = _keyed(missing_from_exchange, "broker", (0,)).join(_keyed(missing_from_broker, "exchange", (-1, 0, 1)), keys)
    apart = F.abs(micros_between("broker_traded_at", "exchange_traded_at"))
    best = F.min(F.struct(
        F.abs(F.col("broker_price") - F.col("exchange_price")).cast("decimal(11,2)").alias("price_difference"),
        F.abs(F.col("broker_quantity") - F.col("exchange_quantity")).cast("int").alias("quantity_difference"),
        (apart.cast("decimal(14,0)") / F.lit(1_000_000)).cast("decimal(8,6)").alias("seconds_apart")))
    return (both.where(apart <= MAX_SECONDS_APART * 1_000_000)
            .groupBy("broker_trade_id", "exchange_trade_id").agg(best.alias("best"))
            .select("broker_trade_id", "exchange_trade_id", "best.*"))


def _chosen(candidates: DataFrame, side: str, rank: Column) -> DataFrame:
    return candidates.groupBy(side).agg(F.min(rank).alias("choice")).select("choice.*")


def settle_pairs(candidates: DataFrame) -> DataFrame:
    """The pairs that remain when the best candidate is settled again and again.

    A round settles every pair that both its trades prefer, so the number of rounds is
    the longest chain of trades that wait for each other, not the number of pairs.
    """
    store_root(candidates.sparkSession)
    rank, settled = F.struct(*_RANK), None
    left = candidates.select(*_RANK).checkpoint()
    while not left.isEmpty():
        mutual = _chosen(left, "broker_trade_id", rank).intersect(_chosen(left, "exchange_trade_id", rank)).checkpoint()
        settled = mutual if settled is None else settled.union(mutual)
        for side in ("broker_trade_id", "exchange_trade_id"):
            left = left.join(mutual.select(side), side, "left_anti")
        left = left.select(*_RANK).checkpoint()
    return left if settled is None else settled


def pair_missing_trades(missing_from_exchange: DataFrame, missing_from_broker: DataFrame) -> DataFrame:
    """One row per pair of trades that are probably one, with the differences between them."""
    return settle_pairs(pairing_candidates(missing_from_exchange, missing_from_broker)).select(
        "broker_trade_id", "exchange_trade_id", "price_difference", "quantity_difference", "seconds_apart")
