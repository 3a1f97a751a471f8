"""Monitoring of the raw feeds as landed: lateness, re-sends and load volumes.

These read raw rows of both feeds, invalid ones included. Every result is a
grouped count keyed by feed and a small second key, or by trade, and uses
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_feeds(feeds: dict[str, DataFrame], *columns: str) -> DataFrame:
    """Union of raw feeds with a ``feed`` column, keeping only ``columns``."""
    out = None
    for name, df in feeds.items():
        one = df.select(F.lit(name).alias("feed"), *columns)
        out = one if out is None else out.unionByName(one)
    return out


def late_arrivals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Row counts per feed and whole days between trade date and load date (>= 1)."""
    rows = tagged_feeds(feeds, "traded_at", "ingested_at")
    lag = F.date_diff(F.to_date("ingested_at"), F.to_date("traded_at"))
    return (rows.filter(F.col("traded_at").isNotNull() & F.col("ingested_at").isNotNull())
            .select("feed", lag.cast("int").alias("lag_days"))
            .filter(F.col("lag_days") >= 1)
            .groupBy("feed", "lag_days").agg(F.count(F.lit(1)).alias("row_count")))


def trade_corrections(feeds: dict[str, DataFrame]) -> DataFrame:
    """Trades sent in more than one load of a feed, and whether price or quantity changed.

    More than one distinct non-NULL value is the same as least != greatest.
    The loads of one trade are counted as the size of its set of load times:
    the set is bounded by the number of loads (not rows), merges map-side, and
    needs one shuffle instead of the two of a distinct count.
    """
    rows = (tagged_feeds(feeds, "trade_id", "ingested_at", "price", "quantity")
            .filter(F.col("trade_id").isNotNull() & F.col("ingested_at").isNotNull()))
    per_trade = rows.groupBy("feed", "trade_id").agg(
        F.size(F.collect_set("ingested_at")).cast("long").alias("loads"),
        F.min("ingested_at").alias("first_loaded_at"),
        F.max("ingested_at").alias("last_loaded_at"),
        F.coalesce(F.min("price") != F.max("price"), F.lit(False)).alias("price_changed"),
        F.coalesce(F.min("quantity") != F.max("quantity"), F.lit(False))
        .alias("quantity_changed"),
    )
    return per_trade.filter(F.col("loads") >= 2)


def approx_distinct_trades_by_day(feeds: dict[str, DataFrame], lg_k: int = 16) -> DataFrame:
    """Per feed and load date: exact row count and approximate distinct trade ids.

    Each task builds a HyperLogLog sketch per group (``hll_sketch_agg``, 2^lg_k
    buckets, about 0.4% standard error at lg_k=16, exact while a group is
    small) and only the sketches are shuffled and merged, so the cost does not
    grow with the number of distinct ids.
    """
    rows = (tagged_feeds(feeds, "trade_id", "ingested_at")
            .filter(F.col("ingested_at").isNotNull()))
    return (rows.groupBy("feed", F.to_date("ingested_at").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("trade_id", lg_k))
                 .alias("distinct_trade_ids")))
