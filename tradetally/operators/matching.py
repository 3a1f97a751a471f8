"""Matching of the staged broker feed ``b`` against the staged exchange feed ``e``.

All outcomes come from one full outer join on ``trade_id``:

* a pair with equal price and quantity is MATCHED (symbol, side and time are
  not compared);
* a pair whose price or quantity differs is a mismatch break;
* a row whose trade_id is absent on the other side is a missing break.

Identical rows are first collapsed into one row with a copy count, so that a
trade sent many times never multiplies into a quadratic number of join rows:
a pair carries ``weight = copies_b * copies_e``, counts are sums of weights,
and listings expand each row ``weight`` times. Both inputs arrive
hash-partitioned on ``trade_id`` from staging, so neither the collapse nor the
join adds an exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.config import (
    CATEGORY_MISMATCH, CATEGORY_MISSING, DEFAULT_CONFIG, MATCHED, MISSING_FROM_BROKER,
    MISSING_FROM_EXCHANGE, ReconConfig,
)
from tradetally.functions.arithmetic import idiv
from tradetally.functions.rules import classify_break, classify_priority, priority_order
from tradetally.schemas import REPORT_COLUMNS

DETAIL_KEYS = ("symbol", "side", "traded_at", "price", "quantity")
COUNT_KEYS = ("price", "quantity")


def _collapse(df: DataFrame, prefix: str, keys) -> DataFrame:
    copies = F.sum("copies") if "copies" in df.columns else F.count(F.lit(1))
    agg = df.groupBy("trade_id", *keys).agg(copies.alias("copies"))
    return agg.select("trade_id", *[F.col(k).alias(prefix + k) for k in keys],
                      F.col("copies").alias(prefix + "copies"))


def pair_outcome() -> Column:
    """MATCHED or the break type of a joined pair; a side without ``copies`` is absent."""
    agree = (F.col("b_price") == F.col("e_price")) & (F.col("b_quantity") == F.col("e_quantity"))
    return (F.when(F.col("e_copies").isNull(), F.lit(MISSING_FROM_EXCHANGE))
            .when(F.col("b_copies").isNull(), F.lit(MISSING_FROM_BROKER))
            .when(agree, F.lit(MATCHED))
            .otherwise(classify_break("b_price", "e_price", "b_quantity", "e_quantity")))


def pair_priority(config: ReconConfig = DEFAULT_CONFIG) -> Column:
    """Priority of a pair that is a break: HIGH if one-sided, else by price difference."""
    missing = F.col("b_copies").isNull() | F.col("e_copies").isNull()
    diff = F.abs(F.col("b_price") - F.col("e_price")).cast("decimal(11,2)")
    return F.when(missing, F.lit("HIGH")).otherwise(classify_priority(diff, config))


def reconcile_pairs(b: DataFrame, e: DataFrame, keys=DETAIL_KEYS) -> DataFrame:
    """The single join of the two feeds, one row per distinct pair or one-sided row.

    The feeds may carry ``copies``, the number of rows that each row stands for.
    Columns: ``trade_id``, ``b_<key>`` and ``e_<key>`` for each of ``keys``,
    ``outcome`` (MATCHED or a break type) and ``weight`` (rows it stands for).
    """
    bc = _collapse(b, "b_", keys)
    ec = _collapse(e, "e_", keys)
    j = bc.join(ec, "trade_id", "full_outer")
    weight = (F.when(F.col("e_copies").isNull(), F.col("b_copies"))
              .when(F.col("b_copies").isNull(), F.col("e_copies"))
              .otherwise(F.col("b_copies") * F.col("e_copies")))
    return j.select("*", pair_outcome().alias("outcome"), weight.alias("weight"))


# Rows generated per chunk when a collapsed pair is expanded back into rows.
EXPAND_CHUNK = 100_000


def expand(df: DataFrame, weight: str = "weight", columns=None) -> DataFrame:
    """Repeat each row ``weight`` times (the rows a collapsed pair stands for).

    Rows are generated in two levels (chunks of ``EXPAND_CHUNK``, then rows
    within a chunk), so even a pair standing for billions of rows never
    builds a large array in memory. ``columns`` are the columns kept; by
    default all but the weight.
    """
    cols = columns or [c for c in df.columns if c != weight]
    w = F.col(weight)
    chunks = F.explode(F.sequence(F.lit(0).cast("long"), idiv(w - 1, F.lit(EXPAND_CHUNK))))
    in_chunk = F.least(F.lit(EXPAND_CHUNK).cast("long"),
                       F.col("_w") - F.col("_chunk") * EXPAND_CHUNK)
    return (df.select(*cols, w.alias("_w"), chunks.alias("_chunk"))
            .select(*cols, F.explode(F.array_repeat(F.lit(1), in_chunk.cast("int")))
                    .alias("_copy"))
            .select(*cols))


def report_projection(pairs: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Break-report columns (plus ``weight``) of the non-matched pairs."""
    missing_ex = F.col("outcome") == MISSING_FROM_EXCHANGE
    missing_br = F.col("outcome") == MISSING_FROM_BROKER
    missing = missing_ex | missing_br

    def pick(name: str) -> Column:
        return F.when(missing_br, F.col("e_" + name)).otherwise(F.col("b_" + name))

    diff = F.abs(F.col("b_price") - F.col("e_price")).cast("decimal(11,2)")
    priority = F.when(missing, F.lit("HIGH")).otherwise(classify_priority(diff, config))
    return pairs.select(
        "trade_id",
        pick("symbol").alias("symbol"),
        pick("side").alias("side"),
        pick("traded_at").alias("traded_at"),
        F.col("outcome").alias("break_type"),
        priority.alias("priority"),
        pick("price").alias("broker_value"),
        F.when(missing, F.lit(None)).otherwise(F.col("e_price")).cast("decimal(10,2)")
        .alias("exchange_value"),
        F.when(missing, F.lit(None)).otherwise(diff).cast("decimal(11,2)").alias("difference"),
        F.when(missing, F.lit(CATEGORY_MISSING)).otherwise(F.lit(CATEGORY_MISMATCH))
        .alias("break_category"),
        priority_order(priority).alias("priority_order"),
        "weight",
    )


def break_report(b: DataFrame, e: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every break between the staged feeds, in one shape.

    Mismatches show the broker's symbol, side and time, both prices and their
    absolute difference; missing trades show their own row's columns and price
    as ``broker_value`` (also for a trade missing from the broker). Priority is
    HIGH for missing trades and follows the price difference otherwise.
    """
    return report_from_pairs(reconcile_pairs(b, e), config)


def report_from_pairs(pairs: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The break report listing from reconciled pairs."""
    rep = report_projection(pairs.filter(F.col("outcome") != MATCHED), config)
    return expand(rep, columns=REPORT_COLUMNS)


def matched_trades(b: DataFrame, e: DataFrame) -> DataFrame:
    """Pairs equal on trade_id, price and quantity, with the broker's columns."""
    return matched_from_pairs(reconcile_pairs(b, e))


def matched_from_pairs(pairs: DataFrame) -> DataFrame:
    pairs = pairs.filter(F.col("outcome") == MATCHED)
    return expand(pairs.select(
        "trade_id", F.col("b_symbol").alias("symbol"), F.col("b_side").alias("side"),
        F.col("b_quantity").alias("quantity"), F.col("b_price").alias("price"),
        F.col("b_traded_at").alias("traded_at"), F.lit(MATCHED).alias("status"), "weight",
    ))


def mismatched_trades(b: DataFrame, e: DataFrame,
                      config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs on the same trade_id whose price or quantity differ, with both values."""
    return mismatched_from_pairs(reconcile_pairs(b, e), config)


def mismatched_from_pairs(pairs: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    pairs = pairs.filter(
        F.col("b_copies").isNotNull() & F.col("e_copies").isNotNull()
        & (F.col("outcome") != MATCHED))
    diff = F.abs(F.col("b_price") - F.col("e_price")).cast("decimal(11,2)")
    return expand(pairs.select(
        "trade_id", F.col("b_symbol").alias("symbol"), F.col("b_side").alias("side"),
        F.col("b_traded_at").alias("traded_at"),
        F.col("b_price").alias("broker_price"), F.col("b_quantity").alias("broker_qty"),
        F.col("e_price").alias("exchange_price"), F.col("e_quantity").alias("exchange_qty"),
        diff.alias("price_diff"),
        F.abs(F.col("b_quantity") - F.col("e_quantity")).cast("int").alias("qty_diff"),
        F.col("outcome").alias("break_type"),
        classify_priority(diff, config).alias("priority"), "weight",
    ))


MISSING_COLUMNS = ["trade_id", "symbol", "side", "quantity", "price", "traded_at",
                   "break_type", "priority"]


def _missing(present: DataFrame, other: DataFrame, break_type: str) -> DataFrame:
    ids = other.select("trade_id").distinct()
    return (present.join(ids, "trade_id", "left_anti")
            .select("trade_id", "symbol", "side", "quantity", "price", "traded_at",
                    F.lit(break_type).alias("break_type"), F.lit("HIGH").alias("priority")))


def missing_from_exchange(b: DataFrame, e: DataFrame) -> DataFrame:
    """Staged broker rows whose trade_id never occurs on the exchange side."""
    return _missing(b, e, MISSING_FROM_EXCHANGE)


def missing_from_broker(b: DataFrame, e: DataFrame) -> DataFrame:
    """Staged exchange rows whose trade_id never occurs on the broker side."""
    return _missing(e, b, MISSING_FROM_BROKER)


def missing_trades(b: DataFrame, e: DataFrame) -> DataFrame:
    """Both kinds of one-sided trade in one set, nothing deduplicated."""
    return missing_from_pairs(reconcile_pairs(b, e))


def missing_from_pairs(pairs: DataFrame) -> DataFrame:
    """One-sided rows of reconciled pairs, in the shape of ``missing_trades``."""
    return expand(missing_weighted(pairs))


def missing_weighted(pairs: DataFrame) -> DataFrame:
    """``missing_from_pairs`` with equal rows collapsed into a ``weight``."""
    one_sided = pairs.filter(F.col("b_copies").isNull() | F.col("e_copies").isNull())

    def pick(c: str) -> Column:
        return F.when(F.col("b_copies").isNull(), F.col("e_" + c)).otherwise(F.col("b_" + c))

    return one_sided.select(
        "trade_id", *[pick(c).alias(c) for c in ("symbol", "side", "quantity", "price",
                                                  "traded_at")],
        F.col("outcome").alias("break_type"), F.lit("HIGH").alias("priority"), "weight",
    )


def matched_attribute_conflicts(b: DataFrame, e: DataFrame) -> DataFrame:
    """Matched pairs whose two sides disagree on symbol or side (matching ignores both)."""
    return attribute_conflicts_from_pairs(reconcile_pairs(b, e))


def attribute_conflicts_from_pairs(pairs: DataFrame) -> DataFrame:
    pairs = pairs.filter(
        (F.col("outcome") == MATCHED)
        & ((F.col("b_symbol") != F.col("e_symbol")) | (F.col("b_side") != F.col("e_side"))))
    return expand(pairs.select(
        "trade_id", F.col("b_price").alias("price"), F.col("b_quantity").alias("quantity"),
        F.col("b_symbol").alias("broker_symbol"), F.col("e_symbol").alias("exchange_symbol"),
        F.col("b_side").alias("broker_side"), F.col("e_side").alias("exchange_side"), "weight",
    ))
