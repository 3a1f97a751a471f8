"""Counts over the reconciliation: the summary, breakdowns and the digest.

Counts are sums of pair weights from the single feed join, so no listing is
expanded to be counted. Every grouped count is a partial (map-side) aggregate
followed by a small final one; a skewed symbol is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradetally.config import (
    BROKER, CATEGORY_MISMATCH, CATEGORY_MISSING, DEFAULT_CONFIG, EXCHANGE, MATCHED, PRICE_AND_QTY_MISMATCH,
    PRICE_MISMATCH, ReconConfig,
)
from tradetally.functions.arithmetic import hundredths_to_rate, rate_hundredths
from tradetally.functions.rules import (
    alert_level, classify_priority, priority_order, recon_status,
)
from tradetally.operators.matching import COUNT_KEYS, reconcile_pairs
from tradetally.schemas import SUMMARY_COLUMNS


def _with_rate(df: DataFrame, config: ReconConfig) -> DataFrame:
    h = rate_hundredths("matched_count", "total_trades")
    return (df.withColumn("_rate_h", h)
            .withColumn("match_rate", hundredths_to_rate("_rate_h"))
            .withColumn("status", recon_status("_rate_h", config))
            .drop("_rate_h"))


def summary_from_counts(counts: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add total, rate and status to ``matched_count`` and ``total_breaks`` columns."""
    df = (counts.withColumn("matched_count", F.coalesce("matched_count", F.lit(0)).cast("long"))
          .withColumn("total_breaks", F.coalesce("total_breaks", F.lit(0)).cast("long"))
          .withColumn("total_trades", F.col("matched_count") + F.col("total_breaks")))
    return _with_rate(df, config)


def pair_sums() -> list[Column]:
    """``matched_count`` and ``total_breaks`` as aggregates over reconciled pairs."""
    matched = F.col("outcome") == MATCHED
    return [F.sum(F.when(matched, F.col("weight"))).alias("matched_count"),
            F.sum(F.when(~matched, F.col("weight"))).alias("total_breaks")]


def counts_from_pairs(pairs: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row from reconciled pairs: matched, breaks and breaks per priority."""
    matched = F.col("outcome") == MATCHED
    missing = F.col("b_copies").isNull() | F.col("e_copies").isNull()
    diff = F.abs(F.col("b_price") - F.col("e_price")).cast("decimal(11,2)")
    priority = F.when(missing, F.lit("HIGH")).otherwise(classify_priority(diff, config))

    def breaks_of(p: str):
        return F.coalesce(F.sum(F.when(~matched & (priority == p), F.col("weight"))),
                          F.lit(0)).cast("long").alias(f"{p.lower()}_count")

    return pairs.agg(
        *pair_sums(),
        *[breaks_of(p) for p in ("HIGH", "MEDIUM", "LOW")],
    )


def pair_counts(b: DataFrame, e: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: matched pairs, breaks and breaks per priority of the staged feeds.

    Copies are collapsed on (trade_id, price, quantity) only, the narrowest
    key that decides both the outcome and the priority.
    """
    return counts_from_pairs(reconcile_pairs(b, e, keys=COUNT_KEYS), config)


def match_counts(b: DataFrame, e: DataFrame) -> DataFrame:
    """One row: matched pairs and breaks of the staged feeds, counted without forming pairs.

    A trade with rows on both sides has as many pairs as the product of their
    numbers; those that share price and quantity match, the others are breaks. The
    feeds may carry ``copies``, the number of rows that each row stands for.
    """
    def rows(feed: DataFrame, source: str) -> DataFrame:
        copies = F.col("copies") if "copies" in feed.columns else F.lit(1).cast("long")
        return feed.select("trade_id", *COUNT_KEYS, copies.alias("copies"), F.lit(source).alias("source"))

    def copies_of(source: str, window: WindowSpec) -> Column:
        return F.sum(F.when(F.col("source") == source, F.col("copies")).otherwise(0)).over(window)

    # Windows whose keys begin alike share one sort, which takes less memory than a table of all trades.
    versions, trades = Window.partitionBy("trade_id", *COUNT_KEYS), Window.partitionBy("trade_id")
    counted = (rows(b, BROKER).unionByName(rows(e, EXCHANGE))
               .select("trade_id", "source", "copies", copies_of(EXCHANGE, versions).alias("equal"))
               .select("source", "copies", "equal", copies_of(BROKER, trades).alias("b"),
                       copies_of(EXCHANGE, trades).alias("e")))
    # Each pair is counted at its broker row.
    in_pair = (F.col("source") == BROKER) & (F.col("e") > 0)
    one_sided = (F.col("b") == 0) | (F.col("e") == 0)
    return counted.agg(
        F.sum(F.when(in_pair, F.col("copies") * F.col("equal")).otherwise(0)).alias("matched_count"),
        F.sum(F.when(one_sided, F.col("copies"))
              .when(in_pair, F.col("copies") * (F.col("e") - F.col("equal"))).otherwise(0)).alias("total_breaks"))


def reconciliation_summary(b: DataFrame, e: DataFrame, as_of: dt.datetime,
                           config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: matched count, breaks, total, match rate to 2 decimals and status.

    The summary covers the whole staged history; ``as_of`` only dates it.
    With no trades the rate is NULL and the status CRITICAL.
    """
    counts = match_counts(b, e).withColumn("summary_date", F.lit(as_of.date()))
    return summary_from_counts(counts, config).select(*SUMMARY_COLUMNS)


def summary_by_trade_date(b: DataFrame, e: DataFrame,
                          config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Match statistics per trade date.

    A matched pair or a mismatch is dated by the broker row's trade time, a
    missing row by its own.
    """
    return summary_by_trade_date_from_pairs(
        reconcile_pairs(b, e, keys=("traded_at",) + COUNT_KEYS), config)


def summary_by_trade_date_from_pairs(pairs: DataFrame,
                                     config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per trade date counts from pairs carrying ``traded_at``, ``price``, ``quantity``."""
    day = F.to_date(F.coalesce("b_traded_at", "e_traded_at"))
    matched = F.col("outcome") == MATCHED
    counts = (pairs.groupBy(day.alias("traded_date"))
              .agg(F.sum(F.when(matched, F.col("weight"))).alias("matched_count"),
                   F.sum(F.when(~matched, F.col("weight"))).alias("total_breaks")))
    cols = ["traded_date"] + SUMMARY_COLUMNS[1:]
    return summary_from_counts(counts, config).select(*cols)


def breaks_by_priority(report: DataFrame) -> DataFrame:
    """Break count per priority present, in rank order."""
    return (_weighted(report).groupBy("priority")
            .agg(F.sum("weight").cast("long").alias("break_count"))
            .select("priority", priority_order("priority").alias("priority_order"),
                    "break_count").orderBy("priority_order"))


def breaks_by_type(report: DataFrame) -> DataFrame:
    """Break count per break type present, largest first."""
    return (_weighted(report).groupBy("break_type")
            .agg(F.sum("weight").cast("long").alias("break_count"))
            .orderBy(F.desc("break_count"), "break_type"))


def breaks_by_symbol(report: DataFrame, instruments: DataFrame) -> DataFrame:
    """Break counts per symbol with the instrument name (NULL if not listed).

    Counts are aggregated first (a hot symbol is combined map-side); the join
    with the instrument list is then one row per symbol on each side, and the
    planner broadcasts whichever side its size statistics show to be small.
    """
    r = _weighted(report)
    counts = r.groupBy("symbol").agg(
        F.sum("weight").cast("long").alias("total_breaks"),
        F.sum(F.when(F.col("priority") == "HIGH", F.col("weight")).otherwise(0))
        .cast("long").alias("high_count"),
        F.sum(F.when(F.col("break_category") == CATEGORY_MISMATCH, F.col("weight"))
              .otherwise(0)).cast("long").alias("mismatch_count"),
        F.sum(F.when(F.col("break_category") == CATEGORY_MISSING, F.col("weight"))
              .otherwise(0)).cast("long").alias("missing_count"),
    )
    names = instruments.select("symbol", "instrument_name").dropDuplicates(["symbol"])
    return (counts.join(names, "symbol", "left")
            .select("symbol", "instrument_name", "total_breaks", "high_count",
                    "mismatch_count", "missing_count"))


def daily_break_counts(report: DataFrame) -> DataFrame:
    """Break count per trade date and break type."""
    return (_weighted(report)
            .groupBy(F.to_date("traded_at").alias("traded_date"), "break_type")
            .agg(F.sum("weight").cast("long").alias("break_count")))


def break_amount_quantiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of price differences per priority.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a large priority group is never gathered in one task.
    The default accuracy bounds the rank error at 1/accuracy of the group.
    """
    r = report.filter(F.col("break_type").isin(PRICE_MISMATCH, PRICE_AND_QTY_MISMATCH))
    q = F.percentile_approx("difference", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("priority")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("priority", "n",
                    F.col("_q")[0].cast("decimal(11,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(11,2)").alias("p90"),
                    F.col("_q")[2].cast("decimal(11,2)").alias("p99")))


def _weighted(report: DataFrame) -> DataFrame:
    if "weight" in report.columns:
        return report
    return report.withColumn("weight", F.lit(1).cast("long"))


def priority_counts(report: DataFrame) -> DataFrame:
    """One row: HIGH, MEDIUM and LOW break counts, 0 when absent."""
    r = _weighted(report)
    return r.agg(*[
        F.coalesce(F.sum(F.when(F.col("priority") == p, F.col("weight"))), F.lit(0))
        .cast("long").alias(f"{p.lower()}_count") for p in ("HIGH", "MEDIUM", "LOW")])


def _format_count(c) -> "F.Column":
    return F.format_number(F.col(c).cast("long"), 0)


def alert_digest(report: DataFrame, summary: DataFrame, as_of: dt.datetime,
                 config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row, always: date, rate, totals, per-priority counts, level and message.

    A missing summary counts as zero trades and breaks; a NULL rate reads
    ``n/a`` in the message.
    """
    cols = ["match_rate", "total_trades", "total_breaks"]
    latest = (latest_summary(summary) if "summary_date" in summary.columns
              else summary.limit(1)).select(*cols)
    counts = priority_counts(report)
    # Stack the two one-row inputs and fold them into one row.
    stacked = (latest.select(*cols, *[F.lit(None).cast("long").alias(c) for c in counts.columns])
               .unionByName(counts.select(*[F.lit(None).cast(latest.schema[c].dataType).alias(c)
                                            for c in cols], *counts.columns)))
    df = stacked.agg(
        F.max("match_rate").alias("match_rate"),
        F.coalesce(F.max("total_trades"), F.lit(0)).cast("long").alias("total_trades"),
        F.coalesce(F.max("total_breaks"), F.lit(0)).cast("long").alias("total_breaks"),
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts.columns])
    return _digest(df, as_of, config)


def digest_from_counts(counts: DataFrame, as_of: dt.datetime,
                       config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The digest from one row of ``counts_from_pairs`` (a single pass over the join)."""
    summary = summary_from_counts(counts, config)
    return _digest(summary, as_of, config)


def _digest(df: DataFrame, as_of: dt.datetime, config: ReconConfig) -> DataFrame:
    day = as_of.date()
    level = alert_level("high_count", "total_breaks", config)
    rate_text = F.coalesce(F.concat(F.col("match_rate").cast("string"), F.lit("%")), F.lit("n/a"))
    message = F.concat(
        level, F.lit(" | Reconciliation "), F.lit(day.strftime("%Y-%m-%d")),
        F.lit(" | Match rate: "), rate_text,
        F.lit(" | Total trades: "), _format_count("total_trades"),
        F.lit(" | Total breaks: "), _format_count("total_breaks"),
        F.lit(" | HIGH: "), F.col("high_count").cast("string"),
        F.lit(" MEDIUM: "), F.col("medium_count").cast("string"),
        F.lit(" LOW: "), F.col("low_count").cast("string"))
    return df.select(F.lit(day).alias("digest_date"), "match_rate", "total_trades",
                     "total_breaks", "high_count", "medium_count", "low_count",
                     level.alias("alert_level"), message.alias("message"))


def latest_summary(summaries: DataFrame) -> DataFrame:
    """The summary row with the greatest date (top 1, no full sort)."""
    return summaries.orderBy(F.col("summary_date").desc_nulls_last()).limit(1)


def filter_options(report: DataFrame, columns=("break_type", "symbol")) -> DataFrame:
    """Distinct non-NULL values of the filter columns, as (column_name, value) rows."""
    long = report.select(*columns).unpivot([], list(columns), "column_name", "value")
    return long.filter(F.col("value").isNotNull()).distinct()
