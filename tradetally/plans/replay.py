"""Replay of the daily runs: the summary each day's run would have published.

Replaying day by day would restage both feeds once per load day. Instead the
history is turned into a change log. For one trade, the staged state changes
only on days when one of its feeds loads a valid row for it; between those
days its contribution to the summary (matched pairs and breaks) is constant.
So for each trade and change day the contribution is computed once, the
difference to the previous change day is emitted, the differences are summed
per day, and a running sum over the (few) load days yields every day's
counts. Each day's state thus builds on the previous day's, without a loop.

Both feeds are shuffled together on ``trade_id``, once, after equal rows have been
counted. Everything up to the per-day sums keeps that partitioning; only one row per
day reaches the final running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tradetally.config import BROKER, DEFAULT_CONFIG, EXCHANGE, MATCHED, ReconConfig
from tradetally.functions.rules import priority_order
from tradetally.operators.matching import pair_outcome, pair_priority
from tradetally.operators.staging import valid_trades
from tradetally.operators.summaries import summary_from_counts
from tradetally.schemas import SUMMARY_COLUMNS


def _in_force(broker_raw: DataFrame, exchange_raw: DataFrame) -> DataFrame:
    """What each feed holds of a trade on every day on which either feed changes it.

    Columns: ``trade_id``, ``day``, ``source``, ``price``, ``quantity`` and ``copies``, the
    number of rows alike. A feed's latest load of a day holds until its next such day.
    """
    def rows(raw: DataFrame, source: str) -> DataFrame:
        return valid_trades(raw).filter(F.col("ingested_at").isNotNull()).select(
            "trade_id", F.lit(source).alias("source"), "ingested_at", "price", "quantity")

    def over(*keys: str) -> WindowSpec:
        return Window.partitionBy("trade_id", *keys)

    both = rows(broker_raw, BROKER).unionByName(rows(exchange_raw, EXCHANGE))
    counted = both.groupBy(*both.columns).agg(F.count(F.lit(1)).alias("copies"))
    # A trade has at most as many days as there are load days.
    versions = (counted.withColumn("loaded", F.to_date("ingested_at"))
                .withColumn("trade_days", F.collect_set("loaded").over(over()))
                .withColumn("own_days", F.collect_set("loaded").over(over("source")))
                .withColumn("latest", F.max("ingested_at").over(over("source", "loaded")))
                .filter(F.col("ingested_at") == F.col("latest"))
                .withColumn("until", F.array_min(F.filter("own_days", lambda day: day > F.col("loaded")))))
    holds = F.filter("trade_days", lambda day: (day >= F.col("loaded")) & (
        F.col("until").isNull() | (day < F.col("until"))))
    return versions.select("trade_id", F.explode(holds).alias("day"), "source", "price", "quantity", "copies")


def load_days(*raws: DataFrame) -> DataFrame:
    """Distinct dates of non-NULL load times across the raw feeds (any row)."""
    out = None
    for raw in raws:
        d = (raw.filter(F.col("ingested_at").isNotNull())
             .select(F.to_date("ingested_at").alias("day")).distinct())
        out = d if out is None else out.unionByName(d)
    return out.distinct()


def replay_daily_summaries(broker_raw: DataFrame, exchange_raw: DataFrame,
                           config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """One summary row per load day, as that day's run would have published it."""
    copies = [F.sum(F.when(F.col("source") == feed, F.col("copies")).otherwise(0)) for feed in (BROKER, EXCHANGE)]
    per_key = (_in_force(broker_raw, exchange_raw).groupBy("trade_id", "day", "price", "quantity")
               .agg(copies[0].alias("nb"), copies[1].alias("ne")))
    per_trade = per_key.groupBy("trade_id", "day").agg(
        F.sum("nb").alias("tb"), F.sum("ne").alias("te"),
        F.sum(F.col("nb") * F.col("ne")).alias("m"))
    both = (F.col("tb") > 0) & (F.col("te") > 0)
    breaks = (F.when(both, F.col("tb") * F.col("te") - F.col("m")).otherwise(0)
              + F.when(F.col("te") == 0, F.col("tb")).otherwise(0)
              + F.when(F.col("tb") == 0, F.col("te")).otherwise(0))
    contrib = per_trade.select("trade_id", "day", F.col("m").alias("matched"),
                               breaks.alias("breaks"))
    prev = Window.partitionBy("trade_id").orderBy("day")
    deltas = contrib.select(
        "day",
        (F.col("matched") - F.coalesce(F.lag("matched").over(prev), F.lit(0))).alias("dm"),
        (F.col("breaks") - F.coalesce(F.lag("breaks").over(prev), F.lit(0))).alias("dk"))
    per_day = deltas.groupBy("day").agg(F.sum("dm").alias("dm"), F.sum("dk").alias("dk"))
    days = load_days(broker_raw, exchange_raw).join(per_day, "day", "left")
    # One row per load day: a running sum over a few hundred rows at most per year.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = days.select(
        F.col("day").alias("summary_date"),
        F.sum(F.coalesce("dm", F.lit(0))).over(running).alias("matched_count"),
        F.sum(F.coalesce("dk", F.lit(0))).over(running).alias("total_breaks"))
    return summary_from_counts(counts, config).select(*SUMMARY_COLUMNS)


def _states(broker_raw: DataFrame, exchange_raw: DataFrame, config: ReconConfig) -> DataFrame:
    """Each trade's most urgent break on its change days, null on days without one."""
    rows = _in_force(broker_raw, exchange_raw)

    def side(feed: str, prefix: str) -> DataFrame:
        return rows.filter(F.col("source") == feed).select(
            "trade_id", "day", *[F.col(c).alias(prefix + c) for c in ("price", "quantity", "copies")])

    pairs = side(BROKER, "b_").join(side(EXCHANGE, "e_"), ["trade_id", "day"], "full_outer").select(
        "trade_id", "day", pair_outcome().alias("break_type"), pair_priority(config).alias("priority"))
    urgency = F.struct(priority_order("priority").alias("rank"), "break_type", "priority")
    return pairs.groupBy("trade_id", "day").agg(
        F.min(F.when(F.col("break_type") != MATCHED, urgency)).alias("worst"))


def break_history(broker_raw: DataFrame, exchange_raw: DataFrame,
                  config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each trade's spells as a break: one row per unbroken run of load days.

    ``cleared_on`` is the first load day on which the trade is no break any more, null
    for a break that still stands. Break types are those of the trade's most urgent
    break on the first and last day; ``top_priority`` is the most urgent of the spell.
    """
    # One row per load day, so numbering them in one task is cheap.
    days = load_days(broker_raw, exchange_raw).select(
        "day", F.row_number().over(Window.orderBy("day")).alias("number"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("last_number"))
    order = Window.partitionBy("trade_id").orderBy("day")
    broken = F.col("worst").isNotNull()
    states = _states(broker_raw, exchange_raw, config).join(days, "day").select(
        "*", F.lead("day").over(order).alias("next_day"),
        F.coalesce(F.lead("number").over(order), F.col("last_number") + 1).alias("next_number"),
        # Days without a break separate the spells.
        F.sum(F.when(broken, 0).otherwise(1)).over(order).alias("spell"))
    return (states.filter(broken).groupBy("trade_id", "spell").agg(
        F.min("day").alias("opened_on"), F.max_by("next_day", "day").alias("cleared_on"),
        (F.max("next_number") - F.min("number")).cast("long").alias("load_days"),
        F.min_by("worst.break_type", "day").alias("first_break_type"),
        F.max_by("worst.break_type", "day").alias("last_break_type"),
        F.min("worst")["priority"].alias("top_priority")).drop("spell"))
