"""Where and when breaks happen, and which side of a price break is probably wrong.

All of this starts from reconciled pairs: a pair's outcome is a match or a break, and its
weight says for how many rows it stands.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetally.config import MATCHED
from tradetally.functions.arithmetic import hundredths_to_rate, rate_hundredths, round_div

ATTRIBUTES = ("symbol", "side", "trade_hour", "board")


def outcome_rows(pairs: DataFrame) -> DataFrame:
    """``symbol``, ``side`` and ``traded_at`` of every pair as the report shows them, its ``outcomes`` and ``breaks``."""
    return pairs.select(
        *(F.when(F.col("b_copies").isNull(), F.col("e_" + name)).otherwise(F.col("b_" + name)).alias(name)
          for name in ("symbol", "side", "traded_at")),
        F.col("weight").alias("outcomes"), F.when(F.col("outcome") != MATCHED, F.col("weight")).otherwise(0).alias("breaks"))


def break_drivers(pairs: DataFrame, instruments: DataFrame, min_breaks: int = 10) -> DataFrame:
    """Combinations of symbol, side, hour and board that break at least 1.5 times as often as all trades.

    A combination fixes one or more attributes, but not symbol and board together, since the
    first decides the second; the others are null. ``lift`` is its break rate over that of
    all trades. Rare combinations, with fewer than ``min_breaks`` breaks, are left out.
    """
    counts = [F.sum("outcomes").alias("outcomes"), F.sum("breaks").alias("breaks")]
    # Equal attributes are summed first, so the combinations are built from few rows.
    base = (outcome_rows(pairs).groupBy("symbol", "side", F.hour("traded_at").alias("trade_hour")).agg(*counts)
            .join(instruments.select("symbol", "board"), "symbol", "left"))
    total = base.agg(*counts).select(F.col("outcomes").alias("all_outcomes"), F.col("breaks").alias("all_breaks"))
    sets = [[F.col(name) for name in names] for size in range(1, 4) for names in combinations(ATTRIBUTES, size)
            if not {"symbol", "board"} <= set(names)]
    rows = (base.groupingSets(sets, *ATTRIBUTES).agg(*counts, F.grouping("board").alias("any_board"))
            .where((F.col("breaks") >= min_breaks) & ((F.col("any_board") == 1) | F.col("board").isNotNull()))
            .crossJoin(F.broadcast(total)))  # one row
    exact = {name: F.col(name).cast("decimal(18,0)") for name in ("outcomes", "breaks", "all_outcomes", "all_breaks")}
    ours, usual = exact["breaks"] * exact["all_outcomes"], exact["outcomes"] * exact["all_breaks"]
    return rows.where(2 * ours >= 3 * usual).select(
        *ATTRIBUTES, "outcomes", "breaks", hundredths_to_rate(rate_hundredths("breaks", "outcomes")).alias("break_rate"),
        (round_div(ours * 100, usual).cast("decimal(22,0)") / F.lit(100)).cast("decimal(20,2)").alias("lift"))


def break_rate_changes(pairs: DataFrame, least_score: float = 20.0) -> DataFrame:
    """For each symbol the date on which its break rate shifted most.

    Each date splits a symbol's outcomes into earlier ones and the rest. ``score`` is twice
    the gain in log-likelihood from giving both parts a break rate of their own;
    ``changed`` says whether the best split reaches ``least_score``, which chance rarely does.
    """
    daily = (outcome_rows(pairs).groupBy("symbol", F.to_date("traded_at").alias("changed_on"))
             .agg(F.sum("outcomes").alias("n"), F.sum("breaks").alias("k")))
    # A symbol has one row per date here.
    symbol = Window.partitionBy("symbol")
    before = symbol.orderBy("changed_on").rowsBetween(Window.unboundedPreceding, -1)
    split = daily.select("symbol", "changed_on", *(F.sum(name).over(window).alias(name + part) for name in "nk"
                                                   for part, window in (("_all", symbol), ("_before", before))))
    split = split.withColumns({name + "_after": F.col(name + "_all") - F.col(name + "_before") for name in "nk"})

    def fit(part: str):
        n, k = F.col("n" + part).cast("double"), F.col("k" + part).cast("double")
        return sum((F.when(count > 0, count * F.ln(count / n)).otherwise(0.0) for count in (k, n - k)), F.lit(0.0))

    first = F.col("n_before").isNull()
    scored = split.select(
        "symbol", F.when(~first, F.col("changed_on")).alias("changed_on"),
        *(hundredths_to_rate(rate_hundredths("k_" + part, "n_" + part)).alias("rate_" + part) for part in ("before", "after")),
        F.when(first, 0.0).otherwise(F.round(2 * (fit("_before") + fit("_after") - fit("_all")), 4)).alias("score"))
    # The first date splits nothing and counts only if there is no other.
    best = F.max_by(F.struct("changed_on", "rate_before", "rate_after", "score"),
                    F.struct(F.col("changed_on").isNotNull(), "score", -F.unix_date(F.coalesce("changed_on", F.lit("1970-01-01").cast("date")))))
    return (scored.groupBy("symbol").agg(best.alias("best")).select("symbol", "best.*")
            .withColumn("changed", F.col("score") >= least_score))


def likely_wrong_price(pairs: DataFrame) -> DataFrame:
    """Every price break with the symbol's last agreed trade before it, and the side whose price is further off.

    The last agreed trade is looked up within the day; for a day's first breaks it is the
    last one of an earlier day. So even the busiest symbol is spread over many tasks.
    """
    agreed = (pairs.where(F.col("outcome") == MATCHED)
              .groupBy(F.col("b_symbol").alias("symbol"), F.col("b_traded_at").alias("traded_at"))
              .agg(F.min(F.struct("trade_id", F.col("b_price").alias("price"))).alias("first"))
              .select("symbol", "traded_at", F.struct(F.col("first.price").alias("price"),
                                                      F.col("traded_at").alias("at")).alias("agreed")))
    breaks = pairs.where(F.col("b_price") != F.col("e_price")).select(
        F.col("b_symbol").alias("symbol"), F.col("b_traded_at").alias("traded_at"), "trade_id",
        F.col("b_price").alias("broker_price"), F.col("e_price").alias("exchange_price"), "weight")
    day = F.to_date("traded_at")
    by_day = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    closing = F.last("closing", ignorenulls=True).over(by_day)
    days = (agreed.select("symbol", day.alias("day"), "agreed").unionByName(
                breaks.select("symbol", day.alias("day")).distinct(), allowMissingColumns=True)
            .groupBy("symbol", "day").agg(F.max_by("agreed", F.col("agreed.at")).alias("closing"))
            .select("symbol", "day", closing.alias("earlier")))
    # At the same time a break comes before an agreed trade, which so stays out of its sight.
    within = (Window.partitionBy("symbol", "day").orderBy("traded_at", F.col("agreed").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = (breaks.unionByName(agreed, allowMissingColumns=True).withColumn("day", day)
            .withColumn("latest", F.last("agreed", ignorenulls=True).over(within)).where("trade_id is not null")
            .join(days, ["symbol", "day"]).withColumn("reference", F.coalesce("latest", "earlier")))
    gaps = {side: F.abs(F.col(f"{side}_price") - F.col("reference.price")).cast("decimal(11,2)") for side in ("broker", "exchange")}
    return seen.select(
        "trade_id", "symbol", "traded_at", "broker_price", "exchange_price",
        F.col("reference.price").alias("reference_price"), F.col("reference.at").alias("reference_at"),
        *(gap.alias(f"{side}_gap") for side, gap in gaps.items()),
        F.when(gaps["broker"] > gaps["exchange"], "BROKER").when(gaps["broker"] < gaps["exchange"], "EXCHANGE")
        .otherwise("UNCLEAR").alias("suspect"), "weight")
