"""Likely causes of trades that only one feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetally.config import MISSING_FROM_BROKER, MISSING_FROM_EXCHANGE
from tradetally.functions.arithmetic import idiv, micros_between
from tradetally.operators.matching import expand, missing_weighted

SECOND = 1_000_000
DEAL = ["symbol", "side", "quantity", "price"]
# What identifies a deal among the one-sided trades of one feed.
OWN_DEAL = [*DEAL, "traded_at", "break_type"]


def _second(traded_at: str) -> F.Column:
    micros = micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), traded_at)
    return idiv(micros - F.pmod(micros, F.lit(SECOND)), F.lit(SECOND))


def _booked_under_another_id(deals: DataFrame) -> DataFrame:
    """Deals that the other feed has under an id of its own, up to a second apart."""
    opposite = (F.when(F.col("break_type") == MISSING_FROM_BROKER, MISSING_FROM_EXCHANGE)
                .otherwise(MISSING_FROM_BROKER))
    second = _second("traded_at")
    # Times a second apart lie in the same or in neighbouring seconds.
    others = deals.select(*DEAL, F.col("traded_at").alias("other_time"), F.col("trade_id").alias("other_id"),
                          opposite.alias("break_type"),
                          F.explode(F.sequence(second - 1, second + 1)).alias("second"))
    return (deals.select(*OWN_DEAL, second.alias("second")).join(others, [*DEAL, "break_type", "second"])
            .filter(F.abs(micros_between("traded_at", "other_time")) <= SECOND)
            .groupBy(*OWN_DEAL).agg(F.min("other_id").alias("other_id")))


def _recorded_ids(pairs: DataFrame, deals: DataFrame) -> DataFrame:
    """The two smallest ids under which a deal's own feed has it."""
    def side(prefix: str, break_type: str) -> DataFrame:
        return (pairs.filter(F.col(f"{prefix}copies").isNotNull())
                .select("trade_id", *[F.col(prefix + c).alias(c) for c in [*DEAL, "traded_at"]],
                        F.lit(break_type).alias("break_type")))

    staged = side("b_", MISSING_FROM_EXCHANGE).unionByName(side("e_", MISSING_FROM_BROKER))
    ids = staged.join(deals.select(*OWN_DEAL), OWN_DEAL, "left_semi").distinct()
    place = F.row_number().over(Window.partitionBy(*OWN_DEAL).orderBy("trade_id"))
    return (ids.withColumn("place", place).filter(F.col("place") <= 2)
            .groupBy(*OWN_DEAL).agg(F.min("trade_id").alias("first_id"), F.max("trade_id").alias("second_id")))


def explain_missing_trades(pairs: DataFrame, broker_raw: DataFrame, exchange_raw: DataFrame) -> DataFrame:
    """The first cause that holds for every one-sided trade of reconciled pairs.

    * NOT_STAGED: the other feed sent the trade, but staging dropped its rows.
    * OTHER_ID: the other feed has a one-sided trade of the same deal at most a second apart.
    * DUPLICATE: the trade's own feed has the same deal under another id.
    * UNEXPLAINED: none of these.

    ``related_trade_id`` is the smallest id that shows the cause. Repeated rows stay repeated.
    """
    missing = missing_weighted(pairs).drop("priority")
    deals = missing.groupBy(*OWN_DEAL).agg(F.min("trade_id").alias("trade_id"))
    sent = (exchange_raw.select("trade_id", F.lit(MISSING_FROM_EXCHANGE).alias("break_type"))
            .unionByName(broker_raw.select("trade_id", F.lit(MISSING_FROM_BROKER).alias("break_type")))
            .distinct().withColumn("sent", F.lit(True)))
    copy_id = F.when(F.col("first_id") != F.col("trade_id"), F.col("first_id")).when(
        F.col("second_id") != F.col("trade_id"), F.col("second_id"))
    found = (missing.join(sent, ["trade_id", "break_type"], "left")
             .join(_booked_under_another_id(deals), OWN_DEAL, "left")
             .join(_recorded_ids(pairs, deals), OWN_DEAL, "left"))
    cause = (F.when(F.col("sent"), "NOT_STAGED").when(F.col("other_id").isNotNull(), "OTHER_ID")
             .when(copy_id.isNotNull(), "DUPLICATE").otherwise("UNEXPLAINED"))
    related = F.when(F.col("sent"), F.col("trade_id")).otherwise(F.coalesce("other_id", copy_id))
    return expand(found.select("trade_id", *DEAL, "traded_at", "break_type", cause.alias("cause"),
                               related.alias("related_trade_id"), "weight"))
