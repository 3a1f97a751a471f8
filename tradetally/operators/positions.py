"""Positions of both books: what was bought less what was sold, by instrument and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.config import BROKER, EXCHANGE


def position_differences(b: DataFrame, e: DataFrame) -> DataFrame:
    """Net quantity and value per symbol and trade date on both sides, and their differences.

    Every symbol and date of either staged feed has a row. Rows whose side is neither
    BUY nor SELL enter no sum and are counted as ``unsided_rows``. Both feeds are summed
    together, combined before the shuffle, so a heavy symbol does not fill a task.
    """
    signed = F.when(F.col("side") == "BUY", 1).when(F.col("side") == "SELL", -1)
    columns = ["symbol", "side", "quantity", "price", "traded_at"]
    rows = b.select(*columns, F.lit(BROKER).alias("book")).unionByName(
        e.select(*columns, F.lit(EXCHANGE).alias("book"))).select(
        "symbol", F.to_date("traded_at").alias("trade_date"), "book", signed.alias("sign"),
        F.col("quantity").cast("long").alias("quantity"),
        (F.col("quantity").cast("decimal(12,0)") * F.col("price")).alias("value"))

    def net(book: str, amount: str, kind: str) -> Column:
        own = F.when(F.col("book") == book, F.col("sign") * F.col(amount))
        return F.coalesce(F.sum(own), F.lit(0)).cast(kind).alias(f"{book}_net_{amount}")

    def difference(amount: str, kind: str) -> Column:
        return (F.col(f"{BROKER}_net_{amount}") - F.col(f"{EXCHANGE}_net_{amount}")).cast(kind).alias(
            f"{amount}_difference")

    sums = rows.groupBy("symbol", "trade_date").agg(
        *(net(book, amount, kind) for amount, kind in (("quantity", "long"), ("value", "decimal(38,2)"))
          for book in (BROKER, EXCHANGE)),
        F.count_if(F.col("sign").isNull()).alias("unsided_rows"))
    return sums.select(
        "symbol", "trade_date", "broker_net_quantity", "exchange_net_quantity", difference("quantity", "long"),
        "broker_net_value", "exchange_net_value", difference("value", "decimal(38,2)"), "unsided_rows")
