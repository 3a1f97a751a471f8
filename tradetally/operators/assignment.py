"""Handing out unassigned breaks so that everyone's workload ends up level.

One after another, each break goes to the operator with the smallest load. That need not
be done one by one: the next place to fill is always the lowest one, so the places of all
operators in order of height, then name, say who gets which break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetally.config import UNASSIGNED
from tradetally.functions.arithmetic import idiv
from tradetally.operators.ordering import with_position

ASSIGNMENT = "position long, trade_id string, assignee string, assignee_load long"


def operator_loads(ledger: DataFrame) -> DataFrame:
    """Every operator named in the ledger, with the number of breaks in progress."""
    return (ledger.where("resolved_by <> ''").groupBy(F.col("resolved_by").alias("operator"))
            .agg(F.count_if(F.col("status") == "IN_PROGRESS").alias("load")))


def unassigned_trades(report: DataFrame, ledger: DataFrame) -> DataFrame:
    """The reported trades without any assigned ledger row, most urgent first, with their position."""
    taken = ledger.where(F.col("status") != UNASSIGNED).select("trade_id")
    first = F.min(F.struct("priority_order", "traded_at")).alias("first")
    trades = (report.groupBy("trade_id").agg(first).join(taken, "trade_id", "left_anti")
              .select("trade_id", "first.*"))
    return with_position(trades, [F.col(name) for name in ("priority_order", "traded_at", "trade_id")])


def assign_breaks(report: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per unassigned trade: its place in line, who gets it, and their load after it.

    Without operators there are no rows. The operators' loads pass through the driver,
    one row per person.
    """
    spark = report.sparkSession
    people = sorted((row.load, row.operator.encode(), row.operator) for row in operator_loads(ledger).collect())
    if not people:
        return spark.createDataFrame([], ASSIGNMENT)
    # Between two different loads the same people are filled up level by level.
    levels, turns, start = [], [], 0
    for load in sorted({load for load, *_ in people}):
        filling = sorted(name for own, *name in people if own <= load)
        higher = min((own for own, *_ in people if own > load), default=load)
        levels.append((start, load, len(filling)))
        turns += [(len(levels) - 1, turn, name) for turn, (_, name) in enumerate(filling)]
        start += len(filling) * (higher - load)
    steps = F.array(
        *(F.struct(*(F.lit(value).cast("long").alias(name) for name, value in zip(("start", "load", "people"), level)))
          for level in levels))
    level = F.size(F.filter(F.transform(steps, lambda step: step["start"]), lambda start: start < F.col("position"))) - 1
    placed = (unassigned_trades(report, ledger).withColumn("level", level).withColumn("step", F.get(steps, F.col("level")))
              .withColumn("after", F.col("position") - F.col("step.start") - 1))
    order = spark.createDataFrame(turns, "level int, turn long, assignee string")
    return (placed.withColumn("turn", F.col("after") % F.col("step.people")).join(order, ["level", "turn"])
            .select("position", "trade_id", "assignee",
                    (F.col("step.load") + idiv("after", "step.people") + 1).alias("assignee_load")))
