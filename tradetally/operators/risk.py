"""Breach risk of open breaks, learned from the ledger's resolved history.

For an open break that has been open ``a`` hours with target ``T``, the
chance it breaches is the chance that a resolution time exceeds ``T`` given
that it already exceeds ``a``: ``S(T) / S(a)``, where ``S(h)`` counts resolved
breaks of the same kind that took longer than ``h`` hours. A break already
past its target scores 1.

Kinds are (SLA target, break type). Sparse kinds are smoothed towards the
estimate of their target, and that towards the overall one. Resolution times are
counted in whole hours, so the history is one small row per kind and hour however
long it is; scoring joins each open break with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.config import DEFAULT_CONFIG, ReconConfig
from tradetally.functions.arithmetic import (
    MICROS_PER_HOUR, hours_open, idiv, micros_between,
)
from tradetally.functions.rules import sla_target_hours


def _target(config: ReconConfig) -> Column:
    return F.coalesce(sla_target_hours("priority", config),
                      F.lit(config.unknown_priority_sla_hours)).cast("int")


def _whole_hours(us: Column) -> Column:
    return F.greatest(idiv(us, F.lit(MICROS_PER_HOUR)), F.lit(0)).cast("long")


def resolved_history(ledger: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per SLA target, break type and whole hours taken: resolved breaks and breaches."""
    took = micros_between("detected_at", "resolved_at")
    return (ledger.filter((F.col("status") == "RESOLVED") & (took >= 0))
            .select(_target(config).alias("target"), "break_type", took.alias("us"))
            .groupBy("target", "break_type", _whole_hours(F.col("us")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("us") > F.col("target").cast("long") * MICROS_PER_HOUR).alias("breached")))


def still_open_after(history: DataFrame, asked: DataFrame, keys: list[str], level: str) -> DataFrame:
    """For every kind and hour in ``asked``: resolved breaks that took as long, and breaches.

    A kind is a combination of ``keys``. Both inputs hold one row per kind and hour.
    """
    points = (history.select(*keys, "hour", "n", "breached")
              .unionByName(asked.select(*keys, "hour", F.lit(0).alias("n"), F.lit(0).alias("breached")))
              .groupBy(*keys, "hour").agg(F.sum("n").alias("n"), F.sum("breached").alias("breached")))
    longest_first = Window.partitionBy(*keys).orderBy(F.desc("hour"))
    return points.select(*keys, "hour", F.sum("n").over(longest_first).alias(f"{level}_n"),
                         F.sum("breached").over(longest_first).alias(f"{level}_breached"))


def breach_risk_scores(ledger: DataFrame, as_of: dt.datetime, config: ReconConfig = DEFAULT_CONFIG,
                       prior_weight: float = 5.0) -> DataFrame:
    """Score every open ledger break with the probability that it breaches its SLA."""
    now = F.lit(as_of).cast("timestamp_ntz")
    scored = (ledger.filter(~F.coalesce(F.col("status") == "RESOLVED", F.lit(False))
                            & F.col("detected_at").isNotNull())
              .withColumn("target", _target(config))
              .withColumn("age_us", micros_between("detected_at", now))
              .withColumn("hour", _whole_hours(F.col("age_us"))))
    history, asked = resolved_history(ledger, config), scored.select("target", "break_type", "hour").distinct()
    estimate = F.lit(0.5)
    for level, keys in (("all", []), ("target", ["target"]), ("kind", ["target", "break_type"])):
        scored = scored.join(still_open_after(history, asked, keys, level), [*keys, "hour"], "left")
        n, breached = (F.coalesce(f"{level}_{name}", F.lit(0)) for name in ("n", "breached"))
        # Each level leans on the one above it as if that had been seen prior_weight times.
        estimate = (breached + prior_weight * estimate) / (n + prior_weight)
    past_due = F.col("age_us") > F.col("target").cast("long") * MICROS_PER_HOUR
    prob = F.when(past_due, F.lit(1.0)).otherwise(estimate).cast("decimal(5,4)")
    band = (F.when(prob >= 0.7, F.lit("HIGH")).when(prob >= 0.3, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))
    return scored.select(
        "break_id", "trade_id", "break_type", "priority", "status", "detected_at",
        hours_open("detected_at", None, now).alias("age_hours"), F.col("target").alias("sla_target_hours"),
        prob.alias("breach_probability"), band.alias("risk_band"),
        F.coalesce("kind_n", F.lit(0)).cast("long").alias("history_size"))
