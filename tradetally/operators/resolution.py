"""Resolution tracking over the ledger: SLA grading, the log and its figures.

Every duration is exact microseconds; hours shown are rounded half away from
zero to one decimal, and means are taken over exact integers before a single
rounding. Aggregates group by small keys (priority, type, operator), so they
combine map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.config import DEFAULT_CONFIG, ReconConfig
from tradetally.functions.arithmetic import (
    MICROS_PER_HOUR, MICROS_PER_TENTH_HOUR, hours_open, micros_between, rate_hundredths,
    hundredths_to_rate, round_div, sla_status, tenths_to_hours,
)
from tradetally.functions.rules import priority_rank, sla_target_hours
from tradetally.operators.ordering import sorted_listing
from tradetally.schemas import LEDGER_COLUMNS, SLA_REPORT_COLUMNS


def _ts(as_of: dt.datetime):
    return F.lit(as_of).cast("timestamp_ntz")


def sla_report(ledger: DataFrame, as_of: dt.datetime,
               config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every ledger row with hours open, its SLA target and MET/BREACHED/ON_TRACK.

    Target and grade follow the ledger's own priority.
    """
    now = _ts(as_of)
    return ledger.select(
        *[c for c in LEDGER_COLUMNS],
        hours_open("detected_at", "resolved_at", now).alias("hours_open"),
        sla_target_hours("priority", config).alias("sla_target_hours"),
        sla_status("status", "priority", "detected_at", "resolved_at", now, config)
        .alias("sla_status"),
    ).select(*SLA_REPORT_COLUMNS)


def resolution_log(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every ledger row with the hours it took to resolve, or has been open."""
    return ledger.select(*LEDGER_COLUMNS,
                         hours_open("detected_at", "resolved_at", _ts(as_of)).alias("hours_open"))


def sla_tracker(report: DataFrame) -> DataFrame:
    """The SLA report by urgency of its priority, then newest detection, with positions."""
    return sorted_listing(report, [priority_rank("priority").asc(), *_newest_first()])


def resolution_log_newest_first(log: DataFrame) -> DataFrame:
    """The resolution log with the newest detections first, with positions."""
    return sorted_listing(log, _newest_first())


def _newest_first() -> list[Column]:
    return [F.col("detected_at").desc_nulls_first(), F.col("trade_id").asc(), F.col("break_id").asc()]


def filter_resolution_log(log: DataFrame, statuses=("OPEN", "IN_PROGRESS")) -> DataFrame:
    """Log rows whose status is in ``statuses`` (exact; NULL never matches)."""
    return log.filter(F.col("status").isin(list(statuses)))


def resolution_kpis(log: DataFrame) -> DataFrame:
    """One row: counts by status and the mean rounded hours of resolved rows."""
    resolved = F.col("status") == "RESOLVED"
    tenths = (F.col("hours_open") * 10).cast("long")
    counted = resolved & F.col("hours_open").isNotNull()
    agg = log.agg(
        F.count(F.lit(1)).alias("total_logged"),
        F.count_if(F.col("status") == "OPEN").alias("open_count"),
        F.count_if(F.col("status") == "IN_PROGRESS").alias("in_progress_count"),
        F.count_if(resolved).alias("resolved_count"),
        F.sum(F.when(counted, tenths.cast("decimal(20,0)"))).alias("_sum"),
        F.count_if(counted).alias("_n"),
    )
    return agg.select(
        "total_logged", "open_count", "in_progress_count", "resolved_count",
        F.when(F.col("_n") > 0, tenths_to_hours(round_div("_sum", "_n")))
        .alias("avg_resolved_hours"))


def _mean_hours(us_col, counted) -> tuple:
    """Aggregates whose ratio is the mean duration in exact microseconds."""
    return (F.sum(F.when(counted, us_col.cast("decimal(20,0)"))),
            F.count_if(counted))


def _rounded_mean_hours(sum_col: str, n_col: str):
    return F.when(F.col(n_col) > 0, tenths_to_hours(
        round_div(sum_col, F.col(n_col) * F.lit(MICROS_PER_TENTH_HOUR))))


def resolution_time_by_type(ledger: DataFrame) -> DataFrame:
    """Per break type of RESOLVED rows: count and the mean exact hours to resolve."""
    us = micros_between("detected_at", "resolved_at")
    both = F.col("detected_at").isNotNull() & F.col("resolved_at").isNotNull()
    s, n = _mean_hours(us, both)
    return (ledger.filter(F.col("status") == "RESOLVED").groupBy("break_type")
            .agg(F.count(F.lit(1)).alias("resolved_count"), s.alias("_sum"), n.alias("_n"))
            .select("break_type", _rounded_mean_hours("_sum", "_n").alias("avg_hours"),
                    "resolved_count"))


AGE_BUCKETS = (("under_4h", 4), ("4h_to_24h", 24), ("24h_to_72h", 72))


def break_aging_buckets(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Unresolved ledger rows counted by priority and age band since detection."""
    age = micros_between("detected_at", _ts(as_of))
    bucket = None
    for name, hours in AGE_BUCKETS:
        cond = age < F.lit(hours * MICROS_PER_HOUR)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    bucket = bucket.otherwise(F.lit("over_72h"))
    open_rows = ledger.filter(~F.coalesce(F.col("status") == "RESOLVED", F.lit(False))
                              & F.col("detected_at").isNotNull())
    return (open_rows.groupBy("priority", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("break_count")))


def sla_breach_rate_by_priority(sla: DataFrame) -> DataFrame:
    """Per priority of the SLA report: outcome counts and the breach rate in percent."""
    agg = sla.groupBy("priority").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("sla_status") == "MET").alias("met"),
        F.count_if(F.col("sla_status") == "BREACHED").alias("breached"),
        F.count_if(F.col("sla_status") == "ON_TRACK").alias("on_track"),
    )
    return agg.withColumn("breach_rate",
                          hundredths_to_rate(rate_hundredths("breached", "total")))


def operator_workload(ledger: DataFrame) -> DataFrame:
    """Per assignee: open, in-progress and resolved counts and mean resolution hours."""
    resolved = F.col("status") == "RESOLVED"
    both = resolved & F.col("detected_at").isNotNull() & F.col("resolved_at").isNotNull()
    s, n = _mean_hours(micros_between("detected_at", "resolved_at"), both)
    return (ledger.filter(F.col("resolved_by").isNotNull() & (F.col("resolved_by") != ""))
            .groupBy("resolved_by")
            .agg(F.count_if(F.col("status") == "OPEN").alias("open_count"),
                 F.count_if(F.col("status") == "IN_PROGRESS").alias("in_progress_count"),
                 F.count_if(resolved).alias("resolved_count"), s.alias("_sum"), n.alias("_n"))
            .select("resolved_by", "open_count", "in_progress_count", "resolved_count",
                    _rounded_mean_hours("_sum", "_n").alias("avg_resolution_hours")))


def stale_ledger_entries(ledger: DataFrame, report: DataFrame) -> DataFrame:
    """Unresolved ledger rows whose trade is no longer in the break report."""
    ids = report.select("trade_id").distinct()
    unresolved = ledger.filter(~F.coalesce(F.col("status") == "RESOLVED", F.lit(False)))
    return unresolved.join(ids, "trade_id", "left_anti").select(*LEDGER_COLUMNS)


def break_backlog_by_day(ledger: DataFrame, last_day: dt.date, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """For every date up to ``last_day``: breaks opened, resolved, still open at its end, and past their deadline.

    Only resolved rows close, at ``resolved_at``; those without one, and rows never
    detected, are left out. Each row adds one on the date from which it counts and takes it
    back on the date from which it no longer does, so the days follow from running sums.
    """
    resolved = F.coalesce(F.col("status") == "RESOLVED", F.lit(False))
    target = F.coalesce(sla_target_hours("priority", config), F.lit(config.unknown_priority_sla_hours))
    rows = ledger.where(F.col("detected_at").isNotNull() & ~(resolved & F.col("resolved_at").isNull())).select(
        F.to_date("detected_at").alias("opens"), F.when(resolved, F.to_date("resolved_at")).alias("closes"),
        F.to_date(F.timestamp_add("HOUR", target, F.col("detected_at"))).alias("late"))

    def change(day: str, *counts: int):
        return F.struct(F.col(day).alias("backlog_date"), *(
            F.lit(count).alias(name) for name, count in zip(("opened", "resolved", "backlog", "overdue"), counts)))

    never = F.col("closes").isNull()
    changes = rows.select(F.explode(F.filter(F.array(
        change("opens", 1, 0, 0, 0), F.when(~never, change("closes", 0, 1, 0, 0)),
        *(F.when(never | (F.col("closes") > F.col(start)), change(day, 0, 0, *counts))
          for start, up in (("opens", (1, 0)), ("late", (0, 1)))
          for day, counts in ((start, up), ("closes", (-up[0], -up[1]))))),
        lambda c: c.isNotNull() & c["backlog_date"].isNotNull())).alias("change")).select("change.*")
    daily = changes.groupBy("backlog_date").agg(*(F.sum(name).alias(name) for name in ("opened", "resolved", "backlog", "overdue")))
    last = F.lit(last_day)
    days = (rows.agg(F.min("opens").alias("first")).where(F.col("first") <= last)
            .select(F.explode(F.sequence("first", last)).alias("backlog_date")))
    # One row per calendar date: a running sum over them is small.
    so_far = Window.orderBy("backlog_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(daily, "backlog_date", "left").select(
        "backlog_date", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("opened", "resolved")),
        *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in ("backlog", "overdue")))
