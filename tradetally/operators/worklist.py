"""The operations worklist: reported breaks joined to their ledger entries.

The worklist clock runs from detection to ``as_of`` for every row (also for
resolved ones) and uses the report's priority; the SLA report instead grades
the ledger's own priority. Both definitions are kept on purpose.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.config import DEFAULT_CONFIG, PRIORITIES, UNASSIGNED, ReconConfig
from tradetally.functions.arithmetic import hours_open, sla_remaining_hours
from tradetally.functions.rules import priority_rank, sla_band, sla_target_hours
from tradetally.operators.ordering import paginate, sorted_listing, sort_columns
from tradetally.schemas import WORKLIST_COLUMNS

DEFAULT_WORKLIST_STATUSES = (UNASSIGNED, "IN_PROGRESS")


def break_worklist(report: DataFrame, ledger: DataFrame, as_of: dt.datetime,
                   config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Left join of report rows to ledger rows on trade_id, with SLA hours left.

    Several ledger rows for one trade multiply its report rows. A trade with no
    ledger row (or a NULL status) is UNASSIGNED and has no remaining hours.
    The planner broadcasts the ledger only when its statistics show it is
    small; otherwise both sides are shuffled on ``trade_id``. A report that carries
    ``weight``, the number of rows each row stands for, keeps it.
    """
    led = ledger.select("trade_id", "break_id", "resolved_by", "resolution_note",
                        "detected_at", F.col("status").alias("_ledger_status"))
    j = report.join(led, "trade_id", "left")
    sla_hours = sla_target_hours("priority", config)
    hours = hours_open("detected_at", None, F.lit(as_of).cast("timestamp_ntz"))
    derived = {
        "status": F.coalesce("_ledger_status", F.lit(UNASSIGNED)),
        "sla_hours": sla_hours,
        "hours_open": hours,
        "sla_remaining_hours": sla_remaining_hours(sla_hours, hours),
    }
    return j.select(*[derived[c].alias(c) if c in derived else F.col(c)
                      for c in WORKLIST_COLUMNS + [c for c in report.columns if c == "weight"]])


def _count_where(condition: Column, worklist: DataFrame) -> Column:
    """How many rows meet a condition, each counted as often as its weight says."""
    weight = F.col("weight") if "weight" in worklist.columns else F.lit(1)
    return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0)).cast("long")


def _in(col: str, values) -> Column | None:
    """IN-list predicate; None (omitted) selects every value, an empty list none."""
    if values is None:
        return None
    return F.col(col).isin(list(values))


def worklist_predicate(statuses: Iterable[str] | None = DEFAULT_WORKLIST_STATUSES,
                       priorities: Iterable[str] | None = PRIORITIES,
                       symbols: Iterable[str] | None = None) -> Column:
    """AND of the three IN-lists; statuses default to unassigned and in progress."""
    preds = [p for p in (_in("status", statuses), _in("priority", priorities),
                         _in("symbol", symbols)) if p is not None]
    out = F.lit(True)
    for p in preds:
        out = out & p
    return F.coalesce(out, F.lit(False))


def filter_worklist(worklist: DataFrame, statuses=DEFAULT_WORKLIST_STATUSES,
                    priorities=PRIORITIES, symbols=None) -> DataFrame:
    """Worklist rows passing the status, priority and symbol lists."""
    return worklist.filter(worklist_predicate(statuses, priorities, symbols))


def filter_breaks(report: DataFrame, priorities=None, break_types=None,
                  symbols: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Report rows passing the priority, break type and symbol choices.

    ``symbols`` may be a list or a DataFrame with a ``symbol`` column (for
    example instruments of one board), applied as a semi join.
    """
    out = report
    for col, values in (("priority", priorities), ("break_type", break_types)):
        if values is not None:
            out = out.filter(F.col(col).isin(list(values)))
    if isinstance(symbols, DataFrame):
        out = out.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    elif symbols is not None:
        out = out.filter(F.col("symbol").isin(list(symbols)))
    return out.select(*report.columns)


def worklist_kpis(worklist: DataFrame, *by: str) -> DataFrame:
    """Unassigned, in progress, resolved and SLA-breached row counts: one row, or one per group."""
    return worklist.groupBy(*by).agg(
        _count_where(F.col("status") == UNASSIGNED, worklist).alias("unassigned"),
        _count_where(F.col("status") == "IN_PROGRESS", worklist).alias("in_progress"),
        _count_where(F.col("status") == "RESOLVED", worklist).alias("resolved"),
        _count_where(F.col("sla_remaining_hours") < 0, worklist).alias("breached"),
    )


def worklist_kpis_by_symbol(worklist: DataFrame) -> DataFrame:
    """The counts of ``worklist_kpis`` for every symbol on the worklist."""
    return worklist_kpis(worklist, "symbol")


def page_stats(worklist: DataFrame, predicate: Column | None = None,
               page_size: int = 20) -> DataFrame:
    """One row: rows shown by the filter, rows in all, page size and page count."""
    pred = predicate if predicate is not None else worklist_predicate()
    agg = worklist.agg(_count_where(pred, worklist).alias("rows_shown"),
                       _count_where(F.lit(True), worklist).alias("rows_total"))
    return agg.select(
        "rows_shown", "rows_total", F.lit(page_size).cast("int").alias("page_size"),
        F.greatest(F.lit(1), F.ceil(F.col("rows_shown") / F.lit(page_size))).cast("long")
        .alias("pages"))


def urgency_keys() -> list[Column]:
    """Priority rank, least SLA time left (unlogged last), trade, break id."""
    return [priority_rank("priority").asc(), F.col("sla_remaining_hours").asc_nulls_last(),
            F.col("trade_id").asc_nulls_last(), F.col("break_id").asc_nulls_last()]


def age_keys() -> list[Column]:
    """Priority rank, oldest trade first, trade, break id."""
    return [priority_rank("priority").asc(), F.col("traded_at").asc_nulls_last(),
            F.col("trade_id").asc_nulls_last(), F.col("break_id").asc_nulls_last()]


def worklist_by_urgency(worklist: DataFrame) -> DataFrame:
    return sorted_listing(worklist, urgency_keys())


def worklist_by_age(worklist: DataFrame) -> DataFrame:
    return sorted_listing(worklist, age_keys())


def worklist_page(worklist: DataFrame, page: int = 2, page_size: int = 20,
                  config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """One page of the default-filtered worklist in urgency order, with SLA bands."""
    shown = filter_worklist(worklist)
    order = sort_columns(shown, urgency_keys())
    return (paginate(shown, order, page, page_size)
            .withColumn("sla_band", sla_band("sla_remaining_hours", config)))


def break_detail(worklist: DataFrame, trade_id: str | Column) -> DataFrame:
    """The first worklist row of one trade in urgency order."""
    rows = worklist.filter(F.col("trade_id") == trade_id)
    keys = [priority_rank("priority").asc(), F.col("sla_remaining_hours").asc_nulls_last(),
            F.col("break_id").asc_nulls_last()]
    return rows.orderBy(*sort_columns(rows, keys)).limit(1)


def first_in_progress_trade(worklist: DataFrame) -> DataFrame:
    """One row (or none): the smallest trade_id among IN_PROGRESS worklist rows."""
    return (worklist.filter(F.col("status") == "IN_PROGRESS")
            .agg(F.min("trade_id").alias("trade_id"))
            .filter(F.col("trade_id").isNotNull()))


def triage_keys() -> list[Column]:
    return [F.col("priority_order").asc_nulls_last(), F.col("traded_at").asc_nulls_last(),
            F.col("trade_id").asc_nulls_last()]


def triage_order(report: DataFrame) -> DataFrame:
    """The report by priority rank, then oldest trade first, with positions."""
    return sorted_listing(report, triage_keys())


def recent_breaks(report: DataFrame) -> DataFrame:
    """The report with the newest trades first, with positions."""
    return sorted_listing(report, [F.col("traded_at").desc_nulls_last(),
                                   F.col("trade_id").asc_nulls_last()])
