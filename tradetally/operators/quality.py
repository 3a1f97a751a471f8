"""Data-quality checks and the suite that gates the end-of-day alert.

Each check returns its offending rows; an empty result is a pass. The suite
runner evaluates all row checks of one table (not-null, accepted values from
a list, expressions) in a single aggregate pass, and the grouped checks
(uniqueness, accepted values from a table) as one grouped count each.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.config import BREAK_TYPES, DEFAULT_CONFIG, PRIORITIES, SIDES, ReconConfig
from tradetally.functions.arithmetic import MICROS_PER_HOUR, hours_open, micros_between


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (an empty string is not NULL)."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row, with counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("cnt")).filter(F.col("cnt") > 1))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their row counts.

    ``values`` is a list or a DataFrame whose first column holds the accepted
    values. Rows are counted per value before the (small) anti join.
    """
    counts = (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    if isinstance(values, DataFrame):
        accepted = values.select(F.col(values.columns[0]).alias("value")).distinct()
        bad = counts.join(accepted, "value", "left_anti")
    else:
        bad = counts.filter(~F.col("value").isin(list(values)))
    return bad.select(F.lit(column).alias("column_name"), "value", "cnt")


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is false; an unknown (NULL) result passes."""
    return df.filter(~predicate)


def check_match_rate(summary: DataFrame, minimum: int = 90) -> DataFrame:
    """Summary rows whose match rate is below ``minimum`` percent (NULL passes)."""
    return summary.filter(F.col("match_rate") < F.lit(minimum))


def check_duplicate_breaks(report: DataFrame) -> DataFrame:
    """Trades that appear in more than one break report row, with counts.

    A report may carry ``weight``, the number of rows that each row stands for.
    """
    rows = F.sum("weight") if "weight" in report.columns else F.count(F.lit(1))
    return (report.groupBy("trade_id").agg(rows.alias("cnt"))
            .filter(F.col("cnt") > 1))


def source_freshness(feeds: dict[str, DataFrame], as_of: dt.datetime,
                     config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per feed: newest load time, its age in hours and pass/warn/error.

    Advisory only: the grade is reported and never stops a run. A feed with no
    loaded row is an error.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    rows = None
    for name, df in feeds.items():
        one = df.agg(F.max("ingested_at").alias("newest_ingested_at")) \
            .select(F.lit(name).alias("feed"), "newest_ingested_at")
        rows = one if rows is None else rows.unionByName(one)
    age = micros_between("newest_ingested_at", now)
    grade = (F.when(F.col("newest_ingested_at").isNull(), F.lit("error"))
             .when(age > F.lit(config.freshness_error_hours * MICROS_PER_HOUR), F.lit("error"))
             .when(age > F.lit(config.freshness_warn_hours * MICROS_PER_HOUR), F.lit("warn"))
             .otherwise(F.lit("pass")))
    return rows.select("feed", "newest_ingested_at",
                       hours_open("newest_ingested_at", None, now).alias("age_hours"),
                       grade.alias("grade"))


@dataclass(frozen=True)
class TableChecks:
    """The checks of one table in a suite."""

    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    accepted: dict = field(default_factory=dict)
    expressions: dict = field(default_factory=dict)


def _row_check_columns(checks: TableChecks) -> list[tuple[str, str, Column]]:
    out = []
    for c in checks.not_null:
        out.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for name, pred in checks.expressions.items():
        out.append(("expression", name, F.count_if(~pred)))
    return out


def _grouped_checks(tname: str, df: DataFrame, checks: TableChecks) -> DataFrame | None:
    """Uniqueness and accepted-value checks of one table in one grouped pass.

    The checked columns are unpivoted to (column, value) pairs and counted
    per pair once; each check then reads those counts. Values accepted from a
    table are matched with a join on the (small) counted pairs.
    """
    cols = list(dict.fromkeys(list(checks.unique) + list(checks.accepted)))
    if not cols:
        return None
    pairs = (df.select(*[F.col(c).cast("string").alias(c) for c in cols])
             .unpivot([], cols, "column", "value")
             .filter(F.col("value").isNotNull())
             .groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt")))
    verdicts = []
    for c in checks.unique:
        verdicts.append((F.lit("unique"), c, (F.col("column") == c) & (F.col("cnt") > 1)))
    table_lists = {}
    for c, values in checks.accepted.items():
        if isinstance(values, DataFrame):
            table_lists[c] = values
            verdicts.append((F.lit("accepted_values"), c,
                             (F.col("column") == c) & F.col(f"_ok_{c}").isNull()))
        else:
            verdicts.append((F.lit("accepted_values"), c,
                             (F.col("column") == c) & ~F.col("value").isin(list(values))))
    for c, values in table_lists.items():
        ok = (values.select(F.col(values.columns[0]).cast("string").alias("value")).distinct()
              .select("value", F.lit(c).alias("column"), F.lit(True).alias(f"_ok_{c}")))
        pairs = pairs.join(ok, ["column", "value"], "left")
    agg = pairs.agg(*[F.count_if(cond).alias(f"g{i}") for i, (_, _, cond) in enumerate(verdicts)])
    stack = F.explode(F.array(*[
        F.struct(kind.alias("check"), F.lit(c).alias("column"),
                 F.col(f"g{i}").cast("long").alias("failures"))
        for i, (kind, c, _) in enumerate(verdicts)]))
    return agg.select(stack.alias("r")).select(F.lit(tname).alias("table"), "r.check",
                                               "r.column", "r.failures")


def run_checks(tables: dict[str, DataFrame], suite: dict[str, TableChecks],
               extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run a suite: one row per check with ``table, check, column, failures, passed``.

    ``failures`` is the number of rows the check would return. Each table is
    read twice at most: once for its row checks (not-null, expressions) and
    once for its grouped checks (uniqueness, accepted values). ``extra`` adds
    ready-made checks (name -> offending rows), reported under table ``custom``.
    """
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    for tname, checks in suite.items():
        df = tables[tname]
        row_checks = _row_check_columns(checks)
        if row_checks:
            agg = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(row_checks)])
            stack = F.explode(F.array(*[
                F.struct(F.lit(kind).alias("check"), F.lit(col).alias("column"),
                         F.col(f"c{i}").cast("long").alias("failures"))
                for i, (kind, col, _) in enumerate(row_checks)]))
            parts.append(agg.select(stack.alias("r")).select(
                F.lit(tname).alias("table"), "r.check", "r.column", "r.failures"))
        grouped = _grouped_checks(tname, df, checks)
        if grouped is not None:
            parts.append(grouped)
    for name, offending in (extra or {}).items():
        parts.append(offending.agg(F.count(F.lit(1)).alias("failures"))
                     .select(F.lit("custom").alias("table"), F.lit(name).alias("check"),
                             F.lit(None).cast("string").alias("column"), "failures"))
    if not parts:
        return spark.createDataFrame([], "table string, check string, column string, "
                                         "failures bigint, passed boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def reconciliation_suite(symbols) -> dict[str, TableChecks]:
    """The standard suite over staged feeds, match sets and marts.

    ``symbols`` is the accepted symbol list (a list or a DataFrame of symbols).
    """
    staged = TableChecks(
        not_null=("trade_id", "symbol", "side", "quantity", "price"),
        unique=("trade_id",),
        accepted={"symbol": symbols, "side": list(SIDES)},
        expressions={"quantity > 0": F.col("quantity") > 0, "price > 0": F.col("price") > 0})
    return {
        "staged_broker": staged,
        "staged_exchange": staged,
        "matched_trades": TableChecks(
            not_null=("trade_id", "symbol", "side", "quantity", "price"),
            accepted={"status": ["MATCHED"]}),
        "mismatched_trades": TableChecks(
            not_null=("trade_id", "broker_price", "exchange_price", "break_type", "priority"),
            accepted={"break_type": list(BREAK_TYPES[:3]), "priority": list(PRIORITIES)},
            expressions={"price_diff >= 0": F.col("price_diff") >= 0}),
        "missing_trades": TableChecks(
            not_null=("trade_id", "break_type"),
            accepted={"break_type": list(BREAK_TYPES[3:]), "priority": ["HIGH"]}),
        "reconciliation_summary": TableChecks(
            not_null=("summary_date", "total_trades", "matched_count", "total_breaks",
                      "match_rate", "status"),
            accepted={"status": ["GOOD", "WARNING", "CRITICAL"]},
            expressions={"total_trades >= 0": F.col("total_trades") >= 0,
                         "matched_count >= 0": F.col("matched_count") >= 0,
                         "total_breaks >= 0": F.col("total_breaks") >= 0,
                         "match_rate between 0 and 100": F.col("match_rate").between(0, 100)}),
        "break_report": TableChecks(
            not_null=("trade_id", "break_type", "priority"),
            accepted={"break_type": list(BREAK_TYPES), "priority": list(PRIORITIES)}),
    }
