"""The end-of-day reconciliation run and mart publishing.

One run: grade source freshness (advisory), stage both feeds incrementally
into the store, join the staged feeds once and persist that join, derive the
summary, break report and SLA marts and the match sets from it, run the
quality suite, and publish the alert digest only when every check passes.

The feed join is written to the store and read back, which cuts the lineage
and lets every mart and check reuse it instead of joining the feeds again.
Only new loads are added to the staged feeds; every other table is published
as a new version (see ``TableStore``). So a rerun for the same day reads its own
previous staging, finds no new loads, and republishes the same content.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetally.config import BROKER, DEFAULT_CONFIG, EXCHANGE, ReconConfig
from tradetally.operators import matching, quality, resolution, staging, summaries
from tradetally.schemas import LEDGER_SCHEMA
from tradetally.sources.changes import ChangeTable, staged_trades
from tradetally.sources.store import TableStore


@dataclass
class ReconInputs:
    broker_raw: DataFrame
    exchange_raw: DataFrame
    ledger: DataFrame
    instruments: DataFrame


def stage_into(store: TableStore, raw: DataFrame, source: str, name: str) -> ChangeTable:
    """Add the loads of a raw feed that are new to the store; the staged feed with them."""
    staged = staged_trades(store, name)
    new = staging.new_since(raw, staged.rows() if staged.exists() else None)
    staged.add(staging.stage_batch(new, source))
    return staged


def publish_pairs(store: TableStore, b: ChangeTable, e: ChangeTable) -> DataFrame:
    """Join the staged feeds once and publish the collapsed pairs."""
    store.write(matching.reconcile_pairs(b.by_trade(), e.by_trade()), "reconciled_pairs")
    return store.read("reconciled_pairs")


def match_sets(pairs: DataFrame, config: ReconConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Matched, mismatched and missing trades derived from published pairs."""
    return {"matched_trades": matching.matched_from_pairs(pairs),
            "mismatched_trades": matching.mismatched_from_pairs(pairs, config),
            "missing_trades": matching.missing_from_pairs(pairs)}


@dataclass
class RunResult:
    summary: DataFrame
    tables: dict[str, DataFrame]
    checks_passed: bool


def publish_marts(inputs: ReconInputs, store: TableStore, as_of: dt.datetime,
                  config: ReconConfig = DEFAULT_CONFIG) -> tuple[dict[str, DataFrame], DataFrame]:
    """Stage both feeds, publish the join once, then the three marts.

    Returns the published tables (read back) and the one-row counts.
    """
    out: dict[str, DataFrame] = {}
    b = stage_into(store, inputs.broker_raw, BROKER, "staged_broker")
    e = stage_into(store, inputs.exchange_raw, EXCHANGE, "staged_exchange")
    out["staged_broker"], out["staged_exchange"] = b.current(), e.current()
    pairs = publish_pairs(store, b, e)
    out["reconciled_pairs"] = pairs
    counts = summaries.counts_from_pairs(pairs, config)
    summary = (summaries.summary_from_counts(counts.withColumn("summary_date",
                                                               F.lit(as_of.date())), config)
               .select("summary_date", "total_trades", "matched_count", "total_breaks",
                       "match_rate", "status"))
    marts = {
        "reconciliation_summary": summary,
        "break_report": matching.report_from_pairs(pairs, config),
        "sla_report": resolution.sla_report(inputs.ledger.select(*LEDGER_SCHEMA.names), as_of,
                                            config),
    }
    for name, df in marts.items():
        store.write(df, name)
        out[name] = store.read(name)
    return out, counts


def quality_results(published: dict[str, DataFrame], instruments: DataFrame,
                    config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The standard suite over staged feeds, match sets and marts, plus the two
    business assertions (minimum match rate, no trade reported twice)."""
    sets = match_sets(published["reconciled_pairs"], config)
    suite = quality.reconciliation_suite(instruments.select("symbol"))
    tables = {"staged_broker": published["staged_broker"],
              "staged_exchange": published["staged_exchange"], **sets,
              "reconciliation_summary": published["reconciliation_summary"],
              "break_report": published["break_report"]}
    extra = {
        "match_rate_at_least_minimum": quality.check_match_rate(
            published["reconciliation_summary"], config.min_match_rate),
        "no_duplicate_breaks": quality.check_duplicate_breaks(published["break_report"]),
    }
    return quality.run_checks(tables, suite, extra)


def run_quality_suite(inputs: ReconInputs, store: TableStore, as_of: dt.datetime,
                      config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish staging and marts, run the suite, publish and return its results."""
    published, _ = publish_marts(inputs, store, as_of, config)
    store.write(quality_results(published, inputs.instruments, config), "quality_results")
    return store.read("quality_results")


def run_end_of_day(inputs: ReconInputs, store: TableStore, as_of: dt.datetime,
                   config: ReconConfig = DEFAULT_CONFIG) -> RunResult:
    """The nightly job; every output is published in ``store`` and returned read back."""
    fresh = quality.source_freshness({BROKER: inputs.broker_raw, EXCHANGE: inputs.exchange_raw},
                                     as_of, config)
    store.write(fresh, "source_freshness")
    out, counts = publish_marts(inputs, store, as_of, config)
    out["source_freshness"] = store.read("source_freshness")
    store.write(quality_results(out, inputs.instruments, config), "quality_results")
    out["quality_results"] = store.read("quality_results")
    passed = out["quality_results"].filter(~F.col("passed")).limit(1).count() == 0
    if passed:
        digest = summaries.digest_from_counts(counts, as_of, config)
        store.write(digest, "alert_digest")
        out["alert_digest"] = store.read("alert_digest")
    return RunResult(out["reconciliation_summary"], out, passed)


def materialize_marts(inputs: ReconInputs, store: TableStore, as_of: dt.datetime,
                      config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the three marts as replaced tables and the match sets as views.

    Returns one row per published object with the row count read back from it.
    """
    spark = inputs.broker_raw.sparkSession
    published, _ = publish_marts(inputs, store, as_of, config)
    rows = [(name, "table", published[name].count())
            for name in ("reconciliation_summary", "break_report", "sla_report")]
    pairs = published["reconciled_pairs"]
    for name, df in match_sets(pairs, config).items():
        df.createOrReplaceTempView(name)
        rows.append((name, "view", spark.table(name).count()))
    return spark.createDataFrame(rows, "object_name string, kind string, row_count bigint")
