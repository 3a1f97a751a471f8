"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, root)``, where ``root`` is a folder holding
``broker_trades.parquet``, ``exchange_trades.parquet``, ``break_ledger.parquet``,
``break_actions.parquet`` and ``instruments.parquet``, and returns a DataFrame.
Jobs that publish something (staged feeds, marts, ledger snapshots, exports)
write it into a fresh run folder of the session's table store and return the
published data read back, so the caller sees exactly what readers will see.

``RUN_AS_OF`` is the end-of-day run the tables describe: trades of the
weekdays up to 2026-06-30, reconciled at midnight.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.config import (
    BROKER, DEFAULT_CONFIG, EXCHANGE, MISSING_FROM_BROKER, MISSING_FROM_EXCHANGE, ReconConfig,
)
from tradetally.operators import (
    assignment, causes, risk, ledger as ledger_ops, matching, monitoring, outcomes, pairing, positions, quality,
    resolution, staging, summaries, worklist,
)
from tradetally.plans import daily, replay
from tradetally.schemas import LEDGER_SCHEMA, REPORT_SCHEMA, STAGED_SCHEMA, TRADE_SCHEMA
from tradetally.sources import sinks
from tradetally import streaming
from tradetally.streaming.arrival_stream import arrivals, overdue_trades
from tradetally.streaming.reconcile_stream import current_breaks, current_summary
from tradetally.sources import feeds as sources
from tradetally.sources.changes import staged_trades
from tradetally.sources.store import TableStore, new_run_dir

RUN_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)
# Boundary between staged history and the new batch in the incremental-load jobs.
HISTORY_UNTIL = dt.datetime(2026, 6, 1)


class Tables:
    """The input tables of one folder, read lazily with their fixed schemas."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime = RUN_AS_OF,
                 config: ReconConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.config = config

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    @property
    def broker_raw(self) -> DataFrame:
        return sources.read_table(self.spark, self.path("broker_trades"), TRADE_SCHEMA)

    @property
    def exchange_raw(self) -> DataFrame:
        return sources.read_table(self.spark, self.path("exchange_trades"), TRADE_SCHEMA)

    @property
    def ledger(self) -> DataFrame:
        return sources.read_ledger(self.spark, self.path("break_ledger"))

    @property
    def actions(self) -> DataFrame:
        return sources.read_actions(self.spark, self.path("break_actions"))

    @property
    def instruments(self) -> DataFrame:
        return sources.read_instruments(self.spark, self.path("instruments"))

    def versions(self, feed: str, keys=matching.DETAIL_KEYS, parts: int | None = None) -> DataFrame:
        """A staged feed with equal rows counted as ``copies``.

        Rows count as equal if they agree on ``keys``, so what a job does not need is
        neither read nor shuffled.
        """
        raw = self.broker_raw if feed == BROKER else self.exchange_raw
        return staging.latest_versions(staging.stage_batch(raw, feed).select("trade_id", "ingested_at", *keys),
                                       parts=parts)

    def counted(self) -> list[DataFrame]:
        """Both staged feeds with only what match counts need.

        Counting sorts the trades of a task several times, so its tasks are not merged.
        """
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return [self.versions(feed, matching.COUNT_KEYS, parts) for feed in (BROKER, EXCHANGE)]

    @property
    def broker(self) -> DataFrame:
        """Staged broker feed (all loads applied)."""
        return staging.stage_trades(self.broker_raw, BROKER)

    @property
    def exchange(self) -> DataFrame:
        """Staged exchange feed (all loads applied)."""
        return staging.stage_trades(self.exchange_raw, EXCHANGE)

    def pairs(self, keys=matching.DETAIL_KEYS) -> DataFrame:
        """The reconciled pairs of the staged feeds."""
        return matching.reconcile_pairs(self.versions(BROKER, keys), self.versions(EXCHANGE, keys), keys)

    def report(self) -> DataFrame:
        return matching.report_from_pairs(self.pairs(), self.config)

    def report_weighted(self) -> DataFrame:
        return matching.report_projection(
            self.pairs().filter(F.col("outcome") != "MATCHED"), self.config)

    def feeds(self) -> dict[str, DataFrame]:
        return {BROKER: self.broker_raw, EXCHANGE: self.exchange_raw}

    def worklist(self) -> DataFrame:
        return worklist.break_worklist(self.report(), self.ledger, self.as_of, self.config)

    def worklist_weighted(self) -> DataFrame:
        """The worklist with equal rows collapsed into a ``weight``, for counting."""
        return worklist.break_worklist(self.report_weighted(), self.ledger, self.as_of, self.config)

    def break_kinds(self) -> DataFrame:
        """Break type, priority and weight of every collapsed break, from the
        narrowest join (price and quantity only)."""
        pairs = self.pairs(matching.COUNT_KEYS).filter(F.col("outcome") != "MATCHED")
        return pairs.select(F.col("outcome").alias("break_type"),
                            matching.pair_priority(self.config).alias("priority"), "weight")

    def counts(self) -> DataFrame:
        """One row: matched, breaks and breaks per priority, from one pass over the join."""
        return summaries.counts_from_pairs(self.pairs(matching.COUNT_KEYS), self.config)

    def summary(self) -> DataFrame:
        return summaries.reconciliation_summary(*self.counted(), self.as_of, self.config)

    def inputs(self) -> daily.ReconInputs:
        return daily.ReconInputs(self.broker_raw, self.exchange_raw, self.ledger,
                                 self.instruments)

    @cached_property
    def run_store(self) -> TableStore:
        return TableStore(self.spark, new_run_dir(self.spark, "run"))

    def publish(self, df: DataFrame, name: str, schema=None) -> DataFrame:
        """Write ``df`` as a new version in this run's store and read it back."""
        self.run_store.write(df, name)
        return self.run_store.read(name, schema if schema is not None else df.schema)


# Staging ------------------------------------------------------------------------------

def stage_broker_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stage the broker feed into the staged history and publish it."""
    t = Tables(spark, root)
    return _stage_into_store(t, t.broker_raw, BROKER, "staged_broker")


def stage_exchange_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stage the exchange feed into the staged history and publish it."""
    t = Tables(spark, root)
    return _stage_into_store(t, t.exchange_raw, EXCHANGE, "staged_exchange")


def _stage_into_store(t: Tables, raw: DataFrame, source: str, name: str) -> DataFrame:
    return t.publish(staging.stage_trades(raw, source), name, STAGED_SCHEMA)


def normalize_trades(spark: SparkSession, root: str) -> DataFrame:
    """Raw broker rows with trimmed, upper-cased symbol and side, tagged 'broker'."""
    return staging.normalize_trades(Tables(spark, root).broker_raw, BROKER)


def valid_trades(spark: SparkSession, root: str) -> DataFrame:
    """Raw broker rows that pass staging validation."""
    return staging.valid_trades(Tables(spark, root).broker_raw)


# Matching -----------------------------------------------------------------------------

def break_report(spark: SparkSession, root: str) -> DataFrame:
    """Every break between the staged feeds; published as the break report mart."""
    t = Tables(spark, root)
    return t.publish(t.report(), "break_report")


def reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row match summary; published as the summary mart."""
    t = Tables(spark, root)
    return t.publish(t.summary(), "reconciliation_summary")


def matched_trades(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of staged trades that agree on trade_id, price and quantity."""
    return matching.matched_from_pairs(Tables(spark, root).pairs())


def mismatched_trades(spark: SparkSession, root: str) -> DataFrame:
    """Pairs on the same trade_id whose price or quantity differ, with both values."""
    t = Tables(spark, root)
    return matching.mismatched_from_pairs(t.pairs(), t.config)


def missing_from_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Staged broker rows whose trade_id never occurs on the exchange side."""
    t = Tables(spark, root)
    return matching.missing_from_exchange(t.broker, t.exchange)


def missing_from_broker(spark: SparkSession, root: str) -> DataFrame:
    """Staged exchange rows whose trade_id never occurs on the broker side."""
    t = Tables(spark, root)
    return matching.missing_from_broker(t.broker, t.exchange)


def missing_trades(spark: SparkSession, root: str) -> DataFrame:
    """Both kinds of one-sided trades in one set."""
    return matching.missing_from_pairs(Tables(spark, root).pairs())


def explain_missing_trades(spark: SparkSession, root: str) -> DataFrame:
    """The likely cause of every one-sided trade, with the trade that points to it."""
    t = Tables(spark, root)
    # Read several times below, so the feeds are joined once and published.
    pairs = t.publish(t.pairs(), "reconciled_pairs")
    return causes.explain_missing_trades(pairs, t.broker_raw, t.exchange_raw)


def matched_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Matched pairs whose two sides disagree on symbol or side."""
    return matching.attribute_conflicts_from_pairs(Tables(spark, root).pairs())


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of both feeds that staging drops, with the reason; published."""
    t = Tables(spark, root)
    rejected = staging.rejected_rows(t.broker_raw, BROKER).unionByName(
        staging.rejected_rows(t.exchange_raw, EXCHANGE))
    return t.publish(rejected, "rejected_rows")


def new_since(spark: SparkSession, root: str) -> DataFrame:
    """Raw broker rows newer than the mark of the history staged before 2026-06-01."""
    t = Tables(spark, root)
    cutoff = F.lit(HISTORY_UNTIL).cast("timestamp_ntz")
    history = staging.stage_trades(t.broker_raw.filter(F.col("ingested_at") < cutoff), BROKER)
    return staging.new_since(t.broker_raw, history)


def upsert_trades(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the June broker loads into the history staged before them; published."""
    t = Tables(spark, root)
    cutoff = F.lit(HISTORY_UNTIL).cast("timestamp_ntz")
    history = t.publish(
        staging.stage_trades(t.broker_raw.filter(F.col("ingested_at") < cutoff), BROKER),
        "staged_broker", STAGED_SCHEMA)
    batch = staging.normalize_trades(
        staging.valid_trades(t.broker_raw.filter(F.col("ingested_at") >= cutoff)), BROKER)
    return t.publish(staging.upsert_trades(history, batch), "staged_broker", STAGED_SCHEMA)


def land_trade_batch(spark: SparkSession, root: str) -> DataFrame:
    """Land the whole broker feed as one batch stamped with the run time; published."""
    t = Tables(spark, root)
    landed, rejected = sources.land_trades(t.broker_raw, t.as_of)
    t.publish(rejected, "landing_quarantine")
    return t.publish(landed, "broker_trades_landed")


def read_trade_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw broker feed read with its fixed schema; files of other types are refused."""
    return sources.read_trades(spark, Tables(spark, root).path("broker_trades"))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The resolution ledger read with its fixed schema (empty if absent)."""
    return Tables(spark, root).ledger


# Breakdowns ---------------------------------------------------------------------------

def breaks_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Break counts per priority, with the priority's rank."""
    return summaries.breaks_by_priority(Tables(spark, root).break_kinds())


def breaks_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Break counts per break type."""
    return summaries.breaks_by_type(Tables(spark, root).break_kinds())


def breaks_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Break counts per symbol with the instrument name."""
    t = Tables(spark, root)
    return summaries.breaks_by_symbol(t.report_weighted(), t.instruments)


def daily_break_counts(spark: SparkSession, root: str) -> DataFrame:
    """Break counts per trade date and break type."""
    return summaries.daily_break_counts(Tables(spark, root).report_weighted())


def summary_by_trade_date(spark: SparkSession, root: str) -> DataFrame:
    """Match statistics per trade date."""
    t = Tables(spark, root)
    pairs = t.pairs(("traded_at",) + matching.COUNT_KEYS)
    return summaries.summary_by_trade_date_from_pairs(pairs, t.config)


def break_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of price differences per priority."""
    return summaries.break_amount_quantiles(Tables(spark, root).report())


def alert_digest(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day digest, from one pass over the feed join."""
    t = Tables(spark, root)
    return summaries.digest_from_counts(t.counts(), t.as_of, t.config)


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """The break types and symbols offered as filter choices."""
    return summaries.filter_options(Tables(spark, root).report_weighted())


def filter_breaks(spark: SparkSession, root: str) -> DataFrame:
    """HIGH and MEDIUM price mismatches and missing-from-exchange breaks on the MAIN board."""
    t = Tables(spark, root)
    main = t.instruments.filter(F.col("board") == "MAIN")
    return worklist.filter_breaks(t.report(), priorities=["HIGH", "MEDIUM"],
                                  break_types=["PRICE_MISMATCH", "MISSING_FROM_EXCHANGE"],
                                  symbols=main)


def triage_order(spark: SparkSession, root: str) -> DataFrame:
    """The break report with positions: most urgent first, then oldest trade."""
    return worklist.triage_order(Tables(spark, root).report())


def recent_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The break report with positions: newest trade first."""
    return worklist.recent_breaks(Tables(spark, root).report())


# Worklist -----------------------------------------------------------------------------

def break_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Every reported break joined to its ledger entries, with SLA hours left."""
    return Tables(spark, root).worklist()


def filter_worklist(spark: SparkSession, root: str) -> DataFrame:
    """The worklist narrowed to the default statuses (unassigned, in progress)."""
    return worklist.filter_worklist(Tables(spark, root).worklist())


def worklist_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts of the whole worklist."""
    return worklist.worklist_kpis(Tables(spark, root).worklist_weighted())


def page_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows shown, rows in all and pages of the default-filtered worklist."""
    t = Tables(spark, root)
    return worklist.page_stats(t.worklist_weighted(), page_size=t.config.page_size)


def worklist_page(spark: SparkSession, root: str) -> DataFrame:
    """Page 2 of the default-filtered worklist in urgency order, with SLA bands."""
    t = Tables(spark, root)
    return worklist.worklist_page(t.worklist(), page=2, page_size=t.config.page_size,
                                  config=t.config)


def worklist_by_urgency(spark: SparkSession, root: str) -> DataFrame:
    """The whole worklist with positions in urgency order."""
    return worklist.worklist_by_urgency(Tables(spark, root).worklist())


def worklist_by_age(spark: SparkSession, root: str) -> DataFrame:
    """The whole worklist with positions: priority, then oldest trade."""
    return worklist.worklist_by_age(Tables(spark, root).worklist())


def break_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail card of the first trade (by id) that someone is working on."""
    t = Tables(spark, root)
    wl = t.worklist()
    chosen = worklist.first_in_progress_trade(wl).first()
    if chosen is None:
        return wl.limit(0)
    return worklist.break_detail(wl, chosen["trade_id"])


# Resolution ---------------------------------------------------------------------------

def sla_report(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger break graded against its SLA; published as the SLA mart."""
    t = Tables(spark, root)
    return t.publish(resolution.sla_report(t.ledger, t.as_of, t.config), "sla_report")


def resolution_log(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger row with the hours it has been open or took to resolve."""
    t = Tables(spark, root)
    return resolution.resolution_log(t.ledger, t.as_of)


def sla_tracker(spark: SparkSession, root: str) -> DataFrame:
    """The SLA report, most urgent priority first, then newest detection."""
    t = Tables(spark, root)
    return resolution.sla_tracker(resolution.sla_report(t.ledger, t.as_of, t.config))


def resolution_log_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """The resolution log with the newest detections first."""
    t = Tables(spark, root)
    return resolution.resolution_log_newest_first(resolution.resolution_log(t.ledger, t.as_of))


def worklist_kpis_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts of the worklist for every symbol on it."""
    return worklist.worklist_kpis_by_symbol(Tables(spark, root).worklist_weighted())


def position_differences(spark: SparkSession, root: str) -> DataFrame:
    """Net positions of both books by symbol and trade date, and their differences."""
    t = Tables(spark, root)
    return positions.position_differences(t.broker, t.exchange)


def open_resolution_log(spark: SparkSession, root: str) -> DataFrame:
    """The resolution log limited to OPEN and IN_PROGRESS rows."""
    t = Tables(spark, root)
    return resolution.filter_resolution_log(resolution.resolution_log(t.ledger, t.as_of))


def resolution_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Counts by status and mean resolution hours of the resolution log."""
    t = Tables(spark, root)
    return resolution.resolution_kpis(resolution.resolution_log(t.ledger, t.as_of))


def resolution_time_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean resolution hours and count of resolved breaks per break type."""
    return resolution.resolution_time_by_type(Tables(spark, root).ledger)


def break_aging_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved ledger breaks counted by priority and age band."""
    t = Tables(spark, root)
    return resolution.break_aging_buckets(t.ledger, t.as_of)


def sla_breach_rate_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """SLA outcome counts and breach rate per priority."""
    t = Tables(spark, root)
    return resolution.sla_breach_rate_by_priority(
        resolution.sla_report(t.ledger, t.as_of, t.config))


def operator_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per assignee: open, in-progress and resolved counts and mean resolution hours."""
    return resolution.operator_workload(Tables(spark, root).ledger)


def stale_ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved ledger rows whose trade is no longer a break."""
    t = Tables(spark, root)
    return resolution.stale_ledger_entries(t.ledger, t.report_weighted())


# Ledger updates -----------------------------------------------------------------------

def _next_ledger(t: Tables, new_ledger: DataFrame) -> DataFrame:
    return t.publish(new_ledger, "break_ledger", LEDGER_SCHEMA)


def apply_break_actions(spark: SparkSession, root: str) -> DataFrame:
    """Apply the batch of operator actions and publish the next ledger snapshot."""
    t = Tables(spark, root)
    return _next_ledger(t, ledger_ops.apply_actions(t.ledger, t.report_weighted(), t.actions,
                                                    t.config))


def ledger_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state that each ledger entry has held under the operators' actions, and from when until when."""
    t = Tables(spark, root)
    return ledger_ops.ledger_history(t.ledger, t.report_weighted(), t.actions, t.config)


def take_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Apply only the take-ownership presses; publish the next ledger snapshot."""
    t = Tables(spark, root)
    return _next_ledger(t, ledger_ops.take_ownership(t.ledger, t.report_weighted(), t.actions,
                                                     t.config))


def resolve_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Apply only the resolve presses; publish the next ledger snapshot."""
    t = Tables(spark, root)
    return _next_ledger(t, ledger_ops.resolve_breaks(t.ledger, t.report_weighted(), t.actions,
                                                     t.config))


def escalate_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Apply only the escalate presses; publish the next ledger snapshot."""
    t = Tables(spark, root)
    return _next_ledger(t, ledger_ops.escalate_breaks(t.ledger, t.report_weighted(), t.actions,
                                                      t.config))


def append_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log every unlogged reported break as OPEN; publish the next ledger snapshot."""
    t = Tables(spark, root)
    return _next_ledger(t, ledger_ops.append_ledger_rows(t.ledger, t.report_weighted(), t.as_of))


# Quality and monitoring ---------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Not-null check on the raw broker trade_id: the offending rows."""
    return quality.check_not_null(Tables(spark, root).broker_raw, "trade_id")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness check on the staged broker trade_id: repeated ids with counts."""
    return quality.check_unique(Tables(spark, root).broker, "trade_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged broker symbols outside the instrument list and sides other than BUY/SELL."""
    t = Tables(spark, root)
    staged = t.broker
    return quality.check_accepted_values(staged, "symbol", t.instruments.select("symbol")) \
        .unionByName(quality.check_accepted_values(staged, "side", ["BUY", "SELL"]))


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Raw broker rows whose quantity is not positive."""
    return quality.check_expression(Tables(spark, root).broker_raw, F.col("quantity") > 0)


def check_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """The summary row when the match rate is below the minimum."""
    t = Tables(spark, root)
    return quality.check_match_rate(t.summary(), t.config.min_match_rate)


def check_duplicate_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Trades reported as a break more than once, with counts."""
    return quality.check_duplicate_breaks(Tables(spark, root).report_weighted())


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Age of each raw feed's newest load, graded pass, warn or error."""
    t = Tables(spark, root)
    return quality.source_freshness(t.feeds(), t.as_of, t.config)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per feed and days between trade date and load date."""
    return monitoring.late_arrivals(Tables(spark, root).feeds())


def trade_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Trades re-sent in several loads of a feed, and what changed."""
    return monitoring.trade_corrections(Tables(spark, root).feeds())


def approx_distinct_trades_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Row count and approximate distinct trade ids per feed and load date."""
    return monitoring.approx_distinct_trades_by_day(Tables(spark, root).feeds())


# Composed runs ------------------------------------------------------------------------

def end_of_day_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The nightly run into a fresh store; returns the published summary."""
    t = Tables(spark, root)
    return daily.run_end_of_day(t.inputs(), t.run_store, t.as_of, t.config).summary


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Failure count per data-quality test over staged feeds, match sets and marts."""
    t = Tables(spark, root)
    return daily.run_quality_suite(t.inputs(), t.run_store, t.as_of, t.config)


def materialize_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts as tables and the match sets as views; row count of each."""
    t = Tables(spark, root)
    return daily.materialize_marts(t.inputs(), t.run_store, t.as_of, t.config)


def replay_daily_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The summary each daily run would have published, one row per load day."""
    t = Tables(spark, root)
    return replay.replay_daily_summaries(t.broker_raw, t.exchange_raw, t.config)


def break_history(spark: SparkSession, root: str) -> DataFrame:
    """When each trade became a break and when that cleared, over the daily loads."""
    t = Tables(spark, root)
    return replay.break_history(t.broker_raw, t.exchange_raw, t.config)


def latest_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary the latest run published: all loads applied, dated by the newest one.

    No row when there are no loads.
    """
    t = Tables(spark, root)
    loads = t.broker_raw.select("ingested_at").unionByName(t.exchange_raw.select("ingested_at"))
    newest = loads.agg(F.max("ingested_at")).first()[0]
    latest = summaries.reconciliation_summary(*t.counted(), newest or t.as_of, t.config)
    return latest if newest else latest.limit(0)


def export_breaks_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the break report as a dated CSV folder and read the files back."""
    t = Tables(spark, root)
    path = sinks.export_breaks_csv(t.report(), t.run_store.base, t.as_of)
    return sinks.read_csv(spark, path, REPORT_SCHEMA)


# Streaming ----------------------------------------------------------------------------

def stream_stage_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stage the broker feed as a file stream into a fresh store; the final staged table."""
    t = Tables(spark, root)
    store = t.run_store
    q = streaming.stream_stage_trades(spark, t.path("broker_trades"), store,
                                      f"{store.base}/_checkpoints/stage_broker", BROKER)
    q.awaitTermination()
    return staged_trades(store, "staged_broker").current()


def _reconcile_streams(t: Tables) -> TableStore:
    """Reconcile both feeds as file streams until every file is in; the store of the results."""
    store = t.run_store
    streaming.stream_reconcile_feeds(
        t.spark, t.path("broker_trades"), t.path("exchange_trades"), store,
        f"{store.base}/_checkpoints/reconcile", t.config).awaitTermination()
    return store


def stream_reconcile_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile both feeds as file streams; the current break table when all arrived."""
    return current_breaks(_reconcile_streams(Tables(spark, root)))


def stream_reconcile_feeds_summary(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile both feeds as file streams; the running summary when all arrived."""
    t = Tables(spark, root)
    return current_summary(_reconcile_streams(t), t.as_of, t.config)


def breach_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each open ledger break breaches its SLA, learned from resolved ones."""
    t = Tables(spark, root)
    return risk.breach_risk_scores(t.ledger, t.as_of, t.config)


# Patterns among breaks ----------------------------------------------------------------

def pair_missing_trades(spark: SparkSession, root: str) -> DataFrame:
    """One-sided trades of both feeds that are probably one trade under two ids, each used once."""
    t = Tables(spark, root)
    # Read several times, so the feeds are joined once and published.
    missing = t.publish(matching.missing_weighted(t.pairs()), "missing_trades")
    return pairing.pair_missing_trades(*(missing.where(F.col("break_type") == kind) for kind in (
        MISSING_FROM_EXCHANGE, MISSING_FROM_BROKER)))


def likely_wrong_price(spark: SparkSession, root: str) -> DataFrame:
    """Every price break beside the symbol's last agreed price, with the side that is further off."""
    t = Tables(spark, root)
    return matching.expand(outcomes.likely_wrong_price(t.publish(t.pairs(), "reconciled_pairs")))


def break_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of symbol, side, hour and board that break clearly more often than usual."""
    t = Tables(spark, root)
    return outcomes.break_drivers(t.pairs(), t.instruments)


def break_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    """The date on which each symbol's break rate shifted most, and whether that is more than chance."""
    return outcomes.break_rate_changes(Tables(spark, root).pairs())


def break_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Breaks opened, resolved, still open and overdue on every day up to the run's last one."""
    t = Tables(spark, root)
    return resolution.break_backlog_by_day(t.ledger, t.as_of.date() - dt.timedelta(days=1), t.config)


def assign_breaks(spark: SparkSession, root: str) -> DataFrame:
    """All unassigned breaks, most urgent first, dealt to the operators with the least to do."""
    t = Tables(spark, root)
    return assignment.assign_breaks(t.report_weighted(), t.ledger)


def unmatched_after_delay(spark: SparkSession, root: str) -> DataFrame:
    """Watch both feeds as file streams; the trades whose counterpart was not there in four hours."""
    t = Tables(spark, root)
    store = t.run_store
    streaming.stream_arrivals(spark, t.path("broker_trades"), t.path("exchange_trades"), store,
                              f"{store.base}/_checkpoints/arrivals").awaitTermination()
    return overdue_trades(arrivals(store).current(), t.as_of)
