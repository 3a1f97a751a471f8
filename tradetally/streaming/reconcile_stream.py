"""Reconcile both feeds continuously as their files arrive.

Both landing folders are read as one stream, tagged by feed. Each micro-batch is added to
the two staged tables; then only the trades the batch touched are matched again, and what
they are now is added to the break table (see ``ChangeTable``). A break cleared by a
correction or by the late arrival of the other side is added as a row without a break
type, which takes it out. The match counts behind the running summary move by the
difference between what these trades counted before and after the batch.

Additions are numbered by batch id and each batch compares with what lies below its own
number, so a replayed batch leaves exactly the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradetally.config import BROKER, DEFAULT_CONFIG, EXCHANGE, ReconConfig
from tradetally.operators.matching import break_report, reconcile_pairs, report_from_pairs
from tradetally.operators.staging import is_valid, stage_batch
from tradetally.operators.summaries import match_counts, pair_sums, summary_from_counts
from tradetally.schemas import REPORT_SCHEMA, SUMMARY_COLUMNS
from tradetally.sources.changes import ChangeTable, TouchedTrades, staged_trades
from tradetally.sources.store import TableStore
from tradetally.streaming.staging_stream import read_landing

COUNTS = "match_counts"


def break_table(store: TableStore) -> ChangeTable:
    """Breaks by the batch that last touched their trade; cleared ones have no break type."""
    return ChangeTable(store, "current_breaks", T.StructType([*REPORT_SCHEMA, T.StructField("batch", T.LongType())]),
                       "batch")


def reconcile_micro_batch(store: TableStore, batch: DataFrame, batch_id: int,
                          config: ReconConfig = DEFAULT_CONFIG) -> None:
    """Apply one micro-batch of tagged raw rows of both feeds."""
    version = batch_id + 1
    batch = batch.persist()
    try:
        staged = {feed: staged_trades(store, f"staged_{feed}") for feed in (BROKER, EXCHANGE)}
        for feed, table in staged.items():
            table.add(stage_batch(batch.filter(F.col("feed") == feed).drop("feed"), feed), version)
        # With nothing staged before this batch, it touched every trade.
        first = not any(table.exists(before=version) for table in staged.values())
        touched = None if first else TouchedTrades.of(batch.filter(is_valid()))
        now = [table.by_trade(trades=touched) for table in staged.values()]
        if first:
            # One pass over the feeds writes the breaks and counts what matches.
            counted = Observation()
            breaks = report_from_pairs(reconcile_pairs(*now).observe(counted, *pair_sums()), config)
        else:
            was = match_counts(*[table.by_trade(version, touched) for table in staged.values()])
            counts = (match_counts(*now).unionByName(was.select(*[(-F.col(c)).alias(c) for c in was.columns]))
                      .unionByName(store.read_version_before(COUNTS, version))
                      .agg(*[F.sum(c).alias(c) for c in was.columns]))
            old = break_table(store).rows(version, touched)
            breaks = break_report(*now, config).join(old.select("trade_id").distinct(), "trade_id", "full_outer")
        break_table(store).add(breaks.withColumn("batch", F.lit(version).cast("long")), version, one_load=True)
        if first:
            counts = store.spark.createDataFrame([counted.get], "matched_count long, total_breaks long")
        store.write(counts, COUNTS, version)
    finally:
        batch.unpersist()


def stream_reconcile_feeds(spark: SparkSession, broker_landing: str, exchange_landing: str,
                           store: TableStore, checkpoint: str,
                           config: ReconConfig = DEFAULT_CONFIG,
                           max_files_per_batch: int | None = None) -> StreamingQuery:
    """Start the continuous reconciliation; read the breaks with ``current_breaks``.

    Runs with ``trigger(availableNow=True)`` and resumes from ``checkpoint``.
    """
    both = (read_landing(spark, broker_landing, max_files_per_batch)
            .withColumn("feed", F.lit(BROKER))
            .unionByName(read_landing(spark, exchange_landing, max_files_per_batch)
                         .withColumn("feed", F.lit(EXCHANGE))))

    def apply(batch: DataFrame, batch_id: int) -> None:
        reconcile_micro_batch(store, batch, batch_id, config)

    return (both.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def current_breaks(store: TableStore) -> DataFrame:
    return break_table(store).current().filter(F.col("break_type").isNotNull()).select(*REPORT_SCHEMA.names)


def current_summary(store: TableStore, as_of: dt.datetime,
                    config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The one-row match summary of everything that has arrived, dated ``as_of``."""
    counts = store.read(COUNTS)
    if counts is None:
        counts = match_counts(*[staged_trades(store, f"staged_{feed}").by_trade() for feed in (BROKER, EXCHANGE)])
    return summary_from_counts(counts.withColumn("summary_date", F.lit(as_of.date())), config).select(
        *SUMMARY_COLUMNS)
