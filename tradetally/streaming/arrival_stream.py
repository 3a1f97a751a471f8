"""Alert on trades that one side reports and the other does not in time.

Both landing folders are read as one stream. Spark keeps, in the query's checkpointed
state, when each trade first reached either feed. Files may arrive in any order, so an
arrival can still move to an earlier load, and no trade can be forgotten; on a large
history keep the state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).

What a micro-batch changes is added to a table under the batch's number (see
``ChangeTable``), so a replayed batch neither loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradetally.config import BROKER, EXCHANGE
from tradetally.functions.arithmetic import MICROS_PER_HOUR, micros_between
from tradetally.operators.staging import is_valid
from tradetally.sources.changes import ChangeTable
from tradetally.sources.store import TableStore
from tradetally.streaming.staging_stream import read_landing

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("trade_id", T.StringType()), T.StructField("broker_at", T.TimestampNTZType()),
    T.StructField("exchange_at", T.TimestampNTZType()), T.StructField("batch", T.LongType())])


def arrivals(store: TableStore) -> ChangeTable:
    """When each trade first reached either feed, by the batch that last changed it."""
    return ChangeTable(store, "arrivals", ARRIVAL_SCHEMA, "batch")


def stream_arrivals(spark: SparkSession, broker_landing: str, exchange_landing: str, store: TableStore,
                    checkpoint: str, max_files_per_batch: int | None = None) -> StreamingQuery:
    """Start recording arrivals; runs until every present file is in and resumes from ``checkpoint``."""
    both = [read_landing(spark, landing, max_files_per_batch).where(is_valid() & F.col("ingested_at").isNotNull())
            .select("trade_id", *(F.when(F.lit(feed == side), F.col("ingested_at")).alias(f"{side}_at")
                                  for side in (BROKER, EXCHANGE)))
            for feed, landing in ((BROKER, broker_landing), (EXCHANGE, exchange_landing))]
    first = both[0].unionByName(both[1]).groupBy("trade_id").agg(
        F.min("broker_at").alias("broker_at"), F.min("exchange_at").alias("exchange_at"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrivals(store).add(batch.withColumn("batch", F.lit(batch_id + 1).cast("long")), batch_id + 1, one_load=True)

    return (first.writeStream.outputMode("update").foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def overdue_trades(arrived: DataFrame, as_of: dt.datetime, hours: int = 4) -> DataFrame:
    """Trades whose counterpart had not arrived ``hours`` after them; alerts stay when it comes later.

    Exactly ``hours`` is in time. Trades whose time is not up at ``as_of`` are left out.
    """
    first, limit = F.least("broker_at", "exchange_at"), hours * MICROS_PER_HOUR
    later = F.when(F.col("broker_at").isNotNull() & F.col("exchange_at").isNotNull(), F.greatest("broker_at", "exchange_at"))
    return (arrived.select("trade_id", F.when(F.col("broker_at") == first, BROKER).otherwise(EXCHANGE).alias("present_in"),
                           first.alias("arrived_at"), later.alias("counterpart_at"))
            .where((F.col("counterpart_at").isNull() | (micros_between("arrived_at", "counterpart_at") > limit))
                   & (micros_between("arrived_at", as_of) >= limit)))
