"""Keep a staged feed current from trade files arriving in a landing folder.

Each micro-batch's valid, normalised rows are added to the staged table, in which the
rows of a trade's greatest load time count (see ``ChangeTable``). So a file that arrives
late never replaces newer rows, two files of the same load add up, and nothing already
staged is written again.

Progress is kept in the query checkpoint; additions are numbered by batch id, so a batch
replayed after a failure replaces its own addition instead of applying itself twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradetally.operators.staging import stage_batch
from tradetally.schemas import TRADE_SCHEMA
from tradetally.sources.changes import staged_trades
from tradetally.sources.store import TableStore

# Spark skips files this much older than the newest one it has seen.
NEVER_TOO_OLD = "36500d"


def read_landing(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder (or one file) with the trade schema.

    A single file is read as a one-file pattern rooted at its folder. Files load
    whatever their modification time. A file is known by its path: the same path
    loads once, while a copy under another name is a new delivery whose rows count
    again, as rows of one load may rightly repeat.
    """
    reader = spark.readStream.schema(TRADE_SCHEMA).option("maxFileAge", NEVER_TOO_OLD)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(landing)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        parent = path.getParent().toString()
        reader = reader.option("basePath", parent)
        landing = f"{parent}/{{{path.getName()}}}"
    return reader.parquet(landing)


def stream_stage_trades(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                        source: str, name: str | None = None,
                        max_files_per_batch: int | None = None) -> StreamingQuery:
    """Start staging ``landing`` into ``store`` and return the running query.

    The query runs with ``trigger(availableNow=True)``: it processes every
    file present when started, then stops; start it again to pick up later
    files. It resumes from ``checkpoint`` after a stop or a failure.
    """
    table = name or f"staged_{source}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        staged_trades(store, table).add(stage_batch(batch, source), batch_id + 1)

    return (read_landing(spark, landing, max_files_per_batch).writeStream
            .foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())
