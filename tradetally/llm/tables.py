"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradetally.sources.store import new_run_dir

# What counts as white space between words: space, tab, newline and their kin.
WORD_BREAKS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DICTIONARY_BYTES = 8 << 20


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read from there.

    Later steps start from the written table, so its work is done once and a
    lost executor costs no more than the tasks it ran.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``saved`` for tables that only the steps inside the block read.

    The folders that it made are removed at the end of the block. Numbers that occur
    often take about half the space, as a file's dictionary may hold a million of them.
    """
    folders = []

    def save(df: DataFrame, name: str) -> DataFrame:
        folders.append(new_run_dir(spark, name))
        df.write.option("parquet.dictionary.page.size", _DICTIONARY_BYTES).parquet(folders[-1])
        return spark.read.schema(df.schema).parquet(folders[-1])

    try:
        yield save
    finally:
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside the block pass at most this many rows at once to Python.

    A batch of wide rows is held by Spark and by the Python worker, several times over
    while it grows. The session's own limit holds again after the block.
    """
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    # A limit of 0 or less means none.
    spark.conf.set(limit, str(min(int(before), rows) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name
