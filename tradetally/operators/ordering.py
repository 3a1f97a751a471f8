"""Sorted listings with a 1-based position column, and paging.

A global ``row_number()`` window moves every row into one task. Instead the
rows are range-partitioned on the sort keys and sorted within partitions;
``monotonically_increasing_id`` then holds (partition, index in partition),
the per-partition row counts (one small row per partition) give each
partition's offset, and position = offset + index + 1. The work stays spread
over all tasks and only the per-partition counts are combined.

The tagged rows are checkpointed (written once to the session's checkpoint
folder) before they are counted and numbered: the range boundaries come from
a sample, and two evaluations of the same plan may split it differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.sources.store import store_root

_LOCAL_BITS = 33
# Rows that one task may sort to find a page.
MOST_GATHERED = 100_000


def sort_columns(df: DataFrame, keys: list[Column], tail_exclude=()) -> list[Column]:
    """Given keys first, then every other column ascending with NULLs last."""
    return keys + [F.col(c).asc_nulls_last() for c in df.columns if c not in tail_exclude]


def with_position(df: DataFrame, order: list[Column], position: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``position`` as first column.

    Rows equal in every sort key are interchangeable. The offsets are joined
    by broadcast (one row per partition), which keeps the range-partitioned,
    sorted layout, so the output partitions already come in position order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_idx", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    store_root(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over at most `n` rows.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"))
    out = (tagged.join(F.broadcast(offsets), "_part")
           .withColumn(position, (F.col("_offset") + F.col("_idx") + 1).cast("long")))
    return out.select(position, *df.columns)


def sorted_listing(df: DataFrame, keys: list[Column], position: str = "position") -> DataFrame:
    """Listing sorted by ``keys`` then by every column, with a position column."""
    return with_position(df, sort_columns(df, keys), position)


def paginate(df: DataFrame, order: list[Column], page: int, page_size: int = 20,
             position: str = "position") -> DataFrame:
    """One page (1-based) of ``df`` in ``order``, with positions in the whole list.

    Early pages gather only the first ``page * page_size`` rows: each task keeps its own
    top rows and the driver merges those (``TakeOrderedAndProject``). Pages that lie behind
    more than ``MOST_GATHERED`` rows are found by the positions of ``with_position``.
    """
    if page < 1:
        raise ValueError("pages start at 1")
    first = (page - 1) * page_size
    if first + page_size > MOST_GATHERED:
        numbered = with_position(df, order, position)
    else:
        numbered = (df.orderBy(*order).limit(first + page_size)
                    .withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long")))
    return (numbered.filter((F.col(position) > first) & (F.col(position) <= first + page_size))
            .select(position, *df.columns).orderBy(position))
