"""Staging of a raw trade feed: validate, normalise, load incrementally, upsert.

A load is the set of rows sharing one ``ingested_at``. Applying loads in
increasing order, where each load's valid rows replace every staged row with
the same ``trade_id``, leaves for each trade exactly the valid rows of the
latest load that holds one. ``latest_load_rows`` computes that in one pass, so a
first run over months of history and a daily run over one new load are the same
operation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.operators.matching import expand
from tradetally.schemas import STAGED_COLUMNS, TRADE_COLUMNS


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other space stay."""
    return F.trim(c)


def is_valid(prefix: str = "") -> Column:
    """A row is stageable with an id and a symbol and a positive quantity and price."""
    return (F.col(f"{prefix}trade_id").isNotNull() & F.col(f"{prefix}symbol").isNotNull()
            & (F.col(f"{prefix}quantity") > 0) & (F.col(f"{prefix}price") > 0))


def valid_trades(raw: DataFrame) -> DataFrame:
    """Raw rows that pass validation, unchanged; a NULL quantity or price fails.

    A filter drops rows whose condition is NULL, so the plain conjunction is
    exact and every conjunct is pushed into the Parquet scan.
    """
    return raw.filter(is_valid())


def normalize_trades(raw: DataFrame, source: str) -> DataFrame:
    """Trim and upper-case ``symbol`` and ``side`` and tag the feed.

    ``trade_id`` is never trimmed or re-cased: an id that differs in case is a
    different trade. Applying it twice gives the same result.
    """
    return raw.select(
        "trade_id",
        F.upper(trim_spaces(F.col("symbol"))).alias("symbol"),
        F.upper(trim_spaces(F.col("side"))).alias("side"),
        "quantity", "price", "traded_at", "ingested_at",
        F.lit(source).alias("source"),
    )


def rejection_reason() -> Column:
    """The first validation rule a raw row breaks, or NULL for a valid row."""
    return (F.when(F.col("trade_id").isNull(), F.lit("null trade_id"))
            .when(F.col("symbol").isNull(), F.lit("null symbol"))
            .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)),
                  F.lit("quantity not positive"))
            .when(~F.coalesce(F.col("price") > 0, F.lit(False)),
                  F.lit("price not positive")))


def rejected_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Raw rows that staging drops, with the feed name and the first failed rule."""
    return (raw.withColumn("reason", rejection_reason())
            .filter(F.col("reason").isNotNull())
            .select(F.lit(feed).alias("feed"), *TRADE_COLUMNS, "reason"))


def high_water_mark(staged: DataFrame):
    """Greatest ``ingested_at`` of the staged table (a Python value), or None."""
    return staged.agg(F.max("ingested_at").alias("mark")).first()["mark"]


def new_since(raw: DataFrame, staged: DataFrame | None) -> DataFrame:
    """Raw rows loaded strictly after the staged high-water mark.

    The mark is read first and applied as a literal, so the filter reaches the
    Parquet scan and old row groups are skipped. Rows with a NULL load time are
    never newer. With no staged history (or an empty one) every raw row is new.
    """
    mark = None if staged is None else high_water_mark(staged)
    if mark is None:
        return raw
    return raw.filter(F.col("ingested_at") > F.lit(mark).cast("timestamp_ntz"))


def latest_versions(rows: DataFrame, order: str = "ingested_at", parts: int | None = None) -> DataFrame:
    """Every distinct row of each trade's latest load, with its number as ``copies``.

    ``order`` names the column by which a load is later than another. The rows may already
    carry ``copies``. The trades are compared in just as many tasks as ``parts`` says; by
    default Spark merges small ones, whose rows then have to fit in memory together.

    Equal rows are first counted, which starts before the shuffle. So a trade that was
    sent a great many times reaches the task that compares its loads as few rows.
    The result is partitioned on ``trade_id``; a join or aggregate keyed on it needs no
    new exchange.
    """
    cols = [c for c in rows.columns if c != "copies"]
    copies = F.sum("copies") if "copies" in rows.columns else F.count(F.lit(1))
    latest = F.max(order).over(Window.partitionBy("trade_id"))
    counted = rows.groupBy(*cols).agg(copies.alias("copies"))
    if parts:
        counted = counted.repartition(parts, "trade_id")
    return (counted.select("*", latest.alias("_latest_load"))
            .filter(F.col(order) == F.col("_latest_load")).select(*cols, "copies"))


def count_in_batches(rows: DataFrame) -> DataFrame:
    """``rows`` with equal ones counted as ``copies``, each batch of a task for itself.

    This needs no shuffle, and a trade that was sent a great many times leaves at most one
    row a batch for each of its versions.
    """
    cols = [c for c in rows.columns if c != "copies"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            equal = pa.Table.from_batches([batch]).group_by(cols, use_threads=False).aggregate([("copies", "sum")])
            yield from equal.select([*cols, "copies_sum"]).rename_columns([*cols, "copies"]).to_batches()

    copies = F.col("copies") if "copies" in rows.columns else F.lit(1).cast("long")
    rows = rows.select(*cols, copies.alias("copies"))
    return rows.mapInArrow(counted, rows.schema)


def latest_versions_to_store(rows: DataFrame, order: str = "ingested_at") -> DataFrame:
    """``latest_versions`` with one shuffle instead of two, for tables too large to shuffle twice.

    The price is that all rows pass through Python once, to be counted in batches.
    """
    latest = F.max(order).over(Window.partitionBy("trade_id"))
    found = (count_in_batches(rows).select("*", latest.alias("_latest_load"))
             .filter(F.col(order) == F.col("_latest_load")).drop("_latest_load"))
    return found.groupBy(*[c for c in found.columns if c != "copies"]).agg(F.sum("copies").alias("copies"))


def latest_load_rows(rows: DataFrame, order: str = "ingested_at") -> DataFrame:
    """For each trade_id, every row of its latest load; repeated rows stay repeated."""
    return expand(latest_versions(rows, order), "copies")


def upsert_trades(staged: DataFrame, batch: DataFrame, key: str = "trade_id") -> DataFrame:
    """Replace staged rows whose key occurs in the batch and add the batch rows.

    Keys compare exactly. Repeated rows on either side stay repeated.
    """
    keys = batch.select(key).distinct()
    kept = staged.join(keys, key, "left_anti")
    return kept.unionByName(batch.select(*staged.columns))


def stage_batch(raw: DataFrame, source: str) -> DataFrame:
    """Valid, normalised rows of a batch that belong to a load (non-NULL load time)."""
    return normalize_trades(raw.filter(is_valid() & F.col("ingested_at").isNotNull()), source)


def stage_trades(raw: DataFrame, source: str, staged: DataFrame | None = None) -> DataFrame:
    """One staging run of a feed.

    Without history, every load of ``raw`` is applied. With history, only
    loads after the staged high-water mark are applied, the newest per trade
    winning, and the result is upserted into the history.
    """
    latest = latest_load_rows(stage_batch(new_since(raw, staged), source)).select(*STAGED_COLUMNS)
    if staged is None:
        return latest
    return upsert_trades(staged.select(*STAGED_COLUMNS), latest)
