"""Trade tables that are kept current by adding rows.

A batch touches few trades of a long history, so writing the whole table again for each
batch would cost more every day. Instead a batch's rows are written beside what is there.
For every trade only the rows with its greatest order count: the load time of staged
trades, the batch number of breaks. Readers apply this rule, so a batch in any order
leaves the same table. Once there are ``COMPACT_AFTER`` additions the table is written
whole, which keeps the number of files down.

Equal rows are kept as one with their number, ``copies``, so a trade that was sent a great
many times takes little space and reaches later steps as few rows.

Whole tables lie in buckets by hash of ``trade_id``, one folder each. Whoever asks for
the trades of a batch reads only their buckets and the additions since, not the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradetally.operators.matching import expand
from tradetally.operators.staging import latest_versions, latest_versions_to_store
from tradetally.schemas import STAGED_SCHEMA
from tradetally.sources.store import TableStore

COMPACT_AFTER = 50
# Fixed for the life of a store. A batch spares reading only if it has fewer trades than
# a few times this number, so a large store wants more.
BUCKETS = 64
_BUCKET = T.StructField("bucket", T.IntegerType())
_COPIES = T.StructField("copies", T.LongType())


def _bucket() -> Column:
    return F.pmod(F.hash("trade_id"), F.lit(BUCKETS)).cast("int")


@dataclass
class TouchedTrades:
    """The ids of some trades, and the buckets that hold them (at most ``BUCKETS``)."""

    ids: DataFrame
    buckets: list[int]

    @classmethod
    def of(cls, rows: DataFrame) -> TouchedTrades:
        return cls(rows.select("trade_id").distinct(),
                   sorted(row.bucket for row in rows.select(_bucket().alias("bucket")).distinct().collect()))


class ChangeTable:
    """One such table of a store; ``order`` names the column that decides which rows count."""

    def __init__(self, store: TableStore, name: str, schema: T.StructType, order: str):
        self.store, self.name, self.schema, self.order = store, name, schema, order

    def exists(self, before: int | None = None) -> bool:
        return bool(self.store.parts(self.name, before))

    def rows(self, before: int | None = None, trades: TouchedTrades | None = None) -> DataFrame:
        """Everything added so far, also rows that no longer count, with ``copies``; or all below a version.

        With ``trades``, only the rows of these trades.
        """
        schema = T.StructType([*self.schema, _COPIES])
        read = self.store.spark.read
        whole, additions = self.store.whole_and_additions(self.name, before)
        found = self.store.spark.createDataFrame([], schema)
        if whole:
            found = read.schema(T.StructType([*schema, _BUCKET])).parquet(whole)
            if trades is not None:
                found = found.filter(F.col("bucket").isin(trades.buckets))
            found = found.select(*schema.names)
        if additions:
            added = read.schema(schema).parquet(*additions)
            found = found.unionByName(added) if whole else added
        # Rows written without a number stand for themselves.
        found = found.withColumn("copies", F.coalesce("copies", F.lit(1).cast("long")))
        return found if trades is None else found.join(trades.ids, "trade_id", "left_semi")

    def counted(self, before: int | None = None, trades: TouchedTrades | None = None) -> DataFrame:
        """The rows that count, of all trades or only of ``trades``, with the ``copies`` that each stands for."""
        rows = self.rows(before, trades)
        # Within one part only rows that count are left.
        if len(self.store.parts(self.name, before)) > 1:
            rows = latest_versions(rows, self.order)
        return rows.select(*self.schema.names, "copies")

    def by_trade(self, before: int | None = None, trades: TouchedTrades | None = None) -> DataFrame:
        """``counted`` with each trade's rows in one task, so that matching shuffles them no more."""
        return self.counted(before, trades).repartition("trade_id")

    def current(self, before: int | None = None, trades: TouchedTrades | None = None) -> DataFrame:
        """The rows that count, each as often as it was added."""
        return expand(self.counted(before, trades), "copies")

    def add(self, rows: DataFrame, version: int | None = None, one_load: bool = False) -> None:
        """Add a batch. The same explicit ``version`` again replaces that batch.

        ``one_load`` says that all its rows have the same order, so all of them count.
        """
        rows = rows.select(*self.schema.names)
        if not one_load:
            rows = latest_versions_to_store(rows, self.order)
        if not self.exists(before=version):
            self._write_whole(rows, version)
            return
        version = self.store.add(rows, self.name, version)
        if len(self.store.parts(self.name)) > COMPACT_AFTER:
            self._write_whole(self.counted(), version)

    def _write_whole(self, rows: DataFrame, version: int | None) -> None:
        # Rows arrive by hash of trade_id, so each task writes its part of some buckets; gathering a bucket's
        # rows first would shuffle the whole table once more.
        self.store.write(rows.withColumn("bucket", _bucket()), self.name, version, partition_by=["bucket"])


def staged_trades(store: TableStore, name: str) -> ChangeTable:
    """A staged feed: for every trade, the rows of its latest load."""
    return ChangeTable(store, name, STAGED_SCHEMA, "ingested_at")
