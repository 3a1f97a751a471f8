"""Relational-database connector: read the feeds and ledger, write the marts back.

Reads are split into parallel range queries on a numeric or timestamp column
(``partitionColumn`` with bounds taken from the table itself), so a large
feed is pulled by many tasks at once instead of one connection. Writes use
batched inserts from every partition and replace the target table whole.
The connection URL, user and password are arguments; nothing is read from
the environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradetally.schemas import LEDGER_SCHEMA, TRADE_SCHEMA


def _bounds(spark: SparkSession, url: str, table: str, column: str, props: dict):
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=props).first()
    return row["lo"], row["hi"]


def jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               num_partitions: int = 64, fetch_size: int = 10_000, **props) -> DataFrame:
    """Read ``table`` over JDBC, split on ``partition_column`` into parallel range reads."""
    options = {"fetchsize": str(fetch_size), **props}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=options)
    lo, hi = _bounds(spark, url, table, partition_column, options)
    if lo is None:
        return spark.read.jdbc(url, table, properties=options)
    return (spark.read.format("jdbc")
            .option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lo)).option("upperBound", str(hi))
            .option("numPartitions", num_partitions)
            .options(**options).load())


def read_trades_jdbc(spark: SparkSession, url: str, table: str, **props) -> DataFrame:
    """A raw trade feed, split on its load time and cast to the fixed trade schema."""
    df = jdbc_table(spark, url, table, partition_column="ingested_at", **props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in TRADE_SCHEMA.fields])


def read_ledger_jdbc(spark: SparkSession, url: str, table: str, **props) -> DataFrame:
    """The resolution ledger, split on ``break_id`` and cast to the ledger schema."""
    df = jdbc_table(spark, url, table, partition_column="break_id", **props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
               num_partitions: int | None = None, **props) -> None:
    """Replace ``table`` with ``df`` using batched inserts from each partition.

    ``truncate`` keeps the table definition (types, indexes) and only
    replaces the rows; ``num_partitions`` caps concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table)
     .option("truncate", "true").option("batchsize", batch_size)
     .options(**props).save())
