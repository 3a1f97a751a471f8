"""Fixed-schema scans of the raw feeds, the ledger, actions and instruments.

Every reader passes an explicit schema, so no file is sampled for inference
and Parquet filters and column pruning reach the scan.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradetally.schemas import (
    ACTION_SCHEMA, INSTRUMENT_SCHEMA, LEDGER_SCHEMA, TRADE_COLUMNS, TRADE_SCHEMA,
)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               missing_ok: bool = False) -> DataFrame:
    """Parquet scan with a fixed schema; an absent path can read as zero rows."""
    if missing_ok and not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    """One raw trade feed (broker or exchange) with the fixed trade schema.

    Raises ValueError when a file has a column of another type, as Spark would
    convert some of them silently. Spark's tasks compare the footers of all files.
    """
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
        raise ValueError(f"{path}: its files differ in the type of a column") from error
    own = {field.name: field.dataType for field in merged}
    wrong = [f"{field.name} is {own[field.name].simpleString()}, not {field.dataType.simpleString()}"
             for field in TRADE_SCHEMA if own.get(field.name, field.dataType) != field.dataType]
    if wrong:
        raise ValueError(f"{path}: {'; '.join(wrong)}")
    return read_table(spark, path, TRADE_SCHEMA)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The resolution ledger snapshot; no snapshot yet reads as an empty ledger."""
    return read_table(spark, path, LEDGER_SCHEMA, missing_ok=True)


def read_actions(spark: SparkSession, path: str) -> DataFrame:
    """A batch of operator actions (take ownership, resolve, escalate)."""
    return read_table(spark, path, ACTION_SCHEMA, missing_ok=True)


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    """The list of listed instruments."""
    return read_table(spark, path, INSTRUMENT_SCHEMA)


# Column limits of a landed trade row, in characters.
TRADE_ID_MAX_CHARS = 36
SYMBOL_MAX_CHARS = 10
SIDE_MAX_CHARS = 4

_REQUIRED = ["trade_id", "symbol", "side", "quantity", "price", "traded_at"]


def landing_violation(df: DataFrame) -> Column:
    """Name of the first landing rule a row breaks, or NULL when it conforms."""
    expr = None
    rules = [(F.col("_uncast").isNotNull(), F.col("_uncast"))] + [
        (F.col(c).isNull(), F.lit(f"null {c}")) for c in _REQUIRED] + [
        (F.char_length("trade_id") > TRADE_ID_MAX_CHARS, F.lit("trade_id too long")),
        (F.char_length("symbol") > SYMBOL_MAX_CHARS, F.lit("symbol too long")),
        (F.char_length("side") > SIDE_MAX_CHARS, F.lit("side too long")),
    ]
    for cond, name in rules:
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def conform_trades(df: DataFrame) -> DataFrame:
    """Cast a batch to the fixed trade schema and tag each row's first broken rule.

    A value that does not cast, such as a word for a quantity, is a broken rule too.
    """
    fields = [f for f in TRADE_SCHEMA.fields if f.name != "ingested_at"]
    uncast = F.coalesce(*[
        F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f"invalid {f.name}"))
        for f in fields])
    cast = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields], uncast.alias("_uncast"))
    return cast.withColumn("violation", landing_violation(cast)).drop("_uncast")


def land_trades(df: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Split a raw batch into conforming rows stamped with one load time and rejects.

    Conforming rows keep every value as sent (nothing trimmed, re-cased or
    deduplicated) and get ``ingested_at = as_of``. Rejected rows carry the name
    of the first rule they break. Returns ``(landed, rejected)``.
    """
    tagged = conform_trades(df)
    landed = (tagged.filter(F.col("violation").isNull())
              .withColumn("ingested_at", F.lit(as_of).cast("timestamp_ntz"))
              .select(*TRADE_COLUMNS))
    rejected = (tagged.filter(F.col("violation").isNotNull())
                .withColumn("ingested_at", F.lit(as_of).cast("timestamp_ntz"))
                .select(*TRADE_COLUMNS, F.col("violation").alias("reason")))
    return landed, rejected
