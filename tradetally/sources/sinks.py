"""Sinks: publishing results as views or replaced tables, and the dated CSV export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV dialect of the export: RFC 4180 quoting (a quote inside a value is
# doubled), a header line, UTF-8, values written exactly (Spark trims
# leading and trailing white space on write unless told not to). NULL is an
# empty unquoted field and an empty string is written quoted as "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "multiLine": "true",
}
WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": ""}
# On read, an unquoted empty field is first mapped to this marker and then to
# NULL, so that a quoted empty field stays an empty string.
_NULL_MARKER = "\u0000null\u0000"
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": _NULL_MARKER, "emptyValue": ""}


def materialize(df: DataFrame, name: str, kind: str, store=None) -> DataFrame:
    """Publish ``df`` as a session view (``kind="view"``) or as a fully replaced
    table version in ``store`` (``kind="table"``); returns what readers see."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if store is None:
            raise ValueError("a table needs a TableStore")
        store.write(df, name)
        return store.read(name, df.schema)
    raise ValueError(f"unknown kind {kind!r}; use 'view' or 'table'")


def export_folder_name(as_of: dt.datetime, prefix: str = "break_report") -> str:
    return f"{prefix}_{as_of.strftime('%Y%m%d')}"


def export_csv(df: DataFrame, parent: str, as_of: dt.datetime,
               prefix: str = "break_report") -> str:
    """Write ``df`` as a dated CSV folder with a header; returns the folder path.

    An existing folder of that name is an error, never overwritten.
    """
    path = f"{parent.rstrip('/')}/{export_folder_name(as_of, prefix)}"
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def export_breaks_csv(report: DataFrame, folder: str, as_of: dt.datetime) -> str:
    """Export a (possibly filtered) break report as ``break_report_YYYYMMDD``."""
    return export_csv(report, folder, as_of, prefix="break_report")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its schema (no inference)."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
