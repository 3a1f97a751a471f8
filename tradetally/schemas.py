"""Fixed schemas of the inputs and the column order of every result."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)
DIFF = T.DecimalType(11, 2)
RATE = T.DecimalType(5, 2)
HOURS = T.DecimalType(12, 1)
REMAINING_HOURS = T.DecimalType(13, 1)
NTZ = T.TimestampNTZType()

TRADE_SCHEMA = T.StructType([
    T.StructField("trade_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", PRICE),
    T.StructField("traded_at", NTZ),
    T.StructField("ingested_at", NTZ),
])
TRADE_COLUMNS = [f.name for f in TRADE_SCHEMA.fields]

STAGED_SCHEMA = T.StructType(TRADE_SCHEMA.fields + [T.StructField("source", T.StringType())])
STAGED_COLUMNS = [f.name for f in STAGED_SCHEMA.fields]

LEDGER_SCHEMA = T.StructType([
    T.StructField("break_id", T.LongType()),
    T.StructField("trade_id", T.StringType()),
    T.StructField("break_type", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("detected_at", NTZ),
    T.StructField("resolved_at", NTZ),
    T.StructField("resolved_by", T.StringType()),
    T.StructField("resolution_note", T.StringType()),
    T.StructField("status", T.StringType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

ACTION_SCHEMA = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("trade_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("acted_at", NTZ),
    T.StructField("assignee", T.StringType()),
    T.StructField("note", T.StringType()),
])

INSTRUMENT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("instrument_name", T.StringType()),
    T.StructField("board", T.StringType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("price_low", PRICE),
    T.StructField("price_high", PRICE),
    T.StructField("active", T.BooleanType()),
    T.StructField("listed_on", T.DateType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("trade_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("traded_at", NTZ),
    T.StructField("break_type", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("broker_value", PRICE),
    T.StructField("exchange_value", PRICE),
    T.StructField("difference", DIFF),
    T.StructField("break_category", T.StringType()),
    T.StructField("priority_order", T.IntegerType()),
])
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

SUMMARY_COLUMNS = ["summary_date", "total_trades", "matched_count", "total_breaks",
                   "match_rate", "status"]

WORKLIST_COLUMNS = ["trade_id", "symbol", "side", "break_type", "priority", "broker_value",
                    "exchange_value", "difference", "traded_at", "status", "break_id",
                    "resolved_by", "resolution_note", "detected_at", "sla_hours",
                    "hours_open", "sla_remaining_hours"]

SLA_REPORT_COLUMNS = ["break_id", "trade_id", "break_type", "priority", "status",
                      "detected_at", "resolved_at", "resolved_by", "resolution_note",
                      "hours_open", "sla_target_hours", "sla_status"]
