"""Independent SQL statements of what the main queries return.

Each constant is a complete query over views named like the input tables
(``broker_trades``, ``exchange_trades``, ``break_ledger``, ``break_actions``,
``instruments``), written for DuckDB. They restate the rules with separate
inner and anti joins and plain GROUP BYs, so comparing them with the Spark
jobs checks the single-join design independently. Rounding uses the same
integer formulas (``//``) and every computed column is cast explicitly.
"""

# Staged feeds: valid rows, symbol and side trimmed of spaces and upper-cased,
# and per trade only the rows of its latest load.
STAGED = """
b_valid AS (
    SELECT trade_id, upper(trim(symbol, ' ')) AS symbol, upper(trim(side, ' ')) AS side,
           quantity, price, traded_at, ingested_at, 'broker' AS source
    FROM broker_trades
    WHERE trade_id IS NOT NULL AND symbol IS NOT NULL AND quantity > 0 AND price > 0
      AND ingested_at IS NOT NULL
),
b_latest AS (SELECT trade_id, max(ingested_at) AS ingested_at FROM b_valid GROUP BY trade_id),
b AS (SELECT v.* FROM b_valid v JOIN b_latest l USING (trade_id, ingested_at)),
e_valid AS (
    SELECT trade_id, upper(trim(symbol, ' ')) AS symbol, upper(trim(side, ' ')) AS side,
           quantity, price, traded_at, ingested_at, 'exchange' AS source
    FROM exchange_trades
    WHERE trade_id IS NOT NULL AND symbol IS NOT NULL AND quantity > 0 AND price > 0
      AND ingested_at IS NOT NULL
),
e_latest AS (SELECT trade_id, max(ingested_at) AS ingested_at FROM e_valid GROUP BY trade_id),
e AS (SELECT v.* FROM e_valid v JOIN e_latest l USING (trade_id, ingested_at))
"""

# The break report from separate inner and anti joins.
REPORT = """
mismatch AS (
    SELECT b.trade_id, b.symbol, b.side, b.traded_at,
           CASE WHEN b.price <> e.price AND b.quantity <> e.quantity THEN 'PRICE_AND_QTY_MISMATCH'
                WHEN b.price <> e.price THEN 'PRICE_MISMATCH'
                ELSE 'QTY_MISMATCH' END AS break_type,
           CAST(abs(b.price - e.price) AS DECIMAL(11,2)) AS d,
           b.price AS broker_value, e.price AS exchange_value
    FROM b JOIN e ON b.trade_id = e.trade_id
    WHERE b.price <> e.price OR b.quantity <> e.quantity
),
report AS (
    SELECT trade_id, symbol, side, traded_at, break_type,
           CASE WHEN d > 1.00 THEN 'HIGH' WHEN d > 0.10 THEN 'MEDIUM' ELSE 'LOW' END AS priority,
           CAST(broker_value AS DECIMAL(10,2)) AS broker_value,
           CAST(exchange_value AS DECIMAL(10,2)) AS exchange_value,
           d AS difference, 'PRICE/QTY' AS break_category
    FROM mismatch
    UNION ALL
    SELECT trade_id, symbol, side, traded_at, 'MISSING_FROM_EXCHANGE', 'HIGH',
           CAST(price AS DECIMAL(10,2)), CAST(NULL AS DECIMAL(10,2)), CAST(NULL AS DECIMAL(11,2)),
           'MISSING'
    FROM b WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.trade_id = b.trade_id)
    UNION ALL
    SELECT trade_id, symbol, side, traded_at, 'MISSING_FROM_BROKER', 'HIGH',
           CAST(price AS DECIMAL(10,2)), CAST(NULL AS DECIMAL(10,2)), CAST(NULL AS DECIMAL(11,2)),
           'MISSING'
    FROM e WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.trade_id = e.trade_id)
),
break_report AS (
    SELECT *, CAST(CASE priority WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 END AS INTEGER)
              AS priority_order
    FROM report
)
"""

AS_OF = "TIMESTAMP '2026-07-01 00:00:00'"


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"


STAGE_BROKER_TRADES_SQL = _with(STAGED) + "SELECT * FROM b"
STAGE_EXCHANGE_TRADES_SQL = _with(STAGED) + "SELECT * FROM e"
BREAK_REPORT_SQL = _with(STAGED, REPORT) + "SELECT * FROM break_report"


def _us(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def _hours(start: str, end: str) -> str:
    """Hours between two timestamps rounded half away from zero to 1 decimal."""
    us = _us(start, end)
    tenths = f"(sign({us}) * ((abs({us}) + 180000000) // 360000000))"
    return f"CAST(CAST({tenths} AS DOUBLE) / 10 AS DECIMAL(12,1))"


def _rate(part: str, total: str) -> str:
    """part / total * 100 in hundredths, half away from zero (integers only)."""
    return f"(CASE WHEN {total} > 0 THEN ({part} * 20000 + {total}) // (2 * {total}) END)"


def _rate_decimal(h: str) -> str:
    return f"CAST(CAST({h} AS DOUBLE) / 100 AS DECIMAL(5,2))"


def _status(h: str) -> str:
    return (f"CASE WHEN {h} >= 9900 THEN 'GOOD' WHEN {h} >= 9500 THEN 'WARNING' "
            "ELSE 'CRITICAL' END")


_TARGET = "CASE {p} WHEN 'HIGH' THEN 4 WHEN 'MEDIUM' THEN 24 WHEN 'LOW' THEN 72 END"
_RANK = "CASE {p} WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END"

NORMALIZE_TRADES_SQL = """
SELECT trade_id, upper(trim(symbol, ' ')) AS symbol, upper(trim(side, ' ')) AS side,
       quantity, price, traded_at, ingested_at, 'broker' AS source
FROM broker_trades
"""

VALID_TRADES_SQL = """
SELECT * FROM broker_trades
WHERE trade_id IS NOT NULL AND symbol IS NOT NULL AND quantity > 0 AND price > 0
"""

READ_TRADE_FEED_SQL = "SELECT * FROM broker_trades"
READ_LEDGER_SQL = "SELECT * FROM break_ledger"

MATCHED_TRADES_SQL = _with(STAGED) + """
SELECT b.trade_id, b.symbol, b.side, b.quantity, b.price, b.traded_at, 'MATCHED' AS status
FROM b JOIN e ON b.trade_id = e.trade_id AND b.price = e.price AND b.quantity = e.quantity
"""

MISMATCHED_TRADES_SQL = _with(STAGED) + """
SELECT b.trade_id, b.symbol, b.side, b.traded_at,
       b.price AS broker_price, b.quantity AS broker_qty,
       e.price AS exchange_price, e.quantity AS exchange_qty,
       CAST(abs(b.price - e.price) AS DECIMAL(11,2)) AS price_diff,
       CAST(abs(b.quantity - e.quantity) AS INTEGER) AS qty_diff,
       CASE WHEN b.price <> e.price AND b.quantity <> e.quantity THEN 'PRICE_AND_QTY_MISMATCH'
            WHEN b.price <> e.price THEN 'PRICE_MISMATCH' ELSE 'QTY_MISMATCH' END AS break_type,
       CASE WHEN abs(b.price - e.price) > 1.00 THEN 'HIGH'
            WHEN abs(b.price - e.price) > 0.10 THEN 'MEDIUM' ELSE 'LOW' END AS priority
FROM b JOIN e ON b.trade_id = e.trade_id
WHERE b.price <> e.price OR b.quantity <> e.quantity
"""

_MISSING_EX = """
SELECT trade_id, symbol, side, quantity, price, traded_at,
       'MISSING_FROM_EXCHANGE' AS break_type, 'HIGH' AS priority
FROM b WHERE trade_id NOT IN (SELECT trade_id FROM e)
"""
_MISSING_BR = """
SELECT trade_id, symbol, side, quantity, price, traded_at,
       'MISSING_FROM_BROKER' AS break_type, 'HIGH' AS priority
FROM e WHERE trade_id NOT IN (SELECT trade_id FROM b)
"""
MISSING_FROM_EXCHANGE_SQL = _with(STAGED) + _MISSING_EX
MISSING_FROM_BROKER_SQL = _with(STAGED) + _MISSING_BR
MISSING_TRADES_SQL = _with(STAGED) + _MISSING_EX + " UNION ALL " + _MISSING_BR

MATCHED_ATTRIBUTE_CONFLICTS_SQL = _with(STAGED) + """
SELECT b.trade_id, b.price, b.quantity, b.symbol AS broker_symbol, e.symbol AS exchange_symbol,
       b.side AS broker_side, e.side AS exchange_side
FROM b JOIN e ON b.trade_id = e.trade_id AND b.price = e.price AND b.quantity = e.quantity
WHERE b.symbol <> e.symbol OR b.side <> e.side
"""

_COUNTS = """
counts AS (
    SELECT (SELECT count(*) FROM b JOIN e
              ON b.trade_id = e.trade_id AND b.price = e.price AND b.quantity = e.quantity) AS m,
           (SELECT count(*) FROM break_report) AS k
)
"""
RECONCILIATION_SUMMARY_SQL = _with(STAGED, REPORT, _COUNTS) + f"""
SELECT DATE '2026-07-01' AS summary_date, CAST(m + k AS BIGINT) AS total_trades,
       CAST(m AS BIGINT) AS matched_count, CAST(k AS BIGINT) AS total_breaks,
       {_rate_decimal(_rate("m", "(m + k)"))} AS match_rate,
       {_status(_rate("m", "(m + k)"))} AS status
FROM counts
"""

CHECK_MATCH_RATE_SQL = "SELECT * FROM (" + RECONCILIATION_SUMMARY_SQL + ") WHERE match_rate < 90"

SUMMARY_BY_TRADE_DATE_SQL = _with(STAGED, REPORT, """
per_day AS (
    SELECT CAST(b.traded_at AS DATE) AS d, 1 AS m, 0 AS k
    FROM b JOIN e ON b.trade_id = e.trade_id AND b.price = e.price AND b.quantity = e.quantity
    UNION ALL
    SELECT CAST(traded_at AS DATE), 0, 1 FROM break_report
),
days AS (SELECT d, sum(m) AS m, sum(k) AS k FROM per_day GROUP BY d)
""") + f"""
SELECT d AS traded_date, CAST(m + k AS BIGINT) AS total_trades, CAST(m AS BIGINT) AS matched_count,
       CAST(k AS BIGINT) AS total_breaks, {_rate_decimal(_rate("m", "(m + k)"))} AS match_rate,
       {_status(_rate("m", "(m + k)"))} AS status
FROM days
"""

BREAKS_BY_PRIORITY_SQL = _with(STAGED, REPORT) + """
SELECT priority, CAST(CASE priority WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 END
                      AS INTEGER) AS priority_order, count(*) AS break_count
FROM break_report GROUP BY priority
"""

BREAKS_BY_TYPE_SQL = _with(STAGED, REPORT) + """
SELECT break_type, count(*) AS break_count FROM break_report GROUP BY break_type
"""

BREAKS_BY_SYMBOL_SQL = _with(STAGED, REPORT) + """
SELECT r.symbol, i.instrument_name, count(*) AS total_breaks,
       count(*) FILTER (WHERE r.priority = 'HIGH') AS high_count,
       count(*) FILTER (WHERE r.break_category = 'PRICE/QTY') AS mismatch_count,
       count(*) FILTER (WHERE r.break_category = 'MISSING') AS missing_count
FROM break_report r LEFT JOIN instruments i ON r.symbol = i.symbol
GROUP BY r.symbol, i.instrument_name
"""

DAILY_BREAK_COUNTS_SQL = _with(STAGED, REPORT) + """
SELECT CAST(traded_at AS DATE) AS traded_date, break_type, count(*) AS break_count
FROM break_report GROUP BY 1, 2
"""

FILTER_OPTIONS_SQL = _with(STAGED, REPORT) + """
SELECT DISTINCT 'break_type' AS column_name, break_type AS value FROM break_report
WHERE break_type IS NOT NULL
UNION
SELECT DISTINCT 'symbol', symbol FROM break_report WHERE symbol IS NOT NULL
"""

FILTER_BREAKS_SQL = _with(STAGED, REPORT) + """
SELECT * FROM break_report
WHERE priority IN ('HIGH', 'MEDIUM') AND break_type IN ('PRICE_MISMATCH', 'MISSING_FROM_EXCHANGE')
  AND symbol IN (SELECT symbol FROM instruments WHERE board = 'MAIN')
"""

TRIAGE_ORDER_SQL = _with(STAGED, REPORT) + """
SELECT row_number() OVER (ORDER BY priority_order ASC NULLS LAST, traded_at ASC NULLS LAST,
       trade_id ASC NULLS LAST, symbol ASC NULLS LAST, side ASC NULLS LAST,
       break_type ASC NULLS LAST, priority ASC NULLS LAST, broker_value ASC NULLS LAST,
       exchange_value ASC NULLS LAST, difference ASC NULLS LAST,
       break_category ASC NULLS LAST) AS position, *
FROM break_report
"""

RECENT_BREAKS_SQL = _with(STAGED, REPORT) + """
SELECT row_number() OVER (ORDER BY traded_at DESC NULLS LAST, trade_id ASC NULLS LAST,
       symbol ASC NULLS LAST, side ASC NULLS LAST, break_type ASC NULLS LAST,
       priority ASC NULLS LAST, broker_value ASC NULLS LAST, exchange_value ASC NULLS LAST,
       difference ASC NULLS LAST, break_category ASC NULLS LAST,
       priority_order ASC NULLS LAST) AS position, *
FROM break_report
"""

CHECK_NOT_NULL_SQL = "SELECT * FROM broker_trades WHERE trade_id IS NULL"

CHECK_UNIQUE_SQL = _with(STAGED) + """
SELECT trade_id, count(*) AS cnt FROM b WHERE trade_id IS NOT NULL
GROUP BY trade_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = _with(STAGED) + """
SELECT 'symbol' AS column_name, symbol AS value, count(*) AS cnt FROM b
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM instruments) GROUP BY symbol
UNION ALL
SELECT 'side', side, count(*) FROM b
WHERE side IS NOT NULL AND side NOT IN ('BUY', 'SELL') GROUP BY side
"""

CHECK_EXPRESSION_SQL = "SELECT * FROM broker_trades WHERE NOT (quantity > 0)"

CHECK_DUPLICATE_BREAKS_SQL = _with(STAGED, REPORT) + """
SELECT trade_id, count(*) AS cnt FROM break_report GROUP BY trade_id HAVING count(*) > 1
"""

_RAW_FEEDS = """
raw AS (
    SELECT 'broker' AS feed, * FROM broker_trades
    UNION ALL
    SELECT 'exchange' AS feed, * FROM exchange_trades
)
"""

REJECTED_ROWS_SQL = _with(_RAW_FEEDS) + """
SELECT * FROM (
    SELECT feed, trade_id, symbol, side, quantity, price, traded_at, ingested_at,
           CASE WHEN trade_id IS NULL THEN 'null trade_id'
                WHEN symbol IS NULL THEN 'null symbol'
                WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity not positive'
                WHEN price IS NULL OR price <= 0 THEN 'price not positive' END AS reason
    FROM raw)
WHERE reason IS NOT NULL
"""

LATE_ARRIVALS_SQL = _with(_RAW_FEEDS) + """
SELECT feed, CAST(date_diff('day', CAST(traded_at AS DATE), CAST(ingested_at AS DATE)) AS INTEGER)
       AS lag_days, count(*) AS row_count
FROM raw WHERE traded_at IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY 1, 2 HAVING lag_days >= 1
"""

TRADE_CORRECTIONS_SQL = _with(_RAW_FEEDS) + """
SELECT feed, trade_id, count(DISTINCT ingested_at) AS loads,
       min(ingested_at) AS first_loaded_at, max(ingested_at) AS last_loaded_at,
       count(DISTINCT price) > 1 AS price_changed, count(DISTINCT quantity) > 1 AS quantity_changed
FROM raw WHERE trade_id IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY feed, trade_id HAVING count(DISTINCT ingested_at) >= 2
"""

SOURCE_FRESHNESS_SQL = _with(_RAW_FEEDS, f"""
newest AS (
    SELECT f.feed, max(r.ingested_at) AS newest_ingested_at
    FROM (VALUES ('broker'), ('exchange')) f(feed) LEFT JOIN raw r ON r.feed = f.feed
    GROUP BY f.feed
)""") + f"""
SELECT feed, newest_ingested_at, {_hours("newest_ingested_at", AS_OF)} AS age_hours,
       CASE WHEN newest_ingested_at IS NULL THEN 'error'
            WHEN {_us("newest_ingested_at", AS_OF)} > 24 * 3600000000 THEN 'error'
            WHEN {_us("newest_ingested_at", AS_OF)} > 12 * 3600000000 THEN 'warn'
            ELSE 'pass' END AS grade
FROM newest
"""

_B_BEFORE_JUNE = STAGED.replace(
    "AND ingested_at IS NOT NULL\n),\nb_latest",
    "AND ingested_at IS NOT NULL AND ingested_at < TIMESTAMP '2026-06-01 00:00:00'\n),\nb_latest")

NEW_SINCE_SQL = _with(_B_BEFORE_JUNE) + """
SELECT * FROM broker_trades
WHERE (SELECT max(ingested_at) FROM b) IS NULL
   OR ingested_at > (SELECT max(ingested_at) FROM b)
"""

UPSERT_TRADES_SQL = _with(_B_BEFORE_JUNE, """
batch AS (
    SELECT trade_id, upper(trim(symbol, ' ')) AS symbol, upper(trim(side, ' ')) AS side,
           quantity, price, traded_at, ingested_at, 'broker' AS source
    FROM broker_trades
    WHERE ingested_at >= TIMESTAMP '2026-06-01 00:00:00'
      AND trade_id IS NOT NULL AND symbol IS NOT NULL AND quantity > 0 AND price > 0
)""") + """
SELECT * FROM b WHERE trade_id NOT IN (SELECT trade_id FROM batch)
UNION ALL
SELECT * FROM batch
"""

LAND_TRADE_BATCH_SQL = f"""
SELECT trade_id, symbol, side, quantity, price, traded_at, {AS_OF} AS ingested_at
FROM broker_trades
WHERE trade_id IS NOT NULL AND symbol IS NOT NULL AND side IS NOT NULL AND quantity IS NOT NULL
  AND price IS NOT NULL AND traded_at IS NOT NULL
  AND length(trade_id) <= 36 AND length(symbol) <= 10 AND length(side) <= 4
"""

# Ledger and SLA -----------------------------------------------------------------------

_LEDGER_COLS = ("break_id, trade_id, break_type, priority, detected_at, resolved_at, "
                "resolved_by, resolution_note, status")

_TGT = "coalesce(" + _TARGET.format(p="priority") + ", 72) * 3600000000"

SLA_REPORT_SQL = f"""
SELECT break_id, trade_id, break_type, priority, status, detected_at, resolved_at, resolved_by,
       resolution_note, {_hours("detected_at", f"coalesce(resolved_at, {AS_OF})")} AS hours_open,
       CAST({_TARGET.format(p="priority")} AS INTEGER) AS sla_target_hours,
       CASE WHEN status = 'RESOLVED' AND {_us("detected_at", "resolved_at")} <= {_TGT} THEN 'MET'
            WHEN status = 'RESOLVED' THEN 'BREACHED'
            WHEN {_us("detected_at", AS_OF)} > {_TGT} THEN 'BREACHED'
            ELSE 'ON_TRACK' END AS sla_status
FROM break_ledger
"""

RESOLUTION_LOG_SQL = f"""
SELECT {_LEDGER_COLS}, {_hours("detected_at", f"coalesce(resolved_at, {AS_OF})")} AS hours_open
FROM break_ledger
"""

OPEN_RESOLUTION_LOG_SQL = ("SELECT * FROM (" + RESOLUTION_LOG_SQL
                           + ") WHERE status IN ('OPEN', 'IN_PROGRESS')")

RESOLUTION_KPIS_SQL = """
SELECT count(*) AS total_logged,
       count(*) FILTER (WHERE status = 'OPEN') AS open_count,
       count(*) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress_count,
       count(*) FILTER (WHERE status = 'RESOLVED') AS resolved_count,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((abs(s) * 2 + n) // (2 * n)) AS DOUBLE) / 10
                                 AS DECIMAL(12,1)) END AS avg_resolved_hours
FROM (
    SELECT *, sum(t) FILTER (WHERE status = 'RESOLVED' AND t IS NOT NULL) OVER () AS s,
           count(t) FILTER (WHERE status = 'RESOLVED') OVER () AS n
    FROM (SELECT *, CAST(hours_open * 10 AS BIGINT) AS t FROM (""" + RESOLUTION_LOG_SQL + """))
)
GROUP BY s, n
"""

_DUR = _us("detected_at", "resolved_at")

RESOLUTION_TIME_BY_TYPE_SQL = f"""
SELECT break_type,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((abs(s) * 2 + n * 360000000)
            // (2 * n * 360000000)) AS DOUBLE) / 10 AS DECIMAL(12,1)) END AS avg_hours,
       resolved_count
FROM (
    SELECT break_type, count(*) AS resolved_count,
           CAST(sum({_DUR}) AS HUGEINT) AS s, count({_DUR}) AS n
    FROM break_ledger WHERE status = 'RESOLVED' GROUP BY break_type
)
"""

OPERATOR_WORKLOAD_SQL = f"""
SELECT resolved_by, open_count, in_progress_count, resolved_count,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((abs(s) * 2 + n * 360000000)
            // (2 * n * 360000000)) AS DOUBLE) / 10 AS DECIMAL(12,1)) END AS avg_resolution_hours
FROM (
    SELECT resolved_by,
           count(*) FILTER (WHERE status = 'OPEN') AS open_count,
           count(*) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress_count,
           count(*) FILTER (WHERE status = 'RESOLVED') AS resolved_count,
           CAST(sum({_DUR}) FILTER (WHERE status = 'RESOLVED') AS HUGEINT) AS s,
           count({_DUR}) FILTER (WHERE status = 'RESOLVED') AS n
    FROM break_ledger WHERE resolved_by IS NOT NULL AND resolved_by <> '' GROUP BY resolved_by
)
"""

BREAK_AGING_BUCKETS_SQL = f"""
SELECT priority,
       CASE WHEN {_us("detected_at", AS_OF)} < 4 * 3600000000 THEN 'under_4h'
            WHEN {_us("detected_at", AS_OF)} < 24 * 3600000000 THEN '4h_to_24h'
            WHEN {_us("detected_at", AS_OF)} < 72 * 3600000000 THEN '24h_to_72h'
            ELSE 'over_72h' END AS age_bucket,
       count(*) AS break_count
FROM break_ledger
WHERE (status IS NULL OR status <> 'RESOLVED') AND detected_at IS NOT NULL
GROUP BY 1, 2
"""

SLA_BREACH_RATE_BY_PRIORITY_SQL = f"""
SELECT priority, count(*) AS total,
       count(*) FILTER (WHERE sla_status = 'MET') AS met,
       count(*) FILTER (WHERE sla_status = 'BREACHED') AS breached,
       count(*) FILTER (WHERE sla_status = 'ON_TRACK') AS on_track,
       {_rate_decimal(_rate("count(*) FILTER (WHERE sla_status = 'BREACHED')", "count(*)"))}
       AS breach_rate
FROM (""" + SLA_REPORT_SQL + """) GROUP BY priority
"""

STALE_LEDGER_ENTRIES_SQL = _with(STAGED, REPORT) + f"""
SELECT {_LEDGER_COLS} FROM break_ledger
WHERE (status IS NULL OR status <> 'RESOLVED')
  AND trade_id NOT IN (SELECT trade_id FROM break_report)
"""

APPEND_LEDGER_ROWS_SQL = _with(STAGED, REPORT, f"""
choice AS (
    SELECT trade_id, min(priority_order) AS po FROM break_report GROUP BY trade_id
),
picked AS (
    SELECT r.trade_id, min(r.break_type) AS break_type, min(r.priority) AS priority
    FROM break_report r JOIN choice c ON r.trade_id = c.trade_id AND r.priority_order = c.po
    GROUP BY r.trade_id
),
fresh AS (SELECT * FROM picked WHERE trade_id NOT IN (SELECT trade_id FROM break_ledger))
""") + f"""
SELECT {_LEDGER_COLS} FROM break_ledger
UNION ALL
SELECT CAST((SELECT coalesce(max(break_id), 0) FROM break_ledger)
            + row_number() OVER (ORDER BY trade_id) AS BIGINT),
       trade_id, break_type, priority, {AS_OF}, CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR),
       CAST(NULL AS VARCHAR), 'OPEN'
FROM fresh
"""

# Worklist -----------------------------------------------------------------------------

WORKLIST = f"""
worklist AS (
    SELECT *, CAST(sla_hours - hours_open AS DECIMAL(13,1)) AS sla_remaining_hours FROM (
        SELECT r.trade_id, r.symbol, r.side, r.break_type, r.priority, r.broker_value,
               r.exchange_value, r.difference, r.traded_at,
               coalesce(l.status, 'UNASSIGNED') AS status, l.break_id, l.resolved_by,
               l.resolution_note, l.detected_at,
               CAST({_TARGET.format(p="r.priority")} AS INTEGER) AS sla_hours,
               {_hours("l.detected_at", AS_OF)} AS hours_open
        FROM break_report r LEFT JOIN break_ledger l ON r.trade_id = l.trade_id
    )
)
"""

BREAK_WORKLIST_SQL = _with(STAGED, REPORT, WORKLIST) + "SELECT * FROM worklist"

FILTER_WORKLIST_SQL = _with(STAGED, REPORT, WORKLIST) + """
SELECT * FROM worklist WHERE status IN ('UNASSIGNED', 'IN_PROGRESS')
  AND priority IN ('HIGH', 'MEDIUM', 'LOW')
"""

WORKLIST_KPIS_SQL = _with(STAGED, REPORT, WORKLIST) + """
SELECT count(*) FILTER (WHERE status = 'UNASSIGNED') AS unassigned,
       count(*) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress,
       count(*) FILTER (WHERE status = 'RESOLVED') AS resolved,
       count(*) FILTER (WHERE sla_remaining_hours < 0) AS breached
FROM worklist
"""

PAGE_STATS_SQL = _with(STAGED, REPORT, WORKLIST) + """
SELECT shown AS rows_shown, total AS rows_total, CAST(20 AS INTEGER) AS page_size,
       CAST(greatest(1, (shown + 19) // 20) AS BIGINT) AS pages
FROM (SELECT count(*) FILTER (WHERE status IN ('UNASSIGNED', 'IN_PROGRESS')) AS shown,
             count(*) AS total FROM worklist)
"""

_WL_TAIL = ("symbol ASC NULLS LAST, side ASC NULLS LAST, break_type ASC NULLS LAST, "
            "priority ASC NULLS LAST, broker_value ASC NULLS LAST, "
            "exchange_value ASC NULLS LAST, difference ASC NULLS LAST, "
            "traded_at ASC NULLS LAST, status ASC NULLS LAST, resolved_by ASC NULLS LAST, "
            "resolution_note ASC NULLS LAST, detected_at ASC NULLS LAST, "
            "sla_hours ASC NULLS LAST, hours_open ASC NULLS LAST, "
            "sla_remaining_hours ASC NULLS LAST")

_URGENCY = (_RANK.format(p="priority") + ", sla_remaining_hours ASC NULLS LAST, "
            "trade_id ASC NULLS LAST, break_id ASC NULLS LAST, " + _WL_TAIL)

WORKLIST_BY_URGENCY_SQL = _with(STAGED, REPORT, WORKLIST) + f"""
SELECT row_number() OVER (ORDER BY {_URGENCY}) AS position, * FROM worklist
"""

WORKLIST_BY_AGE_SQL = _with(STAGED, REPORT, WORKLIST) + f"""
SELECT row_number() OVER (ORDER BY {_RANK.format(p="priority")}, traded_at ASC NULLS LAST,
       trade_id ASC NULLS LAST, break_id ASC NULLS LAST, {_WL_TAIL}) AS position, *
FROM worklist
"""

WORKLIST_PAGE_SQL = _with(STAGED, REPORT, WORKLIST) + f"""
SELECT *, CASE WHEN sla_remaining_hours IS NULL THEN 'NOT_LOGGED'
               WHEN sla_remaining_hours < 0 THEN 'BREACHED'
               WHEN sla_remaining_hours < 2 THEN 'DUE_SOON' ELSE 'OK' END AS sla_band
FROM (SELECT row_number() OVER (ORDER BY {_URGENCY}) AS position, * FROM worklist
      WHERE status IN ('UNASSIGNED', 'IN_PROGRESS') AND priority IN ('HIGH', 'MEDIUM', 'LOW'))
WHERE position BETWEEN 21 AND 40
"""

BREAK_DETAIL_SQL = _with(STAGED, REPORT, WORKLIST) + f"""
SELECT trade_id, symbol, side, break_type, priority, broker_value, exchange_value, difference,
       traded_at, status, break_id, resolved_by, resolution_note, detected_at, sla_hours,
       hours_open, sla_remaining_hours
FROM (SELECT row_number() OVER (ORDER BY {_URGENCY}) AS rn, * FROM worklist
      WHERE trade_id = (SELECT min(trade_id) FROM worklist WHERE status = 'IN_PROGRESS'))
WHERE rn = 1
"""

# Daily replay: each load day's staged state computed from scratch ---------------------

_REPLAY_SIDE = """
{s}_rows AS (
    SELECT trade_id, price, quantity, ingested_at
    FROM {table}
    WHERE trade_id IS NOT NULL AND symbol IS NOT NULL AND quantity > 0 AND price > 0
      AND ingested_at IS NOT NULL
),
{s}_upto AS (
    SELECT days.d, r.* FROM days JOIN {s}_rows r ON CAST(r.ingested_at AS DATE) <= days.d
),
{s}_last AS (SELECT d, trade_id, max(ingested_at) AS ingested_at FROM {s}_upto GROUP BY d, trade_id),
{s} AS (SELECT u.* FROM {s}_upto u JOIN {s}_last l USING (d, trade_id, ingested_at))
"""

REPLAY_DAILY_SUMMARIES_SQL = _with("""
days AS (
    SELECT DISTINCT CAST(ingested_at AS DATE) AS d FROM (
        SELECT ingested_at FROM broker_trades UNION ALL SELECT ingested_at FROM exchange_trades)
    WHERE ingested_at IS NOT NULL
)""", _REPLAY_SIDE.format(s="b", table="broker_trades"),
    _REPLAY_SIDE.format(s="e", table="exchange_trades"), """
per_day AS (
    SELECT b.d, count(*) FILTER (WHERE b.price = e.price AND b.quantity = e.quantity) AS m,
           count(*) FILTER (WHERE b.price <> e.price OR b.quantity <> e.quantity) AS k
    FROM b JOIN e ON b.d = e.d AND b.trade_id = e.trade_id GROUP BY b.d
    UNION ALL
    SELECT d, 0, count(*) FROM b
    WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.d = b.d AND e.trade_id = b.trade_id) GROUP BY d
    UNION ALL
    SELECT d, 0, count(*) FROM e
    WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.d = e.d AND b.trade_id = e.trade_id) GROUP BY d
),
totals AS (
    SELECT days.d, coalesce(sum(p.m), 0) AS m, coalesce(sum(p.k), 0) AS k
    FROM days LEFT JOIN per_day p ON p.d = days.d GROUP BY days.d
)""") + f"""
SELECT d AS summary_date, CAST(m + k AS BIGINT) AS total_trades, CAST(m AS BIGINT) AS matched_count,
       CAST(k AS BIGINT) AS total_breaks, {_rate_decimal(_rate("m", "(m + k)"))} AS match_rate,
       {_status(_rate("m", "(m + k)"))} AS status
FROM totals
"""

LATEST_SUMMARY_SQL = ("SELECT * FROM (" + REPLAY_DAILY_SUMMARIES_SQL
                      + ") ORDER BY summary_date DESC LIMIT 1")

END_OF_DAY_RECONCILIATION_SQL = RECONCILIATION_SUMMARY_SQL

EXPORT_BREAKS_CSV_SQL = BREAK_REPORT_SQL

STREAM_STAGE_TRADES_SQL = STAGE_BROKER_TRADES_SQL
STREAM_RECONCILE_FEEDS_SQL = BREAK_REPORT_SQL

SLA_TRACKER_SQL = f"""
SELECT row_number() OVER (ORDER BY {_RANK.format(p="priority")}, detected_at DESC NULLS FIRST,
                          trade_id, break_id) AS position, *
FROM ({SLA_REPORT_SQL})
"""

RESOLUTION_LOG_NEWEST_FIRST_SQL = f"""
SELECT row_number() OVER (ORDER BY detected_at DESC NULLS FIRST, trade_id, break_id) AS position, *
FROM ({RESOLUTION_LOG_SQL})
"""

WORKLIST_KPIS_BY_SYMBOL_SQL = _with(STAGED, REPORT, WORKLIST) + """
SELECT symbol, count(*) FILTER (WHERE status = 'UNASSIGNED') AS unassigned,
       count(*) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress,
       count(*) FILTER (WHERE status = 'RESOLVED') AS resolved,
       count(*) FILTER (WHERE sla_remaining_hours < 0) AS breached
FROM worklist GROUP BY symbol
"""

POSITION_DIFFERENCES_SQL = _with(STAGED) + """
SELECT symbol, trade_date, bq, eq, bq - eq, CAST(bv AS DECIMAL(38,2)), CAST(ev AS DECIMAL(38,2)),
       CAST(bv - ev AS DECIMAL(38,2)), unsided
FROM (SELECT symbol, CAST(traded_at AS DATE) AS trade_date,
             coalesce(sum(s * quantity) FILTER (WHERE source = 'broker'), 0) AS bq,
             coalesce(sum(s * quantity) FILTER (WHERE source = 'exchange'), 0) AS eq,
             coalesce(sum(s * quantity * price) FILTER (WHERE source = 'broker'), 0) AS bv,
             coalesce(sum(s * quantity * price) FILTER (WHERE source = 'exchange'), 0) AS ev,
             count(*) FILTER (WHERE s IS NULL) AS unsided
      FROM (SELECT *, CASE side WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END AS s
            FROM (SELECT * FROM b UNION ALL SELECT * FROM e))
      GROUP BY 1, 2)
"""

STREAM_RECONCILE_FEEDS_SUMMARY_SQL = RECONCILIATION_SUMMARY_SQL

# Likely causes of one-sided trades: one subquery per cause.
_SAME_DEAL = "o.symbol = m.symbol AND o.side = m.side AND o.quantity = m.quantity AND o.price = m.price"
EXPLAIN_MISSING_TRADES_SQL = _with(STAGED, "missing AS (" + _MISSING_EX + " UNION ALL " + _MISSING_BR + ")", f"""
own AS (
    SELECT 'MISSING_FROM_EXCHANGE' AS break_type, * FROM b
    UNION ALL SELECT 'MISSING_FROM_BROKER', * FROM e
),
found AS (
    SELECT m.*,
           CASE m.break_type WHEN 'MISSING_FROM_EXCHANGE'
                THEN m.trade_id IN (SELECT trade_id FROM exchange_trades WHERE trade_id IS NOT NULL)
                ELSE m.trade_id IN (SELECT trade_id FROM broker_trades WHERE trade_id IS NOT NULL) END AS sent,
           (SELECT min(o.trade_id) FROM missing o WHERE {_SAME_DEAL} AND o.break_type <> m.break_type
              AND abs(epoch_us(o.traded_at) - epoch_us(m.traded_at)) <= 1000000) AS other_id,
           (SELECT min(o.trade_id) FROM own o WHERE {_SAME_DEAL} AND o.break_type = m.break_type
              AND o.traded_at = m.traded_at AND o.trade_id <> m.trade_id) AS copy_id
    FROM missing m
)""") + """
SELECT trade_id, symbol, side, quantity, price, traded_at, break_type,
       CASE WHEN sent THEN 'NOT_STAGED' WHEN other_id IS NOT NULL THEN 'OTHER_ID'
            WHEN copy_id IS NOT NULL THEN 'DUPLICATE' ELSE 'UNEXPLAINED' END AS cause,
       CASE WHEN sent THEN trade_id ELSE coalesce(other_id, copy_id) END AS related_trade_id
FROM found
"""

# Spells as a break, from each load day's report computed from scratch.
BREAK_HISTORY_SQL = _with("""
days AS (
    SELECT d, row_number() OVER (ORDER BY d) AS k FROM (
        SELECT DISTINCT CAST(ingested_at AS DATE) AS d FROM (
            SELECT ingested_at FROM broker_trades UNION ALL SELECT ingested_at FROM exchange_trades)
        WHERE ingested_at IS NOT NULL)
)""", _REPLAY_SIDE.format(s="b", table="broker_trades").replace("SELECT days.d, r.*", "SELECT days.d, days.k, r.*"),
    _REPLAY_SIDE.format(s="e", table="exchange_trades").replace("SELECT days.d, r.*", "SELECT days.d, days.k, r.*"), """
breaks AS (
    SELECT b.k, b.trade_id,
           CASE WHEN abs(b.price - e.price) > 1.00 THEN 1 WHEN abs(b.price - e.price) > 0.10 THEN 2 ELSE 3 END AS p,
           CASE WHEN b.price = e.price THEN 'QTY_MISMATCH' WHEN b.quantity = e.quantity THEN 'PRICE_MISMATCH'
                ELSE 'PRICE_AND_QTY_MISMATCH' END AS t
    FROM b JOIN e ON b.k = e.k AND b.trade_id = e.trade_id
    WHERE b.price <> e.price OR b.quantity <> e.quantity
    UNION ALL
    SELECT k, trade_id, 1, 'MISSING_FROM_EXCHANGE' FROM b ANTI JOIN e USING (k, trade_id)
    UNION ALL
    SELECT k, trade_id, 1, 'MISSING_FROM_BROKER' FROM e ANTI JOIN b USING (k, trade_id)
),
daily AS (
    SELECT k, trade_id, min(p) AS p, min(p || t) AS pt FROM breaks GROUP BY k, trade_id
),
runs AS (SELECT *, k - row_number() OVER (PARTITION BY trade_id ORDER BY k) AS run FROM daily),
spells AS (
    SELECT trade_id, min(k) AS first_k, max(k) AS last_k, min(p) AS p,
           arg_min(pt, k) AS first_pt, arg_max(pt, k) AS last_pt
    FROM runs GROUP BY trade_id, run
)""") + """
SELECT trade_id, o.d AS opened_on, c.d AS cleared_on, last_k - first_k + 1 AS load_days,
       substr(first_pt, 2) AS first_break_type, substr(last_pt, 2) AS last_break_type,
       CASE p WHEN 1 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' ELSE 'LOW' END AS top_priority
FROM spells JOIN days o ON o.k = first_k LEFT JOIN days c ON c.k = last_k + 1
"""

# Patterns among breaks: outcomes are matched pairs and report rows.
_OUTCOMES = """
outcomes AS (
    SELECT b.symbol, b.side, b.traded_at, 0 AS broken
    FROM b JOIN e ON b.trade_id = e.trade_id AND b.price = e.price AND b.quantity = e.quantity
    UNION ALL SELECT symbol, side, traded_at, 1 FROM break_report
)"""

LIKELY_WRONG_PRICE_SQL = _with(STAGED, """
agreed AS (
    SELECT b.symbol, b.traded_at, b.price,
           row_number() OVER (PARTITION BY b.symbol, b.traded_at ORDER BY b.trade_id, b.price) AS k
    FROM b JOIN e ON b.trade_id = e.trade_id AND b.price = e.price AND b.quantity = e.quantity
),
breaks AS (
    SELECT b.trade_id, b.symbol, b.traded_at, b.price AS broker_price, e.price AS exchange_price
    FROM b JOIN e ON b.trade_id = e.trade_id WHERE b.price <> e.price
),
found AS (
    SELECT m.*, a.price AS reference_price, a.traded_at AS reference_at
    FROM breaks m LEFT JOIN agreed a ON a.symbol = m.symbol AND a.k = 1 AND a.traded_at = (
        SELECT max(o.traded_at) FROM agreed o WHERE o.symbol = m.symbol AND o.traded_at < m.traded_at)
),
gaps AS (
    SELECT *, CAST(abs(broker_price - reference_price) AS DECIMAL(11,2)) AS broker_gap,
           CAST(abs(exchange_price - reference_price) AS DECIMAL(11,2)) AS exchange_gap
    FROM found
)""") + """
SELECT *, CASE WHEN broker_gap > exchange_gap THEN 'BROKER' WHEN broker_gap < exchange_gap THEN 'EXCHANGE'
               ELSE 'UNCLEAR' END AS suspect
FROM gaps
"""

BREAK_DRIVERS_SQL = _with(STAGED, REPORT, _OUTCOMES, """
known AS (
    SELECT o.symbol, o.side, CAST(hour(o.traded_at) AS INTEGER) AS trade_hour, i.board, o.broken
    FROM outcomes o LEFT JOIN instruments i ON i.symbol = o.symbol
),
usual AS (SELECT count(*) AS n, sum(broken) AS k FROM known),
combinations AS (
    SELECT symbol, side, trade_hour, NULL AS board, count(*) AS outcomes, CAST(sum(broken) AS BIGINT) AS breaks
    FROM known
    GROUP BY GROUPING SETS ((symbol), (side), (trade_hour), (symbol, side), (symbol, trade_hour), (side, trade_hour),
                            (symbol, side, trade_hour))
    UNION ALL
    SELECT NULL, side, trade_hour, board, count(*), CAST(sum(broken) AS BIGINT)
    FROM known WHERE board IS NOT NULL
    GROUP BY GROUPING SETS ((board), (side, board), (trade_hour, board), (side, trade_hour, board))
)""") + """
SELECT symbol, side, trade_hour, board, outcomes, breaks,
       CAST(CAST((breaks * 20000 + outcomes) // (2 * outcomes) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS break_rate,
       CAST(CAST((breaks * n * 200 + outcomes * k) // (2 * outcomes * k) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS lift
FROM combinations, usual
WHERE breaks >= 10 AND 2 * breaks * n >= 3 * outcomes * k
"""

# Each split is counted anew.
_LIKELIHOOD = ("(CASE WHEN {k} > 0 THEN {k} * ln({k}::DOUBLE / {n}) ELSE 0 END"
               " + CASE WHEN {n} > {k} THEN ({n} - {k}) * ln(({n} - {k})::DOUBLE / {n}) ELSE 0 END)")
BREAK_RATE_CHANGES_SQL = _with(STAGED, REPORT, _OUTCOMES, f"""
daily AS (
    SELECT symbol, CAST(traded_at AS DATE) AS d, count(*) AS n, CAST(sum(broken) AS BIGINT) AS k
    FROM outcomes GROUP BY ALL
),
splits AS (
    SELECT s.symbol, s.d, sum(o.n) FILTER (o.d < s.d) AS n1, sum(o.k) FILTER (o.d < s.d) AS k1,
           sum(o.n) FILTER (o.d >= s.d) AS n2, sum(o.k) FILTER (o.d >= s.d) AS k2
    FROM daily s JOIN daily o USING (symbol) GROUP BY s.symbol, s.d
),
scored AS (
    SELECT symbol, d AS changed_on, {_rate_decimal(_rate('k1', 'n1'))} AS rate_before,
           {_rate_decimal(_rate('k2', 'n2'))} AS rate_after,
           round(2 * ({_LIKELIHOOD.format(n='n1', k='k1')} + {_LIKELIHOOD.format(n='n2', k='k2')}
                      - {_LIKELIHOOD.format(n='(n1 + n2)', k='(k1 + k2)')}), 4) AS score
    FROM splits WHERE n1 IS NOT NULL
),
best AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY score DESC, changed_on) AS r FROM scored)""") + """
SELECT symbol, changed_on, rate_before, rate_after, coalesce(score, 0) AS score, coalesce(score, 0) >= 20 AS changed
FROM (SELECT DISTINCT symbol FROM daily) LEFT JOIN (SELECT * EXCLUDE (r) FROM best WHERE r = 1) USING (symbol)
"""

BREAK_BACKLOG_BY_DAY_SQL = f"""
WITH rows AS (
    SELECT detected_at, CASE WHEN status = 'RESOLVED' THEN resolved_at END AS closed_at,
           CASE priority WHEN 'HIGH' THEN 4 WHEN 'MEDIUM' THEN 24 ELSE 72 END * 3600000000 AS target
    FROM break_ledger
    WHERE detected_at IS NOT NULL AND NOT (coalesce(status, '') = 'RESOLVED' AND resolved_at IS NULL)
),
days AS (
    SELECT CAST(unnest(generate_series(CAST(min(detected_at) AS DATE), DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS d
    FROM rows
)
SELECT d AS backlog_date, count(*) FILTER (CAST(detected_at AS DATE) = d) AS opened,
       count(*) FILTER (CAST(closed_at AS DATE) = d) AS resolved,
       count(*) FILTER (detected_at < d + 1 AND (closed_at IS NULL OR closed_at >= d + 1)) AS backlog,
       count(*) FILTER (detected_at < d + 1 AND (closed_at IS NULL OR closed_at >= d + 1)
                        AND {_us('detected_at', 'CAST(d + 1 AS TIMESTAMP)')} > target) AS overdue
FROM days, rows GROUP BY d
"""

# Every operator's free places, lowest first, against the trades in line.
ASSIGN_BREAKS_SQL = _with(STAGED, REPORT, """
line AS (
    SELECT trade_id, row_number() OVER (ORDER BY min(priority_order || epoch_us(traded_at)), trade_id) AS position
    FROM break_report
    WHERE trade_id NOT IN (SELECT trade_id FROM break_ledger WHERE status <> 'UNASSIGNED')
    GROUP BY trade_id
),
loads AS (
    SELECT resolved_by AS assignee, count(*) FILTER (status = 'IN_PROGRESS') AS load
    FROM break_ledger WHERE resolved_by <> '' GROUP BY resolved_by
),
places AS (
    SELECT assignee, height, row_number() OVER (ORDER BY height, assignee) AS position
    FROM (SELECT assignee, unnest(generate_series(load + 1, (SELECT max(load) FROM loads) + 1
                                                  + (SELECT count(*) FROM line))) AS height FROM loads)
)""") + """
SELECT position, trade_id, assignee, height AS assignee_load FROM line JOIN places USING (position)
"""

UNMATCHED_AFTER_DELAY_SQL = f"""
WITH arrived AS (
    SELECT trade_id, min(ingested_at) FILTER (feed = 'broker') AS b, min(ingested_at) FILTER (feed = 'exchange') AS e
    FROM (SELECT 'broker' AS feed, * FROM broker_trades UNION ALL SELECT 'exchange', * FROM exchange_trades)
    WHERE trade_id IS NOT NULL AND symbol IS NOT NULL AND quantity > 0 AND price > 0 AND ingested_at IS NOT NULL
    GROUP BY trade_id
)
SELECT trade_id, 'broker' AS present_in, b AS arrived_at, e AS counterpart_at FROM arrived
WHERE b + INTERVAL 4 HOUR <= {AS_OF} AND (e IS NULL OR e > b + INTERVAL 4 HOUR)
UNION ALL
SELECT trade_id, 'exchange', e, b FROM arrived
WHERE e + INTERVAL 4 HOUR <= {AS_OF} AND (b IS NULL OR b > e + INTERVAL 4 HOUR)
"""
