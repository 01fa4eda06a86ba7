"""DuckDB reference queries that define the expected results of the loading queries."""

from barloom.queries.common_sql import (
    EXCHANGE_CTES,
    EXCHANGE_FILES_CTES,
    EXCHANGE_MEASURES,
    HISTORY_CTES,
    DEDUPLICATION_ORDER,
    OHLC,
    PRICE_COLUMNS,
    UPLOADS_CTES,
    expand_template,
    trim,
)

_TRADE_YEAR = "year(trade_date)::INT AS trade_year"
_HISTORY_BAR_COLUMNS = (
    f"symbol, trade_date, {OHLC}, volume_qty, dividends, stock_splits"
)
_VENDOR_SOURCE_COLUMNS = f"'MAIN' AS exchange, 'history' AS data_src, {_TRADE_YEAR}"
_EXCHANGE_SOURCE_COLUMNS = f"'MAIN' AS exchange, 'daily' AS data_src, {_TRADE_YEAR}"

_SILVER_CTES = f"""{HISTORY_CTES}, {EXCHANGE_CTES},
early AS (SELECT * FROM history WHERE trade_date < DATE '2023-10-30'),
late AS (SELECT * FROM daily WHERE trade_date >= DATE '2023-10-30'),
silver_history AS (
    SELECT {_HISTORY_BAR_COLUMNS}, {_VENDOR_SOURCE_COLUMNS} FROM early
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY source_file, line_number) = 1
), silver_exchange AS (
    SELECT trade_date, symbol, series, {EXCHANGE_MEASURES}, {_EXCHANGE_SOURCE_COLUMNS} FROM late
    QUALIFY row_number() OVER (PARTITION BY trade_date, symbol, series ORDER BY feed, source_file, line_number) = 1
), both_sources AS (
    SELECT regexp_replace(symbol, '[.]NS$', '') AS symbol, trade_date, {OHLC}, volume_qty AS ttl_trd_qnty, dividends,
        stock_splits, {_VENDOR_SOURCE_COLUMNS}, source_file, line_number
    FROM early
    UNION ALL BY NAME
    SELECT symbol, trade_date, {EXCHANGE_MEASURES}, {_EXCHANGE_SOURCE_COLUMNS}, feed, source_file, line_number
    FROM late WHERE series = 'EQ'
), merged AS (
    SELECT * EXCLUDE (feed, source_file, line_number) FROM both_sources
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY feed, source_file, line_number) = 1
)"""

BRONZE_HISTORY_LOAD = f"WITH {HISTORY_CTES} SELECT source_file, line_number, {_HISTORY_BAR_COLUMNS}, {_VENDOR_SOURCE_COLUMNS} FROM history"

BRONZE_EXCHANGE_LOAD = f"""WITH {EXCHANGE_CTES}
SELECT feed, source_file, line_number, symbol, series, trade_date, {EXCHANGE_MEASURES}, {_EXCHANGE_SOURCE_COLUMNS} FROM daily"""

SILVER_HISTORY_BUILD = f"WITH {_SILVER_CTES} SELECT * FROM silver_history"

SILVER_EXCHANGE_BUILD = f"WITH {_SILVER_CTES} SELECT * FROM silver_exchange"

SILVER_EQUITY_MERGE = f"WITH {_SILVER_CTES} SELECT * FROM merged"


def _build_audit_query(
    job_name: str, input_table: str, filtered_table: str, output_table: str
) -> str:
    return f"""
SELECT '{job_name}' AS job_name, (SELECT count(*) FROM {input_table}) AS rows_read,
    (SELECT count(*) FROM {filtered_table}) AS rows_after_filter, count(*) AS rows_written, max(trade_date) AS max_trade_date
FROM {output_table}"""


LAKEHOUSE_REBUILD = f"""WITH {_SILVER_CTES},
silver AS (SELECT series FROM silver_exchange UNION ALL SELECT 'EQ' FROM silver_history)
{_build_audit_query("bronze_history", "history_rows", "history_rows", "history")} UNION ALL
{_build_audit_query("bronze_exchange", "exchange_rows", "exchange_rows", "daily")} UNION ALL
{_build_audit_query("silver_history", "history", "early", "silver_history")} UNION ALL
{_build_audit_query("silver_exchange", "daily", "late", "silver_exchange")} UNION ALL
{_build_audit_query("equity_merge", "silver", "silver WHERE series = 'EQ'", "merged")}"""

_CATALOG = {
    "bronze_history": "history",
    "bronze_exchange": "daily",
    "silver_history": "silver_history",
    "silver_exchange": "silver_exchange",
    "silver_equity": "merged",
    "daily_prices": "daily_prices",
}
_CATALOG_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, symbol, trade_date FROM {relation}"
    for table, relation in _CATALOG.items()
)

LAKEHOUSE_CATALOG_TABLES = f"""WITH {_SILVER_CTES}
SELECT table_name, {_TRADE_YEAR}, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
    min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
FROM ({_CATALOG_ROWS}) GROUP BY ALL"""

CANONICAL_CSV_LOAD = f"""WITH {UPLOADS_CTES}
SELECT * EXCLUDE (flaw), {_TRADE_YEAR} FROM uploads WHERE upload_file IN (
    SELECT upload_file FROM uploads GROUP BY upload_file
    HAVING count(flaw) = 0 AND count(DISTINCT (exchange, symbol, trade_date)) = count(*))"""

_SOURCE_SYMBOL = f"upper({trim('left(source_file, -7)')}) AS source_symbol"

HISTORY_STAGING = f"""WITH {HISTORY_CTES}
SELECT source_file, line_number, {_SOURCE_SYMBOL}, bare_symbol AS symbol, source_timestamp, local_date AS trade_date,
    {OHLC}, volume_qty, dividends, stock_splits, 'unknown' AS price_basis, year(local_date)::INT AS trade_year
FROM history WHERE is_sound AND file_status = 'PROCESSED'"""

HISTORY_INVENTORY = f"""WITH {HISTORY_CTES},
assessed AS (SELECT *, CASE WHEN file_status = 'PROCESSED' THEN is_sound END AS is_valid FROM history)
SELECT source_file, CASE WHEN file_status <> 'BAD_NAME' THEN bare_symbol END AS symbol, file_status AS status,
    count(*) FILTER (is_valid) AS valid_rows, count(*) FILTER (NOT is_valid) AS rejected_rows,
    min(local_date) FILTER (is_valid) AS first_trade_date, max(local_date) FILTER (is_valid) AS last_trade_date,
    min(line_number) FILTER (NOT is_valid) AS first_rejected_line
FROM assessed GROUP BY source_file, file_status, bare_symbol"""

_HISTORY_NUMBERS = (*PRICE_COLUMNS, "volume_qty", "dividends", "stock_splits")

HISTORY_REJECTED_ROWS = f"""WITH {HISTORY_CTES},
contents AS (
    SELECT source_file, line_number,
        json_object({expand_template("'#', #", sorted(("raw_date", *_HISTORY_NUMBERS)))})::VARCHAR AS raw_row_json
    FROM history_rows
)
SELECT source_file, line_number, {_SOURCE_SYMBOL}, raw_row_json, CASE WHEN source_timestamp IS NULL THEN 'BAD_TIMESTAMP'
    WHEN {expand_template("# IS NULL", _HISTORY_NUMBERS, " OR ")} THEN 'BAD_NUMBER'
    WHEN {expand_template("# <= 0", PRICE_COLUMNS, " OR ")} THEN 'NON_POSITIVE_PRICE'
    WHEN {expand_template("# < 0", _HISTORY_NUMBERS, " OR ")} THEN 'NEGATIVE_VALUE'
    WHEN {expand_template("high_price < #", PRICE_COLUMNS, " OR ")} THEN 'HIGH_TOO_LOW' ELSE 'LOW_TOO_HIGH' END AS reason
FROM history JOIN contents USING (source_file, line_number) WHERE file_status = 'PROCESSED' AND NOT is_sound"""

EXCHANGE_STAGING = f"""WITH {EXCHANGE_FILES_CTES}
SELECT feed, 'MAIN' AS exchange, symbol, trade_date, {OHLC}, volume_qty, 'INR' AS currency, 'raw' AS price_basis,
    source_file, 'eod-v1' AS dataset_version, {_TRADE_YEAR}
FROM equities JOIN staged_files USING (feed, source_file)"""

EXCHANGE_RESTAGING = f"""WITH {EXCHANGE_FILES_CTES},
runs AS (
    SELECT feed, source_file,
        CASE WHEN min(received_at) < TIMESTAMPTZ '2023-12-02 00:00:00+00' THEN 1 ELSE 2 END AS staged_run
    FROM exchange_rows GROUP BY feed, source_file
), winners AS (
    SELECT feed, source_file, staged_run, count(*) OVER (PARTITION BY feed, first_date, content) - 1 AS copies_skipped,
        count(*) OVER (PARTITION BY feed, first_date) - 1 AS rivals
    FROM file_contents JOIN runs USING (feed, source_file) WHERE defect IS NULL
    QUALIFY row_number() OVER (PARTITION BY feed, first_date ORDER BY staged_run, source_file) = 1
)
SELECT feed, symbol, trade_date, {OHLC}, volume_qty, source_file, staged_run, copies_skipped,
    rivals - copies_skipped AS conflicts_refused
FROM equities JOIN winners USING (feed, source_file)"""

DAILY_REFRESH = f"""WITH {EXCHANGE_FILES_CTES},
feeds AS (
    SELECT feed, count(*) AS files_discovered,
        count(*) FILTER (outcome NOT IN ('STAGED', 'DUPLICATE', 'NO_EQUITY')) AS files_failed,
        count(*) FILTER (outcome = 'DUPLICATE') AS duplicate_files_skipped,
        coalesce(sum(equity_rows) FILTER (outcome = 'STAGED'), 0)::BIGINT AS valid_rows,
        sum(rejected_rows)::BIGINT AS rejected_rows, max(trade_date) FILTER (outcome = 'STAGED') AS latest_trade_date
    FROM file_outcomes GROUP BY feed
), assessed AS (
    SELECT *, CASE WHEN valid_rows = 0 THEN 'MISSING' WHEN DATE '2024-01-12' - latest_trade_date > 3 THEN 'STALE'
            ELSE 'FRESH' END AS freshness_status,
        CASE WHEN rejected_rows * 20 > valid_rows + rejected_rows THEN 'CRITICAL' WHEN files_failed > 0 THEN 'WARNING'
            ELSE 'HEALTHY' END AS quality_status
    FROM feeds
)
SELECT *, CASE WHEN quality_status = 'CRITICAL' OR freshness_status <> 'FRESH' THEN 'FAILED'
    WHEN quality_status = 'WARNING' THEN 'COMPLETED_WITH_WARNINGS' ELSE 'COMPLETED' END AS status
FROM assessed"""

EXCHANGE_INCREMENTAL_LOAD = f"""WITH {EXCHANGE_CTES},
loadable AS (
    SELECT * REPLACE (upper(symbol) AS symbol, upper(series) AS series),
        CASE WHEN received_at < TIMESTAMPTZ '2023-12-01 00:00:00+00' THEN 1 ELSE 2 END AS run
    FROM daily WHERE is_sound AND series IS NOT NULL
)
SELECT trade_date, symbol, series, {OHLC}, ttl_trd_qnty, feed, source_file, received_at,
    min(run) OVER bar AS first_run, max(run) OVER bar AS last_run
FROM loadable WINDOW bar AS (PARTITION BY trade_date, symbol, series)
QUALIFY row_number() OVER (bar ORDER BY received_at DESC, feed DESC, source_file DESC, line_number DESC) = 1"""

PRICE_CORRECTION_UPSERT = f"""WITH {UPLOADS_CTES},
base AS (
    SELECT * FROM daily_prices WHERE dataset_version = 'eod-v1'
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, trade_date ORDER BY {DEDUPLICATION_ORDER}) = 1
), fix AS (
    SELECT * FROM uploads WHERE flaw IS NULL AND dataset_version = 'eod-v1'
    QUALIFY row_number() OVER (
        PARTITION BY exchange, symbol, trade_date ORDER BY ingested_at DESC, upload_file DESC, line_number DESC) = 1
)
SELECT exchange, symbol, trade_date, {expand_template("coalesce(fix.#, base.#) AS #", (*PRICE_COLUMNS, "volume_qty", "ingested_at"))},
    'eod-v1.1' AS dataset_version, upload_file,
    CASE WHEN upload_file IS NULL THEN 'KEPT' WHEN base.run_id IS NULL THEN 'INSERTED' ELSE 'REPLACED' END
        AS change_type
FROM base FULL JOIN fix USING (exchange, symbol, trade_date)"""
