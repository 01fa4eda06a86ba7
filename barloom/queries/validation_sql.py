"""DuckDB reference SQL for the expected results of the validation and data-quality queries."""

from barloom.queries.common_sql import (
    IS_CONSISTENT_BAR,
    EXCHANGE_CTES,
    EXCHANGE_FILES_CTES,
    EXCHANGE_INTEGERS,
    EXCHANGE_NUMBERS,
    HISTORY_CTES,
    MEMBERS_CTES,
    PRICE_COLUMNS,
    TRADES_CTES,
    UPLOADS_CTES,
    expand_template,
    integer,
    number,
    text,
    trim,
)
from barloom.queries.loading_sql import HISTORY_INVENTORY

_MEASURE_COLUMNS = (*EXCHANGE_NUMBERS, *EXCHANGE_INTEGERS)
_STATUS_EXPR = """CASE WHEN invalid_count = 0 THEN 'PASS' WHEN row_count - invalid_count >= needed * row_count THEN 'WARN'
    ELSE 'FAIL' END AS status"""

UPLOAD_ROW_VALIDATION = f"""WITH {UPLOADS_CTES},
assessed AS (
    SELECT upload_file, line_number, symbol, coalesce(flaw, CASE WHEN row_number() OVER (
        PARTITION BY upload_file, exchange, symbol, trade_date, flaw ORDER BY line_number) > 1
        THEN 'DUPLICATE_KEY' END) AS reason
    FROM uploads
)
SELECT *, reason IS NULL AS is_valid FROM assessed"""

TRADE_ROW_VALIDATION = f"""WITH {TRADES_CTES},
assessed AS (
    SELECT source_file, line_number, transaction_id, coalesce(flaw, CASE
        WHEN line_number > min(line_number) OVER (PARTITION BY transaction_id, flaw, source_file)
            THEN 'REPEATED_IN_FILE'
        WHEN source_file > min(source_file) OVER (PARTITION BY transaction_id, flaw) THEN 'REPEATED_ACROSS_FILES'
        END) AS reason
    FROM trade_lines
)
SELECT *, reason <> 'REPEATED_ACROSS_FILES' AS refuses_file FROM assessed WHERE reason IS NOT NULL"""

UNIVERSE_VALIDATION = f"""WITH {MEMBERS_CTES},
assessed AS (
    SELECT *, CASE WHEN symbol IS NULL THEN 'BLANK_SYMBOL'
        WHEN row_number() OVER (PARTITION BY universe_file, symbol ORDER BY line_number) > 1 THEN 'DUPLICATE_SYMBOL'
        END AS flaw
    FROM listed
)
SELECT universe_file, coalesce(first(flaw ORDER BY line_number) FILTER (flaw IS NOT NULL), 'VALID') AS status,
    min(line_number) FILTER (flaw IS NOT NULL) AS first_bad_line, count(*) AS line_count,
    count(DISTINCT symbol) AS symbol_count,
    CASE WHEN count(flaw) = 0 THEN sha256(string_agg(symbol, chr(10) ORDER BY symbol)) END AS universe_hash
FROM assessed GROUP BY universe_file"""

EXCHANGE_FILE_OUTCOMES = (
    f"WITH {EXCHANGE_FILES_CTES} SELECT * EXCLUDE (rejected_rows) FROM file_outcomes"
)

SOURCE_SCHEMA_DRIFT = f"""
WITH headers AS (
    SELECT 'history' AS source, source_file AS file_path, header_line, count(*) AS row_count,
        ['date', 'open', 'high', 'low', 'close', 'volume', 'dividends', 'stock_splits'] AS expected
    FROM history_rows GROUP BY source_file, header_line
    UNION ALL
    SELECT 'daily', feed || '/' || source_file AS file_path, header_line, count(*),
        ['symbol', 'series', 'date1', {expand_template("'#'", _MEASURE_COLUMNS)}]
    FROM exchange_rows GROUP BY file_path, header_line
), named AS (
    SELECT *, [replace(lower({trim("x")}), ' ', '_') FOR x IN string_split(header_line, ',')] AS found FROM headers
), compared AS (
    SELECT source, file_path, header_line, row_count,
        list_sort([x FOR x IN expected IF NOT list_contains(found, x)]) AS missing_columns,
        list_sort(list_distinct([x FOR x IN found IF NOT list_contains(expected, x)])) AS extra_columns,
        list_sort(list_distinct([x FOR x IN found IF len([y FOR y IN found IF y = x]) > 1])) AS colliding_columns
    FROM named
)
SELECT *, len(missing_columns) + len(extra_columns) + len(colliding_columns) = 0 AS passes_strict FROM compared"""

HISTORY_DATE_ORDER_CHECK = f"""WITH {HISTORY_CTES},
neighbours AS (
    SELECT source_file, line_number, local_date AS trade_date, lag(line_number) OVER w AS previous_line,
        lag(local_date) OVER w AS previous_date
    FROM history WHERE local_date IS NOT NULL WINDOW w AS (PARTITION BY source_file ORDER BY line_number)
)
SELECT *, CASE WHEN trade_date = previous_date THEN 'REPEATED' ELSE 'BACKWARDS' END AS problem
FROM neighbours WHERE trade_date <= previous_date"""

HISTORY_INVENTORY_TOTALS = f"""
SELECT count(*) AS files_discovered, count(*) FILTER (status = 'PROCESSED') AS files_processed,
    count(*) FILTER (status <> 'PROCESSED') AS files_failed, count(first_rejected_line) AS files_with_rejects,
    coalesce(sum(valid_rows), 0)::BIGINT AS valid_rows, coalesce(sum(rejected_rows), 0)::BIGINT AS rejected_rows,
    min(first_trade_date) AS first_trade_date, max(last_trade_date) AS last_trade_date
FROM ({HISTORY_INVENTORY})"""

_PROFILE_AGGREGATES = "count(*) AS row_count, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date"

HISTORY_TABLE_PROFILE = f"""WITH {HISTORY_CTES}
SELECT 'TOTAL' AS grain, {_PROFILE_AGGREGATES} FROM history
UNION ALL BY NAME SELECT 'SYMBOL' AS grain, symbol, {_PROFILE_AGGREGATES} FROM history GROUP BY symbol
UNION ALL BY NAME SELECT 'DATE' AS grain, trade_date, {_PROFILE_AGGREGATES} FROM history GROUP BY trade_date"""

RANKING_SNAPSHOT_INTEGRITY = f"""
WITH found AS (
    SELECT ranking_run_id, count(*) AS n, list_sort(list(rank_no)) AS ranks,
        list_sort(list(upper({trim("symbol")}))) AS symbols
    FROM ranking_candidates GROUP BY ranking_run_id
)
SELECT ranking_run_id, eligible_candidate_count AS expected_count, coalesce(n, 0) AS candidate_count,
    CASE WHEN universe_hash IS NULL THEN 'NO_RUN_ROW' WHEN n IS NULL THEN 'NO_CANDIDATES'
        WHEN n <> eligible_candidate_count THEN 'COUNT_MISMATCH' WHEN ranks <> range(1, n + 1) THEN 'RANK_GAP'
        WHEN list_unique(symbols) < n THEN 'REPEATED_SYMBOL'
        WHEN sha256(array_to_string(symbols, chr(10))) <> universe_hash THEN 'HASH_MISMATCH' ELSE 'INTACT' END AS status
FROM ranking_runs FULL JOIN found USING (ranking_run_id)"""


def _build_rule_sql(rule_name: str, violation_condition: str, *tables: str) -> str:
    select_clause = f"SELECT '#' AS table_name, '{rule_name}' AS rule_name, count(*) AS row_count, count(*) FILTER ({violation_condition})"
    return expand_template(
        select_clause + " AS violation_count FROM #", tables, " UNION ALL "
    )


_SIGNAL_TABLES = ("recommendations", "ranking_candidates")
_RUN_TABLES = ("run_events", "refresh_results")
_INVALID_ERROR_MESSAGE = "CASE WHEN status = 'FAILED' THEN coalesce(error_message, '') = '' ELSE error_message IS NOT NULL END"

LEDGER_INVARIANT_AUDIT = " UNION ALL ".join(
    [
        _build_rule_sql("price_date_order", "price_date > as_of_date", *_SIGNAL_TABLES),
        _build_rule_sql("score_range", "score < 0 OR score > 1", *_SIGNAL_TABLES),
        _build_rule_sql("positive_price", "reference_price <= 0", *_SIGNAL_TABLES),
        _build_rule_sql(
            "known_action", "action NOT IN ('BUY', 'HOLD', 'SELL')", *_SIGNAL_TABLES
        ),
        _build_rule_sql(
            "hash_format",
            "NOT regexp_full_match(universe_hash, '[0-9a-f]{64}')",
            "ranking_runs",
        ),
        _build_rule_sql("time_order", "finished_at < started_at", *_RUN_TABLES),
        _build_rule_sql("error_text", _INVALID_ERROR_MESSAGE, *_RUN_TABLES),
        _build_rule_sql(
            "finish_state",
            "(finished_at IS NULL) <> (status = 'RUNNING')",
            "run_events",
        ),
        _build_rule_sql(
            "file_counts",
            "files_processed + files_failed > files_discovered",
            "refresh_results",
        ),
    ]
)


def _build_check_sql(
    check_name: str,
    invalid_expr: str,
    min_valid_ratio: float,
    table: str,
    group_by: str = "",
    row_filter: str = "true",
) -> str:
    invalid_count_expr = (
        invalid_expr
        if invalid_expr.startswith("count(")
        else f"count(*) FILTER (({row_filter}) AND ({invalid_expr}))"
    )
    return f"""SELECT {group_by and group_by + ","} '{check_name}' AS check_name, count(*) FILTER ({row_filter}) AS row_count,
        {invalid_count_expr} AS invalid_count, {min_valid_ratio}::DECIMAL(4,3) AS needed FROM {table} {group_by and "GROUP BY " + group_by}"""


QUALITY_REPORT_EXCHANGE = f"""WITH {EXCHANGE_CTES},
counted AS (
    {expand_template(_build_check_sql("not_null:#", "# IS NULL", 0, "daily"), ("symbol", "series", *_MEASURE_COLUMNS), " UNION ALL ")}
    UNION ALL {_build_check_sql("not_null:date1", "trade_date IS NULL", 0, "daily")}
    UNION ALL {_build_check_sql("value_range", "coalesce(ttl_trd_qnty, 0) <= 0", 0.98, "daily")}
    UNION ALL {_build_check_sql("ohlc_invariant", f"NOT {IS_CONSISTENT_BAR}", 0.97, "daily")}
    UNION ALL {_build_check_sql("uniqueness", "count(*) - count(DISTINCT (trade_date, symbol, series))", 0.8, "daily")}
), assessed AS (SELECT * EXCLUDE (needed), {_STATUS_EXPR} FROM counted)
SELECT *, CASE WHEN row_count = 0 THEN 1 ELSE 1 - invalid_count / row_count END AS valid_ratio,
    CASE WHEN status = 'PASS' THEN 'OBSERVE' WHEN check_name = 'uniqueness' THEN 'CLEAN'
        WHEN check_name = 'ohlc_invariant' OR status = 'FAIL' THEN 'QUARANTINE' ELSE 'OBSERVE' END AS action
FROM assessed"""

_HAS_NULL = expand_template(
    "# IS NULL",
    ("trade_date", *PRICE_COLUMNS, "volume_qty", "dividends", "stock_splits"),
    " OR ",
)

QUALITY_GATE_HISTORY = f"""WITH {HISTORY_CTES},
counted AS (
    {_build_check_sql("not_null", _HAS_NULL, 0, "history", "source_file")}
    UNION ALL {_build_check_sql("value_range", "coalesce(volume_qty, 0) <= 0", 0.94, "history", "source_file")}
    UNION ALL {_build_check_sql("ohlc_invariant", f"NOT {IS_CONSISTENT_BAR}", 0.995, "history", "source_file")}
    UNION ALL {_build_check_sql("uniqueness", "count(*) - count(DISTINCT [trade_date])", 0.8, "history", "source_file")}
), assessed AS (SELECT * EXCLUDE (needed), {_STATUS_EXPR} FROM counted),
acted AS (
    SELECT *, CASE WHEN status = 'PASS' THEN 'OBSERVE'
        WHEN check_name IN ('not_null', 'value_range') THEN if(status = 'WARN', 'OBSERVE', 'QUARANTINE')
        ELSE if(status = 'WARN', 'QUARANTINE', 'BLOCK') END AS action
    FROM assessed
)
SELECT *, 1 - invalid_count / row_count AS valid_ratio,
    bool_or(action = 'BLOCK') OVER (PARTITION BY source_file) AS file_blocked
FROM acted"""

QUALITY_CONDITIONAL_RANGES = f"""WITH {EXCHANGE_CTES},
counted AS (
    {_build_check_sql("delivery_share", "coalesce(deliv_per, -1) NOT BETWEEN 0 AND 100", 0.98, "daily", "feed", "series = 'EQ'")}
    UNION ALL {_build_check_sql("minor_volume", "ttl_trd_qnty <= 0", 0.98, "daily", "feed", "series <> 'EQ'")}
    UNION ALL {_build_check_sql("turnover", "coalesce(turnover_lacs, -1) < 0", 1, "daily", "feed", "ttl_trd_qnty > 0")}
)
SELECT * EXCLUDE (needed), CASE WHEN row_count = 0 THEN 0 ELSE 1 - invalid_count / row_count END AS valid_ratio,
    {_STATUS_EXPR}
FROM counted"""


def _build_field_counts_sql(parsed_expr: str) -> str:
    return f"""SELECT feed, '#' AS column_name, count(*) AS row_count, count(*) - count({text("#")}) AS missing_count,
        count({text("#")}) - count({parsed_expr}) AS unreadable_count, count(*) FILTER ({parsed_expr} < 0) AS negative_count
    FROM exchange_rows GROUP BY feed"""


QUALITY_NULL_NEGATIVE_COUNTS = f"""
SELECT *, missing_count + unreadable_count + negative_count = 0 AS passes FROM (
    {expand_template(_build_field_counts_sql(number("#")), EXCHANGE_NUMBERS, " UNION ALL ")}
    UNION ALL {expand_template(_build_field_counts_sql(integer("#")), EXCHANGE_INTEGERS, " UNION ALL ")})"""

QUARANTINE_ROWS = f"""WITH {EXCHANGE_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY trade_date, symbol, series) AS key_row_count FROM daily)
SELECT check_name, feed, source_file, line_number, trade_date, symbol, series, key_row_count FROM (
    SELECT 'value_range' AS check_name, * FROM counted WHERE coalesce(ttl_trd_qnty, 0) <= 0
    UNION ALL SELECT 'ohlc_invariant', * FROM counted WHERE NOT {IS_CONSISTENT_BAR}
    UNION ALL SELECT 'uniqueness', * FROM counted WHERE key_row_count > 1)"""
