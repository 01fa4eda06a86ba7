"""Building blocks of the DuckDB statements that say, as plainly as possible, what each query must return.

The statements are for tests. They favour the obvious formulation over the fast one and share no logic with the jobs.
"""

from collections.abc import Iterable

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
EXCHANGE_NUMBERS = (
    "prev_close",
    *PRICE_COLUMNS,
    "last_price",
    "avg_price",
    "turnover_lacs",
    "deliv_per",
)
EXCHANGE_INTEGERS = ("ttl_trd_qnty", "no_of_trades", "deliv_qty")
EXCHANGE_MEASURES = ", ".join(EXCHANGE_NUMBERS + EXCHANGE_INTEGERS)
OHLC = ", ".join(PRICE_COLUMNS)
_DATE_PATTERN = "(19|2[0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"


def trim(field: str) -> str:
    """The field without spaces at its ends."""
    return f"trim({field}, ' ')"


def text(field: str) -> str:
    """The trimmed field, null if empty."""
    return f"nullif({trim(field)}, '')"


def _if_matches(field: str, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match({trim(field)}, '{pattern}') THEN {trim(field)} END"


def number(field: str) -> str:
    """The field as a decimal, null if unreadable."""
    return f"TRY_CAST({_if_matches(field, '[+-]?[0-9]{1,11}([.][0-9]+)?')} AS DECIMAL(20,8))"


def integer(field: str) -> str:
    """The field as an integer, null if unreadable."""
    return f"TRY_CAST({_if_matches(field, '[+-]?[0-9]{1,15}')} AS BIGINT)"


def day(field: str) -> str:
    """The field as a date, null if unreadable."""
    return f"TRY_CAST({_if_matches(field, _DATE_PATTERN)} AS DATE)"


def instant(field: str) -> str:
    """The field as a point in time, null if unreadable."""
    pattern = (
        _DATE_PATTERN
        + "[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-][0-9]{2}:[0-9]{2})"
    )
    return f"TRY_CAST({_if_matches(field, pattern)} AS TIMESTAMPTZ)"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """The template once per name, which takes the place of ``#``."""
    return separator.join(template.replace("#", name) for name in names)


def rounded_return(later: str, earlier: str) -> str:
    """``later / earlier - 1`` at eight places, halves away from zero, in integer arithmetic."""
    change = f"(({later} - {earlier}) * 100000000)::HUGEINT"
    base = f"({earlier} * 100000000)::HUGEINT"
    units = f"sign({change}) * ((abs({change}) * 200000000 + {base}) // (2 * {base}))"
    return f"(({units})::DECIMAL(28,0) * 0.00000001)::DECIMAL(20,8)"


def action(momentum: str, threshold: str = "0.02") -> str:
    """The action for a momentum."""
    return f"CASE WHEN {momentum} >= {threshold} THEN 'BUY' WHEN {momentum} <= -{threshold} THEN 'SELL' ELSE 'HOLD' END"


IS_DIRECTIONAL_HIT = (
    "(action = 'BUY' AND forward_return > 0 OR action = 'SELL' AND forward_return < 0)"
)
IS_CONSISTENT_BAR = f"coalesce({expand_template('# BETWEEN low_price AND high_price', PRICE_COLUMNS, ' AND ')}, false)"
HAS_VALID_PRICES = f"({IS_CONSISTENT_BAR} AND low_price > 0)"

HISTORY_CTES = f"""
history_typed AS (
    SELECT source_file, line_number, {expand_template(number("#") + " AS #", (*PRICE_COLUMNS, "dividends", "stock_splits"))},
        {integer("volume_qty")} AS volume_qty, {instant("raw_date")} AS source_timestamp,
        {day(f"left({trim('raw_date')}, 10)")} AS trade_date,
        CASE WHEN upper(source_file) LIKE '%.CSV.GZ' THEN left(upper(source_file), -7) ELSE '' END AS symbol
    FROM history_rows
), history_files AS (
    SELECT source_file, CASE
        WHEN source_file NOT LIKE '%.NS.csv.gz' THEN 'BAD_NAME'
        WHEN bool_and(list_sort(list_distinct(list_append(string_split(header_line, ','), 'Capital Gains'))) =
            ['Capital Gains', 'Close', 'Date', 'Dividends', 'High', 'Low', 'Open', 'Stock Splits', 'Volume'])
        THEN 'PROCESSED' ELSE 'BAD_HEADER' END AS file_status
    FROM history_rows GROUP BY source_file
), history AS (
    SELECT *, upper({trim("left(source_file, -10)")}) AS bare_symbol,
        (make_timestamp(epoch_us(source_timestamp)) + INTERVAL 330 MINUTE)::DATE AS local_date,
        coalesce(source_timestamp IS NOT NULL AND {HAS_VALID_PRICES} AND volume_qty >= 0 AND dividends >= 0
            AND stock_splits >= 0, false) AS is_sound
    FROM history_typed JOIN history_files USING (source_file)
), history_bars AS (
    SELECT * REPLACE (bare_symbol AS symbol, local_date AS trade_date) FROM history
    WHERE is_sound AND file_status = 'PROCESSED'
    QUALIFY row_number() OVER (PARTITION BY bare_symbol, local_date ORDER BY source_file, line_number) = 1
)"""

EXCHANGE_CTES = f"""
exchange_typed AS (
    SELECT feed, source_file, line_number, received_at, {text("symbol")} AS symbol, {text("series")} AS series,
        try_strptime({_if_matches("date1", "[0-9]{2}-[A-Za-z]{3}-(19|2[0-9])[0-9]{2}")}, '%d-%b-%Y')::DATE AS trade_date,
        {expand_template(number("#") + " AS #", EXCHANGE_NUMBERS)}, {expand_template(integer("#") + " AS #", EXCHANGE_INTEGERS)}
    FROM exchange_rows
), daily AS (
    SELECT *, coalesce(symbol IS NOT NULL AND trade_date IS NOT NULL AND {HAS_VALID_PRICES} AND ttl_trd_qnty >= 0, false)
        AS is_sound
    FROM exchange_typed
), equities AS (
    SELECT * REPLACE (upper(symbol) AS symbol), ttl_trd_qnty AS volume_qty FROM daily WHERE series = 'EQ'
)"""

EXCHANGE_FILES_CTES = f"""{EXCHANGE_CTES},
file_contents AS (
    SELECT feed, source_file, count(line_number) AS equity_rows, count(*) FILTER (NOT is_sound) AS rejected_rows,
        list_sort(list(concat_ws('|', symbol, {OHLC}, volume_qty))) AS content,
        CASE WHEN count(line_number) = 0 THEN 'NO_EQUITY' WHEN NOT bool_and(is_sound) THEN 'INVALID_ROW'
            WHEN count(DISTINCT trade_date) > 1 THEN 'MIXED_DATES'
            WHEN count(DISTINCT symbol) < count(*) THEN 'REPEATED_SYMBOL' END AS defect,
        min(trade_date) AS first_date
    FROM (SELECT DISTINCT feed, source_file FROM exchange_rows) LEFT JOIN equities USING (feed, source_file)
    GROUP BY feed, source_file
), staged_files AS (
    SELECT * FROM file_contents WHERE defect IS NULL
    QUALIFY row_number() OVER (PARTITION BY feed, first_date ORDER BY source_file) = 1
), file_outcomes AS (
    SELECT f.feed, f.source_file, f.equity_rows, f.rejected_rows, s.first_date AS trade_date,
        s.source_file AS staged_file,
        coalesce(f.defect, CASE WHEN f.source_file = s.source_file THEN 'STAGED'
            WHEN f.content = s.content THEN 'DUPLICATE' ELSE 'CONFLICT' END) AS outcome
    FROM file_contents f LEFT JOIN staged_files s
        ON f.feed = s.feed AND s.first_date = CASE WHEN f.defect IS NULL THEN f.first_date END
)"""

_UPLOAD_TEXT_FIELDS = (
    "exchange",
    "currency",
    "price_basis",
    "source_name",
    "source_file",
    "run_id",
    "dataset_version",
)
_UPLOAD_REQUIRED_FIELDS = (
    *_UPLOAD_TEXT_FIELDS,
    *PRICE_COLUMNS,
    "symbol",
    "trade_date",
    "volume_qty",
    "ingested_at",
)
UPLOADS_CTES = f"""
uploads_typed AS (
    SELECT upload_file, line_number, {expand_template(text("#") + " AS #", (*_UPLOAD_TEXT_FIELDS, "source_hash"))},
        upper({text("symbol")}) AS symbol, {day("trade_date")} AS trade_date, {expand_template(number("#") + " AS #", PRICE_COLUMNS)},
        {integer("volume_qty")} AS volume_qty, {instant("ingested_at")} AS ingested_at,
        {expand_template(text("#") + " IS NULL", _UPLOAD_REQUIRED_FIELDS, " OR ")} AS lacks_field
    FROM price_uploads
), uploads AS (
    SELECT * EXCLUDE (lacks_field), CASE WHEN lacks_field THEN 'MISSING_FIELD'
        WHEN {expand_template("# IS NULL", (*PRICE_COLUMNS, "trade_date", "volume_qty", "ingested_at"), " OR ")} THEN 'UNREADABLE'
        WHEN {expand_template("# <= 0", PRICE_COLUMNS, " OR ")} THEN 'NON_POSITIVE_PRICE' WHEN volume_qty < 0 THEN 'NEGATIVE_VOLUME'
        WHEN currency <> 'INR' THEN 'BAD_CURRENCY' WHEN price_basis <> 'raw' THEN 'BAD_BASIS'
        WHEN {expand_template("high_price < #", PRICE_COLUMNS, " OR ")} THEN 'HIGH_TOO_LOW'
        WHEN {expand_template("low_price > #", PRICE_COLUMNS, " OR ")} THEN 'LOW_TOO_HIGH' END AS flaw
    FROM uploads_typed
)"""

_AMOUNT_FIELDS = ("quantity", "unit_price", "fees")
_TRADE_FIELDS = (
    "transaction_id",
    "account_id",
    "symbol",
    "trade_date",
    "side",
    *_AMOUNT_FIELDS,
)
TRADES_CTES = f"""
trades_typed AS (
    SELECT source_file, line_number, {text("transaction_id")} AS transaction_id, {text("account_id")} AS account_id,
        upper({text("symbol")}) AS symbol, {day("trade_date")} AS trade_date, upper({text("side")}) AS side,
        {expand_template(number("#") + " AS #", _AMOUNT_FIELDS)}, {expand_template(text("#") + " IS NULL", _TRADE_FIELDS, " OR ")} AS lacks_field
    FROM portfolio_trades
), trade_lines AS (
    SELECT *, CASE WHEN side = 'BUY' THEN quantity ELSE -quantity END AS change,
        CASE WHEN lacks_field THEN 'MISSING_FIELD'
            WHEN {expand_template("# IS NULL", ("trade_date", *_AMOUNT_FIELDS), " OR ")} THEN 'UNREADABLE'
            WHEN side NOT IN ('BUY', 'SELL') THEN 'BAD_SIDE' WHEN quantity <= 0 OR unit_price <= 0 THEN 'NON_POSITIVE'
            WHEN fees < 0 THEN 'NEGATIVE_FEES' END AS flaw
    FROM trades_typed
), trades AS (
    SELECT * FROM trade_lines WHERE flaw IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_file, line_number) = 1
)"""

MEMBERS_CTES = f"""
listed AS (SELECT universe_file, line_number, upper({text("symbol")}) AS symbol FROM universe_rows),
members AS (
    SELECT universe_file, symbol FROM listed WHERE universe_file IN (
        SELECT universe_file FROM listed GROUP BY universe_file HAVING count(DISTINCT symbol) = count(*))
)"""

CLOSES_CTES = """
all_closes AS (
    SELECT exchange, dataset_version, symbol, trade_date, min(close_price) AS close_price
    FROM daily_prices WHERE close_price > 0 GROUP BY ALL
), closes AS (
    SELECT symbol, trade_date, close_price, row_number() OVER w AS n,
        (close_price - lag(close_price) OVER w)::DOUBLE / (lag(close_price) OVER w)::DOUBLE AS gain
    FROM all_closes WHERE exchange = 'MAIN' AND dataset_version = 'eod-v1'
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)"""

SIGNALS_CTES = f"""{CLOSES_CTES},
returns AS (
    SELECT c.symbol, c.trade_date, c.close_price AS reference_price, b.trade_date AS base_date,
        {rounded_return("c.close_price", "b.close_price")} AS momentum_return,
        f.trade_date AS future_price_date, f.close_price AS future_close_price,
        {rounded_return("f.close_price", "c.close_price")} AS forward_return
    FROM closes c JOIN closes b ON b.symbol = c.symbol AND b.n = c.n - 20
    LEFT JOIN closes f ON f.symbol = c.symbol AND f.n = c.n + 20
), signals AS (
    SELECT *, least(greatest(0.5 + 5 * momentum_return, 0), 1)::DECIMAL(10,8) AS score,
        {action("momentum_return")} AS action
    FROM returns
)"""


def build_outcome_ctes(signals: str, key: str) -> str:
    """``followed``: the rows of ``signals`` with the closes found after them and the outcome at the twentieth."""
    return f"""
later AS (
    SELECT {key}, c.trade_date, c.close_price, row_number() OVER (PARTITION BY {key} ORDER BY c.trade_date) AS n
    FROM {signals} s JOIN all_closes c ON c.exchange = s.exchange AND c.symbol = s.symbol
        AND c.dataset_version = s.input_dataset_version AND c.trade_date > s.price_date
        AND c.trade_date <= DATE '2026-01-20'
), horizon AS (
    SELECT {key}, count(*) AS found, max(trade_date) FILTER (n = 20) AS future_price_date,
        max(close_price) FILTER (n = 20) AS future_close_price
    FROM later WHERE n <= 20 GROUP BY {key}
), followed AS (
    SELECT *, coalesce(found, 0) AS future_observations_found,
        CASE WHEN found = 20 THEN 'COMPLETED' ELSE 'PENDING' END AS status,
        CASE WHEN reference_price > 0 THEN {rounded_return("future_close_price", "reference_price")} END
            AS forward_return
    FROM {signals} LEFT JOIN horizon USING ({key})
)"""


RUN_STATES_CTES = """
states AS (
    SELECT * FROM run_events
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY written_at DESC, event_id DESC) = 1
)"""

DEDUPLICATION_ORDER = (
    "ingested_at DESC, close_price, open_price, high_price, low_price, volume_qty"
)
