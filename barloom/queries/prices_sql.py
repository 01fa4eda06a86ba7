"""DuckDB reference SQL defining the expected results of the price queries."""

from barloom.queries.common_sql import (
    EXCHANGE_CTES,
    EXCHANGE_FILES_CTES,
    HISTORY_CTES,
    DEDUPLICATION_ORDER,
    MEMBERS_CTES,
    OHLC,
    PRICE_COLUMNS,
    expand_template,
)

PRICE_DATASET_QUERY = f"""WITH {MEMBERS_CTES}
SELECT exchange, dataset_version, symbol, trade_date, close_price, year(trade_date)::INT AS trade_year
FROM daily_prices WHERE symbol IN (SELECT symbol FROM listed)"""

PRICE_COVERAGE = """
SELECT exchange, dataset_version, count(*) AS total_rows, count(DISTINCT symbol) AS distinct_symbols,
    min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
    count(*) FILTER (copy_no = 2) AS duplicate_business_key_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY exchange, dataset_version, symbol, trade_date) AS copy_no
    FROM daily_prices)
GROUP BY exchange, dataset_version"""

PRICE_FRESHNESS = """
WITH latest AS (
    SELECT e.exchange, v.dataset_version, (SELECT max(trade_date) FROM daily_prices p
        WHERE p.exchange = e.exchange AND p.dataset_version = v.dataset_version) AS latest_trade_date
    FROM (SELECT DISTINCT exchange FROM daily_prices) e, (SELECT DISTINCT dataset_version FROM daily_prices) v
), aged AS (SELECT *, (DATE '2026-01-20' - latest_trade_date)::INT AS actual_age_days FROM latest)
SELECT *, CASE WHEN actual_age_days IS NULL THEN 'MISSING' WHEN actual_age_days < 0 THEN 'FUTURE'
    WHEN actual_age_days <= 3 THEN 'FRESH' ELSE 'STALE' END AS status
FROM aged"""

MISSING_BAR_GAPS = """
WITH steps AS (
    SELECT *, lag(trade_date) OVER (PARTITION BY exchange, dataset_version, symbol ORDER BY trade_date) AS earlier
    FROM (SELECT DISTINCT exchange, dataset_version, symbol, trade_date FROM daily_prices)
)
SELECT s.exchange, dataset_version, symbol, min(c.trade_date) AS gap_start, max(c.trade_date) AS gap_end,
    count(*) AS missing_sessions
FROM steps s JOIN (SELECT DISTINCT exchange, trade_date FROM daily_prices) c
    ON c.exchange = s.exchange AND c.trade_date > s.earlier AND c.trade_date < s.trade_date
GROUP BY s.exchange, dataset_version, symbol, s.trade_date"""

TRADE_DATE_FINGERPRINTS = f"""
SELECT exchange, dataset_version, trade_date, count(*) AS row_count,
    sha256(string_agg(line, chr(10) ORDER BY symbol, line)) AS fingerprint
FROM (
    SELECT *, concat_ws('|', exchange, symbol, trade_date, {OHLC}, volume_qty, currency, price_basis) AS line
    FROM daily_prices)
GROUP BY exchange, dataset_version, trade_date"""

RECENT_CLOSES = """
WITH recent AS (
    SELECT exchange, dataset_version, symbol, trade_date, min(close_price) AS close_price, count(*) AS row_count
    FROM daily_prices WHERE trade_date <= DATE '2025-12-31' GROUP BY exchange, dataset_version, symbol, trade_date
    QUALIFY row_number() OVER (PARTITION BY exchange, dataset_version, symbol ORDER BY trade_date DESC) <= 21
)
SELECT *, (row_number() OVER (PARTITION BY exchange, dataset_version, symbol ORDER BY trade_date))::INT
    AS observation_no
FROM recent"""

REPEATED_PRICE_DATES = """
SELECT 'REPEATED_PRICE_DATE' AS kind, concat_ws(':', exchange, dataset_version, symbol, trade_date) AS subject,
    'stored ' || count(*) || ' times' AS detail
FROM daily_prices GROUP BY exchange, dataset_version, symbol, trade_date HAVING count(*) > 1"""

DUPLICATE_PRICE_SPLIT = """
SELECT *, copy_no = 1 AS kept FROM (
    SELECT exchange, dataset_version, symbol, trade_date, ingested_at, source_file, close_price,
        row_number() OVER (bar ORDER BY ingested_at DESC, source_file DESC, close_price) AS copy_no,
        count(*) OVER bar AS copy_count, count(DISTINCT close_price) OVER bar > 1 AS closes_conflict
    FROM daily_prices WINDOW bar AS (PARTITION BY exchange, dataset_version, symbol, trade_date))"""

DATASET_VERSION_DIFF = f"""
WITH bars AS (
    SELECT * FROM daily_prices
    SEMI JOIN (SELECT exchange, symbol FROM daily_prices WHERE dataset_version = 'eod-v2') USING (exchange, symbol)
    QUALIFY row_number() OVER (
        PARTITION BY dataset_version, exchange, symbol, trade_date ORDER BY {DEDUPLICATION_ORDER}) = 1
), compared AS (
    SELECT exchange, symbol, trade_date, o.close_price AS old_close, n.close_price AS new_close,
        CASE WHEN o.run_id IS NULL THEN 'ADDED' WHEN n.run_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
        [x FOR x IN [{expand_template("CASE WHEN o.# <> n.# THEN '#' END", (*PRICE_COLUMNS, "volume_qty"))}] IF x IS NOT NULL]
            AS changed_columns
    FROM (SELECT * FROM bars WHERE dataset_version = 'eod-v1') o
    FULL JOIN (SELECT * FROM bars WHERE dataset_version = 'eod-v2') n USING (exchange, symbol, trade_date)
)
SELECT * FROM compared WHERE change_type <> 'CHANGED' OR len(changed_columns) > 0"""

PRICES_AS_KNOWN_AT = """
SELECT recommendation_id, p.trade_date AS known_price_date, p.close_price AS known_close,
    CASE WHEN p.trade_date IS NULL THEN 'UNKNOWN' WHEN price_date > p.trade_date THEN 'LOOK_AHEAD'
        WHEN price_date < p.trade_date THEN 'OUTDATED' WHEN reference_price <> p.close_price THEN 'PRICE_DIFFERS'
        ELSE 'REPRODUCED' END AS verdict
FROM recommendations r LEFT JOIN daily_prices p ON p.exchange = r.exchange AND p.symbol = r.symbol
    AND p.dataset_version = r.input_dataset_version AND p.trade_date <= r.as_of_date AND p.ingested_at <= r.created_at
QUALIFY row_number() OVER (
    PARTITION BY recommendation_id ORDER BY p.trade_date DESC, p.ingested_at DESC, p.close_price) = 1"""

VOLUME_ANOMALIES = """
WITH days AS (
    SELECT symbol, trade_date, max(volume_qty) AS volume_qty FROM daily_prices
    WHERE exchange = 'MAIN' AND dataset_version = 'eod-v1' GROUP BY symbol, trade_date
), compared AS (
    SELECT *, median(volume_qty::DOUBLE) OVER w AS baseline_volume FROM days
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 20
)
SELECT *, volume_qty / baseline_volume AS volume_ratio, if(volume_qty = 0, 'NO_TRADING', 'SPIKE') AS anomaly
FROM compared WHERE baseline_volume > 0 AND (volume_qty = 0 OR volume_qty >= 5 * baseline_volume)"""

SOURCE_OVERLAP_RECONCILIATION = f"""WITH {HISTORY_CTES}, {EXCHANGE_CTES},
official AS (
    SELECT * FROM equities WHERE is_sound
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY feed, source_file, line_number) = 1
), compared AS (
    SELECT symbol, count(*) AS shared_days,
        count(*) FILTER (abs(h.close_price - o.close_price) * 1000 > o.close_price) AS close_mismatches,
        count(*) FILTER (h.volume_qty <> o.volume_qty) AS volume_mismatches,
        avg(h.close_price::DOUBLE / o.close_price::DOUBLE) AS mean_close_ratio
    FROM history_bars h JOIN official o USING (symbol, trade_date) GROUP BY symbol
)
SELECT *, CASE close_mismatches WHEN 0 THEN 'AGREES' WHEN shared_days THEN 'DIFFERS' ELSE 'MIXED' END AS verdict
FROM compared"""

CORPORATE_ACTION_ADJUSTMENT = f"""WITH {HISTORY_CTES},
factors AS (
    SELECT symbol, trade_date, close_price, close_price::DOUBLE AS price,
        if(stock_splits = 0, 1, stock_splits)::DOUBLE * (1 + dividends::DOUBLE / close_price::DOUBLE) AS factor
    FROM history_bars
)
SELECT symbol, trade_date, close_price,
    price / coalesce(product(factor) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjusted_close,
    price / first(price) OVER w * product(factor) OVER w / first(factor) OVER w AS total_return_index
FROM factors WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)"""

PREVIOUS_CLOSE_CONTINUITY = f"""WITH {EXCHANGE_CTES},
bars AS (
    SELECT upper(symbol) AS symbol, upper(series) AS series, trade_date, prev_close, close_price
    FROM daily WHERE is_sound AND series IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY upper(symbol), upper(series), trade_date ORDER BY feed, source_file, line_number) = 1
), paired AS (
    SELECT *, lag(trade_date) OVER listing AS prior_date, lag(close_price) OVER listing AS prior_close
    FROM bars WINDOW listing AS (PARTITION BY symbol, series ORDER BY trade_date)
), counted AS (
    SELECT *, CASE WHEN prior_date IS NOT NULL THEN (
        SELECT count(*) FROM (SELECT DISTINCT trade_date AS session FROM bars)
        WHERE session > prior_date AND session < trade_date) END AS missed_sessions
    FROM paired
)
SELECT *, prev_close::DOUBLE / prior_close::DOUBLE AS close_ratio,
    CASE WHEN prior_date IS NULL THEN 'FIRST' WHEN missed_sessions > 0 THEN 'MISSED_SESSION'
        WHEN prev_close IS NULL THEN 'NO_PREV_CLOSE' WHEN prev_close = prior_close THEN 'CONTINUOUS'
        ELSE 'PRICE_BREAK' END AS verdict
FROM counted"""

FEED_DELIVERY_CALENDAR = f"""WITH {EXCHANGE_FILES_CTES},
delivered AS (
    SELECT feed, first_date AS trade_date, min(received_at) AS delivered_at,
        greatest((make_timestamp(epoch_us(delivered_at)) + INTERVAL 330 MINUTE)::DATE - first_date, 0)::INT AS days_late
    FROM file_contents JOIN exchange_rows USING (feed, source_file) WHERE defect IS NULL GROUP BY feed, first_date
)
SELECT feed, trade_date, CASE WHEN days_late = 0 THEN 'ON_TIME' WHEN days_late > 0 THEN 'LATE'
    WHEN was_tried THEN 'BAD' ELSE 'MISSING' END AS status, delivered_at, days_late
FROM (SELECT * FROM (SELECT DISTINCT feed FROM exchange_rows), (SELECT DISTINCT trade_date FROM delivered))
LEFT JOIN delivered USING (feed, trade_date)
LEFT JOIN (SELECT DISTINCT feed, trade_date, true AS was_tried FROM equities) USING (feed, trade_date)"""
