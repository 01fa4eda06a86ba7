"""DuckDB reference SQL for the expected final state of the streaming sink tables."""

from barloom.queries.common_sql import EXCHANGE_CTES, OHLC, SIGNALS_CTES, TRADES_CTES
from barloom.queries.monitoring_sql import METRIC_EVENT_APPEND

STREAM_EXCHANGE_INGEST = f"""WITH {EXCHANGE_CTES}
SELECT DISTINCT symbol, trade_date, {OHLC}, volume_qty FROM equities WHERE is_sound"""

STREAM_LATEST_PRICES = """
SELECT exchange, dataset_version, symbol, trade_date AS price_date, close_price, ingested_at
FROM daily_prices WHERE close_price > 0
QUALIFY row_number() OVER (
    PARTITION BY exchange, dataset_version, symbol ORDER BY trade_date DESC, ingested_at DESC, close_price) = 1"""

STREAM_MOMENTUM_SIGNALS = f"""WITH {SIGNALS_CTES}
SELECT symbol, trade_date AS price_date, base_date, reference_price, momentum_return, score, action FROM signals
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1"""

STREAM_PORTFOLIO_POSITIONS = f"""WITH {TRADES_CTES}
SELECT account_id, symbol, sum(change)::DECIMAL(30,8) AS quantity,
    CASE sign(sum(change)) WHEN 1 THEN 'OPEN' WHEN 0 THEN 'CLOSED' ELSE 'OVERSOLD' END AS status,
    count(*) AS trade_count, max(trade_date) AS last_trade_date
FROM (SELECT DISTINCT * EXCLUDE (source_file, line_number) FROM trade_lines WHERE flaw IS NULL)
GROUP BY account_id, symbol"""

STREAM_RUN_LIFECYCLE = """
WITH runs AS (
    SELECT run_id, min(written_at) FILTER (status = 'RUNNING') AS opened_at,
        max(written_at) FILTER (status <> 'RUNNING') AS closed_at,
        last(status ORDER BY written_at, event_id) FILTER (status <> 'RUNNING') AS end_status
    FROM run_events GROUP BY run_id
)
SELECT *, CASE WHEN closed_at IS NULL THEN 'OPEN' WHEN opened_at IS NULL THEN 'NO_START' ELSE 'CLOSED' END AS lifecycle,
    epoch_us(closed_at) - epoch_us(opened_at) AS duration_us
FROM runs"""

STREAM_METRIC_WINDOWS = f"""
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, job_name, metric_name, count(*) AS event_count,
    sum(metric_value) AS value_sum, max(metric_value) AS value_max,
    last(metric_value ORDER BY ts, metric_id) AS latest_value
FROM ({METRIC_EVENT_APPEND}) WHERE isfinite(metric_value) GROUP BY ALL"""
