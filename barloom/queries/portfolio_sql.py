"""DuckDB reference SQL defining the expected results of the portfolio queries."""

from barloom.queries.common_sql import CLOSES_CTES, TRADES_CTES

_POSITIONS = f"""{TRADES_CTES},
accepted AS (
    SELECT * FROM trade_lines WHERE source_file IN (
        SELECT source_file FROM trade_lines GROUP BY source_file
        HAVING count(flaw) = 0 AND count(DISTINCT transaction_id) = count(*))
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_file) = 1
), running AS (
    SELECT *, sum(change) OVER (PARTITION BY account_id, symbol ORDER BY trade_date, transaction_id) AS held
    FROM accepted
), positions AS (
    SELECT account_id, 'MAIN' AS exchange, symbol, if(min(held) < 0, 'OVERSOLD', 'OPEN') AS status,
        sum(change)::DECIMAL(30,8) AS quantity, count(*) AS trade_count,
        first(transaction_id ORDER BY trade_date, transaction_id) FILTER (side = 'SELL' AND held < 0)
            AS first_oversell_id
    FROM running GROUP BY account_id, symbol HAVING min(held) < 0 OR sum(change) > 0
)"""

PORTFOLIO_POSITIONS = f"WITH {_POSITIONS} SELECT * FROM positions"

PORTFOLIO_VALUATION = f"""WITH {_POSITIONS}, {CLOSES_CTES},
latest AS (
    SELECT symbol, max(trade_date) AS price_date, arg_max(close_price, trade_date) AS close_price
    FROM closes WHERE trade_date <= DATE '2026-01-20' GROUP BY symbol
)
SELECT account_id, symbol, quantity, price_date, close_price,
    CASE WHEN price_date IS NULL THEN 'MISSING' WHEN price_date < DATE '2026-01-13' THEN 'STALE' ELSE 'VALUED' END
        AS status,
    CASE WHEN price_date >= DATE '2026-01-13' THEN quantity::DOUBLE * close_price::DOUBLE END AS market_value
FROM positions p LEFT JOIN latest USING (symbol) WHERE p.status = 'OPEN'"""

PORTFOLIO_MONTH_END_VALUE = f"""WITH {TRADES_CTES}, {CLOSES_CTES},
month_ends AS (SELECT max(trade_date) AS valuation_date FROM closes GROUP BY date_trunc('month', trade_date)),
holdings AS (
    SELECT account_id, symbol, valuation_date, sum(change) AS held
    FROM trades JOIN month_ends ON trade_date <= valuation_date GROUP BY ALL HAVING sum(change) > 0
), valued AS (
    SELECT h.*, CASE WHEN valuation_date - c.trade_date <= 7 THEN held::DOUBLE * close_price::DOUBLE END AS worth
    FROM holdings h ASOF LEFT JOIN closes c ON h.symbol = c.symbol AND h.valuation_date >= c.trade_date
)
SELECT account_id, valuation_date, count(*) AS open_positions, count(*) - count(worth) AS unpriced_positions,
    coalesce(sum(worth), 0) AS market_value
FROM valued GROUP BY account_id, valuation_date"""

TRADE_SLIPPAGE_REPORT = f"""WITH {TRADES_CTES}, {CLOSES_CTES}
SELECT transaction_id, account_id, t.symbol, t.trade_date, side, c.trade_date AS price_date, close_price,
    CASE WHEN c.trade_date IS NULL THEN 'MISSING' WHEN t.trade_date - c.trade_date > 7 THEN 'STALE' ELSE 'PRICED' END
        AS status,
    CASE WHEN t.trade_date - c.trade_date <= 7
        THEN sign(change) * (unit_price - close_price)::DOUBLE / close_price::DOUBLE END AS slippage,
    fees::DOUBLE / (quantity::DOUBLE * unit_price::DOUBLE) AS fee_rate
FROM trades t ASOF LEFT JOIN closes c ON t.symbol = c.symbol AND t.trade_date >= c.trade_date"""

RECOMMENDATION_FOLLOW_THROUGH = f"""WITH {TRADES_CTES},
counted AS (
    SELECT recommendation_id, count(*) FILTER (side = action) AS following_trades,
        count(*) FILTER (side <> action) AS opposing_trades,
        coalesce(sum(if(side = action, quantity, -quantity)), 0)::DECIMAL(30,8) AS net_quantity,
        min(trade_date) FILTER (side = action) AS first_follow_date
    FROM recommendations r LEFT JOIN trades t
        ON t.account_id = r.account_id AND t.symbol = r.symbol AND trade_date BETWEEN as_of_date + 1 AND as_of_date + 7
    WHERE action IN ('BUY', 'SELL') GROUP BY recommendation_id
)
SELECT *, CASE sign(net_quantity) WHEN 1 THEN 'FOLLOWED' WHEN -1 THEN 'OPPOSED' ELSE 'NEUTRAL' END AS verdict
FROM counted"""
