"""DuckDB reference SQL defining the expected results of the research queries."""

from barloom.queries.common_sql import (
    CLOSES_CTES,
    MEMBERS_CTES,
    SIGNALS_CTES,
    expand_template,
)

PRICE_FEATURE_TABLE = f"""WITH {CLOSES_CTES}
SELECT symbol, trade_date AS as_of_date, close_price, gain AS return_1,
    {expand_template("close_price::DOUBLE / lag(close_price::DOUBLE, #) OVER w - 1 AS momentum_#", ("20", "60", "240"))},
    CASE WHEN n > 20 THEN stddev_samp(gain) OVER (w ROWS 19 PRECEDING) * sqrt(252) END AS volatility_20,
    'v1' AS feature_version
FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)"""

CROSS_SECTIONAL_MOMENTUM = f"""WITH {SIGNALS_CTES}
SELECT trade_date, symbol, momentum_return, row_number() OVER best AS rank_no,
    cume_dist() OVER (market ORDER BY momentum_return) AS percentile,
    (10 * (row_number() OVER best - 1) // count(*) OVER market + 1)::INT AS decile,
    CASE WHEN count(DISTINCT momentum_return) OVER market > 1
        THEN (momentum_return::DOUBLE - avg(momentum_return::DOUBLE) OVER market)
            / stddev_samp(momentum_return) OVER market END AS z_score
FROM signals
WINDOW market AS (PARTITION BY trade_date), best AS (PARTITION BY trade_date ORDER BY momentum_return DESC, symbol)"""

SYMBOL_RISK_METRICS = f"""WITH {CLOSES_CTES},
days AS (
    SELECT *, close_price::DOUBLE AS price, avg(gain) OVER (PARTITION BY trade_date) AS market,
        max(close_price::DOUBLE) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak
    FROM closes
)
SELECT symbol, count(gain) AS return_count, arg_max(price, n) / arg_min(price, n) - 1 AS total_return,
    stddev_samp(gain) * sqrt(252) AS volatility,
    CASE WHEN count(DISTINCT gain) > 1 THEN sqrt(252) * avg(gain) / stddev_samp(gain) END AS sharpe_ratio,
    max(1 - price / peak) AS max_drawdown,
    covar_samp(gain, market) / nullif(var_samp(market) FILTER (n > 1), 0) AS beta
FROM days GROUP BY symbol HAVING count(gain) >= 20"""

STRATEGY_RETURNS_AFTER_COSTS = f"""WITH {SIGNALS_CTES},
held AS (
    SELECT symbol, trade_date, gain, coalesce(last_value(nullif(action, 'HOLD') IGNORE NULLS)
        OVER (PARTITION BY symbol ORDER BY trade_date) = 'BUY', false)::INT AS holding
    FROM signals JOIN closes USING (symbol, trade_date)
), grown AS (
    SELECT *, holding <> earlier AS traded, (1 + earlier * gain) * if(holding <> earlier, 0.999, 1)::DOUBLE AS growth
    FROM (SELECT *, lag(holding, 1, 0) OVER (PARTITION BY symbol ORDER BY trade_date) AS earlier FROM held)
), curve AS (
    SELECT *, greatest(max(equity) OVER (PARTITION BY symbol ORDER BY trade_date), 1) AS peak
    FROM (SELECT *, product(growth) OVER (PARTITION BY symbol ORDER BY trade_date) AS equity FROM grown)
)
SELECT symbol, count(*) AS session_count, count(*) FILTER (traded) AS trade_count,
    arg_max(equity, trade_date) AS final_equity, max(1 - equity / peak) AS max_drawdown,
    stddev_samp(growth) * sqrt(252) AS volatility,
    sqrt(252) * (avg(growth) - 1) / nullif(stddev_samp(growth), 0) AS sharpe_ratio
FROM curve GROUP BY symbol HAVING count(*) >= 2"""

COMOVEMENT_CLUSTERS = f"""WITH RECURSIVE {CLOSES_CTES}, {MEMBERS_CTES},
correlated AS (
    SELECT a.symbol, b.symbol AS other
    FROM closes a JOIN closes b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol AND a.n > 1 AND b.n > 1
    GROUP BY a.symbol, b.symbol
    HAVING count(*) >= 40 AND isfinite(corr(a.gain, b.gain)) AND corr(a.gain, b.gain) >= 0.5
), links AS (
    SELECT a.universe_file, c.symbol, c.other FROM correlated c JOIN members a ON a.symbol = c.symbol
    JOIN members b ON b.symbol = c.other AND b.universe_file = a.universe_file
), reached AS (
    SELECT universe_file, symbol, symbol AS target FROM members
    UNION
    SELECT r.universe_file, r.symbol, l.other
    FROM reached r JOIN links l ON l.universe_file = r.universe_file AND l.symbol = r.target
)
SELECT universe_file, symbol, min(target) AS cluster_symbol, count(*) AS cluster_size,
    (SELECT count(*) FROM links l WHERE l.universe_file = r.universe_file AND l.symbol = r.symbol) AS link_count
FROM reached r GROUP BY universe_file, symbol"""

VOLATILITY_FORECAST_MODEL = f"""WITH {CLOSES_CTES},
examples AS (
    SELECT symbol, trade_date AS as_of_date, lead(trade_date, 20) OVER w AS known_on,
        stddev_samp(gain) OVER (w ROWS 19 PRECEDING) AS trailing_volatility,
        stddev_samp(gain) OVER (w ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING) AS future_volatility
    FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY n > 20 AND known_on IS NOT NULL
), line AS (
    SELECT regr_intercept(future_volatility, trailing_volatility) AS intercept,
        regr_slope(future_volatility, trailing_volatility) AS slope
    FROM examples WHERE known_on < DATE '2025-07-01'
)
SELECT symbol, as_of_date, trailing_volatility, future_volatility,
    CASE WHEN isfinite(slope) THEN intercept + slope * trailing_volatility END AS predicted_volatility
FROM examples, line WHERE as_of_date >= DATE '2025-07-01'"""
