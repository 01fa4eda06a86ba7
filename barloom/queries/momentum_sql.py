"""DuckDB reference SQL defining the expected results of the momentum queries."""

from barloom.queries.common_sql import (
    CLOSES_CTES,
    IS_DIRECTIONAL_HIT,
    MEMBERS_CTES,
    SIGNALS_CTES,
    TRADES_CTES,
    action,
    build_outcome_ctes,
    rounded_return,
)

_SIGNAL_COLUMNS = "reference_price, momentum_return, score, action"
_OUTCOME_COLUMNS = "future_observations_found, status, future_price_date, future_close_price, forward_return"
_MEAN = "avg(forward_return)::DOUBLE AS average_forward_return"
_MEDIAN = "median(forward_return::DOUBLE) AS median_forward_return"
_HIT_RATE = f"CASE WHEN action IN ('BUY', 'SELL') THEN count(*) FILTER {IS_DIRECTIONAL_HIT} / count(*) END AS directional_hit_rate"
_IN_RESEARCH_PERIOD = "trade_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'"


def _build_eligible_ctes(as_of: str) -> str:
    return f"""{SIGNALS_CTES},
eligible AS (
    SELECT *, trade_date AS price_date, DATE '{as_of}' AS as_of_date FROM signals
    WHERE trade_date BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1
)"""


def _build_ranked_members_ctes(as_of: str) -> str:
    return f"""{_build_eligible_ctes(as_of)}, {MEMBERS_CTES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY universe_file ORDER BY momentum_return DESC, symbol) AS rank_no,
        count(*) OVER (PARTITION BY universe_file) AS size
    FROM members JOIN eligible USING (symbol)
)"""


MOMENTUM_RANKING = f"""WITH {_build_eligible_ctes("2026-01-20")}
SELECT row_number() OVER (ORDER BY momentum_return DESC, symbol) AS rank_no, symbol, as_of_date, price_date, {_SIGNAL_COLUMNS}
FROM eligible"""

MOMENTUM_LEADERS_LAGGARDS = f"""WITH {_build_ranked_members_ctes("2025-12-31")}
SELECT universe_file, list_name, place::INT AS list_position, rank_no, symbol, price_date, momentum_return, action
FROM (
    SELECT 'HIGHEST' AS list_name, rank_no AS place, * FROM ranked
    UNION ALL SELECT 'LOWEST', size + 1 - rank_no, * FROM ranked WHERE size > 10)
WHERE place <= 10"""

RANKING_SNAPSHOT_RECORD = f"""WITH {_build_ranked_members_ctes("2026-01-20")},
hashes AS (
    SELECT universe_file, sha256(string_agg(symbol, chr(10) ORDER BY symbol)) AS universe_hash
    FROM ranked GROUP BY universe_file
)
SELECT 'baseline_momentum:v1:MAIN:2026-01-20:' || universe_file AS ranking_run_id, rank_no, symbol, price_date,
    {_SIGNAL_COLUMNS}, size AS eligible_candidate_count, universe_hash
FROM ranked JOIN hashes USING (universe_file)"""

MOMENTUM_BACKTEST = f"""WITH {SIGNALS_CTES}
SELECT symbol, trade_date AS as_of_date, {_SIGNAL_COLUMNS}, future_price_date, future_close_price, forward_return
FROM signals WHERE {_IN_RESEARCH_PERIOD} AND future_price_date IS NOT NULL"""

MOMENTUM_BACKTEST_SUMMARY = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY as_of_date) AS n FROM ({MOMENTUM_BACKTEST})
)
SELECT step_observations, symbol, action, count(*) AS observation_count, {_MEAN}, {_MEDIAN},
    count(*) FILTER {IS_DIRECTIONAL_HIT} AS directional_correct_count, {_HIT_RATE}
FROM (SELECT 1 AS step_observations, * FROM numbered UNION ALL SELECT 20, * FROM numbered WHERE n % 20 = 1)
GROUP BY step_observations, symbol, action"""

MOMENTUM_PARAMETER_SWEEP = f"""WITH {CLOSES_CTES},
variants AS (
    SELECT *, n - lookback AS base_n, n + horizon AS future_n FROM closes,
        (VALUES (5), (20), (60)) l(lookback), (VALUES (5), (20)) h(horizon), (VALUES (1), (2), (5)) t(threshold_pct)
), observed AS (
    SELECT lookback, horizon, threshold_pct, {rounded_return("c.close_price", "b.close_price")} AS momentum,
        {rounded_return("f.close_price", "c.close_price")} AS forward_return
    FROM variants c JOIN closes b ON b.symbol = c.symbol AND b.n = c.base_n
    JOIN closes f ON f.symbol = c.symbol AND f.n = c.future_n
)
SELECT lookback, horizon, threshold_pct, action, count(*) AS observation_count, {_MEAN}, {_HIT_RATE}
FROM (SELECT *, {action("momentum", "threshold_pct * 0.01")} AS action FROM observed)
GROUP BY lookback, horizon, threshold_pct, action"""

_ROLLING_BACKTEST_CTES = f"""{SIGNALS_CTES}, {MEMBERS_CTES},
attempted AS (
    SELECT * FROM (
        SELECT DISTINCT universe_file, trade_date FROM members JOIN closes USING (symbol) WHERE {_IN_RESEARCH_PERIOD})
    QUALIFY row_number() OVER (PARTITION BY universe_file ORDER BY trade_date) % 20 = 1
), ranked AS (
    SELECT universe_file, trade_date, CASE WHEN future_price_date <= DATE '2026-01-20' THEN forward_return END AS gain,
        row_number() OVER (ranking ORDER BY momentum_return DESC, symbol) <= 10 AS is_top,
        row_number() OVER (ranking ORDER BY momentum_return, symbol DESC) <= 10 AS is_bottom
    FROM attempted JOIN members USING (universe_file) JOIN signals USING (symbol, trade_date)
    WINDOW ranking AS (PARTITION BY universe_file, trade_date)
), completed AS (
    SELECT universe_file, trade_date AS ranking_date, count(*) AS ranked_count,
        (avg(gain) FILTER (is_top))::DOUBLE AS top_average_forward_return,
        (avg(gain) FILTER (is_bottom))::DOUBLE AS bottom_average_forward_return,
        count(*) FILTER (is_top AND gain > 0) / 10 AS top_positive_return_rate,
        count(*) FILTER (is_bottom AND gain > 0) / 10 AS bottom_positive_return_rate,
        (sum(gain) FILTER (is_top) - sum(gain) FILTER (is_bottom))::DOUBLE / 10 AS rank_spread
    FROM ranked GROUP BY universe_file, trade_date HAVING count(gain) FILTER (is_top OR is_bottom) = 20
)"""

RANKING_BACKTEST = f"WITH {_ROLLING_BACKTEST_CTES} SELECT * FROM completed"

RANKING_BACKTEST_SUMMARY = f"""WITH {_ROLLING_BACKTEST_CTES}
SELECT u.universe_file,
    (SELECT count(*) FROM attempted a WHERE a.universe_file = u.universe_file) AS attempted_ranking_date_count,
    count(rank_spread) AS completed_ranking_date_count, count(*) FILTER (rank_spread > 0) AS positive_rank_spread_count,
    avg((rank_spread > 0)::INT) AS rank_spread_hit_rate, avg(rank_spread) AS average_rank_spread,
    median(rank_spread) AS median_rank_spread
FROM (SELECT DISTINCT universe_file FROM members) u LEFT JOIN completed c ON c.universe_file = u.universe_file
GROUP BY u.universe_file"""

RECOMMENDATION_PREVIEW = f"""WITH {SIGNALS_CTES}, {TRADES_CTES},
requests AS (SELECT DISTINCT account_id, symbol, trade_date AS as_of_date FROM trade_lines WHERE flaw IS NULL),
answered AS (
    SELECT r.*, s.trade_date AS price_date, {_SIGNAL_COLUMNS}, CASE WHEN s.trade_date IS NULL THEN 'SHORT_HISTORY'
        WHEN as_of_date - s.trade_date > 7 THEN 'STALE' ELSE 'OK' END AS status
    FROM requests r ASOF LEFT JOIN signals s ON r.symbol = s.symbol AND r.as_of_date >= s.trade_date
)
SELECT * FROM answered WHERE status = 'OK'
UNION ALL BY NAME SELECT account_id, symbol, as_of_date, status FROM answered WHERE status <> 'OK'"""

RECOMMENDATION_RECORD = f"""WITH {_build_eligible_ctes("2026-01-20")}, {TRADES_CTES},
advice AS (
    SELECT *, 'baseline_momentum:v1:' || account_id || ':MAIN:' || symbol || ':2026-01-20:advice-20260120'
            AS recommendation_id,
        abs(momentum_return * 100000000)::BIGINT AS units,
        sign(momentum_return) * ((units + 4999 + units // 10000 % 2) // 10000) AS hundredths
    FROM (SELECT DISTINCT account_id, symbol FROM trade_lines WHERE flaw IS NULL) JOIN eligible USING (symbol)
)
SELECT recommendation_id, account_id, symbol, as_of_date, price_date, reference_price, score, action,
    '20-day momentum return is ' || (hundredths * 0.01)::DECIMAL(20,2)
        || '%; action follows the baseline momentum policy.' AS rationale
FROM advice ANTI JOIN recommendations USING (recommendation_id)"""

_RECOMMENDATION_OUTCOME_CTES = (
    f"{CLOSES_CTES}, {build_outcome_ctes('recommendations', 'recommendation_id')}"
)

RECOMMENDATION_EVALUATE = f"""WITH {_RECOMMENDATION_OUTCOME_CTES}
SELECT recommendation_id, DATE '2026-01-20' AS evaluation_as_of_date, {_OUTCOME_COLUMNS}
FROM followed WHERE reference_price > 0 AND price_date <= DATE '2026-01-20'"""

RECOMMENDATION_OUTCOME_SUMMARY = f"""WITH {_RECOMMENDATION_OUTCOME_CTES}
SELECT strategy_name, strategy_version, action, count(*) AS completed_count, {_MEAN},
    count(*) FILTER (action IN ('BUY', 'SELL')) AS directional_observations,
    count(*) FILTER {IS_DIRECTIONAL_HIT} AS directional_correct_count, {_HIT_RATE}
FROM followed WHERE reference_price > 0 AND status = 'COMPLETED' GROUP BY strategy_name, strategy_version, action"""

_FIRST_EVALUATION = """CASE WHEN {} <= DATE '2025-12-31' THEN DATE '2025-12-31' ELSE DATE '2026-01-20' END
    AS evaluation_as_of_date"""

RECOMMENDATION_OUTCOME_LEDGER = f"""WITH {_RECOMMENDATION_OUTCOME_CTES}
SELECT recommendation_id, account_id, strategy_name, strategy_version, action, symbol, as_of_date,
    {_FIRST_EVALUATION.format("future_price_date")}, future_price_date, forward_return
FROM followed WHERE reference_price > 0 AND status = 'COMPLETED'"""

_CANDIDATE_OUTCOME_CTES = f"""{CLOSES_CTES},
candidates AS (
    SELECT * FROM ranking_candidates WHERE reference_price > 0 AND ranking_run_id IN (
        SELECT ranking_run_id FROM ranking_runs r WHERE as_of_date <= DATE '2026-01-20' AND eligible_candidate_count = (
            SELECT count(*) FROM ranking_candidates c WHERE c.ranking_run_id = r.ranking_run_id))
), {build_outcome_ctes("candidates", "ranking_run_id, rank_no")}"""

RANKING_SNAPSHOT_EVALUATE = f"""WITH {_CANDIDATE_OUTCOME_CTES}
SELECT ranking_run_id, rank_no, symbol, action, price_date, reference_price, {_OUTCOME_COLUMNS} FROM followed"""

RANKING_OUTCOME_LEDGER = f"""WITH {_CANDIDATE_OUTCOME_CTES}
SELECT ranking_run_id, rank_no, row_number() OVER (PARTITION BY ranking_run_id ORDER BY rank_no) AS list_position,
    exchange, symbol, action, price_date, reference_price, input_dataset_version,
    {_FIRST_EVALUATION.format("greatest(future_price_date, run_date)")},
    future_price_date, future_close_price, forward_return
FROM followed JOIN (SELECT ranking_run_id, as_of_date AS run_date FROM ranking_runs) USING (ranking_run_id)
WHERE status = 'COMPLETED'"""

RANKING_ACTION_SUMMARY = f"""WITH {_CANDIDATE_OUTCOME_CTES}
SELECT ranking_run_id, action, count(*) AS completed_count, {_MEAN}, {_MEDIAN},
    CASE WHEN action IN ('BUY', 'SELL') THEN count(*) FILTER {IS_DIRECTIONAL_HIT} END AS directional_correct_count, {_HIT_RATE}
FROM followed WHERE status = 'COMPLETED' GROUP BY ranking_run_id, action"""

RANKING_BUCKET_SUMMARY = f"""WITH {_CANDIDATE_OUTCOME_CTES},
labelled AS (
    SELECT *, CASE WHEN row_number() OVER (run ORDER BY rank_no) <= 10 THEN 'TOP'
        WHEN row_number() OVER (run ORDER BY rank_no DESC) <= 10 THEN 'BOTTOM' END AS bucket
    FROM followed WHERE status = 'COMPLETED' WINDOW run AS (PARTITION BY ranking_run_id) QUALIFY count(*) OVER run >= 20
), buckets AS (
    SELECT ranking_run_id, bucket, min(rank_no) AS rank_start, max(rank_no) AS rank_end, {_MEAN}, {_MEDIAN},
        count(*) FILTER (forward_return > 0) AS positive_return_count,
        avg((forward_return > 0)::INT) AS positive_return_rate
    FROM labelled WHERE bucket IS NOT NULL GROUP BY ranking_run_id, bucket
)
SELECT *, sum(if(bucket = 'TOP', 1, -1) * average_forward_return) OVER (PARTITION BY ranking_run_id) AS rank_spread
FROM buckets"""
