"""Queries for momentum signals, rankings and recommendations, and for evaluating their performance."""

from pyspark.sql import DataFrame, SparkSession

from barloom.ingest import trades, universes
from barloom.momentum import backtest, outcomes, ranking
from barloom.momentum.recommendations import generate_recommendations
from barloom.momentum.snapshots import RUN_ID_COLUMN
from barloom.momentum.strategy import BASELINE_STRATEGY, SIGNAL_COLUMNS
from barloom.plans import advice, experiments, rankings, reports
from barloom.plans.run import Run
from barloom.queries.common import (
    LAST_SESSION,
    RESEARCH_END,
    RESEARCH_START,
    ROLLING_BACKTEST,
    read_market_closes,
    record_findings_and_get_rows,
    read_stored_prices,
)
from barloom.sources.datasets import read_input
from barloom.sources.warehouse import Warehouse


def momentum_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by momentum at the last session, excluding those with insufficient history or stale prices."""
    ranked = reports.rank_market(read_stored_prices(spark, data_dir), LAST_SESSION)
    return record_findings_and_get_rows("rank_market", ranked).drop("ranked_count")


def momentum_leaders_laggards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each universe's top and bottom ten symbols by momentum at the end of the research period."""
    signals = ranking.get_eligible_signals(
        read_market_closes(spark, data_dir), RESEARCH_END
    )
    members = universes.members(read_input(spark, data_dir, "universe_rows"))
    return ranking.select_top_and_bottom(
        ranking.rank_universes(signals, members)
    ).select(
        "universe_file",
        "list_name",
        "list_position",
        "rank_no",
        "symbol",
        "price_date",
        "momentum_return",
        "action",
    )


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal and realised return for every symbol and session in the research period."""
    result = reports.backtest_momentum(
        read_stored_prices(spark, data_dir), RESEARCH_START, RESEARCH_END
    )
    return record_findings_and_get_rows("backtest_momentum", result).drop(
        "step_observations"
    )


def momentum_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol's backtest by action, for all sessions and for sessions with non-overlapping horizons."""
    steps = (1, BASELINE_STRATEGY.horizon)
    result = reports.backtest_momentum(
        read_stored_prices(spark, data_dir), RESEARCH_START, RESEARCH_END, steps
    )
    return backtest.summarise(result.rows)


def momentum_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market-wide backtest results for 18 combinations of lookback, horizon and threshold."""
    closes = read_market_closes(spark, data_dir)
    return backtest.run_parameter_sweep(
        closes, lookbacks=(5, 20, 60), horizons=(5, 20), threshold_pcts=(1, 2, 5)
    )


def approx_forward_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and tail statistics of the forward returns for each action."""
    observations = backtest.observations(read_market_closes(spark, data_dir))
    return backtest.forward_return_quantiles(observations, (1, 5, 25, 50, 75, 95, 99))


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forward returns of the top and bottom ten symbols for each universe and ranking date."""
    allowlists = read_input(spark, data_dir, "universe_rows")
    return reports.backtest_rankings(
        read_stored_prices(spark, data_dir), allowlists, ROLLING_BACKTEST
    ).rows


def ranking_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and consistency of the return spread between each universe's top and bottom symbols."""
    allowlists = read_input(spark, data_dir, "universe_rows")
    return reports.backtest_rankings(
        read_stored_prices(spark, data_dir),
        allowlists,
        ROLLING_BACKTEST,
        summarise=True,
    ).rows


def momentum_rotation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily equity curve, net of costs, of each universe's top ten symbols rebalanced every 20 sessions."""
    allowlists = read_input(spark, data_dir, "universe_rows")
    prices = read_stored_prices(spark, data_dir)
    return experiments.record_rotation(
        Warehouse.scratch(spark), Run(), allowlists, prices
    ).rows


def recommendation_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a recommendation for each account and symbol as of every date on which the account traded it."""
    raw = read_input(spark, data_dir, "portfolio_trades")
    request_exprs = ("account_id", "symbol", "trade_date AS as_of_date")
    requests = trades.get_valid_rows(raw).selectExpr(*request_exprs).distinct()
    return generate_recommendations(
        requests,
        read_market_closes(spark, data_dir),
        days=trades.extract_line_keys(raw).selectExpr(*request_exprs),
    )


def recommendation_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the last session's recommendation run and return the records appended to the ledger."""
    warehouse = Warehouse.scratch(spark)
    run = Run(f"advice-{LAST_SESSION:%Y%m%d}")
    advice.import_recommendations(
        warehouse, read_input(spark, data_dir, "recommendations")
    )
    requests = trades.get_valid_rows(read_input(spark, data_dir, "portfolio_trades"))
    recorded = advice.record_recommendations(
        warehouse, run, requests, read_stored_prices(spark, data_dir), LAST_SESSION
    )
    key_columns = ("recommendation_id", "account_id", "symbol", "as_of_date")
    return recorded.rows.select(
        *key_columns, "price_date", "reference_price", "score", "action", "rationale"
    )


def recommendation_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every recorded recommendation and return its outcome, or its progress if still pending."""
    recommendations = read_input(spark, data_dir, "recommendations")
    prices = read_stored_prices(spark, data_dir)
    return advice.evaluate_recommendations(
        Warehouse.scratch(spark), Run(), recommendations, prices, LAST_SESSION
    ).rows


def recommendation_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return and hit rate of completed recommendations by strategy, version and action."""
    recommendations = read_input(spark, data_dir, "recommendations")
    prices = read_stored_prices(spark, data_dir)
    return outcomes.summarise_recommendations(
        outcomes.evaluate_recommendations(recommendations, prices, LAST_SESSION)
    )


def recommendation_outcome_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two successive evaluations and return the recorded outcomes with their recommendations, oldest first."""
    warehouse = Warehouse.scratch(spark)
    recommendations = read_input(spark, data_dir, "recommendations")
    for as_of in (RESEARCH_END, LAST_SESSION):
        advice.evaluate_recommendations(
            warehouse,
            Run(),
            recommendations,
            read_stored_prices(spark, data_dir),
            as_of,
        )
    recommendation_columns = (
        "recommendation_id",
        "account_id",
        "strategy_name",
        "strategy_version",
        "action",
        "symbol",
        "as_of_date",
    )
    return (
        advice.read_recorded_outcomes(warehouse, recommendations)
        .select(
            *recommendation_columns,
            "evaluation_as_of_date",
            "future_price_date",
            "forward_return",
        )
        .orderBy("future_price_date", "recommendation_id")
    )


def ranking_snapshot_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each universe's ranking at the last session in the ledgers and return the recorded rows."""
    allowlists = read_input(spark, data_dir, "universe_rows")
    prices = read_stored_prices(spark, data_dir)
    recorded = rankings.record_rankings(
        Warehouse.scratch(spark), Run(), allowlists, prices, LAST_SESSION
    ).rows
    return recorded.select(
        RUN_ID_COLUMN,
        "rank_no",
        "symbol",
        "price_date",
        *SIGNAL_COLUMNS,
        "eligible_candidate_count",
        "universe_hash",
    )


def _read_stored_rankings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    runs = read_input(spark, data_dir, "ranking_runs")
    candidates = read_input(spark, data_dir, "ranking_candidates")
    return runs, candidates, read_stored_prices(spark, data_dir)


def ranking_snapshot_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each candidate in the stored rankings, skipping rankings with missing candidates."""
    runs, candidates, prices = _read_stored_rankings(spark, data_dir)
    evaluated = rankings.evaluate_rankings(
        Warehouse.scratch(spark), Run(), runs, candidates, prices, LAST_SESSION
    )
    return evaluated.rows.select(
        RUN_ID_COLUMN,
        "rank_no",
        "symbol",
        "action",
        "price_date",
        "reference_price",
        *outcomes.OUTCOME_COLUMNS,
    )


def ranking_outcome_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two successive evaluations and return the outcomes recorded for each stored ranking, in rank order."""
    warehouse = Warehouse.scratch(spark)
    for as_of in (RESEARCH_END, LAST_SESSION):
        rankings.evaluate_rankings(
            warehouse, Run(), *_read_stored_rankings(spark, data_dir), as_of
        )
    candidate_columns = (
        "exchange",
        "symbol",
        "action",
        "price_date",
        "reference_price",
        "input_dataset_version",
    )
    outcome_columns = (
        "evaluation_as_of_date",
        "future_price_date",
        "future_close_price",
        "forward_return",
    )
    return rankings.recorded_outcomes(warehouse).select(
        RUN_ID_COLUMN, "rank_no", "list_position", *candidate_columns, *outcome_columns
    )


def ranking_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return, median return and hit rate of completed candidates by stored ranking and action."""
    runs, candidates, prices = _read_stored_rankings(spark, data_dir)
    evaluated = outcomes.evaluate_rankings(runs, candidates, prices, LAST_SESSION)
    return outcomes.summarise_ranking_actions(
        evaluated, sized_like=candidates.select(RUN_ID_COLUMN)
    )


def ranking_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the performance of the top and bottom ten completed candidates in each stored ranking."""
    runs, candidates, prices = _read_stored_rankings(spark, data_dir)
    evaluated = outcomes.evaluate_rankings(runs, candidates, prices, LAST_SESSION)
    return outcomes.summarise_ranking_buckets(
        evaluated, sized_like=candidates.select(RUN_ID_COLUMN)
    )
