"""Queries for features, risk metrics and models based on the main exchange's prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.ingest import universes
from barloom.plans import experiments
from barloom.plans.run import Run
from barloom.queries.common import (
    LAST_SESSION,
    MARKET,
    read_market_bars,
    read_market_closes,
    read_stored_prices,
)
from barloom.research import (
    calibration,
    comovement,
    factors,
    features,
    regimes,
    risk,
    volatility,
)
from barloom.research.models import FitResult
from barloom.sources.datasets import read_input
from barloom.sources.warehouse import Warehouse

TRAINING_END = date(2025, 7, 1)


def _record_fit(
    spark: SparkSession, fit_result: FitResult, dataset_version: str = MARKET.version
) -> DataFrame:
    return experiments.record_model(
        Warehouse.scratch(spark), Run(), fit_result, dataset_version
    ).rows


def price_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time return, momentum and volatility features for each symbol and session."""
    return experiments.build_feature_table(
        Warehouse.scratch(spark), read_stored_prices(spark, data_dir)
    ).rows


def cross_sectional_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and normalise momentum across all symbols for each session."""
    trade_dates_df = read_market_bars(spark, data_dir).select("trade_date")
    return features.cross_sectional_momentum(
        read_market_closes(spark, data_dir), sized_like=trade_dates_df
    )


def symbol_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy-and-hold return, volatility, Sharpe ratio, drawdown and beta for each symbol."""
    return risk.compute_buy_and_hold_metrics(read_market_closes(spark, data_dir))


def strategy_returns_after_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the long-only momentum strategy for each symbol, net of transaction costs."""
    return experiments.record_strategy_returns(
        Warehouse.scratch(spark), Run(), read_stored_prices(spark, data_dir)
    ).rows


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each universe's symbols into connected components of the return correlation graph."""
    members_df = universes.members(read_input(spark, data_dir, "universe_rows"))
    return comovement.comovement_clusters(
        read_market_closes(spark, data_dir), members_df
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's exposure to the market's dominant risk factor."""
    return factors.market_factor_loadings(read_market_closes(spark, data_dir))


def market_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session into one of three market regimes, from calm to turbulent."""
    return _record_fit(
        spark, regimes.fit_market_regimes(read_market_closes(spark, data_dir))
    )


def volatility_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and realised volatility for the sessions after the training period."""
    return _record_fit(
        spark,
        volatility.fit_volatility_forecast(
            read_market_closes(spark, data_dir), TRAINING_END
        ),
    )


def score_calibration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strategy's calibrated probability of a price increase at the lowest and highest scores."""
    recommendations_df = read_input(spark, data_dir, "recommendations")
    prices_df = read_stored_prices(spark, data_dir)
    fit_result = calibration.fit_score_calibration(
        recommendations_df, prices_df, LAST_SESSION
    )
    return _record_fit(spark, fit_result, dataset_version="as recommended")
