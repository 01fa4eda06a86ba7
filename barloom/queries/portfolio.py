"""Queries for portfolio positions, valuation and trade execution."""

from pyspark.sql import DataFrame, SparkSession

from barloom.ingest.trades import Trades, deduplicate_trades
from barloom.plans import reports
from barloom.portfolio import execution, performance, positions, valuation
from barloom.queries.common import (
    LAST_SESSION,
    read_market_bars,
    read_market_closes,
    record_findings_and_get_rows,
    read_stored_prices,
)
from barloom.sources.datasets import read_input


def _read_trades(spark: SparkSession, data_dir: str) -> Trades:
    return deduplicate_trades(read_input(spark, data_dir, "portfolio_trades"))


def portfolio_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open and oversold positions, using only transaction files with no invalid rows."""
    transactions_df = read_input(spark, data_dir, "portfolio_trades")
    return record_findings_and_get_rows(
        "portfolio_positions", reports.portfolio_positions(spark, transactions_df)
    )


def portfolio_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each open position at its latest close, leaving the value null if the price is stale or missing."""
    transactions_df = read_input(spark, data_dir, "portfolio_trades")
    valuation_result = reports.portfolio_value(
        transactions_df, read_stored_prices(spark, data_dir), LAST_SESSION
    )
    return record_findings_and_get_rows("portfolio_value", valuation_result)


def portfolio_month_end_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's open position count and market value at the last session of each month."""
    return valuation.compute_month_end_values(
        _read_trades(spark, data_dir).rows, read_market_bars(spark, data_dir)
    )


def portfolio_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's cost basis, cost of sales and sale proceeds using the moving-average method."""
    return positions.compute_average_costs(_read_trades(spark, data_dir))


def portfolio_money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised money-weighted return for each account."""
    return performance.money_weighted_returns(
        _read_trades(spark, data_dir).rows,
        read_market_bars(spark, data_dir),
        LAST_SESSION,
    )


def trade_slippage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's fee rate and its slippage against the latest close as of the trade date."""
    return execution.slippage(
        _read_trades(spark, data_dir), read_market_closes(spark, data_dir)
    )


def recommendation_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether accounts traded with or against each BUY or SELL recommendation in the following week."""
    return execution.compute_follow_through(
        read_input(spark, data_dir, "recommendations"),
        _read_trades(spark, data_dir).rows,
    )
