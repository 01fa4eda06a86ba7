"""Streaming queries that process the currently available files and return the final state of their sink table."""

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.datasets import stream_input
from barloom.sources.warehouse import Warehouse
from barloom.streaming import monitoring, portfolio, prices
from barloom.streaming.sinks import SinkConfig


def _create_temp_sinks(spark: SparkSession) -> SinkConfig:
    return SinkConfig(Warehouse.scratch(spark))


def stream_exchange_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated equity bars from the exchange files."""
    raw_df = stream_input(spark, data_dir, "exchange_rows")
    return (
        prices.ingest_exchange_rows(_create_temp_sinks(spark), raw_df)
        .finish()
        .drop("trade_year")
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close for each price series."""
    return prices.track_latest_prices(
        _create_temp_sinks(spark), stream_input(spark, data_dir, "daily_prices")
    ).finish()


def stream_momentum_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current momentum signal for each symbol with enough price history."""
    return prices.track_momentum_signals(
        _create_temp_sinks(spark), stream_input(spark, data_dir, "daily_prices")
    ).finish()


def stream_portfolio_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net position for each account and symbol."""
    return portfolio.track_positions(
        _create_temp_sinks(spark), stream_input(spark, data_dir, "portfolio_trades")
    ).finish()


def stream_run_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each run's start and end events to identify runs that are unfinished or have no start event."""
    return monitoring.track_run_lifecycles(
        _create_temp_sinks(spark), stream_input(spark, data_dir, "run_events")
    ).finish()


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each job's metrics into hourly event-time windows."""
    return monitoring.track_metric_windows(
        _create_temp_sinks(spark), stream_input(spark, data_dir, "metric_events")
    ).finish()
