"""Dates and input readers shared by the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.momentum.ranking_backtest import RankingBacktest
from barloom.plans.run import Result, Run, record_findings
from barloom.prices.closes import PriceDataset, closes
from barloom.sources.datasets import read_input
from barloom.sources.warehouse import Warehouse

MARKET = PriceDataset("MAIN", "eod-v1")
LAST_SESSION = date(2026, 1, 20)
RESEARCH_START = date(2024, 1, 1)
RESEARCH_END = date(2025, 12, 31)
ROLLING_BACKTEST = RankingBacktest(
    RESEARCH_START, RESEARCH_END, evaluation_date=LAST_SESSION
)


def read_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the canonical bars for all exchanges and dataset versions."""
    return read_input(spark, data_dir, "daily_prices")


def read_market_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bars for the main exchange's current dataset version."""
    return MARKET.bars(read_stored_prices(spark, data_dir))


def read_market_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one close per symbol and date for the main exchange's current dataset version."""
    return closes(read_market_bars(spark, data_dir))


def record_findings_and_get_rows(job_name: str, result: Result) -> DataFrame:
    """Write a report's findings to a scratch warehouse and return its rows."""
    record_findings(
        Warehouse.scratch(result.rows.sparkSession), Run(), job_name, result.findings
    )
    return result.rows
