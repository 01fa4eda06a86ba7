"""Lookup and data quality queries for stored prices."""

from pyspark.sql import DataFrame, SparkSession

from barloom.ingest import exchange, history, universes
from barloom.momentum.strategy import BASELINE_STRATEGY
from barloom.plans.vendor_history import build_adjusted_history
from barloom.prices import anomalies, closes, continuity, coverage, versions
from barloom.prices.point_in_time import audit_recommendations
from barloom.queries.common import (
    LAST_SESSION,
    MARKET,
    RESEARCH_END,
    read_market_bars,
    read_stored_prices,
)
from barloom.sources.datasets import read_input, register_price_folder
from barloom.sources.warehouse import Warehouse

RESTATED_VERSION = "eod-v2"


def price_dataset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored closes of allowlisted symbols through a SQL view of the price folder."""
    view = register_price_folder(
        spark, f"{data_dir}/daily_prices.parquet", "stored_daily_prices"
    )
    return closes.get_stored_closes(
        view,
        universes.get_requested_symbols(read_input(spark, data_dir, "universe_rows")),
    )


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, symbol count, date range and duplicate key count of each price dataset."""
    return coverage.coverage(read_stored_prices(spark, data_dir))


def approx_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and key counts for each price dataset by month, by year and overall."""
    return coverage.approximate_coverage(read_stored_prices(spark, data_dir))


def price_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check price freshness for each exchange and dataset version."""
    return coverage.freshness(read_stored_prices(spark, data_dir), LAST_SESSION)


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading sessions within each price series."""
    return coverage.missing_sessions(read_stored_prices(spark, data_dir))


def trade_date_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each stored session to compare dataset copies and detect silent changes."""
    return coverage.session_fingerprints(read_stored_prices(spark, data_dir))


def recent_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closes in each series' momentum lookback window as of the end of the research period."""
    return closes.recent_closes(
        read_stored_prices(spark, data_dir),
        RESEARCH_END,
        BASELINE_STRATEGY.lookback + 1,
    )


def repeated_price_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate dates within a series, which would fail a strict ranking, backtest or evaluation."""
    return closes.find_duplicate_dates(read_stored_prices(spark, data_dir))


def duplicate_price_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored bars within each business key and flag the first as kept."""
    detail_columns = (
        "copy_no",
        "kept",
        "copy_count",
        "closes_conflict",
        "ingested_at",
        "source_file",
        "close_price",
    )
    key_columns = (*closes.SERIES_KEY, "trade_date")
    return versions.rank_duplicates(
        read_stored_prices(spark, data_dir).select(*key_columns, *detail_columns[4:])
    ).select(*key_columns, *detail_columns)


def dataset_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars added, removed or changed in the restated dataset version."""
    return versions.diff_versions(
        read_stored_prices(spark, data_dir), MARKET.version, RESTATED_VERSION
    )


def prices_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each recommendation used the point-in-time close available when it was created."""
    return audit_recommendations(
        read_input(spark, data_dir, "recommendations"),
        read_stored_prices(spark, data_dir),
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions where a symbol's volume was zero or spiked relative to its trailing baseline."""
    return anomalies.detect_volume_anomalies(read_market_bars(spark, data_dir))


def source_overlap_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vendor and exchange closes for each symbol on dates present in both sources."""
    vendor_bars_df = history.daily_bars(
        read_input(spark, data_dir, "history_rows"), "close_price", "volume_qty"
    )
    exchange_bars_df = exchange.build_daily_bars(
        read_input(spark, data_dir, "exchange_rows"), "close_price", "volume_qty"
    )
    return anomalies.reconcile_sources(vendor_bars_df, exchange_bars_df)


def corporate_action_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust vendor closes for splits and dividends and compute their total-return index."""
    adjusted_history = build_adjusted_history(
        Warehouse.scratch(spark), read_input(spark, data_dir, "history_rows")
    )
    return adjusted_history.rows.drop("price_basis", "trade_year")


def previous_close_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each exchange bar's reported previous close with the preceding bar's close."""
    return continuity.check_close_continuity(
        read_input(spark, data_dir, "exchange_rows")
    )


def feed_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed's delivery for every trading session as on time, late, invalid or missing."""
    return continuity.build_delivery_calendar(
        read_input(spark, data_dir, "exchange_rows")
    )
