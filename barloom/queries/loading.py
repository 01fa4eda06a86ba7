"""Queries that load raw files into tables. Each runs its job in a scratch warehouse and returns the output."""

import logging
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from barloom.errors import EmptyInputError, QualityGateError
from barloom.ingest import exchange, history
from barloom.operators.checkpoints import prepare_lookup_table
from barloom.operators.keys import union_all
from barloom.plans import canonical_prices, lakehouse, vendor_history
from barloom.plans.build import with_lineage
from barloom.plans.config import DEFAULTS, SilverConfig
from barloom.plans.incremental import load_new_exchange_files
from barloom.plans.refresh import run_daily_refresh
from barloom.plans.run import Run, run_concurrently
from barloom.queries.common import MARKET, read_stored_prices
from barloom.schemas import OHLCV
from barloom.sources.datasets import read_input
from barloom.sources.layouts import LAYOUTS, LINEAGE
from barloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REFRESH_DATE = date(2024, 1, 12)
FIRST_INCREMENT_END = datetime(2023, 12, 1, tzinfo=UTC)
CORRECTED_VERSION = "eod-v1.1"
FIRST_STAGING_END = datetime(2023, 12, 2, tzinfo=UTC)

_REPORTING_ONLY = replace(
    DEFAULTS,
    silver_history=replace(DEFAULTS.silver_history, enforce_checks=False),
    silver_exchange=replace(DEFAULTS.silver_exchange, enforce_checks=False),
)


def _select_data_columns(df: DataFrame, table: str) -> DataFrame:
    return df.select(
        *[name for name in LAYOUTS[table].schema.names if name not in LINEAGE.names]
    )


def _run_bronze_load(warehouse: Warehouse, data_dir: str, source: str) -> Warehouse:
    """Run a source's bronze load. On empty input, the run is audited as FAILED and the table stays empty."""
    loader = {
        "history": lakehouse.load_bronze_history,
        "exchange": lakehouse.load_bronze_exchange,
    }[source]
    try:
        loader(
            warehouse, Run(), read_input(warehouse.spark, data_dir, f"{source}_rows")
        )
    except EmptyInputError as error:
        log.warning("bronze %s was not loaded: %s", source, error)
    return warehouse


def bronze_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vendor history into the bronze table and return all typed rows."""
    warehouse = _run_bronze_load(Warehouse.scratch(spark), data_dir, "history")
    return _select_data_columns(warehouse.read("bronze_history"), "bronze_history")


def bronze_exchange_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exchange files into the bronze table and return all typed rows."""
    warehouse = _run_bronze_load(Warehouse.scratch(spark), data_dir, "exchange")
    return _select_data_columns(warehouse.read("bronze_exchange"), "bronze_exchange")


def silver_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver vendor bars before the cutover, deduplicated by symbol and date.

    If a quality check blocks publication, return the unpublished rows instead.
    """
    warehouse = _run_bronze_load(Warehouse.scratch(spark), data_dir, "history")
    try:
        silver = lakehouse.build_silver_history(warehouse, Run()).rows
    except QualityGateError as error:
        log.warning("silver history was not published: %s", error)
        silver = lakehouse.transform_silver_history(warehouse.read("bronze_history"))
    return _select_data_columns(silver, "silver_history").drop(*history.LINE)


def silver_exchange_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver exchange bars from the cutover onwards, deduplicated by date, symbol and series.

    If a quality check blocks publication, return the unpublished rows instead.
    """
    warehouse = _run_bronze_load(Warehouse.scratch(spark), data_dir, "exchange")
    try:
        silver = lakehouse.build_silver_exchange(warehouse, Run()).rows
    except QualityGateError as error:
        log.warning("silver exchange was not published: %s", error)
        silver = lakehouse.transform_silver_exchange(warehouse.read("bronze_exchange"))
    return _select_data_columns(silver, "silver_exchange")


def silver_equity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge vendor bars before the cutover and exchange bars from then on into one equity price table."""
    warehouse, run = Warehouse.scratch(spark), Run()
    bronze_history = lakehouse.transform_bronze_history(
        read_input(spark, data_dir, "history_rows")
    )
    bronze_exchange = lakehouse.transform_bronze_exchange(
        read_input(spark, data_dir, "exchange_rows")
    )

    def write_silver_table(df: DataFrame, config: SilverConfig) -> None:
        warehouse.table(config.output_table).replace(with_lineage(df, run, config))

    run_concurrently(
        spark,
        lambda: write_silver_table(
            lakehouse.transform_silver_history(bronze_history), DEFAULTS.silver_history
        ),
        lambda: write_silver_table(
            lakehouse.transform_silver_exchange(bronze_exchange),
            DEFAULTS.silver_exchange,
        ),
    )
    return _select_data_columns(
        lakehouse.merge_equity(warehouse, Run()).rows, "silver_equity"
    )


def lakehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five bronze and silver jobs with non-blocking quality checks and return their audit counts."""
    raw_history = read_input(spark, data_dir, "history_rows")
    raw_exchange = read_input(spark, data_dir, "exchange_rows")
    return lakehouse.rebuild(
        Warehouse.scratch(spark), Run(), raw_history, raw_exchange, _REPORTING_ONLY
    ).rows


def lakehouse_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and reload the six price tables in the catalog, then profile each year partition using SQL."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    raw_history = read_input(spark, data_dir, "history_rows")
    raw_exchange = read_input(spark, data_dir, "exchange_rows")
    for _ in ("load", "reload"):
        run_concurrently(
            spark,
            lambda: lakehouse.rebuild(
                warehouse, Run(), raw_history, raw_exchange, _REPORTING_ONLY
            ),
            lambda: lakehouse.publish_prices(
                warehouse, read_stored_prices(spark, data_dir)
            ),
        )
    return lakehouse.profile_year_partitions(spark, warehouse.database)


def canonical_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded price files, excluding any file with a malformed row or a duplicate key."""
    raw = read_input(spark, data_dir, "price_uploads")
    return canonical_prices.load_uploads(Warehouse.scratch(spark), Run(), raw).rows


def history_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid rows of well-formed vendor files, with trade dates in the exchange's time zone."""
    staged = vendor_history.stage_history(
        Warehouse.scratch(spark), Run(), read_input(spark, data_dir, "history_rows")
    )
    return staged.rows.drop(
        "source_name", "source_hash", "run_id", "dataset_version", "ingested_at"
    )


def history_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor file's staging status, valid and rejected row counts, date range and first rejected line."""
    raw = read_input(spark, data_dir, "history_rows")
    return vendor_history.build_file_inventory(
        Warehouse.scratch(spark), Run(), raw
    ).rows


def history_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows of well-formed vendor files, with rejection reasons and raw content."""
    raw = read_input(spark, data_dir, "history_rows")
    rejected = vendor_history.quarantine_history(
        Warehouse.scratch(spark), Run(), raw
    ).rows
    return rejected.drop("source_hash", "run_id", "dataset_version", "rejected_at")


def exchange_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage canonical prices from one valid exchange file per feed and session."""
    warehouse = Warehouse.scratch(spark)
    canonical_prices.stage_exchange(
        warehouse, Run(), read_input(spark, data_dir, "exchange_rows"), MARKET
    )
    metadata_columns = (
        "currency",
        "price_basis",
        "source_file",
        "dataset_version",
        "trade_year",
    )
    return warehouse.read("staged_prices").select(
        "feed", "exchange", "symbol", "trade_date", *OHLCV, *metadata_columns
    )


def exchange_restaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage canonical prices in two runs without overwriting sessions that are already staged.

    The result includes the number of duplicate and conflicting files skipped for each feed and session.
    """
    warehouse = Warehouse.scratch(spark)
    raw = read_input(spark, data_dir, "exchange_rows")
    outcomes = [
        canonical_prices.stage_exchange(
            warehouse, Run(str(run_no)), batch, MARKET, keep_staged=True
        ).rows
        for run_no, batch in enumerate(
            exchange.split_by_arrival(raw, FIRST_STAGING_END), 1
        )
    ]
    skip_metrics = {"copies_skipped": "DUPLICATE", "conflicts_refused": "CONFLICT"}
    count_exprs = [
        count_if(col("outcome") == outcome).alias(name)
        for name, outcome in skip_metrics.items()
    ]
    skip_counts = prepare_lookup_table(
        union_all(*outcomes).groupBy("feed", "trade_date").agg(*count_exprs)
    )
    return (
        warehouse.read("staged_prices")
        .join(skip_counts, ["feed", "trade_date"])
        .selectExpr(
            "feed",
            "symbol",
            "trade_date",
            *OHLCV,
            "source_file",
            "int(run_id) AS staged_run",
            *skip_metrics,
        )
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return each feed's staging counts, freshness, data quality and overall status."""
    raw = read_input(spark, data_dir, "exchange_rows")
    return run_daily_refresh(
        Warehouse.scratch(spark), Run(), raw, REFRESH_DATE
    ).rows.select(
        "feed",
        "status",
        "files_discovered",
        "files_failed",
        "duplicate_files_skipped",
        "valid_rows",
        "rejected_rows",
        "latest_trade_date",
        "freshness_status",
        "quality_status",
    )


def exchange_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two incremental loads and return the bar table. The second loads files received since the first."""
    warehouse = Warehouse.scratch(spark)
    raw = read_input(spark, data_dir, "exchange_rows")
    load_new_exchange_files(
        warehouse, Run(), raw, run_no=1, received_before=FIRST_INCREMENT_END
    )
    return load_new_exchange_files(warehouse, Run(), raw, run_no=2).rows.drop(
        "trade_year"
    )


def price_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded corrections into the current prices and publish the result as a new dataset version."""
    prices = read_stored_prices(spark, data_dir)
    raw = read_input(spark, data_dir, "price_uploads")
    warehouse = Warehouse.scratch(spark)
    published = canonical_prices.publish_corrections(
        warehouse, Run(), prices, raw, MARKET.version, CORRECTED_VERSION
    )
    metadata_columns = ("ingested_at", "dataset_version", "change_type", "upload_file")
    return published.rows.select(
        "exchange", "symbol", "trade_date", *OHLCV, *metadata_columns
    )
