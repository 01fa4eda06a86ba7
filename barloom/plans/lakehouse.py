"""Lakehouse jobs: parse raw files into bronze, validate and deduplicate into silver, and merge into one equity table.

Each job overwrites its entire table only after the new data is complete, so the pipeline is safe to rerun after an
interruption at any stage.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, year

from barloom.errors import EmptyInputError
from barloom.functions.fields import strip_suffix
from barloom.ingest import exchange, headers, history
from barloom.operators.columns import with_constants
from barloom.operators.findings import as_findings
from barloom.operators.keys import first_per_key, union_all
from barloom.plans.build import COPIES, table_build
from barloom.plans.config import (
    DEFAULTS,
    BronzeConfig,
    LakehouseConfig,
    MergeConfig,
    SilverConfig,
)
from barloom.plans.run import (
    Result,
    Run,
    Source,
    load_raw_files_strict,
    run_concurrently,
)
from barloom.plans.tracking import get_latest_audits
from barloom.sources.csv_files import read_exchange_files, read_history_files
from barloom.sources.layouts import LAKEHOUSE_LAYOUTS, LINEAGE
from barloom.sources.warehouse import PRICE_VIEW, Warehouse

HISTORY_KEY = ["symbol", "trade_date"]
EXCHANGE_KEY = ["trade_date", "symbol", "series"]
PRICE_TABLES = (
    "bronze_history",
    "bronze_exchange",
    "silver_history",
    "silver_exchange",
    "silver_equity",
    PRICE_VIEW,
)


def transform_bronze_history(
    raw_df: DataFrame, config: BronzeConfig = DEFAULTS.bronze_history
) -> DataFrame:
    """Parse all raw vendor rows into typed bronze rows."""
    return _with_source_and_year(history.typed_rows(raw_df, config.casts), config)


def transform_bronze_exchange(
    raw_df: DataFrame, config: BronzeConfig = DEFAULTS.bronze_exchange
) -> DataFrame:
    """Parse all raw exchange rows into typed bronze rows."""
    return _with_source_and_year(exchange.parse_rows(raw_df, config.casts), config)


def transform_silver_history(
    bronze_df: DataFrame, cutover: date = DEFAULTS.silver_history.cutover
) -> DataFrame:
    """Deduplicate bars before the cutover, keeping the first per symbol and date with a ``copies`` count.

    The source file and line columns are retained because two files can map to the same symbol once the merge strips
    the vendor suffix.
    """
    return _deduplicate_with_count(
        bronze_df.filter(col("trade_date") < cutover), HISTORY_KEY, history.LINE
    )


def transform_silver_exchange(
    bronze_df: DataFrame, cutover: date = DEFAULTS.silver_exchange.cutover
) -> DataFrame:
    """Deduplicate bars from the cutover on, keeping the first per date, symbol and series with a ``copies`` count."""
    return _deduplicate_with_count(
        bronze_df.filter(col("trade_date") >= cutover), EXCHANGE_KEY, exchange.LINE_KEY
    ).drop(*exchange.LINE_KEY)


def equity_rows(silver_history: DataFrame, silver_exchange: DataFrame) -> DataFrame:
    """Merge both sources into one bar per symbol and date, using exchange naming. Exchange bars take precedence."""
    symbol = col("symbol")
    vendor_df = silver_history.withColumnRenamed(
        "volume_qty", "ttl_trd_qnty"
    ).withColumn(
        "symbol", coalesce(strip_suffix(symbol, history.VENDOR_SUFFIX), symbol)
    )
    exchange_df = silver_exchange.filter(col("series") == exchange.EQUITY_SERIES).drop(
        "series"
    )
    combined_df = union_all(
        with_constants(exchange_df, precedence=0),
        with_constants(vendor_df, precedence=1),
    )
    order_by = ["precedence", *history.LINE]
    return _deduplicate_with_count(
        combined_df.drop(COPIES, *LINEAGE.names), HISTORY_KEY, order_by
    ).drop(*order_by)


def load_bronze_history(
    warehouse: Warehouse,
    run: Run,
    source: Source,
    config: BronzeConfig = DEFAULTS.bronze_history,
) -> Result:
    """Overwrite the bronze history table with data from the vendor files."""
    with table_build(warehouse, run, config, "bronze_history") as build:
        raw_files = load_raw_files_strict(warehouse.spark, source, read_history_files)
        build.admit_files(
            raw_files, col("source_file"), headers.HISTORY_COLUMN_MAP, config
        )
        return build.publish(
            build.checked(
                transform_bronze_history(raw_files.rows, config), history.LINE
            )
        )


def load_bronze_exchange(
    warehouse: Warehouse,
    run: Run,
    source: Source,
    config: BronzeConfig = DEFAULTS.bronze_exchange,
) -> Result:
    """Overwrite the bronze exchange table with data from the exchange files."""
    with table_build(warehouse, run, config, "bronze_exchange") as build:
        raw_files = load_raw_files_strict(warehouse.spark, source, read_exchange_files)
        build.admit_files(
            raw_files, exchange.file_path(), headers.EXCHANGE_COLUMN_MAP, config
        )
        return build.publish(
            build.checked(
                transform_bronze_exchange(raw_files.rows, config), exchange.LINE_KEY
            )
        )


def build_silver_history(
    warehouse: Warehouse, run: Run, config: SilverConfig = DEFAULTS.silver_history
) -> Result:
    """Validate the bronze history rows and overwrite the silver history table unless a check fails."""
    with table_build(warehouse, run, config, "silver_history") as build:
        bronze_df = build.checked(
            build.read(config.input_table, "bronze_history"), history.LINE, HISTORY_KEY
        )
        return build.publish(transform_silver_history(bronze_df, config.cutover))


def build_silver_exchange(
    warehouse: Warehouse, run: Run, config: SilverConfig = DEFAULTS.silver_exchange
) -> Result:
    """Validate the bronze exchange rows and overwrite the silver exchange table unless a check fails."""
    with table_build(warehouse, run, config, "silver_exchange") as build:
        bronze_df = build.checked(
            build.read(config.input_table, "bronze_exchange"),
            exchange.LINE_KEY,
            EXCHANGE_KEY,
        )
        return build.publish(transform_silver_exchange(bronze_df, config.cutover))


def merge_equity(
    warehouse: Warehouse,
    run: Run,
    config: MergeConfig = DEFAULTS.equity_merge,
    row_counts: Mapping[str, int] | None = None,
) -> Result:
    """Overwrite the equity table with the merged silver tables, counting their rows unless ``row_counts`` has both."""
    with table_build(warehouse, run, config, "silver_equity") as build:
        vendor_df = build.read(config.history_table, "silver_history")
        exchange_df = build.read(config.exchange_table, "silver_exchange")
        input_counts = [
            (row_counts or {}).get(table)
            for table in (config.history_table, config.exchange_table)
        ]
        # The count comes from the Parquet footers, so no columns are scanned.
        build.counts["rows_read"] = (
            vendor_df.select().union(exchange_df.select()).count()
            if None in input_counts
            else sum(input_counts)
        )
        return build.publish(
            build.checked(equity_rows(vendor_df, exchange_df), HISTORY_KEY, HISTORY_KEY)
        )


def rebuild(
    warehouse: Warehouse,
    run: Run,
    history_source: Source,
    exchange_source: Source,
    config: LakehouseConfig = DEFAULTS,
) -> Result:
    """Create missing tables, run all five jobs in dependency order and return their audit entries.

    An empty source fails only its own load. The failure is audited, and downstream jobs use the existing table.
    """

    def run_history_pipeline() -> int:
        with suppress(EmptyInputError):
            load_bronze_history(warehouse, run, history_source, config.bronze_history)
        return build_silver_history(warehouse, run, config.silver_history).counts[
            "rows_written"
        ]

    def run_exchange_pipeline() -> int:
        with suppress(EmptyInputError):
            load_bronze_exchange(
                warehouse, run, exchange_source, config.bronze_exchange
            )
        return build_silver_exchange(warehouse, run, config.silver_exchange).counts[
            "rows_written"
        ]

    warehouse.create_tables(LAKEHOUSE_LAYOUTS)
    silver_tables = (
        config.silver_history.output_table,
        config.silver_exchange.output_table,
    )
    write_counts = zip(
        silver_tables,
        run_concurrently(warehouse.spark, run_history_pipeline, run_exchange_pipeline),
    )
    # A build with no rows leaves its table unchanged, so a zero count does not give the table's size.
    row_counts = {
        table: count
        for table, count in write_counts
        if count and table not in warehouse.stand_ins
    }
    merge_equity(warehouse, run, config.equity_merge, row_counts)
    audits = get_latest_audits(warehouse).filter(col("run_id") == run.run_id)
    count_columns = ["rows_read", "rows_after_filter", "rows_written"]
    findings = as_findings(
        audits.filter("status = 'FAILED'"),
        "FAILED_JOB",
        col("job_name"),
        col("error_message"),
    )
    return Result(
        audits.fillna(0, count_columns).select(
            "job_name", *count_columns, "max_trade_date"
        ),
        findings,
    )


def publish_prices(warehouse: Warehouse, prices: DataFrame) -> Result:
    """Overwrite ``daily_prices``, the table that exposes canonical prices from all sources to SQL users."""
    table = warehouse.table(PRICE_VIEW, like="published_prices")
    write_stats = table.replace(prices.withColumn("trade_year", year("trade_date")))
    return Result(table.read(), counts={"rows_written": write_stats["rows"]})


def profile_year_partitions(
    spark: SparkSession, database: str, tables: Sequence[str] = PRICE_TABLES
) -> DataFrame:
    """Return the row count, symbol count and date range for each year partition of the given catalog tables."""
    query_template = """
        SELECT '{table}' AS table_name, trade_year, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
            min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
        FROM {database}.{table} GROUP BY trade_year"""
    return spark.sql(
        " UNION ALL ".join(
            query_template.format(database=database, table=table) for table in tables
        )
    )


def _with_source_and_year(df: DataFrame, config: BronzeConfig) -> DataFrame:
    return with_constants(df, **config.static_columns).withColumn(
        "trade_year", year("trade_date")
    )


def _deduplicate_with_count(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return first_per_key(df, key_columns, order_by, **{COPIES: F.count("*")})
