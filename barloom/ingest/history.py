"""Ingest vendor price history: one file per symbol, with an unknown price basis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sort_array,
    split,
    struct,
    trim,
    upper,
    when,
)

from barloom.functions import fields, rules
from barloom.functions.days import exchange_local_date
from barloom.ingest import lines
from barloom.operators.checkpoints import prepare_lookup_table
from barloom.operators.columns import Casts, alias_columns, where_computed
from barloom.operators.keys import first_per_key
from barloom.operators.ordered import OrderedGroups, max_before
from barloom.schemas import OHLC

# Vendor file and column naming conventions.
VENDOR_SUFFIX = ".NS"
FILE_EXTENSION = ".csv.gz"
REQUIRED_COLUMNS = [
    "Date",
    "Open",
    "High",
    "Low",
    "Close",
    "Volume",
    "Dividends",
    "Stock Splits",
]
OPTIONAL_COLUMNS = ["Capital Gains"]

LINE = ["source_file", "line_number"]

NUMBER_CASTS = {
    **{name: (name, "number") for name in OHLC},
    "volume_qty": ("volume_qty", "whole_number"),
    "dividends": ("dividends", "number"),
    "stock_splits": ("stock_splits", "number"),
}
CASTS = {"raw_date": ("trade_date", "leading_date"), **NUMBER_CASTS}

VALIDATION_RULES = {
    "BAD_TIMESTAMP": "source_timestamp IS NULL",
    "BAD_NUMBER": rules.any_null(NUMBER_CASTS),
    "NON_POSITIVE_PRICE": rules.NON_POSITIVE_PRICE,
    "NEGATIVE_VALUE": "volume_qty < 0 OR dividends < 0 OR stock_splits < 0",
    "HIGH_TOO_LOW": rules.HIGH_TOO_LOW,
    "LOW_TOO_HIGH": rules.LOW_TOO_HIGH,
}

FILE_FAILED = "status != 'PROCESSED'"


def typed_rows(raw_df: DataFrame, casts: Casts = CASTS) -> DataFrame:
    """Parse all rows without validating them. The symbol comes from the file name and keeps the vendor suffix."""
    symbol = fields.strip_suffix(upper("source_file"), FILE_EXTENSION.upper())
    unparsed_df = raw_df.drop("header_line", "source_hash").withColumn(
        "symbol", coalesce(symbol, lit(""))
    )
    return lines.parse_lines(unparsed_df, casts)


def validate_rows(raw_df: DataFrame) -> DataFrame:
    """Parse and validate all rows, deriving ``trade_date`` from the timestamp in the exchange's time zone."""
    casts = {"raw_date": ("source_timestamp", "instant"), **NUMBER_CASTS}
    return lines.validate_lines(raw_df, casts, VALIDATION_RULES).withColumns(
        {
            "trade_date": exchange_local_date("source_timestamp"),
            "source_symbol": _symbol_from_filename(FILE_EXTENSION),
            "symbol": _symbol_from_filename(VENDOR_SUFFIX + FILE_EXTENSION),
        }
    )


def _symbol_from_filename(suffix: str) -> Column:
    return upper(trim(fields.strip_suffix(col("source_file"), suffix)))


def _file_status() -> Column:
    """Return an aggregate expression that derives a file's status from its name and distinct header lines."""
    header_columns = sort_array(
        array_except(split("header_line", ","), lit(OPTIONAL_COLUMNS))
    )
    file_rules = {
        "BAD_NAME": ~col("source_file").endswith(VENDOR_SUFFIX + FILE_EXTENSION),
        "BAD_HEADER": bool_or(header_columns != lit(sorted(REQUIRED_COLUMNS))),
    }
    return rules.first_match(file_rules, "PROCESSED").alias("status")


def get_file_statuses(raw_df: DataFrame) -> DataFrame:
    """Return each file's status, which is PROCESSED if its name and header are valid."""
    return (
        raw_df.select("source_file", "header_line")
        .distinct()
        .groupBy("source_file")
        .agg(_file_status())
    )


def filter_processable_files(
    raw_df: DataFrame, statuses_df: DataFrame | None = None
) -> DataFrame:
    """Keep rows from files with a valid name and header, reusing ``statuses_df`` if provided."""
    failed_df = (
        prepare_lookup_table(get_file_statuses(raw_df).filter(FILE_FAILED))
        if statuses_df is None
        else statuses_df.filter(FILE_FAILED)
    )
    return raw_df.join(failed_df, "source_file", "left_anti")


def daily_bars(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` for the first valid bar per symbol and date, by file and line number."""
    bars_df = lines.valid(validate_rows(filter_processable_files(raw_df)))
    key_columns = ["symbol", "trade_date"]
    return first_per_key(
        bars_df.select(*key_columns, *LINE, *columns), key_columns, LINE
    ).drop(*LINE)


def build_inventory(raw_df: DataFrame) -> DataFrame:
    """Return each file's status and, for processable files, row counts, date range and first rejected line."""
    is_valid = col("reason").isNull()
    header_stats_df = (
        validate_rows(raw_df)
        .groupBy("source_file", "header_line")
        .agg(
            *alias_columns(
                valid=count_if(is_valid),
                rejected=count("reason"),
                first_date=F.min(when(is_valid, col("trade_date"))),
                last_date=F.max(when(is_valid, col("trade_date"))),
                first_bad=F.min(when(~is_valid, col("line_number"))),
            )
        )
    )
    file_stats_df = header_stats_df.groupBy("source_file").agg(
        _file_status(),
        *alias_columns(
            valid=F.sum("valid"),
            rejected=F.sum("rejected"),
            first_date=F.min("first_date"),
            last_date=F.max("last_date"),
            first_bad=F.min("first_bad"),
        ),
    )

    def when_processed(column: str) -> Column:
        return when(col("status") == "PROCESSED", col(column))

    return file_stats_df.select(
        "source_file",
        _symbol_from_filename(VENDOR_SUFFIX + FILE_EXTENSION).alias("symbol"),
        "status",
        *alias_columns(
            valid_rows=when_processed("valid").otherwise(0),
            rejected_rows=when_processed("rejected").otherwise(0),
            first_trade_date=when_processed("first_date"),
            last_trade_date=when_processed("last_date"),
            first_rejected_line=when_processed("first_bad"),
        ),
    )


def summarise_inventory(inventory_df: DataFrame) -> DataFrame:
    """Aggregate a file inventory into a single summary row."""
    return inventory_df.selectExpr(
        "count(*) AS files_discovered",
        f"count_if(NOT {FILE_FAILED}) AS files_processed",
        f"count_if({FILE_FAILED}) AS files_failed",
        "count_if(rejected_rows > 0) AS files_with_rejects",
        "coalesce(sum(valid_rows), 0) AS valid_rows",
        "coalesce(sum(rejected_rows), 0) AS rejected_rows",
        "min(first_trade_date) AS first_trade_date",
        "max(last_trade_date) AS last_trade_date",
    )


def find_out_of_order_dates(raw_df: DataFrame) -> DataFrame:
    """Return rows dated on or before the previous dated row in the same file."""
    dates_df = raw_df.select(
        "source_file",
        "line_number",
        exchange_local_date(fields.instant("raw_date")).alias("trade_date"),
    )
    dates_df = where_computed(dates_df, col("trade_date").isNotNull())
    file_groups = OrderedGroups.of(
        dates_df, ["source_file"], ["line_number"], raw_df.select("source_file")
    )
    return (
        file_groups.with_totals(
            previous=max_before(struct("line_number", "trade_date"))
        )
        .rows.filter("trade_date <= previous.trade_date")
        .selectExpr(
            "source_file",
            "line_number",
            "trade_date",
            "previous.line_number AS previous_line",
            "previous.trade_date AS previous_date",
            "if(trade_date = previous.trade_date, 'REPEATED', 'BACKWARDS') AS problem",
        )
    )
