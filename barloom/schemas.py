"""Schemas for job input datasets.

Raw datasets have one row per CSV line. The leading columns identify the source line, and all CSV fields are strings.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(20, 8)
QUANTITY = DecimalType(30, 8)
SCORE = DecimalType(10, 8)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of_type(data_type: DataType, names: Iterable[str]) -> dict[str, DataType]:
    """Map each column name to ``data_type``."""
    return dict.fromkeys(names, data_type)


OHLC = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*OHLC, "volume_qty")
BAR_COLUMN_TYPES = {**columns_of_type(PRICE, OHLC), "volume_qty": LONG}
RUN_COUNT_COLUMNS = (
    "files_discovered",
    "files_processed",
    "valid_rows",
    "rejected_rows",
)

# Canonical prices are quoted in one currency and never adjusted for corporate actions.
CURRENCY = "INR"
CANONICAL_BASIS = "raw"

DAILY_PRICES = schema(
    exchange=TEXT,
    symbol=TEXT,
    trade_date=DATE,
    **BAR_COLUMN_TYPES,
    **columns_of_type(
        TEXT, ("currency", "price_basis", "source_name", "source_file", "source_hash")
    ),
    ingested_at=TIMESTAMP,
    run_id=TEXT,
    dataset_version=TEXT,
)

HISTORY_FIELDS = ("raw_date", *OHLCV, "dividends", "stock_splits")
EXCHANGE_MEASURES = {
    **columns_of_type(
        PRICE,
        (
            "prev_close",
            "open_price",
            "high_price",
            "low_price",
            "last_price",
            "close_price",
            "avg_price",
        ),
    ),
    "ttl_trd_qnty": LONG,
    "turnover_lacs": PRICE,
    "no_of_trades": LONG,
    "deliv_qty": LONG,
    "deliv_per": PRICE,
}
EXCHANGE_FIELDS = ("symbol", "series", "date1", *EXCHANGE_MEASURES)
UPLOAD_FIELDS = tuple(DAILY_PRICES.names)
TRADE_FIELDS = (
    "transaction_id",
    "account_id",
    "symbol",
    "trade_date",
    "side",
    "quantity",
    "unit_price",
    "fees",
)

HISTORY_ROWS = schema(
    source_file=TEXT,
    line_number=LONG,
    header_line=TEXT,
    **columns_of_type(TEXT, HISTORY_FIELDS),
)
EXCHANGE_ROWS = schema(
    feed=TEXT,
    source_file=TEXT,
    line_number=LONG,
    header_line=TEXT,
    received_at=TIMESTAMP,
    **columns_of_type(TEXT, EXCHANGE_FIELDS),
)
PRICE_UPLOADS = schema(
    upload_file=TEXT, line_number=LONG, **columns_of_type(TEXT, UPLOAD_FIELDS)
)
PORTFOLIO_TRADES = schema(
    source_file=TEXT, line_number=LONG, **columns_of_type(TEXT, TRADE_FIELDS)
)
UNIVERSE_ROWS = schema(universe_file=TEXT, line_number=LONG, symbol=TEXT)

RECOMMENDATIONS = schema(
    **columns_of_type(
        TEXT, ("recommendation_id", "account_id", "exchange", "symbol", "action")
    ),
    as_of_date=DATE,
    price_date=DATE,
    reference_price=PRICE,
    currency=TEXT,
    score=SCORE,
    **columns_of_type(TEXT, ("rationale", "strategy_name", "strategy_version")),
    created_at=TIMESTAMP,
    run_id=TEXT,
    input_dataset_version=TEXT,
)
RANKING_RUNS = schema(
    ranking_run_id=TEXT,
    exchange=TEXT,
    as_of_date=DATE,
    created_at=TIMESTAMP,
    **columns_of_type(
        TEXT,
        ("strategy_name", "strategy_version", "input_dataset_version", "universe_hash"),
    ),
    max_price_age_days=LONG,
    eligible_candidate_count=LONG,
)
RANKING_CANDIDATES = schema(
    ranking_run_id=TEXT,
    rank_no=LONG,
    exchange=TEXT,
    symbol=TEXT,
    as_of_date=DATE,
    price_date=DATE,
    reference_price=PRICE,
    momentum_return=PRICE,
    score=SCORE,
    **columns_of_type(
        TEXT, ("action", "strategy_name", "strategy_version", "input_dataset_version")
    ),
)
RUN_EVENTS = schema(
    event_id=LONG,
    **columns_of_type(TEXT, ("run_id", "job_name", "input_dataset_version", "status")),
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    **columns_of_type(LONG, RUN_COUNT_COLUMNS),
    max_trade_date=DATE,
    error_message=TEXT,
    context_json=TEXT,
    written_at=TIMESTAMP,
)
REFRESH_RESULTS = schema(
    run_id=TEXT,
    feed=TEXT,
    status=TEXT,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    **columns_of_type(
        LONG,
        (
            "files_discovered",
            "files_processed",
            "files_failed",
            "duplicate_files_skipped",
        ),
    ),
    **columns_of_type(LONG, ("valid_rows", "rejected_rows")),
    **columns_of_type(TEXT, ("freshness_status", "quality_status", "error_message")),
)
METRIC_EVENTS = schema(
    metric_id=LONG,
    ts=TIMESTAMP,
    metric_name=TEXT,
    metric_type=TEXT,
    metric_value=DOUBLE,
    tags=ArrayType(schema(tag_key=TEXT, tag_value=TEXT)),
)

INPUT_SCHEMAS = {
    "history_rows": HISTORY_ROWS,
    "exchange_rows": EXCHANGE_ROWS,
    "price_uploads": PRICE_UPLOADS,
    "portfolio_trades": PORTFOLIO_TRADES,
    "universe_rows": UNIVERSE_ROWS,
    "daily_prices": DAILY_PRICES,
    "recommendations": RECOMMENDATIONS,
    "ranking_runs": RANKING_RUNS,
    "ranking_candidates": RANKING_CANDIDATES,
    "run_events": RUN_EVENTS,
    "refresh_results": REFRESH_RESULTS,
    "metric_events": METRIC_EVENTS,
}
