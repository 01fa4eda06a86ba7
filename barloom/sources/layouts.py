"""Warehouse table layouts: schemas, partition columns and keys."""

from pyspark.sql.types import ArrayType, MapType, StructType

from barloom import schemas
from barloom.schemas import (
    BAR_COLUMN_TYPES,
    DATE,
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LONG,
    PRICE,
    QUANTITY,
    SCORE,
    TEXT,
    columns_of_type,
    schema,
)
from barloom.sources.tables import TableLayout

LINEAGE = schema(
    loaded_at=TIMESTAMP,
    execution_date=DATE,
    **columns_of_type(TEXT, ("run_id", "job_name", "process_id", "job_version")),
    is_backfill=BOOLEAN,
)

_YEAR_PARTITION_COLUMNS = ["trade_year"]
_SOURCE_LINE_SCHEMA = schema(source_file=TEXT, line_number=LONG)
_ORIGIN_SCHEMA = schema(exchange=TEXT, data_src=TEXT, trade_year=INT)
_CORPORATE_ACTION_COLUMN_TYPES = columns_of_type(PRICE, ("dividends", "stock_splits"))
_HISTORY_BAR_SCHEMA = schema(
    symbol=TEXT, trade_date=DATE, **BAR_COLUMN_TYPES, **_CORPORATE_ACTION_COLUMN_TYPES
)
_LISTING_SCHEMA = schema(symbol=TEXT, series=TEXT, trade_date=DATE)
_MEASURES_SCHEMA = schema(**schemas.EXCHANGE_MEASURES)
_OUTCOME_SCHEMA = schema(
    evaluation_as_of_date=DATE,
    future_observations_found=LONG,
    status=TEXT,
    future_price_date=DATE,
    future_close_price=PRICE,
    forward_return=PRICE,
    evaluation_year=INT,
)
_FILE_VERSION_SCHEMA = schema(
    feed=TEXT, source_file=TEXT, size=LONG, received_at=TIMESTAMP
)
# Job names may not be valid directory names, so partition by a sanitised prefix plus a hash.
_JOB_PARTITION_EXPR = "regexp_replace(left(job_name, 40), '[^A-Za-z0-9_-]', '_') || '-' || left(sha2(job_name, 256), 12)"


def _build_bucketed_layout(
    table_schema: StructType,
    key_columns: list[str],
    buckets: int,
    spread_by: str | None = None,
) -> TableLayout:
    """Build a hash-bucketed layout for a table with one row per key and no natural partition column.

    An upsert rewrites only the buckets that contain the affected keys.
    """
    bucket_expr = (
        f"string(pmod(xxhash64({spread_by or ', '.join(key_columns)}), {buckets}))"
    )
    return TableLayout(
        table_schema, ["key_bucket"], [key_columns], derived={"key_bucket": bucket_expr}
    )


LAKEHOUSE_LAYOUTS = {
    "bronze_history": TableLayout(
        schema(_SOURCE_LINE_SCHEMA, _HISTORY_BAR_SCHEMA, _ORIGIN_SCHEMA, LINEAGE),
        _YEAR_PARTITION_COLUMNS,
    ),
    "bronze_exchange": TableLayout(
        schema(
            schema(feed=TEXT),
            _SOURCE_LINE_SCHEMA,
            _LISTING_SCHEMA,
            _MEASURES_SCHEMA,
            _ORIGIN_SCHEMA,
            LINEAGE,
        ),
        _YEAR_PARTITION_COLUMNS,
    ),
    "silver_history": TableLayout(
        schema(_HISTORY_BAR_SCHEMA, _ORIGIN_SCHEMA, _SOURCE_LINE_SCHEMA, LINEAGE),
        _YEAR_PARTITION_COLUMNS,
    ),
    "silver_exchange": TableLayout(
        schema(
            schema(trade_date=DATE, symbol=TEXT, series=TEXT),
            _MEASURES_SCHEMA,
            _ORIGIN_SCHEMA,
            LINEAGE,
        ),
        _YEAR_PARTITION_COLUMNS,
    ),
    "silver_equity": TableLayout(
        schema(
            schema(symbol=TEXT, trade_date=DATE),
            schema(_MEASURES_SCHEMA, **_CORPORATE_ACTION_COLUMN_TYPES),
            _ORIGIN_SCHEMA,
            LINEAGE,
        ),
        _YEAR_PARTITION_COLUMNS,
    ),
    "quarantine_records": TableLayout(
        schema(
            **columns_of_type(
                TEXT,
                (
                    "run_id",
                    "dataset_name",
                    "check_name",
                    "dq_status",
                    "dq_action",
                    "reason",
                    "condition",
                ),
            ),
            row_count=LONG,
            sample_count=INT,
            sample_rows=ArrayType(TEXT),
            created_at=TIMESTAMP,
            created_date=DATE,
        ),
        ["created_date", "dataset_name"],
    ),
    "job_audit": TableLayout(
        schema(
            **columns_of_type(TEXT, ("job_name", "run_id", "status")),
            **columns_of_type(TIMESTAMP, ("started_at", "written_at")),
            **columns_of_type(LONG, ("rows_read", "rows_after_filter", "rows_written")),
            max_trade_date=DATE,
            error_message=TEXT,
        ),
        ["job_name"],
    ),
    "job_state": _build_bucketed_layout(
        schema(
            job_name=TEXT,
            last_run_id=TEXT,
            high_water_mark=DATE,
            updated_at=TIMESTAMP,
            moved_back=BOOLEAN,
        ),
        ["job_name"],
        buckets=4,
    ),
    "metrics": TableLayout(
        schema(
            metric_id=LONG,
            ts=TIMESTAMP,
            event_date=DATE,
            metric_name=TEXT,
            metric_type=TEXT,
            metric_value=DOUBLE,
            **columns_of_type(TEXT, ("job_name", "table_name", "layer")),
            tags=MapType(TEXT, TEXT),
        ),
        ["event_date", "job_folder"],
        record_id=["event_date", "metric_id"],
        derived={"job_folder": _JOB_PARTITION_EXPR},
        has_small_files=True,
    ),
}

STAGING_LAYOUTS = {
    "gated_history": TableLayout(
        schema(_SOURCE_LINE_SCHEMA, _HISTORY_BAR_SCHEMA, trade_year=INT),
        _YEAR_PARTITION_COLUMNS,
        [["source_file"]],
    ),
    "staged_history": TableLayout(
        schema(
            _SOURCE_LINE_SCHEMA,
            source_symbol=TEXT,
            symbol=TEXT,
            source_timestamp=TIMESTAMP,
            trade_date=DATE,
            **BAR_COLUMN_TYPES,
            **_CORPORATE_ACTION_COLUMN_TYPES,
            price_basis=TEXT,
            trade_year=INT,
            **columns_of_type(
                TEXT, ("source_name", "source_hash", "run_id", "dataset_version")
            ),
            ingested_at=TIMESTAMP,
        ),
        _YEAR_PARTITION_COLUMNS,
        [["dataset_version", "source_file"]],
    ),
    "rejected_history": TableLayout(
        schema(
            _SOURCE_LINE_SCHEMA,
            **columns_of_type(
                TEXT,
                (
                    "source_symbol",
                    "reason",
                    "raw_row_json",
                    "source_hash",
                    "run_id",
                    "dataset_version",
                ),
            ),
            rejected_at=TIMESTAMP,
        ),
        ["run_id"],
        [["run_id", "source_file"]],
    ),
    "staged_prices": TableLayout(
        schema(schemas.DAILY_PRICES, feed=TEXT, trade_year=INT),
        _YEAR_PARTITION_COLUMNS,
        [["dataset_version", "feed", "trade_year", "trade_date"]],
    ),
    "staged_sessions": TableLayout(
        schema(
            **columns_of_type(
                TEXT, ("dataset_version", "feed", "source_file", "digest")
            ),
            trade_date=DATE,
        ),
        ["dataset_version"],
        [
            ["dataset_version", "feed", "trade_date"],
            ["dataset_version", "feed", "source_file"],
        ],
    ),
    "exchange_file_profiles": TableLayout(
        schema(
            _FILE_VERSION_SCHEMA,
            **columns_of_type(LONG, ("equity_rows", "rejected_rows")),
            **columns_of_type(TEXT, ("digest", "defect", "dataset_version")),
            trade_date=DATE,
        ),
        ["dataset_version"],
        [["dataset_version", "feed", "source_file"]],
    ),
    "synced_exchange": TableLayout(
        schema(
            schema(feed=TEXT),
            _SOURCE_LINE_SCHEMA,
            _LISTING_SCHEMA,
            _MEASURES_SCHEMA,
            _ORIGIN_SCHEMA,
            source_hash=TEXT,
            run_id=TEXT,
        ),
        _YEAR_PARTITION_COLUMNS,
        [["feed", "source_file"]],
    ),
    "synced_files": _build_bucketed_layout(
        schema(_FILE_VERSION_SCHEMA, source_hash=TEXT, problem=TEXT),
        ["feed", "source_file"],
        buckets=4,
    ),
    "published_prices": TableLayout(
        schema(schemas.DAILY_PRICES, trade_year=INT), _YEAR_PARTITION_COLUMNS
    ),
    "uploaded_prices": TableLayout(
        schema(
            schema(upload_file=TEXT, line_number=LONG),
            schemas.DAILY_PRICES,
            trade_year=INT,
        ),
        _YEAR_PARTITION_COLUMNS,
        [["upload_file"]],
    ),
    "corrected_prices": TableLayout(
        schema(
            schemas.DAILY_PRICES, change_type=TEXT, upload_file=TEXT, trade_year=INT
        ),
        ["dataset_version", "trade_year"],
    ),
    "exchange_bars": TableLayout(
        schema(
            trade_date=DATE,
            symbol=TEXT,
            series=TEXT,
            **columns_of_type(PRICE, schemas.OHLC),
            ttl_trd_qnty=LONG,
            feed=TEXT,
            source_file=TEXT,
            received_at=TIMESTAMP,
            **columns_of_type(INT, ("first_run", "last_run", "trade_year")),
        ),
        _YEAR_PARTITION_COLUMNS,
        [["trade_year", "trade_date", "symbol", "series"]],
    ),
    "arrival_marks": TableLayout(
        schema(table_name=TEXT, received_up_to=TIMESTAMP),
        ["table_name"],
        [["table_name"]],
    ),
    "rejected_lines": TableLayout(
        schema(
            _SOURCE_LINE_SCHEMA,
            **columns_of_type(TEXT, ("reason", "raw_row_json", "job_name", "run_id")),
        ),
        ["job_name"],
        [["job_name", "source_file", "line_number"]],
    ),
    "adjusted_history": TableLayout(
        schema(
            symbol=TEXT,
            trade_date=DATE,
            close_price=PRICE,
            **columns_of_type(DOUBLE, ("adjusted_close", "total_return_index")),
            price_basis=TEXT,
            trade_year=INT,
        ),
        _YEAR_PARTITION_COLUMNS,
    ),
}

LEDGER_LAYOUTS = {
    "recommendations": TableLayout(
        schema(schemas.RECOMMENDATIONS, as_of_year=INT),
        ["as_of_year"],
        record_id=["recommendation_id"],
    ),
    "recommendation_evaluations": TableLayout(
        schema(schema(recommendation_id=TEXT), _OUTCOME_SCHEMA),
        ["evaluation_year"],
        record_id=["recommendation_id"],
    ),
    "ranking_runs": TableLayout(
        schema(schemas.RANKING_RUNS, as_of_year=INT),
        ["as_of_year"],
        record_id=["ranking_run_id"],
    ),
    # Candidates are written before their run record. The key lets a retry overwrite those from an incomplete attempt.
    "ranking_candidates": TableLayout(
        schema(schemas.RANKING_CANDIDATES, as_of_year=INT),
        ["as_of_year"],
        [["ranking_run_id"]],
    ),
    "ranking_evaluations": TableLayout(
        schema(
            schema(
                ranking_run_id=TEXT,
                rank_no=LONG,
                **columns_of_type(TEXT, ("exchange", "symbol", "action")),
            ),
            schema(price_date=DATE, reference_price=PRICE, input_dataset_version=TEXT),
            _OUTCOME_SCHEMA,
        ),
        ["evaluation_year"],
        record_id=["ranking_run_id", "rank_no"],
    ),
    "refresh_results": TableLayout(
        schema(schemas.REFRESH_RESULTS, refresh_year=INT),
        ["refresh_year"],
        record_id=["run_id", "feed"],
    ),
    "run_events": TableLayout(schemas.RUN_EVENTS, record_id=["event_id"]),
    "run_states": TableLayout(
        schema(schemas.RUN_EVENTS, write_count=LONG, started_year=INT),
        ["started_year"],
        [["run_id"]],
    ),
    "findings": TableLayout(
        schema(
            **columns_of_type(TEXT, ("job_name", "run_id", "kind", "subject", "detail"))
        ),
        ["job_name"],
        [["job_name", "run_id"]],
    ),
}

_ROTATION_CONFIG_SCHEMA = schema(
    portfolio_size=INT,
    step=INT,
    cost_rate=DOUBLE,
    **columns_of_type(
        TEXT, ("strategy_name", "strategy_version", "dataset_version", "run_id")
    ),
)

RESEARCH_LAYOUTS = {
    "price_features": TableLayout(
        schema(
            symbol=TEXT,
            as_of_date=DATE,
            close_price=PRICE,
            **columns_of_type(
                DOUBLE,
                (
                    "return_1",
                    "momentum_20",
                    "momentum_60",
                    "momentum_240",
                    "volatility_20",
                ),
            ),
            feature_version=TEXT,
        ),
        ["feature_version", "as_of_date"],
        [["feature_version"]],
    ),
    "strategy_results": TableLayout(
        schema(
            symbol=TEXT,
            **columns_of_type(LONG, ("session_count", "trade_count")),
            **columns_of_type(
                DOUBLE, ("final_equity", "max_drawdown", "volatility", "sharpe_ratio")
            ),
            **columns_of_type(DOUBLE, ("slippage_rate", "fee_rate")),
            **columns_of_type(
                TEXT, ("strategy_name", "strategy_version", "dataset_version", "run_id")
            ),
        ),
        ["strategy_name"],
        [["run_id"]],
    ),
    "rotation_curves": TableLayout(
        schema(
            schema(universe_file=TEXT, trade_date=DATE, holding_count=INT),
            schema(**columns_of_type(DOUBLE, ("equity", "peak_equity", "costs_paid"))),
            _ROTATION_CONFIG_SCHEMA,
        ),
        ["run_id"],
        [["run_id"]],
    ),
    "rotation_results": TableLayout(
        schema(
            schema(universe_file=TEXT),
            schema(
                **columns_of_type(
                    DOUBLE,
                    ("total_return", "volatility", "sharpe_ratio", "max_drawdown"),
                )
            ),
            _ROTATION_CONFIG_SCHEMA,
        ),
        ["run_id"],
        [["run_id"]],
    ),
    "models": TableLayout(
        schema(
            **columns_of_type(
                TEXT, ("model_name", "subject", "dataset_version", "run_id")
            ),
            trained_at=TIMESTAMP,
            **columns_of_type(MapType(TEXT, DOUBLE), ("parameters", "metrics")),
        ),
        ["model_name"],
        [["model_name", "run_id"]],
    ),
}

LIVE_LAYOUTS = {
    "latest_prices": _build_bucketed_layout(
        schema(
            **columns_of_type(TEXT, ("exchange", "dataset_version", "symbol")),
            price_date=DATE,
            close_price=PRICE,
            ingested_at=TIMESTAMP,
        ),
        ["exchange", "dataset_version", "symbol"],
        buckets=4,
    ),
    "live_signals": _build_bucketed_layout(
        schema(
            symbol=TEXT,
            **columns_of_type(DATE, ("price_date", "base_date")),
            **columns_of_type(PRICE, ("reference_price", "momentum_return")),
            score=SCORE,
            action=TEXT,
            recent_closes=ArrayType(schema(trade_date=DATE, close_price=PRICE)),
        ),
        ["symbol"],
        buckets=4,
    ),
    "live_positions": _build_bucketed_layout(
        schema(
            account_id=TEXT,
            symbol=TEXT,
            quantity=QUANTITY,
            status=TEXT,
            trade_count=LONG,
            last_trade_date=DATE,
        ),
        ["account_id", "symbol"],
        buckets=16,
        spread_by="account_id",
    ),
    "run_lifecycles": _build_bucketed_layout(
        schema(
            run_id=TEXT,
            opened_at=TIMESTAMP,
            closed_at=TIMESTAMP,
            end_status=TEXT,
            lifecycle=TEXT,
            duration_us=LONG,
        ),
        ["run_id"],
        buckets=8,
    ),
    "metric_windows": _build_bucketed_layout(
        schema(
            window_start=TIMESTAMP,
            job_name=TEXT,
            metric_name=TEXT,
            event_count=LONG,
            **columns_of_type(DOUBLE, ("value_sum", "value_max", "latest_value")),
        ),
        ["window_start", "job_name", "metric_name"],
        buckets=16,
        spread_by="window_start",
    ),
}

LAYOUTS = (
    LAKEHOUSE_LAYOUTS
    | STAGING_LAYOUTS
    | LEDGER_LAYOUTS
    | RESEARCH_LAYOUTS
    | LIVE_LAYOUTS
)
