"""Validation of raw files and stored records, and the configured data-quality checks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.ingest import exchange, headers, history, trades, universes, uploads
from barloom.momentum.snapshots import check_integrity
from barloom.plans import gates
from barloom.plans.audits import audit_results
from barloom.plans.run import Run
from barloom.quality import suites
from barloom.quality.actions import get_affected_rows
from barloom.quality.checks import Check, checks_from_config
from barloom.quality.evaluation import Sampling, evaluate_checks
from barloom.quality.invariants import LEDGER_RULES, count_violations
from barloom.quality.profiles import profile_numeric_fields, profile_table
from barloom.queries.common import ROLLING_BACKTEST
from barloom.schemas import EXCHANGE_MEASURES
from barloom.sources.datasets import read_input
from barloom.sources.warehouse import Warehouse

SAMPLE_PERCENT = 10
_CHECK_RESULT_COLUMNS = (
    "check_name",
    "row_count",
    "invalid_count",
    "valid_ratio",
    "status",
)


def _read_exchange_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange.parse_rows(read_input(spark, data_dir, "exchange_rows"))


def _select_checks(suite: tuple[dict, ...], *names: str) -> list[Check]:
    return [check for check in checks_from_config(suite) if check.name in names]


def upload_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded price row with the first validation rule it fails, if any."""
    validated_df = uploads.validate_rows_with_duplicate_check(
        read_input(spark, data_dir, "price_uploads")
    )
    return validated_df.selectExpr(
        "upload_file", "line_number", "symbol", "reason IS NULL AS is_valid", "reason"
    )


def trade_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction rows that are malformed or have a duplicate ID, flagging those that cause file rejection."""
    return trades.find_line_errors(read_input(spark, data_dir, "portfolio_trades"))


def universe_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first blank or duplicate symbol in each universe file, or the universe hash if the file is valid."""
    return universes.validate(read_input(spark, data_dir, "universe_rows"))


def exchange_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange file's staging outcome and the file staged for its trade date."""
    outcomes_df = exchange.file_outcomes(
        exchange.profile_files(read_input(spark, data_dir, "exchange_rows"))
    )
    return outcomes_df.select(
        *exchange.FILE_KEY, "outcome", "equity_rows", "trade_date", "staged_file"
    )


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each history and exchange file header with the expected columns."""
    history_drift_df = headers.detect_header_drift(
        read_input(spark, data_dir, "history_rows"),
        col("source_file"),
        headers.HISTORY_COLUMN_MAP,
    )
    exchange_drift_df = headers.detect_header_drift(
        read_input(spark, data_dir, "exchange_rows"),
        exchange.file_path(),
        headers.EXCHANGE_COLUMN_MAP,
    )
    return history_drift_df.selectExpr("'history' AS source", "*").union(
        exchange_drift_df.selectExpr("'daily' AS source", "*")
    )


def history_date_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor history rows whose date repeats or precedes the previous date in the file."""
    return history.find_out_of_order_dates(read_input(spark, data_dir, "history_rows"))


def history_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts and date ranges of the vendor history overall, per symbol and per date."""
    return profile_table(
        history.typed_rows(read_input(spark, data_dir, "history_rows"))
    )


def ranking_snapshot_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the candidates in each ranking snapshot match its run metadata."""
    runs_df = read_input(spark, data_dir, "ranking_runs")
    return check_integrity(runs_df, read_input(spark, data_dir, "ranking_candidates"))


def ledger_invariant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored records that violate each ledger invariant."""
    return count_violations(
        {name: read_input(spark, data_dir, name) for name in LEDGER_RULES}
    )


def result_invariant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invariant violations in the computed reports. A nonzero count indicates a bug in a job."""
    table_names = (
        "daily_prices",
        "ranking_runs",
        "ranking_candidates",
        "run_events",
        "refresh_results",
    )
    warehouse = Warehouse.scratch(spark).reading(
        **{name: read_input(spark, data_dir, name) for name in table_names}
    )
    transactions_df, universes_df = (
        read_input(spark, data_dir, name)
        for name in ("portfolio_trades", "universe_rows")
    )
    return audit_results(warehouse, transactions_df, universes_df, ROLLING_BACKTEST)


def history_inventory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the expected staging totals for the full vendor history."""
    return history.summarise_inventory(
        history.build_inventory(read_input(spark, data_dir, "history_rows"))
    )


def quality_report_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result and action of each exchange data-quality check, using the source column names."""
    exchange_df = _read_exchange_rows(spark, data_dir).withColumnRenamed(
        "trade_date", "date1"
    )
    checks = checks_from_config(suites.build_exchange_suite("date1"))
    results_df = gates.report_quality(
        Warehouse.scratch(spark), Run(), "exchange_rows", exchange_df, checks
    ).rows
    return results_df.fillna({"valid_ratio": 1.0}).select(
        *_CHECK_RESULT_COLUMNS, "action"
    )


def quality_gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results for each vendor history file and whether the quality gate blocks its write."""
    gate_result = gates.gate_history_files(
        Warehouse.scratch(spark), read_input(spark, data_dir, "history_rows")
    )
    return gate_result.rows.select(
        "source_file", *_CHECK_RESULT_COLUMNS, "action", "file_blocked"
    )


def quality_conditional_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the conditional range checks for each feed."""
    results_df = evaluate_checks(
        _read_exchange_rows(spark, data_dir),
        checks_from_config(suites.EXCHANGE_RANGE_CHECKS),
        by=["feed"],
    )
    return results_df.fillna({"valid_ratio": 0.0}).select(
        "feed", *_CHECK_RESULT_COLUMNS
    )


def quality_null_negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and negative values for each feed and numeric field."""
    formats = {name: exchange.CASTS[name][1] for name in EXCHANGE_MEASURES}
    return profile_numeric_fields(
        read_input(spark, data_dir, "exchange_rows"), "feed", formats
    )


def quality_sampled_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the range and OHLC checks on a deterministic 10% sample of the exchange rows."""
    checks = _select_checks(suites.EXCHANGE_CHECKS, "value_range", "ohlc_invariant")
    sampled_checks = [replace(check, sample_percent=SAMPLE_PERCENT) for check in checks]
    results_df = evaluate_checks(
        _read_exchange_rows(spark, data_dir),
        sampled_checks,
        sampling=Sampling(exchange.LINE_KEY),
    )
    sample_exprs = (f"{SAMPLE_PERCENT} AS sample_percent", "row_count AS sampled_rows")
    return results_df.selectExpr("check_name", *sample_exprs, "valid_ratio")


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exchange rows that fail the range, OHLC or uniqueness checks, with their source file and line number."""
    checks = _select_checks(
        suites.EXCHANGE_CHECKS, "value_range", "ohlc_invariant", "uniqueness"
    )
    affected_df = get_affected_rows(_read_exchange_rows(spark, data_dir), checks)
    return affected_df.select(
        "check_name",
        *exchange.LINE_KEY,
        "trade_date",
        "symbol",
        "series",
        "key_row_count",
    )


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the OHLC and uniqueness checks on the vendor history and return the quarantine records with sample rows."""
    warehouse = Warehouse.scratch(spark)
    history_df = history.typed_rows(read_input(spark, data_dir, "history_rows"))
    checks = _select_checks(suites.HISTORY_CHECKS, "ohlc_invariant", "uniqueness")
    gates.check_and_quarantine(warehouse, Run(), "history_rows", history_df, checks)
    quarantine_df = warehouse.read("quarantine_records")
    return quarantine_df.select(
        "check_name",
        "dq_status",
        "dq_action",
        "row_count",
        "sample_count",
        "sample_rows",
    )
