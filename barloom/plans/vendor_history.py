"""Vendor history jobs. The price basis of this data is unknown, so it is never loaded into the canonical prices."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, year

from barloom.ingest import history, lines
from barloom.operators.checkpoints import checkpoint_and_measure
from barloom.operators.columns import with_constants
from barloom.operators.findings import as_findings, raise_on_findings
from barloom.operators.keys import union_all
from barloom.plans.run import (
    Result,
    Run,
    Source,
    load_raw_files,
    load_raw_rows,
    record_findings,
    run_concurrently,
)
from barloom.plans.tracking import tracked
from barloom.prices.adjustments import ADJUSTED_BASIS, adjust_for_corporate_actions
from barloom.sources.csv_files import RawFiles, read_history_files
from barloom.sources.tables import compact_partitions
from barloom.sources.warehouse import Warehouse

HISTORY_VERSION = "history-v1"
_STAGING_JOB = "stage_history"


def build_file_inventory(warehouse: Warehouse, run: Run, source: Source) -> Result:
    """Profile every file before staging, and write a JSON report of ``files``, ``rejections`` and ``totals``."""
    raw_files = load_raw_files(warehouse.spark, source, read_history_files)
    profiles = _include_empty_files(history.build_inventory(raw_files.rows), raw_files)
    inventory = checkpoint_and_measure(
        profiles.fillna(0, ["valid_rows", "rejected_rows"])
    )
    rows_to_validate = raw_files.rows.join(
        inventory.lookup.filter("rejected_rows > 0"), "source_file", "left_semi"
    )
    rejections = lines.rejected(history.validate_rows(rows_to_validate)).select(
        *history.LINE, "reason"
    )
    totals = history.summarise_inventory(inventory.rows)
    report_dir = warehouse.path(
        "reports", f"history_inventory-{run.run_id}-{run.started_at:%Y%m%dT%H%M%S%f}"
    )
    counts, *_ = run_concurrently(
        warehouse.spark,
        lambda: totals.first().asDict(),
        lambda: totals.write.json(f"{report_dir}/totals"),
        lambda: inventory.rows.write.json(f"{report_dir}/files"),
        lambda: rejections.write.json(f"{report_dir}/rejections"),
    )
    return Result(
        inventory.rows,
        _failed_file_findings(inventory.rows),
        {**counts, "report": report_dir},
    )


def stage_history(
    warehouse: Warehouse,
    run: Run,
    source: Source,
    dataset_version: str = HISTORY_VERSION,
    strict: bool = False,
) -> Result:
    """Stage valid rows and quarantine invalid ones. A failed file does not block other files.

    Restaging a file replaces its existing rows, even if it now has no valid rows; a file-level failure leaves them
    unchanged. In strict mode, any failed file or rejected row fails the run before anything is staged.
    """
    with tracked(warehouse, run, _STAGING_JOB, dataset_version) as counts:
        raw_files = load_raw_files(warehouse.spark, source, read_history_files)
        raw_rows = lines.ensure_source_hash(raw_files.rows)
        file_statuses = checkpoint_and_measure(
            _include_empty_files(history.get_file_statuses(raw_rows), raw_files),
            files_discovered=count("*"),
            files_processed=count_if(~expr(history.FILE_FAILED)),
            files_failed=count_if(expr(history.FILE_FAILED)),
        )
        validated_rows = history.validate_rows(
            history.filter_processable_files(raw_rows, file_statuses.lookup)
        )
        file_findings = _failed_file_findings(file_statuses.rows)
        if strict:
            raise_on_findings(
                file_findings.union(_first_rejection_findings(validated_rows))
            )
        bars = with_constants(
            lines.valid(validated_rows).withColumn("trade_year", year("trade_date")),
            price_basis="unknown",
            source_name="vendor_history",
            run_id=run.run_id,
            dataset_version=dataset_version,
            ingested_at=run.started_at,
        )
        table = warehouse.table("staged_history")
        processed_files = with_constants(
            file_statuses.rows.filter(~expr(history.FILE_FAILED)),
            dataset_version=dataset_version,
        )
        upsert_metrics, rejected_count, _ = run_concurrently(
            warehouse.spark,
            lambda: table.upsert(
                bars, processed_files, max_trade_date=F.max("trade_date")
            ),
            lambda: _quarantine(warehouse, run, validated_rows, dataset_version),
            lambda: record_findings(warehouse, run, _STAGING_JOB, file_findings),
        )
        counts.update(
            file_statuses.measures,
            valid_rows=upsert_metrics.pop("rows"),
            rejected_rows=rejected_count,
            **upsert_metrics,
        )
        return Result(table.read(), file_findings, counts)


def backfill_history(
    warehouse: Warehouse, run: Run, path: str, dataset_version: str = HISTORY_VERSION
) -> Result:
    """Stage a directory and return one outcome row per record (STAGED or REJECTED) and per failed file (FILE_FAILED)."""
    raw_files = read_history_files(warehouse.spark, path)
    is_current_run = col("run_id") == run.run_id
    staging_result = stage_history(warehouse, run, raw_files, dataset_version)
    failed_files = raw_files.files.join(
        staging_result.findings, col("source_file") == col("subject"), "left_semi"
    )
    rows_by_outcome = {
        "STAGED": staging_result.rows.filter(is_current_run),
        "REJECTED": warehouse.read("rejected_history").filter(is_current_run),
        "FILE_FAILED": with_constants(failed_files, line_number=lit(1).cast("long")),
    }
    outcomes = union_all(
        *[
            with_constants(df, outcome=outcome)
            for outcome, df in rows_by_outcome.items()
        ]
    )
    columns = (
        *history.LINE,
        "outcome",
        "trade_date",
        *history.NUMBER_CASTS,
        "source_hash",
    )
    return replace(staging_result, rows=outcomes.select(*columns))


def quarantine_history(
    warehouse: Warehouse,
    run: Run,
    source: Source,
    dataset_version: str = HISTORY_VERSION,
    strict: bool = False,
) -> Result:
    """Quarantine invalid rows without staging anything. In strict mode, fail on the first invalid row instead."""
    raw_rows = lines.ensure_source_hash(
        load_raw_rows(warehouse.spark, source, read_history_files)
    )
    validated_rows = history.validate_rows(history.filter_processable_files(raw_rows))
    if strict:
        raise_on_findings(_first_rejection_findings(validated_rows))
    counts = {
        "rejected_rows": _quarantine(warehouse, run, validated_rows, dataset_version)
    }
    return Result(
        warehouse.read("rejected_history").filter(col("run_id") == run.run_id),
        counts=counts,
    )


def build_adjusted_history(warehouse: Warehouse, source: Source) -> Result:
    """Overwrite ``adjusted_history`` with split- and dividend-adjusted vendor bars. Assumes the input is unadjusted."""
    raw_rows = load_raw_rows(warehouse.spark, source, read_history_files)
    adjusted_bars = adjust_for_corporate_actions(
        history.daily_bars(raw_rows, "close_price", "dividends", "stock_splits")
    )
    output_rows = adjusted_bars.withColumns(
        {"price_basis": lit(ADJUSTED_BASIS), "trade_year": year("trade_date")}
    )
    table = warehouse.table("adjusted_history")
    write_metrics = table.replace(output_rows)
    return Result(table.read(), counts={"rows_written": write_metrics["rows"]})


def _quarantine(
    warehouse: Warehouse, run: Run, validated_rows: DataFrame, dataset_version: str
) -> int:
    audit_values = {
        "run_id": run.run_id,
        "dataset_version": dataset_version,
        "rejected_at": run.started_at,
    }
    rejected_rows = compact_partitions(
        with_constants(lines.rejected(validated_rows), **audit_values)
    )
    return warehouse.table("rejected_history").upsert(rejected_rows)["rows"]


def _include_empty_files(file_statuses: DataFrame, raw_files: RawFiles) -> DataFrame:
    if raw_files.rowless is None:
        return file_statuses
    status_expr = "if(problem = 'NOT_CSV', 'BAD_NAME', problem) AS status"
    return union_all(
        file_statuses, raw_files.rowless.selectExpr("source_file", status_expr)
    )


def _failed_file_findings(file_statuses: DataFrame) -> DataFrame:
    return as_findings(
        file_statuses.filter(history.FILE_FAILED),
        "FAILED_FILE",
        col("source_file"),
        col("status"),
    )


def _first_rejection_findings(validated_rows: DataFrame) -> DataFrame:
    return lines.build_rejection_findings(
        lines.get_first_invalid_lines(lines.rejected(validated_rows), "source_file"),
        "source_file",
    )
