"""Data quality gates: job steps that emit check metrics, write quarantine records and can block data from loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, year

from barloom.functions.days import utc_date
from barloom.ingest import history
from barloom.operators.checkpoints import checkpoint, checkpoint_and_measure
from barloom.operators.columns import with_constants
from barloom.operators.findings import as_findings
from barloom.operators.keys import union_all
from barloom.plans.run import Result, Run, Source, load_raw_rows
from barloom.plans.tracking import MetricsCollector
from barloom.quality import actions, suites
from barloom.quality.checks import Check, UniqueCheck, checks_from_config
from barloom.quality.evaluation import evaluate_checks
from barloom.sources.csv_files import read_history_files
from barloom.sources.warehouse import Warehouse


def report_quality(
    warehouse: Warehouse,
    run: Run,
    dataset_name: str,
    df: DataFrame,
    checks: Sequence[Check],
) -> Result:
    """Run the checks and emit summary metrics without acting on the results."""
    results = checkpoint_and_measure(
        evaluate_checks(df, checks),
        checks_run=F.count("*"),
        checks_failed=count_if(col("status") == "FAIL"),
    )
    metrics = MetricsCollector(
        job="quality_report", table=dataset_name, run_id=run.run_id
    )
    for name, count in results.measures.items():
        metrics.emit("gauge", f"job.{name}", count)
    metrics.flush(warehouse)
    return Result(results.rows, counts=results.measures)


def check_and_quarantine(
    warehouse: Warehouse,
    run: Run,
    dataset_name: str,
    df: DataFrame,
    checks: Sequence[Check],
) -> list[Row]:
    """Run the checks, append a quarantine record for each check that requires one, and return one result per check."""
    if not checks:
        return []
    # Use a single query plan so each uniqueness check shares its scan and shuffle with its duplicate key sample.
    key_samples = [
        actions.sample_duplicate_keys(df, check)
        for check in checks
        if isinstance(check, UniqueCheck)
    ]
    results_and_samples = checkpoint(
        union_all(evaluate_checks(df, checks), *key_samples)
    )
    results = (
        results_and_samples.filter("status IS NOT NULL").drop("repeated_key").collect()
    )
    records = actions.quarantine_records(
        df, checks, results, results_and_samples.filter("status IS NULL")
    )
    if records is not None:
        quarantine_df = with_constants(
            records,
            run_id=run.run_id,
            dataset_name=dataset_name,
            created_at=run.started_at,
        )
        warehouse.table("quarantine_records").append(
            quarantine_df.withColumn("created_date", utc_date("created_at"))
        )
    return results


def gate_history_files(
    warehouse: Warehouse, source: Source, checks: Sequence[Check] | None = None
) -> Result:
    """Run the checks per vendor file and upsert rows from files with no blocking failures into ``gated_history``."""
    parsed_rows = history.typed_rows(
        load_raw_rows(warehouse.spark, source, read_history_files)
    )
    check_results = evaluate_checks(
        parsed_rows,
        checks or checks_from_config(suites.HISTORY_CHECKS),
        by=["source_file"],
    )
    results = checkpoint_and_measure(
        actions.with_block_flag(check_results, ["source_file"], "file_blocked")
    )
    accepted_rows = parsed_rows.join(
        results.lookup.filter("action = 'BLOCK'"), "source_file", "left_anti"
    )
    write_stats = warehouse.table("gated_history").upsert(
        accepted_rows.withColumn("trade_year", year("trade_date"))
    )
    blocking_failures = results.rows.filter("action = 'BLOCK'")
    findings = as_findings(
        blocking_failures, "BLOCKED_FILE", col("source_file"), col("check_name")
    )
    return Result(results.rows, findings, {"rows_written": write_stats["rows"]})
