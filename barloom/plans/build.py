"""Table build steps shared by the bronze and silver jobs."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit

from barloom.errors import EmptyInputError
from barloom.ingest.headers import assert_no_header_drift
from barloom.operators.columns import enforce_schema, with_constants
from barloom.plans.config import BronzeConfig, JobConfig
from barloom.plans.gates import check_and_quarantine
from barloom.plans.run import Result, Run, record_findings
from barloom.plans.tracking import audited
from barloom.quality import actions
from barloom.quality.checks import UniqueCheck, checks_from_config
from barloom.sources.csv_files import RawFiles
from barloom.sources.layouts import LINEAGE
from barloom.sources.tables import Table
from barloom.sources.warehouse import Warehouse

COPIES = "copies"
"""Column holding the number of input rows per deduplicated row. Summing it avoids a separate count of the input."""


@dataclass(frozen=True)
class TableBuild:
    """An audited run that overwrites one table. Each step records its metrics in ``counts``."""

    warehouse: Warehouse
    run: Run
    config: JobConfig
    output: Table
    counts: dict[str, Any]

    def admit_files(
        self,
        raw_files: RawFiles,
        file_path: Column,
        expected_header: Iterable[str],
        config: BronzeConfig,
    ) -> None:
        """Enforce minimum file and row counts and, with ``strict_headers``, the expected header for every file.

        Files that produced no rows are recorded as findings.
        """
        record_findings(
            self.warehouse, self.run, config.job_name, raw_files.with_passed_over()
        )
        raw_df = (
            with_constants(raw_files.rows, row_count=1)
            if raw_files.files is None
            else raw_files.files.filter("problem IS NULL")
        )
        file_count, row_count = raw_df.agg(
            count_distinct(file_path), coalesce(F.sum("row_count"), lit(0))
        ).first()
        self.counts.update(
            files_read=file_count, rows_read=row_count, rows_after_filter=row_count
        )
        if file_count < config.min_files or row_count < config.min_rows:
            required_counts = f"{config.min_files} and {config.min_rows}"
            raise EmptyInputError(
                f"found {file_count} files and {row_count} rows, but need {required_counts}"
            )
        if config.strict_headers:
            assert_no_header_drift(raw_df, file_path, expected_header)

    def read(self, table_name: str, like: str) -> DataFrame:
        """Read an input table and drop its lineage columns."""
        return self.warehouse.read(table_name, like).drop(*LINEAGE.names)

    def checked(
        self, df: DataFrame, order: Sequence[str], dedup_key: Sequence[str] = ()
    ) -> DataFrame:
        """Run the configured quality checks and apply their actions: quarantine first, then fail or deduplicate.

        Deduplication keeps the first row per key by ``order`` and skips ``dedup_key``, which the job handles itself.
        If ``rows_read`` is unset, it is set to the row count of ``df``, reusing a full-table check's count if available.
        """
        checks = checks_from_config(self.config.checks)
        results = check_and_quarantine(
            self.warehouse, self.run, self.config.output_table, df, checks
        )
        self.counts.update(
            checks_run=len(results),
            checks_failed=sum(result.status == "FAIL" for result in results),
        )
        if "rows_read" not in self.counts:
            full_table_checks = {
                check.name for check in checks if check.covers_all_rows
            }
            row_counts = [
                result.row_count
                for result in results
                if result.check_name in full_table_checks
            ]
            self.counts["rows_read"] = row_counts[0] if row_counts else df.count()
        if self.config.enforce_checks:
            actions.raise_on_failure(results)
        unique_checks = [
            c
            for c in checks
            if isinstance(c, UniqueCheck) and set(c.columns) != set(dedup_key)
        ]
        return actions.apply_clean_actions(df, unique_checks, results, order)

    def publish(self, df: DataFrame) -> Result:
        """Add lineage columns, validate the schema and overwrite the table. Empty input leaves the table unchanged."""
        output_df = with_lineage(df, self.run, self.config)
        enforce_schema(
            output_df.drop(COPIES),
            self.output.layout.schema,
            what=self.config.output_table,
        )
        dedup_metrics = (
            {"rows_after_filter": coalesce(F.sum(COPIES), lit(0))}
            if COPIES in df.columns
            else {}
        )
        # Deduplication shuffles each year across all tasks, so repartition before writing.
        partitioned_df = (
            self.output.by_partition(output_df) if dedup_metrics else output_df
        )
        write_metrics = self.output.replace(
            partitioned_df, max_trade_date=F.max("trade_date"), **dedup_metrics
        )
        self.counts.update(rows_written=write_metrics.pop("rows"), **write_metrics)
        return Result(self.output.read(), counts=self.counts)


def with_lineage(df: DataFrame, run: Run, config: JobConfig) -> DataFrame:
    """Add lineage columns identifying the job and run that wrote each row."""
    return with_constants(
        df,
        loaded_at=run.started_at,
        execution_date=run.execution_date,
        run_id=run.run_id,
        job_name=config.job_name,
        process_id=run.process_id,
        job_version=config.job_version,
        is_backfill=run.is_backfill,
    )


@contextmanager
def table_build(
    warehouse: Warehouse, run: Run, config: JobConfig, like: str
) -> Iterator[TableBuild]:
    """Start an audited build using the layout of the standard table ``like``, whose name prefix gives the layer."""
    with audited(
        warehouse,
        run,
        config.job_name,
        config.output_table,
        layer=like.partition("_")[0],
    ) as counts:
        yield TableBuild(
            warehouse, run, config, warehouse.table(config.output_table, like), counts
        )
