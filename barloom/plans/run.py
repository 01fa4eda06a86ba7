"""Run context, result type and helpers shared by all jobs."""

import os
import socket
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from barloom.errors import require
from barloom.functions.days import exchange_today
from barloom.operators.columns import with_constants
from barloom.operators.findings import raise_on_findings
from barloom.sources.csv_files import RawFiles
from barloom.sources.tables import compact_partitions
from barloom.sources.warehouse import Warehouse

Source = DataFrame | RawFiles | str
"""A raw DataFrame, already loaded files, or a path to CSV files."""

FileReader = Callable[[SparkSession, str], RawFiles]


@dataclass(frozen=True)
class Run:
    """Metadata for a single job execution."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    execution_date: date = field(default_factory=exchange_today)
    is_backfill: bool = False
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    process_id: str = field(
        default_factory=lambda: f"{socket.gethostname()}:{os.getpid()}"
    )

    def __post_init__(self) -> None:
        require(bool(self.run_id.strip()), "the run id must not be blank")
        require(self.started_at.tzinfo is not None, "the start time needs a time zone")


@dataclass(frozen=True)
class Result:
    """A job's output ``rows``, non-fatal ``findings`` and the ``counts`` collected during the run."""

    rows: DataFrame
    findings: DataFrame | None = None
    counts: Mapping[str, Any] = field(default_factory=dict)


def report(df: DataFrame, findings: DataFrame, strict: bool) -> Result:
    """Build the result of a read-only job. In strict mode, raise if there are any findings."""
    if strict:
        raise_on_findings(findings)
    return Result(df, findings)


def load_raw_files(
    spark: SparkSession, source: Source, read_files: FileReader
) -> RawFiles:
    """Resolve ``source`` to ``RawFiles``, for jobs that report unreadable files and continue."""
    if isinstance(source, DataFrame):
        return RawFiles(source)
    return read_files(spark, source) if isinstance(source, str) else source


def load_raw_files_strict(
    spark: SparkSession, source: Source, read_files: FileReader
) -> RawFiles:
    """Like ``load_raw_files``, but fail the job if any file is unreadable."""
    return load_raw_files(spark, source, read_files).refusing("UNREADABLE")


def load_raw_rows(
    spark: SparkSession, source: Source, read_files: FileReader
) -> DataFrame:
    """Return the rows loaded by ``load_raw_files_strict``."""
    return load_raw_files_strict(spark, source, read_files).rows


def record_findings(
    warehouse: Warehouse, run: Run, job_name: str, findings: DataFrame | None
) -> None:
    """Upsert a run's findings into the ``findings`` table."""
    if findings is not None:
        warehouse.table("findings").upsert(
            compact_partitions(
                with_constants(findings, job_name=job_name, run_id=run.run_id)
            )
        )


def quarantine_lines(
    warehouse: Warehouse,
    run: Run,
    job_name: str,
    rejected_df: DataFrame,
    file_path: Column,
) -> int:
    """Upsert rejected raw lines into the ``rejected_lines`` table and return the number written."""
    quarantine_df = with_constants(
        rejected_df.withColumn("source_file", file_path),
        job_name=job_name,
        run_id=run.run_id,
    )
    return warehouse.table("rejected_lines").upsert(compact_partitions(quarantine_df))[
        "rows"
    ]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that a small write does not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
