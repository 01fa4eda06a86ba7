"""Test helpers for comparing results and running the reference SQL."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from barloom.operators.checkpoints import BROADCAST_LIMIT_SETTING
from barloom.operators.ordered import LARGE_GROUP_SETTING
from barloom.schemas import INPUT_SCHEMAS
from barloom.sources.tables import Table

LARGE_DATA_SETTINGS = {
    LARGE_GROUP_SETTING: "0",
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


@contextmanager
def stopping_at(table_name: str) -> Iterator[None]:
    """Inject a failure on the first write to the named table and assert that the block raises."""
    original_write = Table._write

    def failing_write(table: Table, *args):
        if table.path.endswith("/" + table_name):
            raise SimulatedFailure(table_name)
        return original_write(table, *args)

    with patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match=table_name
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame and a function giving the number of passes over its rows across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows ``read`` from files and ``shuffled`` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    for stage in map(store.lastStageAttempt, stage_ids):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, data_dir: Path) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows as dicts."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
                )
        return _arrow_to_records(connection.sql(sql).to_arrow_table())


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return _arrow_to_records(df.toArrow())


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(record.values()) for record in collect_records(df.select(*columns or "*"))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _arrow_to_records(table: pa.Table) -> list[dict]:
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in record.items()
        }
        for record in table.to_pylist(maps_as_pydicts="strict")
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance because summation order affects rounding."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (value, expected_row[name])
            for name, value in actual_row.items()
            if not _values_match(value, expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_key(record: dict) -> list[str]:
    return [
        str(record[name])
        for name in sorted(record)
        if not isinstance(record[name], float | dict)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
