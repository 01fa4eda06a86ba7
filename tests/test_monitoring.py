"""Tests for incremental control table updates and for job and feed health reports."""

import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from barloom.errors import ConfigError
from barloom.monitoring import refreshes, runs
from barloom.plans import control
from barloom.queries import monitoring_sql
from barloom.schemas import METRIC_EVENTS, RUN_EVENTS
from barloom.sources.datasets import create_local_df, read_input
from tests.builders import day
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    run_sql,
    settings,
    collect_tuples,
)

START = datetime(2024, 1, 1, tzinfo=UTC)


def make_run_event(spark, event_id: int, run_id: str, status: str, **values):
    timestamps = {"started_at": START, "written_at": START + timedelta(hours=event_id)}
    base_fields = {
        "event_id": event_id,
        "run_id": run_id,
        "job_name": "job",
        "status": status,
    }
    return create_local_df(spark, [{**base_fields, **timestamps, **values}], RUN_EVENTS)


def make_overlapping_batches(df, id_column: str) -> list:
    return [
        df.filter(f"{id_column} >= 100"),
        df.filter(f"{id_column} < 150"),
        df.filter(f"{id_column} < 30"),
    ]


def assert_table_matches_sql(df, sql: str, data_dir) -> None:
    expected = run_sql(sql, data_dir)
    assert_same_rows(collect_records(df.select(*expected[0])), expected)


def test_run_states_are_independent_of_event_batching(spark, warehouse, odd_dir):
    for batch_df in make_overlapping_batches(
        read_input(spark, str(odd_dir), "run_events"), "event_id"
    ):
        control.apply_run_events(warehouse, batch_df)
    assert_table_matches_sql(
        warehouse.read("run_states"), monitoring_sql.RUN_CURRENT_STATE, odd_dir
    )
    assert (
        control.find_run(warehouse, "hot").run_id == "hot"
        and control.find_run(warehouse, "HOT") is None
    )


def test_metrics_are_deduplicated_and_round_trip_with_any_job_name(
    spark, warehouse, odd_dir
):
    for batch_df in make_overlapping_batches(
        read_input(spark, str(odd_dir), "metric_events"), "metric_id"
    ):
        control.append_metrics(warehouse, batch_df)
    metrics_df = spark.read.parquet(warehouse.path("metrics")).drop("job_folder")
    assert not metrics_df.filter("length(job_name) >= 100").isEmpty()
    assert_table_matches_sql(metrics_df, monitoring_sql.METRIC_EVENT_APPEND, odd_dir)


def make_job_metrics(spark, num_jobs: int):
    base_fields = {
        "ts": START,
        "metric_name": "rows",
        "metric_type": "counter",
        "metric_value": 1.0,
    }
    events = [
        {
            **base_fields,
            "metric_id": n,
            "tags": [{"tag_key": "job", "tag_value": f"j{n}"}],
        }
        for n in range(num_jobs)
    ]
    return create_local_df(spark, events, METRIC_EVENTS)


def test_append_metrics_writes_one_file_per_job_using_multiple_tasks(spark, warehouse):
    control.append_metrics(warehouse, make_job_metrics(spark, 40))
    files = list(Path(warehouse.path("metrics")).glob("event_date=*/job_folder=*/*"))
    assert len(files) == len({file.parent for file in files}) == 40
    assert len({file.name.split("-")[1] for file in files}) > 1
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_listing_and_reading_many_job_partitions_uses_few_tasks(spark, warehouse):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_jobs = 40 + 2 * sc.defaultParallelism
    control.append_metrics(warehouse, make_job_metrics(spark, num_jobs))
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    metrics_df = warehouse.read("metrics")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_tuples(metrics_df, "metric_id", "job_name") == [
        (n, f"j{n}") for n in range(num_jobs)
    ]
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        <= 2 * sc.defaultParallelism
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4m",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        assert (
            warehouse.read("metrics").rdd.getNumPartitions()
            <= 2 * sc.defaultParallelism
        )
    assert re.search(
        r"PartitionFilters: .*event_date",
        get_physical_plan(metrics_df.filter("event_date = '2024-01-01'")),
    )


def test_corrupt_metrics_file_fails_checksum(spark, warehouse):
    control.append_metrics(warehouse, make_job_metrics(spark, 1))
    (file,) = Path(warehouse.path("metrics")).rglob("*.parquet")
    # Simulate corruption by changing one character of a stored value.
    file.write_bytes(file.read_bytes().replace(b"counter", b"mounter"))
    with pytest.raises(Exception, match="(?i)checksum"):
        warehouse.read("metrics").collect()


def test_high_water_mark_tracks_latest_success_and_rolls_back_when_revoked(
    spark, warehouse
):
    def update_high_water_mark(*event_args, **values):
        control.update_high_water_marks(
            warehouse, make_run_event(spark, *event_args, **values)
        )
        return control.high_water_mark(warehouse, "job")

    assert update_high_water_mark(1, "a", "COMPLETED", max_trade_date=day(9)) == day(9)
    assert update_high_water_mark(
        2, "b", "COMPLETED_WITH_WARNINGS", max_trade_date=day(3)
    ) == day(3)
    files = warehouse.read("job_state").inputFiles()
    assert update_high_water_mark(1, "a", "COMPLETED", max_trade_date=day(9)) == day(3)
    assert warehouse.read("job_state").inputFiles() == files
    assert update_high_water_mark(3, "b", "FAILED") == day(9)
    assert update_high_water_mark(4, "a", "FAILED") is None
    assert control.high_water_mark(warehouse, "unknown") is None


@pytest.mark.parametrize(
    ("rejected", "status"),
    [(10, "HEALTHY"), (11, "WARNING"), (30, "WARNING"), (31, "CRITICAL")],
)
def test_rejection_thresholds_are_exclusive_and_unknown_job_is_missing(
    spark, rejected, status
):
    states_df = make_run_event(
        spark, 1, "a", "COMPLETED", valid_rows=100 - rejected, rejected_rows=rejected
    )
    status_df = runs.quality_status(
        states_df,
        runs.RejectionLimits(Decimal("0.1"), Decimal("0.3")),
        ["job", "other"],
    )
    assert collect_tuples(status_df, "job_name", "status") == [
        ("job", status),
        ("other", "MISSING"),
    ]


def test_warning_threshold_cannot_exceed_critical_threshold():
    with pytest.raises(ConfigError):
        runs.RejectionLimits(warning=Decimal("0.5"))


def test_feed_health_applies_failure_threshold_and_reports_missing_feed(spark, odd_dir):
    single_failure_row = next(
        row
        for row in run_sql(monitoring_sql.REFRESH_HEALTH, odd_dir)
        if row["consecutive_failure_count"] == 1
    )
    health_df = refreshes.assess_feed_health(
        read_input(spark, str(odd_dir), "refresh_results"),
        1,
        [single_failure_row["feed"], "new"],
    )
    assert collect_tuples(health_df, "status") == [("CRITICAL",), ("MISSING",)]
