"""End-to-end tests for the bronze and silver jobs, from source files to audited tables."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit

from barloom.errors import ConfigError, EmptyInputError, QualityGateError, SchemaError
from barloom.operators.checkpoints import checkpoint, checkpoint_to_parquet
from barloom.plans import lakehouse
from barloom.plans.config import DEFAULTS, LakehouseConfig
from barloom.plans.control import high_water_mark
from barloom.plans.gates import check_and_quarantine
from barloom.plans.run import Run
from barloom.plans.tracking import get_latest_audits
from barloom.quality.checks import checks_from_config, uniqueness
from barloom.sources.csv_files import read_exchange_files, read_history_files
from tests.builders import (
    EXCHANGE_HEADER,
    HISTORY_HEADER,
    make_exchange_line,
    make_df,
    make_history_line,
    write_csv,
)
from tests.support import with_read_counter, counting_work, stopping_at, collect_tuples


@pytest.fixture(scope="module")
def vendor(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("vendor")
    write_csv(
        folder / "ABC.NS.csv.gz",
        HISTORY_HEADER,
        make_history_line("2022-12-30"),
        make_history_line("2023-10-30", 77),
    )
    write_csv(
        folder / "XYZ.NS.csv.gz",
        HISTORY_HEADER + ",Capital Gains",
        make_history_line("2023-10-27") + ",0",
    )
    return checkpoint(read_history_files(spark, str(folder)).rows)


@pytest.fixture(scope="module")
def official(spark, tmp_path_factory):
    lines = [
        make_exchange_line("ABC", "27-Oct-2023"),
        make_exchange_line("ABC", "30-Oct-2023", 101),
        make_exchange_line("ABC", "30-Oct-2023", 102),
        make_exchange_line("ABC", "30-Oct-2023", series="BE"),
        make_exchange_line("XYZ", "02-Jan-2024"),
    ]
    path = write_csv(
        tmp_path_factory.mktemp("feed") / "days.csv.gz", EXCHANGE_HEADER, *lines
    )
    return checkpoint(read_exchange_files(spark, str(path)).rows)


def test_bronze_load_records_lineage_audit_high_water_mark_and_metrics(
    warehouse, tmp_path
):
    source = str(
        write_csv(
            tmp_path / "abc.NS.csv.gz",
            HISTORY_HEADER,
            make_history_line("2022-12-30"),
            "never,-",
        )
    )
    lakehouse.load_bronze_history(warehouse, Run("first"), source)
    bronze_df = lakehouse.load_bronze_history(
        warehouse, Run("second", date(2024, 5, 1), is_backfill=True), source
    ).rows
    assert collect_tuples(
        bronze_df,
        "trade_year",
        "symbol",
        "run_id",
        "job_name",
        "execution_date",
        "is_backfill",
    ) == [
        (year, "ABC.NS", "second", "bronze_history", date(2024, 5, 1), True)
        for year in (None, 2022)
    ]
    audit_df = warehouse.read("job_audit").filter("run_id = 'second'")
    assert collect_tuples(audit_df, "status", "rows_written") == [
        ("STARTED", None),
        ("SUCCESS", 2),
    ]
    assert collect_tuples(
        warehouse.read("job_state"), "last_run_id", "high_water_mark"
    ) == [("second", date(2022, 12, 30))]
    metrics = dict(
        collect_tuples(
            warehouse.read("metrics").filter("layer = 'bronze'"),
            "metric_name",
            "metric_value",
        )
    )
    assert metrics["job.rows_written"] == 2 and metrics["job.run.duration_ms"] > 0


@pytest.mark.parametrize(
    ("change", "error", "message"),
    [
        ({"min_files": 3}, EmptyInputError, "2 files"),
        ({"strict_headers": True}, SchemaError, "capital_gains"),
        ({"static_columns": {"exchange": "MAIN"}}, SchemaError, "data_src"),
        (
            {
                "checks": [
                    {"check": "value_range", "column": "close_price", "above": 80}
                ]
            },
            QualityGateError,
            "1 of 3",
        ),
    ],
)
def test_rejected_load_is_audited_and_writes_no_data(
    warehouse, vendor, change, error, message
):
    with pytest.raises(error, match=message):
        lakehouse.load_bronze_history(
            warehouse, Run(), vendor, replace(DEFAULTS.bronze_history, **change)
        )
    audit_entry = get_latest_audits(warehouse).first()
    assert audit_entry.status == "FAILED" and message in audit_entry.error_message
    assert (
        warehouse.read("metrics").filter("metric_name = 'job.run.failed'").count() == 1
    )
    assert (
        warehouse.read("bronze_history").isEmpty()
        and high_water_mark(warehouse, "bronze_history") is None
    )


def test_load_fails_on_empty_directory(warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    with pytest.raises(EmptyInputError):
        lakehouse.load_bronze_exchange(warehouse, Run(), str(tmp_path / "in"))


def test_silver_is_unchanged_after_failed_check_or_empty_result(warehouse, vendor):
    bronze_df = lakehouse.transform_bronze_history(vendor)
    lakehouse.build_silver_history(
        warehouse.reading(bronze_history=bronze_df), Run("good")
    )
    with pytest.raises(QualityGateError, match="uniqueness"):
        lakehouse.build_silver_history(
            warehouse.reading(bronze_history=bronze_df.union(bronze_df)), Run("doubled")
        )
    lakehouse.build_silver_history(
        warehouse.reading(bronze_history=bronze_df.filter("close_price = 77")),
        Run("too late"),
    )
    assert collect_tuples(warehouse.read("silver_history"), "run_id") == [("good",)] * 2
    assert collect_tuples(warehouse.read("job_state"), "last_run_id") == [("good",)]
    quarantined = collect_tuples(
        warehouse.read("quarantine_records"),
        "run_id",
        "dq_action",
        "row_count",
        "sample_count",
    )
    assert quarantined == [("doubled", "BLOCK", 6, 5)]


def test_empty_input_is_audited_as_failed_load(warehouse, vendor):
    with pytest.raises(EmptyInputError):
        lakehouse.load_bronze_history(warehouse, Run(), vendor.limit(0))
    assert get_latest_audits(warehouse).first().status == "FAILED"


def test_silver_build_reads_input_three_times_and_writes_one_file_per_small_partition(
    warehouse, vendor
):
    exploded_df = lakehouse.transform_bronze_history(vendor).withColumn(
        "symbol", explode(lit(list("ABCDEFGHIJ")))
    )
    bronze_df, get_read_count = with_read_counter(exploded_df.repartition(4))
    assert (
        lakehouse.build_silver_history(
            warehouse.reading(bronze_history=bronze_df), Run()
        ).counts["rows_read"]
        == 30
    )
    assert (
        get_read_count() == 3
        and len(list(Path(warehouse.path("silver_history")).glob("*/*.parquet"))) == 2
    )


def test_duplicate_keys_are_counted_and_selected_for_sampling_in_one_pass(
    spark, warehouse
):
    data = [(None, 1), (None, 2), ("A", 3), ("B", 3), ("C", 3)]
    df = checkpoint_to_parquet(make_df(spark, "symbol string, line int", data))
    checks = [*uniqueness(["symbol"], "symbols"), *uniqueness(["line"], "lines")]
    with counting_work(spark) as task_metrics:
        results = check_and_quarantine(warehouse, Run(), "listed", df, checks)
    assert {result.check_name: result.invalid_count for result in results} == {
        "symbols": 1,
        "lines": 2,
    }
    assert task_metrics["read"] == 2 * len(checks) * len(data)
    samples = collect_tuples(
        warehouse.read("quarantine_records"), "check_name", "sample_rows"
    )
    samples_by_check = {
        name: [tuple(json.loads(row).values()) for row in sorted(json_rows)]
        for name, json_rows in samples
    }
    assert samples_by_check == {"symbols": data[:2], "lines": data[2:]}


def test_merge_counts_existing_silver_rows_after_empty_build(
    warehouse, vendor, official
):
    lakehouse.build_silver_history(
        warehouse.reading(bronze_history=lakehouse.transform_bronze_history(vendor)),
        Run(),
    )
    audit_df = lakehouse.rebuild(warehouse, Run(), vendor.limit(0), official).rows
    assert collect_tuples(
        audit_df.filter("job_name = 'equity_merge'"), "rows_read", "rows_written"
    ) == [(5, 4)]


def test_interrupted_rebuild_produces_correct_tables_on_retry(
    warehouse, vendor, official
):
    run = Run()
    with stopping_at("silver_exchange"):
        lakehouse.rebuild(warehouse, run, vendor, official)
    assert (
        warehouse.read("silver_equity").isEmpty()
        and high_water_mark(warehouse, "silver_exchange") is None
    )
    assert collect_tuples(lakehouse.rebuild(warehouse, run, vendor, official).rows) == [
        ("bronze_exchange", 5, 5, 5, date(2024, 1, 2)),
        ("bronze_history", 3, 3, 3, date(2023, 10, 30)),
        ("equity_merge", 5, 4, 4, date(2024, 1, 2)),
        ("silver_exchange", 5, 4, 3, date(2024, 1, 2)),
        ("silver_history", 3, 2, 2, date(2023, 10, 27)),
    ]
    assert collect_tuples(
        warehouse.read("silver_equity"),
        "symbol",
        "trade_date",
        "close_price",
        "data_src",
        "job_name",
    ) == [
        ("ABC", date(2022, 12, 30), 100, "history", "equity_merge"),
        ("ABC", date(2023, 10, 30), 101, "daily", "equity_merge"),
        ("XYZ", date(2023, 10, 27), 100, "history", "equity_merge"),
        ("XYZ", date(2024, 1, 2), 100, "daily", "equity_merge"),
    ]


def test_config_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "jobs.toml"
    path.write_text('[silver_history]\ninput_table = "other"\ncutover = 2020-01-01\n')
    config = LakehouseConfig.from_toml(str(path))
    expected_job_config = replace(
        DEFAULTS.silver_history, input_table="other", cutover=date(2020, 1, 1)
    )
    assert config == replace(DEFAULTS, silver_history=expected_job_config)
    path.write_text("[silver_history]\ncutoff = 2020-01-01\n")
    with pytest.raises(ConfigError, match="cutoff"):
        LakehouseConfig.from_toml(str(path))


def test_example_config_is_valid():
    config = LakehouseConfig.from_toml(
        str(Path(__file__).parents[1] / "examples" / "lakehouse.toml")
    )
    check_names = [
        check.name for check in checks_from_config(config.silver_exchange.checks)
    ]
    assert check_names == [
        "not_null:symbol",
        "not_null:trade_date",
        "delivery_share",
        "uniqueness",
    ]
