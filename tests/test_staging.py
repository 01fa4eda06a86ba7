"""Tests for staging, uploads, corrections, incremental loads and the daily refresh. Malformed files are synthetic."""

import json
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from barloom.errors import AlreadyRecordedError, InvalidDataError
from barloom.monitoring.refreshes import assess_feed_health
from barloom.monitoring.runs import get_current_states
from barloom.plans import canonical_prices, vendor_history
from barloom.plans.folder_sync import sync_exchange_folder
from barloom.plans.incremental import load_new_exchange_files
from barloom.plans.refresh import run_daily_refresh
from barloom.plans.run import Run
from barloom.prices.closes import PriceDataset
from barloom.quality.invariants import count_violations
from barloom.queries.loading_sql import EXCHANGE_STAGING
from barloom.sources.datasets import read_input
from tests.builders import (
    EXCHANGE_HEADER,
    HISTORY_HEADER,
    UPLOAD_HEADER,
    day,
    make_exchange_line,
    make_history_line,
    prices,
    make_upload_line,
    write_csv,
)
from tests.support import (
    assert_same_rows,
    collect_records,
    run_sql,
    stopping_at,
    collect_tuples,
)


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "in"


@pytest.fixture
def vendor_files(inbox) -> str:
    write_csv(
        inbox / "A.NS.csv.gz",
        HISTORY_HEADER,
        make_history_line("2020-01-01"),
        make_history_line("2020-01-02", high=99),
    )
    write_csv(inbox / "B.NS.csv.gz", HISTORY_HEADER, make_history_line("2021-01-01"))
    write_csv(inbox / "C.NS.csv.gz", "Date,Price", "2020-01-01,1")
    (inbox / "D.NS.csv.gz").write_text("not an archive")
    return str(inbox)


def write_session_file(
    inbox: Path, name: str, trade_date: str, **closes: object
) -> Path:
    lines = [
        make_exchange_line(symbol, trade_date, close)
        for symbol, close in closes.items()
    ]
    return write_csv(inbox / "feed" / f"{name}.csv.gz", EXCHANGE_HEADER, *lines)


def test_history_staging_skips_malformed_files_and_replaces_restaged_files(
    warehouse, inbox, vendor_files
):
    counts = vendor_history.stage_history(warehouse, Run("first"), vendor_files).counts
    assert (
        counts.items()
        >= {
            "files_discovered": 4,
            "files_failed": 2,
            "valid_rows": 2,
            "rejected_rows": 1,
        }.items()
    )
    assert collect_tuples(warehouse.read("findings"), "detail") == [
        ("BAD_HEADER",),
        ("UNREADABLE",),
    ]
    assert collect_tuples(warehouse.read("run_events"), "status") == [
        ("COMPLETED_WITH_WARNINGS",),
        ("RUNNING",),
    ]
    rejected_row = warehouse.read("rejected_history").first()
    assert (rejected_row.run_id, rejected_row.line_number, rejected_row.reason) == (
        "first",
        3,
        "HIGH_TOO_LOW",
    )
    assert json.loads(rejected_row.raw_row_json)["high_price"] == "99"

    updated_path = write_csv(
        inbox / "A.NS.csv.gz", HISTORY_HEADER, make_history_line("2022-01-01")
    )
    staged_df = vendor_history.stage_history(
        warehouse, Run("second"), str(updated_path)
    ).rows
    assert collect_tuples(staged_df, "symbol", "trade_year", "run_id") == [
        ("A", 2022, "second"),
        ("B", 2021, "first"),
    ]
    assert (
        staged_df.filter("length(source_hash) = 64").count() == 2
        and warehouse.prices().isEmpty()
    )

    write_csv(updated_path, HISTORY_HEADER, make_history_line("2022-01-01", high=99))
    assert collect_tuples(
        vendor_history.stage_history(warehouse, Run("third"), str(updated_path)).rows,
        "symbol",
    ) == [("B",)]


@pytest.mark.parametrize(
    "job", [vendor_history.stage_history, vendor_history.quarantine_history]
)
def test_strict_history_jobs_report_first_rejected_line(warehouse, vendor_files, job):
    with pytest.raises(InvalidDataError, match="A.NS.csv.gz: line 3: HIGH_TOO_LOW"):
        job(warehouse, Run(), f"{vendor_files}/[AB]*", strict=True)
    assert warehouse.read("staged_history").isEmpty()


def test_file_inventory_writes_json_report(spark, warehouse, vendor_files):
    report_path = vendor_history.build_file_inventory(
        warehouse, Run(), vendor_files
    ).counts["report"]
    totals = spark.read.json(f"{report_path}/totals").first()
    assert (
        totals.files_discovered,
        totals.files_with_rejects,
        totals.last_trade_date,
    ) == (4, 1, "2021-01-01")
    assert spark.read.json(f"{report_path}/files").count() == 4
    assert collect_tuples(
        spark.read.json(f"{report_path}/rejections"), "source_file", "line_number"
    ) == [("A.NS.csv.gz", 3)]


def test_exchange_staging_resolves_duplicates_and_conflicts_across_runs(
    warehouse, inbox
):
    def stage_file(name: str, trade_date: str = "01-Jan-2024", **closes: object) -> str:
        path = write_session_file(inbox, name, trade_date, **closes)
        return (
            canonical_prices.stage_exchange(warehouse, Run(), str(path))
            .rows.first()
            .outcome
        )

    def get_stored_rows() -> list[tuple]:
        return collect_tuples(warehouse.prices(), "source_file", "symbol", "trade_date")

    assert stage_file("m", A=10, B=20) == "STAGED"
    assert stage_file("n", B="20.00", A=10) == "DUPLICATE"
    assert stage_file("o", A=11) == "CONFLICT"
    assert stage_file("a", A=12) == "STAGED" and get_stored_rows() == [
        ("a.csv.gz", "A", day(0))
    ]
    assert stage_file("a", "02-Jan-2024", C=12) == "STAGED" and get_stored_rows() == [
        ("a.csv.gz", "C", day(1))
    ]


def test_incremental_staging_matches_full_load(spark, warehouse, odd_dir):
    raw_df = read_input(spark, str(odd_dir), "exchange_rows")
    is_before_cutoff = col("received_at") < datetime(2023, 12, 1, tzinfo=UTC)
    for batch_df in (raw_df.filter(is_before_cutoff), raw_df.filter(~is_before_cutoff)):
        canonical_prices.stage_exchange(warehouse, Run(), batch_df)
    expected = run_sql(EXCHANGE_STAGING, odd_dir)
    assert_same_rows(
        collect_records(warehouse.read("staged_prices").select(*expected[0])), expected
    )


def test_staging_skips_unchanged_files_and_isolates_dataset_versions(warehouse, inbox):
    source_path = str(write_session_file(inbox, "a", "01-Jan-2024", A=10))
    for run_id, version in enumerate(("one", "one", "two")):
        canonical_prices.stage_exchange(
            warehouse, Run(str(run_id)), source_path, PriceDataset(version=version)
        )
    assert collect_tuples(warehouse.prices(), "dataset_version", "run_id") == [
        ("one", "0"),
        ("two", "2"),
    ]


def corrupt_file_preserving_metadata(path: Path) -> None:
    """Corrupt a file while preserving its size and timestamps, so tests can detect whether it is read again."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_refresh_reads_only_new_files_but_counts_all_files(warehouse, inbox):
    existing_paths = [
        write_session_file(inbox, name, "01-Jan-2024", A=10, B=20) for name in "ab"
    ]
    run_daily_refresh(warehouse, Run(), str(inbox), day(0))
    for path in existing_paths:
        corrupt_file_preserving_metadata(path)
    write_session_file(inbox, "c", "02-Jan-2024", A=11)
    second_refresh = run_daily_refresh(warehouse, Run(), str(inbox), day(1))
    assert (
        second_refresh.counts["files_opened"] == 1 and warehouse.prices().count() == 3
    )
    summary_columns = (
        "files_discovered",
        "duplicate_files_skipped",
        "valid_rows",
        "status",
    )
    assert collect_tuples(second_refresh.rows, *summary_columns) == [
        (3, 1, 3, "COMPLETED")
    ]


def test_corrupted_staged_file_retains_prices_unless_unchanged_duplicate_replaces_it(
    warehouse, inbox
):
    staged_paths = [
        write_session_file(inbox, "a", "01-Jan-2024", A=10),
        write_session_file(inbox, "c", "02-Jan-2024", A=11),
    ]
    write_session_file(inbox, "b", "01-Jan-2024", A=10)
    canonical_prices.stage_exchange(warehouse, Run(), str(inbox))
    for path in staged_paths:
        path.write_text("not an archive")
    assert (
        canonical_prices.stage_exchange(warehouse, Run(), str(inbox)).counts[
            "files_failed"
        ]
        == 2
    )
    assert collect_tuples(warehouse.prices(), "source_file", "close_price") == [
        ("b.csv.gz", 10),
        ("c.csv.gz", 11),
    ]


def test_folder_sync_reloads_only_changed_files_and_recovers_from_failure(
    warehouse, inbox
):
    def run_sync() -> list[tuple]:
        file_states_df = sync_exchange_folder(warehouse, Run(), str(inbox)).rows
        return collect_tuples(
            file_states_df, "source_file", "file_state", "rows_loaded"
        )

    unchanged_path, _ = (
        write_session_file(inbox, name, "01-Jan-2024", A=10, B=20) for name in "ab"
    )
    with stopping_at("synced_files"):
        run_sync()
    assert run_sync() == [("a.csv.gz", "NEW", 2), ("b.csv.gz", "NEW", 2)]
    corrupt_file_preserving_metadata(unchanged_path)
    write_session_file(inbox, "b", "29-Dec-2023", C=30)
    write_csv(inbox / "feed" / "readme.txt", "hello")
    assert run_sync() == [
        ("a.csv.gz", "UNCHANGED", 0),
        ("b.csv.gz", "CHANGED", 1),
        ("readme.txt", "IGNORED", 0),
    ]
    assert collect_tuples(
        warehouse.read("synced_exchange"), "symbol", "trade_year"
    ) == [("A", 2024), ("B", 2024), ("C", 2023)]


def test_failed_refresh_is_recorded_and_retry_does_not_duplicate_prices(
    warehouse, inbox
):
    write_session_file(inbox, "a", "01-Jan-2024", A=10, B=20)
    (inbox / "feed" / "b.csv.gz").write_text("not an archive")
    with stopping_at("staged_sessions"):
        run_daily_refresh(warehouse, Run("crashed"), str(inbox), day(3))
    with pytest.raises(AlreadyRecordedError):
        run_daily_refresh(warehouse, Run("crashed"), str(inbox), day(3))
    run_daily_refresh(warehouse, Run("repeated"), str(inbox), day(3))
    run_daily_refresh(warehouse, Run("stale"), str(inbox), day(4))
    assert collect_tuples(warehouse.prices(), "symbol") == [("A",), ("B",)]
    audit_tables = {
        name: warehouse.read(name) for name in ("refresh_results", "run_events")
    }
    assert collect_tuples(
        audit_tables["refresh_results"], "run_id", "status", "freshness_status"
    ) == [
        ("crashed", "FAILED", "MISSING"),
        ("repeated", "COMPLETED_WITH_WARNINGS", "FRESH"),
        ("stale", "FAILED", "STALE"),
    ]
    assert collect_tuples(
        get_current_states(audit_tables["run_events"]), "run_id", "status"
    )[0] == ("crashed", "FAILED")
    assert (
        assess_feed_health(audit_tables["refresh_results"], feeds=["feed"])
        .first()
        .status
        == "WARNING"
    )
    assert count_violations(audit_tables).filter("violation_count > 0").isEmpty()


def test_uploads_load_atomically_and_upsert_by_file_name(warehouse, inbox):
    write_csv(
        inbox / "a.csv",
        UPLOAD_HEADER,
        make_upload_line("a", day(0)),
        make_upload_line("a", day(1)),
    )
    write_csv(inbox / "b.csv", UPLOAD_HEADER, make_upload_line("B", day(0)))
    write_csv(
        inbox / "c.csv",
        UPLOAD_HEADER,
        make_upload_line("C", day(0)),
        make_upload_line(" c", day(0)),
        make_upload_line("C", "?"),
    )
    with pytest.raises(InvalidDataError, match="c.csv"):
        canonical_prices.load_uploads(warehouse, Run(), str(inbox), strict=True)
    assert warehouse.prices().isEmpty()
    result = canonical_prices.load_uploads(warehouse, Run(), str(inbox))
    assert collect_tuples(result.findings) == [
        ("REFUSED_FILE", "c.csv", "line 3: DUPLICATE_KEY")
    ]
    canonical_prices.load_uploads(
        warehouse,
        Run(),
        str(write_csv(inbox / "a.csv", UPLOAD_HEADER, make_upload_line("A", day(5)))),
    )
    assert collect_tuples(warehouse.prices(), "symbol", "trade_date") == [
        ("A", day(5)),
        ("B", day(0)),
    ]


def test_publish_corrections_is_idempotent(spark, warehouse, inbox):
    lines = [
        make_upload_line("A", day(1), 50),
        make_upload_line("A", day(2), 60),
        make_upload_line("A", day(0), -1),
    ]
    args = (
        Run(),
        prices(spark, A=[10, 20]),
        str(write_csv(inbox / "fix.csv", UPLOAD_HEADER, *lines)),
        "eod-v1",
        "v2",
    )
    with stopping_at("corrected_prices"):
        canonical_prices.publish_corrections(warehouse, *args)
    for _ in range(2):
        published_df = canonical_prices.publish_corrections(warehouse, *args).rows
        assert collect_tuples(published_df, "close_price", "change_type") == [
            (10, "KEPT"),
            (50, "REPLACED"),
            (60, "INSERTED"),
        ]
    assert collect_tuples(
        warehouse.read("rejected_lines"), "source_file", "line_number"
    ) == [("fix.csv", 4)]


def test_incremental_load_handles_late_arriving_files_and_recovers_from_failure(
    warehouse, inbox
):
    def simulate_file_arrival(
        received_date: date, *file_args: str, **closes: object
    ) -> None:
        mtime = datetime(
            received_date.year, received_date.month, received_date.day, tzinfo=UTC
        ).timestamp()
        os.utime(write_session_file(inbox, *file_args, **closes), (mtime, mtime))

    simulate_file_arrival(day(1), "a", "02-Jan-2024", A=10, B=20)
    load_new_exchange_files(warehouse, Run(), str(inbox), 1)
    simulate_file_arrival(day(5), "resent", "02-Jan-2024", A=11, C="-")
    simulate_file_arrival(day(6), "late", "29-Dec-2023", A=9)
    with stopping_at("arrival_marks"):
        load_new_exchange_files(warehouse, Run(), str(inbox), 2)
    assert (
        load_new_exchange_files(warehouse, Run(), str(inbox), 2).counts["rows_written"]
        == 2
    )
    noop_result = load_new_exchange_files(warehouse, Run(), str(inbox), 3)
    assert noop_result.counts["rows_written"] == 0
    assert collect_tuples(noop_result.rows, "close_price", "first_run", "last_run") == [
        (9, 2, 2),
        (11, 1, 2),
        (20, 1, 1),
    ]
    assert collect_tuples(
        warehouse.read("rejected_lines"), "source_file", "reason"
    ) == [("feed/resent.csv.gz", "BAD_NUMBER")]
