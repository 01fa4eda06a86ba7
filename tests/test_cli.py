"""End-to-end tests for the CLI."""

from datetime import timedelta

import pytest

from barloom import cli
from tests.builders import (
    EXCHANGE_HEADER,
    FIRST_DAY,
    HISTORY_HEADER,
    TRADE_HEADER,
    UPLOAD_HEADER,
    day,
    make_exchange_line,
    make_history_line,
    make_upload_line,
    write_csv,
)


@pytest.fixture
def run(spark, warehouse, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args: object, exit_code: int = 0) -> str:
        assert cli.main([*map(str, args), "--warehouse", warehouse.root]) == exit_code
        captured = capsys.readouterr()
        return (captured.out + captured.err).replace(" ", "")

    return run_command


def test_price_upload_to_recommendation_and_ranking_evaluation(run, tmp_path):
    lines = [
        make_upload_line(symbol, day(n), 100 + slope * n)
        for symbol, slope in (("UP", 1), ("DOWN", -1))
        for n in range(41)
    ]
    assert "rows_written:82" in run(
        "load-uploads", write_csv(tmp_path / "prices.csv", UPLOAD_HEADER, *lines)
    )
    assert "DOWN" not in run("prices", "--symbols", "up")
    assert "|82|2|" in run("price-coverage")
    assert "|FRESH|" in run("price-freshness", "--as-of", day(43))
    assert "|MISSING|" in run(
        "price-freshness", "--dataset-version", "other", exit_code=2
    )

    signal_args = ("--as-of", day(20), "--run-id", "r")
    outcome_args = ("--as-of", day(40))
    assert "|0.20000000|1.00000000|BUY|" in run("recommend", "me", "up", *signal_args)
    assert "recorded:2" in run(
        "recommend", "me", "up", "down", "--record", *signal_args
    )
    assert "recorded:2" in run("evaluate-recommendations", *outcome_args)
    assert "|SELL|1|-0.25|1|1|1.0|" in run("recommendation-summary")

    assert "|1|DOWN|" in run(
        "rank",
        "--allowlist",
        write_csv(tmp_path / "list.csv", "symbol", "down"),
        *signal_args
    )
    assert "|LOWEST|1|" in run("rank", "--extremes", 1, *signal_args)
    run("record-rankings", *signal_args)
    assert "nothing" in run("evaluate-rankings", "--ids", "nothing", exit_code=1)
    assert "completed:2" in run(
        "evaluate-rankings",
        "--ids",
        "baseline_momentum:v1:MAIN:2024-01-21:r",
        *outcome_args
    )
    assert "|BOTTOM|2|2|-0.25|" in run("ranking-summary", "--bucket-size", 1)
    assert "|2|MAIN|DOWN|" in run(
        "ranking-outcomes", "baseline_momentum:v1:MAIN:2024-01-21:r"
    )
    assert "DOWN" not in run("ranking-outcomes", "nothing")
    assert "|DOWN|SELL|1|" in run("backtest", "--summary")
    assert "|market|2024-01-21|2|" in run(
        "backtest-rankings", day(0), day(20), "--bucket-size", 1, *outcome_args
    )
    assert "|recommendations|score_range|2|0|" in run("audit-ledgers")

    trades_path = write_csv(
        tmp_path / "book.csv", TRADE_HEADER, "t1,me,up,2024-01-01,BUY,6,100,0"
    )
    assert "|VALUED|840.0|" in run("value", trades_path, *outcome_args)
    assert "STALE_PRICE" in run(
        "value", trades_path, "--strict", "--as-of", day(60), exit_code=1
    )


def test_raw_file_ingestion_to_tables_and_health_reports(run, tmp_path):
    history_path = write_csv(
        tmp_path / "A.NS.csv.gz", HISTORY_HEADER, make_history_line("2020-01-01")
    )
    exchange_path = write_csv(
        tmp_path / "feed" / "day.csv.gz",
        EXCHANGE_HEADER,
        make_exchange_line("A", "01-Jan-2024"),
    )
    assert "|equity_merge|2|2|2|2024-01-01|" in run(
        "rebuild", history_path, exchange_path
    )
    assert "|A|2|" in run(
        "sql", "SELECT symbol, count(*) FROM silver_equity GROUP BY symbol"
    )
    run("create-tables", "--database", "from_the_command_line")
    assert "|2|" in run(
        "sql", "SELECT count(*) FROM from_the_command_line.silver_equity"
    )
    assert "|COMPLETED|" in run(
        "daily-refresh", exchange_path, "--as-of", FIRST_DAY, "--run-id", "monday"
    )
    assert "|STALE|" in run(
        "daily-refresh", exchange_path, "--as-of", FIRST_DAY + timedelta(9), exit_code=2
    )
    assert "|COMPLETED|" in run("run-status", "--ids", "monday")
    assert "|stage_exchange|" in run("update-run-state")
    assert "|HEALTHY|" in run("run-quality", "--jobs", "stage_exchange")
    assert "|FAILED|" in run("refresh-status")
    assert "|feed|2|1|0|1|0.5|" in run("refresh-summary")
    assert "|CRITICAL|" in run("refresh-health", "--failure-limit", 1, exit_code=2)


def test_empty_warehouse_reports_zero_coverage_and_missing_prices(run):
    assert "|MAIN|eod-v1|0|0|NULL|NULL|0|" in run("price-coverage")
    assert "|MISSING|" in run("price-freshness", exit_code=2)


def test_lists_and_runs_predefined_queries_by_name(run, data_root):
    assert "|refresh_health|Eachfeed" in run("queries", "--show", 100)
    assert "consecutive_failure_count" in run(
        "query", "refresh_health", data_root / "sf0.001"
    )
    assert "unknownquery" in run("query", "nothing", data_root / "sf0.001", exit_code=1)


def test_data_dir_reads_parquet_instead_of_warehouse_tables(
    run, spark, data_root, tmp_path
):
    run(
        "price-coverage",
        "--data-dir",
        data_root / "sf0.001",
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
