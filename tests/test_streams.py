"""Tests that streams match batch results regardless of micro-batch boundaries and resume from checkpoints."""

import shutil
from pathlib import Path

import pytest

from barloom.queries import streams_sql
from barloom.queries.common_sql import EXCHANGE_CTES, TRADES_CTES
from barloom.sources.datasets import stream_input
from barloom.sources.tables import Table
from barloom.streaming import monitoring, portfolio, prices
from barloom.streaming.sinks import SinkConfig
from tests import builders
from tests.builders import make_bar, day
from tests.support import (
    assert_same_rows,
    collect_records,
    run_sql,
    stopping_at,
    collect_tuples,
)

STREAMS = {
    "bars": (
        prices.ingest_exchange_rows,
        "exchange_rows",
        streams_sql.STREAM_EXCHANGE_INGEST,
    ),
    "latest": (
        prices.track_latest_prices,
        "daily_prices",
        streams_sql.STREAM_LATEST_PRICES,
    ),
    "signals": (
        prices.track_momentum_signals,
        "daily_prices",
        streams_sql.STREAM_MOMENTUM_SIGNALS,
    ),
    "positions": (
        portfolio.track_positions,
        "portfolio_trades",
        streams_sql.STREAM_PORTFOLIO_POSITIONS,
    ),
    "runs": (
        monitoring.track_run_lifecycles,
        "run_events",
        streams_sql.STREAM_RUN_LIFECYCLE,
    ),
    "metrics": (
        monitoring.track_metric_windows,
        "metric_events",
        streams_sql.STREAM_METRIC_WINDOWS,
    ),
}
QUARANTINES = {
    "bars": (
        "live_rejected_bars",
        f"WITH {EXCHANGE_CTES} SELECT source_file, line_number FROM equities WHERE NOT is_sound",
    ),
    "positions": (
        "live_rejected_trades",
        f"WITH {TRADES_CTES} SELECT source_file, line_number FROM trade_lines WHERE flaw > ''",
    ),
}


def delete_last_commits(warehouse) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(warehouse.path("stream_checkpoints")).glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, warehouse, odd_dir, tmp_path, name
):
    start_stream, dataset, sql = STREAMS[name]
    source_dir = tmp_path / f"{dataset}.parquet"
    source_dir.mkdir()
    *initial_files, last_file = sorted((odd_dir / source_dir.name).iterdir())
    for new_files in (initial_files, [last_file]):
        for path in new_files:
            shutil.copy(path, source_dir)
        delete_last_commits(warehouse)
        result_df = start_stream(
            SinkConfig(warehouse),
            stream_input(spark, str(tmp_path), dataset, files_per_batch=1),
        ).finish()
    assert_same_rows(
        collect_records(result_df.drop("trade_year")), run_sql(sql, odd_dir)
    )
    if name in QUARANTINES:
        quarantine_dir, malformed_rows_sql = QUARANTINES[name]
        quarantined_df = spark.read.parquet(warehouse.path(quarantine_dir)).select(
            "source_file", "line_number"
        )
        assert_same_rows(
            collect_records(quarantined_df), run_sql(malformed_rows_sql, odd_dir)
        )


def test_upserts_only_changed_signals_after_failed_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    def append_prices(*bars, **series) -> None:
        builders.prices(spark, *bars, **series).write.mode("append").parquet(
            str(tmp_path / "daily_prices.parquet")
        )

    def run_stream():
        return prices.track_momentum_signals(
            SinkConfig(warehouse), stream_input(spark, str(tmp_path), "daily_prices")
        ).finish()

    append_prices(REVISED=[100] * 25, STEADY=[100] * 25)
    run_stream()
    append_prices(
        make_bar("REVISED", day(4), 50),
        make_bar("STEADY", day(3), 50),
        make_bar("STEADY", day(4), 200),
    )
    with stopping_at("live_signals"):
        run_stream()
    original_upsert = Table.upsert
    upserted_counts = []
    monkeypatch.setattr(
        Table,
        "upsert",
        lambda table, df: upserted_counts.append(original_upsert(table, df)["rows"]),
    )
    assert collect_tuples(run_stream(), "symbol", "momentum_return") == [
        ("REVISED", 1),
        ("STEADY", 0),
    ]
    assert upserted_counts == [1]
