"""Tests for the physical plan properties that determine how expensive queries scale."""

import re

import pytest

from barloom.ingest.trades import deduplicate_trades
from barloom.operators import ordered
from barloom.plans import reports
from barloom.prices import point_in_time
from barloom.queries import momentum, monitoring, portfolio, prices, validation
from barloom.sources.datasets import read_input
from tests.builders import make_trade_rows
from tests.support import (
    LARGE_DATA_SETTINGS,
    with_read_counter,
    get_physical_plan,
    settings,
)


@pytest.fixture
def plan(spark, data_root):
    return lambda query: get_physical_plan(query(spark, str(data_root / "sf0.001")))


def test_backtest_prunes_columns_and_pushes_down_filters(plan):
    plan_text = plan(momentum.momentum_backtest)
    assert (
        "EqualTo(exchange,MAIN)" in plan_text
        and "EqualTo(dataset_version,eod-v1)" in plan_text
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", read_schema) == [
        "exchange",
        "symbol",
        "trade_date",
        "close_price",
        "dataset_version",
    ]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (momentum.momentum_backtest_summary, 2),
        (momentum.momentum_parameter_sweep, 4),
        (portfolio.portfolio_average_cost, 2),
        (prices.recent_closes, 2),
        (validation.history_table_profile, 2),
        (validation.quality_null_negative_counts, 1),
        (monitoring.refresh_latest_outcome, 1),
    ],
)
def test_query_scans_once_without_extra_shuffles(plan, query, shuffles):
    plan_text = plan(query)
    assert len(re.findall(r"\) Scan parquet", plan_text)) == 1
    assert len(re.findall(r"\) Exchange", plan_text)) <= shuffles


def test_positions_and_findings_read_ids_once_and_trades_twice(spark, data_root):
    raw_df, get_read_count = with_read_counter(
        read_input(spark, str(data_root / "sf0.001"), "portfolio_trades")
    )
    positions = reports.portfolio_positions(spark, raw_df)
    assert (
        positions.rows.count() and positions.findings.count() and get_read_count() == 3
    )


def test_trades_are_partially_deduplicated_and_columns_pruned_before_shuffle(
    spark, data_root
):
    raw_df = read_input(spark, str(data_root / "sf0.001"), "portfolio_trades")
    before_exchange, _, after_exchange = get_physical_plan(
        deduplicate_trades(raw_df).rows.select("account_id")
    ).partition(") Exchange\n")
    shuffled_columns = set(re.findall(r"(\w+)#", after_exchange.splitlines()[0]))
    assert shuffled_columns == {
        "source_file",
        "line_number",
        "transaction_id",
        "account_id",
    }
    assert ") WindowGroupLimit" in before_exchange


def test_only_trades_of_skewed_positions_are_checkpointed_in_slices(spark, monkeypatch):
    lines = [
        f"t{n},{'hot' if n % 2 else n},ABC,2024-01-02,BUY,1,1,0" for n in range(600)
    ]
    checkpoint = ordered.checkpoint
    checkpointed_dfs = []
    monkeypatch.setattr(
        ordered,
        "checkpoint",
        lambda df: checkpointed_dfs.append(checkpoint(df)) or checkpointed_dfs[-1],
    )
    with settings(spark, {ordered.LARGE_GROUP_SETTING: "100"}):
        assert (
            reports.portfolio_positions(
                spark, make_trade_rows(spark, book=lines)
            ).rows.count()
            == 301
        )
    assert [df.count() for df in checkpointed_dfs] == [300]


def test_small_groups_are_hashed_without_python_udf(plan):
    assert "Arrow" not in plan(prices.trade_date_fingerprints)


def test_point_in_time_join_partitions_recommendations_by_month_without_aqe(
    spark, plan, monkeypatch
):
    checkpoint, plans = point_in_time.checkpoint, []
    monkeypatch.setattr(
        point_in_time,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        plan(prices.prices_as_known_at)
    recommendation_shuffles = re.findall(
        r"\) Exchange\nInput.*recommendation_id.*\nArguments: (.*)", plans[0]
    )
    assert recommendation_shuffles and all(
        "as_of_month" in keys for keys in recommendation_shuffles
    )


def test_market_ranking_windows_are_partitioned_by_slice(plan):
    windows = re.findall(
        r"sum\(1\) windowspecdefinition\((.*?)momentum_return",
        plan(momentum.momentum_ranking),
    )
    assert windows and all("_slice" in partitioning for partitioning in windows)


@pytest.mark.parametrize(
    "query",
    [
        momentum.momentum_ranking,
        momentum.ranking_backtest,
        momentum.recommendation_preview,
        momentum.ranking_action_summary,
        portfolio.portfolio_month_end_value,
        portfolio.recommendation_follow_through,
        prices.prices_as_known_at,
    ],
)
def test_query_uses_only_equi_joins_and_partitioned_windows(spark, plan, query):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|SinglePartition", plan(query)
        )
