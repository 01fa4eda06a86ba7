"""Tests for positions, cost basis and returns against hand-computed values and per-trade reference implementations."""

from collections import defaultdict
from datetime import date
from fractions import Fraction

import pytest

from barloom.errors import InvalidDataError
from barloom.ingest.trades import deduplicate_trades
from barloom.plans import reports
from barloom.portfolio.valuation import compute_month_end_values
from barloom.queries import momentum, portfolio
from barloom.queries.common_sql import CLOSES_CTES, TRADES_CTES
from barloom.sources.warehouse import Warehouse
from tests.builders import make_bar, day, prices, make_trade_rows
from tests.support import (
    assert_same_rows,
    with_read_counter,
    collect_records,
    run_sql,
    collect_tuples,
)


def test_trades_apply_in_date_order_and_file_with_invalid_line_is_rejected(
    spark, both_plans
):
    raw_df = make_trade_rows(
        spark,
        a=["t2,me,abc,2024-01-03,sell,4,1,0", "t1,me,ABC,2024-01-02,BUY,10,1,0"],
        b=[
            "t1,me,ABC,2024-01-02,BUY,999,1,0",
            "t3,me,XYZ,2024-01-02,SELL,1,1,0",
            "t4,me,XYZ,2024-01-02,BUY,5,1,0",
        ],
        c=["t5,me,ABC,2024-01-02,BUY,1,1,0", "t5,me,ABC,2024-01-02,BUY,1,1,0"],
    )
    positions = reports.portfolio_positions(spark, raw_df)
    assert collect_tuples(
        positions.rows, "symbol", "status", "quantity", "first_oversell_id"
    ) == [
        ("ABC", "OPEN", 6, None),
        ("XYZ", "OVERSOLD", 4, "t3"),
    ]
    assert collect_tuples(positions.findings, "kind", "subject") == [
        ("OVERSOLD", "me:XYZ"),
        ("REFUSED_FILE", "c"),
    ]
    with pytest.raises(InvalidDataError, match="c: line 3: REPEATED_IN_FILE"):
        reports.portfolio_positions(spark, raw_df, strict=True)


def test_valuation_excludes_future_and_stale_closes(spark):
    raw_df = make_trade_rows(
        spark,
        a=[
            f"{symbol},me,{symbol},2024-01-01,BUY,6,1,0"
            for symbol in ("NEW", "OLD", "NONE")
        ],
    )
    prices_df = prices(spark, NEW=[2500, 2510, 2520, 9999], OLD=[1])
    valuation = reports.portfolio_value(raw_df, prices_df, day(2), max_age_days=1)
    assert collect_tuples(valuation.rows, "status", "market_value") == [
        ("MISSING", None),
        ("STALE", None),
        ("VALUED", 15120),
    ]
    assert collect_tuples(valuation.findings, "kind") == [
        ("MISSING_PRICE",),
        ("STALE_PRICE",),
    ]
    with pytest.raises(InvalidDataError, match="MISSING_PRICE: me:NONE"):
        reports.portfolio_value(raw_df, prices_df, day(2), strict=True)


def test_month_end_values_read_trades_once_and_include_unpriced_and_reopened_positions(
    spark, both_plans
):
    lines = [
        "t1,me,ABC,2023-12-02,BUY,10,1,0",
        "t2,me,ABC,2024-02-05,SELL,10,1,0",
        "t3,me,ABC,2024-03-05,BUY,2,1,0",
        "t3,me,ABC,2024-03-05,BUY,999,1,0",
        "t4,me,NONE,2024-02-01,BUY,1,1,0",
        "t5,you,GAP,2024-01-02,BUY,3,1,0",
    ]
    month_ends = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 4, 30)]
    bars = [
        make_bar("ABC", month_end, close)
        for month_end, close in zip(month_ends, (5, 6, 7))
    ]
    prices_df = prices(
        spark,
        *bars,
        make_bar("GAP", month_ends[0], 100),
        make_bar("GAP", date(2024, 4, 23), 200),
    )
    raw_df, get_read_count = with_read_counter(make_trade_rows(spark, a=lines))
    assert collect_tuples(
        compute_month_end_values(deduplicate_trades(raw_df).rows, prices_df)
    ) == [
        ("me", month_ends[0], 1, 0, 50),
        ("me", month_ends[1], 1, 1, 0),
        ("me", month_ends[2], 2, 1, 14),
        ("you", month_ends[0], 1, 0, 300),
        ("you", month_ends[1], 1, 1, 0),
        ("you", month_ends[2], 1, 0, 600),
    ]
    assert get_read_count() == 1


def group_trades_by(data_dir, *key_columns: str) -> dict[tuple, list[dict]]:
    grouped = defaultdict(list)
    for trade in run_sql(
        f"WITH {TRADES_CTES} SELECT * FROM trades ORDER BY trade_date, transaction_id",
        data_dir,
    ):
        grouped[tuple(trade[name] for name in key_columns)].append(trade)
    return grouped


def compute_reference_cost_basis(trades: list[dict]) -> dict | None:
    quantity_held = cost_basis = cost_of_sales = proceeds = Fraction(0)
    for trade in trades:
        quantity, price, fees = (
            Fraction(trade[name]) for name in ("quantity", "unit_price", "fees")
        )
        if trade["side"] == "BUY":
            quantity_held = quantity_held + quantity
            cost_basis = cost_basis + quantity * price + fees
        elif quantity > quantity_held:
            return None
        else:
            sale_cost = cost_basis * quantity / quantity_held
            quantity_held = quantity_held - quantity
            cost_basis = cost_basis - sale_cost
            cost_of_sales = cost_of_sales + sale_cost
            proceeds = proceeds + quantity * price - fees
    return {
        "quantity": sum(trade["change"] for trade in trades),
        "cost_basis": float(cost_basis),
        "average_cost": float(cost_basis / quantity_held) if quantity_held else None,
        "cost_of_sales": float(cost_of_sales),
        "sale_proceeds": float(proceeds),
    }


def test_average_cost_matches_reference_implementation(spark, data_dir, both_plans):
    expected = [
        {"account_id": account, "symbol": symbol, **costs}
        for (account, symbol), trades in group_trades_by(
            data_dir, "account_id", "symbol"
        ).items()
        if (costs := compute_reference_cost_basis(trades))
    ]
    assert_same_rows(
        collect_records(portfolio.portfolio_average_cost(spark, str(data_dir))),
        expected,
    )


def test_money_weighted_return_solves_irr_for_each_account(spark, data_dir):
    as_of = date(2026, 1, 20)
    latest_closes_sql = f"SELECT symbol, arg_max(close_price, n) AS close FROM closes WHERE trade_date <= '{as_of}' GROUP BY ALL"
    closes = {
        row["symbol"]: row["close"]
        for row in run_sql(f"WITH {CLOSES_CTES} {latest_closes_sql}", data_dir)
    }
    trades_by_account = {
        account: trades_to_date
        for (account,), trades in group_trades_by(data_dir, "account_id").items()
        if (
            trades_to_date := [
                trade for trade in trades if trade["trade_date"] <= as_of
            ]
        )
    }

    def compute_net_future_value(trades: list[dict], rate: float) -> float:
        return sum(
            float(trade["change"] * closes.get(trade["symbol"], 0))
            - float(trade["change"] * trade["unit_price"] + trade["fees"])
            * (1 + rate) ** ((as_of - trade["trade_date"]).days / 365)
            for trade in trades
        )

    actual = collect_tuples(
        portfolio.portfolio_money_weighted_return(spark, str(data_dir))
    )
    assert [row[0] for row in actual] == sorted(trades_by_account) and any(
        row[3] for row in actual
    )
    for account, trade_count, market_value, solved, rate in actual:
        trades = trades_by_account[account]
        assert trade_count == len(trades)
        assert market_value == pytest.approx(
            float(
                sum(
                    trade["change"] * closes.get(trade["symbol"], 0) for trade in trades
                )
            )
        )
        assert solved == (
            compute_net_future_value(trades, -0.99)
            * compute_net_future_value(trades, 10)
            < 0
        )
        assert (
            compute_net_future_value(trades, rate - 1e-6)
            * compute_net_future_value(trades, rate + 1e-6)
            <= 0
            if solved
            else rate is None
        )


def test_built_in_reports_persist_findings(spark, warehouse, odd_dir, monkeypatch):
    monkeypatch.setattr(Warehouse, "scratch", lambda spark: warehouse)
    expected = {
        momentum.momentum_ranking: ("rank_market", "REPEATED_PRICE_DATE"),
        momentum.momentum_backtest: ("backtest_momentum", "REPEATED_PRICE_DATE"),
        portfolio.portfolio_positions: ("portfolio_positions", "REFUSED_FILE"),
        portfolio.portfolio_valuation: ("portfolio_value", "OVERSOLD"),
    }
    for query in expected:
        query(spark, str(odd_dir))
    assert set(expected.values()) <= set(
        collect_tuples(warehouse.read("findings"), "job_name", "kind")
    )
