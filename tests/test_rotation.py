"""Tests for the rotation backtest against a session-by-session reference simulation."""

from collections import defaultdict
from datetime import date

import pytest

from barloom.momentum.rotation import RotationStrategy
from barloom.momentum.strategy import MomentumStrategy
from barloom.plans.experiments import record_rotation
from barloom.plans.run import Run
from barloom.queries.common_sql import CLOSES_CTES, MEMBERS_CTES, SIGNALS_CTES
from barloom.sources.datasets import read_input
from tests import builders
from tests.builders import make_bar, universe_rows
from tests.support import (
    assert_same_rows,
    counting_work,
    collect_records,
    run_sql,
    collect_tuples,
)


def compute_reference_equity_curve(
    closes_by_date: dict, momentum: dict, strategy: RotationStrategy
) -> list[dict]:
    cash, peak_equity, costs, positions, latest_closes, curve = (
        1.0,
        1.0,
        0.0,
        {},
        {},
        [],
    )
    for session_index, (trade_date, closes) in enumerate(
        sorted(closes_by_date.items()), -20
    ):
        latest_closes |= closes
        equity = cash + sum(
            quantity * latest_closes[symbol] for symbol, quantity in positions.items()
        )
        if session_index >= 0 and session_index % strategy.step == 0:
            ranked = sorted(
                (-momentum[symbol, trade_date], symbol)
                for symbol in closes
                if (symbol, trade_date) in momentum
            )
            weights = {
                symbol: 1 / min(len(ranked), strategy.portfolio_size)
                for _, symbol in ranked[: strategy.portfolio_size]
            }
            traded_value = sum(
                abs(
                    weights.get(symbol, 0) * equity
                    - positions.get(symbol, 0) * latest_closes[symbol]
                )
                for symbol in latest_closes
            )
            equity, costs = (
                equity - strategy.cost_rate * traded_value,
                costs + strategy.cost_rate * traded_value,
            )
            positions = {
                symbol: weight * equity / latest_closes[symbol]
                for symbol, weight in weights.items()
            }
            cash = 0.0 if positions else equity
        peak_equity = max(peak_equity, equity)
        state = {
            "holding_count": len(positions),
            "equity": equity,
            "peak_equity": peak_equity,
            "costs_paid": costs,
        }
        curve.append({"trade_date": trade_date, **state})
    return curve[20:]


@pytest.mark.parametrize(
    "plan",
    [RotationStrategy(), RotationStrategy(portfolio_size=2, step=3, cost_rate=0.01)],
)
def test_equity_curves_match_reference_simulation(spark, warehouse, data_dir, plan):
    signals = run_sql(
        f"WITH {SIGNALS_CTES} SELECT symbol, trade_date, momentum_return FROM signals",
        data_dir,
    )
    momentum = {
        (row["symbol"], row["trade_date"]): row["momentum_return"] for row in signals
    }
    closes_by_universe = defaultdict(lambda: defaultdict(dict))
    for row in run_sql(
        f"WITH {CLOSES_CTES}, {MEMBERS_CTES} SELECT * FROM closes JOIN members USING (symbol)",
        data_dir,
    ):
        closes_by_universe[row["universe_file"]][row["trade_date"]][row["symbol"]] = (
            float(row["close_price"])
        )
    expected = [
        {"universe_file": universe_file, **row}
        for universe_file, closes_by_date in closes_by_universe.items()
        for row in compute_reference_equity_curve(closes_by_date, momentum, plan)
    ]

    universes_df, prices_df = (
        read_input(spark, str(data_dir), name)
        for name in ("universe_rows", "daily_prices")
    )
    assert_same_rows(
        collect_records(
            record_rotation(warehouse, Run(), universes_df, prices_df, plan).rows
        ),
        expected,
    )
    total_returns = dict(
        collect_tuples(
            warehouse.read("rotation_results"), "universe_file", "total_return"
        )
    )
    assert total_returns == pytest.approx(
        {row["universe_file"]: row["equity"] - 1 for row in expected}
    )


def test_avoids_repeated_shuffles_of_daily_positions(spark, warehouse):
    symbols = [f"S{i}" for i in range(30)]
    prices_df = builders.prices(
        spark,
        **{
            symbol: range(start, start + 100) for start, symbol in enumerate(symbols, 1)
        },
    )
    universes_df = universe_rows(spark, **{f"u{i}": symbols for i in range(20)})
    with counting_work(spark) as metrics:
        curves_df = record_rotation(
            warehouse,
            Run(),
            universes_df,
            prices_df,
            RotationStrategy(portfolio_size=30),
        ).rows
    position_count = sum(
        count for (count,) in collect_tuples(curves_df, "holding_count")
    )
    assert (
        position_count == 20 * 80 * 30 and 0 < metrics["shuffled"] < 2 * position_count
    )


def test_values_positions_at_latest_close_despite_gaps_nulls_and_duplicates(
    spark, warehouse, both_plans
):
    day, max_date = builders.day, date(9999, 12, 31)
    # Synthetic edge cases: null dates, symbols and prices, duplicates, a price spike and a far-future date.
    closes = {
        "A": [
            (None, 5),
            (day(0), 10),
            (day(2), 20),
            (day(2), 20),
            (day(2), 30),
            (day(6), 10**11),
            (day(8), 10),
        ],
        "B": [(None, 1), (day(2), 4), (day(4), 8), (day(6), 0)],
        "C": [(day(1), 1), (day(3), 1), (day(5), 2), (max_date, 3)],
        None: [(day(7), 1)],
    }
    bars = [
        make_bar(symbol, *close)
        for symbol, series in closes.items()
        for close in series
    ]
    prices_df = builders.prices(
        spark, *bars, make_bar("B", day(8), 1, close_price=None)
    )
    universes_df = universe_rows(
        spark, gaps="AB", far="C", unnamed="C", repeated="AA"
    ).replace("unnamed", None)
    plan = RotationStrategy(
        step=3, cost_rate=0.0, strategy=MomentumStrategy(lookback=1)
    )
    curves_df = record_rotation(warehouse, Run(), universes_df, prices_df, plan).rows
    assert collect_tuples(
        curves_df, "universe_file", "trade_date", "holding_count", "equity"
    ) == [
        *[(None, trade_date, 0, 1.0) for trade_date in (day(3), day(5), max_date)],
        ("far", day(3), 1, 1.0),
        ("far", day(5), 1, 2.0),
        ("far", max_date, 1, 3.0),
        ("gaps", day(2), 2, 1.0),
        ("gaps", day(4), 2, 1.5),
        ("gaps", day(6), 2, 2_500_000_001.0),
        ("gaps", day(8), 1, 1.25),
    ]
