"""Tests for the momentum strategy and its stored results, using price series that can be verified by hand."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from barloom.errors import AlreadyRecordedError, ConfigError, InvalidDataError
from barloom.momentum import outcomes, snapshots
from barloom.momentum.ranking_backtest import RankingBacktest
from barloom.momentum.strategy import BASELINE_STRATEGY
from barloom.plans import advice, rankings, reports
from barloom.plans.run import Run
from barloom.queries.common_sql import SIGNALS_CTES
from barloom.queries.momentum import approx_forward_return_quantiles
from barloom.sources.datasets import create_values_df
from tests.builders import make_bar, day, make_df, prices, universe_rows
from tests.support import run_sql, stopping_at, collect_tuples


@pytest.fixture
def market(spark):
    """Return prices where UP gains 20%, FLAT gains 1% and DOWN loses 10% on day 20. UP and DOWN repeat this on day 40."""
    return prices(
        spark,
        UP=[100] * 20 + [120] * 20 + [144],
        FLAT=[100] * 20 + [101] * 5,
        DOWN=[100] * 20 + [90] * 20 + [81],
        YOUNG=[100] * 20,
    )


def test_action_score_and_rationale_at_boundary_values(spark):
    cases = [
        ("-0.2", "SELL", "0", "-20.00"),
        ("-0.02", "SELL", "0.4", "-2.00"),
        ("-0.00004", "HOLD", "0.4998", "0.00"),
        ("0.01225", "HOLD", "0.56125", "1.22"),
        ("0.01999999", "HOLD", "0.59999995", "2.00"),
        ("0.02", "BUY", "0.6", "2.00"),
        ("0.10015", "BUY", "1", "10.02"),
    ]
    df = make_df(spark, "r decimal(20,8)", [(Decimal(case[0]),) for case in cases])
    signals_df = df.withColumns(
        {
            name: getattr(BASELINE_STRATEGY, name)(col("r"))
            for name in ("action", "score", "rationale")
        }
    )
    for (_, action, score, rationale), (_, *expected) in zip(
        collect_tuples(signals_df), cases, strict=True
    ):
        assert (action, score) == (
            expected[0],
            Decimal(expected[1]),
        ) and f" is {expected[2]}%;" in rationale


def test_ranking_excludes_short_history_stale_and_non_allowlisted_symbols(
    spark, market
):
    def collect_ranking(as_of: int, **options) -> list[tuple]:
        return collect_tuples(
            reports.rank_market(market, day(as_of), **options).rows,
            "rank_no",
            "symbol",
            "action",
        )

    assert collect_ranking(20) == [
        (1, "UP", "BUY"),
        (2, "FLAT", "HOLD"),
        (3, "DOWN", "SELL"),
    ]
    assert collect_ranking(26, max_age_days=1) == [
        (1, "UP", "BUY"),
        (2, "DOWN", "SELL"),
    ]
    assert collect_ranking(
        31, allowlist=create_values_df(spark, "symbol", ["FLAT"])
    ) == [(1, "FLAT", "HOLD")]


def test_thinly_traded_symbol_is_ranked_regardless_of_lookback_age(spark):
    monthly_bars = [
        make_bar("RARE", day(30 * month), 100 + month) for month in range(25)
    ]
    ranking_df = reports.rank_market(prices(spark, *monthly_bars), day(30 * 24)).rows
    assert collect_tuples(ranking_df, "symbol", "momentum_return") == [
        ("RARE", Decimal("0.19230769"))
    ]


def test_backtest_steps_start_at_first_eligible_close_in_range(spark):
    result = reports.backtest_momentum(
        prices(spark, A=range(100, 146)), day(21), day(40), steps=[2]
    )
    assert collect_tuples(result.rows, "as_of_date", "future_close_price") == [
        (day(21), 141),
        (day(23), 143),
        (day(25), 145),
    ]


def test_duplicate_dates_are_reported_and_raise_in_strict_mode(spark):
    prices_df = prices(spark, make_bar("A", day(1), 5), A=[1, 2])
    finding = ("REPEATED_PRICE_DATE", "MAIN:eod-v1:A:2024-01-02", "stored 2 times")
    assert collect_tuples(reports.backtest_momentum(prices_df).findings) == [finding]
    assert reports.rank_market(prices_df, day(0), strict=True).rows.isEmpty()
    with pytest.raises(InvalidDataError, match="2024-01-02"):
        reports.rank_market(prices_df, day(1), strict=True)


def test_ranking_backtest_requires_outcomes_only_for_top_and_bottom_buckets(market):
    def collect_summary(evaluation_day: int) -> tuple:
        backtest = RankingBacktest(day(0), day(30), day(evaluation_day), bucket_size=1)
        return collect_tuples(
            reports.backtest_rankings(market, None, backtest, summarise=True).rows
        )[0]

    assert collect_summary(40) == ("market", 2, 1, 1, 1.0, 0.3, 0.3)
    assert collect_summary(39) == ("market", 2, 0, 0, None, None, None)
    with pytest.raises(ConfigError):
        collect_summary(29)


def test_zero_return_is_not_a_directional_hit(spark):
    returns = {"BUY": ["0.10", "-0.02"], "SELL": ["-0.05", "0"], "HOLD": ["0.01"]}
    schema = "strategy_name string, strategy_version string, action string, future_price_date date"
    rows = [
        ("s", "v1", action, day(0), Decimal(value))
        for action, values in returns.items()
        for value in values
    ]
    summary_df = outcomes.summarise_recommendations(
        make_df(spark, f"{schema}, forward_return decimal(20,8)", rows)
    )
    actual = collect_tuples(
        summary_df, "action", "average_forward_return", "directional_hit_rate"
    )
    assert actual == [("BUY", 0.04, 0.5), ("HOLD", 0.01, None), ("SELL", -0.025, 0.5)]


def test_buckets_select_top_and_bottom_ranks_and_skip_short_rankings(spark, both_plans):
    returns = {
        "long": ["0.08", "0.04", "0.5", "-0.5", "-0.01", "-0.05"],
        "short": ["0.1"] * 3,
    }
    rows = [
        (run_id, 2 * rank, day(0), Decimal(r))
        for run_id, values in returns.items()
        for rank, r in enumerate(values, 1)
    ]
    schema = "ranking_run_id string, rank_no long, future_price_date date, forward_return decimal(20,8)"
    assert collect_tuples(
        outcomes.summarise_ranking_buckets(make_df(spark, schema, rows), size=2)
    ) == [
        pytest.approx(("long", "BOTTOM", 10, 12, -0.03, -0.03, 0, 0, 0.09)),
        pytest.approx(("long", "TOP", 2, 4, 0.06, 0.06, 2, 1, 0.09)),
    ]


def test_recommendations_are_recorded_once_and_evaluated_when_due(
    spark, warehouse, market
):
    def record(*symbols: str, strict: bool = False):
        requests_df = make_df(
            spark,
            "account_id string, symbol string",
            [("me", symbol) for symbol in symbols],
        )
        return advice.record_recommendations(
            warehouse, Run("r"), requests_df, market, day(20), strict=strict
        )

    def evaluate(as_of: int) -> dict:
        return advice.evaluate_recommendations(
            warehouse, Run(), warehouse.read("recommendations"), market, day(as_of)
        ).counts

    record("UP")
    initial_rows = collect_tuples(warehouse.read("recommendations"))
    with pytest.raises(InvalidDataError, match="ALREADY_RECORDED"):
        record("UP", "FLAT", strict=True)
    result = record("UP", "FLAT", "FLAT", "YOUNG")
    assert collect_tuples(result.rows, "recommendation_id") == [
        ("baseline_momentum:v1:me:MAIN:FLAT:2024-01-21:r",)
    ]
    assert collect_tuples(warehouse.read("findings"), "detail") == [
        ("ALREADY_RECORDED",),
        ("SHORT_HISTORY",),
    ]
    assert collect_tuples(warehouse.read("recommendations"))[1:] == initial_rows

    assert evaluate(39) == {"completed": 0, "pending": 2, "recorded": 0}
    assert evaluate(40) == {"completed": 1, "pending": 1, "recorded": 1}
    assert evaluate(41) == {"completed": 1, "pending": 1, "recorded": 0}
    evaluations = collect_tuples(
        warehouse.read("recommendation_evaluations"),
        "evaluation_as_of_date",
        "forward_return",
    )
    assert evaluations == [(day(40), Decimal("0.2"))]


def test_snapshot_is_intact_after_restart_and_cannot_be_recorded_twice(
    spark, warehouse, market
):
    def record(*symbols: str):
        return rankings.record_rankings(
            warehouse,
            Run(),
            universe_rows(spark, u=symbols, idle=["YOUNG"]),
            market,
            day(20),
        )

    with stopping_at("ranking_runs"):
        record("UP", "FLAT", "DOWN")
    assert collect_tuples(record("UP", "FLAT").findings, "kind", "subject") == [
        ("EMPTY_RANKING", "idle")
    ]
    with pytest.raises(AlreadyRecordedError):
        record("DOWN")
    runs_df = warehouse.read("ranking_runs")
    candidates_df = warehouse.read("ranking_candidates")
    assert collect_tuples(
        snapshots.check_integrity(runs_df, candidates_df), "candidate_count", "status"
    ) == [(2, "INTACT")]

    for expected_recorded in (1, 0):
        counts = rankings.evaluate_rankings(
            warehouse, Run(), runs_df, candidates_df, market, day(40)
        ).counts
        assert counts == {"completed": 1, "pending": 1, "recorded": expected_recorded}
    with pytest.raises(InvalidDataError, match="has 1 of 2 candidates"):
        rankings.evaluate_rankings(
            warehouse,
            Run(),
            runs_df,
            candidates_df.filter("rank_no = 1"),
            market,
            day(40),
            strict=True,
        )


def test_malformed_snapshot_is_rejected(spark, warehouse):
    runs_df = make_df(
        spark,
        "ranking_run_id string, eligible_candidate_count long, universe_hash string",
        [("k", 2, "")],
    )
    candidates_df = make_df(
        spark,
        "ranking_run_id string, rank_no long, symbol string",
        [("k", 1, "A"), ("k", 3, "B")],
    )
    with pytest.raises(InvalidDataError, match="RANK_GAP"):
        rankings.store_snapshots(warehouse, runs_df, candidates_df)


def test_approximate_quantiles_are_observed_returns_within_rank_tolerance(
    spark, data_dir
):
    reference_rows = run_sql(
        f"""WITH {SIGNALS_CTES} SELECT action, list(forward_return ORDER BY forward_return) AS returns
        FROM signals WHERE forward_return IS NOT NULL GROUP BY action""",
        data_dir,
    )
    returns = {row["action"]: row["returns"] for row in reference_rows}
    actual = collect_tuples(approx_forward_return_quantiles(spark, str(data_dir)))
    assert len(actual) == 7 * len(returns)
    for action, percentile, count, value in actual:
        ranks = [
            rank
            for rank, observed in enumerate(returns[action], 1)
            if observed == value
        ]
        assert count == len(returns[action])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.001 * count + 1
        )
