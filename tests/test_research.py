"""Tests that research models match small reference computations and persist their results."""

import math

import numpy as np
import pandas as pd
import pytest

from barloom.ingest.universes import members
from barloom.plans import experiments
from barloom.plans.run import Run
from barloom.prices.closes import closes
from barloom.queries import research, research_sql
from barloom.queries.common import read_market_closes
from barloom.queries.common_sql import CLOSES_CTES, build_outcome_ctes
from barloom.research.comovement import comovement_clusters
from barloom.research.factors import market_factor_loadings
from barloom.research.logistic import fit_logistic
from barloom.research.regimes import fit_market_regimes
from barloom.research.risk import TradingCosts
from barloom.research.volatility import fit_volatility_forecast
from barloom.sources.datasets import read_input
from tests.builders import day, make_df, prices
from tests.support import assert_same_rows, collect_records, run_sql, collect_tuples


def build_return_matrix(data_dir) -> pd.DataFrame:
    returns = run_sql(
        f"WITH {CLOSES_CTES} SELECT symbol, trade_date, gain FROM closes WHERE n > 1",
        data_dir,
    )
    return pd.DataFrame(returns).pivot(
        index="trade_date", columns="symbol", values="gain"
    )


def test_factor_loadings_match_first_singular_vector(spark, data_dir):
    returns = build_return_matrix(data_dir).dropna(axis=1, thresh=40)
    _, singular_values, components = np.linalg.svd(
        (returns - returns.mean()).fillna(0), full_matrices=False
    )
    loadings_df = market_factor_loadings(read_market_closes(spark, str(data_dir)))
    actual = pd.DataFrame(collect_records(loadings_df)).set_index("symbol").sort_index()
    assert actual["return_count"].to_dict() == returns.count().to_dict()
    np.testing.assert_allclose(
        actual["loading"], components[0] * np.sign(components[0].sum()), atol=1e-9
    )
    np.testing.assert_allclose(
        actual["explained_share"], singular_values[0] ** 2 / (singular_values**2).sum()
    )


def test_finds_dominant_of_two_nearly_equal_factors_over_long_history(spark):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(2500, 4))
    factors = np.linalg.qr(noise - noise.mean(axis=0))[0]
    loadings = np.linalg.qr(rng.normal(size=(4, 4)))[0]
    price_levels = 1e6 * np.cumprod(
        np.vstack([np.ones(4), 1 + (factors * [1, 0.9999, 0.5, 0.1]) @ loadings]),
        axis=0,
    )
    prices_df = prices(
        spark,
        **{
            symbol: [f"{price:.8f}" for price in series]
            for symbol, series in zip("ABCD", price_levels.T)
        },
    )
    actual = [
        loading
        for _, loading in collect_tuples(
            market_factor_loadings(closes(prices_df)), "symbol", "loading"
        )
    ]
    np.testing.assert_allclose(
        actual, loadings[0] * np.sign(loadings[0].sum()), atol=1e-6
    )


def test_constant_prices_yield_null_loadings_regimes_and_forecasts(spark):
    constant_closes_df = closes(
        prices(spark, **{symbol: [7] * 100 for symbol in "ABCDE"})
    )
    assert set(
        collect_tuples(market_factor_loadings(constant_closes_df).drop("symbol"))
    ) == {(99, None, None)}
    assert set(
        collect_tuples(fit_market_regimes(constant_closes_df).rows, "regime")
    ) == {(None,)}
    assert set(
        collect_tuples(
            fit_volatility_forecast(constant_closes_df, day(60)).rows,
            "predicted_volatility",
        )
    ) == {(None,)}


def test_regimes_are_converged_ordered_deterministic_and_beat_tercile_baseline(
    spark, data_dir
):
    returns = build_return_matrix(data_dir).dropna(thresh=5)
    runs = [
        pd.DataFrame(
            collect_records(
                research.market_regime_model(spark, str(data_dir)).orderBy("trade_date")
            )
        )
        for _ in "12"
    ]
    regimes, features = (
        runs[0]["regime"].to_numpy(),
        runs[0][["mean_return", "mean_abs_return"]].to_numpy(),
    )
    np.testing.assert_allclose(
        features, np.c_[returns.mean(axis=1), returns.abs().mean(axis=1)], atol=1e-12
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[regimes == regime].mean(axis=0) for regime in range(3)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    terciles = np.array_split(features[features[:, 1].argsort()], 3)
    assert (
        list(regimes)
        == list(squared_distances.argmin(axis=1))
        == list(runs[1]["regime"])
    )
    assert (np.diff(centroids[:, 1]) > 0).all()
    assert squared_distances.min(axis=1).sum() <= sum(
        ((tercile - tercile.mean(axis=0)) ** 2).sum() for tercile in terciles
    )


def test_calibration_maximises_likelihood(spark, data_dir):
    examples = run_sql(
        f"""WITH {CLOSES_CTES}, {build_outcome_ctes("recommendations", "recommendation_id")}
        SELECT strategy_name, strategy_version, list([score::DOUBLE, (future_close_price > reference_price)::INT]) AS xy
        FROM followed WHERE status = 'COMPLETED' AND score BETWEEN 0 AND 1 GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    for fit, strategy in zip(
        collect_tuples(research.score_calibration_model(spark, str(data_dir))),
        examples,
        strict=True,
    ):
        _, _, sample_count, positive_count, prob_at_0, prob_at_1, log_loss = fit
        scores, labels = np.array(strategy["xy"]).T
        logit_at_0, logit_at_1 = (
            math.log(prob / (1 - prob)) for prob in (prob_at_0, prob_at_1)
        )
        probs = 1 / (1 + np.exp(-logit_at_0 - (logit_at_1 - logit_at_0) * scores))
        assert (sample_count, positive_count) == (len(labels), labels.sum())
        np.testing.assert_allclose(
            [np.mean(labels - probs), np.mean((labels - probs) * scores)], 0, atol=1e-9
        )
        assert log_loss == pytest.approx(
            -np.mean(np.log(np.where(labels, probs, 1 - probs))), abs=1e-9
        )


def test_logistic_regression_fits_nearly_separated_groups_and_skips_separated_groups(
    spark,
):
    nearly_separated = [(0.1, 50, 0), (0.499, 1, 1), (0.501, 1, 0), (0.9, 50, 50)]
    quasi_separated = [(0.1, 5, 0), (0.5, 2, 1), (0.9, 5, 5)]
    rows = (
        [("steep", *row) for row in nearly_separated]
        + [("touching", *row) for row in quasi_separated]
        + [("uniform", 0.5, 3, 3)]
    )
    fits_df = fit_logistic(
        make_df(spark, "g string, x double, trials long, rises long", rows), ["g"]
    )
    (_, intercept, slope), *unfitted = collect_tuples(
        fits_df, "g", "intercept", "slope"
    )
    assert unfitted == [("touching", None, None), ("uniform", None, None)]
    x, trials, successes = np.array(nearly_separated).T
    residuals = successes - trials / (1 + np.exp(-intercept - slope * x))
    np.testing.assert_allclose([residuals.sum(), residuals @ x], 0, atol=1e-8)


def test_forecast_beats_naive_baseline_on_holdout_and_is_persisted(
    spark, warehouse, data_root
):
    fit = fit_volatility_forecast(
        read_market_closes(spark, str(data_root / "sf0.01")), research.TRAINING_END
    )
    for _ in range(2):
        experiments.record_model(warehouse, Run("once"), fit, "eod-v1")
    (model,) = collect_records(warehouse.read("models"))
    assert model["dataset_version"] == "eod-v1" and 0 < model["parameters"]["slope"] < 1
    assert model["metrics"]["held_out_mse"] < model["metrics"]["no_change_mse"]


def test_clusters_are_independent_of_block_size(spark, data_dir):
    members_df = members(read_input(spark, str(data_dir), "universe_rows"))
    expected = run_sql(research_sql.COMOVEMENT_CLUSTERS, data_dir)
    assert any(row["link_count"] < row["cluster_size"] - 1 for row in expected)
    assert_same_rows(
        collect_records(
            comovement_clusters(
                read_market_closes(spark, str(data_dir)), members_df, block_size=4
            )
        ),
        expected,
    )


def test_rebuilding_feature_version_overwrites_only_that_version(spark, warehouse):
    for version, series in (("v1", [1, 2, 3]), ("v2", [4]), ("v1", [5])):
        experiments.build_feature_table(warehouse, prices(spark, A=series), version)
    assert collect_tuples(
        warehouse.read("price_features"), "feature_version", "close_price"
    ) == [("v1", 5), ("v2", 4)]


def test_strategy_returns_deduct_and_persist_transaction_costs(spark, warehouse):
    round_trip_prices_df = prices(
        spark, A=[100] * 20 + [110, 220, 55, 50]
    )  # Buy at 110, sell at 55.
    experiments.record_strategy_returns(
        warehouse, Run(), round_trip_prices_df, TradingCosts(0.04, 0.06)
    )
    result = warehouse.read("strategy_results").first()
    assert (result.trade_count, result.fee_rate, result.dataset_version) == (
        2,
        0.06,
        "eod-v1",
    )
    assert (result.final_equity, result.max_drawdown) == pytest.approx(
        (0.9 * 0.5 * 0.9, 1 - 0.25 * 0.9)
    )
