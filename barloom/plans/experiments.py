"""Jobs that persist research results with the metadata needed to reproduce them."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from barloom.ingest import universes
from barloom.momentum.rotation import RotationStrategy, summarise_curves
from barloom.momentum.strategy import BASELINE_STRATEGY, MomentumStrategy
from barloom.operators.checkpoints import checkpoint
from barloom.operators.columns import with_constants
from barloom.plans.reports import resolve_allowlists
from barloom.plans.run import Result, Run, Source, record_findings, run_concurrently
from barloom.prices.closes import MAIN_PRICES, PriceDataset, closes
from barloom.research.features import compute_time_series_features
from barloom.research.models import FitResult
from barloom.research.risk import TradingCosts, backtest_strategy
from barloom.sources.warehouse import Warehouse


def build_feature_table(
    warehouse: Warehouse,
    prices: DataFrame,
    feature_version: str = "v1",
    dataset: PriceDataset = MAIN_PRICES,
) -> Result:
    """Write one version of ``price_features``. Rebuilding a version overwrites only that version."""
    features = checkpoint(compute_time_series_features(closes(dataset.bars(prices))))
    features = with_constants(features, feature_version=feature_version)
    table = warehouse.table("price_features")
    return Result(
        features,
        counts={"rows_written": table.upsert(table.by_partition(features))["rows"]},
    )


def record_strategy_returns(
    warehouse: Warehouse,
    run: Run,
    prices: DataFrame,
    costs: TradingCosts = TradingCosts(),
    dataset: PriceDataset = MAIN_PRICES,
    strategy: MomentumStrategy = BASELINE_STRATEGY,
) -> Result:
    """Backtest the strategy on every symbol and upsert the results and parameters into ``strategy_results``."""
    results = checkpoint(
        backtest_strategy(closes(dataset.bars(prices)), costs, strategy)
    )
    params = {
        "strategy_name": strategy.name,
        "strategy_version": strategy.version,
        "dataset_version": dataset.version,
    }
    warehouse.table("strategy_results").upsert(
        with_constants(results, run_id=run.run_id, **params, **asdict(costs))
    )
    return Result(results)


def record_rotation(
    warehouse: Warehouse,
    run: Run,
    allowlists: Source | None,
    prices: DataFrame,
    rotation: RotationStrategy = RotationStrategy(),
    dataset: PriceDataset = MAIN_PRICES,
) -> Result:
    """Backtest the rotation strategy on each universe, or on the whole market, and return the equity curves.

    Upserts the curves into ``rotation_curves`` and their summary metrics into ``rotation_results``.
    Invalid universes are reported as findings.
    """
    raw_allowlists = resolve_allowlists(allowlists, dataset.bars(prices), "market")
    curves = checkpoint(
        rotation.curves(closes(dataset.bars(prices)), universes.members(raw_allowlists))
    )
    params = {
        name: getattr(rotation, name)
        for name in ("portfolio_size", "step", "cost_rate")
    } | {
        "strategy_name": rotation.strategy.name,
        "strategy_version": rotation.strategy.version,
        "dataset_version": dataset.version,
        "run_id": run.run_id,
    }
    findings = universes.find_skipped_universes(raw_allowlists)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("rotation_curves").upsert(
            with_constants(curves, **params)
        ),
        lambda: warehouse.table("rotation_results").upsert(
            with_constants(summarise_curves(curves), **params)
        ),
        lambda: record_findings(warehouse, run, "record_rotation", findings),
    )
    return Result(curves, findings)


def record_model(
    warehouse: Warehouse, run: Run, fit: FitResult, dataset_version: str
) -> Result:
    """Upsert a fitted model's parameters and metrics into ``models`` and return its output rows."""
    run_metadata = {
        "dataset_version": dataset_version,
        "run_id": run.run_id,
        "trained_at": run.started_at,
    }
    warehouse.table("models").upsert(
        with_constants(fit.models, model_name=fit.name, **run_metadata)
    )
    return Result(fit.rows)
