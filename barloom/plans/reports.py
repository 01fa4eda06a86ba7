"""Read-only reporting jobs. Each returns its rows and findings, or raises on any finding in strict mode."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.ingest import trades, universes
from barloom.momentum import backtest
from barloom.momentum.ranking import get_eligible_signals, rank_signals
from barloom.momentum.ranking_backtest import RankingBacktest
from barloom.momentum.strategy import BASELINE_STRATEGY, MomentumStrategy
from barloom.operators.checkpoints import checkpoint
from barloom.operators.columns import with_constants
from barloom.plans.run import (
    Result,
    Source,
    load_raw_rows,
    load_raw_files_strict,
    report,
)
from barloom.portfolio.positions import find_oversold_positions, positions
from barloom.portfolio.valuation import find_unpriced_holdings, value_holdings
from barloom.prices.closes import (
    MAIN_PRICES,
    MAX_PRICE_AGE_DAYS,
    PriceDataset,
    closes,
    find_duplicate_dates,
)
from barloom.sources.csv_files import read_trade_files, read_universe_files


def rank_market(
    prices: DataFrame,
    as_of: date,
    dataset: PriceDataset = MAIN_PRICES,
    max_age_days: int = MAX_PRICE_AGE_DAYS,
    allowlist: DataFrame | None = None,
    strategy: MomentumStrategy = BASELINE_STRATEGY,
    strict: bool = False,
) -> Result:
    """Rank all symbols, or an allowlist's ``symbol`` values, by momentum. Reports duplicate price dates as findings."""
    bars = dataset.bars(prices, as_of, allowlist)
    signals = get_eligible_signals(closes(bars), as_of, max_age_days, strategy)
    ranking = rank_signals(signals).select("rank_no", *signals.columns, "ranked_count")
    return report(ranking, find_duplicate_dates(bars), strict)


def backtest_momentum(
    prices: DataFrame,
    start: date | None = None,
    end: date | None = None,
    steps: Sequence[int] = (1,),
    dataset: PriceDataset = MAIN_PRICES,
    symbols: DataFrame | None = None,
    strategy: MomentumStrategy = BASELINE_STRATEGY,
    strict: bool = False,
) -> Result:
    """Backtest all symbols, or the given ``symbol`` values, at each step. Reports duplicate price dates as findings."""
    bars = dataset.bars(prices, symbols=symbols)
    return report(
        backtest.observations(closes(bars), start, end, steps, strategy),
        find_duplicate_dates(bars),
        strict,
    )


def backtest_rankings(
    prices: DataFrame,
    allowlists: Source | None,
    ranking_backtest: RankingBacktest,
    dataset: PriceDataset = MAIN_PRICES,
    summarise: bool = False,
    strict: bool = False,
) -> Result:
    """Backtest each universe, or the whole market, per date or as a summary. Reports invalid universes as findings."""
    bars = dataset.bars(prices, until=ranking_backtest.evaluation_date)
    raw_allowlists = resolve_allowlists(allowlists, bars, "market")
    run_backtest = (
        ranking_backtest.summary if summarise else ranking_backtest.observations
    )
    return report(
        run_backtest(closes(bars), universes.members(raw_allowlists)),
        universes.find_skipped_universes(raw_allowlists),
        strict,
    )


def resolve_allowlists(
    allowlists: Source | None, bars: DataFrame, market_name: str
) -> DataFrame:
    """Return the raw allowlist rows, defaulting to a single universe containing every symbol in ``bars``."""
    if allowlists is None:
        return universes.build_market_universe(bars, market_name)
    return load_raw_rows(bars.sparkSession, allowlists, read_universe_files)


def portfolio_positions(
    spark: SparkSession,
    transactions: Source,
    dataset: PriceDataset = MAIN_PRICES,
    strict: bool = False,
) -> Result:
    """Compute open and oversold positions from transaction files. Reports rejected files and oversells as findings."""
    raw_files = load_raw_files_strict(spark, transactions, read_trade_files)
    valid_trades, file_findings = trades.get_trades_from_valid_files(raw_files.rows)
    positions_df = with_constants(
        checkpoint(positions(valid_trades)), exchange=dataset.exchange
    )
    columns = (
        "account_id",
        "exchange",
        "symbol",
        "status",
        "quantity",
        "trade_count",
        "first_oversell_id",
    )
    return report(
        positions_df.select(*columns),
        raw_files.with_passed_over(
            file_findings.union(find_oversold_positions(positions_df))
        ),
        strict,
    )


def portfolio_value(
    transactions: Source,
    prices: DataFrame,
    as_of: date,
    dataset: PriceDataset = MAIN_PRICES,
    max_age_days: int = MAX_PRICE_AGE_DAYS,
    strict: bool = False,
) -> Result:
    """Value the open positions. Adds missing and stale prices to the findings from ``portfolio_positions``."""
    positions_result = portfolio_positions(prices.sparkSession, transactions, dataset)
    valuations = value_holdings(
        positions_result.rows.filter("status = 'OPEN'"),
        dataset.bars(prices),
        as_of,
        max_age_days,
    )
    return report(
        valuations,
        positions_result.findings.union(find_unpriced_holdings(valuations)),
        strict,
    )
