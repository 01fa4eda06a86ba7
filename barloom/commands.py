"""Jobs and reports exposed as CLI commands, bound to a single warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.errors import require
from barloom.ingest import universes
from barloom.momentum import backtest, outcomes, ranking, snapshots
from barloom.momentum.ranking_backtest import RankingBacktest
from barloom.momentum.recommendations import generate_recommendations
from barloom.momentum.rotation import RotationStrategy, summarise_curves
from barloom.monitoring import refreshes, runs
from barloom.monitoring.runs import RejectionLimits
from barloom.operators.columns import with_constants
from barloom.operators.findings import raise_on_findings
from barloom.plans import (
    advice,
    canonical_prices,
    control,
    experiments,
    lakehouse,
    rankings,
    reports,
    vendor_history,
)
from barloom.plans.config import DEFAULTS, LakehouseConfig
from barloom.plans.folder_sync import sync_exchange_folder
from barloom.plans.incremental import load_new_exchange_files
from barloom.plans.refresh import run_daily_refresh
from barloom.plans.run import Result, Run
from barloom.prices import coverage
from barloom.prices.closes import (
    MAX_PRICE_AGE_DAYS,
    PriceDataset,
    closes,
    get_stored_closes,
)
from barloom.prices.coverage import MAX_DATASET_AGE_DAYS
from barloom.quality.invariants import LEDGER_RULES, count_violations
from barloom.queries import all_queries
from barloom.schemas import TEXT, schema
from barloom.sources.csv_files import read_universe_files
from barloom.sources.datasets import create_local_df, create_values_df
from barloom.sources.layouts import LAYOUTS
from barloom.sources.warehouse import Warehouse

HEALTH_COMMANDS = ("daily_refresh", "price_freshness", "run_quality", "refresh_health")
UNHEALTHY_STATUSES = ("FAILED", "CRITICAL", "STALE", "MISSING", "FUTURE")


@dataclass(frozen=True)
class Commands:
    """CLI commands, which use the run's execution date as their as-of date."""

    warehouse: Warehouse
    run: Run
    dataset: PriceDataset
    strict: bool

    def bronze_history(self, source: str, config: str | None = None) -> Result:
        """Overwrite the bronze history table from the vendor files."""
        return lakehouse.load_bronze_history(
            self.warehouse, self.run, source, _load_config(config).bronze_history
        )

    def bronze_exchange(self, source: str, config: str | None = None) -> Result:
        """Overwrite the bronze exchange table from the exchange files."""
        return lakehouse.load_bronze_exchange(
            self.warehouse, self.run, source, _load_config(config).bronze_exchange
        )

    def silver_history(self, config: str | None = None) -> Result:
        """Validate the bronze history and publish one bar per symbol and date."""
        return lakehouse.build_silver_history(
            self.warehouse, self.run, _load_config(config).silver_history
        )

    def silver_exchange(self, config: str | None = None) -> Result:
        """Validate the bronze exchange rows and publish one bar per date, symbol and series."""
        return lakehouse.build_silver_exchange(
            self.warehouse, self.run, _load_config(config).silver_exchange
        )

    def merge_equity(self, config: str | None = None) -> Result:
        """Merge both silver tables into one equity price table."""
        return lakehouse.merge_equity(
            self.warehouse, self.run, _load_config(config).equity_merge
        )

    def rebuild(
        self, history_source: str, exchange_source: str, config: str | None = None
    ) -> Result:
        """Run all five bronze and silver jobs."""
        return lakehouse.rebuild(
            self.warehouse,
            self.run,
            history_source,
            exchange_source,
            _load_config(config),
        )

    def inventory_history(self, source: str) -> Result:
        """Profile the vendor files and write a JSON report."""
        return vendor_history.build_file_inventory(self.warehouse, self.run, source)

    def stage_history(
        self, source: str, history_version: str = vendor_history.HISTORY_VERSION
    ) -> Result:
        """Stage valid vendor rows and quarantine invalid ones."""
        return vendor_history.stage_history(
            self.warehouse, self.run, source, history_version, self.strict
        )

    def adjust_history(self, source: str) -> Result:
        """Adjust vendor closing prices for splits and dividends."""
        return vendor_history.build_adjusted_history(self.warehouse, source)

    def stage_exchange(self, source: str, keep_staged: bool = False) -> Result:
        """Stage new and changed exchange files as canonical prices."""
        return canonical_prices.stage_exchange(
            self.warehouse, self.run, source, self.dataset, keep_staged
        )

    def sync_exchange(self, source: str) -> Result:
        """Sync all parsed exchange rows with a download folder."""
        return sync_exchange_folder(self.warehouse, self.run, source)

    def load_new_files(
        self, source: str, run_no: int, received_before: datetime | None = None
    ) -> Result:
        """Upsert the exchange files that have arrived since the last load."""
        return load_new_exchange_files(
            self.warehouse, self.run, source, run_no, received_before
        )

    def load_uploads(self, source: str) -> Result:
        """Load uploaded CSV files in the canonical price schema."""
        return canonical_prices.load_uploads(
            self.warehouse, self.run, source, self.strict
        )

    def publish_corrections(self, source: str, new_version: str) -> Result:
        """Apply uploaded corrections to the selected dataset version and publish the result as a new version."""
        versions = self.dataset.version, new_version
        return canonical_prices.publish_corrections(
            self.warehouse, self.run, self._prices(), source, *versions
        )

    def daily_refresh(
        self,
        source: str,
        max_age_days: int = MAX_DATASET_AGE_DAYS,
        warning_rate: Decimal = RejectionLimits.warning,
        critical_rate: Decimal = RejectionLimits.critical,
    ) -> Result:
        """Stage the exchange files, then check and record each feed's freshness and data quality."""
        limits = RejectionLimits(warning_rate, critical_rate)
        return run_daily_refresh(
            self.warehouse,
            self.run,
            source,
            self._as_of,
            max_age_days,
            limits,
            self.dataset,
        )

    def create_tables(self) -> DataFrame:
        """Create missing tables and register them in the catalog if a database is configured."""
        self.warehouse.create_tables()
        return create_values_df(self.warehouse.spark, "table_name", LAYOUTS)

    def publish_prices(self) -> Result:
        """Overwrite the daily_prices table with the canonical prices from all sources."""
        return lakehouse.publish_prices(self.warehouse, self._prices())

    def queries(self) -> DataFrame:
        """List the built-in queries and what each returns."""
        descriptions = [
            {"name": name, "returns": query.__doc__}
            for name, query in all_queries().items()
        ]
        return create_local_df(
            self.warehouse.spark, descriptions, schema(name=TEXT, returns=TEXT)
        )

    def query(self, name: str, datasets: str) -> DataFrame:
        """Run a built-in query against a folder of Parquet datasets."""
        registry = all_queries()
        require(name in registry, f"unknown query {name}")
        return registry[name](self.warehouse.spark, datasets)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the warehouse tables."""
        self.warehouse.register_views()
        return self.warehouse.spark.sql(statement)

    def prices(self, symbols: Sequence[str] = ()) -> DataFrame:
        """Show the stored closing prices."""
        return get_stored_closes(self._prices(), self._symbols(symbols))

    def price_coverage(self) -> DataFrame:
        """Profile each price dataset."""
        return coverage.coverage(self._prices(), self._chosen_dataset())

    def price_freshness(self, max_age_days: int = MAX_DATASET_AGE_DAYS) -> DataFrame:
        """Check the freshness of the selected price dataset."""
        return coverage.freshness(
            self.dataset.bars(self._prices()),
            self._as_of,
            max_age_days,
            self._chosen_dataset(),
        )

    def build_features(self, feature_version: str = "v1") -> Result:
        """Write one version of the feature table."""
        return experiments.build_feature_table(
            self.warehouse, self._prices(), feature_version, self.dataset
        )

    def positions(self, transactions: str) -> Result:
        """Compute positions from transaction files."""
        return reports.portfolio_positions(
            self.warehouse.spark, transactions, self.dataset, self.strict
        )

    def value(
        self, transactions: str, max_age_days: int = MAX_PRICE_AGE_DAYS
    ) -> Result:
        """Compute the market value of open positions from transaction files."""
        prices_df = self._prices()
        return reports.portfolio_value(
            transactions,
            prices_df,
            self._as_of,
            self.dataset,
            max_age_days,
            self.strict,
        )

    def recommend(
        self,
        account: str,
        symbols: Sequence[str],
        max_age_days: int = MAX_PRICE_AGE_DAYS,
        record: bool = False,
    ) -> Result:
        """Preview recommendations for an account's symbols, or record them in the ledger."""
        requests_df = with_constants(self._symbols(symbols), account_id=account)
        prices_df = self._prices()
        if record:
            return advice.record_recommendations(
                self.warehouse,
                self.run,
                requests_df,
                prices_df,
                self._as_of,
                self.dataset,
                max_age_days,
                strict=self.strict,
            )
        closes_df = closes(
            self.dataset.bars(prices_df, self._as_of, self._symbols(symbols))
        )
        return Result(
            generate_recommendations(
                with_constants(requests_df, as_of_date=self._as_of),
                closes_df,
                max_age_days,
            )
        )

    def evaluate_recommendations(self, ids: Sequence[str] = ()) -> Result:
        """Evaluate recorded recommendations, optionally filtered by ID, and record the completed outcomes."""
        selected_df = _filter_by_ids(
            self.warehouse.read("recommendations"), "recommendation_id", ids
        )
        return advice.evaluate_recommendations(
            self.warehouse,
            self.run,
            selected_df,
            self._prices(),
            self._as_of,
            self.strict,
        )

    def recommendation_outcomes(self) -> DataFrame:
        """List the recorded outcomes with their recommendations."""
        return advice.read_recorded_outcomes(
            self.warehouse, self.warehouse.read("recommendations")
        )

    def recommendation_summary(self) -> DataFrame:
        """Summarise the recorded outcomes by strategy, version and action."""
        return outcomes.summarise_recommendations(self.recommendation_outcomes())

    def rank(
        self,
        allowlist: str | None = None,
        max_age_days: int = MAX_PRICE_AGE_DAYS,
        extremes: int | None = None,
    ) -> Result:
        """Rank the market or an allowlist by momentum, optionally showing only the top and bottom symbols."""
        prices_df = self._prices()
        symbols_df = self._allowed(allowlist) if allowlist else None
        result = reports.rank_market(
            prices_df,
            self._as_of,
            self.dataset,
            max_age_days,
            symbols_df,
            strict=self.strict,
        )
        ranked_df = (
            ranking.select_top_and_bottom(result.rows, extremes)
            if extremes
            else result.rows
        )
        return Result(ranked_df.orderBy("rank_no"), result.findings)

    def record_rankings(
        self, allowlists: str | None = None, max_age_days: int = MAX_PRICE_AGE_DAYS
    ) -> Result:
        """Rank each allowlist, or the whole market, and record the snapshots."""
        prices_df, as_of = self._prices(), self._as_of
        return rankings.record_rankings(
            self.warehouse,
            self.run,
            allowlists,
            prices_df,
            as_of,
            self.dataset,
            max_age_days,
        )

    def evaluate_rankings(self, ids: Sequence[str] = ()) -> Result:
        """Evaluate recorded rankings, optionally filtered by ID, and record the completed outcomes."""
        ranking_dfs = [
            _filter_by_ids(self.warehouse.read(name), snapshots.RUN_ID_COLUMN, ids)
            for name in ("ranking_runs", "ranking_candidates")
        ]
        return rankings.evaluate_rankings(
            self.warehouse,
            self.run,
            *ranking_dfs,
            self._prices(),
            self._as_of,
            self.strict,
        )

    def ranking_outcomes(self, ranking_run_id: str) -> DataFrame:
        """List one ranking's recorded outcomes in rank order."""
        return rankings.recorded_outcomes(self.warehouse, ranking_run_id)

    def ranking_summary(
        self, ids: Sequence[str] = (), bucket_size: int | None = None
    ) -> DataFrame:
        """Summarise the recorded ranking outcomes by action, or by top and bottom bucket."""
        evaluations_df = _filter_by_ids(
            self.warehouse.read("ranking_evaluations"), snapshots.RUN_ID_COLUMN, ids
        )
        if bucket_size is None:
            return outcomes.summarise_ranking_actions(evaluations_df)
        return outcomes.summarise_ranking_buckets(evaluations_df, bucket_size)

    def backtest(
        self,
        symbols: Sequence[str] = (),
        start: date | None = None,
        end: date | None = None,
        step: int = 1,
        summary: bool = False,
    ) -> Result:
        """Backtest the momentum signal and show per-session results or a summary."""
        symbols_df = self._symbols(symbols)
        result = reports.backtest_momentum(
            self._prices(),
            start,
            end,
            [step],
            self.dataset,
            symbols_df,
            strict=self.strict,
        )
        return (
            Result(backtest.summarise(result.rows), result.findings)
            if summary
            else result
        )

    def backtest_rankings(
        self,
        start: date,
        end: date,
        allowlists: str | None = None,
        bucket_size: int = RankingBacktest.bucket_size,
        step: int = RankingBacktest.step,
        summary: bool = False,
    ) -> Result:
        """Backtest momentum rankings for each allowlist or the whole market and show per-date results or a summary."""
        config = RankingBacktest(start, end, self._as_of, bucket_size, step)
        return reports.backtest_rankings(
            self._prices(), allowlists, config, self.dataset, summary, self.strict
        )

    def backtest_rotation(
        self,
        allowlists: str | None = None,
        portfolio_size: int = RotationStrategy.portfolio_size,
        step: int = RotationStrategy.step,
        cost_rate: float = RotationStrategy.cost_rate,
    ) -> Result:
        """Backtest the momentum rotation strategy, store the equity curves and show their performance metrics."""
        strategy = RotationStrategy(portfolio_size, step, cost_rate)
        result = experiments.record_rotation(
            self.warehouse, self.run, allowlists, self._prices(), strategy, self.dataset
        )
        return Result(summarise_curves(result.rows), result.findings)

    def run_status(self, ids: Sequence[str] = ()) -> DataFrame:
        """Show the current state of staging runs."""
        return runs.get_current_states(
            _filter_by_ids(self.warehouse.read("run_events"), "run_id", ids)
        )

    def update_run_state(self) -> Result:
        """Update run states and job high-water marks from the run events."""
        events_df = self.warehouse.read("run_events")
        control.apply_run_events(self.warehouse, events_df)
        return control.update_high_water_marks(self.warehouse, events_df)

    def run_quality(
        self,
        jobs: Sequence[str] = (),
        warning_rate: Decimal = RejectionLimits.warning,
        critical_rate: Decimal = RejectionLimits.critical,
    ) -> DataFrame:
        """Report each job's data quality status based on its latest run."""
        return runs.quality_status(
            self.run_status(), RejectionLimits(warning_rate, critical_rate), jobs
        )

    def refresh_status(self) -> DataFrame:
        """Show each feed's latest refresh."""
        return refreshes.get_latest_outcomes(self.warehouse.read("refresh_results"))

    def refresh_summary(self) -> DataFrame:
        """Summarise refresh reliability for each feed."""
        return refreshes.summarize_reliability(self.warehouse.read("refresh_results"))

    def refresh_health(
        self, feeds: Sequence[str] = (), failure_limit: int = 2
    ) -> DataFrame:
        """Report feed health based on consecutive refresh failures."""
        return refreshes.assess_feed_health(
            self.warehouse.read("refresh_results"), failure_limit, feeds
        )

    def audit_ledgers(self) -> DataFrame:
        """Count the stored records that violate ledger invariants."""
        return count_violations(
            {name: self.warehouse.read(name) for name in LEDGER_RULES}
        )

    @property
    def _as_of(self) -> date:
        return self.run.execution_date

    def _prices(self) -> DataFrame:
        return self.warehouse.read("daily_prices")

    def _chosen_dataset(self) -> DataFrame:
        exchange_df = create_values_df(
            self.warehouse.spark, "exchange", [self.dataset.exchange]
        )
        return with_constants(exchange_df, dataset_version=self.dataset.version)

    def _symbols(self, symbols: Sequence[str]) -> DataFrame | None:
        normalised = [symbol.strip().upper() for symbol in symbols]
        return (
            create_values_df(self.warehouse.spark, "symbol", normalised)
            if normalised
            else None
        )

    def _allowed(self, allowlist: str) -> DataFrame:
        raw_df = read_universe_files(self.warehouse.spark, allowlist).rows
        raise_on_findings(universes.find_skipped_universes(raw_df))
        return universes.get_requested_symbols(raw_df)


def _load_config(path: str | None) -> LakehouseConfig:
    return LakehouseConfig.from_toml(path) if path else DEFAULTS


def _filter_by_ids(df: DataFrame, id_column: str, ids: Sequence[str]) -> DataFrame:
    """Filter to the given IDs, raising ``ConfigError`` if any is missing. Return all rows if ``ids`` is empty."""
    if not ids:
        return df
    matched_df = df.filter(col(id_column).isin(*ids))
    missing_ids = set(ids) - {
        row[id_column] for row in matched_df.select(id_column).distinct().collect()
    }
    require(not missing_ids, f"no record has {id_column} {sorted(missing_ids)}")
    return matched_df
