"""Data quality audits for warehouse reports."""

from functools import partial

from pyspark.sql import DataFrame

from barloom.momentum import outcomes
from barloom.momentum.ranking_backtest import RankingBacktest
from barloom.monitoring import refreshes, runs
from barloom.operators.checkpoints import checkpoint
from barloom.operators.keys import union_all
from barloom.plans import reports
from barloom.plans.run import Source, run_concurrently
from barloom.prices import coverage
from barloom.quality.invariants import RESULT_RULES, count_violations
from barloom.sources.warehouse import Warehouse


def audit_results(
    warehouse: Warehouse,
    transactions: Source,
    allowlists: Source,
    plan: RankingBacktest,
) -> DataFrame:
    """Compute the main reports as of the plan's evaluation date and count the violations of each rule."""
    prices_df = warehouse.read("daily_prices")
    refresh_history_df = warehouse.read("refresh_results")
    as_of = plan.evaluation_date
    ranking_dfs = warehouse.read("ranking_runs"), warehouse.read("ranking_candidates")
    evaluated_df = checkpoint(
        outcomes.evaluate_rankings(*ranking_dfs, prices_df, as_of)
    )
    report_builders = {
        "ranking": lambda: reports.rank_market(prices_df, as_of).rows,
        "outcomes": lambda: evaluated_df,
        "backtest": lambda: reports.backtest_momentum(
            prices_df, plan.start, plan.end
        ).rows,
        "action_summary": lambda: outcomes.summarise_ranking_actions(evaluated_df),
        "bucket_summary": lambda: outcomes.summarise_ranking_buckets(evaluated_df),
        "ranking_backtest": lambda: reports.backtest_rankings(
            prices_df, allowlists, plan
        ).rows,
        "ranking_backtest_summary": lambda: reports.backtest_rankings(
            prices_df, allowlists, plan, summarise=True
        ).rows,
        "valuation": lambda: reports.portfolio_value(
            transactions, prices_df, as_of
        ).rows,
        "coverage": lambda: coverage.coverage(prices_df),
        "freshness": lambda: coverage.freshness(prices_df, as_of),
        "run_quality": lambda: runs.quality_status(
            runs.get_current_states(warehouse.read("run_events"))
        ),
        "refresh_reliability": lambda: refreshes.summarize_reliability(
            refresh_history_df
        ),
        "refresh_health": lambda: refreshes.assess_feed_health(refresh_history_df),
    }

    def audit_report(name: str) -> DataFrame:
        return checkpoint(
            count_violations({name: report_builders[name]()}, RESULT_RULES)
        )

    return union_all(
        *run_concurrently(
            warehouse.spark, *[partial(audit_report, name) for name in report_builders]
        )
    )
