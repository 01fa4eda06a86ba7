"""Backtest momentum rankings by comparing the forward returns of each universe's top and bottom buckets per date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    median,
    try_divide,
    when,
)

from barloom.errors import require
from barloom.functions.returns import exact_mean
from barloom.momentum.outcomes import assign_top_bottom_buckets
from barloom.momentum.ranking import ranking_order, get_universe_sessions
from barloom.momentum.strategy import (
    BASELINE_STRATEGY,
    MomentumStrategy,
    with_forward_return,
)
from barloom.operators.checkpoints import checkpoint
from barloom.operators.columns import alias_columns
from barloom.operators.ordered import rank_within_groups

_RANKING_KEY = ["universe_file", "trade_date"]


@dataclass(frozen=True)
class RankingBacktest:
    """Backtest that ranks every ``step`` sessions from ``start`` to ``end``, using closes up to ``evaluation_date``."""

    start: date
    end: date
    evaluation_date: date
    bucket_size: int = 10
    step: int = 20
    strategy: MomentumStrategy = BASELINE_STRATEGY

    def __post_init__(self) -> None:
        require(
            self.start <= self.end <= self.evaluation_date,
            "start, end and evaluation date must be in that order",
        )
        require(self.step > 0, "the step must be positive")

    def observations(self, closes: DataFrame, members: DataFrame) -> DataFrame:
        """Return one row per universe and date where both buckets are full and have no missing forward returns."""
        members = checkpoint(members)
        return self._observe(closes, members, self._attempted_dates(closes, members))

    def summary(self, closes: DataFrame, members: DataFrame) -> DataFrame:
        """Return each universe's attempted and completed date counts, and its rank spread hit rate, mean and median."""
        members = checkpoint(members)
        attempted_dates = self._attempted_dates(closes, members)
        date_results = attempted_dates.withColumnRenamed(
            "trade_date", "ranking_date"
        ).join(
            self._observe(closes, members, attempted_dates),
            ["universe_file", "ranking_date"],
            "left",
        )
        positive_count = count_if(col("rank_spread") > 0)
        universe_results = (
            members.select("universe_file")
            .distinct()
            .join(date_results, "universe_file", "left")
        )
        return universe_results.groupBy("universe_file").agg(
            *alias_columns(
                attempted_ranking_date_count=count("ranking_date"),
                completed_ranking_date_count=count("rank_spread"),
                positive_rank_spread_count=positive_count,
                rank_spread_hit_rate=try_divide(positive_count, count("rank_spread")),
                average_rank_spread=avg("rank_spread"),
                median_rank_spread=median("rank_spread"),
            )
        )

    def _attempted_dates(self, closes: DataFrame, members: DataFrame) -> DataFrame:
        """Return every ``step``-th trading session of each universe between ``start`` and ``end``."""
        sessions = get_universe_sessions(
            closes.filter(col("trade_date").between(self.start, self.end)), members
        )
        return checkpoint(
            sessions.filter(col("session_index") % self.step == 0).drop("session_index")
        )

    def _observe(
        self, closes: DataFrame, members: DataFrame, attempted_dates: DataFrame
    ) -> DataFrame:
        available_closes = closes.filter(col("trade_date") <= self.evaluation_date)
        # Safe to broadcast: at most one row per day from start to end.
        ranking_dates = broadcast(attempted_dates.select("trade_date").distinct())
        eligible_closes = (
            self.strategy.with_neighbours(available_closes)
            .filter("base_close IS NOT NULL")
            .join(ranking_dates, "trade_date", "left_semi")
        )
        candidates = attempted_dates.join(members, "universe_file").join(
            eligible_closes, ["symbol", "trade_date"]
        )
        signals = with_forward_return(self.strategy.with_signal(candidates))
        signals = signals.select(
            *_RANKING_KEY, "symbol", "momentum_return", "forward_return"
        )
        bucketed = assign_top_bottom_buckets(
            rank_within_groups(
                signals, _RANKING_KEY, ranking_order(), members.select("universe_file")
            ),
            self.bucket_size,
        )

        def get_bucket_returns(bucket: str) -> Column:
            return when(col("bucket") == bucket, col("forward_return"))

        top_returns = get_bucket_returns("TOP")
        bottom_returns = get_bucket_returns("BOTTOM")
        date_results = bucketed.groupBy(*_RANKING_KEY).agg(
            *alias_columns(
                outcomes=count("forward_return"),
                ranked_count=F.max("group_size"),
                top_average_forward_return=exact_mean(top_returns),
                bottom_average_forward_return=exact_mean(bottom_returns),
                top_positive_return_rate=count_if(top_returns > 0) / self.bucket_size,
                bottom_positive_return_rate=count_if(bottom_returns > 0)
                / self.bucket_size,
                rank_spread=(F.sum(top_returns) - F.sum(bottom_returns)).cast("double")
                / self.bucket_size,
            )
        )
        complete_results = date_results.filter(col("outcomes") == 2 * self.bucket_size)
        return complete_results.drop("outcomes").withColumnRenamed(
            "trade_date", "ranking_date"
        )
