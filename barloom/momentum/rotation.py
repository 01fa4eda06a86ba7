"""Simulate one portfolio per universe that rebalances into its highest-momentum symbols at fixed intervals.

Holdings depend only on prices, and transaction costs are proportional to equity. Each holding period is therefore
computed independently with a starting equity of 1, and the equity curve is the cumulative product of the periods.
This avoids looping over sessions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    product,
    row_number,
    sequence,
    stddev_samp,
    when,
    zeroifnull,
)

from barloom.errors import require
from barloom.functions.returns import (
    annualise_volatility,
    to_price_ticks,
    rounded_return,
    sharpe_ratio,
)
from barloom.momentum.ranking import ranking_order, get_universe_sessions
from barloom.momentum.strategy import BASELINE_STRATEGY, MomentumStrategy
from barloom.operators.checkpoints import checkpoint
from barloom.operators.columns import alias_columns
from barloom.operators.keys import union_all
from barloom.prices.closes import symbol_date_window, filter_symbols

_SESSION_KEY = ["universe_file", "market_day"]


@dataclass(frozen=True)
class RotationStrategy:
    """Equal-weight portfolio of the top ``portfolio_size`` symbols, rebalanced every ``step`` sessions.

    Transaction costs are charged at ``cost_rate`` on turnover.
    """

    portfolio_size: int = 10
    step: int = 20
    cost_rate: float = 0.001
    strategy: MomentumStrategy = BASELINE_STRATEGY

    def __post_init__(self) -> None:
        require(
            self.portfolio_size > 0 and self.step > 0,
            "the portfolio size and the step must be positive",
        )
        require(
            0 <= self.cost_rate < 0.5, "the cost rate must be a share below one half"
        )

    def curves(self, closes: DataFrame, members: DataFrame) -> DataFrame:
        """Return the holding count, equity, peak equity and cumulative costs per universe and session.

        Each curve starts at the universe's first rebalance.
        """
        members = checkpoint(members)
        window_cols = {
            "base_close": lag("close_price", self.strategy.lookback).over(
                symbol_date_window()
            ),
            "next_date": lead("trade_date").over(symbol_date_window()),
        }
        closes = checkpoint(filter_symbols(closes, members).withColumns(window_cols))
        calendar = broadcast(checkpoint(_build_market_calendar(closes)))
        sessions = checkpoint(self._sessions(closes, members, calendar))
        holdings = checkpoint(
            self._picks(closes, members, sessions.filter(col("day") % self.step == 0))
        )

        # ``worth`` refers to the holding period that contains or ends on the session; ``weight`` to the one it starts.
        position_values = self._worth(holdings, _build_quotes(closes, calendar))
        positions = union_all(
            position_values, holdings.select(*_SESSION_KEY, "symbol", "weight")
        )
        return self._compounded(_aggregate_sessions(sessions, positions))

    def _sessions(
        self, closes: DataFrame, members: DataFrame, calendar: DataFrame
    ) -> DataFrame:
        """Return each universe's sessions, starting at its first rebalance (``day`` 0).

        Positions opened in a session are held until its ``exit_day``.
        """
        sessions = get_universe_sessions(closes, members).withColumn(
            "day", col("session_index") - self.strategy.lookback
        )
        window = Window.partitionBy("universe_file").orderBy("trade_date")
        last_day = last("market_day").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return (
            sessions.filter("day >= 0")
            .join(calendar, "trade_date")
            .withColumn(
                "exit_day",
                coalesce(lead("market_day", self.step).over(window), last_day),
            )
            .select(*_SESSION_KEY, "trade_date", "day", "exit_day")
        )

    def _picks(
        self, closes: DataFrame, members: DataFrame, rebalances: DataFrame
    ) -> DataFrame:
        rebalance_dates = broadcast(rebalances.select("trade_date").distinct())
        signals = (
            closes.drop("next_date")
            .dropna()
            .join(rebalance_dates, "trade_date", "left_semi")
        )
        candidates = rebalances.join(members, "universe_file").join(
            signals, ["symbol", "trade_date"]
        )
        rebalance_window = Window.partitionBy(*_SESSION_KEY)
        # Spark applies the row_number limit before the shuffle, so no single task receives all of a large universe.
        return (
            candidates.withColumn(
                "momentum_return", rounded_return(col("close_price"), col("base_close"))
            )
            .withColumn(
                "rank_no", row_number().over(rebalance_window.orderBy(*ranking_order()))
            )
            .filter(col("rank_no") <= self.portfolio_size)
            .withColumn("weight", 1 / count("*").over(rebalance_window))
            .select(
                *_SESSION_KEY,
                "exit_day",
                "symbol",
                "weight",
                to_price_ticks("close_price").alias("entry_ticks")
            )
        )

    def _worth(self, holdings: DataFrame, quotes: DataFrame) -> DataFrame:
        """Mark each holding to market at its latest close, on every market day up to and including the next rebalance.

        Holdings are range-joined to quotes in bins of ``step`` days, so each is shuffled once per bin instead of once
        per day. Only rebalances need ``symbol``; it is null on other days so their positions aggregate into one row.
        """

        def to_bin(day_col: str) -> Column:
            return floor(col(day_col) / self.step)

        positions = holdings.withColumnRenamed("market_day", "entry_day")
        positions = positions.withColumn(
            "stretch", explode(sequence(to_bin("entry_day"), to_bin("exit_day")))
        )
        priced_positions = (
            positions.join(
                quotes.withColumn("stretch", to_bin("close_day")), ["symbol", "stretch"]
            )
            .filter("close_day BETWEEN entry_day AND exit_day")
            .withColumn(
                "market_day",
                expr(
                    "explode(sequence(close_day, least(close_day + idle_days, exit_day)))"
                ),
            )
            .filter("market_day > entry_day")
        )
        symbol = when(col("market_day") == col("exit_day"), col("symbol"))
        market_value = col("weight") * (col("close_ticks") / col("entry_ticks"))
        return priced_positions.select(
            *_SESSION_KEY, *alias_columns(symbol=symbol, worth=market_value)
        )

    def _compounded(self, sessions: DataFrame) -> DataFrame:
        running_window = Window.partitionBy("universe_file").orderBy("day")
        is_rebalance = col("day") % self.step == 0
        cost = when(is_rebalance, self.cost_rate * col("turnover"))
        base_equity = product(col("growth") * (1 - cost)).over(running_window)
        sessions = sessions.withColumn(
            "equity", base_equity * when(is_rebalance, 1.0).otherwise(col("growth"))
        )
        holding_count = last(when(is_rebalance, col("bought")), ignorenulls=True).over(
            running_window
        )
        return sessions.select(
            "universe_file",
            "trade_date",
            zeroifnull(holding_count).cast("int").alias("holding_count"),
            "equity",
            greatest(F.max("equity").over(running_window), lit(1.0)).alias(
                "peak_equity"
            ),
            F.sum(col("equity") * cost / (1 - cost))
            .over(running_window)
            .alias("costs_paid"),
        )


def _build_market_calendar(closes: DataFrame) -> DataFrame:
    """Number the distinct trade dates as ``market_day``. The result does not grow with symbols or universes."""
    dates = closes.select("trade_date").dropna().distinct()
    return dates.withColumn(
        "market_day", row_number().over(Window.orderBy("trade_date"))
    )


def _build_quotes(closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each close with its market day and ``idle_days``, the gap before its symbol's next close, or null."""
    quotes = closes.join(
        calendar.selectExpr("trade_date", "market_day AS close_day"), "trade_date"
    )
    quotes = quotes.join(
        calendar.selectExpr("trade_date AS next_date", "market_day AS next_day"),
        "next_date",
        "left",
    )
    idle_days = col("next_day") - col("close_day") - 1
    return quotes.select(
        "symbol",
        "close_day",
        *alias_columns(close_ticks=to_price_ticks("close_price"), idle_days=idle_days)
    )


def _aggregate_sessions(sessions: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate each session's positions into ``growth``, ``turnover`` and the number of symbols ``bought``.

    A session's positions are spread across tasks, so partial aggregation before the shuffle would only use memory.
    """
    combined = union_all(sessions, positions).repartition(*_SESSION_KEY)
    aggs = alias_columns(
        worth=F.sum("worth"),
        weight=F.sum("weight"),
        trade_date=F.max("trade_date"),
        day=F.max("day"),
    )
    window = Window.partitionBy(*_SESSION_KEY)
    weight_change = F.abs(
        zeroifnull("weight") - zeroifnull(col("worth") / col("growth"))
    )
    return (
        combined.groupBy(*_SESSION_KEY, "symbol")
        .agg(*aggs)
        .withColumn("growth", F.sum("worth").over(window))
        .withColumns(
            {
                "turnover": F.sum(weight_change).over(window),
                "bought": count("weight").over(window),
            }
        )
        .filter("day IS NOT NULL")
        .fillna({"growth": 1.0})
    )


def summarise_curves(curves: DataFrame) -> DataFrame:
    """Compute each universe's total return, annualised volatility, Sharpe ratio and maximum drawdown, net of costs."""
    prev_equity = lag("equity", 1, 1.0).over(
        Window.partitionBy("universe_file").orderBy("trade_date")
    )
    metrics = alias_columns(
        total_return=max_by("equity", "trade_date") - 1,
        volatility=annualise_volatility(stddev_samp("gain")),
        sharpe_ratio=sharpe_ratio("gain"),
        max_drawdown=F.max(1 - col("equity") / col("peak_equity")),
    )
    return (
        curves.withColumn("gain", col("equity") / prev_equity - 1)
        .groupBy("universe_file")
        .agg(*metrics)
    )
