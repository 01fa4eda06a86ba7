"""Per-symbol risk and performance metrics for buy-and-hold and the momentum strategy."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    product,
    regr_slope,
    stddev_samp,
    when,
)

from barloom.errors import require
from barloom.functions.returns import (
    annualise_volatility,
    to_price_ticks,
    rounded_return,
    sharpe_ratio,
    has_variation,
)
from barloom.momentum.strategy import BASELINE_STRATEGY, MomentumStrategy
from barloom.operators.columns import alias_columns
from barloom.prices.closes import symbol_date_window, simple_return


@dataclass(frozen=True)
class TradingCosts:
    """Transaction costs for opening or closing a position, as fractions of its value."""

    slippage_rate: float = 0.0005
    fee_rate: float = 0.0005

    def __post_init__(self) -> None:
        require(
            min(self.slippage_rate, self.fee_rate) >= 0 and self.rate < 1,
            "costs must be shares below 1",
        )

    @property
    def rate(self) -> float:
        """The combined slippage and fee rate."""
        return self.slippage_rate + self.fee_rate


DEFAULT_COSTS = TradingCosts()


def compute_buy_and_hold_metrics(closes: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute total return, volatility, Sharpe ratio, maximum drawdown and beta against the equal-weighted market."""
    close_ticks = to_price_ticks("close_price")
    daily_df = closes.withColumns(
        {
            "gain": simple_return(),
            "drawdown": 1 - close_ticks / F.max(close_ticks).over(symbol_date_window()),
        }
    )
    # Safe to broadcast: there is only one row per trading day.
    market_df = broadcast(
        daily_df.groupBy("trade_date").agg(avg("gain").alias("market_gain"))
    )
    market_return = when(col("gain").isNotNull(), col("market_gain"))
    metric_exprs = alias_columns(
        return_count=count("gain"),
        total_return=max_by(close_ticks, "trade_date")
        / min_by(close_ticks, "trade_date")
        - 1,
        volatility=annualise_volatility(stddev_samp("gain")),
        sharpe_ratio=sharpe_ratio("gain"),
        max_drawdown=F.max("drawdown"),
        beta=when(has_variation(market_return), regr_slope("gain", market_return)),
    )
    return (
        daily_df.join(market_df, "trade_date")
        .groupBy("symbol")
        .agg(*metric_exprs)
        .filter(col("return_count") >= min_returns)
    )


def backtest_strategy(
    closes: DataFrame,
    costs: TradingCosts = DEFAULT_COSTS,
    strategy: MomentumStrategy = BASELINE_STRATEGY,
) -> DataFrame:
    """Backtest the strategy and return equity curve metrics for each symbol.

    A BUY signal opens a long position at the closing price and a SELL signal exits it. Each trade incurs ``costs``.
    """
    base_close = lag("close_price", strategy.lookback).over(symbol_date_window())
    signals_df = (
        closes.withColumns({"gain": simple_return(), "base_close": base_close})
        .filter("base_close IS NOT NULL")
        .withColumn("momentum", rounded_return(col("close_price"), col("base_close")))
        .withColumn("action", strategy.action(col("momentum")))
    )
    target_position = last(
        expr("decode(action, 'BUY', 1, 'SELL', 0)"), ignorenulls=True
    ).over(symbol_date_window())
    position_changed = col("holding") != col("held")
    equity_curve_df = (
        signals_df.withColumn("holding", coalesce(target_position, lit(0)))
        .withColumn("held", lag("holding", 1, 0).over(symbol_date_window()))
        .withColumn(
            "growth",
            (1 + col("held") * col("gain"))
            * when(position_changed, 1 - costs.rate).otherwise(1.0),
        )
        .withColumn("equity", product("growth").over(symbol_date_window()))
        .withColumn("drawdown", 1 - col("equity") / _peak_equity())
    )
    metric_exprs = alias_columns(
        session_count=count("*"),
        trade_count=count_if(position_changed),
        final_equity=max_by("equity", "trade_date"),
        max_drawdown=F.max("drawdown"),
        volatility=annualise_volatility(stddev_samp("growth")),
        sharpe_ratio=sharpe_ratio(col("growth") - 1),
    )
    return (
        equity_curve_df.groupBy("symbol")
        .agg(*metric_exprs)
        .filter("session_count >= 2")
    )


def _peak_equity() -> Column:
    return greatest(F.max("equity").over(symbol_date_window()), lit(1.0))
