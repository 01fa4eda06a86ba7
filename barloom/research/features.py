"""Point-in-time features that use only data available at each row's market close."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lag,
    row_number,
    stddev_samp,
    when,
)

from barloom.functions.returns import (
    annualise_volatility,
    rounded_return,
    has_variation,
)
from barloom.momentum.ranking import ranking_order
from barloom.momentum.strategy import BASELINE_STRATEGY
from barloom.operators.columns import alias_columns
from barloom.operators.ordered import OrderedGroups, position
from barloom.prices.closes import symbol_date_window, simple_return

# About one, three and twelve months.
MOMENTUM_SESSIONS = (20, 60, 240)
VOLATILITY_SESSIONS = 20


def with_rolling_stddev(
    closes_df: DataFrame, window_size: int = VOLATILITY_SESSIONS
) -> DataFrame:
    """Add ``return_1`` and its rolling sample standard ``deviation``, null until ``window_size`` returns exist."""
    rolling_stddev = stddev_samp("return_1").over(
        symbol_date_window().rowsBetween(1 - window_size, 0)
    )
    return closes_df.withColumn("return_1", simple_return()).withColumn(
        "deviation",
        when(row_number().over(symbol_date_window()) > window_size, rolling_stddev),
    )


def compute_time_series_features(closes_df: DataFrame) -> DataFrame:
    """Compute the daily return, momentum over several lookback periods and annualised volatility for each close."""
    return with_rolling_stddev(closes_df).select(
        "symbol",
        col("trade_date").alias("as_of_date"),
        "close_price",
        "return_1",
        *[
            simple_return(lookback).alias(f"momentum_{lookback}")
            for lookback in MOMENTUM_SESSIONS
        ],
        annualise_volatility(col("deviation")).alias(
            f"volatility_{VOLATILITY_SESSIONS}"
        ),
    )


def cross_sectional_momentum(
    closes_df: DataFrame,
    lookback: int = BASELINE_STRATEGY.lookback,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Compute each symbol's cross-sectional momentum rank, percentile, decile and z-score per session."""
    momentum_df = (
        closes_df.withColumn(
            "base_close", lag("close_price", lookback).over(symbol_date_window())
        )
        .filter("base_close IS NOT NULL")
        .withColumn(
            "momentum_return", rounded_return(col("close_price"), col("base_close"))
        )
        .select("trade_date", "symbol", "momentum_return")
    )
    session_groups = OrderedGroups.of(
        momentum_df, ["trade_date"], ranking_order(), sized_like
    )
    momentum = col("momentum_return").cast("double")
    session_stats_df = session_groups.rows.groupBy("trade_date").agg(
        *alias_columns(
            size=count("*"),
            mean=avg(momentum),
            deviation=when(has_variation(momentum), stddev_samp(momentum)),
        )
    )
    ranked_groups = (
        session_groups.with_totals(rank_no=position())
        .within("momentum_return")
        .with_totals(place_in_tie=position())
    )
    # Safe to broadcast: the statistics have only one row per trading session.
    return ranked_groups.rows.join(
        broadcast(session_stats_df), "trade_date"
    ).selectExpr(
        *momentum_df.columns,
        "rank_no",
        "(size - rank_no + place_in_tie) / size AS percentile",
        "int(10 * (rank_no - 1) DIV size + 1) AS decile",
        "try_divide(double(momentum_return) - mean, deviation) AS z_score",
    )
