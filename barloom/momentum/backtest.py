"""Backtests of the momentum signal, computed for all symbols in a single pass over their closing prices."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    median,
    percentile_approx,
    row_number,
    struct,
)

from barloom.errors import require
from barloom.functions.returns import exact_mean, rounded_return
from barloom.momentum.strategy import (
    BASELINE_STRATEGY,
    SIGNAL_COLUMNS,
    MomentumStrategy,
    hit_rate,
    is_correct,
    with_forward_return,
)
from barloom.operators.columns import explode_structs, alias_columns
from barloom.prices.closes import symbol_date_window

_QUANTILE_ACCURACY = 10_000


def observations(
    closes: DataFrame,
    start: date | None = None,
    end: date | None = None,
    steps: Sequence[int] = (1,),
    strategy: MomentumStrategy = BASELINE_STRATEGY,
) -> DataFrame:
    """Compute the signal and forward return for closes from ``start`` to ``end`` with a full lookback and horizon.

    For each step n in ``steps`` (output as ``step_observations``), sample each symbol's first eligible close and every
    n-th close after it.
    """
    require(min(steps) > 0, "a step must be positive")
    require(
        start is None or end is None or start <= end,
        "the start must not be after the end",
    )
    eligible_df = strategy.with_neighbours(closes).filter(
        "base_close IS NOT NULL AND future_price_date IS NOT NULL"
    )
    if start:
        eligible_df = eligible_df.filter(col("trade_date") >= start)
    if end:
        eligible_df = eligible_df.filter(col("trade_date") <= end)
    row_index = (
        row_number().over(symbol_date_window()) - 1 if max(steps) > 1 else lit(0)
    )
    sampled_df = (
        eligible_df.withColumn("index", row_index)
        .withColumn("step_observations", explode(lit(list(steps))))
        .filter("index % step_observations = 0")
    )
    return with_forward_return(strategy.with_signal(sampled_df)).select(
        "step_observations",
        "symbol",
        col("trade_date").alias("as_of_date"),
        *SIGNAL_COLUMNS,
        "future_price_date",
        "future_close_price",
        "forward_return",
    )


def summarise(observations_df: DataFrame) -> DataFrame:
    """Aggregate returns and hit rate by step, symbol and action. The trading day count bounds each median's input size."""
    return observations_df.groupBy("step_observations", "symbol", "action").agg(
        *alias_columns(
            observation_count=count("*"),
            average_forward_return=exact_mean("forward_return"),
            median_forward_return=median(col("forward_return").cast("double")),
            directional_correct_count=count_if(is_correct()),
            directional_hit_rate=hit_rate(),
        )
    )


def forward_return_quantiles(
    observations_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate forward return percentiles per action, with a relative rank error of at most 0.01%."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = observations_df.groupBy("action").agg(
        count("*").alias("observation_count"),
        percentile_approx("forward_return", fractions, _QUANTILE_ACCURACY).alias(
            "forward_return"
        ),
        lit(list(percentiles)).alias("percentile"),
    )
    exploded_df = quantiles_df.select(
        "action",
        "observation_count",
        inline(arrays_zip("percentile", "forward_return")),
    )
    return exploded_df.select(
        "action", "percentile", "observation_count", "forward_return"
    )


def run_parameter_sweep(
    closes: DataFrame,
    lookbacks: Sequence[int],
    horizons: Sequence[int],
    threshold_pcts: Sequence[int],
) -> DataFrame:
    """Compute market-wide results by action for every parameter combination.

    Momentum values that truncate to the same whole percentage yield the same action at every threshold. Closes are
    therefore pre-aggregated into those buckets, and only the few aggregate rows are exploded per combination.
    """
    close = col("close_price")
    max_threshold_pct = max(threshold_pcts)

    def bucket_momentum(lookback: int) -> Column:
        whole_pct = f"greatest(least(bigint(momentum_{lookback} * 100), {max_threshold_pct}), -{max_threshold_pct})"
        return expr(
            f"if(momentum_{lookback} IS NULL, NULL, {whole_pct}) AS band_{lookback}"
        )

    def aggregate_outcomes(horizon: int) -> Column:
        forward_return = col(f"forward_{horizon}")
        aggregates = alias_columns(
            observed=count(forward_return),
            total=F.sum(forward_return),
            rose=count_if(forward_return > 0),
            fell=count_if(forward_return < 0),
        )
        return struct(*aggregates).alias(f"outcome_{horizon}")

    def build_variant_struct(lookback: int, horizon: int, pct: int) -> Column:
        action = MomentumStrategy(threshold=Decimal(pct)).action(
            col(f"band_{lookback}")
        )
        key_cols = alias_columns(
            lookback=lit(lookback),
            horizon=lit(horizon),
            threshold_pct=lit(pct),
            action=action,
        )
        return struct(*key_cols, f"outcome_{horizon}.*")

    shifted_closes = {
        f"earlier_{n}": lag(close, n).over(symbol_date_window()) for n in lookbacks
    }
    shifted_closes |= {
        f"later_{n}": lead(close, n).over(symbol_date_window()) for n in horizons
    }
    returns = closes.withColumns(shifted_closes).select(
        *[
            rounded_return(close, col(f"earlier_{n}")).alias(f"momentum_{n}")
            for n in lookbacks
        ],
        *[
            rounded_return(col(f"later_{n}"), close).alias(f"forward_{n}")
            for n in horizons
        ],
    )
    return (
        returns.groupBy(*map(bucket_momentum, lookbacks))
        .agg(*map(aggregate_outcomes, horizons))
        .select(
            explode_structs(
                *starmap(
                    build_variant_struct, product(lookbacks, horizons, threshold_pcts)
                )
            )
        )
        .filter("action IS NOT NULL AND observed > 0")
        .groupBy("lookback", "horizon", "threshold_pct", "action")
        .agg(
            expr("sum(observed) AS observation_count"),
            expr("double(sum(total)) / sum(observed) AS average_forward_return"),
            expr(
                "sum(decode(action, 'BUY', rose, 'SELL', fell)) / sum(observed) AS directional_hit_rate"
            ),
        )
    )
