"""Point-in-time trade recommendations per account and symbol."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from barloom.errors import require
from barloom.functions.rules import first_match
from barloom.momentum.strategy import (
    BASELINE_STRATEGY,
    SIGNAL_COLUMNS,
    MomentumStrategy,
)
from barloom.prices.closes import MAX_PRICE_AGE_DAYS
from barloom.prices.lookups import with_close_as_of


def generate_recommendations(
    requests: DataFrame,
    closes: DataFrame,
    max_age_days: int = MAX_PRICE_AGE_DAYS,
    strategy: MomentumStrategy = BASELINE_STRATEGY,
    days: DataFrame | None = None,
) -> DataFrame:
    """Generate a recommendation for each ``account_id``, ``symbol`` and ``as_of_date`` from closes up to that date.

    The signal columns are null unless ``status`` is OK. ``days`` is an optional, cheaper source of the requested
    symbols and dates.
    """
    require(max_age_days >= 0, "the maximum price age must not be negative")
    rejection_rules = {
        "SHORT_HISTORY": "base_close IS NULL",
        "STALE": f"datediff(as_of_date, price_date) > {max_age_days}",
    }
    masked_cols = {
        name: when(col("status") == "OK", col(name))
        for name in ("price_date", "close_price")
    }
    return (
        with_close_as_of(requests, closes, "as_of_date", strategy.lookback, days)
        .withColumn("status", first_match(rejection_rules, "OK"))
        .withColumns(masked_cols)
        .transform(strategy.with_signal)
        .select(
            "account_id",
            "symbol",
            "as_of_date",
            "status",
            "price_date",
            *SIGNAL_COLUMNS,
        )
    )
