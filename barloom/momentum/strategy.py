"""Momentum strategy: derive signals from trailing returns and evaluate them against forward returns."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    col,
    collect_list,
    count,
    count_if,
    expr,
    format_string,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from barloom.errors import require
from barloom.functions.returns import rounded_return
from barloom.functions.rules import first_match
from barloom.prices.closes import symbol_date_window, get_latest_rows
from barloom.schemas import SCORE

SIGNAL_COLUMNS = ["reference_price", "momentum_return", "score", "action"]


@dataclass(frozen=True)
class MomentumStrategy:
    """Strategy that buys on a gain, and sells on a loss, of at least ``threshold`` over ``lookback`` closes.

    Signals are evaluated ``horizon`` closes later.
    """

    name: str = "baseline_momentum"
    version: str = "v1"
    lookback: int = 20
    horizon: int = 20
    threshold: Decimal = Decimal("0.02")

    def __post_init__(self) -> None:
        require(
            self.lookback > 0 and self.horizon > 0,
            "lookback and horizon must be positive",
        )
        require(self.threshold > 0, "the threshold must be positive")

    def action(self, momentum: Column) -> Column:
        """Return BUY, HOLD or SELL, or null if ``momentum`` is null."""
        threshold = lit(self.threshold)
        return first_match(
            {
                "BUY": momentum >= threshold,
                "SELL": momentum <= -threshold,
                "HOLD": momentum.isNotNull(),
            }
        )

    def score(self, momentum: Column) -> Column:
        """Return the signal strength, scaled from 0 at -10% to 1 at +10% and clamped. It is not a probability."""
        raw_score = momentum * 5 + lit(Decimal("0.5"))
        return (
            when(raw_score < 0, 0)
            .when(raw_score > 1, 1)
            .otherwise(raw_score)
            .cast(SCORE)
        )

    def rationale(self, momentum: Column) -> Column:
        """Format the explanation stored with a recommendation."""
        template = f"{self.lookback}-day momentum return is %s%%; action follows the baseline momentum policy."
        return format_string(template, bround(momentum * 100, 2).cast("string"))

    def with_signal(self, df: DataFrame) -> DataFrame:
        """Replace ``close_price`` and ``base_close`` with the derived ``SIGNAL_COLUMNS``."""
        momentum = col("momentum_return")
        return (
            df.withColumn(
                "momentum_return", rounded_return(col("close_price"), col("base_close"))
            )
            .withColumns(
                {"score": self.score(momentum), "action": self.action(momentum)}
            )
            .withColumnRenamed("close_price", "reference_price")
            .drop("base_close")
        )

    def latest_signals(self, closes: DataFrame) -> DataFrame:
        """Return each symbol's signal at its latest close, with the underlying ``recent_closes`` sorted newest first.

        Symbols with insufficient history have a null ``base_date`` and null momentum.
        """
        recent_closes = sort_array(
            collect_list(struct("trade_date", "close_price")), asc=False
        )
        lookback_closes = get_latest_rows(closes, ["symbol"], self.lookback + 1)
        histories = lookback_closes.groupBy("symbol").agg(
            recent_closes.alias("recent_closes")
        )
        endpoint_prices = histories.selectExpr(
            "*",
            "recent_closes[0].trade_date AS price_date",
            "recent_closes[0].close_price AS close_price",
            f"get(recent_closes, {self.lookback}).trade_date AS base_date",
            f"get(recent_closes, {self.lookback}).close_price AS base_close",
        )
        return self.with_signal(endpoint_prices)

    def with_neighbours(self, closes: DataFrame) -> DataFrame:
        """Add the close ``lookback`` rows earlier and the date and close ``horizon`` rows later, where available."""
        return closes.withColumns(
            {
                "base_close": lag("close_price", self.lookback).over(
                    symbol_date_window()
                ),
                "future_price_date": lead("trade_date", self.horizon).over(
                    symbol_date_window()
                ),
                "future_close_price": lead("close_price", self.horizon).over(
                    symbol_date_window()
                ),
            }
        )


BASELINE_STRATEGY = MomentumStrategy()


def with_forward_return(df: DataFrame) -> DataFrame:
    """Add the return from ``reference_price`` to ``future_close_price``."""
    return df.withColumn(
        "forward_return",
        rounded_return(col("future_close_price"), col("reference_price")),
    )


def is_directional() -> Column:
    """Return whether ``action`` is BUY or SELL."""
    return col("action").isin("BUY", "SELL")


def is_correct() -> Column:
    """Return whether the sign of ``forward_return`` matches ``action``. A zero return counts as incorrect."""
    return expr(
        "action = 'BUY' AND forward_return > 0 OR action = 'SELL' AND forward_return < 0"
    )


def hit_rate() -> Column:
    """Aggregate the fraction of correct signals for rows grouped by ``action``; null for non-directional actions."""
    return when(is_directional(), count_if(is_correct()) / count("*"))
