"""Trade execution quality: slippage against the close and follow-through on recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from barloom.functions.rules import first_match
from barloom.ingest.trades import POSITION_KEY, Trades
from barloom.operators.columns import alias_columns
from barloom.prices.closes import MAX_PRICE_AGE_DAYS
from barloom.prices.lookups import price_status, with_close_as_of
from barloom.schemas import QUANTITY


def slippage(
    trades: Trades, closes: DataFrame, max_age_days: int = MAX_PRICE_AGE_DAYS
) -> DataFrame:
    """Compute each trade's slippage as a fraction of the as-of close (positive is worse) and its fee rate on notional."""
    slippage_per_unit = expr(
        "if(side = 'BUY', unit_price - close_price, close_price - unit_price)"
    ).cast("double")
    return (
        with_close_as_of(trades.rows, closes, "trade_date", days=trades.keys)
        .withColumn("status", price_status("trade_date", max_age_days, "PRICED"))
        .select(
            "transaction_id",
            *POSITION_KEY,
            "trade_date",
            "side",
            "price_date",
            "close_price",
            "status",
            when(
                col("status") == "PRICED",
                slippage_per_unit / col("close_price").cast("double"),
            ).alias("slippage"),
            expr("double(fees) / (double(quantity) * double(unit_price)) AS fee_rate"),
        )
    )


def compute_follow_through(
    recommendations: DataFrame, trades: DataFrame, window_days: int = 7
) -> DataFrame:
    """Summarise the account's trades in the symbol over the ``window_days`` after each BUY or SELL recommendation.

    Trades are pre-aggregated by day and side, and each recommendation is exploded to one row per day. Each of those
    rows therefore joins to at most two rows, regardless of the account's trade count.
    """
    daily_trades = trades.groupBy(*POSITION_KEY, "trade_date", "side").agg(
        *alias_columns(trades=count("*"), quantity=F.sum("quantity"))
    )
    recommendation_days = (
        recommendations.filter("action IN ('BUY', 'SELL')")
        .withColumn("delay", explode(sequence(lit(1), lit(window_days))))
        .select(
            "recommendation_id",
            *POSITION_KEY,
            "action",
            date_add("as_of_date", "delay").alias("trade_date"),
        )
    )
    return (
        recommendation_days.join(daily_trades, [*POSITION_KEY, "trade_date"], "left")
        .groupBy("recommendation_id")
        .agg(
            expr("sum(if(side = action, trades, 0)) AS following_trades"),
            expr("sum(if(side != action, trades, 0)) AS opposing_trades"),
            expr("coalesce(sum(if(side = action, quantity, -quantity)), 0)")
            .cast(QUANTITY)
            .alias("net_quantity"),
            expr("min(if(side = action, trade_date, NULL)) AS first_follow_date"),
        )
        .withColumn(
            "verdict",
            first_match(
                {"FOLLOWED": "net_quantity > 0", "OPPOSED": "net_quantity < 0"},
                "NEUTRAL",
            ),
        )
    )
