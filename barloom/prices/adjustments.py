"""Price adjustments for splits and dividends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    first,
    lit,
    product,
    row_number,
    try_divide,
    when,
)

from barloom.operators.columns import alias_columns
from barloom.prices.closes import symbol_date_window

ADJUSTED_BASIS = "split_and_dividend_adjusted"


def adjust_for_corporate_actions(bars: DataFrame) -> DataFrame:
    """Compute two split- and dividend-adjusted series. Expects one unadjusted bar per symbol and date.

    ``adjusted_close`` is back-adjusted, so every new corporate action restates it. ``total_return_index`` starts at 1,
    reinvests dividends and is never restated, so use it for backtests.
    """
    close = col("close_price").cast("double")
    factor = expr("double(if(stock_splits = 0, 1, stock_splits))") * (
        1 + col("dividends").cast("double") / close
    )
    cumulative_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    future_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjusted_columns = alias_columns(
        adjusted_close=try_divide(
            close, coalesce(product("factor").over(future_window), lit(1.0))
        ),
        total_return_index=close
        / first(close).over(cumulative_window)
        * product("factor").over(cumulative_window),
    )
    # Ignore corporate actions on a symbol's first date because they precede the holding period.
    bars_with_factors = bars.withColumn(
        "factor",
        when(row_number().over(symbol_date_window()) > 1, factor).otherwise(1.0),
    )
    return bars_with_factors.select(
        "symbol", "trade_date", "close_price", *adjusted_columns
    )
