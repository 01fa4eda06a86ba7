"""Closing prices, deduplicated by series and date.

Stored bars may contain any number of duplicates, so every analysis starts with a map-side aggregation to one row per
date. The number of dates then bounds the size of each series, making window functions safe even for skewed symbols.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    format_string,
    lag,
    row_number,
    year,
)

from barloom.functions.returns import to_price_ticks
from barloom.operators.columns import alias_columns
from barloom.operators.findings import as_findings
from barloom.operators.keys import join_by_key, find_duplicate_keys
from barloom.operators.ordered import skew_aware_sort

SERIES_KEY = ["exchange", "dataset_version", "symbol"]
MAX_PRICE_AGE_DAYS = 7


@dataclass(frozen=True)
class PriceDataset:
    """A price dataset identified by exchange and version."""

    exchange: str = "MAIN"
    version: str = "eod-v1"

    def bars(
        self,
        prices: DataFrame,
        until: date | None = None,
        symbols: DataFrame | None = None,
    ) -> DataFrame:
        """Filter ``prices`` to this dataset, and optionally to ``symbols`` and dates on or before ``until``."""
        in_dataset = (col("exchange") == self.exchange) & (
            col("dataset_version") == self.version
        )
        return filter_symbols(filter_as_of(prices, until).filter(in_dataset), symbols)


MAIN_PRICES = PriceDataset()


def filter_symbols(prices: DataFrame, symbols: DataFrame | None) -> DataFrame:
    """Filter to the given ``symbol`` values, or return all rows if ``symbols`` is None."""
    return (
        prices
        if symbols is None
        else join_by_key(prices, symbols.select("symbol"), ["symbol"], "left_semi")
    )


def filter_as_of(prices: DataFrame, as_of: date | None) -> DataFrame:
    """Return rows dated on or before ``as_of``.

    The ``trade_year`` filter enables partition pruning, since Spark cannot infer it from the date predicate.
    """
    if as_of is None:
        return prices
    if "trade_year" in prices.columns:
        prices = prices.filter(col("trade_year") <= as_of.year)
    return prices.filter(col("trade_date") <= as_of)


def closes(bars: DataFrame, series_key: list[str] | None = None) -> DataFrame:
    """Return the lowest positive ``close_price`` per ``series_key`` (``symbol`` by default) and ``trade_date``."""
    valid_bars = bars.filter("close_price > 0")
    return valid_bars.groupBy(*(series_key or ["symbol"]), "trade_date").agg(
        F.min("close_price").alias("close_price")
    )


def find_duplicate_dates(
    bars: DataFrame, selected_series: DataFrame | None = None
) -> DataFrame:
    """Return a finding for each duplicate date within a series, optionally limited to ``selected_series``."""
    key_columns = [*SERIES_KEY, "trade_date"]
    duplicates = (
        find_duplicate_keys(bars, key_columns)
        if selected_series is None
        else find_duplicate_keys(bars, key_columns).join(selected_series, SERIES_KEY)
    )
    detail = format_string("stored %d times", "key_row_count")
    return as_findings(
        duplicates, "REPEATED_PRICE_DATE", concat_ws(":", *key_columns), detail
    )


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by ``symbol`` and ordered by ascending ``trade_date``."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def simple_return(sessions: int = 1) -> Column:
    """Compute the unrounded simple return relative to the close ``sessions`` rows earlier."""
    ticks = to_price_ticks("close_price")
    lagged_ticks = lag(ticks, sessions).over(symbol_date_window())
    return (ticks - lagged_ticks) / lagged_ticks


def daily_returns(symbol_closes: DataFrame) -> DataFrame:
    """Compute ``daily_return`` between consecutive closes, regardless of date gaps. Drops each symbol's first row."""
    return symbol_closes.select(
        "symbol", "trade_date", simple_return().alias("daily_return")
    ).dropna()


def get_latest_rows(df: DataFrame, series_key: list[str], count: int) -> DataFrame:
    """Return the latest ``count`` rows per series with a ``recency`` rank, where 1 is the most recent."""
    recency_window = Window.partitionBy(*series_key).orderBy(desc("trade_date"))
    return df.withColumn("recency", row_number().over(recency_window)).filter(
        col("recency") <= count
    )


def recent_closes(prices: DataFrame, as_of: date, count: int) -> DataFrame:
    """Return the lowest stored close and row count for each series' last ``count`` dates, numbered from the oldest."""
    aggregations = alias_columns(
        close_price=F.min("close_price"), row_count=F.count("*")
    )
    latest_rows = get_latest_rows(
        filter_as_of(prices, as_of)
        .groupBy(*SERIES_KEY, "trade_date")
        .agg(*aggregations),
        SERIES_KEY,
        count,
    )
    observation_no = (
        F.max("recency").over(Window.partitionBy(*SERIES_KEY)) - col("recency") + 1
    )
    return latest_rows.select(
        *SERIES_KEY,
        "trade_date",
        observation_no.alias("observation_no"),
        "close_price",
        "row_count"
    )


def get_stored_closes(prices: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Return closes exactly as stored, sorted by symbol and date and optionally filtered to ``symbols``."""
    selected_closes = filter_symbols(prices, symbols).select(
        *SERIES_KEY, "trade_date", "close_price"
    )
    return skew_aware_sort(selected_closes, "symbol", "trade_date").withColumn(
        "trade_year", year("trade_date")
    )
