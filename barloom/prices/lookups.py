"""As-of and forward lookups of close prices that scale to any number of input rows.

A range join would match each row with its symbol's entire history. Instead, the distinct lookup dates are unioned
with the price series, resolved with a single window, and equi-joined back to the input. Each series grows by at most
one row per date, regardless of how many input rows share that date.

The input is scanned twice, once to extract the lookup dates. If it is expensive to compute, pass a cheaper DataFrame
as ``days``; it must contain at least the same series and dates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import count, datediff, expr, isnull, last

from barloom.functions.rules import first_match
from barloom.operators.joins import skew_aware_join


def with_close_as_of(
    df: DataFrame,
    closes: DataFrame,
    date_col: str,
    lookback: int = 0,
    days: DataFrame | None = None,
) -> DataFrame:
    """Add ``price_date`` and ``close_price`` from the symbol's latest close on or before ``date_col``, or nulls.

    If ``lookback`` is set, also add ``base_close``, the close that many observations earlier.
    """
    timeline, window = _build_lookup_timeline(
        closes, df if days is None else days, ["symbol"], date_col
    )
    window_cols = {"latest": last("close", ignorenulls=True).over(window)}
    price_exprs = ["latest.trade_date AS price_date", "latest.close_price"]
    if lookback:
        window_cols["base"] = expr(f"lag(close, {lookback + 1}) IGNORE NULLS").over(
            window
        )
        price_exprs.append("base.close_price AS base_close")
    lookup_df = (
        timeline.withColumns(window_cols)
        .filter("close IS NULL")
        .selectExpr("symbol", f"day AS {date_col}", *price_exprs)
    )
    return skew_aware_join(
        df, lookup_df.filter("symbol IS NOT NULL"), ["symbol", date_col], sized_by=days
    )


def with_later_close(
    df: DataFrame,
    closes: DataFrame,
    series_key: list[str],
    date_col: str,
    horizon: int,
    days: DataFrame | None = None,
) -> DataFrame:
    """Add the close ``horizon`` observations after ``date_col``, if any, and the count found, capped at ``horizon``."""
    timeline, window = _build_lookup_timeline(
        closes, df if days is None else days, series_key, date_col
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "later_count": count("close").over(unbounded_window)
        - count("close").over(window),
        "later": expr(f"lead(close, {horizon}) IGNORE NULLS").over(window),
    }
    lookup_df = (
        timeline.withColumns(window_cols)
        .filter("close IS NULL")
        .selectExpr(
            *series_key,
            f"day AS {date_col}",
            f"least(later_count, {horizon}) AS future_observations_found",
            "later.trade_date AS future_price_date",
            "later.close_price AS future_close_price",
        )
    )
    return df.join(lookup_df, [*series_key, date_col], "left")


def price_status(
    date_col: Column | str, max_age_days: int, valid_status: str
) -> Column:
    """Classify ``price_date`` relative to ``date_col`` as MISSING, STALE or otherwise ``valid_status``."""
    return first_match(
        {
            "MISSING": "price_date IS NULL",
            "STALE": datediff(date_col, "price_date") > max_age_days,
        },
        valid_status,
    )


def _build_lookup_timeline(
    closes: DataFrame, dates_df: DataFrame, series_key: list[str], date_col: str
) -> tuple[DataFrame, WindowSpec]:
    """Union closes with lookup dates. Lookup rows have a null ``close`` and sort after the close of the same date."""
    price_rows = closes.selectExpr(
        *series_key, "trade_date AS day", "struct(trade_date, close_price) AS close"
    )
    lookup_dates = dates_df.selectExpr(*series_key, f"{date_col} AS day").distinct()
    window = Window.partitionBy(*series_key).orderBy("day", "is_question")
    timeline = price_rows.unionByName(
        lookup_dates, allowMissingColumns=True
    ).withColumn("is_question", isnull("close"))
    return timeline, window
