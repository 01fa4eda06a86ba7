"""Completeness checks for exchange files: price continuity across sessions and delivery status per feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    datediff,
    explode,
    lag,
    lit,
    posexplode,
    sort_array,
    upper,
    when,
)

from barloom.functions.days import exchange_local_date
from barloom.functions.rules import first_match
from barloom.ingest import exchange, lines
from barloom.operators.checkpoints import checkpoint
from barloom.operators.columns import alias_columns
from barloom.operators.keys import first_per_key

CONTINUITY_RULES = {
    "FIRST": "prior_date IS NULL",
    "MISSED_SESSION": "missed_sessions > 0",
    "NO_PREV_CLOSE": "prev_close IS NULL",
    "CONTINUOUS": "prev_close = prior_close",
}
DELIVERY_RULES = {
    "ON_TIME": "days_late = 0",
    "LATE": "days_late > 0",
    "BAD": "was_tried",
}
_LISTING_KEY = ["symbol", "series"]


def check_close_continuity(raw_rows: DataFrame) -> DataFrame:
    """Compare each bar's reported ``prev_close`` with the close of the listing's previous bar.

    A session gap between the two indicates a missed file. Otherwise, a PRICE_BREAK suggests a split or bonus issue.
    Bars are deduplicated by keeping the first valid line, and a session is any date with at least one bar.
    """
    key_columns = [*_LISTING_KEY, "trade_date"]
    valid_rows = lines.valid(exchange.validate_rows(raw_rows))
    quotes = valid_rows.withColumn("series", upper("series")).select(
        *key_columns, *exchange.LINE_KEY, "prev_close", "close_price"
    )
    bars = checkpoint(
        first_per_key(quotes, key_columns, exchange.LINE_KEY).drop(*exchange.LINE_KEY)
    )
    # The calendar has one row per session, so it is small enough to broadcast.
    calendar = broadcast(
        _sessions(bars).select(posexplode("sessions").alias("session_no", "trade_date"))
    )
    listing_window = Window.partitionBy(*_LISTING_KEY).orderBy("trade_date")
    lag_columns = alias_columns(
        prior_date=lag("trade_date").over(listing_window),
        prior_close=lag("close_price").over(listing_window),
        missed_sessions=(
            col("session_no") - lag("session_no").over(listing_window) - 1
        ).cast("long"),
    )
    close_ratio = col("prev_close").cast("double") / col("prior_close").cast("double")
    bars_with_prior = bars.join(calendar, "trade_date").select(
        *bars.columns, *lag_columns
    )
    return bars_with_prior.withColumns(
        {
            "close_ratio": close_ratio,
            "verdict": first_match(CONTINUITY_RULES, "PRICE_BREAK"),
        }
    )


def build_delivery_calendar(raw_rows: DataFrame) -> DataFrame:
    """Return the delivery status per feed and session: ON_TIME, LATE, BAD (only invalid files) or MISSING.

    A session is a date for which any feed has a valid file. Files are on time if received by that exchange-local date.
    """
    equity_date = when(col("series") == exchange.EQUITY_SERIES, col("trade_date"))
    arrivals = alias_columns(
        arrived_at=F.min("received_at"), dates=collect_set(equity_date)
    )
    arrivals = (
        exchange.validate_rows(raw_rows).groupBy(*exchange.FILE_KEY).agg(*arrivals)
    )
    files = checkpoint(
        exchange.profile_files(raw_rows)
        .select(*exchange.FILE_KEY, "trade_date")
        .join(arrivals, exchange.FILE_KEY)
    )
    # The file-level trade_date is null for invalid files. For valid files, it is the single date shared by their rows.
    valid_arrival_time = when(col("trade_date").isNotNull(), col("arrived_at"))
    attempts = files.select(
        "feed", *alias_columns(sound_at=valid_arrival_time, trade_date=explode("dates"))
    )
    attempts = attempts.groupBy("feed", "trade_date").agg(
        *alias_columns(delivered_at=F.min("sound_at"), was_tried=lit(True))
    )
    feeds = (
        files.select("feed")
        .distinct()
        .withColumn("sessions", _sessions(files).scalar())
    )
    delay_days = datediff(exchange_local_date("delivered_at"), "trade_date")
    return (
        feeds.select("feed", explode("sessions").alias("trade_date"))
        .join(attempts, ["feed", "trade_date"], "left")
        .withColumn("days_late", when(delay_days < 0, 0).otherwise(delay_days))
        .select(
            "feed",
            "trade_date",
            first_match(DELIVERY_RULES, "MISSING").alias("status"),
            "delivered_at",
            "days_late",
        )
    )


def _sessions(df: DataFrame) -> DataFrame:
    """Return a single row with an array of the distinct trade dates in ascending order."""
    return df.agg(sort_array(collect_set("trade_date")).alias("sessions"))
