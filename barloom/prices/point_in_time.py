"""Point-in-time audit that detects look-ahead bias: recommendations that used a price before it was ingested."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    flatten,
    isnull,
    sort_array,
    struct,
    trunc,
    when,
)

from barloom.functions.rules import first_match
from barloom.operators.checkpoints import checkpoint, prepare_lookup_table
from barloom.operators.columns import alias_columns
from barloom.operators.keys import join_by_key, union_all
from barloom.operators.ordered import OrderedGroups, running_max
from barloom.prices.closes import SERIES_KEY

VERDICTS = {
    "UNKNOWN": "known_price_date IS NULL",
    "LOOK_AHEAD": "price_date > known_price_date",
    "OUTDATED": "price_date < known_price_date",
    "PRICE_DIFFERS": "reference_price != known_close",
}


def audit_recommendations(recommendations: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each recommendation's price with the latest close available when it was created.

    The lookup has two steps to avoid joining recommendations directly to price rows: find the latest trade date
    ingested by then, and then the latest version of that date. The first step joins on series and month to reduce
    skew when one symbol accounts for most recommendations.
    """
    recs = recommendations.withColumnRenamed("input_dataset_version", "dataset_version")
    recs = recs.withColumn("as_of_month", trunc("as_of_date", "month"))
    month_key = [*SERIES_KEY, "as_of_month"]
    ingestion_times = (
        recs.select(*month_key)
        .distinct()
        .join(_first_ingestion_times(prices), SERIES_KEY)
    )
    eligible_months = F.filter(
        "months", lambda month: month["trade_date"] <= col("as_of_month")
    )
    lookups = checkpoint(
        join_by_key(
            recs, ingestion_times.withColumn("months", eligible_months), month_key
        ).select(
            *SERIES_KEY,
            *alias_columns(trade_date=_latest_stored_date(), time=col("created_at")),
            "recommendation_id",
            "price_date",
            "reference_price",
        )
    )
    key = [*SERIES_KEY, "trade_date"]
    matched_prices = join_by_key(
        prices, prepare_lookup_table(lookups.select(*key).distinct()), key, "left_semi"
    )
    versions = matched_prices.groupBy(*key, col("ingested_at").alias("time")).agg(
        F.min("close_price").alias("close")
    )
    timeline = OrderedGroups.of(
        union_all(checkpoint(versions), lookups), key, ["time", "recommendation_id"]
    )
    version = when(isnull("recommendation_id"), struct("time", "close"))
    return (
        timeline.with_totals(known=running_max(version))
        .rows.filter("recommendation_id IS NOT NULL")
        .withColumns(
            {"known_price_date": col("trade_date"), "known_close": col("known.close")}
        )
        .withColumn("verdict", first_match(VERDICTS, "REPRODUCED"))
        .select("recommendation_id", "known_price_date", "known_close", "verdict")
    )


def _first_ingestion_times(prices: DataFrame) -> DataFrame:
    """Return each date's first ingestion time per series, nested by month so lookups can skip most of the history."""
    days = (
        prices.groupBy(*SERIES_KEY, "trade_date")
        .agg(F.min("ingested_at").alias("stored_at"))
        .repartition(*SERIES_KEY)
    )
    months = days.groupBy(*SERIES_KEY, trunc("trade_date", "month").alias("month")).agg(
        F.min("stored_at").alias("stored_at"),
        collect_list(struct("trade_date", "stored_at")).alias("days"),
    )
    month = struct(col("month").alias("trade_date"), "stored_at", "days")
    return months.groupBy(*SERIES_KEY).agg(
        sort_array(collect_list(month), asc=False).alias("months")
    )


def _latest_stored_date() -> Column:
    def was_available(entry: Column) -> Column:
        return (entry["trade_date"] <= col("as_of_date")) & (
            entry["stored_at"] <= col("created_at")
        )

    # The as-of month may match only because of a date after the as-of date, so also search the next older month.
    months = F.slice(F.filter("months", was_available), 1, 2)
    return array_max(F.filter(flatten(months["days"]), was_available)["trade_date"])
