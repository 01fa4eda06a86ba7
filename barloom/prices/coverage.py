"""Coverage metrics for stored price datasets: size, freshness, gaps and per-session fingerprints."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    row_number,
    trunc,
    when,
    xxhash64,
)

from barloom.errors import require
from barloom.functions.fields import plain_decimal
from barloom.functions.rules import first_match
from barloom.operators.checkpoints import checkpoint, prepare_lookup_table
from barloom.operators.columns import alias_columns
from barloom.operators.digests import sha256_of_lines
from barloom.prices.closes import SERIES_KEY
from barloom.schemas import OHLC

DATASET_KEY = ["exchange", "dataset_version"]
MAX_DATASET_AGE_DAYS = 3

# 2^14 registers keep the HyperLogLog sketch's standard error below 1%.
_SKETCH_PRECISION = 14


def coverage(
    prices: DataFrame, expected_datasets: DataFrame | None = None
) -> DataFrame:
    """Compute each dataset's date range and exact counts of rows, symbols and duplicate keys.

    Datasets in ``expected_datasets`` are included even if they have no rows.
    """
    key_counts = prices.groupBy(*SERIES_KEY, "trade_date").count()
    profiles = key_counts.groupBy(*DATASET_KEY).agg(
        *alias_columns(
            total_rows=F.sum("count"),
            distinct_symbols=count_distinct("symbol"),
            first_trade_date=F.min("trade_date"),
            last_trade_date=F.max("trade_date"),
            duplicate_business_key_count=count_if(col("count") > 1),
        )
    )
    return (
        profiles
        if expected_datasets is None
        else profiles.join(expected_datasets, DATASET_KEY, "full").fillna(0)
    )


def approximate_coverage(prices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and keys per dataset and period (month, year or ALL).

    HyperLogLog sketches are shuffled instead of the underlying rows.
    """
    monthly_sketches = prices.groupBy(
        *DATASET_KEY, trunc("trade_date", "month").alias("month")
    ).agg(
        *alias_columns(
            rows=count("*"),
            symbols=hll_sketch_agg(xxhash64("symbol"), _SKETCH_PRECISION),
            keys=hll_sketch_agg(xxhash64("symbol", "trade_date"), _SKETCH_PRECISION),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("ALL")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy(*DATASET_KEY, "period")
        .agg(
            F.sum("rows").alias("total_rows"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("approx_symbols"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("approx_keys"),
        )
    )


def freshness_status(age_days: Column, max_age_days: int) -> Column:
    """Return MISSING if the age is null, STALE if it exceeds ``max_age_days``, and FRESH otherwise."""
    require(max_age_days >= 0, "the maximum age must not be negative")
    return first_match(
        {"MISSING": age_days.isNull(), "STALE": age_days > max_age_days}, "FRESH"
    )


def freshness(
    prices: DataFrame,
    as_of: date,
    max_age_days: int = MAX_DATASET_AGE_DAYS,
    expected_datasets: DataFrame | None = None,
) -> DataFrame:
    """Report the age and freshness status of the latest price in each expected dataset.

    ``expected_datasets`` defaults to every combination of the exchanges and versions in ``prices``.
    """
    latest_dates = checkpoint(
        prices.groupBy(*DATASET_KEY).agg(F.max("trade_date").alias("latest_trade_date"))
    )
    if expected_datasets is None:
        key_values = latest_dates.agg(
            *[collect_set(name).alias(name) for name in DATASET_KEY]
        )
        expected_datasets = key_values.select(
            explode("exchange").alias("exchange"), "dataset_version"
        )
        expected_datasets = expected_datasets.withColumn(
            "dataset_version", explode("dataset_version")
        )
    age_days = col("actual_age_days")
    return (
        expected_datasets.join(latest_dates, DATASET_KEY, "left")
        .withColumn("actual_age_days", datediff(lit(as_of), "latest_trade_date"))
        .withColumn(
            "status",
            when(age_days < 0, "FUTURE").otherwise(
                freshness_status(age_days, max_age_days)
            ),
        )
    )


def missing_sessions(prices: DataFrame) -> DataFrame:
    """Return each range of missing sessions within a series. A session is any date on which its exchange has a bar."""
    exchange_window = Window.partitionBy("exchange").orderBy("trade_date")
    calendar = (
        prices.select("exchange", "trade_date")
        .distinct()
        .withColumn("session_no", row_number().over(exchange_window).cast("long"))
        .withColumn("session_before", lag("trade_date").over(exchange_window))
        .withColumn("session_after", lead("trade_date").over(exchange_window))
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("trade_date")
    series_dates = (
        prices.select(*SERIES_KEY, "trade_date")
        .distinct()
        .join(prepare_lookup_table(calendar), ["exchange", "trade_date"])
    )
    gap_columns = alias_columns(
        gap_start=lag("session_after").over(series_window),
        gap_end=col("session_before"),
        missing_sessions=col("session_no") - lag("session_no").over(series_window) - 1,
    )
    return series_dates.select(*SERIES_KEY, *gap_columns).filter("missing_sessions > 0")


def session_fingerprints(prices: DataFrame) -> DataFrame:
    """Compute a SHA-256 hash of the bars for each dataset and date, ignoring row order and lineage columns."""
    hash_columns = [
        "exchange",
        "symbol",
        "trade_date",
        *map(plain_decimal, OHLC),
        "volume_qty",
        "currency",
        "price_basis",
    ]
    serialised_bars = prices.select(
        *SERIES_KEY, "trade_date", concat_ws("|", *hash_columns).alias("line")
    )
    fingerprints = sha256_of_lines(
        serialised_bars,
        [*DATASET_KEY, "trade_date"],
        "line",
        ["symbol", "line"],
        "fingerprint",
    )
    return fingerprints.withColumnRenamed("line_count", "row_count")
