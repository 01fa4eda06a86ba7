"""Volume anomaly detection and reconciliation of vendor prices against exchange prices."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from barloom.functions.rules import first_match
from barloom.operators.columns import alias_columns, where_computed


def detect_volume_anomalies(
    bars: DataFrame, lookback: int = 20, spike_factor: int = 5
) -> DataFrame:
    """Return days with zero volume or at least ``spike_factor`` times the symbol's baseline volume.

    The baseline is the median over the previous ``lookback`` sessions. Days without a positive baseline are skipped.
    """
    daily_volumes = bars.groupBy("symbol", "trade_date").agg(
        F.max("volume_qty").alias("volume_qty")
    )
    # Slicing one array of daily volumes per symbol is far cheaper than collecting a sliding window for every row.
    volumes_by_date = sort_array(collect_list(struct("trade_date", "volume_qty")))
    volume_series = daily_volumes.groupBy("symbol").agg(volumes_by_date.alias("days"))
    volumes_with_baseline = (
        volume_series.withColumn("volumes", col("days.volume_qty"))
        .select("symbol", "volumes", posexplode("days").alias("index", "day"))
        .filter(col("index") >= lookback)
        .selectExpr(
            "symbol",
            "day.*",
            f"sort_array(slice(volumes, index - {lookback} + 1, {lookback})) AS earlier",
        )
        .withColumn(
            "baseline_volume",
            expr(f"earlier[{(lookback - 1) // 2}] / 2 + earlier[{lookback // 2}] / 2"),
        )
    )
    anomaly = first_match(
        {
            "NO_TRADING": "volume_qty = 0",
            "SPIKE": f"volume_qty >= {spike_factor} * baseline_volume",
        }
    )
    return (
        volumes_with_baseline.withColumns(
            {
                "volume_ratio": try_divide("volume_qty", "baseline_volume"),
                "anomaly": anomaly,
            }
        )
        .transform(where_computed, expr("baseline_volume > 0 AND anomaly IS NOT NULL"))
        .drop("earlier")
    )


def reconcile_sources(
    vendor_bars: DataFrame,
    official_bars: DataFrame,
    tolerance: Decimal = Decimal("0.001"),
) -> DataFrame:
    """Compare two sources' closes and volumes per symbol on shared dates. Expects one bar per symbol and date in each."""
    matched_bars = vendor_bars.alias("vendor").join(
        official_bars.alias("official"), ["symbol", "trade_date"]
    )
    vendor_close = col("vendor.close_price")
    official_close = col("official.close_price")
    match_status = first_match(
        {"AGREES": "close_mismatches = 0", "DIFFERS": "close_mismatches = shared_days"},
        "MIXED",
    )
    aggregations = alias_columns(
        shared_days=count("*"),
        close_mismatches=count_if(
            F.abs(vendor_close - official_close) > official_close * lit(tolerance)
        ),
        volume_mismatches=count_if(
            col("vendor.volume_qty") != col("official.volume_qty")
        ),
        mean_close_ratio=avg(
            vendor_close.cast("double") / official_close.cast("double")
        ),
    )
    return (
        matched_bars.groupBy("symbol")
        .agg(*aggregations)
        .withColumn("verdict", match_status)
    )
