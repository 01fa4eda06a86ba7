"""Tests for skew-aware joins, which spread hot keys across tasks without relying on adaptive query execution."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from barloom.operators.joins import skew_aware_join
from barloom.operators.ordered import LARGE_GROUP_SETTING
from barloom.portfolio.valuation import with_latest_close
from barloom.prices.lookups import with_close_as_of
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_physical_plan,
    settings,
    collect_tuples,
)

NO_AQE_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    LARGE_GROUP_SETTING: "100",
    "spark.sql.adaptive.enabled": "false",
}
DAY = date(2024, 1, 2)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "plans",
    [{}, LARGE_DATA_SETTINGS, NO_AQE_SETTINGS],
    ids=["broadcast", "all salted", "one salted"],
)
@pytest.mark.parametrize("hot_key", [None, 7])
def test_skew_aware_join_returns_each_row_once_with_lookup_value(spark, plans, hot_key):
    keys = [*[hot_key] * 600, *range(50), None]
    values_by_key = {None: "none", **{key: str(key) for key in range(5, 70)}}
    df = spark.createDataFrame([(key,) for key in keys], "key int")
    lookup_df = spark.createDataFrame(
        list(values_by_key.items()), "key int, value string"
    )
    with settings(spark, plans):
        assert sorted(
            collect_tuples(skew_aware_join(df, lookup_df, ["key"])), key=str
        ) == sorted(((key, values_by_key.get(key)) for key in keys), key=str)
        assert skew_aware_join(df.limit(0), lookup_df, ["key"]).count() == 0
        assert skew_aware_join(df, lookup_df.limit(0), ["key"]).filter(
            "value IS NULL"
        ).count() == len(keys)


def test_skew_aware_join_avoids_shuffle_for_small_lookup(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skew_aware_join(
            spark.range(100), spark.range(10).withColumn("value", lit(1)), ["id"]
        )
        assert ") Exchange" not in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "priced",
    [
        lambda df, bars_df: with_close_as_of(df, bars_df, "day"),
        lambda df, bars_df: with_latest_close(df, bars_df, DAY),
    ],
    ids=["as of a day", "latest"],
)
def test_price_lookup_spreads_hot_symbol_across_partitions(spark, priced):
    df = spark.range(0, 4000, 1, 8).selectExpr(
        "string(if(id % 10 = 0, id, 0)) AS symbol", f"date'{DAY}' AS day"
    )
    bars_df = spark.range(4000).selectExpr(
        "string(id) AS symbol", f"date'{DAY}' AS trade_date", "id + 1 AS close_price"
    )
    with settings(spark, NO_AQE_SETTINGS):
        joined_df = priced(df, bars_df).filter(
            "coalesce(close_price, 0) = bigint(symbol) + 1"
        )
        assert joined_df.count() == 4000 and get_max_partition_fraction(joined_df) < 0.5
