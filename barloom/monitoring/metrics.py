"""Tagged counters, gauges and timings emitted by jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    coalesce,
    count,
    create_map,
    floor,
    lit,
    map_from_entries,
    max_by,
    struct,
    timestamp_seconds,
    transform,
    try_element_at,
    unix_seconds,
)

from barloom.functions.days import utc_date

# Tag key -> output column name.
RESERVED_TAGS = {"job": "job_name", "table": "table_name", "layer": "layer"}


def tag_value(key: Column | str) -> Column:
    """Return the last value for ``key`` in ``tags``, so that per-call tags override the defaults."""
    return try_element_at(F.filter("tags", lambda tag: tag["tag_key"] == key), lit(-1))[
        "tag_value"
    ]


def to_metric_rows(events: DataFrame) -> DataFrame:
    """Convert events to metrics table rows, promoting reserved tags to columns and storing the rest in a map."""
    custom_keys = array_except(array_compact("tags.tag_key"), lit(list(RESERVED_TAGS)))
    custom_tags = map_from_entries(
        transform(custom_keys, lambda key: struct(key, tag_value(key)))
    )
    return (
        events.withColumns(
            {column: tag_value(key) for key, column in RESERVED_TAGS.items()}
        )
        .withColumn("tags", coalesce(custom_tags, create_map()))
        .withColumn("event_date", utc_date("ts"))
    )


def aggregate_hourly(events: DataFrame) -> DataFrame:
    """Compute the count, sum, maximum and latest value per hour, ``job_name`` and metric. Supports streaming input."""
    hour = timestamp_seconds(floor(unix_seconds("ts") / 3600) * 3600)
    return events.groupBy(hour.alias("window_start"), "job_name", "metric_name").agg(
        count("*").alias("event_count"),
        F.sum("metric_value").alias("value_sum"),
        F.max("metric_value").alias("value_max"),
        max_by("metric_value", struct("ts", "metric_id")).alias("latest_value"),
    )
