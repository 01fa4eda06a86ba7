"""Streaming job monitoring: run lifecycles and hourly metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when

from barloom.functions.rules import first_match
from barloom.monitoring.metrics import aggregate_hourly, tag_value
from barloom.monitoring.runs import WRITE_ORDER
from barloom.streaming.sinks import LiveTable, SinkConfig, deduplicate_stream


def track_run_lifecycles(sinks: SinkConfig, events: DataFrame) -> LiveTable:
    """Upsert each run's earliest start and latest end into ``run_lifecycles``, regardless of arrival order."""
    is_start = col("status") == "RUNNING"
    lifecycles_df = (
        events.groupBy("run_id")
        .agg(
            F.min(when(is_start, col("written_at"))).alias("opened_at"),
            F.max(when(~is_start, struct(*WRITE_ORDER, "status"))).alias("ending"),
        )
        .selectExpr(
            "run_id",
            "opened_at",
            "ending.written_at AS closed_at",
            "ending.status AS end_status",
        )
        .withColumn(
            "lifecycle",
            first_match(
                {"OPEN": "closed_at IS NULL", "NO_START": "opened_at IS NULL"}, "CLOSED"
            ),
        )
        .withColumn("duration_us", unix_micros("closed_at") - unix_micros("opened_at"))
    )
    return LiveTable(
        [sinks.upsert("run_lifecycles", lifecycles_df)],
        lambda: sinks.warehouse.read("run_lifecycles"),
    )


def track_metric_windows(sinks: SinkConfig, events: DataFrame) -> LiveTable:
    """Deduplicate metric events and upsert hourly aggregates of their finite values into ``metric_windows``."""
    finite_df = events.filter(F.abs("metric_value") < float("inf"))
    metrics_df = finite_df.select(
        "metric_id",
        "ts",
        tag_value("job").alias("job_name"),
        "metric_name",
        "metric_value",
    )
    hourly_df = aggregate_hourly(deduplicate_stream(metrics_df))
    return LiveTable(
        [sinks.upsert("metric_windows", hourly_df)],
        lambda: sinks.warehouse.read("metric_windows"),
    )
