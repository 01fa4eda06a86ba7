"""Daily refresh status, and feed reliability and health over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, expr, isnull, lit, struct

from barloom.errors import require
from barloom.functions.rules import first_match
from barloom.monitoring.runs import SUCCEEDED, RejectionLimits, select_requested
from barloom.operators.joins import skew_aware_join
from barloom.operators.keys import last_per_key
from barloom.prices.coverage import freshness_status

FINISH_ORDER = ["finished_at", "run_id"]


def assess_refresh_status(
    feeds: DataFrame, as_of: date, max_age_days: int, limits: RejectionLimits
) -> DataFrame:
    """Derive each feed's freshness, quality and overall status from its staging counts and ``latest_trade_date``."""
    error_expr = (
        "CASE WHEN freshness_status != 'FRESH' THEN 'prices are ' || freshness_status"
        " WHEN quality_status = 'CRITICAL' THEN 'too many rows were rejected' END"
    )
    status_rules = {
        "FAILED": "error_message IS NOT NULL",
        "COMPLETED_WITH_WARNINGS": "quality_status = 'WARNING'",
    }
    age_days = datediff(lit(as_of), "latest_trade_date")
    return (
        feeds.withColumn("freshness_status", freshness_status(age_days, max_age_days))
        .withColumn(
            "quality_status",
            limits.quality_status(failed=lit(False), doubtful=col("files_failed") > 0),
        )
        .withColumn("error_message", expr(error_expr))
        .withColumn("status", first_match(status_rules, "COMPLETED"))
    )


def get_latest_outcomes(refreshes: DataFrame) -> DataFrame:
    """Return the most recently finished refresh for each feed."""
    return last_per_key(refreshes, ["feed"], FINISH_ORDER)


def history(refreshes: DataFrame) -> DataFrame:
    """Return all refreshes ordered by finish time."""
    return refreshes.orderBy(*FINISH_ORDER)


def summarize_reliability(refreshes: DataFrame) -> DataFrame:
    """Compute each feed's refresh counts by status, success rate and latest successful finish time."""
    metrics = (
        "count(*) AS total_refreshes",
        "count_if(status = 'COMPLETED') AS completed_count",
        "count_if(status = 'COMPLETED_WITH_WARNINGS') AS completed_with_warnings_count",
        "count_if(status = 'FAILED') AS failed_count",
        f"count_if({SUCCEEDED}) / count(*) AS success_rate",
        f"max(finished_at) FILTER (WHERE {SUCCEEDED}) AS latest_successful_finished_at",
    )
    return refreshes.groupBy("feed").agg(*map(expr, metrics))


def assess_feed_health(
    refreshes: DataFrame, failure_limit: int = 2, feeds: Sequence[str] = ()
) -> DataFrame:
    """Assess the health of all feeds, or the given ``feeds``: CRITICAL after ``failure_limit`` consecutive failures.

    Consecutive failures are counted since the last non-failed refresh, which needs two aggregations and no sort.
    """
    require(failure_limit > 0, "the failure limit must be positive")
    finish_key = struct(*FINISH_ORDER)
    last_successes = (
        refreshes.filter("status != 'FAILED'")
        .groupBy("feed")
        .agg(F.max(finish_key).alias("recovery"))
    )
    consecutive_failures = count_if(isnull("recovery") | (finish_key > col("recovery")))
    joined = skew_aware_join(
        refreshes.select("feed", "status", *FINISH_ORDER), last_successes, ["feed"]
    )
    rules = {
        "CRITICAL": f"streak >= {failure_limit}",
        "WARNING": "status IN ('FAILED', 'COMPLETED_WITH_WARNINGS')",
    }
    feed_health = last_per_key(
        joined, ["feed"], FINISH_ORDER, streak=consecutive_failures
    ).select(
        "feed",
        col("run_id").alias("latest_run_id"),
        col("status").alias("latest_refresh_status"),
        col("finished_at").alias("latest_finished_at"),
        col("streak").alias("consecutive_failure_count"),
        first_match(rules, "HEALTHY").alias("status"),
    )
    return select_requested(feed_health, "feed", feeds)
