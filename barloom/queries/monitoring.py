"""Queries for the state and health of jobs and feeds."""

from pyspark.sql import DataFrame, SparkSession

from barloom.monitoring import refreshes, runs
from barloom.plans import control
from barloom.sources.datasets import read_input
from barloom.sources.warehouse import Warehouse


def run_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply run events to a scratch state store and return the latest state of each run."""
    states_df = control.apply_run_events(
        Warehouse.scratch(spark), read_input(spark, data_dir, "run_events")
    ).rows
    return states_df.drop(
        "event_id", "max_trade_date", "context_json", "written_at", "started_year"
    )


def run_quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each job's health by the status and rejection rate of its latest run."""
    return runs.quality_status(
        runs.get_current_states(read_input(spark, data_dir, "run_events"))
    )


def run_context_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run event's JSON context into typed columns."""
    return runs.parse_run_contexts(read_input(spark, data_dir, "run_events"))


def job_watermark_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each job's high-water mark into a scratch state table and return the stored rows."""
    return control.update_high_water_marks(
        Warehouse.scratch(spark), read_input(spark, data_dir, "run_events")
    ).rows


def metric_event_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated metric events to a scratch metrics table and return the stored rows."""
    warehouse = Warehouse.scratch(spark)
    control.append_metrics(warehouse, read_input(spark, data_dir, "metric_events"))
    return warehouse.read("metrics")


def refresh_latest_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently finished refresh for each feed."""
    return refreshes.get_latest_outcomes(read_input(spark, data_dir, "refresh_results"))


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all refreshes ordered by finish time."""
    return refreshes.history(read_input(spark, data_dir, "refresh_results"))


def refresh_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise refresh counts and the success rate for each feed."""
    return refreshes.summarize_reliability(
        read_input(spark, data_dir, "refresh_results")
    )


def refresh_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed's health by its current count of consecutive refresh failures."""
    return refreshes.assess_feed_health(read_input(spark, data_dir, "refresh_results"))
