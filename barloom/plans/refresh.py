"""Daily refresh job: stage the exchange files, then assess and record the status of each feed."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barloom.errors import AlreadyRecordedError
from barloom.ingest import exchange
from barloom.monitoring.refreshes import assess_refresh_status
from barloom.monitoring.runs import DEFAULT_LIMITS, RejectionLimits
from barloom.operators.checkpoints import checkpoint
from barloom.operators.columns import alias_columns, with_constants
from barloom.plans.canonical_prices import stage_exchange, staged_sessions
from barloom.plans.run import Result, Run, Source
from barloom.plans.tracking import on_failure
from barloom.prices.closes import MAIN_PRICES, PriceDataset
from barloom.prices.coverage import MAX_DATASET_AGE_DAYS
from barloom.sources.datasets import create_values_df
from barloom.sources.warehouse import Warehouse

UNKNOWN_FEED = "unknown"


def run_daily_refresh(
    warehouse: Warehouse,
    run: Run,
    source: Source,
    as_of: date,
    max_age_days: int = MAX_DATASET_AGE_DAYS,
    limits: RejectionLimits = DEFAULT_LIMITS,
    dataset: PriceDataset = MAIN_PRICES,
) -> Result:
    """Refresh every feed in ``source`` and append one outcome per feed to the write-once ``refresh_results`` table.

    An exception is recorded as a FAILED refresh and re-raised. The run id cannot then be reused; retrying with a new
    run id does not write duplicate prices.
    """
    if (
        not warehouse.read("refresh_results")
        .filter(col("run_id") == run.run_id)
        .isEmpty()
    ):
        raise AlreadyRecordedError(f"refresh {run.run_id} is already recorded")
    with on_failure(
        lambda message: _record_outcomes(
            warehouse, run, _build_failure_outcomes(warehouse, dataset, message)
        )
    ):
        staged = stage_exchange(warehouse, run, source, dataset)
        latest_dates = (
            staged_sessions(warehouse, dataset)
            .groupBy("feed")
            .agg(F.max("trade_date").alias("latest_trade_date"))
        )
        feed_stats = (
            staged.rows.groupBy("feed")
            .agg(*alias_columns(**exchange.staging_count_exprs()))
            .join(latest_dates, "feed", "left")
        )
        outcomes = checkpoint(
            assess_refresh_status(feed_stats, as_of, max_age_days, limits)
        )
        _record_outcomes(warehouse, run, outcomes)
    return Result(outcomes, staged.findings, staged.counts)


def _record_outcomes(warehouse: Warehouse, run: Run, outcomes: DataFrame) -> None:
    now = datetime.now(UTC)
    run_metadata = {
        "run_id": run.run_id,
        "started_at": run.started_at,
        "finished_at": now,
        "refresh_year": now.year,
    }
    warehouse.table("refresh_results").append_once(
        with_constants(outcomes, **run_metadata)
    )


def _build_failure_outcomes(
    warehouse: Warehouse, dataset: PriceDataset, message: str
) -> DataFrame:
    """Build a FAILED outcome per feed. Feeds are read from the warehouse because the source itself may have failed."""
    feeds = staged_sessions(warehouse, dataset).select("feed").distinct()
    return with_constants(
        (
            create_values_df(warehouse.spark, "feed", [UNKNOWN_FEED])
            if feeds.isEmpty()
            else feeds
        ),
        status="FAILED",
        freshness_status="MISSING",
        quality_status="MISSING",
        error_message=message,
    ).withColumns(dict.fromkeys(exchange.staging_count_exprs(), lit(0).cast("long")))
