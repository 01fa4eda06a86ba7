"""Job run state, derived from the run event log."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from barloom.errors import require
from barloom.functions.json_values import parse_json_fields
from barloom.functions.rules import first_match
from barloom.operators.columns import Casts, cast_and_rename
from barloom.operators.keys import last_per_key
from barloom.sources.datasets import create_values_df

SUCCEEDED = "status IN ('COMPLETED', 'COMPLETED_WITH_WARNINGS')"
WRITE_ORDER = ["written_at", "event_id"]

CONTEXT_CASTS = {
    "inputs": ("input_paths", "array<string>"),
    "limits": ("limit_values", "map<string,int>"),
    "scheduler": ("scheduler", "struct<task:string,attempt:int>"),
    "is_backfill": ("is_backfill", "boolean"),
}


@dataclass(frozen=True)
class RejectionLimits:
    """Rejection rate thresholds above which a run's quality status is WARNING or CRITICAL."""

    warning: Decimal = Decimal("0.01")
    critical: Decimal = Decimal("0.05")

    def __post_init__(self) -> None:
        require(
            0 <= self.warning <= self.critical <= 1,
            "rejection limits must satisfy 0 <= warning <= critical <= 1",
        )

    def quality_status(self, failed: Column, doubtful: Column) -> Column:
        """Derive the quality status from ``valid_rows`` and ``rejected_rows``.

        Regardless of the rejection rate, ``failed`` forces CRITICAL and ``doubtful`` forces at least WARNING.
        """
        rules = {
            "CRITICAL": failed | _rejection_rate_exceeds(self.critical),
            "WARNING": doubtful | _rejection_rate_exceeds(self.warning),
        }
        return first_match(rules, "HEALTHY")


DEFAULT_LIMITS = RejectionLimits()


def _total_rows() -> Column:
    return col("valid_rows").cast("decimal(20,0)") + col("rejected_rows")


def _rejection_rate_exceeds(limit: Decimal) -> Column:
    return (_total_rows() > 0) & (col("rejected_rows") > _total_rows() * lit(limit))


def get_current_states(events: DataFrame) -> DataFrame:
    """Return the latest event for each run, with all its columns."""
    return last_per_key(events, ["run_id"], WRITE_ORDER)


def quality_status(
    states: DataFrame,
    limits: RejectionLimits = DEFAULT_LIMITS,
    jobs: Sequence[str] = (),
) -> DataFrame:
    """Assess the health of all jobs, or the given ``jobs``, from their latest runs. A job with no runs is MISSING."""
    runs = states.select(
        "job_name", "started_at", "run_id", "status", "valid_rows", "rejected_rows"
    )
    run_status = col("latest_run_status")
    rejection_rate = when(
        _total_rows() > 0, col("rejected_rows") / _total_rows().cast("double")
    ).otherwise(0.0)
    health = limits.quality_status(
        run_status == "FAILED", run_status.isin("RUNNING", "COMPLETED_WITH_WARNINGS")
    )
    job_health = (
        last_per_key(runs, ["job_name"], ["started_at", "run_id"])
        .withColumnsRenamed({"run_id": "latest_run_id", "status": "latest_run_status"})
        .withColumns({"rejection_rate": rejection_rate, "status": health})
        .drop("started_at")
    )
    return select_requested(job_health, "job_name", jobs)


def select_requested(df: DataFrame, key_col: str, names: Sequence[str]) -> DataFrame:
    """Filter to ``names``, reporting unmatched names with ``status`` MISSING. Return all rows if ``names`` is empty."""
    if not names:
        return df
    requested = create_values_df(df.sparkSession, key_col, names)
    return requested.join(df, key_col, "left").fillna({"status": "MISSING"})


def compute_high_water_marks(states: DataFrame) -> DataFrame:
    """Return each job's high-water mark: the maximum trade date of its latest successful run that recorded one.

    ``moved_back`` is true if an earlier successful run reached a later date.
    """
    successful_runs = states.filter(f"{SUCCEEDED} AND max_trade_date IS NOT NULL")
    marks = successful_runs.select("job_name", "run_id", "max_trade_date", *WRITE_ORDER)
    return last_per_key(
        marks, ["job_name"], WRITE_ORDER, furthest=F.max("max_trade_date")
    ).selectExpr(
        "job_name",
        "run_id AS last_run_id",
        "max_trade_date AS high_water_mark",
        "written_at AS updated_at",
        "furthest > max_trade_date AS moved_back",
    )


def parse_run_contexts(events: DataFrame, casts: Casts = CONTEXT_CASTS) -> DataFrame:
    """Parse the settings in each event's ``context_json`` into typed columns."""
    contexts = events.select("event_id", "run_id", "context_json").distinct()
    parsed = contexts.select(
        "event_id",
        "run_id",
        parse_json_fields(col("context_json"), list(casts)).alias("members"),
    )
    return cast_and_rename(parsed.select("event_id", "run_id", "members.*"), casts)
