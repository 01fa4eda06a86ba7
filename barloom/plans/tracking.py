"""Job tracking: audit entries, run events, high-water marks and metrics."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from barloom.monitoring.metrics import to_metric_rows
from barloom.operators.keys import last_per_key
from barloom.plans.run import Run, run_concurrently
from barloom.schemas import METRIC_EVENTS, RUN_COUNT_COLUMNS
from barloom.sources.datasets import create_local_df
from barloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class MetricsCollector:
    """Buffers a run's metrics and appends them to the ``metrics`` table in a single write."""

    def __init__(self, **default_tags: str):
        self._default_tags = default_tags
        self._events: list[dict[str, Any]] = []

    def emit(self, metric_type: str, name: str, value: float = 1, **tags: str) -> None:
        """Buffer a ``counter``, ``gauge`` or ``timing`` metric. ``tags`` override the default tags."""
        tag_pairs = [*self._default_tags.items(), *tags.items()]
        self._events.append(
            {
                "metric_id": _random_id(),
                "ts": datetime.now(UTC),
                "metric_name": name,
                "metric_type": metric_type,
                "metric_value": float(value),
                "tags": [{"tag_key": key, "tag_value": tag} for key, tag in tag_pairs],
            }
        )

    def flush(self, warehouse: Warehouse) -> None:
        """Write the buffered metrics and clear the buffer."""
        warehouse.table("metrics").append(
            to_metric_rows(
                create_local_df(warehouse.spark, self._events, METRIC_EVENTS)
            )
        )
        self._events.clear()


@contextmanager
def audited(
    warehouse: Warehouse, run: Run, job_name: str, table: str, layer: str
) -> Iterator[dict[str, Any]]:
    """Audit a table build as STARTED and then SUCCESS or FAILED, emitting metrics in both cases.

    The job populates the yielded dict with its counts and ``max_trade_date``. On success, that date is saved as the
    job's high-water mark.
    """
    counts: dict[str, Any] = {}
    metrics = MetricsCollector(
        job=job_name, table=table, layer=layer, run_id=run.run_id
    )
    start_time = time.monotonic()

    def write_audit_entry(status: str, error_message: str | None = None) -> None:
        entry = _build_audit_entry(run, job_name, status, error_message, counts)
        warehouse.table("job_audit").append(
            _single_row_df(warehouse, "job_audit", entry)
        )

    def finish_run(status: str, error_message: str | None = None) -> None:
        metrics.emit("counter", f"job.run.{status.lower()}")
        metrics.emit(
            "timing", "job.run.duration_ms", (time.monotonic() - start_time) * 1000
        )
        for name, value in counts.items():
            if isinstance(value, int):
                metrics.emit("gauge", f"job.{name}", value)
        run_concurrently(
            warehouse.spark,
            lambda: write_audit_entry(status, error_message),
            lambda: metrics.flush(warehouse),
        )

    metrics.emit("counter", "job.run.started")
    write_audit_entry("STARTED")
    with on_failure(lambda message: finish_run("FAILED", message)):
        yield counts
        if counts.get("max_trade_date"):
            job_state = {
                "job_name": job_name,
                "last_run_id": run.run_id,
                "high_water_mark": counts["max_trade_date"],
                "updated_at": datetime.now(UTC),
            }
            warehouse.table("job_state").upsert(
                _single_row_df(warehouse, "job_state", job_state)
            )
    finish_run("SUCCESS")


def get_latest_audits(warehouse: Warehouse) -> DataFrame:
    """Return the latest audit entry for each job and run."""
    return last_per_key(
        warehouse.read("job_audit"), ["job_name", "run_id"], ["written_at"]
    )


@contextmanager
def tracked(
    warehouse: Warehouse, run: Run, job_name: str, dataset_version: str
) -> Iterator[dict[str, Any]]:
    """Record a staging run in ``run_events``, first as RUNNING and then with its final status.

    The job populates the yielded dict with its counts. Failed files or rejected rows result in COMPLETED_WITH_WARNINGS.
    """
    counts: dict[str, Any] = dict.fromkeys(RUN_COUNT_COLUMNS, 0)

    def write_run_event(status: str, error_message: str | None = None) -> None:
        event = _build_audit_entry(run, job_name, status, error_message, counts)
        event |= {
            "event_id": _random_id(),
            "input_dataset_version": dataset_version,
            "finished_at": None if status == "RUNNING" else event["written_at"],
            "context_json": json.dumps({"is_backfill": run.is_backfill}),
        }
        warehouse.table("run_events").append(
            _single_row_df(warehouse, "run_events", event)
        )

    write_run_event("RUNNING")
    with on_failure(lambda message: write_run_event("FAILED", message)):
        yield counts
    is_clean_run = (
        counts["files_processed"] == counts["files_discovered"]
        and not counts["rejected_rows"]
    )
    write_run_event("COMPLETED" if is_clean_run else "COMPLETED_WITH_WARNINGS")


@contextmanager
def on_failure(record: Callable[[str], None]) -> Iterator[None]:
    """On error, call ``record`` with the error message and re-raise the original exception, even if ``record`` fails."""
    try:
        yield
    except Exception as error:
        try:
            record(f"{type(error).__name__}: {error}")
        except Exception:
            log.exception("could not record the failure")
        raise


def _build_audit_entry(
    run: Run,
    job_name: str,
    status: str,
    error_message: str | None,
    counts: dict[str, Any],
) -> dict[str, Any]:
    entry = {
        "job_name": job_name,
        "run_id": run.run_id,
        "status": status,
        "started_at": run.started_at,
        "written_at": datetime.now(UTC),
        "error_message": error_message,
        **counts,
    }
    log.log(
        logging.ERROR if error_message else logging.INFO, json.dumps(entry, default=str)
    )
    return entry


def _single_row_df(
    warehouse: Warehouse, table: str, record: dict[str, Any]
) -> DataFrame:
    return create_local_df(
        warehouse.spark, [record], warehouse.table(table).layout.schema
    )


def _random_id() -> int:
    return uuid.uuid4().int % 2**62
