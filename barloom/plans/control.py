"""Jobs that update the control tables from run events and metric events."""

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count

from barloom.functions.days import utc_year
from barloom.monitoring import runs
from barloom.monitoring.metrics import to_metric_rows
from barloom.operators.checkpoints import checkpoint
from barloom.operators.keys import find_one, join_by_key, last_per_key
from barloom.plans.run import Result
from barloom.session import overriding
from barloom.sources.warehouse import Warehouse


def _append_to_event_log(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Append events that are not yet logged and return the full, deduplicated event log."""
    log_table = warehouse.table("run_events")
    log_table.append_unrecorded(events.distinct())
    return log_table.read()


def _filter_log_by_key(
    event_log: DataFrame, events: DataFrame, key_column: str
) -> DataFrame:
    return join_by_key(
        event_log, events.select(key_column).distinct(), [key_column], "left_semi"
    )


def apply_run_events(warehouse: Warehouse, events: DataFrame) -> Result:
    """Upsert the latest state of each run in ``events`` into ``run_states``.

    States are derived from the full event log rather than the batch, so late and duplicate events are safe.
    """
    affected_run_events = _filter_log_by_key(
        _append_to_event_log(warehouse, events), events, "run_id"
    )
    states = last_per_key(
        affected_run_events, ["run_id"], runs.WRITE_ORDER, write_count=count("*")
    )
    table = warehouse.table("run_states")
    write_stats = table.upsert(
        states.withColumn("started_year", utc_year("started_at"))
    )
    return Result(table.read(), counts={"runs": write_stats["rows"]})


def find_run(warehouse: Warehouse, run_id: str) -> Row | None:
    """Return the stored state of a run, or None if the run is not found."""
    return find_one(warehouse.read("run_states"), run_id=run_id)


def update_high_water_marks(warehouse: Warehouse, events: DataFrame) -> Result:
    """Upsert changed high-water marks into ``job_state``. A mark rolls back if its run is revoked."""
    event_log = _append_to_event_log(warehouse, events)
    table = warehouse.table("job_state")
    # A run's job name can change, so look up the affected jobs and runs in the event log.
    affected_jobs = checkpoint(
        _filter_log_by_key(event_log, events, "run_id").select("job_name").distinct()
    )
    job_events = _filter_log_by_key(
        event_log, event_log.join(affected_jobs, "job_name", "left_semi"), "run_id"
    )
    marks = affected_jobs.join(
        runs.compute_high_water_marks(runs.get_current_states(job_events)),
        "job_name",
        "left",
    )
    write_stats = table.upsert(marks.subtract(table.read()))
    return Result(
        table.read().filter("high_water_mark IS NOT NULL"),
        counts={"jobs_changed": write_stats["rows"]},
    )


def high_water_mark(warehouse: Warehouse, job_name: str) -> date | None:
    """Return the trade date after which the job's next load can resume, or None if there is none."""
    state = find_one(warehouse.read("job_state"), job_name=job_name)
    return None if state is None else state.high_water_mark


def append_metrics(warehouse: Warehouse, events: DataFrame) -> Result:
    """Deduplicate the events, append the new ones to ``metrics`` and return the batch in that table's schema."""
    table = warehouse.table("metrics")
    metric_rows = to_metric_rows(events.distinct())
    # Write cost scales with the number of partition directories. AQE coalesces by size, which would limit parallelism.
    with overriding(
        warehouse.spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        write_stats = table.append(table.by_partition(table.unrecorded(metric_rows)))
    return Result(
        metric_rows.select(*table.layout.schema.names),
        counts={"rows_written": write_stats["rows"]},
    )
