"""Incremental load of exchange files received since the previous load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    upper,
    year,
)

from barloom.ingest import exchange, lines
from barloom.operators.columns import with_constants
from barloom.operators.keys import find_one, last_per_key
from barloom.plans.run import (
    Result,
    Run,
    Source,
    quarantine_lines,
    load_raw_rows,
    run_concurrently,
)
from barloom.sources.csv_files import (
    list_files,
    open_exchange_files,
    read_exchange_files,
)
from barloom.sources.warehouse import Warehouse

_JOB = "load_new_exchange_files"
_TABLE = "exchange_bars"
_KEY = ["trade_date", "symbol", "series"]


def load_new_exchange_files(
    warehouse: Warehouse,
    run: Run,
    source: Source,
    run_no: int,
    received_before: datetime | None = None,
) -> Result:
    """Upsert rows received after the high-water mark into ``exchange_bars``, keeping the latest arrival per key.

    The high-water mark tracks arrival time rather than trade date, so late-arriving files are still loaded. It
    advances only after the write, and the upsert is idempotent, so an interrupted run is safe to retry.
    ``run_no`` populates each bar's ``first_run`` and ``last_run``.
    """
    table = warehouse.table(_TABLE)
    new_rows = _read_new_rows(warehouse, source, received_before)
    validated_rows = exchange.validate_rows(new_rows).withColumn(
        "series", upper("series")
    )
    arrival_order = ["received_at", *exchange.LINE_KEY]
    bars = (
        last_per_key(
            lines.valid(validated_rows).select(
                *_KEY, *exchange.BAR_COLUMNS, *arrival_order
            ),
            _KEY,
            arrival_order,
        )
        .withColumn("trade_year", year("trade_date"))
        .join(table.read().select(*_KEY, "first_run"), _KEY, "left")
        .withColumns(
            {"first_run": least("first_run", lit(run_no)), "last_run": lit(run_no)}
        )
    )
    write_stats, rejected_count = run_concurrently(
        warehouse.spark,
        lambda: table.upsert(bars),
        lambda: quarantine_lines(
            warehouse, run, _JOB, lines.rejected(validated_rows), exchange.file_path()
        ),
    )
    high_water_mark = new_rows.agg(
        F.max("received_at").alias("received_up_to")
    ).dropna()
    warehouse.table("arrival_marks").upsert(
        with_constants(high_water_mark, table_name=_TABLE)
    )
    return Result(
        table.read(),
        counts={"rows_written": write_stats["rows"], "rejected_rows": rejected_count},
    )


def _read_new_rows(
    warehouse: Warehouse, source: Source, received_before: datetime | None
) -> DataFrame:
    """Return the rows received after the high-water mark. If ``source`` is a path, older files are not opened."""
    marks = warehouse.read("arrival_marks").select(
        "table_name", unix_micros("received_up_to").alias("micros")
    )
    high_water_mark = find_one(marks, table_name=_TABLE)
    received_at = col("received_at")
    in_load_window = (
        lit(True)
        if high_water_mark is None
        else received_at > timestamp_micros(lit(high_water_mark.micros))
    )
    if received_before is not None:
        in_load_window &= received_at < received_before
    if isinstance(source, str):
        source = open_exchange_files(
            list_files(warehouse.spark, source, by_feed=True).filter(in_load_window)
        )
    return load_raw_rows(warehouse.spark, source, read_exchange_files).filter(
        in_load_window
    )
