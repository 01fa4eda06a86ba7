"""Incremental sync of parsed exchange rows from a growing download folder that may contain partial downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, year

from barloom.functions.rules import first_match
from barloom.ingest import exchange, lines
from barloom.ingest.exchange import FILE_KEY
from barloom.operators.checkpoints import checkpoint_and_measure
from barloom.operators.columns import with_constants
from barloom.operators.findings import as_findings
from barloom.operators.keys import union_all
from barloom.plans.config import DEFAULTS
from barloom.plans.run import Result, Run, record_findings
from barloom.sources.csv_files import (
    FILE_VERSION_COLUMNS,
    list_files,
    open_exchange_files,
)
from barloom.sources.warehouse import Warehouse

FILE_STATE_RULES = {
    "IGNORED": "problem = 'NOT_CSV'",
    "DAMAGED": "problem = 'UNREADABLE' OR size = 0",
    "NEW": "earlier_hash IS NULL",
    "CHANGED": "earlier_hash != source_hash",
}
_SHOULD_LOAD = "file_state IN ('NEW', 'CHANGED')"


def sync_exchange_folder(warehouse: Warehouse, run: Run, path: str) -> Result:
    """Load NEW and CHANGED files into ``synced_exchange``, replacing their old rows, and return every file's state.

    Files whose size and timestamp match the ``synced_files`` manifest are not opened. DAMAGED files are skipped and
    retried once they change. The manifest is updated after the rows are written, so an interrupted run is safe to retry.
    """
    manifest_table = warehouse.table("synced_files")
    version_key = [*FILE_KEY, *FILE_VERSION_COLUMNS]
    listed_files = list_files(warehouse.spark, path, by_feed=True)
    manifest = manifest_table.read()
    raw_files = open_exchange_files(
        listed_files.join(manifest, version_key, "left_anti")
    )
    parsed_rows = lines.parse_lines(raw_files.rows, exchange.CASTS)
    current_files = union_all(
        raw_files.files, manifest.join(listed_files, version_key, "left_semi")
    )
    files = checkpoint_and_measure(
        _with_file_states(current_files, manifest, parsed_rows),
        files_seen=count("*"),
        files_opened=count("location"),
    )

    rows = with_constants(
        parsed_rows, **DEFAULTS.bronze_exchange.static_columns, run_id=run.run_id
    )
    rows = rows.join(
        files.lookup.filter(_SHOULD_LOAD), FILE_KEY, "left_semi"
    ).withColumn("trade_year", year("trade_date"))
    write_stats = warehouse.table("synced_exchange").upsert(
        rows, files.rows.filter(_SHOULD_LOAD)
    )
    manifest_table.upsert(files.rows.filter("location IS NOT NULL"))

    skipped_files = files.rows.filter("file_state IN ('IGNORED', 'DAMAGED')")
    findings = as_findings(
        skipped_files,
        concat("file_state", lit("_FILE")),
        exchange.file_path(),
        col("problem"),
    )
    record_findings(warehouse, run, "sync_exchange_folder", findings)
    file_states = files.rows.select(
        *FILE_KEY, "file_state", "rows_loaded", "last_trade_date", "source_hash"
    )
    return Result(
        file_states, findings, {**files.measures, "rows_written": write_stats["rows"]}
    )


def _with_file_states(
    current_files: DataFrame, manifest: DataFrame, parsed_rows: DataFrame
) -> DataFrame:
    return (
        current_files.join(
            manifest.selectExpr(*FILE_KEY, "source_hash AS earlier_hash"),
            FILE_KEY,
            "left",
        )
        .join(
            parsed_rows.groupBy(*FILE_KEY).agg(
                F.max("trade_date").alias("last_trade_date")
            ),
            FILE_KEY,
            "left",
        )
        .withColumn("file_state", first_match(FILE_STATE_RULES, "UNCHANGED"))
        .withColumn("rows_loaded", expr(f"if({_SHOULD_LOAD}, row_count, 0)"))
        .withColumn(
            "last_trade_date", expr(f"if({_SHOULD_LOAD}, last_trade_date, NULL)")
        )
    )
