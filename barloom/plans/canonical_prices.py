"""Jobs that write canonical prices from exchange files, uploads and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, year

from barloom.errors import require
from barloom.ingest import exchange, lines, uploads
from barloom.operators.checkpoints import checkpoint_and_measure
from barloom.operators.columns import with_constants
from barloom.operators.findings import as_findings, raise_on_findings
from barloom.operators.keys import union_all
from barloom.plans.run import (
    Result,
    Run,
    Source,
    quarantine_lines,
    load_raw_files,
    load_raw_rows,
    load_raw_files_strict,
    record_findings,
    run_concurrently,
)
from barloom.plans.tracking import tracked
from barloom.prices.closes import MAIN_PRICES, PriceDataset
from barloom.prices.versions import apply_corrections
from barloom.schemas import CANONICAL_BASIS, CURRENCY
from barloom.sources.csv_files import (
    FILE_VERSION_COLUMNS,
    RawFiles,
    list_files,
    open_exchange_files,
    read_exchange_files,
    read_upload_files,
)
from barloom.sources.warehouse import Warehouse

STAGING_JOB = "stage_exchange"
_FILE_LISTING_COLUMNS = [*exchange.FILE_KEY, "location", *FILE_VERSION_COLUMNS]
_IS_NEW = "outcome = 'STAGED' AND is_stored IS NULL"
# An unchanged file is promoted when the file previously staged for its trading session has changed.
_IS_PROMOTED = f"{_IS_NEW} AND is_open IS NULL"


def stage_exchange(
    warehouse: Warehouse,
    run: Run,
    source: Source,
    dataset: PriceDataset = MAIN_PRICES,
    keep_staged: bool = False,
) -> Result:
    """Stage one valid file per feed and trading session into ``staged_prices`` and return every file's outcome.

    A file overwrites the data previously staged for its session unless ``keep_staged`` is set. If a redelivered file
    fails validation, it is reported and its last valid prices are retained.

    Directories are loaded incrementally: only new and changed files are read. The rest are classified and counted from
    their stored profiles, so a daily run over the full archive only pays for that day's files.
    """
    with tracked(warehouse, run, STAGING_JOB, dataset.version) as counts:
        changed_files, stored_profiles_df = _find_changed_files(
            warehouse, source, dataset
        )
        raw_df, staged_df = lines.ensure_source_hash(
            changed_files.rows
        ), staged_sessions(warehouse, dataset)
        profiles_df = with_constants(
            exchange.profile_files(raw_df, changed_files.rowless), is_open=True
        )
        if stored_profiles_df is not None:
            profiles_df = union_all(
                profiles_df.join(
                    changed_files.files.select(*_FILE_LISTING_COLUMNS),
                    exchange.FILE_KEY,
                ),
                stored_profiles_df,
            )
        classified_df = exchange.file_outcomes(profiles_df, staged_df, keep_staged)
        outcomes = checkpoint_and_measure(
            classified_df.join(
                with_constants(staged_df, is_stored=True), staged_df.columns, "left"
            ),
            max_trade_date=F.max("trade_date"),
            files_opened=count("is_open"),
            promoted=count_if(expr(_IS_PROMOTED)),
            **exchange.staging_count_exprs(),
        )
        if outcomes.measures.pop("promoted"):
            raw_df = raw_df.unionByName(
                open_exchange_files(
                    outcomes.rows.filter(_IS_PROMOTED).select(*_FILE_LISTING_COLUMNS)
                ).rows
            )
        bars_df = with_constants(
            exchange.validate_equities(
                raw_df.join(
                    outcomes.lookup.filter(_IS_NEW), exchange.FILE_KEY, "left_semi"
                )
            ),
            exchange=dataset.exchange,
            currency=CURRENCY,
            price_basis=CANONICAL_BASIS,
            source_name="exchange_eod",
            ingested_at=run.started_at,
            run_id=run.run_id,
            dataset_version=dataset.version,
        )

        def upsert_staging_tables() -> None:
            # Write prices before file metadata, so a failure in between only makes the next run rewrite the prices.
            files_df = with_constants(outcomes.rows, dataset_version=dataset.version)
            superseded_df = staged_df.join(
                files_df.filter(_IS_NEW), exchange.FILE_KEY, "left_semi"
            )
            sessions_df = with_constants(
                union_all(files_df.filter(_IS_NEW), superseded_df),
                dataset_version=dataset.version,
            )
            warehouse.table("staged_prices").upsert(
                _with_year(bars_df), _with_year(sessions_df)
            )
            warehouse.table("staged_sessions").upsert(files_df.filter(_IS_NEW))
            if stored_profiles_df is not None:
                warehouse.table("exchange_file_profiles").upsert(
                    files_df.filter("is_open")
                )

        findings_df = _skipped_file_findings(outcomes.rows)
        run_concurrently(
            warehouse.spark,
            upsert_staging_tables,
            lambda: record_findings(warehouse, run, STAGING_JOB, findings_df),
        )
        counts.update(outcomes.measures)
        summary_cols = (
            "trade_date",
            "equity_rows",
            "rejected_rows",
            "staged_file",
            "outcome",
        )
        return Result(
            outcomes.rows.select(*exchange.FILE_KEY, *summary_cols), findings_df, counts
        )


def _find_changed_files(
    warehouse: Warehouse, source: Source, dataset: PriceDataset
) -> tuple[RawFiles, DataFrame | None]:
    """Return the files to read and, for a directory source, the stored profiles of the unchanged files."""
    if not isinstance(source, str):
        return load_raw_files(warehouse.spark, source, read_exchange_files), None
    listing_df = list_files(warehouse.spark, source, by_feed=True)
    join_key = [*exchange.FILE_KEY, *FILE_VERSION_COLUMNS]
    profiles_df = warehouse.read("exchange_file_profiles").filter(
        col("dataset_version") == dataset.version
    )
    return open_exchange_files(
        listing_df.join(profiles_df, join_key, "left_anti")
    ), listing_df.join(profiles_df, join_key)


def staged_sessions(warehouse: Warehouse, dataset: PriceDataset) -> DataFrame:
    """Return the source file and content digest for each staged feed and session."""
    return (
        warehouse.read("staged_sessions")
        .filter(col("dataset_version") == dataset.version)
        .drop("dataset_version")
    )


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("trade_year", year("trade_date"))


def _skipped_file_findings(outcomes_df: DataFrame) -> DataFrame:
    kind = expr(f"if({exchange.FILE_FAILED}, 'FAILED_FILE', 'SKIPPED_FILE')")
    return as_findings(
        outcomes_df.filter("outcome != 'STAGED'"),
        kind,
        exchange.file_path(),
        col("outcome"),
    )


def load_uploads(
    warehouse: Warehouse, run: Run, source: Source, strict: bool = False
) -> Result:
    """Upsert files into ``uploaded_prices``, accepting or rejecting each in full. Reloading a file replaces its rows.

    In strict mode, a rejected file fails the run before any write.
    """
    raw_files = load_raw_files_strict(warehouse.spark, source, read_upload_files)
    _, invalid_df = uploads.split_valid_and_rejected(raw_files.rows)
    rejected_files = checkpoint_and_measure(
        lines.get_first_invalid_lines(invalid_df, "upload_file"),
        files_refused=count("*"),
    )
    findings_df = raw_files.with_passed_over(
        lines.build_rejection_findings(rejected_files.rows, "upload_file")
    )
    if strict:
        raise_on_findings(findings_df)
    accepted_df = uploads.validate_rows(
        raw_files.rows.join(rejected_files.lookup, "upload_file", "left_anti")
    )
    table = warehouse.table("uploaded_prices")
    write_metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: table.upsert(_with_year(accepted_df)),
        lambda: record_findings(warehouse, run, "load_uploads", findings_df),
    )
    return Result(
        table.read(),
        findings_df,
        {"rows_written": write_metrics["rows"], **rejected_files.measures},
    )


def publish_corrections(
    warehouse: Warehouse,
    run: Run,
    prices_df: DataFrame,
    source: Source,
    base_version: str,
    new_version: str,
) -> Result:
    """Publish ``base_version`` with the uploaded corrections applied as ``new_version``, leaving the base unchanged.

    Published versions are immutable. If ``new_version`` already exists, it is returned unchanged.
    """
    require(base_version != new_version, "a corrected version needs a name of its own")
    table = warehouse.table("corrected_prices")
    is_new_version = col("dataset_version") == new_version
    counts = {"rows_written": 0}
    if table.read().filter(is_new_version).isEmpty():
        validated_df = uploads.validate_rows(
            load_raw_rows(warehouse.spark, source, read_upload_files)
        )
        invalid_df = lines.rejected(validated_df)
        rejected_count = quarantine_lines(
            warehouse, run, "publish_corrections", invalid_df, col("upload_file")
        )
        corrected_df = apply_corrections(
            prices_df, lines.valid(validated_df), base_version, new_version
        )
        write_metrics = table.append(_with_year(corrected_df))
        counts = {
            "rows_written": write_metrics["rows"],
            "rejected_rows": rejected_count,
        }
    return Result(table.read().filter(is_new_version), counts=counts)
