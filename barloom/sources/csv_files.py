"""Read directories of plain or gzipped CSV files as raw datasets, with one row per record and all fields as strings.

Spark's CSV reader assumes one header for all files, discards line numbers, ignores some file names and cannot hash a
file. Instead, executors list the directory and stream each file once, regardless of size. Fields are mapped using each
file's own header, missing columns are null, and every row can be traced to its line number and its file's SHA-256.
Extra fields beyond the header are stored in ``surplus_cells``, which marks the row as malformed. No file is skipped
silently.

Listing and reading are separate steps so that a job can skip files it has already processed.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    element_at,
    expr,
    lit,
    split,
    timestamp_micros,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barloom import schemas
from barloom.errors import EmptyInputError, InvalidDataError
from barloom.ingest import headers
from barloom.operators.checkpoints import (
    checkpoint_and_measure,
    get_shuffle_partitions,
    checkpoint_to_parquet,
)
from barloom.operators.columns import alias_columns
from barloom.operators.findings import as_findings, raise_on_findings
from barloom.sources.file_streams import (
    ENTRY_SCHEMA,
    list_files_recursively,
    list_root_entries,
    read_records,
    build_record_schema,
)
from barloom.sources.folders import Folder

log = logging.getLogger(__name__)

FILE_VERSION_COLUMNS = ["size", "received_at"]
"""Change detection columns. A file is considered unchanged if these values match a previous listing."""

_FILE_DERIVED_COLUMNS = ("source_hash", "surplus_cells")
_BYTES_PER_TASK = 32 * 1024 * 1024


@dataclass(frozen=True)
class RawFiles:
    """Raw records in ``rows``, with per-file metadata in ``files`` if they were read from storage.

    The metadata contains the listing columns, ``header_line``, ``source_hash`` and ``row_count``. A file that produced
    no rows also has a ``problem``: NOT_CSV (by file extension), EMPTY, or UNREADABLE (invalid gzip or CSV).
    """

    rows: DataFrame
    files: DataFrame | None = None

    @property
    def rowless(self) -> DataFrame | None:
        """The key columns and ``problem`` of each file that produced no rows."""
        if self.files is None:
            return None
        return self.files.where("problem IS NOT NULL").select(
            *_get_file_key_columns(self.files), "problem"
        )

    def with_passed_over(self, findings: DataFrame | None = None) -> DataFrame | None:
        """Return ``findings`` plus a SKIPPED_FILE finding for each file that produced no rows."""
        if self.files is None:
            return findings
        skipped_df = as_findings(
            self.rowless,
            "SKIPPED_FILE",
            concat_ws("/", *_get_file_key_columns(self.files)),
            col("problem"),
        )
        return skipped_df if findings is None else findings.union(skipped_df)

    def refusing(self, *fatal_problems: str) -> "RawFiles":
        """Raise ``InvalidDataError`` if any file has one of ``fatal_problems``. Log other problems and return self."""
        if self.files is not None:
            problem_counts_df = self.rowless.groupBy("problem").agg(
                count("*"), F.min("source_file")
            )
            for problem, file_count, example_file in sorted(
                problem_counts_df.collect()
            ):
                if problem in fatal_problems:
                    raise InvalidDataError(f"REFUSED_FILE: {example_file}: {problem}")
                log.warning(
                    "passed over %d files as %s, such as %s",
                    file_count,
                    problem,
                    example_file,
                )
        return self


def list_files(spark: SparkSession, path: str, by_feed: bool = False) -> DataFrame:
    """Recursively list files under a path or glob, with ``location``, ``source_file`` and ``FILE_VERSION_COLUMNS``.

    ``received_at`` is the file's modification time. With ``by_feed``, the parent directory name is part of the file key.
    """
    pattern = Folder(spark, path).location
    entry_schema = from_arrow_schema(ENTRY_SCHEMA)
    root_entries_df = spark.range(0, 1, 1, 1).mapInArrow(
        lambda batches: (list_root_entries(pattern) for _ in batches), entry_schema
    )
    files_df = root_entries_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        lambda batches: list_files_recursively(batches, pattern), entry_schema
    )
    path_parts = split("location", "/")
    modified_at = timestamp_micros("modified_us")
    key_columns = alias_columns(
        feed=element_at(path_parts, -2), source_file=element_at(path_parts, -1)
    )[0 if by_feed else 1 :]
    metadata_exprs = alias_columns(
        location=F.min("location"), size=F.min("size"), received_at=F.min(modified_at)
    )
    listing = files_df.groupBy(*key_columns).agg(
        *metadata_exprs, count("*").alias("namesakes")
    )
    listing = checkpoint_and_measure(listing, most=F.max("namesakes"))
    if not listing.measures["most"]:
        raise EmptyInputError(f"no file at {path}")
    if listing.measures["most"] > 1:
        duplicates_df = listing.rows.where("namesakes > 1")
        detail = lit("two files have this name")
        raise_on_findings(
            as_findings(duplicates_df, "AMBIGUOUS_FILE", col("source_file"), detail)
        )
    return listing.rows.drop("namesakes")


def read_history_files(spark: SparkSession, path: str) -> RawFiles:
    """Read vendor price history, stored as one file per symbol."""
    raw_files = _read_raw_files(list_files(spark, path), headers.HISTORY_COLUMN_MAP)
    return replace(
        raw_files,
        rows=raw_files.rows.select(*schemas.HISTORY_ROWS.names, *_FILE_DERIVED_COLUMNS),
    )


def read_exchange_files(spark: SparkSession, path: str) -> RawFiles:
    """Read daily exchange files, stored in one directory per feed."""
    return open_exchange_files(list_files(spark, path, by_feed=True))


def open_exchange_files(listing_df: DataFrame) -> RawFiles:
    """Read the exchange files in a listing, which the caller may have filtered."""
    raw_files = _read_raw_files(listing_df, headers.EXCHANGE_COLUMN_MAP)
    return replace(
        raw_files,
        rows=raw_files.rows.select(
            *schemas.EXCHANGE_ROWS.names, *_FILE_DERIVED_COLUMNS
        ),
    )


def read_upload_files(spark: SparkSession, path: str) -> RawFiles:
    """Read price uploads. Each file must have exactly the sixteen columns of the canonical price schema."""
    return _read_with_required_columns(
        spark, path, "upload_file", schemas.UPLOAD_FIELDS
    )


def read_trade_files(spark: SparkSession, path: str) -> RawFiles:
    """Read transaction files. Each must have exactly the eight transaction columns."""
    return _read_with_required_columns(spark, path, "source_file", schemas.TRADE_FIELDS)


def read_universe_files(spark: SparkSession, path: str) -> RawFiles:
    """Read symbol allowlists. Each must have a ``symbol`` column and at least one row; other columns are ignored.

    A row with more fields than the header gets a null symbol, which invalidates its allowlist.
    """
    raw_files = _read_with_required_columns(
        spark, path, "universe_file", ["symbol"], allow_extra=True
    ).refusing("EMPTY", "UNREADABLE")
    rows_df = raw_files.rows.withColumn(
        "symbol", expr("if(surplus_cells IS NULL, symbol, NULL)")
    )
    return RawFiles(rows_df.drop("surplus_cells"))


def _read_with_required_columns(
    spark: SparkSession,
    path: str,
    file_column: str,
    required_columns: Sequence[str],
    allow_extra: bool = False,
) -> RawFiles:
    raw_files = _read_raw_files(
        list_files(spark, path), {name: f"field_{name}" for name in required_columns}
    )
    # Manually created files are often spreadsheet exports, with quoted column names and a byte order mark.
    cleaned_header = translate("header_line", '"\N{ZERO WIDTH NO-BREAK SPACE}', "")
    parsed_files_df = raw_files.files.where("problem IS NULL").withColumn(
        "header_line", cleaned_header
    )
    headers.assert_no_header_drift(
        parsed_files_df, col("source_file"), required_columns, allow_extra
    )
    select_exprs = [
        f"source_file AS {file_column}",
        "line_number",
        *[f"field_{name} AS {name}" for name in required_columns],
    ]
    return replace(
        raw_files, rows=raw_files.rows.selectExpr(*select_exprs, "surplus_cells")
    )


def _read_raw_files(listing_df: DataFrame, column_map: Mapping[str, str]) -> RawFiles:
    """Read each file once and checkpoint its records to Parquet.

    The checkpoint enables column pruning downstream and keeps the rows consistent with the file hash.
    """
    column_names = list(column_map)
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    file_count, total_bytes = listing_df.agg(count("*"), F.sum("size")).first()
    locations_df = listing_df.select("location").repartition(
        min(file_count, max(parallelism, total_bytes // _BYTES_PER_TASK))
        if file_count
        else 1
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location in batch["location"].to_pylist():
                yield from read_records(location, column_names)

    records_df = checkpoint_to_parquet(
        locations_df.mapInArrow(
            read_partition, from_arrow_schema(build_record_schema(len(column_names)))
        )
    )
    metadata_df = records_df.where("line_number = 1").select(
        "location", "header_line", "source_hash", "row_count", "problem"
    )
    files_checkpoint = checkpoint_and_measure(listing_df.join(metadata_df, "location"))
    field_exprs = [
        f"cell_{index} AS {name}" for index, name in enumerate(column_map.values())
    ]
    rows_df = records_df.where("line_number > 1").selectExpr(
        "location", "line_number", *field_exprs, "surplus_cells"
    )
    return RawFiles(
        rows_df.join(files_checkpoint.lookup.where("problem IS NULL"), "location"),
        files_checkpoint.rows,
    )


def _get_file_key_columns(files_df: DataFrame) -> list[str]:
    return [name for name in ("feed", "source_file") if name in files_df.columns]
