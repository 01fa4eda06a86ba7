"""Expected columns for raw files and schema drift detection for their headers."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    col,
    concat,
    count,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    trim,
)

from barloom import schemas
from barloom.errors import SchemaError
from barloom.operators.findings import as_findings, raise_on_findings

# Maps each normalised header name to its raw column name.
HISTORY_COLUMN_MAP = {
    "date": "raw_date",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume_qty",
    "dividends": "dividends",
    "stock_splits": "stock_splits",
}
EXCHANGE_COLUMN_MAP = {name: name for name in schemas.EXCHANGE_FIELDS}

_DRIFT_COLUMNS = ("missing_columns", "extra_columns", "colliding_columns")


def parse_column_names(header_line: Column) -> Column:
    """Split a header into trimmed, lowercase column names, preserving order and replacing spaces with underscores."""
    return transform(
        split(header_line, ","), lambda name: translate(lower(trim(name)), " ", "_")
    )


def detect_header_drift(
    raw_df: DataFrame, file_path: Column, expected_columns: Iterable[str]
) -> DataFrame:
    """Return the row count and the missing, extra and duplicate columns for each file and header line."""
    actual = col("found")
    expected = lit(list(expected_columns))
    duplicates = F.filter(
        actual, lambda name, index: array_position(actual, name) <= index
    )
    differences = (
        array_except(expected, actual),
        array_except(actual, expected),
        array_distinct(duplicates),
    )
    return (
        raw_df.groupBy(file_path.alias("file_path"), "header_line")
        .agg(count("*").alias("row_count"))
        .withColumn("found", parse_column_names(col("header_line")))
        .withColumns(
            {
                name: sort_array(columns)
                for name, columns in zip(_DRIFT_COLUMNS, differences)
            }
        )
        .withColumn("passes_strict", size(concat(*_DRIFT_COLUMNS)) == 0)
        .drop("found")
    )


def assert_no_header_drift(
    raw_df: DataFrame,
    file_path: Column,
    expected_columns: Iterable[str],
    allow_extra: bool = False,
) -> None:
    """Raise ``SchemaError`` on header drift, reporting the first affected file and its column differences."""
    drift_columns = [
        name for name in _DRIFT_COLUMNS if not (allow_extra and name == "extra_columns")
    ]
    drift_df = detect_header_drift(raw_df, file_path, expected_columns).filter(
        size(concat(*drift_columns)) > 0
    )
    findings_df = as_findings(
        drift_df, "HEADER_DRIFT", col("file_path"), to_json(struct(*drift_columns))
    )
    raise_on_findings(findings_df, SchemaError)
