"""Parsing, validation and quarantine helpers shared by all raw datasets."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from barloom.functions.rules import any_blank, first_match
from barloom.operators.columns import Casts, cast_and_rename, where_computed
from barloom.operators.findings import as_findings
from barloom.operators.keys import first_per_key
from barloom.schemas import TEXT

EXTRA_CELLS_COLUMN = "surplus_cells"
MISSING_FIELD = {"MISSING_FIELD": "lacks_field"}


def validate_lines(
    raw_df: DataFrame,
    casts: Casts,
    rules: Mapping[str, str],
    required: Sequence[str] = (),
) -> DataFrame:
    """Parse and validate lines, adding ``reason`` (the first failed rule, or null) and ``raw_row_json``.

    Rules can reference the typed columns and ``lacks_field``, which is true if a ``required`` field was blank. Lines
    with more cells than their header are rejected before any other rule, because their values may be misaligned.
    """
    extra_columns = [EXTRA_CELLS_COLUMN] if EXTRA_CELLS_COLUMN in raw_df.columns else []
    rules = {
        **{"SURPLUS_CELLS": f"{name} IS NOT NULL" for name in extra_columns},
        **rules,
    }
    annotated_df = raw_df.withColumns(
        {
            "lacks_field": expr(any_blank(required) or "false"),
            "raw_row_json": _fields_to_json(casts, extra_columns),
        }
    )
    return (
        cast_and_rename(annotated_df, casts)
        .withColumn("reason", first_match(rules))
        .drop("lacks_field", EXTRA_CELLS_COLUMN)
    )


def parse_lines(raw_df: DataFrame, casts: Casts) -> DataFrame:
    """Parse lines without validating them. If a line has extra cells, all its parsed fields are null."""
    if EXTRA_CELLS_COLUMN in raw_df.columns:
        masked_columns = {
            name: when(isnull(EXTRA_CELLS_COLUMN), col(name))
            for name in casts
            if name in raw_df.columns
        }
        raw_df = raw_df.withColumns(masked_columns).drop(EXTRA_CELLS_COLUMN)
    return cast_and_rename(raw_df, casts)


def _fields_to_json(
    fields: Iterable[str], optional_fields: Sequence[str] = ()
) -> Column:
    row_json = to_json(struct(*sorted(fields)), {"ignoreNullFields": "false"})
    for name in optional_fields:
        row_json = when(isnull(name), row_json).otherwise(
            _fields_to_json([*fields, name])
        )
    return row_json


def valid(validated_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return where_computed(validated_df, col("reason").isNull()).drop(
        "reason", "raw_row_json"
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return where_computed(validated_df, col("reason").isNotNull())


def get_first_invalid_lines(invalid_df: DataFrame, file_column: str) -> DataFrame:
    """Return the ``line_number`` and ``reason`` of the first invalid line in each file that has one."""
    return first_per_key(
        invalid_df.select(file_column, "line_number", "reason"),
        [file_column],
        ["line_number"],
    )


def build_rejection_findings(
    first_invalid_df: DataFrame, file_column: str
) -> DataFrame:
    """Build one finding per rejected file, identifying its first invalid line."""
    detail = format_string("line %d: %s", "line_number", "reason")
    return as_findings(first_invalid_df, "REFUSED_FILE", col(file_column), detail)


def ensure_source_hash(raw_df: DataFrame) -> DataFrame:
    """Add a null ``source_hash`` column if it is missing, as it is for rows not read directly from files."""
    return (
        raw_df
        if "source_hash" in raw_df.columns
        else raw_df.withColumn("source_hash", lit(None).cast(TEXT))
    )
