"""Ingest manual uploads in the canonical price schema: corrections and late-arriving bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from barloom.functions import rules
from barloom.ingest import lines
from barloom.operators.joins import flag_duplicates
from barloom.schemas import CANONICAL_BASIS, CURRENCY, OHLC, OHLCV, UPLOAD_FIELDS

_COLUMN_FORMATS = {
    **dict.fromkeys(OHLC, "number"),
    "symbol": "code",
    "trade_date": "iso_date",
    "volume_qty": "whole_number",
    "ingested_at": "instant",
}
CASTS = {name: (name, _COLUMN_FORMATS.get(name, "text")) for name in UPLOAD_FIELDS}

VALIDATION_RULES = {
    **lines.MISSING_FIELD,
    "UNREADABLE": rules.any_null(("trade_date", "ingested_at", *OHLCV)),
    "NON_POSITIVE_PRICE": rules.NON_POSITIVE_PRICE,
    "NEGATIVE_VOLUME": "volume_qty < 0",
    "BAD_CURRENCY": f"currency != '{CURRENCY}'",
    "BAD_BASIS": f"price_basis != '{CANONICAL_BASIS}'",
    "HIGH_TOO_LOW": rules.HIGH_TOO_LOW,
    "LOW_TOO_HIGH": rules.LOW_TOO_HIGH,
}


def validate_rows(raw_df: DataFrame) -> DataFrame:
    """Parse all rows and apply row-level validation."""
    return lines.validate_lines(
        raw_df,
        CASTS,
        VALIDATION_RULES,
        required=[name for name in UPLOAD_FIELDS if name != "source_hash"],
    )


def validate_rows_with_duplicate_check(raw_df: DataFrame) -> DataFrame:
    """Apply ``validate_rows``, then reject valid rows that duplicate the key of an earlier valid row in the same file."""
    key_columns = ["upload_file", "exchange", "symbol", "trade_date", "reason"]
    flagged_df = flag_duplicates(
        validate_rows(raw_df), key_columns, "line_number", "is_repeat"
    )
    reason = coalesce("reason", when(col("is_repeat"), "DUPLICATE_KEY"))
    return flagged_df.withColumn("reason", reason).drop("is_repeat")


def split_valid_and_rejected(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and rejected rows with their reasons. No rows are dropped."""
    validated_df = validate_rows_with_duplicate_check(raw_df)
    return lines.valid(validated_df), lines.rejected(validated_df)
