"""Parsing, validation and deduplication of daily exchange files.

Each file covers all series for one trading session. Files arrive from multiple feeds and are often redelivered.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    trim,
    when,
)

from barloom.functions import rules
from barloom.ingest import lines
from barloom.operators.checkpoints import prepare_lookup_table
from barloom.operators.columns import Casts, alias_columns, with_constants
from barloom.operators.digests import unordered_digest
from barloom.operators.keys import first_per_key, join_by_key, union_all
from barloom.schemas import EXCHANGE_MEASURES, OHLC, PRICE

EQUITY_SERIES = "EQ"
FILE_KEY = ["feed", "source_file"]
LINE_KEY = [*FILE_KEY, "line_number"]
BAR_COLUMNS = (*OHLC, "ttl_trd_qnty")

CASTS = {
    "symbol": ("symbol", "text"),
    "series": ("series", "text"),
    "date1": ("trade_date", "exchange_date"),
    **{
        name: (name, "number" if dtype == PRICE else "whole_number")
        for name, dtype in EXCHANGE_MEASURES.items()
    },
}

VALIDATION_RULES = {
    "MISSING_SYMBOL": "symbol IS NULL",
    "MISSING_SERIES": "series IS NULL",
    "BAD_DATE": "trade_date IS NULL",
    "BAD_NUMBER": rules.any_null(BAR_COLUMNS),
    "NON_POSITIVE_PRICE": rules.NON_POSITIVE_PRICE,
    "NEGATIVE_VOLUME": "ttl_trd_qnty < 0",
    "HIGH_TOO_LOW": rules.HIGH_TOO_LOW,
    "LOW_TOO_HIGH": rules.LOW_TOO_HIGH,
}

FILE_DEFECT_RULES = {
    "NO_EQUITY": "equity_rows = 0",
    "INVALID_ROW": "rejected_rows > 0",
    "MIXED_DATES": "first_date != last_date",
    "REPEATED_SYMBOL": "symbols < equity_rows",
}
VALID_FILE_OUTCOMES = {
    "CONFLICT": "digest != staged_digest",
    "STAGED": "source_file = staged_file",
}
FILE_FAILED = "outcome NOT IN ('STAGED', 'DUPLICATE', 'NO_EQUITY')"


def file_path() -> Column:
    """Return the file path as ``<feed>/<source_file>``."""
    return concat_ws("/", *FILE_KEY)


def parse_rows(raw_df: DataFrame, casts: Casts = CASTS) -> DataFrame:
    """Parse all rows into typed columns without validating them."""
    return lines.parse_lines(
        raw_df.drop("header_line", "received_at", "source_hash"), casts
    )


def validate_rows(raw_df: DataFrame) -> DataFrame:
    """Parse and validate all rows, converting symbols to uppercase."""
    return lines.validate_lines(
        raw_df, {**CASTS, "symbol": ("symbol", "code")}, VALIDATION_RULES
    )


def validate_equities(raw_df: DataFrame) -> DataFrame:
    """Parse and validate regular equity rows, renaming the traded quantity to ``volume_qty``."""
    return validate_rows(
        raw_df.filter(trim("series") == EQUITY_SERIES)
    ).withColumnRenamed("ttl_trd_qnty", "volume_qty")


def build_daily_bars(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` for one valid equity bar per symbol and date, keeping the first by feed, file and line."""
    key = ["symbol", "trade_date"]
    return first_per_key(
        lines.valid(validate_equities(raw_df)).select(*key, *LINE_KEY, *columns),
        key,
        LINE_KEY,
    ).drop(*LINE_KEY)


def get_file_arrival_times(raw_df: DataFrame) -> DataFrame:
    """Return the earliest ``received_at`` timestamp for each file."""
    return raw_df.groupBy(*FILE_KEY).agg(F.min("received_at").alias("arrived_at"))


def split_by_arrival(
    raw_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows from files that arrived before ``cutoff`` and all remaining rows."""
    early_files_df = prepare_lookup_table(
        get_file_arrival_times(raw_df)
        .filter(col("arrived_at") < cutoff)
        .select(*FILE_KEY)
    )
    return raw_df.join(early_files_df, FILE_KEY, "left_semi"), raw_df.join(
        early_files_df, FILE_KEY, "left_anti"
    )


def profile_files(
    raw_df: DataFrame, zero_row_files_df: DataFrame | None = None
) -> DataFrame:
    """Return each file's equity row counts, ``digest``, and either its ``defect`` or, if valid, its ``trade_date``.

    ``zero_row_files_df`` adds files that produced no rows, with the reason given in its ``problem`` column.
    """
    is_equity = col("series") == EQUITY_SERIES
    profiles_df = (
        validate_rows(raw_df)
        .groupBy(*FILE_KEY)
        .agg(
            *alias_columns(
                equity_rows=count_if(is_equity),
                rejected_rows=count(when(is_equity, col("reason"))),
                first_date=F.min(when(is_equity, col("trade_date"))),
                last_date=F.max(when(is_equity, col("trade_date"))),
                symbols=count_distinct(when(is_equity, col("symbol"))),
                digest=unordered_digest(["symbol", *BAR_COLUMNS], is_equity),
            )
        )
    )
    profiles_df = (
        profiles_df.withColumn("defect", rules.first_match(FILE_DEFECT_RULES))
        .withColumn("trade_date", F.expr("if(defect IS NULL, first_date, NULL)"))
        .drop("first_date", "last_date", "symbols")
    )
    if zero_row_files_df is None:
        return profiles_df
    defect_expr = "if(problem = 'EMPTY', 'NO_EQUITY', problem) AS defect"
    return union_all(
        profiles_df,
        zero_row_files_df.selectExpr(
            *FILE_KEY, defect_expr, "0L AS equity_rows", "0L AS rejected_rows"
        ),
    )


def file_outcomes(
    profiles_df: DataFrame,
    previously_staged_df: DataFrame | None = None,
    keep_staged: bool = False,
) -> DataFrame:
    """Add each file's ``outcome`` and the ``staged_file`` for its feed and trade date.

    For each feed and date, the first valid file by name is STAGED. The rest are DUPLICATE if their digest matches it
    and CONFLICT otherwise. Files in ``previously_staged_df`` are also candidates, so the outcome is independent of
    arrival order. With ``keep_staged`` they take precedence, so a session that consumers may have read never changes.
    """
    session_key = ["feed", "trade_date"]
    candidates_df = with_constants(
        profiles_df.filter("defect IS NULL").select(*FILE_KEY, "trade_date", "digest"),
        turn=1,
    )
    if previously_staged_df is not None:
        retained_df = (
            previously_staged_df
            if keep_staged
            else previously_staged_df.join(profiles_df, FILE_KEY, "left_anti")
        )
        candidates_df = candidates_df.unionByName(
            with_constants(retained_df, turn=0 if keep_staged else 1)
        )
    staged_df = first_per_key(candidates_df, session_key, ["turn", "source_file"])
    staged_df = staged_df.selectExpr(
        *session_key, "source_file AS staged_file", "digest AS staged_digest"
    )
    valid_file_outcome = rules.first_match(VALID_FILE_OUTCOMES, "DUPLICATE")
    outcomes_df = join_by_key(profiles_df, staged_df, session_key).withColumn(
        "outcome", coalesce("defect", valid_file_outcome)
    )
    return outcomes_df.drop("staged_digest")


def staging_count_exprs() -> dict[str, Column]:
    """Return aggregate expressions that compute a staging run's metrics from its file outcomes."""
    count_exprs = {
        "files_discovered": "count(*)",
        "files_processed": f"count_if(NOT {FILE_FAILED})",
        "files_failed": f"count_if({FILE_FAILED})",
        "duplicate_files_skipped": "count_if(outcome = 'DUPLICATE')",
        "valid_rows": "coalesce(sum(if(outcome = 'STAGED', equity_rows, 0)), 0)",
        "rejected_rows": "coalesce(sum(rejected_rows), 0)",
    }
    return {name: F.expr(expr) for name, expr in count_exprs.items()}
