"""Parse, validate and deduplicate account holders' transaction files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    pmod,
    trim,
    when,
    xxhash64,
)

from barloom.functions import rules
from barloom.ingest import lines
from barloom.operators.checkpoints import (
    checkpoint,
    checkpoint_and_measure,
    prepare_lookup_table,
)
from barloom.operators.columns import cast_and_rename
from barloom.operators.keys import find_duplicate_keys
from barloom.operators.ordered import (
    OrderedGroups,
    find_large_groups,
    max_before,
    get_sample_fraction,
)

LINE_KEY = ["source_file", "line_number"]
POSITION_KEY = ["account_id", "symbol"]
TRADE_ORDER = ["trade_date", "transaction_id"]

CASTS = {
    "transaction_id": ("transaction_id", "text"),
    "account_id": ("account_id", "text"),
    "symbol": ("symbol", "code"),
    "trade_date": ("trade_date", "iso_date"),
    "side": ("side", "code"),
    "quantity": ("quantity", "number"),
    "unit_price": ("unit_price", "number"),
    "fees": ("fees", "number"),
}

VALIDATION_RULES = {
    **lines.MISSING_FIELD,
    "UNREADABLE": rules.any_null(("trade_date", "quantity", "unit_price", "fees")),
    "BAD_SIDE": "side NOT IN ('BUY', 'SELL')",
    "NON_POSITIVE": "quantity <= 0 OR unit_price <= 0",
    "NEGATIVE_FEES": "fees < 0",
}
DUPLICATE_RULES = {
    "REPEATED_IN_FILE": "earlier_file = source_file",
    "REPEATED_ACROSS_FILES": "earlier_file IS NOT NULL",
}


@dataclass(frozen=True)
class Trades:
    """Typed trades, one row per transaction id.

    ``keys`` is a superset of the ``account_id``, ``symbol`` and ``trade_date`` values in ``rows``. It skips validation
    and deduplication, so it is a cheap way to find the required prices and estimate the trade count per position.
    ``sampled_keys`` is a sample of those keys, if an earlier pass produced one.
    """

    rows: DataFrame
    keys: DataFrame
    sampled_keys: DataFrame | None = None

    def large_positions(self) -> DataFrame | None:
        """Return the positions with too many trades for a single task, or None if there are none."""
        if self.sampled_keys is None:
            return find_large_groups(self.keys.select(*POSITION_KEY))
        return find_large_groups(
            self.sampled_keys.select(*POSITION_KEY), is_sample=True
        )


def signed_quantity() -> Column:
    """Return the trade quantity, positive for buys and negative for sells."""
    return expr("if(side = 'BUY', quantity, -quantity)")


def validate_rows(raw_df: DataFrame) -> DataFrame:
    """Parse all rows and apply row-level validation."""
    return lines.validate_lines(raw_df, CASTS, VALIDATION_RULES, required=list(CASTS))


def get_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the valid rows, including those with duplicate transaction ids."""
    return lines.valid(validate_rows(raw_df))


def extract_line_keys(raw_df: DataFrame) -> DataFrame:
    """Return the account, symbol and trade date of every line, including invalid lines."""
    return cast_and_rename(raw_df.select(*POSITION_KEY, "trade_date"), CASTS)


def deduplicate_trades(raw_df: DataFrame) -> Trades:
    """Deduplicate valid rows by transaction id, keeping the first by file and line number.

    Spark applies the rank limit before the shuffle and prunes the columns that the caller does not use.
    """
    row_number = F.row_number().over(
        Window.partitionBy("transaction_id").orderBy(*LINE_KEY)
    )
    return Trades(
        get_valid_rows(raw_df)
        .withColumn("_use", row_number)
        .filter("_use = 1")
        .drop("_use", *LINE_KEY),
        extract_line_keys(raw_df),
    )


def get_trades_from_valid_files(raw_df: DataFrame) -> tuple[Trades, DataFrame]:
    """Return trades from fully valid files, keeping each id's first occurrence, and a finding per rejected file.

    Files are rejected whole: each is an account statement, so dropping one line would corrupt every later position.
    """
    suspects_df, max_id_count = _find_suspect_lines(raw_df)
    rejected_files = checkpoint_and_measure(
        lines.get_first_invalid_lines(suspects_df.filter("refuses_file"), "source_file")
    )
    candidates_df = _with_previous_file(
        suspects_df.join(rejected_files.lookup, "source_file", "left_anti"),
        max_id_count,
    )
    duplicates_df = prepare_lookup_table(
        candidates_df.filter("earlier_file IS NOT NULL").select(*LINE_KEY)
    )
    valid_df = raw_df.join(rejected_files.lookup, "source_file", "left_anti").join(
        duplicates_df, LINE_KEY, "left_anti"
    )
    trades = Trades(
        cast_and_rename(valid_df, CASTS).select(*CASTS),
        extract_line_keys(raw_df),
        suspects_df.filter("is_sampled"),
    )
    return trades, lines.build_rejection_findings(rejected_files.rows, "source_file")


def find_line_errors(raw_df: DataFrame) -> DataFrame:
    """Return lines that are malformed or duplicate a valid line's id. ``refuses_file`` marks those that fail the file."""
    return (
        _find_suspect_lines(raw_df)[0]
        .filter("reason IS NOT NULL")
        .drop(*POSITION_KEY, "is_sampled")
    )


def _find_suspect_lines(raw_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the validated lines that are malformed or possible duplicates, and the maximum row count per id.

    Only id hashes are shuffled to find these few lines, and only these lines are compared with each other. The result
    also includes a sample of all lines, flagged ``is_sampled``, to avoid a separate pass to estimate position sizes.
    """
    hashed_df = raw_df.withColumn("id_hash", xxhash64(trim("transaction_id")))
    duplicate_hashes = checkpoint_and_measure(
        find_duplicate_keys(hashed_df, ["id_hash"]), most_uses=F.max("key_row_count")
    )
    max_id_count = duplicate_hashes.measures["most_uses"] or 1
    suspects_df = (
        validate_rows(hashed_df)
        .join(duplicate_hashes.lookup, "id_hash", "left")
        .withColumn(
            "is_sampled",
            pmod(xxhash64(*LINE_KEY), 2**20)
            < get_sample_fraction(raw_df.sparkSession) * 2**20,
        )
        .filter("reason IS NOT NULL OR key_row_count > 1 OR is_sampled")
        .select(*LINE_KEY, "transaction_id", "reason", *POSITION_KEY, "is_sampled")
    )
    validated_df = (
        _with_previous_file(suspects_df, max_id_count)
        .withColumn("reason", coalesce("reason", rules.first_match(DUPLICATE_RULES)))
        .withColumn("refuses_file", col("reason") != "REPEATED_ACROSS_FILES")
    )
    return checkpoint(validated_df.drop("earlier_file")), max_id_count


def _with_previous_file(validated_df: DataFrame, max_id_count: int) -> DataFrame:
    """Add ``earlier_file``, the source file of the previous valid line with the same transaction id."""
    id_groups = OrderedGroups.of(
        validated_df, ["transaction_id"], LINE_KEY, max_id_count
    )
    valid_line_file = when(
        isnull("reason") | col("reason").isin(*DUPLICATE_RULES), col("source_file")
    )
    return id_groups.with_totals(earlier_file=max_before(valid_line_file)).rows
