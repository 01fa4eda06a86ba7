"""Research universes: allowlists of symbols, one per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    min_by,
)

from barloom.functions import fields, rules
from barloom.operators.digests import sha256_of_lines
from barloom.operators.findings import as_findings
from barloom.operators.joins import flag_duplicates
from barloom.operators.keys import join_by_key


def _normalise_symbols(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("symbol", fields.code("symbol"))


def _find_invalid_entries(raw_df: DataFrame) -> DataFrame:
    return (
        _normalise_symbols(raw_df)
        .groupBy("universe_file", "symbol")
        .count()
        .filter("symbol IS NULL OR count > 1")
    )


def members(raw_df: DataFrame) -> DataFrame:
    """Return ``universe_file`` and ``symbol`` for files with no blank or duplicate symbols."""
    symbols_df = _normalise_symbols(raw_df).select("universe_file", "symbol")
    return join_by_key(
        symbols_df,
        _find_invalid_entries(raw_df).select("universe_file"),
        ["universe_file"],
        "left_anti",
    )


def find_skipped_universes(raw_df: DataFrame) -> DataFrame:
    """Return a finding for each blank or duplicate symbol that excludes its file from ``members``."""
    detail = coalesce(
        concat(col("symbol"), lit(" is repeated")), lit("a symbol is blank")
    )
    return as_findings(
        _find_invalid_entries(raw_df), "INVALID_UNIVERSE", col("universe_file"), detail
    )


def build_market_universe(bars_df: DataFrame, name: str) -> DataFrame:
    """Build a universe called ``name`` containing every symbol in ``bars_df``."""
    return get_requested_symbols(bars_df).withColumn("universe_file", lit(name))


def get_requested_symbols(raw_df: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols across all files."""
    return _normalise_symbols(raw_df).select("symbol").dropna().distinct()


def compute_universe_hashes(symbols_df: DataFrame, group_column: str) -> DataFrame:
    """Return each group's ``line_count`` and an order-independent ``universe_hash`` of its symbols."""
    return sha256_of_lines(
        symbols_df.select(group_column, "symbol"),
        [group_column],
        "symbol",
        ["symbol"],
        "universe_hash",
    )


def validate(raw_df: DataFrame) -> DataFrame:
    """Return each file's status (VALID or the error on its first invalid line), counts and universe hash."""
    error_code = rules.first_match(
        {"BLANK_SYMBOL": "symbol IS NULL", "DUPLICATE_SYMBOL": "is_repeat"}
    )
    validated_df = (
        flag_duplicates(
            _normalise_symbols(raw_df),
            ["universe_file", "symbol"],
            "line_number",
            "is_repeat",
        )
        .withColumn("problem", error_code)
        .withColumn("bad_line", expr("if(problem IS NULL, NULL, line_number)"))
    )
    file_stats_df = validated_df.groupBy("universe_file").agg(
        coalesce(min_by("problem", "bad_line"), lit("VALID")).alias("status"),
        F.min("bad_line").alias("first_bad_line"),
        count("*").alias("line_count"),
        count_if(col("problem").isNull()).alias("symbol_count"),
    )
    return file_stats_df.join(
        compute_universe_hashes(members(raw_df), "universe_file").drop("line_count"),
        "universe_file",
        "left",
    )
