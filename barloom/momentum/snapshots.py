"""Consistency checks between stored ranking runs and their candidate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, trim, upper

from barloom.functions.rules import first_match
from barloom.ingest.universes import compute_universe_hashes
from barloom.operators.columns import alias_columns

RUN_ID_COLUMN = "ranking_run_id"

STRUCTURE_DEFECT_RULES = {
    "NO_RUN_ROW": "expected_count IS NULL",
    "NO_CANDIDATES": "candidate_count = 0",
    "COUNT_MISMATCH": "candidate_count != expected_count",
    "RANK_GAP": "first_rank != 1 OR last_rank != candidate_count OR ranks != candidate_count",
    "REPEATED_SYMBOL": "symbols != candidate_count",
}


def _normalise_symbols(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("symbol", upper(trim("symbol")))


def check_structure(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the expected and actual candidate counts and the first ``defect`` for each run ID in either input.

    ``defect`` is null when a run has the expected n distinct symbols, ranked 1 to n.
    """
    candidate_stats = (
        _normalise_symbols(candidates)
        .groupBy(RUN_ID_COLUMN)
        .agg(
            *alias_columns(
                candidate_count=count("*"),
                first_rank=F.min("rank_no"),
                last_rank=F.max("rank_no"),
                ranks=count_distinct("rank_no"),
                symbols=count_distinct("symbol"),
            )
        )
    )
    return (
        runs.selectExpr(
            RUN_ID_COLUMN,
            "eligible_candidate_count AS expected_count",
            "universe_hash AS expected_hash",
        )
        .join(candidate_stats, RUN_ID_COLUMN, "full")
        .fillna({"candidate_count": 0})
        .withColumn("defect", first_match(STRUCTURE_DEFECT_RULES))
        .select(
            RUN_ID_COLUMN,
            "expected_count",
            "candidate_count",
            "expected_hash",
            "defect",
        )
    )


def check_integrity(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Run ``check_structure`` and verify each run's candidate symbols against its stored universe hash."""
    hashes = compute_universe_hashes(_normalise_symbols(candidates), RUN_ID_COLUMN)
    status = coalesce(
        "defect",
        first_match({"HASH_MISMATCH": "universe_hash != expected_hash"}, "INTACT"),
    )
    checked = check_structure(runs, candidates).join(hashes, RUN_ID_COLUMN, "left")
    return checked.select(
        RUN_ID_COLUMN, "expected_count", "candidate_count", status.alias("status")
    )


def with_candidate_counts(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each run's actual ``candidate_count`` and ``is_whole``, which is true if it matches the recorded count."""
    counts = candidates.groupBy(RUN_ID_COLUMN).agg(count("*").alias("candidate_count"))
    runs_with_counts = runs.join(counts, RUN_ID_COLUMN, "left").fillna(
        {"candidate_count": 0}
    )
    return runs_with_counts.withColumn(
        "is_whole", col("candidate_count") == col("eligible_candidate_count")
    )
