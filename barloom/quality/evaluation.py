"""Check evaluation. All row checks run in a single pass, and a uniqueness check shuffles only its key columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from barloom.errors import require
from barloom.functions.rules import first_match
from barloom.operators.columns import explode_structs, alias_columns
from barloom.operators.keys import union_all
from barloom.quality.checks import Check, RowCheck, UniqueCheck

_STATUS_RULES = {
    "PASS": "invalid_count = 0",
    "WARN": "row_count - invalid_count >= mostly * row_count",
}
_SAMPLE_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class Sampling:
    """Deterministic sampling by a hash of the ``identity`` columns (all by default), independent of partitioning."""

    identity: Sequence[str] = ("*",)
    seed: int = 0

    def draws(self, percent: float) -> Column:
        """Return a predicate that selects the sampled rows. A smaller sample is a subset of every larger one."""
        hash_bucket = pmod(
            xxhash64(lit(self.seed), *self.identity), lit(_SAMPLE_RESOLUTION)
        )
        return hash_bucket < percent * _SAMPLE_RESOLUTION / 100


WHOLE_ROW_SAMPLING = Sampling()


def evaluate_checks(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    sampling: Sampling = WHOLE_ROW_SAMPLING,
) -> DataFrame:
    """Run the checks and return one result per check and ``by`` group.

    ``row_count`` is the number of rows evaluated and ``invalid_count`` the number that fail the check.
    ``affected_count`` also includes the first row of each duplicate key. ``valid_ratio`` is null if ``row_count`` is 0.
    """
    require(bool(checks), "there is no check to run")
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    counts = [
        _count_duplicates(df, check, by)
        for check in checks
        if isinstance(check, UniqueCheck)
    ]
    if row_checks:
        counts.append(_count_invalid_rows(df, row_checks, by, sampling))
    return (
        union_all(*counts)
        .withColumn("valid_ratio", 1 - try_divide("invalid_count", "row_count"))
        .withColumn("status", first_match(_STATUS_RULES, "FAIL"))
        .withColumn(
            "action",
            expr("decode(status, 'WARN', on_warn, 'FAIL', on_fail, 'OBSERVE')"),
        )
        .drop("mostly", "on_warn", "on_fail")
    )


def _result_columns(
    check: Check, row_count: Column, invalid_count: Column, affected_count: Column
) -> list[Column]:
    return alias_columns(
        check_name=lit(check.name),
        row_count=row_count,
        invalid_count=invalid_count,
        affected_count=affected_count,
        # Use a decimal so that floating-point error cannot fail a ratio exactly at the threshold.
        mostly=lit(Decimal(str(check.mostly))).cast("decimal(13,12)"),
        on_warn=lit(check.action_for("WARN")),
        on_fail=lit(check.action_for("FAIL")),
    )


def _count_invalid_rows(
    df: DataFrame, checks: Sequence[RowCheck], by: Sequence[str], sampling: Sampling
) -> DataFrame:
    max_sample_percent = max(check.sample_percent for check in checks)
    if max_sample_percent < 100:
        df = df.filter(sampling.draws(max_sample_percent))
    count_exprs, results = {}, []
    for index, check in enumerate(checks):
        in_sample = (
            sampling.draws(check.sample_percent)
            if check.sample_percent < max_sample_percent
            else lit(True)
        )
        covered_col = f"covered_{index}"
        invalid_col = f"invalid_{index}"
        count_exprs[covered_col] = count_if(in_sample & expr(check.where))
        count_exprs[invalid_col] = count_if(in_sample & expr(check.condition))
        results.append(
            struct(
                *_result_columns(
                    check, col(covered_col), col(invalid_col), col(invalid_col)
                )
            )
        )
    return (
        df.groupBy(*by)
        .agg(*alias_columns(**count_exprs))
        .select(*by, explode_structs(*results))
    )


def _count_duplicates(
    df: DataFrame, check: UniqueCheck, by: Sequence[str]
) -> DataFrame:
    key_counts = df.groupBy(*dict.fromkeys([*by, *check.columns])).agg(
        count("*").alias("_copies")
    )
    sums = [
        expr(f"coalesce(sum({term}), 0)")
        for term in ("_copies", "_copies - 1", "if(_copies > 1, _copies, 0)")
    ]
    return key_counts.groupBy(*by).agg(*_result_columns(check, *sums))
