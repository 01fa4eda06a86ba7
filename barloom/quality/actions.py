"""Actions on check results: list and quarantine affected rows, deduplicate, and block bad data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from barloom.errors import QualityGateError, require
from barloom.operators.columns import alias_columns
from barloom.operators.joins import skew_aware_join
from barloom.operators.keys import (
    Order,
    first_per_key,
    join_by_key,
    find_duplicate_keys,
    union_all,
)
from barloom.quality.checks import ACTIONS, Check, UniqueCheck

SAMPLE_SIZE = 5


def get_affected_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per failed check, tagged with ``check_name``. A uniqueness check adds ``key_row_count``."""
    unique_checks = [check for check in checks if isinstance(check, UniqueCheck)]
    require(
        len(unique_checks) <= 1, "rows can be listed for one uniqueness check at a time"
    )
    for check in unique_checks:
        df = skew_aware_join(
            df, find_duplicate_keys(df, check.columns), check.columns
        ).fillna({"key_row_count": 1})
    conditions = {
        check.name: "key_row_count > 1" if check in unique_checks else check.condition
        for check in checks
    }
    failed_checks = [
        when(expr(condition), name) for name, condition in conditions.items()
    ]
    return df.withColumn("check_name", explode(array(*failed_checks))).filter(
        "check_name IS NOT NULL"
    )


def sample_duplicate_keys(df: DataFrame, check: UniqueCheck) -> DataFrame:
    """Return ``check_name`` and ``repeated_key`` for enough duplicate keys to fill a quarantine record's sample."""
    output_cols = alias_columns(
        check_name=lit(check.name), repeated_key=struct(*dict.fromkeys(check.columns))
    )
    return (
        find_duplicate_keys(df, check.columns).limit(SAMPLE_SIZE).select(*output_cols)
    )


def quarantine_records(
    df: DataFrame,
    checks: Sequence[Check],
    results: Sequence[Row],
    keys: DataFrame | None = None,
) -> DataFrame | None:
    """Build a record with a count and sample rows per result with action QUARANTINE or stricter, or return None.

    ``keys`` is the precomputed output of ``sample_duplicate_keys`` for all uniqueness checks, if available.
    """
    checks_by_name = {check.name: check for check in checks}
    records = [
        _build_quarantine_record(df, checks_by_name[result.check_name], result, keys)
        for result in results
        if ACTIONS.index(result.action) >= ACTIONS.index("QUARANTINE")
    ]
    return union_all(*records) if records else None


def _build_quarantine_record(
    df: DataFrame, check: Check, result: Row, keys: DataFrame | None
) -> DataFrame:
    if isinstance(check, UniqueCheck):
        keys = (
            sample_duplicate_keys(df, check)
            if keys is None
            else keys.filter(col("check_name") == check.name)
        )
        broadcast_keys = broadcast(keys.select("repeated_key.*"))
        affected_df = join_by_key(df, broadcast_keys, check.columns, "left_semi")
    else:
        affected_df = df.filter(check.condition)
    return affected_df.limit(SAMPLE_SIZE).agg(
        *alias_columns(
            check_name=lit(check.name),
            dq_status=lit(result.status),
            dq_action=lit(result.action),
            reason=lit(_describe_result(result)),
            condition=lit(check.condition),
            row_count=lit(result.affected_count).cast("long"),
            sample_count=count("*").cast("int"),
            sample_rows=collect_list(
                to_json(struct("*"), {"ignoreNullFields": "false"})
            ),
        )
    )


def _describe_result(result: Row) -> str:
    return f"{result.check_name}: {result.invalid_count} of {result.row_count} rows are invalid"


def raise_on_failure(results: Sequence[Row]) -> None:
    """Raise ``QualityGateError`` if any result has status FAIL or action BLOCK."""
    reasons = [
        _describe_result(result)
        for result in results
        if result.status == "FAIL" or result.action == "BLOCK"
    ]
    if reasons:
        raise QualityGateError("; ".join(reasons))


def apply_clean_actions(
    df: DataFrame, checks: Sequence[Check], results: Sequence[Row], order: Order
) -> DataFrame:
    """Deduplicate on the key of each check whose action is CLEAN, keeping the first row by ``order``."""
    checks_to_clean = {
        result.check_name for result in results if result.action == "CLEAN"
    }
    for check in checks:
        if check.name in checks_to_clean:
            df = first_per_key(df, check.columns, order).select(*df.columns)
    return df


def with_block_flag(results: DataFrame, by: Sequence[str], flag_col: str) -> DataFrame:
    """Add ``flag_col`` to grouped results, set to true if any check in the group has action BLOCK."""
    return results.withColumn(
        flag_col, bool_or(col("action") == "BLOCK").over(Window.partitionBy(*by))
    )
