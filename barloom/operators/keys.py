"""Key-based deduplication, joins and lookups. Grouping and joins treat null keys as equal.

Aggregations run map-side before the shuffle, so the rows of a hot key are never all sent to one task.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, max_by, min_by, struct

from barloom.errors import InvalidDataError
from barloom.operators.columns import alias_columns

Order = Sequence[Column | str]


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Order, **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any ``aggregates`` computed over all rows with that key."""
    return _one_per_key(
        rows, key, min_by(_non_key_struct(rows, key), struct(*order)), aggregates
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Order, **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any ``aggregates`` computed over all rows with that key."""
    return _one_per_key(
        rows, key, max_by(_non_key_struct(rows, key), struct(*order)), aggregates
    )


def _non_key_struct(rows: DataFrame, key: Sequence[str]) -> Column:
    return struct(*[name for name in rows.columns if name not in key])


def _one_per_key(
    rows: DataFrame,
    key: Sequence[str],
    row_selector: Column,
    aggregates: dict[str, Column],
) -> DataFrame:
    deduplicated_df = rows.groupBy(*key).agg(
        row_selector.alias("_chosen"), *alias_columns(**aggregates)
    )
    return deduplicated_df.select(*key, "_chosen.*", *aggregates)


def find_duplicate_keys(
    rows: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the keys that occur more than once, with their ``key_row_count`` and any ``aggregates``."""
    return (
        rows.groupBy(*key)
        .agg(*alias_columns(key_row_count=count("*"), **aggregates))
        .filter("key_row_count > 1")
    )


def join_by_key(
    rows: DataFrame, per_key: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``per_key`` on ``key`` using null-safe equality.

    The null-safe condition also prevents the join from sharing its partitioning with an adjacent aggregation, which
    would stop adaptive query execution from splitting a hot key across tasks.
    """
    key_aliases = {name: f"_right_{name}" for name in key}
    join_condition = reduce(
        operator.and_,
        [col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()],
    )
    return rows.join(per_key.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def find_one(rows: DataFrame, **key: object) -> Row | None:
    """Return the row with the given column values, or None. Raise on multiple matches, which indicate a corrupt table."""
    matches = rows.filter(
        reduce(operator.and_, [col(name) == value for name, value in key.items()])
    ).take(2)
    if len(matches) > 1:
        raise InvalidDataError(f"more than one row has {key}")
    return matches[0] if matches else None


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
