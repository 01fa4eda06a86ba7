"""Lookup joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if the session enables it and the next step does not require
the join's output partitioning. These joins do not depend on either condition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from barloom.operators.checkpoints import checkpoint_and_measure, get_shuffle_partitions
from barloom.operators.keys import join_by_key, find_duplicate_keys
from barloom.operators.ordered import find_large_groups

_SALTS = "_salts"
_SALT = "_salt"


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    ``lookup_df`` is checkpointed and measured. If it is within the broadcast threshold, ``df`` is not shuffled.
    Otherwise, hot keys are detected by sampling ``df`` (or the cheaper ``sized_by``), and only those keys are salted.
    """
    checkpointed = checkpoint_and_measure(lookup_df)
    hot_keys_df = (
        None
        if checkpointed.is_small
        else find_large_groups((df if sized_by is None else sized_by).select(*key))
    )
    if hot_keys_df is None:
        return join_by_key(df, checkpointed.lookup, key)

    hot_keys_df = hot_keys_df.withColumn(
        _SALTS, lit(get_shuffle_partitions(df.sparkSession))
    )
    num_salts = coalesce(_SALTS, lit(1))
    # Salting by input partition ID spreads even exact duplicates and is deterministic across task retries.
    salted_df = (
        join_by_key(df, hot_keys_df, key)
        .withColumn(_SALT, spark_partition_id() % num_salts)
        .drop(_SALTS)
    )
    replicated_df = join_by_key(checkpointed.rows, hot_keys_df, key).withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return join_by_key(salted_df, replicated_df.drop(_SALTS), [*key, _SALT]).drop(_SALT)


def flag_duplicates(
    df: DataFrame, key: Sequence[str], order_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if another row with the same key has a lower ``order_col``."""
    first_positions_df = find_duplicate_keys(df, key, _first=F.min(order_col)).drop(
        "key_row_count"
    )
    is_duplicate = coalesce(col(order_col) > col("_first"), lit(False))
    return (
        skew_aware_join(df, first_positions_df, key)
        .withColumn(flag_col, is_duplicate)
        .drop("_first")
    )
