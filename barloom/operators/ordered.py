"""Ranks, running totals and medians over ordered groups of any size.

A window function processes each group in one task. That works for a price series, whose length is bounded by the
calendar, but not for trades per account or symbols per market. Groups too large for one task are range-partitioned into
ordered slices. The window is evaluated per slice, then merged with the partial aggregates of the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    grouping_id,
    lit,
    monotonically_increasing_id,
    product,
    spark_partition_id,
    when,
)

from barloom.operators.checkpoints import checkpoint, get_shuffle_partitions
from barloom.operators.keys import Order, join_by_key, union_all

LARGE_GROUP_SETTING = "spark.barloom.largeGroupRows"
_DEFAULT_LARGE_GROUP_ROWS = 50_000
_SAMPLED_ROWS_PER_LARGE_GROUP = 200
_SLICES_PER_PARTITION = 3
_SLICE = "_slice"
_COPY = "_copy"
_ONLY_GROUP = "_only_group"


@dataclass(frozen=True)
class GroupAggregate:
    """A window aggregate: cumulative if ``merge`` is given to combine partial results, else over the whole group."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column] | None = None
    includes_row: bool = True

    def over_rows(self, part: WindowSpec) -> Column:
        """Return the local aggregate within one window partition."""
        return self.aggregate(self.value).over(
            self._frame(part, Window.currentRow if self.includes_row else -1)
        )

    def over_slices(self, slice_total_col: str, slice_window: WindowSpec) -> Column:
        """Aggregate the totals of the preceding slices, or of all slices for a whole-group aggregate."""
        return self.aggregate(slice_total_col).over(self._frame(slice_window, -1))

    def completed(self, carry: Column, local: Column) -> Column:
        """Combine the carry from ``over_slices`` with the local aggregate to produce the final value."""
        merged = self.merge(carry, local) if self.merge else carry
        return coalesce(merged, carry, local)

    def _frame(self, window: WindowSpec, running_end: int) -> WindowSpec:
        return window.rowsBetween(
            Window.unboundedPreceding,
            running_end if self.merge else Window.unboundedFollowing,
        )


def running_sum(value: Column | str) -> GroupAggregate:
    """Return the cumulative sum, including the current row."""
    return GroupAggregate(value, F.sum, lambda carry, local: carry + local)


def running_product(value: Column | str) -> GroupAggregate:
    """Return the cumulative product, including the current row."""
    return GroupAggregate(value, product, lambda carry, local: carry * local)


def running_max(value: Column | str) -> GroupAggregate:
    """Return the cumulative maximum, including the current row."""
    return GroupAggregate(value, F.max, greatest)


def max_before(value: Column | str) -> GroupAggregate:
    """Return the cumulative maximum, excluding the current row."""
    return GroupAggregate(value, F.max, greatest, includes_row=False)


def position() -> GroupAggregate:
    """Return the 1-based row number within each group."""
    return running_sum(lit(1))


def group_size() -> GroupAggregate:
    """Return the row count of each row's group."""
    return GroupAggregate(lit(1), F.sum)


def _get_large_group_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(LARGE_GROUP_SETTING, str(_DEFAULT_LARGE_GROUP_ROWS)))


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect large groups."""
    return _SAMPLED_ROWS_PER_LARGE_GROUP / max(
        _get_large_group_threshold(spark), _SAMPLED_ROWS_PER_LARGE_GROUP
    )


def find_large_groups(keys: DataFrame, is_sample: bool = False) -> DataFrame | None:
    """Return the keys estimated to exceed both the size threshold and the average rows per task, or None.

    The result has at most one key per shuffle partition and affects only the query plan, never the output rows.
    With a threshold of 0, up to that many groups count as large regardless of size. Set ``is_sample`` if ``keys`` was
    already sampled at the ``get_sample_fraction`` rate during an earlier pass.
    """
    spark = keys.sparkSession
    threshold = _get_large_group_threshold(spark)
    num_partitions = get_shuffle_partitions(spark)
    fraction = get_sample_fraction(spark)
    # The grand total is the largest count, so it sorts first and needs no separate scan.
    counts_df = (keys if is_sample else keys.sample(fraction, seed=0)).groupingSets(
        [keys.columns, []], *keys.columns
    )
    counts_df = counts_df.agg(
        count("*").alias("_size"), grouping_id().alias("_is_total")
    )
    top_counts = (
        counts_df.orderBy(desc("_size"), desc("_is_total"))
        .limit(num_partitions + 1)
        .toArrow()
    )
    total, *sizes = top_counts["_size"].to_pylist() or [0]
    num_large_groups = sum(
        threshold == 0 or size > max(threshold * fraction, total / num_partitions)
        for size in sizes
    )
    if not num_large_groups:
        return None
    return broadcast(
        spark.createDataFrame(
            top_counts.slice(1, num_large_groups).select(keys.columns)
        )
    )


def split_large_groups(
    rows: DataFrame, group: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and large groups (None if there are no large groups)."""
    hot_keys_df = find_large_groups(rows.select(*group))
    if hot_keys_df is None:
        return rows, None
    return join_by_key(rows, hot_keys_df, group, "left_anti"), join_by_key(
        rows, hot_keys_df, group, "left_semi"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned for per-group window aggregates. Only exact duplicates may tie on ``order``."""

    laid_out: DataFrame
    group: Sequence[str]
    order: Order

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order: Order,
        sized_like: DataFrame | int | None = None,
    ) -> "OrderedGroups":
        """Build ordered groups, slicing where needed. An empty ``group`` means one global group, which is always sliced.

        The input is scanned several times so that only large groups are sliced. If it is expensive to compute and has
        no duplicates, pass ``sized_like`` to avoid this: either the size of the largest group, or a cheaper key-only
        DataFrame with a similar distribution. In that case, either all groups are sliced or none are.
        """
        if not group:
            # The size is unknown, so let adaptive query execution choose the number of partitions.
            sliced_df = rows.repartitionByRange(*order).withColumn(_ONLY_GROUP, lit(0))
            return cls(_checkpoint_with_partition_id(sliced_df), [_ONLY_GROUP], order)
        if sized_like is not None:
            return (
                cls.in_slices(rows, group, order)
                if _has_large_group(rows, sized_like)
                else cls(rows, group, order)
            )
        return cls.slicing(
            rows, group, order, find_large_groups(rows.select(*group)), has_copies=True
        )

    @classmethod
    def slicing(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order: Order,
        hot_keys_df: DataFrame | None,
        has_copies: bool = False,
    ) -> "OrderedGroups":
        """Slice the groups returned by ``find_large_groups``. Other groups are neither sorted nor checkpointed."""
        if hot_keys_df is None:
            return cls(rows, group, order)
        sliced_groups = cls.in_slices(
            join_by_key(rows, hot_keys_df, group, "left_semi"), group, order, has_copies
        )
        return cls(
            union_all(
                join_by_key(rows, hot_keys_df, group, "left_anti"),
                sliced_groups.laid_out,
            ),
            group,
            order,
        )

    @classmethod
    def in_slices(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order: Order,
        has_copies: bool = False,
    ) -> "OrderedGroups":
        """Range-partition rows into slices. ``has_copies`` lets duplicates span slices, at the cost of a sort."""
        range_cols = [*group, *order]
        if has_copies:
            rows = _add_tiebreaker(rows, range_cols)
            range_cols = [*range_cols, _COPY]
        num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        return cls(
            _checkpoint_with_partition_id(
                rows.repartitionByRange(num_slices, *range_cols).drop(_COPY)
            ),
            group,
            order,
        )

    @property
    def sliced(self) -> bool:
        """Whether a group may span multiple partitions."""
        return _SLICE in self.laid_out.columns

    @property
    def rows(self) -> DataFrame:
        """The rows with all aggregates added so far, without internal columns."""
        return self.laid_out.drop(_SLICE, _ONLY_GROUP)

    def within(self, *leading_order_columns: str) -> "OrderedGroups":
        """Return the same rows with the leading sort columns added to the grouping key."""
        return replace(self, group=[*self.group, *leading_order_columns])

    def with_totals(self, **aggregates: GroupAggregate) -> "OrderedGroups":
        """Add a column for each aggregate. Later calls may reference columns added by earlier ones."""
        window = Window.partitionBy(
            *self.group, *([_SLICE] if self.sliced else [])
        ).orderBy(*self.order)
        rows = self.laid_out.withColumns(
            {name: agg.over_rows(window) for name, agg in aggregates.items()}
        )
        return replace(
            self,
            laid_out=self._add_other_slices(rows, aggregates) if self.sliced else rows,
        )

    def _add_other_slices(
        self, rows: DataFrame, aggregates: dict[str, GroupAggregate]
    ) -> DataFrame:
        key = [*self.group, _SLICE]
        slice_totals = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        partials_df = (
            self.laid_out.filter(col(_SLICE).isNotNull())
            .groupBy(*key)
            .agg(*slice_totals)
        )
        window = Window.partitionBy(*self.group)
        carry_exprs = {
            f"_carried_{name}": agg.over_slices(name, window.orderBy(_SLICE)).cast(
                partials_df.schema[name].dataType
            )
            for name, agg in aggregates.items()
        }
        carry_df = partials_df.withColumns(
            {"_slice_count": count("*").over(window), **carry_exprs}
        )
        # Safe to broadcast: only a slice's first and last groups can span slices, so there are at most two rows per slice.
        spanning_df = broadcast(
            carry_df.filter("_slice_count > 1").select(*key, *carry_exprs)
        )
        final_exprs = {
            name: agg.completed(col(f"_carried_{name}"), col(name))
            for name, agg in aggregates.items()
        }
        return (
            join_by_key(rows, spanning_df, key)
            .withColumns(final_exprs)
            .drop(*carry_exprs)
        )


def _add_tiebreaker(rows: DataFrame, order: Order) -> DataFrame:
    # Sort first so the generated IDs are deterministic across task retries.
    return rows.sortWithinPartitions(*order).withColumn(
        _COPY, monotonically_increasing_id()
    )


def _checkpoint_with_partition_id(sliced_df: DataFrame) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them stable across downstream reads and task retries.
    return checkpoint(sliced_df.withColumn(_SLICE, spark_partition_id()))


def _has_large_group(rows: DataFrame, sized_like: DataFrame | int) -> bool:
    if isinstance(sized_like, int):
        return sized_like > _get_large_group_threshold(rows.sparkSession)
    return find_large_groups(sized_like) is not None


def skew_aware_sort(rows: DataFrame, *leading_cols: str) -> DataFrame:
    """Sort by ``leading_cols``, then the rest. Unlike ``orderBy``, this spreads heavily duplicated rows across tasks."""
    order = list(dict.fromkeys([*leading_cols, *rows.columns]))
    if find_large_groups(rows.select(*leading_cols)) is None:
        return rows.orderBy(*order)
    return _add_tiebreaker(rows, order).orderBy(*order, _COPY).drop(_COPY)


def rank_within_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``."""
    groups = OrderedGroups.of(rows, group, order, sized_like)
    return groups.with_totals(position=position(), group_size=group_size()).rows


def median_of_ranked(value: str) -> Column:
    """Build an exact median aggregate over ``rank_within_groups`` output ranked by ``value``, without buffering groups."""
    middle_value = when(
        (col("position") * 2 - col("group_size")).between(0, 2), col(value)
    )
    return F.sum(middle_value).cast("double") / count(middle_value)
