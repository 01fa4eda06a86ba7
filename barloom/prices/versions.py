"""Deduplicate bars, apply corrections and diff dataset versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from barloom.functions.rules import first_match
from barloom.operators.checkpoints import prepare_lookup_table
from barloom.operators.keys import join_by_key, last_per_key, union_all
from barloom.operators.ordered import (
    OrderedGroups,
    GroupAggregate,
    group_size,
    position,
)
from barloom.prices.closes import SERIES_KEY
from barloom.schemas import DAILY_PRICES, OHLCV

BAR_KEY = ["exchange", "symbol", "trade_date"]


def rank_duplicates(prices: DataFrame) -> DataFrame:
    """Rank the rows of each series and date by descending ingestion time, and flag the first as ``kept``."""
    priority_cols = ("ingested_at", "source_file", "close_price")
    key = [*SERIES_KEY, "trade_date"]
    tiebreakers = [
        name for name in prices.columns if name not in (*key, *priority_cols)
    ]
    order = [desc("ingested_at"), desc("source_file"), "close_price", *tiebreakers]
    ranked = OrderedGroups.of(prices, key, order).with_totals(
        copy_no=position(),
        copy_count=group_size(),
        lowest=GroupAggregate("close_price", F.min),
        highest=GroupAggregate("close_price", F.max),
    )
    flags = {
        "kept": col("copy_no") == 1,
        "closes_conflict": col("lowest") != col("highest"),
    }
    return ranked.rows.withColumns(flags).drop("lowest", "highest")


def split_duplicates(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into deduplicated rows and dropped duplicates, preserving all columns."""
    ranked = rank_duplicates(prices)
    return ranked.filter("kept"), ranked.filter("NOT kept")


def _deduplication_order() -> list[Column | str]:
    """Return an ordering that sorts the preferred row last: latest ingested, with ties going to the lowest values."""
    value_cols = ("close_price", "open_price", "high_price", "low_price", "volume_qty")
    return ["ingested_at", *[-col(name) for name in value_cols]]


def apply_corrections(
    prices: DataFrame, corrections: DataFrame, version: str, new_version: str
) -> DataFrame:
    """Upsert the latest corrections into ``version`` and return it as ``new_version``, with one bar per key."""
    in_version = col("dataset_version") == version
    existing = prices.filter(in_version).select(*DAILY_PRICES.names)
    combined = union_all(
        existing,
        corrections.filter(in_version).select(
            *DAILY_PRICES.names, "upload_file", "line_number"
        ),
    )
    is_correction = col("upload_file").isNotNull()
    order = [
        is_correction,
        "ingested_at",
        "upload_file",
        "line_number",
        *_deduplication_order()[1:],
    ]
    change_type = first_match(
        {"KEPT": ~is_correction, "REPLACED": "was_stored"}, "INSERTED"
    )
    return (
        last_per_key(combined, BAR_KEY, order, was_stored=bool_or(~is_correction))
        .withColumns({"dataset_version": lit(new_version), "change_type": change_type})
        .drop("was_stored", "line_number")
    )


def diff_versions(prices: DataFrame, old_version: str, new_version: str) -> DataFrame:
    """Return the bars added, removed or changed in ``new_version``, limited to the symbols it contains."""
    version = col("dataset_version")
    restated_symbols = prepare_lookup_table(
        prices.filter(version == new_version).select("exchange", "symbol").distinct()
    )

    def get_latest_bar(target_version: str) -> Column:
        return max_by(
            struct(*OHLCV),
            when(version == target_version, struct(*_deduplication_order())),
        )

    bar_pairs = (
        prices.filter(version.isin(old_version, new_version))
        .transform(join_by_key, restated_symbols, ["exchange", "symbol"], "left_semi")
        .groupBy(*BAR_KEY)
        .agg(
            get_latest_bar(old_version).alias("old"),
            get_latest_bar(new_version).alias("new"),
        )
    )
    changed_cols = array(
        *[when(col("old")[name] != col("new")[name], name) for name in OHLCV]
    )
    return bar_pairs.filter("NOT old <=> new").select(
        *BAR_KEY,
        first_match(
            {"ADDED": "old IS NULL", "REMOVED": "new IS NULL"}, "CHANGED"
        ).alias("change_type"),
        array_compact(changed_cols).alias("changed_columns"),
        col("old.close_price").alias("old_close"),
        col("new.close_price").alias("new_close"),
    )
