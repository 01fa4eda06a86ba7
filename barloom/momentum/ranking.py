"""Rank symbols by momentum, across the market or within universes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bit_or, col, datediff, desc, expr, lit, row_number

from barloom.errors import require
from barloom.momentum.strategy import (
    BASELINE_STRATEGY,
    SIGNAL_COLUMNS,
    MomentumStrategy,
)
from barloom.operators.columns import explode_structs
from barloom.operators.keys import join_by_key
from barloom.operators.ordered import rank_within_groups
from barloom.prices.closes import MAX_PRICE_AGE_DAYS


def get_eligible_signals(
    closes: DataFrame,
    as_of: date,
    max_age_days: int = MAX_PRICE_AGE_DAYS,
    strategy: MomentumStrategy = BASELINE_STRATEGY,
) -> DataFrame:
    """Return each symbol's signal at ``as_of``, excluding symbols with insufficient history or a stale price."""
    require(max_age_days >= 0, "the maximum price age must not be negative")
    return (
        strategy.latest_signals(closes.filter(col("trade_date") <= as_of))
        .withColumn("as_of_date", lit(as_of))
        .filter(
            col("base_date").isNotNull()
            & (datediff("as_of_date", "price_date") <= max_age_days)
        )
        .select("symbol", "as_of_date", "price_date", *SIGNAL_COLUMNS)
    )


def ranking_order() -> list[Column | str]:
    """Return the ranking sort keys: momentum descending, with the symbol as tiebreaker."""
    return [desc("momentum_return"), "symbol"]


def rank_signals(
    signals: DataFrame,
    group_cols: Sequence[str] = (),
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``rank_no`` (1 is the highest momentum in the group) and the group size as ``ranked_count``."""
    ranked = rank_within_groups(signals, group_cols, ranking_order(), sizing_df)
    return ranked.withColumnsRenamed(
        {"position": "rank_no", "group_size": "ranked_count"}
    )


def rank_universes(signals: DataFrame, members: DataFrame) -> DataFrame:
    """Rank the members of each ``universe_file`` that have a signal."""
    candidates = join_by_key(members, signals, ["symbol"], "inner")
    return rank_signals(candidates, ["universe_file"], members.select("universe_file"))


def get_universe_sessions(closes: DataFrame, members: DataFrame) -> DataFrame:
    """Return, per universe, each ``trade_date`` on which any member has a close, with a zero-based ``session_index``.

    A symbol may belong to many universes, so its dates are joined as 64-day bitmasks instead of one row per date.
    """
    date_bits = closes.selectExpr(
        "symbol",
        "unix_date(trade_date) >> 6 AS word",
        "unix_date(trade_date) & 63 AS bit",
    )
    return (
        date_bits.groupBy("symbol", "word")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS mask"))
        .join(members, "symbol")
        .groupBy("universe_file", "word")
        .agg(bit_or("mask").alias("mask"))
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .filter("getbit(mask, bit) = 1")
        .selectExpr(
            "universe_file", "date_from_unix_date(word * 64 + bit) AS trade_date"
        )
        .withColumn(
            "session_index",
            row_number().over(Window.partitionBy("universe_file").orderBy("trade_date"))
            - 1,
        )
    )


def select_top_and_bottom(ranking: DataFrame, size: int = 10) -> DataFrame:
    """Return the top (HIGHEST) and bottom (LOWEST) ``size`` rows of each ranking.

    HIGHEST is numbered best first and LOWEST worst first. LOWEST is omitted for rankings of at most ``size`` rows.
    """
    require(size > 0, "a list needs a positive size")
    list_entries = explode_structs(
        expr("struct('HIGHEST' AS list_name, rank_no AS list_position)"),
        expr(
            "struct('LOWEST' AS list_name, ranked_count - rank_no + 1 AS list_position)"
        ),
    )
    return (
        ranking.select("*", list_entries)
        .filter(
            f"list_position <= {size} AND (list_name = 'HIGHEST' OR ranked_count > {size})"
        )
        .withColumn("list_position", col("list_position").cast("int"))
    )
