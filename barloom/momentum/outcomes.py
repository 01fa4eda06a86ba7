"""How recorded signals turned out, one by one and in summary."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, median, when

from barloom.errors import require
from barloom.functions.returns import exact_mean
from barloom.functions.rules import first_match
from barloom.momentum.snapshots import RUN_ID_COLUMN, with_candidate_counts
from barloom.momentum.strategy import (
    BASELINE_STRATEGY,
    hit_rate,
    is_correct,
    is_directional,
    with_forward_return,
)
from barloom.operators.columns import alias_columns
from barloom.operators.keys import join_by_key
from barloom.operators.ordered import median_of_ranked, rank_within_groups
from barloom.prices.closes import closes, filter_as_of
from barloom.prices.lookups import with_later_close

OUTCOME_COLUMNS = [
    "future_observations_found",
    "status",
    "future_price_date",
    "future_close_price",
    "forward_return",
]
# The symbol leads because sorts compare a prefix of their first column before anything else.
_SIGNAL_SERIES_KEY = ["symbol", "exchange", "input_dataset_version"]


def with_future_close(
    signals: DataFrame,
    prices: DataFrame,
    as_of: date,
    horizon: int = BASELINE_STRATEGY.horizon,
    days: DataFrame | None = None,
) -> DataFrame:
    """Follow each signal for ``horizon`` closes after its ``price_date``, in the dataset that it was made from."""
    bars = filter_as_of(prices, as_of).withColumnRenamed(
        "dataset_version", "input_dataset_version"
    )
    followed = with_later_close(
        signals,
        closes(bars, _SIGNAL_SERIES_KEY),
        _SIGNAL_SERIES_KEY,
        "price_date",
        horizon,
        days,
    )
    status = first_match({"PENDING": "future_price_date IS NULL"}, "COMPLETED")
    return followed.withColumns({"evaluation_as_of_date": lit(as_of), "status": status})


def evaluate_recommendations(
    recommendations: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Add the columns of ``OUTCOME`` to the recommendations that were priced by ``as_of``."""
    due = recommendations.filter(
        (col("reference_price") > 0) & (col("price_date") <= as_of)
    )
    return with_forward_return(with_future_close(due, prices, as_of))


def evaluate_rankings(
    runs: DataFrame, candidates: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Add the columns of ``OUTCOME`` to the candidates of the runs up to ``as_of`` that have lost none."""
    whole_runs = with_candidate_counts(
        runs.filter(col("as_of_date") <= as_of), candidates
    ).filter("is_whole")
    due = join_by_key(
        candidates.filter("reference_price > 0"),
        whole_runs.select(RUN_ID_COLUMN),
        [RUN_ID_COLUMN],
        "left_semi",
    )
    return with_forward_return(with_future_close(due, prices, as_of, days=candidates))


def completed(outcomes: DataFrame) -> DataFrame:
    """The outcomes whose horizon has passed."""
    return outcomes.filter("future_price_date IS NOT NULL")


def summarise_recommendations(outcomes: DataFrame) -> DataFrame:
    """Per strategy, version and action: the mean return and how often the direction was right."""
    return (
        completed(outcomes)
        .groupBy("strategy_name", "strategy_version", "action")
        .agg(
            *alias_columns(
                completed_count=count("*"),
                average_forward_return=exact_mean("forward_return"),
                directional_observations=count_if(is_directional()),
                directional_correct_count=count_if(is_correct()),
                directional_hit_rate=hit_rate(),
            )
        )
    )


def summarise_ranking_actions(
    outcomes: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Per stored ranking and action: mean and exact median return, and how often the direction was right."""
    group = [RUN_ID_COLUMN, "action"]
    order = ["forward_return", "rank_no"]
    in_order = rank_within_groups(
        completed(outcomes).select(*group, *order), group, order, sized_like
    )
    return in_order.groupBy(*group).agg(
        *alias_columns(
            completed_count=count("*"),
            average_forward_return=exact_mean("forward_return"),
            median_forward_return=median_of_ranked("forward_return"),
            directional_correct_count=when(is_directional(), count_if(is_correct())),
            directional_hit_rate=hit_rate(),
        )
    )


def assign_top_bottom_buckets(numbered: DataFrame, size: int) -> DataFrame:
    """Of ``ranked`` groups with at least twice ``size`` rows, the TOP and BOTTOM ``size``, labelled as ``bucket``."""
    require(size > 0, "a bucket needs a positive size")
    bucket = first_match(
        {"TOP": f"position <= {size}", "BOTTOM": f"position > group_size - {size}"}
    )
    return numbered.withColumn("bucket", bucket).filter(
        f"group_size >= {2 * size} AND bucket IS NOT NULL"
    )


def summarise_ranking_buckets(
    outcomes: DataFrame, size: int = 10, sized_like: DataFrame | None = None
) -> DataFrame:
    """Per stored ranking: how its best and its worst ``size`` completed candidates did, and the spread between them."""
    numbered = rank_within_groups(
        completed(outcomes).select(RUN_ID_COLUMN, "rank_no", "forward_return"),
        [RUN_ID_COLUMN],
        ["rank_no"],
        sized_like,
    )
    rose = count_if(col("forward_return") > 0)
    buckets = (
        assign_top_bottom_buckets(numbered, size)
        .groupBy(RUN_ID_COLUMN, "bucket")
        .agg(
            *alias_columns(
                rank_start=F.min("rank_no"),
                rank_end=F.max("rank_no"),
                average_forward_return=exact_mean("forward_return"),
                median_forward_return=median("forward_return"),
                positive_return_count=rose,
                positive_return_rate=rose / size,
                signed_total=expr(
                    "sum(if(bucket = 'TOP', forward_return, -forward_return))"
                ),
            )
        )
    )
    spread = (
        F.sum("signed_total").over(Window.partitionBy(RUN_ID_COLUMN)).cast("double")
        / size
    )
    return buckets.withColumn("rank_spread", spread).drop("signed_total")
