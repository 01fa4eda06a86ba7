"""Cluster symbols by return correlation to show where a universe's risk is concentrated."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from barloom.operators.checkpoints import checkpoint, checkpoint_and_measure
from barloom.operators.components import find_connected_components
from barloom.operators.keys import join_by_key
from barloom.operators.ordered import rank_within_groups
from barloom.operators.tasks import register_pickle_by_value
from barloom.prices.closes import filter_symbols
from barloom.research.factors import build_return_series

register_pickle_by_value(__name__)

_MEMBER_KEY = ["universe_file", "symbol"]
_EPSILON = 1e-12


def comovement_clusters(
    closes_df: DataFrame,
    members_df: DataFrame,
    min_correlation: float = 0.5,
    min_common_days: int = 40,
    block_size: int = 512,
) -> DataFrame:
    """Return each universe member's degree in the correlation graph, and its cluster's size and minimum symbol.

    Members are partitioned into blocks, and each pair of blocks (a tile) is correlated by matrix multiplication. To
    bound task size, a tile emits one row per symbol, with its degree and local component root, instead of an edge list.
    Each series is shuffled once per block in its universe, so shuffle volume still grows with the square of the
    universe size divided by ``block_size``. Connected components then merges the clusters across tiles.
    """
    members_checkpoint = checkpoint_and_measure(members_df)
    members_df = members_checkpoint.rows
    series_df = build_return_series(
        filter_symbols(closes_df, members_checkpoint.lookup), min_common_days
    )
    member_series_df = join_by_key(
        series_df, members_checkpoint.lookup, ["symbol"], "inner"
    )
    tiles_df = (
        rank_within_groups(
            member_series_df,
            ["universe_file"],
            ["symbol"],
            members_df.select("universe_file"),
        )
        .withColumn("block", expr(f"(position - 1) DIV {block_size}"))
        .withColumn(
            "partner", expr(f"explode(sequence(0, (group_size - 1) DIV {block_size}))")
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*_MEMBER_KEY, "days", "returns", "block", "low", "high")
    )

    def compute_edges(tile: pa.Table) -> pa.Table:
        return _compute_tile_edges(tile, min_correlation, min_common_days)

    edges_df = checkpoint(
        tiles_df.groupBy("universe_file", "low", "high").applyInArrow(
            compute_edges, "universe_file string, node string, root string, links long"
        )
    )
    components_df = find_connected_components(edges_df, "universe_file")
    degrees_df = edges_df.groupBy("universe_file", "node").agg(
        F.sum("links").alias("link_count")
    )
    cluster_groups = components_df.groupBy(
        "universe_file", col("root").alias("cluster_symbol")
    )
    cluster_sizes_df = cluster_groups.agg((count("*") + 1).alias("cluster_size"))
    return (
        members_df.join(
            degrees_df.withColumnRenamed("node", "symbol"), _MEMBER_KEY, "left"
        )
        .join(components_df.withColumnRenamed("node", "symbol"), _MEMBER_KEY, "left")
        .withColumn("cluster_symbol", coalesce("root", "symbol"))
        .transform(join_by_key, cluster_sizes_df, ["universe_file", "cluster_symbol"])
        .fillna({"cluster_size": 1, "link_count": 0})
        .select(*_MEMBER_KEY, "cluster_symbol", "cluster_size", "link_count")
    )


def _compute_tile_edges(
    tile: pa.Table, min_correlation: float, min_common_days: int
) -> pa.Table:
    """Correlate symbols within one block or between two blocks, returning each symbol's local root and degree."""
    tile = tile.sort_by("symbol")
    block_ids = tile["block"].to_numpy()
    returns = _build_return_matrix(tile)
    left_mask = block_ids == block_ids[0]
    right_mask = block_ids == block_ids[-1]
    adjacency = np.zeros((len(tile), len(tile)), dtype=bool)
    adjacency[np.ix_(left_mask, right_mask)] = _compute_correlation_mask(
        returns[left_mask], returns[right_mask], min_correlation, min_common_days
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    return pa.table(
        {
            "universe_file": tile["universe_file"],
            "node": tile["symbol"],
            "root": tile["symbol"].take(_find_connected_components(adjacency)),
            "links": adjacency.sum(axis=1),
        }
    )


def _build_return_matrix(tile: pa.Table) -> np.ndarray:
    """Build a symbol-by-day return matrix, with NaN for missing returns."""
    days, day_indices = np.unique(
        pc.list_flatten(tile["days"]).to_numpy(), return_inverse=True
    )
    matrix = np.full((len(tile), len(days)), np.nan)
    matrix[pc.list_parent_indices(tile["days"]).to_numpy(), day_indices] = (
        pc.list_flatten(tile["returns"]).to_numpy()
    )
    return matrix


def _compute_correlation_mask(
    left: np.ndarray, right: np.ndarray, min_correlation: float, min_common_days: int
) -> np.ndarray:
    """Return a mask of row pairs whose Pearson correlation over common days is defined and meets the threshold."""
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T
    common_days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    scaled_sum_sq_x = common_days * (x**2 @ has_y)
    scaled_sum_sq_y = common_days * (has_x @ y**2)
    scaled_var_x = scaled_sum_sq_x - sum_x**2
    scaled_var_y = scaled_sum_sq_y - sum_y**2
    is_defined = (
        (common_days >= min_common_days)
        & (scaled_var_x > _EPSILON * scaled_sum_sq_x)
        & (scaled_var_y > _EPSILON * scaled_sum_sq_y)
    )
    min_scaled_cov = (min_correlation - _EPSILON) * np.sqrt(
        np.abs(scaled_var_x * scaled_var_y)
    )
    return is_defined & (common_days * (x @ y) - sum_x * sum_y >= min_scaled_cov)


def _find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
