"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs a logarithmic number of passes,
each an aggregation and a join, and never collects a whole component in one place.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from barloom.operators.checkpoints import checkpoint_to_parquet
from barloom.operators.keys import join_by_key


def find_connected_components(edges: DataFrame, *group_cols: str) -> DataFrame:
    """Map each node to the minimum node of its connected component, within each ``group_cols`` group.

    Each input edge links a ``node`` to a smaller ``root``. The minimum node of a component has no output row.
    ``edges`` is read several times, so it should be checkpointed.
    """
    edges = edges.filter("node != root").select(*group_cols, "node", "root").distinct()
    while not _is_star_forest(edges, group_cols):
        edges = checkpoint_to_parquet(
            _small_star(_large_star(edges, group_cols), group_cols)
        )
    return edges


def _symmetrize_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *group_cols,
        "inline(array(struct(node, root), struct(root AS node, node AS root)))"
    )


def _is_star_forest(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges, group_cols).groupBy(*group_cols, "node")
    degrees = edges_by_node.agg(count("*").alias("degree"), F.min("root").alias("low"))
    return degrees.filter("low < node AND degree > 1").isEmpty()


def _find_min_neighbours(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group_cols, "node").agg(
        least(F.min("root"), "node").alias("low")
    )


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours = _symmetrize_edges(edges, group_cols)
    larger_neighbours = join_by_key(
        neighbours.filter("root > node"),
        _find_min_neighbours(neighbours, group_cols),
        [*group_cols, "node"],
    )
    return larger_neighbours.selectExpr(
        *group_cols, "root AS node", "low AS root"
    ).distinct()


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = join_by_key(
        edges, _find_min_neighbours(edges, group_cols), [*group_cols, "node"]
    )
    return smaller_neighbours.selectExpr(
        *group_cols, "if(root = low, node, root) AS node", "low AS root"
    ).distinct()
