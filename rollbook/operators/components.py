"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The steps never increase
the edge count, and the number of steps is logarithmic rather than linear in the length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import SMALL_GROUP_ROWS, with_group_aggregates
from rollbook.sources.scratch import Scratch


def connected_components(
    edges: DataFrame, scratch: Scratch, small: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Return (node, root) for a two-column edge list, where root is the smallest node in the component.

    Roots and isolated nodes are omitted. The neighbours of a high-degree node are never shuffled
    to a single task unless the whole graph is within the `small` row threshold.
    """
    node_cols = edges.columns
    edges = edges.select(
        F.greatest(*node_cols).alias("high"),
        F.least(*node_cols).alias("low"),
        F.lit(True).alias("moved"),
    )
    while True:
        edges = scratch.hold(
            edges.filter("high <> low")
            .groupBy("high", "low")
            .agg(F.bool_or("moved").alias("moved"))
        )
        edge_count, changed = edges.selectExpr("count(*)", "bool_or(moved)").first()
        if not changed:
            return edges.selectExpr("high AS node", "low AS root")
        edges = _small_star(
            scratch.hold(_large_star(edges, edge_count, small)), edge_count, small
        )


def _large_star(edges: DataFrame, edge_count: int, small: int) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours. `moved` flags changed edges."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, other)"
    )
    neighbours = with_group_aggregates(
        bidirectional_edges, ["node"], {"least": F.min("other")}, 2 * edge_count, small
    ).filter("other > node")
    return neighbours.selectExpr(
        "other AS high", "least(least, node) AS low", "least < node AS moved"
    )


def _small_star(edges: DataFrame, edge_count: int, small: int) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum. Changed edges are also flagged as `moved`."""
    neighbours = with_group_aggregates(
        edges, ["high"], {"least": F.min("low")}, edge_count, small
    )
    return neighbours.selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
