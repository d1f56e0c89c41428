"""Graph algorithms: shortest paths and connected components.

Edges are rows (source, target). For both algorithms, the number of iterations grows only with the
logarithm of the longest path, and the intermediate result is materialized after each iteration.
"""

from pyspark.sql import DataFrame

from carrel.operators.joins import skew_join
from carrel.operators.shaping import aggregate, union_by_name
from carrel.sources.folders import materialize


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return one row (source, target, distance) for each node and every other node reachable from it.

    Each iteration extends the longest known paths by all known paths, doubling the maximum distance.
    """
    paths_df = materialize(
        edges_df.where("source != target")
        .selectExpr("source", "target", "1 AS distance")
        .distinct()
    )
    max_distance = 1
    while not (frontier_df := paths_df.where(f"distance = {max_distance}")).isEmpty():
        suffixes_df = paths_df.selectExpr(
            "source AS via", "target", f"distance + {max_distance} AS distance"
        )
        extended_df = skew_join(
            frontier_df.selectExpr("source", "target AS via"), suffixes_df, "via"
        ).where("source != target")
        paths_df = materialize(
            aggregate(
                union_by_name([paths_df, extended_df]),
                "source",
                "target",
                distance="min(distance)",
            )
        )
        max_distance *= 2
    return paths_df


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build an edge from each node with a shared value (``source``) to the minimum node with that value (``target``).

    This gives the same connectivity as linking every pair, with only one edge per row.
    """
    shared_values_df = aggregate(
        df, value_col, target=f"min({node_col})", highest=f"max({node_col})"
    ).where("target != highest")
    return skew_join(df, shared_values_df, value_col).selectExpr(
        f"{node_col} AS source", "target"
    )


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return one row (node, component) per node connected to another. The component id is its minimum node.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which redirects edges towards smaller nodes until every component is a star. Neighbourhoods are
    aggregated to their minimum rather than collected, so nodes of any degree are supported.
    """
    oriented_df = input_edges_df.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    edges_df = materialize(oriented_df.where("high != low"))
    while True:
        edges_df = materialize(
            aggregate(
                _small_star(_large_star(edges_df)),
                "high",
                "low",
                moved="bool_or(moved)",
            )
        )
        if edges_df.where("moved").isEmpty():
            break
    roots_df = edges_df.selectExpr("low AS node", "low AS component").distinct()
    return union_by_name(
        [edges_df.selectExpr("high AS node", "low AS component"), roots_df]
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = skew_join(
        edges_df, aggregate(edges_df, "high AS low", lowest="min(low)"), "low", "left"
    )
    return joined_df.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(
        edges_df, aggregate(edges_df, "high", lowest="min(low)"), "high"
    )
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
