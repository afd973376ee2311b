"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the number of edges, and shortens long paths geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import single_partition_if_tiny, materialise_if_large
from tillhouse.sources.scratch import pin


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    src_col, dst_col = graph_df.columns
    edges_df = graph_df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges_df = single_partition_if_tiny(pin(edges_df.filter("node != root").distinct()))
    while not _is_star_forest(edges_df):
        edges_df = single_partition_if_tiny(
            pin(_small_star(materialise_if_large(_large_star(edges_df))))
        )
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    return _add_min_neighbour(edges_df, "root").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _add_min_neighbour(edges_df, "node")
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _add_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("root"))
    return lookup_join(
        edges_df,
        materialise_if_large(min_neighbours_df),
        {endpoint_col: "node"},
        {"lowest": "root"},
        "left",
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, points)"
    )
    return (
        endpoints_df.groupBy("vertex")
        .agg(expr("any(points) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
