"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the path length, and the edge count never increases. A node's
neighbours are aggregated to their minimum and never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.operators.joins import lookup_join
from viewlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node ID in its component.

    ``edges`` must have two non-null node columns. The result contains ``node`` and ``root`` for
    every node except the roots themselves.
    """
    node_cols = edges.columns
    graph = edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    ).filter("node != root")
    graph = materialize(graph.distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)))
    return graph


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = lookup_join(edges, min_neighbours, ["node"], "inner")
    return joined.selectExpr(
        "if(root = least, node, root) as node", "least as root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has a single edge, pointing to its root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) as (id, points_up)")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.sum("points_up").alias("parents")
    )
    return degrees.filter("parents > 0 and degree > 1").isEmpty()
