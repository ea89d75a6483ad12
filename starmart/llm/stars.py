"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Both steps need only each node's smallest neighbour. It is computed by an aggregation joined back to
the edges, so the neighbours of a high-degree node are never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from starmart.operators.joins import join_on
from starmart.runtime.scratch import Workspace, materialize


def find_connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its smallest node (the root).

    ``node_pairs`` has two columns of integer node ids. Every pass is materialized to shared
    storage, which truncates lineage and survives executor loss.
    """
    with Workspace(node_pairs.sparkSession) as workspace:
        oriented = node_pairs.toDF("a", "b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        edges = workspace.materialize(_deduplicate_edges(oriented))
        while not _is_star_forest(edges):
            edges = workspace.materialize(
                _small_star(workspace.materialize(_large_star(edges)))
            )
        return materialize(edges.toDF("node", "component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_on(edges, _smallest_neighbours(edges), "low", "node")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    joined = join_on(edges, _smallest_neighbours(edges), "high", "node", "inner")
    return _deduplicate_edges(
        joined.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("smallest"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("high != low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS is_crowded")
    )
    return node_flags.filter("is_crowded").count() == 0
