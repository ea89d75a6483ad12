"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from starmart.operators.joins import Lookup, join_on, prepare_lookup
from starmart.runtime.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each connected ``node``, its ``component`` (lowest node ID) and component ``size``.

    ``edges_df`` has two columns of integer node IDs; self-loops are ignored. In each iteration,
    every node points to the lowest-hash node among itself and its neighbours. Pointers are followed
    for two hops, and nodes that reach the same leader are merged. The graph shrinks by a constant
    fraction, so even a long chain takes logarithmically many iterations, and high-degree nodes are
    only ever aggregated. Each iteration is materialized to truncate lineage.
    """
    edges = _distinct_edges(edges_df.toDF("a", "b"))
    contractions: list[Lookup] = []
    while edges.row_count or not contractions:
        leaders = prepare_lookup(
            _assign_leaders(edges.unhinted, seed=len(contractions))
        )
        contractions.append(leaders)
        edges = _distinct_edges(
            _relabel(_relabel(edges.unhinted, "a", leaders), "b", leaders)
        )

    # Propagate labels back from the last (smallest) contraction to keep the total work linear.
    labels = contractions[-1].unhinted
    for earlier, later in reversed(list(zip(contractions, contractions[1:]))):
        labels = _relabel(earlier.unhinted, "leader", later.no_larger(labels))
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_on(labels, components, "leader", "leader", "inner").drop("leader")


def _distinct_edges(edges: DataFrame) -> Lookup:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return prepare_lookup(canonical_edges.distinct())


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    sort_key = f"struct(xxhash64({seed}, neighbour), neighbour)"
    leaders = neighbours.groupBy("node").agg(
        expr(f"min_by(neighbour, {sort_key}) AS leader")
    )
    return _relabel(leaders, "leader", leaders)


def _relabel(df: DataFrame, column: str, leaders: DataFrame | Lookup) -> DataFrame:
    joined_df = join_on(df, leaders, column, "node")
    return joined_df.withColumn(column, coalesce(joined_df.columns[-1], column)).select(
        *df.columns
    )
