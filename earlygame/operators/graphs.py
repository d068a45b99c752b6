"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlygame.sources.storage import IterationStore


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each node (`high`) to the smallest node in its connected component (`low`).

    The smallest node of a component has no row of its own.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a path of any length converges in
    a logarithmic number of iterations. Each step is a per-node minimum and a join, so no node's
    adjacency list is ever collected in one place.
    """
    store = IterationStore(node_pairs.sparkSession, "components")
    oriented_edges = node_pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = store.save(oriented_edges.where("high != low"))
    while not _is_star_forest(edges):
        edges = store.save(_small_star(_large_star(edges)))
    return edges


def aggregate_for_skew_join(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Aggregate by `key` and rebalance the result for joining back to skewed data.

    Spark splits a skewed join partition only if both sides come directly from a shuffle.
    Rebalancing stops it from reusing the aggregate's partitioning, which would prevent the split.
    """
    return df.groupBy(key).agg(agg_expr).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_for_skew_join(edges, "high", F.min("low")).toDF(
        "low", "lowest"
    )
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        edges.join(
            aggregate_for_skew_join(edges, "high", F.min("low").alias("lowest")), "high"
        )
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    return (
        edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.sum("is_high").alias("downwards"), F.count("*").alias("links"))
        .where("downwards > 0 AND links > 1")
        .isEmpty()
    )
