"""Connected components of a graph of any size, by hooking and pointer jumping (after Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.operators.skew import salted_join
from journeykit.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``(a, b)`` edges to its ``root``, the smallest node in its component.

    In each iteration, a node's parent is the minimum of itself and its neighbours. The edge to its parent is
    redirected to its grandparent, and every other edge is replaced by one between its endpoints' parents. The
    algorithm converges when every component is a star; the iteration count is logarithmic in the longest path.
    """
    edges = materialize(_canonicalize_edges(edges))
    while True:
        parent_candidates = edges.select(F.col("high").alias("node"), "low").union(
            edges.select("low", "low")
        )
        parents = materialize(
            parent_candidates.groupBy("node").agg(
                F.min("low").alias("parent"),
                (F.min("low") != F.max("low")).alias("unsettled"),
            )
        )
        if parents.filter("unsettled").isEmpty():
            return parents.select("node", F.col("parent").alias("root"))
        for endpoint in ("high", "low"):
            edges = salted_join(
                edges,
                parents.select("node", "parent").toDF(endpoint, f"{endpoint}_parent"),
                [endpoint],
            )
        source_node = F.when(
            F.col("low") == F.col("high_parent"), F.col("high")
        ).otherwise(F.col("high_parent"))
        edges = materialize(
            _canonicalize_edges(
                edges.select(source_node.alias("a"), F.col("low_parent").alias("b"))
            )
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
