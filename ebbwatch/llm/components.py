"""Distributed connected components for graphs that do not fit on one machine.

Alternates large-star and small-star steps until every component is a star rooted at its smallest node. The
number of iterations is logarithmic in component size, even for a chain (Kiveris et al., "Connected Components
in MapReduce and Beyond", SoCC 2014). Adjacency lists are never collected: the minimum neighbour is computed
with partial aggregation, and Spark splits skewed partitions when joining it back to high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ebbwatch.llm.frames import prepare_for_skew_join
from ebbwatch.sources.scratch import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node, where `root` is the smallest node in its component.

    `pairs` is an edge list with integer columns `a` and `b`. Duplicate edges are allowed. Self-loops and edges
    with a null endpoint are ignored.
    """
    edges = pairs.filter(col("a") != col("b")).selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points > 0 AND edges > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbors = prepare_for_skew_join(
        edges.groupBy(col("node").alias("via")).agg(F.min("root").alias("smallest")),
        "via",
    )
    joined = edges.withColumnRenamed("root", "via").join(min_neighbors, "via", "left")
    return joined.selectExpr("node", "coalesce(smallest, via) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbors = prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("smallest")), "node"
    )
    return (
        edges.join(min_neighbors, "node")
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )
