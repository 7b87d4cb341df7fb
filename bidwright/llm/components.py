"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, returned as `parent`.

    `edges` must be materialized, and each edge must connect a `node` to a smaller `parent`. The
    smallest node of a component has no output row, and duplicate edges count once. Adjacency lists
    are never collected.

    Both sides of every join are materialized first so that Spark can split the skewed edges of a
    component's root across tasks. It cannot do so if one side was just grouped by the join key.
    """
    while True:
        min_neighbours, converged = _find_min_neighbours(edges)
        if converged:
            return edges.distinct()
        large_star_edges = edges.join(
            min_neighbours.withColumnRenamed("node", "parent"), "parent"
        )
        large_star_edges = materialize(
            large_star_edges.select("node", F.col("lowest").alias("parent"))
        )
        min_neighbours = materialize(
            large_star_edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        non_min_parent = F.nullif("parent", "lowest")
        edges = large_star_edges.join(min_neighbours, "node").select(
            F.coalesce(non_min_parent, "node").alias("node"),
            F.col("lowest").alias("parent"),
        )
        edges = materialize(edges.distinct())


def _find_min_neighbours(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's minimum parent as `lowest`, and whether the algorithm has converged.

    Every parent also counts as its own parent. Convergence means that no node has more than one
    distinct parent.
    """
    self_loops = edges.select(F.col("parent").alias("node"), "parent")
    min_parent = F.min("parent")
    max_parent = F.max("parent")
    nodes = edges.unionByName(self_loops).groupBy("node")
    nodes = nodes.agg(
        min_parent.alias("lowest"), (min_parent != max_parent).alias("is_torn")
    )
    nodes, metrics = materialize_with_metrics(nodes, any_torn=F.max("is_torn"))
    return nodes.drop("is_torn"), not metrics["any_torn"]
