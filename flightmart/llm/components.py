"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Contract distinct edges (``node``, a smaller ``parent``) until each parent is its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected components in MapReduce
    and beyond" (2014). Neighbourhoods are only aggregated and joined, so the neighbours of a high-degree node are
    never collected into one task. The minimum node of each component has no row in the result.
    """
    edges = workspace.keep(edges)
    while True:
        symmetric_edges = edges.union(edges.select("parent", "node")).toDF(
            "node", "other"
        )
        node_stats = workspace.keep(
            symmetric_edges.groupBy("node").agg(
                F.least(F.min("other"), "node").alias("least"),
                F.count("*").alias("degree"),
            )
        )
        if node_stats.where("least < node and degree > 1").count() == 0:
            return edges
        large_star = (
            symmetric_edges.where("other > node")
            .join(node_stats, "node")
            .select("other", "least")
            .toDF("node", "parent")
        )
        large_star = workspace.keep(large_star.distinct())
        min_parents = workspace.keep(
            large_star.groupBy("node").agg(F.min("parent").alias("least"))
        )
        reparented = (
            large_star.join(min_parents, "node")
            .where("parent > least")
            .select("parent", "least")
        )
        edges = workspace.keep(
            min_parents.union(reparented).toDF("node", "parent").distinct()
        )
