"""Iterative algorithms on a directed graph, given as an edge list of unique ``src``/``dst`` pairs without self-loops.

Each iteration joins the edges to the node state and aggregates by destination, so a high-degree node's edges are
partially aggregated before the shuffle. Every node gets a self-loop that carries its state forward, so the state is
read only once per iteration and the query plan grows linearly. Every few iterations the state is checkpointed to
shared storage, which truncates the lineage and bounds recomputation after an executor is lost.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.sources.scratch import ScratchDir

RANK_CHECKPOINT_INTERVAL = 12
PATH_CHECKPOINT_INTERVAL = 6
LINKS_PER_TASK = 100_000


def page_rank(
    edges: DataFrame,
    scratch: ScratchDir,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with a total (L1) error below ``tolerance``.

    A node distributes its score in proportion to the positive ``weight`` of its outgoing edges. Dangling nodes,
    which have no outgoing edges, distribute theirs uniformly across all nodes.
    """
    weighted_edges_df = _with_self_loops(edges, "weight")
    out_weights_df = weighted_edges_df.groupBy("src").agg(
        F.sum("weight").alias("outgoing")
    )
    transition_prob = F.zeroifnull(F.try_divide("weight", "outgoing")).alias("share")
    graph = _MaterializedEdges(
        weighted_edges_df.join(out_weights_df, "src").select(
            "src", "dst", "is_loop", "outgoing", transition_prob
        ),
        scratch,
    )

    score = F.col("score")
    previous_score = F.col("previous")
    update_aggs = [
        (1 - damping + damping * F.sum(F.col("share") * score)).alias("score"),
        _self_loop_value("score").alias("previous"),
        (_self_loop_value("outgoing") > 0).alias("has_edges"),
    ]
    state_df = graph.nodes().withColumn("score", F.lit(1.0))
    while True:
        state_df = graph.advance(state_df, RANK_CHECKPOINT_INTERVAL, *update_aggs)
        node_count, total_score, non_dangling_score, l1_delta = state_df.agg(
            F.count("*"),
            F.sum(score),
            F.sum(F.when(F.col("has_edges"), score)),
            F.sum(F.abs(score - previous_score)),
        ).first()
        # Each iteration shrinks the distance to the fixed point by the damping factor, bounding the remaining error.
        if (
            not node_count
            or 2 * l1_delta * damping / (1 - damping) <= tolerance * total_score
        ):
            return state_df.select("node", (score / total_score).alias("score"))
        # Score leaks out through dangling nodes, which changes only the scale of the fixed point. Rescaling to the
        # point where inflow and leakage balance saves many iterations.
        state_df = state_df.withColumn(
            "score",
            score
            * (
                (1 - damping)
                * node_count
                / (total_score - damping * non_dangling_score)
            ),
        )


def shortest_paths(
    edges: DataFrame, source: str | None, scratch: ScratchDir
) -> DataFrame:
    """Compute the minimum ``hops`` and ``distance`` (sum of edge ``length``) from the source to each ``node``.

    The two minimums may come from different paths. Both are null for unreachable nodes.
    """
    graph = _MaterializedEdges(_with_self_loops(edges, "length"), scratch)
    initial_distance = F.when(F.col("node") == F.lit(source), 0)
    state_df = graph.nodes().withColumns(
        {"hops": initial_distance, "distance": initial_distance.cast("double")}
    )
    relaxation_aggs = [
        F.min(F.col("hops") + (~F.col("is_loop")).cast("int")).alias("hops"),
        F.min(F.col("distance") + F.col("length")).alias("distance"),
        _self_loop_value("distance").alias("previous"),
    ]
    while True:
        state_df = graph.advance(state_df, PATH_CHECKPOINT_INTERVAL, *relaxation_aggs)
        # Checking distance is enough: hops change only when a node is first reached, which also changes its distance.
        if state_df.where("not distance <=> previous").isEmpty():
            return state_df.drop("previous")


class _MaterializedEdges:
    """An edge list materialized to scratch storage, with parallelism scaled to the edge count."""

    def __init__(self, links: DataFrame, scratch: ScratchDir):
        self.scratch = scratch
        self.rows = scratch.keep(links)
        self.tasks = max(ceil(self.rows.count() / LINKS_PER_TASK), 1)

    def nodes(self) -> DataFrame:
        return self.rows.where("is_loop").select(F.col("src").alias("node"))

    def advance(
        self, state_df: DataFrame, num_iterations: int, *aggregates: Column
    ) -> DataFrame:
        """Repeatedly join the edges to their source's state and aggregate by destination, then checkpoint."""
        edges_df = self.rows.coalesce(self.tasks)
        state_df = state_df.coalesce(self.tasks)
        join_condition = F.col("src") == F.col("node")
        dst_node = F.col("dst").alias("node")
        for _ in range(num_iterations):
            state_df = (
                state_df.join(edges_df, join_condition)
                .groupBy(dst_node)
                .agg(*aggregates)
            )
        return self.scratch.keep(state_df)


def _with_self_loops(edges: DataFrame, weight_col: str) -> DataFrame:
    nodes_df = edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    self_loops_df = nodes_df.withColumns({"dst": F.col("src"), weight_col: F.lit(0)})
    return (
        edges.select("src", "dst", weight_col)
        .unionByName(self_loops_df)
        .withColumn("is_loop", F.expr("src = dst"))
    )


def _self_loop_value(column: str) -> Column:
    """Return an aggregate expression for the value of ``column`` on the node's self-loop."""
    return F.max(F.when(F.col("is_loop"), F.col(column)))
