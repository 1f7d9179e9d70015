"""Graph algorithms on edge DataFrames. Nodes and edges stay distributed; only aggregates are collected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, least, lit, when

from claimloom.operators.joins import join_summary
from claimloom.scratch import materialize, materialize_with_metrics, release

# PageRank iterations per Spark job, after which scores are materialized and checked for convergence.
_STEPS_PER_JOB = 12


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a `lowest` column to each (`node`, `neighbour`) edge: the minimum id of the node and its neighbours."""
    min_ids = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("lowest")
    )
    return join_summary(edges, min_ids, ["node"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the minimum id connected to it.

    The minimum node of each component is omitted from the result. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until every node is connected only to that minimum. Each round
    roughly halves every path length, and neither step collects adjacency lists or adds edges.
    """
    node = col("node")
    neighbour = col("neighbour")
    min_id = col("lowest")
    current_edges = edges.toDF("node", "neighbour").filter(node != neighbour)
    to_release = []
    while True:
        # At convergence, each node is either the local minimum or has that minimum as its only neighbour.
        unconverged = count_if((min_id != node) & (min_id != neighbour))
        adjacency, metrics = materialize_with_metrics(
            _with_min_neighbour(_symmetrize_edges(current_edges)),
            unfinished=unconverged,
        )
        release(*to_release)
        to_release = [adjacency]
        large_star = adjacency.filter(neighbour > node).select(
            neighbour.alias("node"), min_id.alias("neighbour")
        )
        if not metrics["unfinished"]:
            return large_star.toDF("node", "component").distinct()
        relinked_node = when(neighbour == min_id, node).otherwise(neighbour)
        current_edges = (
            _with_min_neighbour(large_star)
            .select(relinked_node.alias("node"), min_id.alias("neighbour"))
            .distinct()
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, given one (`source`, `target`, `weight`) row per edge.

    Teleport probability and the scores of dangling nodes are distributed uniformly. Scores sum to 1.
    Iteration stops when the L1 change in scores over one job's iterations is at most `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must be at least 0 and below 1, not {damping!r}")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transition_prob = (damping * col("weight") / col("outgoing")).alias("share")
    # Zero-weight self-loops keep nodes with no incoming edges from being dropped between iterations.
    transitions = materialize(
        join_summary(edges, out_weights, ["source"])
        .select(col("source").alias("node"), "target", transition_prob)
        .union(nodes.select("node", "node", lit(0.0)))
    )
    initial_state = transitions.groupBy("node").agg(
        (1 - F.sum("share")).alias("jumping"), lit(1.0).alias("score")
    )
    metric_exprs = {"score": F.sum("score"), "jump": avg(col("score") * col("jumping"))}
    state, metrics = materialize_with_metrics(initial_state, **metric_exprs)

    while metrics["score"] and metrics.get("moved", 1.0) > tolerance:
        scores = prev_scores = state.select(
            "node", "jumping", (col("score") / metrics["score"]).alias("score")
        )
        new_score = (
            metrics["jump"] / metrics["score"] + F.sum(col("score") * col("share"))
        ).alias("score")
        for _ in range(_STEPS_PER_JOB):
            contributions = transitions.join(scores.hint("shuffle_hash"), "node")
            scores = contributions.groupBy(col("target").alias("node")).agg(new_score)
        compared = scores.join(prev_scores.withColumnRenamed("score", "before"), "node")
        prev_state = state
        state, metrics = materialize_with_metrics(
            compared, moved=F.sum(F.abs(col("score") - col("before"))), **metric_exprs
        )
        release(prev_state)
    release(transitions)
    return state.select("node", (col("score") / metrics["score"]).alias("score"))
