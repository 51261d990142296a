"""Graph algorithms implemented as iterative joins and aggregations.

Intermediate results are materialized to shared storage, which truncates lineage and limits recomputation
after executor loss to one step. Neighbours are only aggregated, never collected or paired, so high-degree
nodes need no special skew handling.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wellhouse.operators.joins import lookup_join
from wellhouse.scratch import materialize

# Number of PageRank iterations chained into one job between convergence checks.
STEPS_PER_JOB = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a representative node as its ``component``.

    Uses randomised contraction, based on Boegeholz, Brand and Todor, "In-database connected component
    analysis" (2020). Each iteration merges a large fraction of the nodes, so even a long chain takes a
    logarithmic number of iterations on a shrinking graph. Nodes that have only self-loops are excluded.
    """
    edges = materialize(_simplify_edges(edges), "edges")
    contractions = []
    for iteration in count():
        if edges.isEmpty():
            break
        mapping = materialize(
            _choose_merge_targets(edges, seed=iteration), "merged-nodes"
        )
        contractions.append(mapping)
        edges = materialize(
            _simplify_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping)),
            "edges",
        )

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for mapping in reversed(contractions):
        components = _relabel(mapping, "component", components)
    return components


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the final ``target`` of its chain of links, and count the ``hops``.

    Each node must have at most one outgoing link. Uses pointer jumping, so a chain of length n takes
    log2(n) iterations. Raises ``ValueError`` if the links form a cycle.
    """
    paths = materialize(
        links.select("node", "target", lit(1).cast("long").alias("hops")), "chains"
    )
    node_count = paths.count()
    for iteration in count():
        if paths.filter(col("hops") == 2**iteration).isEmpty():
            break
        if 2**iteration > node_count:
            raise ValueError("The links form a cycle.")
        extended_paths = lookup_join(
            paths, paths.toDF("target", "next_target", "next_hops"), ["target"]
        ).select(
            "node",
            coalesce("next_target", "target").alias("target"),
            (col("hops") + zeroifnull("next_hops")).alias("hops"),
        )
        paths = materialize(extended_paths, "chains")
    return paths


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges (``source``, ``target``, ``weight``).

    Scores sum to 1. A dangling node (one without outgoing edges) distributes its score over all nodes.
    That only scales the solution, so iterations omit it, need no global sum, and can be chained; scores
    are rescaled between jobs. Each iteration shrinks the error by the damping factor, so the latest change
    bounds the remaining error. Iteration stops once the L1 error is guaranteed to be within ``tolerance``.
    """
    weights = materialize(_compute_transition_weights(edges, damping), "edge-shares")
    scores = weights.filter("is_anchor").select("node", lit(1.0).alias("score"))
    updated = (1 + F.sum(col("share") * col("score"))).alias("score")
    previous = F.max(when(col("is_anchor"), col("score"))).alias("previous")
    target = col("target").alias("node")
    score = col("score")
    delta = col("score") - col("previous")
    while True:
        for _ in range(STEPS_PER_JOB):
            scores = (
                lookup_join(weights, scores, ["node"], "inner")
                .groupBy(target)
                .agg(updated, previous)
            )
        scores = materialize(scores, "scores")
        n, total, growth, residual = scores.agg(
            F.count("*"), F.sum(score), F.sum(delta), F.sum(F.abs(delta))
        ).first()
        if not residual or 2 * residual * damping / (1 - damping) <= tolerance * total:
            return scores.select("node", (score / lit(total)).alias("score"))
        # Rescale as if the last iteration had started from scores normalized so that their sum stays constant.
        scores = scores.select(
            "node", (1 + (score - 1) * (n / (n - growth))).alias("score")
        )


def _compute_transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition weight. Zero-weight self-loops keep every node in the result."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = lookup_join(edges, out_weights, ["source"]).select(
        "source", "target", damping * col("weight") / col("outflow"), lit(False)
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    self_loops = nodes.select("node", col("node").alias("target"), lit(0.0), lit(True))
    return transitions.union(self_loops).toDF("node", "target", "share", "is_anchor")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's own choice, whichever hashes lower.

    Looking two hops ahead contracts a hub and all its leaves in one iteration.
    """

    def hash_sort_key(column: str) -> Column:
        return struct(
            xxhash64(column, lit(seed)).alias("hash"), col(column).alias("node")
        )

    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min(hash_sort_key("neighbour"))["node"].alias("pick")
    )
    paths = lookup_join(
        min_neighbours, min_neighbours.toDF("pick", "next_pick"), ["pick"]
    )
    return paths.select(
        "node",
        least(hash_sort_key("pick"), hash_sort_key("next_pick"))["node"].alias(
            "component"
        ),
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, normalize edge direction and deduplicate."""
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, components.toDF(column, "_label"), [column])
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
