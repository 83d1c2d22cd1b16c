"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration materializes its result, which truncates the query plan and lets the job survive executor loss.
All joins are between materialized tables, so adaptive query execution can handle skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_counts,
)

_JUMPS_PER_PASS = 3
_STEPS_PER_WALK = 6


def follow_chains(pointers: DataFrame) -> DataFrame:
    """Follow ``node`` to ``target`` pointers to a root, a node whose target is null. Expects one row per node.

    Returns ``node``, ``outcome``, ``root`` and ``hops``. The outcome is ``ends`` if a root is reached,
    ``dead_end`` if a target is not a node, and ``loop`` otherwise. Only ``ends`` rows have a root and hops.

    Uses pointer jumping: each iteration quadruples the distance that unresolved pointers span. An iteration
    resolves at least one pointer while any finite chain remains, so if it resolves none, only cycles are left.
    """
    is_root = F.isnull("target")
    is_pending = F.isnull("outcome")
    state = pointers.select(
        "node",
        F.coalesce("target", "node").alias("target"),
        F.when(is_root, 0).otherwise(1).cast("bigint").alias("hops"),
        F.when(is_root, "ends").alias("outcome"),
    )
    resolved = state.filter(~is_pending)
    pending = state.filter(is_pending)
    while True:
        lookup = (
            resolved.union(pending)
            .select("node", F.struct("target", "hops", "outcome"))
            .toDF("target", "ahead")
        )
        for _ in range(_JUMPS_PER_PASS):
            pending = pending.join(lookup, "target", "left").select(
                "node",
                F.coalesce("ahead.target", "target").alias("target"),
                (F.col("hops") + F.col("ahead.hops")).alias("hops"),
                F.when(F.isnull("ahead"), "dead_end")
                .otherwise(F.col("ahead.outcome"))
                .alias("outcome"),
            )
        state, counts = materialize_with_counts(
            pending, "chains", open=F.count_if(is_pending), closed=F.count("outcome")
        )
        resolved = resolved.union(state.filter(~is_pending))
        pending = state.filter(is_pending)
        if not counts["open"] or not counts["closed"]:
            break
    reached_root = F.col("outcome") == "ends"
    return resolved.union(pending).select(
        "node",
        F.coalesce("outcome", F.lit("loop")).alias("outcome"),
        F.when(reached_root, F.col("target")).alias("root"),
        F.when(reached_root, F.col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges ``a``-``b`` with its connected ``component``.

    Each component is labelled by one of its nodes. Nodes with only self-loops are omitted.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every node into the
    neighbour with the lowest hash, which removes a constant fraction of the nodes regardless of graph topology.
    Each hash seed is used for two iterations, enough to collapse a star of any size. Only a minimum is
    aggregated per node, so no adjacency lists are built.
    """
    not_self_loop = F.col("a") != F.col("b")
    graph = IterationCheckpoint(
        edges.select("a", "b").filter(not_self_loop).distinct(), "edges"
    )
    merges = []
    while graph.size:
        merges.append(
            materialize(
                _find_min_neighbours(graph.rows, seed=len(merges) // 2), "merges"
            )
        )
        contracted = _relabel(
            _relabel(graph.rows, "a", merges[-1]), "b", merges[-1]
        ).filter(not_self_loop)
        graph.replace(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    if len(merges) < 2:
        return merges[0] if merges else graph.rows.toDF("node", "component")
    labels = IterationCheckpoint(
        _relabel(merges[-2], "component", merges[-1]), "components"
    )
    for merge in reversed(merges[:-2]):
        labels.replace(_relabel(merge, "component", labels.rows))
    return labels.rows


def grow_clusters(nodes: DataFrame, edges: DataFrame, min_mass: float) -> DataFrame:
    """Merge nodes, each with a positive ``mass``, into clusters of at least ``min_mass`` where possible.

    ``edges`` are undirected, with columns ``a``, ``b`` and ``weight``. In each iteration, every cluster below
    ``min_mass`` merges into the neighbour with the highest ratio of edge weight to neighbour mass
    (affinity clustering; Bateni et al., 2017). Only isolated clusters can remain below ``min_mass``.
    Returns ``node``, ``component`` and the component's ``mass``.
    """
    # Store the graph in one table: edge rows have a weight, and cluster rows have a mass and a == b.
    is_edge = F.col("a") != F.col("b")
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    graph = edges.select(F.inline(directions), "weight").unionByName(
        nodes.select("node", "node", "mass").toDF("a", "b", "mass"),
        allowMissingColumns=True,
    )
    labels = nodes.select("node", F.col("node").alias("component"))
    clusters = IterationCheckpoint(_aggregate_edges(graph), "clusters")
    while True:
        graph = clusters.rows
        masses = graph.filter(~is_edge).select("a", "mass")
        candidates = (
            graph.filter(is_edge)
            .drop("mass")
            .join(masses.filter(F.col("mass") < min_mass), "a", "left_semi")
        )
        # Break ties by hash. By name, a path of equal-weight edges would form one long chain and converge slowly.
        best_neighbour = F.max_by(
            "b", F.struct(F.col("weight") / F.col("mass"), F.xxhash64("b"))
        )
        pointers = (
            candidates.join(masses.toDF("b", "mass"), "b")
            .groupBy("a")
            .agg(best_neighbour)
            .toDF("node", "component")
        )
        pointers, counts = materialize_with_counts(
            pointers, "closest", choices=F.count("*")
        )
        if not counts["choices"]:
            return labels.join(masses.toDF("component", "mass"), "component").select(
                "node", "component", "mass"
            )
        merges = materialize(_follow_merge_pointers(pointers), "merges")
        clusters.replace(
            _aggregate_edges(_relabel(_relabel(graph, "a", merges), "b", merges))
        )
        labels = _relabel(labels, "component", merges)


def _aggregate_edges(graph: DataFrame) -> DataFrame:
    return graph.groupBy("a", "b").sum("weight", "mass").toDF(*graph.columns)


def _follow_merge_pointers(pointers: DataFrame) -> DataFrame:
    """Follow merge pointers for a fixed number of steps. Clusters that point to each other both get the lower ID."""
    labels = pointers
    for _ in range(_STEPS_PER_WALK):
        labels = _relabel(
            labels.withColumn("before", F.col("component")), "component", pointers
        )
    return labels.select("node", F.least("before", "component").alias("component"))


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("node"))
        for name in "ab"
    ]
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("lowest")
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    relabelled = df.join(lookup, column, "left").withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.select(*df.columns)
