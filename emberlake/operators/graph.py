"""Iterative graph algorithms whose iteration count is logarithmic in the path length."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.operators.joins import join_null_safe, join_skewed, with_group_aggregates
from emberlake.sources.scratch import materialize, stage, staged


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) pairs connected by a directed path, excluding self-loops.

    Each iteration doubles the path length covered, extending only pairs whose shortest path is exactly the current
    maximum length. Multiple paths between nodes are harmless, but a cycle yields all pairs of its nodes, so collapse
    cycles first with :func:`find_cycle_representatives`.
    """
    with ExitStack() as stack:
        paths = stack.enter_context(
            staged(
                _drop_self_loops(edges)
                .distinct()
                .withColumn("hops", F.lit(1).cast("bigint"))
            )
        )
        max_hops = 1
        while not (frontier := paths.filter(F.col("hops") == max_hops)).isEmpty():
            prefixes = frontier.select("source", F.col("target").alias("via"))
            extended = join_skewed(
                prefixes, paths.withColumnRenamed("source", "via"), ["via"], "inner"
            ).select("source", "target", (F.col("hops") + max_hops).alias("hops"))
            shortest = (
                paths.union(_drop_self_loops(extended))
                .groupBy("source", "target")
                .agg(F.min("hops").alias("hops"))
            )
            paths, max_hops = stack.enter_context(staged(shortest)), max_hops * 2
        return stage(paths.drop("hops"))


def find_cycle_representatives(edges: DataFrame, max_landmarks: int = 8) -> DataFrame:
    """Map each ``node`` on a directed cycle to a representative (``leader``) in its strongly connected component.

    In each direction, every node tracks the ``max_landmarks`` reachable nodes with the lowest hashes, propagated from
    its neighbours and current landmarks. Each iteration nearly doubles the distance covered while keeping the rows
    per node bounded. All nodes of a cycle get the same representative, unless the cycle is small relative to its set
    of ancestors or descendants.
    """
    bidirectional = F.stack(
        F.lit(2), F.lit(True), "source", "target", F.lit(False), "target", "source"
    )
    bidirectional = bidirectional.alias("forward", "node", "mark")
    hash_rank = F.row_number().over(
        Window.partitionBy("forward", "node").orderBy(F.xxhash64("mark"), "mark")
    )
    with ExitStack() as stack:
        adjacency = stack.enter_context(
            staged(_drop_self_loops(edges).distinct().select(bidirectional))
        )
        landmarks = adjacency.select(
            "forward", F.explode(F.array("node", "mark")).alias("node")
        ).distinct()
        landmarks, previous_checksum = (
            stack.enter_context(staged(landmarks.withColumn("mark", F.col("node")))),
            None,
        )
        while (
            checksum := landmarks.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
        ) != previous_checksum:
            intermediates = landmarks.union(adjacency).withColumnRenamed("mark", "via")
            candidates = join_skewed(
                intermediates,
                landmarks.withColumnRenamed("node", "via"),
                ["forward", "via"],
                "inner",
            )
            ranked = (
                candidates.select(*landmarks.columns)
                .distinct()
                .withColumn("place", hash_rank)
            )
            next_landmarks = ranked.filter(F.col("place") <= max_landmarks).drop(
                "place"
            )
            landmarks, previous_checksum = (
                stack.enter_context(staged(next_landmarks)),
                checksum,
            )
        mutually_reachable = (
            landmarks.groupBy("node", "mark").count().filter("count = 2")
        )
        return stage(
            mutually_reachable.groupBy("node")
            .agg(F.min("mark").alias("leader"))
            .filter("node != leader")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's minimum node.

    Edges (``source``, ``target``) are undirected. Uses the alternating large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). These never increase the edge count, and converge
    when every component is a star.
    """
    endpoints = F.greatest("source", "target").alias("high"), F.least(
        "source", "target"
    ).alias("low")
    canonical_edges = _drop_self_loops(edges).select(*endpoints)
    while True:
        canonical_edges = materialize(canonical_edges.distinct())
        nodes = materialize(_neighbourhoods(canonical_edges))
        if nodes.filter(
            (F.col("component") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return nodes.select("node", "component")
        canonical_edges = _small_star(_large_star(canonical_edges, nodes))


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("source") != F.col("target"))


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's degree and the minimum of the node and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("component"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.select(F.col("node").alias("low"), "component")
    return join_null_safe(edges, min_neighbours, ["low"]).select(
        "high", F.col("component").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = with_group_aggregates(edges, ["high"], least=F.min("low"))
    return edges_with_min.select(new_high.alias("high"), F.col("least").alias("low"))
