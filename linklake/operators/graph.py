"""Graph algorithms implemented as iterative joins and aggregations.

Iterations that join are materialized as tables rather than checkpointed: a checkpoint inherits its
plan's size estimate, which grows without bound over repeated self-joins.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.common.joins import lookup, filter_by_keys
from linklake.common.rows import rebatch
from linklake.common.scratch import (
    MaterializedResult,
    materialize,
    materialize_counted,
    new_scratch_path,
)
from linklake.common.storage import build_uri

_EDGES_PER_BATCH = 500_000
_EDGE_COLUMNS = ("left", "right")


def breadth_first_search(graph: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `node`, `value` and `depth` for every node reachable from a `node` in `sources`.

    `graph` is an adjacency list with `node`, `targets` and `value`, and is materialized once. Each
    level scans it and filters to the frontier, so only rows touched by the frontier are shuffled.
    """
    spark = graph.sparkSession
    graph = materialize(graph)
    frontier = sources.select("node")
    levels_dir = new_scratch_path(spark, "levels")
    level = filter_by_keys(graph, frontier, "node")
    for depth in count():
        level, totals = materialize_counted(
            level.withColumn("depth", F.lit(depth)), build_uri(levels_dir, str(depth))
        )
        visited = spark.read.schema(level.schema).parquet(
            levels_dir, recursiveFileLookup=True
        )
        if not totals["n_rows"]:
            return visited.drop("targets")
        frontier = level.select(F.explode("targets").alias("node"))
        already_visited = filter_by_keys(visited.select("node"), frontier, "node")
        level = filter_by_keys(graph, frontier, "node").join(
            already_visited, "node", "left_anti"
        )


def follow_pointers(pointers: DataFrame, max_hops: int) -> DataFrame:
    """Resolve each `node` to its final `target` by pointer jumping, and count the `hops`.

    Each node must have at most one pointer. Each iteration doubles the distance covered. For cycles
    and chains longer than `max_hops`, `hops` exceeds `max_hops` and `target` is undefined.
    """
    jumps = pointers.select("node", "target", F.lit(1).alias("hops"))
    hop_limit = longest_chain = 1
    while longest_chain == hop_limit <= max_hops:
        next_jumps = jumps.toDF("target", "next_target", "next_hops")
        doubled = lookup(jumps, next_jumps, "target").select(
            "node",
            F.coalesce("next_target", "target").alias("target"),
            (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
        )
        jumps, totals = materialize_counted(doubled, longest=F.max("hops"))
        hop_limit = 2 * hop_limit
        longest_chain = totals["longest"]
    return jumps


def connected_components(
    edges: DataFrame, edges_per_batch: int = _EDGES_PER_BATCH
) -> DataFrame:
    """Label each `node` of a (`left`, `right`) edge list with a representative as `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into its lowest-hash neighbour, removing a constant fraction of the nodes, until no edges
    remain. Neighbourhoods are expanded to the components that each task finds in its local edges,
    which eliminates most iterations. Nodes with only self-loops are excluded.
    """
    edges, totals = _canonicalize_edges(edges)
    merges = []
    while totals["n_rows"]:
        leaders = materialize(_assign_leaders(edges, len(merges), edges_per_batch))
        remapped = lookup(edges, leaders.toDF("left", "new_left"), "left", "inner")
        remapped = lookup(
            remapped, leaders.toDF("right", "new_right"), "right", "inner", edges
        )
        edges, totals = _canonicalize_edges(
            remapped.select("new_left", "new_right").toDF(*_EDGE_COLUMNS)
        )
        merges.append(leaders)

    components = (merges.pop() if merges else edges).toDF("node", "component")
    for leaders in reversed(merges):
        merged = lookup(leaders, components.toDF("leader", "component"), "leader")
        components = materialize(
            merged.select("node", F.coalesce("component", "leader").alias("component"))
        )
    return components


def _canonicalize_edges(edges: DataFrame) -> MaterializedResult:
    """Drop self-loops, sort each edge's endpoints and deduplicate."""
    endpoints = F.least(*_EDGE_COLUMNS).alias("left"), F.greatest(*_EDGE_COLUMNS).alias(
        "right"
    )
    non_loop_edges = edges.where(F.col("left") != F.col("right"))
    return materialize_counted(non_loop_edges.select(*endpoints).distinct())


def _assign_leaders(edges: DataFrame, seed: int, edges_per_batch: int) -> DataFrame:
    """Map each `node` to the `leader` it merges into in this iteration."""

    def with_rank(col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), col).alias("rank"), F.col(col).alias("node")
        )

    node_type = edges.schema["left"].dataType.simpleString()
    candidates = edges.select(
        *(with_rank(col).alias(col) for col in _EDGE_COLUMNS)
    ).mapInArrow(
        partial(_propose_leaders, size=edges_per_batch),
        f"node {node_type}, rank bigint, leader {node_type}",
    )
    min_rank_leader = F.min(F.struct("rank", "leader"))["leader"]
    return candidates.groupBy("node").agg(min_rank_leader.alias("leader"))


def _propose_leaders(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its component in each batch of `size` edges."""
    for edges in rebatch(batches, size):
        endpoints = pa.concat_arrays([*edges["left"].chunks, *edges["right"].chunks])
        node_ids = endpoints.field("node")
        nodes = endpoints.take(pc.index_in(pc.unique(node_ids), node_ids)).sort()
        left, right = np.split(pc.index_in(node_ids, nodes.field("node")).to_numpy(), 2)
        leaders = nodes.take(label_components(left, right, len(nodes)))
        yield pa.record_batch(
            [nodes.field("node"), *leaders.flatten()], ["node", "rank", "leader"]
        )


def label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each 0-indexed node with the smallest index in its connected component."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        roots = labels[left[unmerged]], labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
