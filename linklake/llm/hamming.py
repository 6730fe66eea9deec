"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Follows Norouzi, Punjani and Fleet (2012). If two fingerprints differ in at most `d` bits, at least
one of their `m` segments differs in at most `d // m` bits. Each segment gets a hash table, each key
probes the buckets in its Hamming ball, and candidate pairs are verified on all 64 bits. There are
no false negatives. With two 32-bit segments, unrelated fingerprints rarely collide, even among
billions.

A large group of near duplicates produces a few hot buckets. To avoid pairwise comparison, their
members are searched in the same way, using Hamming balls over the bits outside the segment.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.common.joins import lookup
from linklake.common.scratch import materialize
from linklake.llm.batches import RaggedArray, slice_ranges
from linklake.operators.graph import label_components


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int = 2,
    chunk_size: int = 16_384,
) -> DataFrame:
    """Return (`left`, `right`) edges that span each connected component of the similarity graph.

    The graph links distinct fingerprints within `max_distance` bits. Each task reduces its verified
    pairs to a spanning forest, so a dense cluster doesn't emit all of its pairs. Hot buckets are
    salted into chunks of about `chunk_size` members, each with its own join key.
    """
    if n_segments not in (2, 4, 8):
        raise ValueError("A fingerprint has 2, 4 or 8 segments.")
    width = 64 // n_segments
    entries = fingerprints.select(
        "fingerprint", F.explode(_segment_keys(width)).alias("key")
    )
    n_chunks = F.ceil(F.count("*") / chunk_size).alias("n_chunks")
    hot_keys = materialize(entries.groupBy("key").agg(n_chunks).where("n_chunks > 1"))

    def with_n_chunks(df: DataFrame) -> DataFrame:
        return lookup(df, hot_keys, "key").fillna({"n_chunks": 1})

    buckets = materialize(
        with_n_chunks(entries)
        .groupBy("key", F.pmod(F.xxhash64("fingerprint"), "n_chunks").alias("chunk"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    # Edges are symmetric, so each chunk only probes itself and the chunks that sort before it.
    flip_masks = _hamming_ball(range(width), max_distance // n_segments).tolist()
    probes = (
        buckets.toDF("own_key", "own_chunk", "probing")
        .withColumn("flipped", F.explode(F.lit(flip_masks).cast("array<bigint>")))
        .withColumn("key", F.col("own_key").bitwiseXOR(F.col("flipped")))
        .where("key <= own_key")
    )
    matches = (
        with_n_chunks(probes)
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
        .where(
            "key < own_key OR chunk < own_chunk OR chunk = own_chunk AND size(probing) > 1"
        )
        .join(buckets, ["key", "chunk"])
    )
    verify = partial(_build_spanning_forests, max_distance=max_distance, width=width)
    forests = matches.select("probing", "members").mapInArrow(
        verify, "left bigint, right bigint"
    )
    # Materialize because a retried task may build a different forest, and mixing partial output
    # from two attempts could leave a component disconnected.
    return materialize(forests)


def _segment_keys(width: int) -> Column:
    """Return one bucket key per segment: its value, with its bit offset in the high bits."""
    segments = (
        F.shiftright("fingerprint", shift).bitwiseAND((1 << width) - 1)
        + (shift << width)
        for shift in range(0, 64, width)
    )
    return F.array(*segments)


def _hamming_ball(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most `radius` of `bits`, in ascending popcount order."""
    bit_subsets = (
        flipped for n in range(radius + 1) for flipped in combinations(bits, n)
    )
    masks = [sum(1 << bit for bit in flipped) for flipped in bit_subsets]
    return np.array(masks, np.uint64).view(np.int64)


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries = RaggedArray.of_lists(batch["probing"])
        members = RaggedArray.of_lists(batch["members"])
        forest = np.empty((2, 0), np.int64)
        for pairs in _generate_candidate_pairs(queries, members, max_distance, width):
            is_edge = _popcount(pairs[0] ^ pairs[1]) <= max_distance
            node_ids, nodes = pd.factorize(
                np.hstack([forest, pairs[:, is_edge]]).ravel()
            )
            roots = nodes[label_components(*node_ids.reshape(2, -1), len(nodes))]
            forest = np.stack([roots, nodes])[:, roots != nodes]
        yield pa.record_batch({"left": forest[0], "right": forest[1]})


def _generate_candidate_pairs(
    queries: RaggedArray, members: RaggedArray, max_distance: int, width: int
) -> Iterator[np.ndarray]:
    """Yield (2, n) arrays of candidate pairs, using the cheaper of brute force and multi-probe."""
    index_radius = min(1, max_distance // 2)
    n_index_keys, n_probes = (
        sum(comb(64 - width, n) for n in range(radius + 1))
        for radius in (index_radius, max_distance - index_radius)
    )
    probing_cost = queries.lengths * float(n_probes) + members.lengths * n_index_keys
    is_dense = queries.lengths * members.lengths > probing_cost
    sparse = np.flatnonzero(~is_dense)
    dense = np.flatnonzero(is_dense)
    yield from _brute_force_pairs(queries.take(sparse), members.take(sparse))
    for chunks in zip(
        queries.take(dense).rows(), members.take(dense).rows(), strict=True
    ):
        yield from _multi_probe_pairs(*chunks, max_distance, index_radius)


def _brute_force_pairs(
    queries: RaggedArray, members: RaggedArray
) -> Iterator[np.ndarray]:
    """Pair each query fingerprint with every member in the same row."""
    rows = queries.owners()
    for batch in slice_ranges(members.lengths[rows]):
        candidates = members.take(rows[batch])
        yield np.stack(
            [np.repeat(queries.values[batch], candidates.lengths), candidates.values]
        )


def _multi_probe_pairs(
    queries: np.ndarray, members: np.ndarray, max_distance: int, index_radius: int
) -> Iterator[np.ndarray]:
    """Pair each query fingerprint with enough members to connect it to all within `max_distance`.

    Members are indexed under every key within `index_radius` of them, and probes cover the
    remaining distance. Each key keeps only its nearest member. The others are within
    `2 * index_radius` of that member, so they are connected to it when the chunk probes itself.
    """
    varying_mask = np.bitwise_or.reduce(members ^ members[0])
    bits = [bit for bit in range(64) if varying_mask >> bit & 1]
    keys = pd.Index(
        (_hamming_ball(bits, index_radius)[:, None] ^ (members & varying_mask)).ravel()
    )
    first_positions = np.flatnonzero(~keys.duplicated())
    index = keys[first_positions]
    nearest = members[first_positions % len(members)]

    # Bits shared by all members add the same base distance between a query and every member.
    base_distances = _popcount((queries ^ members[0]) & ~varying_mask)
    for base_distance in range(max_distance + 1):
        query_group = queries[base_distances == base_distance]
        flip_masks = _hamming_ball(
            bits, max(max_distance - base_distance - index_radius, 0)
        )
        for batch in slice_ranges(np.full(len(query_group), len(flip_masks))):
            positions = index.get_indexer(
                ((query_group[batch, None] & varying_mask) ^ flip_masks).ravel()
            )
            hits = np.flatnonzero(positions >= 0)
            yield np.stack(
                [query_group[batch][hits // len(flip_masks)], nearest[positions[hits]]]
            )
