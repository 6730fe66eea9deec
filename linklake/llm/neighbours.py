"""Approximate nearest neighbour search by inner product, using a permutation index.

Following Amato and Savino (2008), a vector is represented by the ordered list of its nearest pivots
and added to each pivot's posting list. A query ranks vectors by the footrule distance between their
pivot lists and its own, and the top candidates are reranked by exact inner product.

The index is partitioned into evenly sized shards by each vector's first pivot, and a query probes
only the shards of its own nearest pivots. A task holds one shard and one block of queries, so its
memory is bounded even if a third of all vectors are duplicates. `tune` chooses the search
parameters by measuring against an exact search.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linklake.common.joins import lookup
from linklake.common.scratch import materialize, materialize_counted
from linklake.common.storage import build_uri
from linklake.llm.arrays import load_arrays, save_arrays
from linklake.llm.batches import RaggedArray, slice_ranges, apply_sliced_udf
from linklake.llm.permutations import InvertedIndex, Pivots, as_matrix
from linklake.llm.sampling import bounded_sample

_NEIGHBOURS_SCHEMA = (
    "query_id bigint, vec_id bigint, score double, probe bigint, depth bigint"
)
_NEIGHBOUR_DTYPES = dict(query_id="i8", vec_id="i8", score="f8", probe="i8", depth="i8")


class SearchParams(NamedTuple):
    """Per-query limits: `n_probes` pivots to probe and `depth` candidates to rerank per shard."""

    n_probes: int
    depth: int


EXHAUSTIVE_SEARCH = SearchParams(2**31 - 1, 2**31 - 1)


@dataclass(frozen=True)
class PermutationIndex:
    """An index over the valid rows of a DataFrame with `vec_id` and `embedding`.

    A row is skipped, in both indexing and querying, if its id is null or its vector is null, empty,
    all zeros or has a null or non-finite component. Vectors of different lengths are zero-padded.
    Duplicate ids are resolved by keeping the smallest vector. Other columns are ignored, and
    searching an empty index returns no rows.
    """

    pivots: Pivots
    prefix: int
    entries: DataFrame
    shard_ranges: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_pivots: int = 16_384,
        prefix: int = 96,
        shard_size: int = 8192,
    ) -> Self:
        """Index all vectors by their `prefix` nearest pivots.

        The pivot count is ten times the square root of the vector count, capped at `max_pivots`.
        Pivots are chosen from a sample twice that size; no other vectors reach the driver.
        """
        valid_vectors, stats = materialize_counted(
            _filter_valid_vectors(vectors), longest=F.max(F.size("embedding"))
        )
        n_vectors = stats["n_rows"]
        n_pivots = min(max_pivots, ceil(10 * n_vectors**0.5))
        sample = bounded_sample(
            valid_vectors, "vec_id", n_vectors, 2 * n_pivots, "pivot"
        ).toArrow()
        candidates = as_matrix(
            sample.sort_by("vec_id")["embedding"], stats["longest"] or 1
        )
        pivots = Pivots.choose(candidates, n_pivots)
        prefix = min(prefix, ceil(len(pivots) / 3))
        encoded = materialize(
            valid_vectors.withColumn("nearest", _nearest_pivots(pivots, prefix))
        )

        # Give each first pivot a contiguous range of positions, then shard the positions evenly.
        encoded = encoded.withColumn("pivot", F.col("nearest")[0])
        pivot_counts = encoded.groupBy("pivot").count().toArrow()
        sizes = np.ones(len(pivots), np.int64)
        sizes[pivot_counts["pivot"].to_numpy()] = pivot_counts["count"].to_numpy()
        starts = np.cumsum(sizes) - sizes
        shard_length = (
            ceil(n_vectors / ceil(n_vectors / shard_size)) if n_vectors else 1
        )
        pivot_ranges = vectors.sparkSession.createDataFrame(
            pa.table({"pivot": np.arange(len(pivots)), "start": starts, "size": sizes})
        )
        entries = encoded.join(F.broadcast(pivot_ranges), "pivot").selectExpr(
            f"(start + pmod(xxhash64(vec_id), size)) div {shard_length} AS shard",
            "vec_id",
            "embedding",
            "nearest",
        )
        return cls(
            pivots,
            prefix,
            entries,
            np.stack([starts, starts + sizes - 1]) // shard_length,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by `save`."""
        arrays = load_arrays(folder)
        entries = spark.read.parquet(build_uri(folder, "entries"))
        return cls(
            Pivots(arrays["pivots"]),
            int(arrays["prefix"]),
            entries,
            arrays["shard_ranges"],
        )

    def save(self, folder: str) -> None:
        """Save the index to a new folder for later runs."""
        self.entries.write.parquet(build_uri(folder, "entries"))
        pivots = self.pivots.directions
        save_arrays(
            folder, pivots=pivots, prefix=self.prefix, shard_ranges=self.shard_ranges
        )

    def tune(
        self, queries: DataFrame, k: int, recall: float = 0.97, max_queries: int = 256
    ) -> SearchParams:
        """Return search parameters that reach the target `recall` at `k` on a sample of queries.

        Runs an exact search on the sample and records the probes and depth needed to reach each
        true neighbour. The allowed miss rate is split equally between the two parameters.
        """
        valid_queries, stats = materialize_counted(_filter_valid_vectors(queries))
        sample = bounded_sample(
            valid_queries, "vec_id", stats["n_rows"], max_queries, "query"
        )
        required = (
            self._best(sample, k, EXHAUSTIVE_SEARCH, max_queries)
            .select("probe", "depth")
            .toArrow()
        )
        if not required.num_rows:
            return EXHAUSTIVE_SEARCH
        return SearchParams(
            *(
                ceil(np.quantile(column, (1 + recall) / 2)) + 1
                for column in required.columns
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        params: SearchParams,
        queries_per_task: int = 4096,
    ) -> DataFrame:
        """Return each query's top `k` neighbours as `query_id`, `rank`, `vec_id` and `score`.

        `queries` has `vec_id` and `embedding`. A query never matches its own id, and gets `k` rows
        whenever that many other vectors exist. Scores are exact double-precision inner products,
        with ties broken by the smaller id. `EXHAUSTIVE_SEARCH` returns the exact neighbours.
        """
        clamped_params = SearchParams(*(max(value, k + 1) for value in params))
        top_k = self._best(
            _filter_valid_vectors(queries), k, clamped_params, queries_per_task
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _best(
        self, queries: DataFrame, k: int, params: SearchParams, block_size: int
    ) -> DataFrame:
        route = partial(
            _shards_to_probe, self.pivots, self.shard_ranges, params.n_probes
        )
        routed = queries.withColumn(
            "shard", apply_sliced_udf(route, "array<bigint>", F.col("embedding"))
        )
        shard_queries = materialize(routed).withColumn("shard", F.explode("shard"))
        n_blocks = F.ceil(F.count("*") / block_size).alias("n_blocks")
        block_counts = materialize(shard_queries.groupBy("shard").agg(n_blocks))

        all_block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        block_id = F.pmod(F.xxhash64("vec_id"), "n_blocks")
        shards = lookup(self.entries, block_counts, "shard", "inner").withColumn(
            "block", all_block_ids
        )
        query_blocks = lookup(shard_queries, block_counts, "shard", "inner").withColumn(
            "block", block_id
        )
        candidates = (
            shards.drop("n_blocks")
            .groupBy("shard", "block")
            .cogroup(query_blocks.drop("n_blocks").groupBy("shard", "block"))
            .applyInArrow(
                _make_shard_searcher(self.pivots, self.prefix, k, params),
                _NEIGHBOURS_SCHEMA,
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.where(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(F.col("vec_id").cast("bigint"), "embedding")
        .where("vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))")
        .where("exists(embedding, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _nearest_pivots(pivots: Pivots, prefix: int) -> Column:
    def find_nearest(vectors: pa.Array) -> pa.Array:
        pivot_lists = pivots.nearest(as_matrix(vectors, pivots.dimensions), prefix)
        return RaggedArray.of_lengths(
            pivot_lists.ravel(), np.full(len(pivot_lists), prefix)
        ).to_lists()

    return apply_sliced_udf(find_nearest, "array<int>", F.col("embedding"))


def _shards_to_probe(
    pivots: Pivots, shard_ranges: np.ndarray, n_probes: int, queries: pa.Array
) -> pa.Array:
    """Return each query's shards to probe. `shard_ranges` has each pivot's first and last shard."""
    first, last = shard_ranges
    shards = RaggedArray.of_lists(
        pa.array(map(np.arange, first, last + 1), pa.list_(pa.int64()))
    )
    query_pivots = _iter_with_nearest_pivots(
        as_matrix(queries, pivots.dimensions), pivots, n_probes
    )
    query_shards = [
        np.unique(shards.take(nearest).values) for _, nearest in query_pivots
    ]
    return pa.array(query_shards, pa.list_(pa.int64()))


def _iter_with_nearest_pivots(
    vectors: np.ndarray, pivots: Pivots, n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slice_ranges(np.full(len(vectors), len(pivots))):
        yield from zip(vectors[batch], pivots.nearest(vectors[batch], n), strict=True)


def _make_shard_searcher(
    pivots: Pivots, prefix: int, k: int, params: SearchParams
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that searches one shard for one block of queries.

    Each match also reports how many pivots (`probe`) and how many vectors in the shard
    (`depth`) rank ahead of it for that query.
    """

    def iter_matches(
        shard: pa.Table, queries: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        ids = shard["vec_id"].to_numpy()
        vectors = as_matrix(shard["embedding"], pivots.dimensions)
        pivot_lists = as_matrix(shard["nearest"], prefix).astype(np.int32)
        inverted_index = InvertedIndex.of(pivot_lists, len(pivots))
        tiebreak = np.arange(len(ids)) / len(ids)
        pivot_ranks = np.zeros(len(pivots), np.int64)
        query_vectors = as_matrix(queries["embedding"], pivots.dimensions)
        query_pivots = _iter_with_nearest_pivots(
            query_vectors, pivots, max(prefix, params.n_probes)
        )
        for query_id, (query, nearest) in zip(
            queries["vec_id"].to_numpy(), query_pivots, strict=True
        ):
            distances = inverted_index.footrule(nearest[:prefix]) + tiebreak
            candidates = np.argpartition(distances, min(params.depth, len(ids)) - 1)[
                : params.depth
            ]
            ranked = candidates[distances[candidates].argsort()]
            ranked = ranked[ids[ranked] != query_id]
            scores = np.einsum("vd,d->v", vectors[ranked], query)
            depths = np.lexsort((ranked, -scores))[:k]
            top_k = ranked[depths]
            pivot_ranks[nearest] = np.arange(len(nearest))
            probes = pivot_ranks[pivot_lists[top_k, 0]]
            yield np.full(len(top_k), query_id), ids[top_k], scores[
                depths
            ], probes, depths

    def search_shard(shard: pa.Table, queries: pa.Table) -> pa.Table:
        empty_columns = [np.empty(0, dtype) for dtype in _NEIGHBOUR_DTYPES.values()]
        sorted_tables = shard.sort_by("vec_id"), queries.sort_by("vec_id")
        matches = iter_matches(*sorted_tables) if len(shard) and len(queries) else []
        return pa.table(
            list(map(np.concatenate, zip(empty_columns, *matches))),
            list(_NEIGHBOUR_DTYPES),
        )

    return search_shard
