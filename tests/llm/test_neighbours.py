"""Test the permutation index against exact nearest-neighbour search."""

from collections import defaultdict
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from linklake.llm import jobs
from linklake.llm.neighbours import EXHAUSTIVE_SEARCH, SearchParams, PermutationIndex
from linklake.llm.permutations import InvertedIndex, Pivots
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, get_physical_plan, collect_rows, read_table_rows


def make_embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def compute_recall(result, vectors, k):
    """Validate the result's query IDs, ranks and scores, then return recall@k."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(collect_rows(result)):
        assert rank == len(neighbours_by_query[query_id]) + 1 and vec_id != query_id
        assert score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12, abs=1e-14
        )
        neighbours_by_query[query_id].append((-score, vec_id))
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 20))

    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert len(neighbours) == k and neighbours == sorted(neighbours)
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -inf
        hits += len(
            {*np.argsort(-scores, kind="stable")[:k]} & {n for _, n in neighbours}
        )
    return hits / k / len(neighbours_by_query)


def test_job_reaches_90_percent_recall(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    result = jobs.nearest_neighbours(spark, sample_dir)
    assert (
        compute_recall(result, np.array([row["embedding"] for row in rows]), 20) >= 0.9
    )
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)


@pytest.mark.parametrize("shape", ["clusters", "lengths", "copies"])
def test_tuning_reaches_target_recall_with_balanced_shards(wide_spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24))
    if shape == "clusters":
        vectors += 4 * rng.normal(size=(30, 24))[np.arange(3000) // 100]
    elif shape == "lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    else:
        vectors[::3] = vectors[0]
    embeddings = make_embeddings(wide_spark, enumerate(vectors))
    index = PermutationIndex.build(embeddings, shard_size=400)
    queries = embeddings.where("vec_id % 20 = 0")
    params = index.tune(queries, 10, max_queries=100)
    assert (
        compute_recall(
            index.search(queries, 10, params, queries_per_task=40), vectors, 10
        )
        >= 0.9
    )
    assert (
        max(size for _, size in collect_rows(index.entries.groupBy("shard").count()))
        < 500
    )
    if shape == "clusters":
        assert params.n_probes < len(index.pivots) / 10 and params.depth < 100


def test_reloaded_index_returns_same_results(spark, tmp_path):
    embeddings = make_embeddings(
        spark, enumerate(np.random.default_rng(2).normal(size=(300, 8)))
    )
    index = PermutationIndex.build(embeddings, shard_size=100)
    index.save(str(tmp_path))
    result = PermutationIndex.load(spark, str(tmp_path)).search(
        embeddings, 3, SearchParams(4, 10)
    )
    assert_rows(result, collect_rows(index.search(embeddings, 3, SearchParams(4, 10))))


def test_footrule_distance_from_postings_matches_definition():
    vectors = np.random.default_rng(1).normal(size=(60, 8))
    nearest_pivots = Pivots.choose(vectors, 20).nearest(vectors, 6)
    ranks = np.full((60, 20), 6)
    np.put_along_axis(ranks, nearest_pivots, np.arange(6), 1)
    distances = InvertedIndex.of(nearest_pivots, 20).footrule(nearest_pivots[7])
    assert distances.tolist() == np.abs(ranks - ranks[7]).sum(axis=1).tolist()


@pytest.mark.parametrize("effort", [EXHAUSTIVE_SEARCH, SearchParams(1, 1)])
def test_search_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark, effort):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0]),
    ]
    rows += [
        (5, [0.0, 0.0, 1e300]),
        (None, [9.0, 9.0]),
        *zip(range(20, 160, 20), invalid_vectors),
    ]
    embeddings = with_conflicting_columns(make_embeddings(spark, rows))
    result = PermutationIndex.build(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), 20, effort
    )
    assert_rows(
        result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 5, 0.0), (0, 4, 4, -1.0)]
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, None), (1, [1.0]), (2, [2.0])]]
)
def test_search_returns_no_rows_without_queries_or_candidates(spark, rows):
    embeddings = make_embeddings(spark, rows)
    index = PermutationIndex.build(embeddings)
    queries = embeddings.where("vec_id = 0")
    assert index.search(queries, 20, index.tune(queries, 20)).collect() == []


def test_empty_index_returns_no_rows(spark):
    index = PermutationIndex.build(make_embeddings(spark, []))
    assert (
        index.search(
            make_embeddings(spark, [(0, [1.0, 2.0])]), 5, EXHAUSTIVE_SEARCH
        ).collect()
        == []
    )
