"""Test SimHash near-duplicate groups against a brute-force, all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from linklake.llm import jobs
from linklake.llm.hamming import find_spanning_edges
from linklake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_rows, read_table_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_components(nodes, edges):
    components = {node: node for node in nodes}
    while unmerged := [(a, b) for a, b in edges if components[a] != components[b]]:
        for a, b in unmerged:
            components[a] = components[b] = min(components[a], components[b])
    return components


def reference_groups(texts):
    hashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    return [
        (n, f"{hashes[n]:016x}", component_id)
        for n, component_id in reference_components(hashes, edges).items()
    ]


def test_job_matches_brute_force(spark, sample_dir):
    expected = reference_groups(
        {r["doc_id"]: r["text"] for r in read_table_rows(sample_dir, "documents")}
    )
    assert_rows(jobs.near_duplicates(spark, sample_dir), expected)


def test_edge_case_texts_and_large_groups_match_brute_force(wide_spark):
    near_duplicates = [f"{prose(1, 400)} {prose(n, 4)}" for n in range(80)]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[prose(2)] * 150,
        prose(2).upper(),
        prose(3, 70_000),
    ]
    groups = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(wide_spark, texts))
    )
    assert_rows(groups, reference_groups(dict(enumerate(texts))))


@pytest.mark.parametrize(("max_distance", "n_segments"), [(3, 2), (5, 4), (1, 2)])
def test_dense_buckets_preserve_components_with_fewer_edges(
    wide_spark, max_distance, n_segments
):
    rng, hashes = Random(0), set()
    for base in (0, -1, 1 << 62, rng.getrandbits(63)):
        chain = [base := base ^ (7 << shift) for shift in range(0, 60, 10)]
        perturbed = (
            base ^ sum(1 << n for n in rng.sample(range(63), 4)) for _ in range(40)
        )
        hashes |= {
            *chain,
            *perturbed,
            base ^ -(1 << 63),
            *(base ^ low_bits for low_bits in range(256)),
        }
    pairs = combinations(hashes, 2)
    all_edges = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]

    df = make_df(wide_spark, zip(hashes), "fingerprint bigint")
    edges = collect_rows(
        find_spanning_edges(df, max_distance, n_segments, chunk_size=64)
    )
    assert reference_components(hashes, edges) == reference_components(
        hashes, all_edges
    )
    assert max_distance == 1 or len(edges) < len(all_edges) / 4


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_skewed_bucket_components_match_brute_force(wide_spark, max_distance):
    # Many small clusters share all but one of their upper 32 bits, so they fall into two buckets.
    rng, hashes = Random(max_distance), set()
    for _ in range(700):
        center = (-5 << 32) | rng.getrandbits(32)
        for _ in range(12):
            flip_mask = sum(1 << n for n in rng.sample(range(32), rng.randrange(1, 4)))
            hashes.add(center ^ flip_mask ^ rng.getrandbits(1) << 40)
    values = np.array(list(hashes))
    neighbour_masks = (
        np.bitwise_count((values ^ src).view(np.uint64)) <= max_distance
        for src in hashes
    )
    all_edges = [
        (src, dst)
        for src, mask in zip(hashes, neighbour_masks)
        for dst in values[mask].tolist()
    ]
    expected = reference_components(hashes, all_edges)
    assert 700 <= len(set(expected.values())) < len(hashes)

    df = make_df(wide_spark, zip(hashes), "fingerprint bigint")
    edges = collect_rows(find_spanning_edges(df, max_distance, chunk_size=2500))
    assert reference_components(hashes, edges) == expected


def test_keeps_one_row_per_group_with_duplicates_and_nulls(wide_spark):
    texts = [
        (5, prose(1)),
        (3, prose(1).upper()),
        (3, prose(1).upper()),
        (None, prose(1)),
    ]
    texts += [
        (None, prose(2)),
        (None, prose(2)),
        (5, prose(3)),
        (9, None),
        (8, ""),
        (7, prose(4)),
    ]
    docs = make_df(
        wide_spark, [(*row, None, None, None) for row in texts], DOCUMENTS_SCHEMA
    )
    deduplicated = drop_near_duplicates(docs := with_conflicting_columns(docs))
    assert deduplicated.columns == docs.columns
    expected = [
        (3, prose(1).upper()),
        (None, prose(2)),
        (5, prose(3)),
        (8, ""),
        (7, prose(4)),
    ]
    assert_rows(deduplicated.select("doc_id", "text"), expected)


def test_null_id_rows_are_grouped_but_do_not_set_component_id(spark):
    rows = [(None, prose(1)), (4, prose(1)), (4, prose(1)), (None, prose(2))]
    groups = find_near_duplicate_groups(
        make_df(spark, rows, "doc_id bigint, text string")
    )
    assert_rows(groups.drop("fingerprint"), [(None, 4), (4, 4), (4, 4), (None, None)])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
