"""Test that fingerprint collision rates approximate generalised Jaccard similarity."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linklake.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

PAIRS_SCHEMA = "left string, right string"


def generalised_jaccard(left, right):
    left_counts, right_counts = (
        Counter(re.findall(r"\w+", text.lower())) for text in (left, right)
    )
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def test_collision_rate_approximates_generalised_jaccard(spark):
    pairs = [
        ("a " * 10, "a " * 3),
        ("a " * 1000 + "b", "a b"),
        ("a a a b", "a b b b"),
        ("a b c", "d e f"),
        (prose(1, 500), prose(2, 500)),
        (prose(1, 500), f"{prose(1, 400)} {prose(3, 100)}"),
        (prose(4, 20_000), prose(4, 10_000)),
    ]
    fingerprints = make_df(spark, pairs, PAIRS_SCHEMA).select(
        *(fingerprint(side, n_samples=4001).alias(side) for side in ("left", "right"))
    )
    estimates = [
        value
        for (value,) in collect_rows(
            fingerprints.select(estimate_similarity("left", "right"))
        )
    ]
    assert estimates == pytest.approx(
        [generalised_jaccard(*pair) for pair in pairs], abs=0.025
    )


def test_fingerprint_depends_only_on_bag_of_words(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(20)), "b a, A", "a A b!"]
    coalesced = with_fingerprints(
        with_conflicting_columns(make_documents(spark, texts * 2)).coalesce(1)
    )
    fingerprints = dict(collect_rows(coalesced, "text", "fingerprint"))
    repartitioned = with_fingerprints(
        make_documents(spark, reversed(texts * 2)).repartition(7)
    )
    assert set(collect_rows(repartitioned, "text", "fingerprint")) == set(
        fingerprints.items()
    )
    assert (
        fingerprints[None] == fingerprints[""] == fingerprints["!!! ???"] == "0" * 256
    )
    assert fingerprints["b a, A"] == fingerprints["a A b!"] != fingerprints["one"]


def test_similarity_is_null_for_incomparable_fingerprints(spark):
    pairs = [("00010002", "00010003"), ("0001", "00010002"), (None, "0001"), ("", "")]
    similarities = make_df(spark, pairs, PAIRS_SCHEMA).select(
        estimate_similarity(F.col("left"), F.col("right"))
    )
    assert collect_rows(similarities) == [(0.5,), (None,), (None,), (None,)]


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(make_documents(spark, [])).collect() == []
