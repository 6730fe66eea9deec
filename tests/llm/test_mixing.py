"""Test that the mix meets per-source targets and is scheduled by the van der Corput sequence."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from linklake.llm import jobs
from linklake.llm.mixing import MixturePlan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    make_df,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)

WEIGHTS_SCHEMA = "source string, weight int"
BLOCK_SIZE = 16


def n_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((3, 1, 2))))
    targets = {}
    while weights:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if weights[source] * words_per_weight > 2 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 2 * sizes[source]
            )
    return targets


def check_report(report, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += n_words(text)
    targets = reference_targets(sizes)
    report_by_id = {row.doc_id: row for row in report.collect()}
    assert len(report_by_id) == len(rows)
    for doc_id, text, source in rows:
        row = report_by_id[doc_id]
        assert (row.size, row.source_size) == (n_words(text), sizes[source])
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def uneven(wide_spark):
    """Return a skewed corpus in which one source has half of the documents."""
    sources = ["hot", "a", "hot", None, "hot", "b"]
    rows = [(n, prose(n, 1 + n % 40), "en", sources[n % 6], 0) for n in range(900)]
    return make_df(wide_spark, rows, DOCUMENTS_SCHEMA)


def plan(docs, **options):
    weights = make_df(
        docs.sparkSession,
        [("hot", 5), ("a", 1), (None, 3), ("gone", 9)],
        WEIGHTS_SCHEMA,
    )
    return MixturePlan.plan(
        docs, weights, max_epochs=2, block_words=BLOCK_SIZE, **options
    )


@pytest.fixture(scope="module")
def mix(uneven):
    return plan(uneven)


def test_job_meets_targets_without_python_udfs(spark, sample_dir):
    report = jobs.source_mix(spark, sample_dir)
    rows = read_table_rows(sample_dir, "documents")
    check_report(report, [(row["doc_id"], row["text"], row["source"]) for row in rows])
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(report))


def test_mix_meets_targets_for_edge_case_texts_and_sources(wide_spark):
    sources = [None, "", "Z", "a", "é", "￿", "😀"]
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(30))]
    rows = [(n, text, sources[n % 7]) for n, text in enumerate(texts)]
    rows += [
        (-1, None, "only null"),
        (-2, "word", "tiny"),
        (-3, prose(0, 30_000), "long"),
    ]
    docs = make_df(wide_spark, rows, "doc_id bigint, text string, source string")
    check_report(jobs.build_training_mix(with_conflicting_columns(docs)).report(), rows)


def test_schedule_matches_van_der_corput_sequence_ranked_by_source(mix):
    key_by_point = {}
    for source in mix.sources.collect():
        key_by_point |= dict.fromkeys(
            range(source.offset, source.offset + source.n_blocks), source.key
        )
    bits = len(key_by_point).bit_length()
    block_counts = Counter()
    expected = []
    for point in (int(f"{n:0{bits}b}"[::-1], 2) for n in range(1 << bits)):
        if point in key_by_point:
            expected.append(
                (
                    len(expected),
                    key_by_point[point].source,
                    block_counts[key_by_point[point]],
                )
            )
            block_counts[key_by_point[point]] += 1
    assert_rows(mix.schedule.select("slot", "key.source", "block"), expected)

    totals = Counter(source for _, source, _ in expected)
    discrepancies = (
        block - slot * totals[source] / len(expected)
        for slot, source, block in expected
    )
    assert len(expected) > 1000 and max(map(abs, discrepancies)) < 5


def test_pieces_fill_blocks_contiguously(mix):
    block_sizes = Counter()
    doc_offsets = defaultdict(int)
    for piece in sorted(
        mix.pieces().collect(), key=lambda piece: (piece.slot, piece.position)
    ):
        assert piece.position == block_sizes[piece.slot]
        assert piece.first_word == doc_offsets[piece.doc_id, piece.epoch]
        block_sizes[piece.slot] += piece.n_words
        doc_offsets[piece.doc_id, piece.epoch] += piece.n_words
    assert sorted(block_sizes) == list(range(len(block_sizes)))
    assert (
        max(block_sizes.values()) == BLOCK_SIZE
        and sum(n < BLOCK_SIZE for n in block_sizes.values()) <= 3
    )


def test_hot_source_does_not_skew_partitions(mix):
    assert max_partition_fraction(mix.pieces()) < 0.25


def test_mix_depends_on_seed_but_not_partitioning(mix, uneven):
    report = collect_rows(mix.report())
    assert_rows(plan(uneven.repartition(5)).report(), report)
    assert set(collect_rows(plan(uneven, seed=1).report())) != set(report)


def test_apply_repeats_whole_rows_as_planned(mix, uneven):
    mixed = mix.apply(docs := with_conflicting_columns(uneven))
    assert mixed.columns == docs.columns
    repeat_counts = {
        row.doc_id: int(row.taken / row.size + 0.5) for row in mix.report().collect()
    }
    assert set(repeat_counts.values()) == {0, 1, 2}
    expected = [
        row for row in collect_rows(uneven) for _ in range(repeat_counts[row[0]])
    ]
    assert_rows(mixed.select(uneven.columns), expected)
    assert "b" not in {source for _, _, _, source, _ in expected}


def test_duplicate_ids_count_as_one_document_and_null_ids_are_dropped(spark):
    rows = [(1, "a b", "hot"), (1, "a b", "hot"), (None, "c", "hot")]
    docs = make_df(spark, rows, "doc_id bigint, text string, source string")
    assert_rows((mix_plan := plan(docs)).report(), [(1, 4, 4, 4.0, 4, "hot")])
    assert_rows(mix_plan.apply(docs), rows[:2])


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_empty_or_blank_input_produces_empty_mix(spark, texts):
    mix = jobs.build_training_mix(docs := make_documents(spark, texts))
    assert collect_rows(mix.report().select(F.col("taken") + F.col("target"))) == [
        (0,)
    ] * len(texts)
    assert mix.apply(docs).collect() == []
