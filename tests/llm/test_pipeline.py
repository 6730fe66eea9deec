"""Test the output of each pipeline stage on typical, edge-case and empty inputs."""

from collections import Counter

import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from linklake.common.scratch import materialize
from linklake.llm import jobs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Return the pipeline input and each stage's output, keyed by stage name."""
    docs = jobs.read_corpus(spark, sample_dir)
    stage_dfs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == stage_dfs["input"].dtypes
        docs = stage_dfs[name] = materialize(stage(spark, docs, sample_dir))
    return stage_dfs


def texts_by_id(docs):
    return dict(collect_rows(docs, "doc_id", "text"))


def test_quality_stage_filters_out_low_quality_documents(results, sample_dir):
    retained = texts_by_id(results["quality"])
    labels = read_table_rows(sample_dir, "labels")
    assert retained.items() <= texts_by_id(results["input"]).items()
    assert sum(
        (row["doc_id"] in retained) != row["quality"] for row in labels
    ) <= 0.01 * len(labels)


def test_deduplication_keeps_lowest_id_per_group(results):
    groups = jobs.find_near_duplicate_groups(results["quality"])
    retained_ids = collect_rows(results["near_duplicates"], "doc_id")
    assert sorted(retained_ids) == sorted(set(collect_rows(groups, "component_id")))
    assert len(retained_ids) < groups.count()


def test_pii_is_replaced_without_dropping_documents(results):
    before = texts_by_id(results["near_duplicates"])
    after = texts_by_id(results["pii"])
    assert before.keys() == after.keys()
    assert any(".example.com" in text for text in before.values())
    assert not any(".example.com" in text for text in after.values())
    assert results["pii"].where("n_chars != length(text)").isEmpty()


def test_mix_stage_resamples_whole_documents(results):
    before = collect_rows(results["pii"])
    after = Counter(collect_rows(results["mix"]))
    assert after.keys() < set(before) and set(after.values()) == {1, 2}
    word_counts = [
        sum(len(row[1].split()) for row in rows) for rows in (before, after.elements())
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)


def test_pipeline_tokenizes_every_mixed_row(spark, results, sample_dir, tokenizer_dir):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{tokenizer_dir}/word_bpe_49k.json"
    )
    mixed = collect_rows(results["mix"], "doc_id", "text")
    expected = [
        (doc_id, reference_tokenizer.encode(text).ids) for doc_id, text in mixed
    ]
    pipeline_output = corpus_pipeline.run(spark, sample_dir)
    assert sorted(collect_rows(pipeline_output, "doc_id", "token_ids")) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [("quality", 30), ("near_duplicates", 11), ("pii", 39), ("mix", None), ("bpe", 39)],
)
def test_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, tmp_path, name, n_rows
):
    # The email address is fictitious.
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, prose(1, 20_000), "Write to a@example.org"]
    )
    empty_labels = make_df(spark, [], "doc_id bigint, quality int")
    data_dir = write_corpus(tmp_path, documents=docs, labels=empty_labels)
    null_metadata_docs = docs.withColumns(
        dict.fromkeys(("doc_id", "lang", "source", "n_chars"), F.lit(None))
    )
    docs = with_conflicting_columns(
        docs.union(docs).union(null_metadata_docs)
    ).withColumn("replacements", F.lit(1))

    result = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))
    assert name == "bpe" or result.dtypes == docs.dtypes
    assert result.count() == n_rows if n_rows else 0 < result.count() <= 40


@pytest.mark.parametrize("n_rows", [0, 2])
def test_corpus_without_text_returns_no_rows(spark, tmp_path, n_rows):
    empty_labels = make_df(spark, [], "doc_id bigint, quality int")
    null_type_docs = make_documents(spark, [None] * n_rows).withColumn(
        "text", F.lit(None)
    )
    data_dir = write_corpus(tmp_path, documents=null_type_docs, labels=empty_labels)
    assert corpus_pipeline.run(spark, data_dir).collect() == []
