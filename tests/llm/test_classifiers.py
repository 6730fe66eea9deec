"""Test both classifiers for held-out accuracy, label leakage and edge-case inputs."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linklake.llm import jobs
from linklake.llm.quality import MLP, QualityClassifier
from linklake.llm.sampling import is_in_fold, sample_labelled_examples
from linklake.llm.toxicity import ToxicityClassifier
from linklake.llm.training import sigmoid
from linklake.llm.word_vectors import WordVectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, make_df, collect_rows, read_table_rows

LABELS_SCHEMA = "doc_id bigint, label int"
JOBS = {
    "quality": (jobs.quality_scores, (0, 5)),
    "toxic": (jobs.toxicity_scores, (2, 4)),
}


@pytest.mark.parametrize(
    ("label", "rare", "least"), [("quality", 0, 0.97), ("toxic", 1, 0.88)]
)
def test_minority_class_precision_and_recall_on_held_out_set(spark, label, rare, least):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(data_dir, "labels")
    }
    scored = JOBS[label][0](spark, data_dir).collect()
    assert len(scored) == len(read_table_rows(data_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )

    held_out = [row for row in scored if row.held_out and row.doc_id in true_labels]
    predicted_ids = {row.doc_id for row in held_out if row.predicted == rare}
    true_ids = {row.doc_id for row in held_out if true_labels[row.doc_id] == rare}
    assert len(predicted_ids & true_ids) >= least * max(
        len(predicted_ids), len(true_ids)
    )


@pytest.mark.parametrize("label", JOBS)
def test_scores_ignore_held_out_labels_and_metadata_columns(spark, tmp_path, label):
    job, fold = JOBS[label]
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    flipped = F.when(is_in_fold(*fold), 1 - F.col(label)).otherwise(F.col(label))
    modified_dir = write_corpus(
        tmp_path,
        documents=jobs.read_corpus(spark, data_dir)
        .select("doc_id", "text")
        .orderBy("text"),
        labels=jobs.read_corpus(spark, data_dir, "labels").withColumn(label, flipped),
    )
    assert sorted(collect_rows(job(spark, modified_dir))) == sorted(
        collect_rows(job(spark, data_dir))
    )


@pytest.mark.parametrize(("rank", "accuracies"), [(8, (0.97, 1)), (0, (0, 0.8))])
def test_context_dependent_toxicity_requires_pairwise_interactions(
    spark, rank, accuracies
):
    # Synthetic data: each word is toxic for only one of two fictional groups.
    rng, texts, labels = Random(0), [], []
    for n in range(1200):
        word, group = rng.randrange(2), rng.randrange(2)
        texts.append(
            f"{prose(n, 15)} {('muddy', 'shiny')[word]} {('gnomes', 'trolls')[group]}"
        )
        labels.append((n, int(word == group)))
    docs = make_documents(spark, texts)
    classifier = ToxicityClassifier.fit(
        docs, make_df(spark, labels[:900], LABELS_SCHEMA), rank=rank
    )
    correct = set(collect_rows(classifier.classify(docs), "doc_id", "predicted")) & set(
        labels[900:]
    )
    assert accuracies[0] <= len(correct) / 300 <= accuracies[1]


def test_detects_toxic_term_at_end_of_long_text(spark):
    # "Blorghead" is a made-up toxic term.
    texts = [prose(n) + " Blorghead!" * (n % 5 == 0) for n in range(400)]
    labels = make_df(spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA)
    classifier = ToxicityClassifier.fit(
        make_documents(spark, texts), labels, max_terms=40_000
    )
    long_text = prose(999, 40_000)
    scored = classifier.classify(
        make_documents(spark, [long_text, f"{long_text} BLORGHEADS", None])
    )
    assert collect_rows(scored, "predicted") == [(0,), (1,), (0,)]


@pytest.mark.parametrize("kind", [QualityClassifier, ToxicityClassifier])
def test_fit_and_classify_handle_edge_cases_and_duplicates(wide_spark, tmp_path, kind):
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), *map(prose, range(20))]
    docs = with_conflicting_columns(make_documents(wide_spark, texts))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    labels = [(n, n % 2) for n in range(40)] + [(None, 1), (3, None), (4, 7), (5, 0)]
    classifier = kind.fit(docs, make_df(wide_spark, labels, LABELS_SCHEMA))
    rows = collect_rows(classifier.classify(docs), "text", "score", "label")
    classifier.save(str(tmp_path))
    assert (
        collect_rows(kind.load(str(tmp_path)).classify(docs), "text", "score", "label")
        == rows
    )
    assert len(rows) == 3 * len(texts) and len(set(rows)) == len(texts)
    assert all(0 <= score <= 1 and label == "own" for _, score, label in rows)


@pytest.mark.parametrize(
    ("kind", "labels", "scores"),
    [
        (QualityClassifier, [], [0.0, 1.0]),
        (QualityClassifier, [(1, 0)], [0.0, 0.0]),
        (ToxicityClassifier, [], [0.0, 0.0]),
        (ToxicityClassifier, [(1, 1)], [1.0, 1.0]),
    ],
)
def test_score_is_constant_when_a_class_is_missing(
    spark, tmp_path, kind, labels, scores
):
    docs = make_documents(spark, [None, "some words"])
    empty_docs = make_documents(spark, [])
    kind.fit(
        docs if labels else empty_docs, make_df(spark, labels, LABELS_SCHEMA)
    ).save(str(tmp_path))
    classifier = kind.load(str(tmp_path))
    assert collect_rows(classifier.classify(docs), "score") == list(zip(scores))
    assert classifier.classify(empty_docs).collect() == []


def test_sample_is_bounded_and_weights_preserve_class_proportions(spark):
    labels = [(n, int(n < 10)) for n in range(1000)] + [(0, 0), (5000, 1)]
    docs = make_documents(spark, map(str, range(1000)))
    examples = sample_labelled_examples(
        docs, make_df(spark, labels, LABELS_SCHEMA), F.length("text"), 100
    )
    class_totals = examples.groupBy("label").agg(F.count("*"), F.sum("weight"))
    assert_rows(class_totals, [(0.0, 50, 990.0), (1.0, 9, 9.0)])


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    templates = {
        "cat": "the {} sleeps here",
        "dog": "the {} sleeps here",
        "nine": "add {} plus two",
    }
    docs = make_documents(
        spark, [*(template.format(word) for word, template in templates.items())] * 30
    )
    vectors = WordVectors.learn(docs.coalesce(1), bits=12)
    assert np.array_equal(
        vectors.table, WordVectors.learn(docs.repartition(5), bits=12).table
    )
    cat, dog, nine = vectors.pool(pa.array(templates))[:, :64]
    assert cat @ dog > 0.5 > cat @ nine


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(20_000, 1))
    labels = (rng.random(20_000) < sigmoid(inputs[:, 0])).astype(float)
    layers = np.array([[1.0, -1.0]]), np.zeros(2), np.array([4.0, -4.0]), np.zeros(1)
    overconfident = MLP(np.zeros(1), np.ones(1), *layers)
    calibrated = overconfident.calibrated(inputs, labels, np.ones(20_000))
    assert calibrated.temperature == pytest.approx(4, rel=0.1)
