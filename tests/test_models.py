"""Test that each model roughly matches or outperforms a simple baseline on held-out data."""

import os
from collections import defaultdict
from datetime import datetime, timedelta
from math import inf, log
from statistics import fmean, median

import pytest

from linklake.common.scratch import materialize_counted
from linklake.jobs import models
from linklake.models.archive_links import ArchiveLinkModel
from linklake.models.duration import DurationModel
from linklake.models.failure import FailureModel
from tests.awkward import START
from tests.support import make_df, collect_rows, read_table_rows, write_dataset

REQUESTS_SCHEMA = (
    "step string, host string, name string, url string, failed boolean, "
    "n_bytes bigint, elapsed_ms bigint"
)
UNSEEN_REQUESTS = [
    ("page", None, None, None, None, None, None),
    ("download", "unseen.example", "", "", None, -1, None),
    (
        "download",
        "unseen.example",
        "a.zip",
        "http://unseen.example/a.zip",
        None,
        2**62,
        None,
    ),
]


@pytest.fixture(scope="module")
def history_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def split_requests(data_dir, predicate=lambda row: True, cutoff=models.LOG_CUTOFF):
    rows = {
        row["attempt_id"]: row for row in read_table_rows(data_dir, "transfer_log")
    }.values()
    requests = [
        row for row in rows if row["step"] in ("page", "download") and predicate(row)
    ]
    train_rows = [row for row in requests if row["started_at"].date() < cutoff]
    return train_rows, [row for row in requests if row["started_at"].date() >= cutoff]


def per_host(train_rows, test_rows, get_target, aggregate):
    """Return a baseline prediction per test attempt by aggregating its host's training targets."""
    targets_by_host = defaultdict(list)
    for row in train_rows:
        targets_by_host[row["host"]].append(get_target(row))
    global_baseline = aggregate(map(get_target, train_rows))
    host_baselines = {
        host: aggregate(targets)
        for host, targets in targets_by_host.items()
        if host is not None
    }
    return {
        row["attempt_id"]: host_baselines.get(row["host"], global_baseline)
        for row in test_rows
    }


def get_single_model_path(root):
    [path] = root.glob("models/*/*")
    return str(path)


def test_failure_model(spark, history_dir, tmp_path):
    def is_failure(row):
        return row["error"] is not None

    def brier_score(predictions):
        return fmean(
            (predictions[row["attempt_id"]] - is_failure(row)) ** 2 for row in test_rows
        )

    train_rows, test_rows = split_requests(history_dir)
    scored_rows = collect_rows(
        models.download_failure_model(spark, history_dir, str(tmp_path))
    )

    assert sorted(row[:2] for row in scored_rows) == sorted(
        (r["attempt_id"], is_failure(r)) for r in test_rows
    )
    predictions = {attempt_id: p_fail for attempt_id, _, p_fail in scored_rows}
    assert brier_score(predictions) <= 1.05 * brier_score(
        per_host(train_rows, test_rows, is_failure, fmean)
    )
    loaded_model = FailureModel.load(spark, get_single_model_path(tmp_path))
    assert loaded_model.score(
        make_df(spark, UNSEEN_REQUESTS, REQUESTS_SCHEMA)
    ).count() == len(UNSEEN_REQUESTS)


def test_duration_model(spark, history_dir, tmp_path):
    def mean_abs_log_error(predictions):
        return fmean(
            abs(log(predictions[row["attempt_id"]] / row["elapsed_ms"]))
            for row in test_rows
        )

    train_rows, test_rows = split_requests(
        history_dir, lambda r: r["error"] is None and r["elapsed_ms"]
    )
    scored_df = models.download_time_model(spark, history_dir, str(tmp_path))

    predictions = collect_rows(scored_df, "attempt_id", "predicted_ms")
    assert len(predictions) == len(test_rows)
    baseline = per_host(train_rows, test_rows, lambda row: row["elapsed_ms"], median)
    assert mean_abs_log_error(dict(predictions)) <= 1.05 * mean_abs_log_error(baseline)
    loaded_model = DurationModel.load(spark, get_single_model_path(tmp_path))
    durations = collect_rows(
        loaded_model.score(make_df(spark, UNSEEN_REQUESTS, REQUESTS_SCHEMA)),
        "predicted_ms",
    )
    assert all(0 < duration < inf for (duration,) in durations)


def test_archive_link_classifier(spark, history_dir, tmp_path):
    scored_rows = collect_rows(
        models.archive_link_classifier(spark, history_dir, str(tmp_path))
    )

    accuracy = fmean((p >= 0.5) == is_archive for _, _, is_archive, p in scored_rows)
    baseline = fmean(
        (".zip" in f"{name} {url}".lower()) == is_archive
        for name, url, is_archive, _ in scored_rows
    )
    assert len(scored_rows) > 100 and accuracy >= baseline - 0.03
    loaded_model = ArchiveLinkModel.load(get_single_model_path(tmp_path))
    rescored_df = loaded_model.score(
        make_df(spark, [row[:2] for row in scored_rows], "name string, url string")
    )
    assert [p for (p,) in collect_rows(rescored_df, "p_archive")] == pytest.approx(
        [row[3] for row in scored_rows]
    )


def test_each_edge_case_row_after_cutoff_is_scored_once(large_spark, awkward_dir):
    cutoff = (START + timedelta(days=6)).date()
    _, test_rows = split_requests(awkward_dir, cutoff=cutoff)
    timed_rows = [
        row for row in test_rows if row["error"] is None and row["elapsed_ms"]
    ]
    body_by_url = {
        response["url"]: response["body"] or b""
        for response in read_table_rows(awkward_dir, "web_responses")
        if response["error"] is None
        and response["http_status"] not in (None, *range(400, 600))
    }
    links_by_split = defaultdict(set)
    for link in read_table_rows(awkward_dir, "link_feed"):
        links_by_split[link["scraped_at"].date() >= cutoff].add(
            (link["name"], link["url"])
        )
    expected_by_job = {
        models.download_failure_model: [
            (r["attempt_id"], r["error"] is not None) for r in test_rows
        ],
        models.download_time_model: [
            (row["attempt_id"], row["elapsed_ms"]) for row in timed_rows
        ],
        models.archive_link_classifier: [
            (name, url, body_by_url[url].startswith(b"PK"))
            for name, url in links_by_split[True] - links_by_split[False]
            if url in body_by_url
        ],
    }

    for job, expected_rows in expected_by_job.items():
        scored_rows = collect_rows(job(large_spark, awkward_dir, cutoff=cutoff))
        assert expected_rows and sorted(row[:-1] for row in scored_rows) == sorted(
            expected_rows
        )
        assert all(0 < row[-1] < inf for row in scored_rows)


def test_models_learn_simple_pattern_without_data_leakage(spark, tmp_path):
    """Before the cutoff, the slow host fails 50% of requests and has 10x the latency."""
    train_time = datetime(2023, 10, 1)
    test_time = datetime(2023, 12, 1)

    def make_attempt(attempt_id, host, started_at, elapsed_ms, error=None):
        return (
            attempt_id,
            started_at,
            "download",
            host,
            "a",
            f"http://{host}/a",
            200,
            100,
            elapsed_ms,
            error,
        )

    rows = [make_attempt(n, "quick", train_time, 50) for n in range(200)]
    rows += [
        make_attempt(n, "slow", train_time, 500, "http" if n % 2 else None)
        for n in range(200, 400)
    ]
    rows += [
        make_attempt(400, "quick", test_time, 9999),
        make_attempt(401, "slow", test_time, 1),
    ] * 2
    data_dir = write_dataset(tmp_path, transfer_log=rows)

    failure_probs = collect_rows(
        models.download_failure_model(spark, data_dir), "attempt_id", "p_fail"
    )
    durations = collect_rows(
        models.download_time_model(spark, data_dir), "attempt_id", "predicted_ms"
    )

    assert dict(failure_probs) == pytest.approx({400: 0, 401: 0.5}, abs=0.01)
    assert dict(durations) == pytest.approx({400: 50, 401: 500})


def test_classifier_scores_after_observed_write_in_same_session(spark, tmp_path):
    links_df, _ = materialize_counted(
        make_df(spark, UNSEEN_REQUESTS, REQUESTS_SCHEMA).select("name", "url")
    )
    labelled_df = links_df.selectExpr("*", "name <=> 'a.zip' AS is_archive")
    model = ArchiveLinkModel.train(labelled_df, str(tmp_path / "model"))
    assert len(collect_rows(model.score(links_df))) == len(UNSEEN_REQUESTS)


def test_models_trained_on_empty_data_score_every_row(spark, tmp_path):
    empty_df = make_df(spark, [], REQUESTS_SCHEMA)
    unseen_df = make_df(spark, UNSEEN_REQUESTS, REQUESTS_SCHEMA)
    failure_df = FailureModel.train(empty_df, str(tmp_path / "failure")).score(
        unseen_df
    )
    duration_df = DurationModel.train(empty_df, str(tmp_path / "duration")).score(
        unseen_df
    )
    empty_links_df = empty_df.withColumnRenamed("failed", "is_archive")
    archive_df = ArchiveLinkModel.train(empty_links_df, str(tmp_path / "links")).score(
        unseen_df
    )

    assert [0 <= p <= 1 for (p,) in collect_rows(failure_df, "p_fail")] == [True] * 3
    assert [
        0 < duration < inf for (duration,) in collect_rows(duration_df, "predicted_ms")
    ] == [True] * 3
    assert [0 <= p <= 1 for (p,) in collect_rows(archive_df, "p_archive")] == [True] * 3
