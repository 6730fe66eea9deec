"""Model backtests. Each trains and saves a model on rows before `cutoff` and scores the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.functions.times import timestamp_ntz_literal
from linklake.jobs import dataset
from linklake.models.archive_links import ArchiveLinkModel, build_labelled_links
from linklake.models.duration import DurationModel
from linklake.models.failure import FailureModel
from linklake.reports.hosts import logged_requests
from linklake.sources.datasets import read_table

LOG_CUTOFF = date(2023, 11, 1)
LINKS_CUTOFF = date(2024, 1, 1)


def download_failure_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = LOG_CUTOFF,
) -> DataFrame:
    """Predict request failures from the host and URL to anticipate retries.

    Returns each held-out attempt with its actual outcome and the predicted `p_fail`.
    """
    failed = F.col("error").isNotNull().alias("failed")
    train_df, test_df = (
        logged_requests(split_df, "step", "host", "name", "url", failed)
        for split_df in _split_by_time(
            read_table(spark, data_dir, "transfer_log"), "started_at", cutoff
        )
    )
    model = FailureModel.train(train_df, _model_path(spark, root, "failure"))
    return model.score(test_df).select("attempt_id", "failed", "p_fail")


def download_time_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = LOG_CUTOFF,
) -> DataFrame:
    """Predict request duration from host and size to check that a run fits its batch window.

    Returns each held-out attempt with its actual and predicted duration.
    """
    transfer_log = read_table(spark, data_dir, "transfer_log")
    timed_attempts = transfer_log.where(
        F.col("error").isNull() & (F.col("elapsed_ms") > 0)
    )
    train_df, test_df = (
        logged_requests(split_df, "host", "n_bytes", "elapsed_ms")
        for split_df in _split_by_time(timed_attempts, "started_at", cutoff)
    )
    model = DurationModel.train(train_df, _model_path(spark, root, "duration"))
    return model.score(test_df).select("attempt_id", "elapsed_ms", "predicted_ms")


def archive_link_classifier(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = LINKS_CUTOFF,
) -> DataFrame:
    """Predict from a link alone whether it points to a ZIP file, to skip navigation pages.

    Returns each held-out (name, URL) pair with its true label and the predicted `p_archive`.
    """
    link_feed = read_table(spark, data_dir, "link_feed")
    labelled_links = build_labelled_links(
        link_feed, dataset.recorded_web(spark, data_dir)
    )
    train_df, test_df = _split_by_time(labelled_links, "first_seen", cutoff)
    model = ArchiveLinkModel.train(train_df, _model_path(spark, root, "archive-links"))
    return model.score(test_df).select("name", "url", "is_archive", "p_archive")


def _split_by_time(
    rows: DataFrame, time_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col(time_col) < timestamp_ntz_literal(cutoff)
    return rows.where(is_before_cutoff), rows.where(~is_before_cutoff)


def _model_path(spark: SparkSession, root: str | None, model: str) -> str:
    return dataset.new_record(spark, root, f"models/{model}")
