"""Standalone HTTP fetch jobs that do not use the ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.common.scratch import checkpoint
from linklake.common.storage import exists
from linklake.functions.names import prefixed_key
from linklake.jobs import dataset
from linklake.plans.crawl import crawl_recording
from linklake.plans.visits import visit_pages
from linklake.sources.datasets import read_table, write_table
from linklake.sources.live import LiveWeb
from linklake.sources.transfers import transfer

DOWNLOADS_PREFIX = "downloads"


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each watched page and decode it using the declared charset.

    Returns every watch list row, with either its `html` or an `error`.
    """
    requests = read_table(spark, data_dir, "watch_list").select("watch_id", "url")
    pages = dataset.recorded_web(spark, data_dir).read_pages(requests)
    return pages.select("watch_id", "url", _is_success(), "html", "error")


def log_page_visits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Request each watched page, up to four times if there is no response, and log every attempt.

    The transfer log under `log` is seeded from the dataset, and the host reports can read that
    directory. Page counts are written to a table under `page_counts`. Returns the new attempts.
    """
    workspace = dataset.empty_workspace(spark, root)
    log_dir = workspace.records("log")
    if not exists(f"{log_dir}/transfer_log.parquet/_SUCCESS"):
        write_table(
            read_table(spark, data_dir, "transfer_log"), log_dir, "transfer_log", True
        )
    (max_id,) = (
        read_table(spark, log_dir, "transfer_log").agg(F.max("attempt_id")).first()
    )

    pages = read_table(spark, data_dir, "watch_list")
    web = dataset.recorded_web(spark, data_dir)
    attempts, counts = visit_pages(
        pages, web, dataset.RUN_AT, max_id or 0, wait=lambda _: None
    )
    write_table(attempts, log_dir, "transfer_log", append=True)
    metrics = counts._asdict() | {"run_failed": counts.all_failed}
    summary = spark.range(1, numPartitions=1).select(
        [F.lit(metrics[k]).alias(k) for k in metrics]
    )
    summary.write.parquet(workspace.new_record("page_counts"))
    leading_columns = ["url", "try_no", "attempt_id"]
    return attempts.select(*leading_columns, *attempts.drop(*leading_columns).columns)


def fetch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each distinct scraped URL once, regardless of how many links point to it.

    Returns each URL's HTTP status, with either the body's size and checksum or an `error`.
    """
    requests = checkpoint(_distinct_feed_urls(spark, data_dir))
    results = dataset.recorded_web(spark, data_dir).measure(requests)
    return results.select(
        "url", _is_success(), "http_status", "n_bytes", "sha256", "error"
    )


def fetch_live_throttled(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    web: LiveWeb = LiveWeb(),
) -> DataFrame:
    """Download each scraped URL over the network, throttling requests per host.

    Files are staged under the SHA-256 of their URL, and a rerun with the same `root` retries only
    the failed downloads. Returns the transfer result for each URL.
    """
    path = prefixed_key(DOWNLOADS_PREFIX, F.sha2("url", 256))
    requests = _distinct_feed_urls(spark, data_dir).withColumn("path", path)
    workspace = dataset.empty_workspace(spark, root)
    results = transfer(
        requests, web, "url", workspace.staging, "path", workspace.journal("fetch")
    )
    return results.rows.select(
        "url", _is_success(), "path", "n_bytes", "sha256", "error"
    )


def crawl_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover watch list candidates by crawling links until no new pages are found.

    Returns each crawled page with its link `depth` from a watched page and its link count.
    """
    seeds = read_table(spark, data_dir, "watch_list")
    return crawl_recording(seeds, dataset.recorded_web(spark, data_dir))


def _distinct_feed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_feed").select("url").distinct()


def _is_success() -> Column:
    return F.col("error").isNull().alias("ok")
