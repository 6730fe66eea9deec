"""Jobs that run a single ingestion step in isolation to show its effect on a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.functions import names
from linklake.functions.statuses import UPLOADED, status_from_attempt
from linklake.functions.urls import classify_href
from linklake.jobs import dataset
from linklake.operators import ledger, links
from linklake.operators.links import PAGE_ORDER, SCRAPE_ORDER
from linklake.plans.publish import publish_backlog
from linklake.sources.datasets import read_table
from linklake.sources.transfers import ContentColumnSource, transfer


def clean_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anchor's raw label and the trimmed name derived from it."""
    anchors = links.list_anchors(_parsed_captures(spark, data_dir))
    return anchors.select(
        *PAGE_ORDER, "label", names.clean_label(F.col("label")).alias("name")
    )


def valid_link_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the anchors that have both an href and a name."""
    anchors = links.list_anchors(_parsed_captures(spark, data_dir))
    return links.filter_links(anchors).select(*PAGE_ORDER, "name", "href")


def normalize_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's raw href, its form, and the normalized URL."""
    page_links = links.list_links(_parsed_captures(spark, data_dir))
    return page_links.select(
        *PAGE_ORDER, "href", classify_href(F.col("href")).alias("form"), "url"
    )


def id_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the scraped links whose position is within the collected range."""
    return dataset.selected_links(spark, data_dir).select(*SCRAPE_ORDER, "name", "url")


def first_wins_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the selected links by name, keeping the first in scrape order."""
    return links.get_first_link_per_name(
        dataset.selected_links(spark, data_dir), SCRAPE_ORDER
    )


def serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unregistered names the sequential IDs that they would get in the ledger."""
    ledger_df = read_table(spark, data_dir, "file_ledger")
    candidates, (max_id,) = (
        dataset.selected_links(spark, data_dir),
        ledger_df.agg(F.max("id")).first(),
    )
    new_links = ledger.assign_new_link_ids(
        candidates, ledger_df, max_id or 0, SCRAPE_ORDER
    )
    return new_links.select("id", "name", *SCRAPE_ORDER)


def ledger_row_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an initial ledger row with default values from each name's first link."""
    ledger_rows = ledger.with_ledger_defaults(
        first_wins_dedup(spark, data_dir), dataset.RUN_AT
    )
    return ledger_rows.drop(*SCRAPE_ORDER)


def staging_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging path for each distinct scraped name, or null if the name is unsafe."""
    scraped_names = read_table(spark, data_dir, "link_feed").select("name").distinct()
    return scraped_names.withColumn("staging_path", names.staging_path(F.col("name")))


def staging_write(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the staged files' content to a staging area and return a receipt for each."""
    files = read_table(spark, data_dir, "staging_files").select(
        "staging_path", "content"
    )
    staging = dataset.empty_workspace(spark, root).staging
    receipts = transfer(
        files, ContentColumnSource(), "staging_path", staging, "staging_path"
    )
    return receipts.rows.select("staging_path", "n_bytes", "sha256", "error")


def ledger_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read a workspace's stored ledger."""
    return dataset.open_workspace(spark, data_dir, root).ledger.read()


def status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ledger rows in the publish backlog."""
    return ledger.backlog(read_table(spark, data_dir, "file_ledger"))


def lake_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target lake key for each backlog row, or null if the name is unsafe."""
    name = F.col("name")
    lake_path = F.when(names.is_safe_name(name), names.lake_key(name)).alias(
        "lake_path"
    )
    return status_filter(spark, data_dir).select("id", "name", lake_path)


def lake_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Copy the backlog to the lake and return the size and digest of each object written."""
    workspace = dataset.open_workspace(spark, data_dir, root, staging=True)
    uploads = publish_backlog(workspace).names.where(F.col("uploaded") > 0)
    return uploads.select("name", "staging_path", "n_bytes", "sha256")


def outcome_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the resulting status and lake path for each logged download and upload."""
    transfer_log = read_table(spark, data_dir, "transfer_log")
    lake_path = F.when(F.col("status") == UPLOADED, names.lake_key(F.col("name")))
    return (
        transfer_log.where(F.col("step").isin("download", "upload"))
        .select(
            "attempt_id",
            "name",
            status_from_attempt(F.col("step"), F.col("error")).alias("status"),
        )
        .distinct()
        .withColumn("lake_path", lake_path)
    )


def _parsed_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.parse_pages(read_table(spark, data_dir, "page_captures"))
