"""Expose a workspace's run history as input tables for reports and models.

History is derived from the links and receipts that runs already persist, so it adds no overhead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linklake.common import storage
from linklake.common.joins import lookup
from linklake.common.ordering import add_row_numbers
from linklake.functions.statuses import MISSING, UPLOADED, format_nullable
from linklake.functions.urls import host
from linklake.plans.discover import extract_links_from_visits
from linklake.plans.workspace import Workspace
from linklake.schemas import (
    LINK_FEED_SCHEMA,
    RUN_LINKS_SCHEMA,
    RUN_VISITS_SCHEMA,
    TRANSFER_LOG_SCHEMA,
)
from linklake.sources.datasets import write_table
from linklake.sources.folder import ABSENT
from linklake.sources.transfers import read_receipts
from linklake.sources.web import to_transfer_log_error


def read_download_receipts(workspace: Workspace) -> DataFrame:
    """Read the `name`, `url` and receipt of every download across all runs and retries."""
    journals = workspace.journals("download", "retry")
    return read_receipts(workspace.spark, journals, "name string, url string")


def read_page_receipts(workspace: Workspace) -> DataFrame:
    """Read the `url`, HTTP status, `error` and UTF-8 byte size of every page requested by runs."""
    visits = _read_run_records(workspace, "visits", RUN_VISITS_SCHEMA)
    return visits.selectExpr(
        "page_url AS url", "scraped_at AS started_at", "http_status", "n_bytes", "error"
    )


def transfer_log(workspace: Workspace) -> DataFrame:
    """Build a transfer log of all page requests, downloads and uploads, numbered by start time.

    Downloads have an `http_status` only if they failed with an HTTP error. Uploads have no `host`.
    """
    error = F.col("error")
    pages = read_page_receipts(workspace).withColumns(
        {
            "step": F.lit("page"),
            "host": host(F.col("url")),
            "error": to_transfer_log_error(error),
        }
    )
    downloads = read_download_receipts(workspace).withColumns(
        {
            "step": F.lit("download"),
            "host": host(F.col("url")),
            "http_status": F.regexp_substr(error, F.lit(r"(?<=: HTTP )\d{3}$")).cast(
                "int"
            ),
            "error": to_transfer_log_error(error),
        }
    )
    outcome = F.col("outcome")
    journals = workspace.journals("upload")
    is_missing = (outcome == MISSING) | (error == ABSENT)
    failed = (outcome != UPLOADED) | error.isNotNull()
    uploads = read_receipts(
        workspace.spark, journals, "name string, outcome string"
    ).withColumns(
        {
            "step": F.lit("upload"),
            "error": F.when(is_missing, "not_found").when(failed, "write"),
        }
    )
    # Deduplicate, because a restarted run rewrites the receipts it recovers from the journal.
    transfers = downloads.unionByName(uploads, allowMissingColumns=True)
    attempts = transfers.unionByName(pages, allowMissingColumns=True).distinct()
    numbered = add_row_numbers(
        attempts, ["started_at", "step", "name", "url"], "attempt_id"
    )
    return numbered.select(StructType.fromDDL(TRANSFER_LOG_SCHEMA).names)


def link_feed(workspace: Workspace) -> DataFrame:
    """Build a link feed from all runs, treating each page in each run as one scrape."""
    fetched = extract_links_from_visits(
        _read_run_records(workspace, "visits", RUN_VISITS_SCHEMA)
    )
    links = _read_run_records(workspace, "links", RUN_LINKS_SCHEMA).unionByName(fetched)
    scrape_keys = ["scraped_at", "page_id"]
    scrapes = add_row_numbers(
        links.select(scrape_keys).distinct(), scrape_keys, "scrape_id"
    )
    return (
        lookup(links, scrapes, scrape_keys, "inner")
        .withColumn("site", format_nullable(host(F.col("page_url"))))
        .select(StructType.fromDDL(LINK_FEED_SCHEMA).names)
    )


def export_history(workspace: Workspace, data_dir: str) -> None:
    """Export the ledger, link feed and transfer log as a new dataset for downstream jobs."""
    write_table(workspace.ledger.read(), data_dir, "file_ledger")
    write_table(link_feed(workspace), data_dir, "link_feed")
    write_table(transfer_log(workspace), data_dir, "transfer_log")


def _read_run_records(workspace: Workspace, kind: str, schema: str) -> DataFrame:
    reader = workspace.spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*filter(storage.exists, [workspace.records(kind)]))
