"""Streaming jobs, backfilled from a dataset's tables. Each returns the table it maintains."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.common.storage import build_uri
from linklake.jobs import dataset
from linklake.sources.datasets import read_table
from linklake.streaming import ingest, monitors, registers
from linklake.streaming.runner import replay


def incremental_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run end-to-end ingestion on each micro-batch of captured pages and return the final ledger.

    The ledger records every name, so restarts and duplicate pages don't trigger repeat downloads.
    """
    workspace = dataset.open_workspace(spark, data_dir, root, staging=True)
    recorded_web = dataset.recorded_web(spark, data_dir)
    start_query = partial(
        ingest.start_ingest,
        workspace=workspace,
        web=recorded_web,
        options=dataset.OPTIONS,
    )
    captures = read_table(spark, data_dir, "page_captures")
    replay(
        captures,
        F.col("page_id"),
        _stream_folder(spark, workspace.root, "ingest"),
        start_query,
    )
    return workspace.ledger.read()


def stream_publish_arrivals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish each staged file in the micro-batch in which it arrives, to reduce latency.

    Returns one receipt for each staged ledger row whose file arrived.
    """
    workspace = dataset.empty_workspace(spark, root)
    folder = _stream_folder(spark, workspace.root, "arrivals")
    receipts = ingest.receipts_table(spark, build_uri(folder, "receipts"))
    ledger = read_table(spark, data_dir, "file_ledger")
    start_query = partial(
        ingest.start_publish_arrivals,
        ledger=ledger,
        lake=workspace.lake,
        receipts=receipts,
    )
    arrival_micros = F.unix_micros(F.col("modified_at").cast("timestamp"))
    replay(
        read_table(spark, data_dir, "staging_files"),
        arrival_micros,
        folder,
        start_query,
    )
    return receipts.read()


def stream_first_seen(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track the first-seen and last-seen timestamp and URL for each name.

    Late-arriving links still update the table.
    """
    folder = _stream_folder(spark, root, "sightings")
    table = registers.sightings_table(spark, build_uri(folder, "table"))
    start_query = partial(registers.start_sightings, table=table)
    replay(
        read_table(spark, data_dir, "link_feed"),
        F.col("scrape_id"),
        folder,
        start_query,
    )
    return table.read()


def stream_current_listings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a live view of the links in each page's latest capture.

    Failed fetches and captures that arrive after a newer one are ignored.
    """
    folder = _stream_folder(spark, root, "listings")
    table = registers.listings_table(spark, build_uri(folder, "table"))
    start_query = partial(registers.start_listings, table=table)
    replay(
        read_table(spark, data_dir, "page_captures"),
        F.col("page_id"),
        folder,
        start_query,
    )
    return registers.explode_listings(table.read())


def stream_status_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge each micro-batch of status updates into the ledger and return the result.

    Each row stores the `last_seq` applied to it, so a stale or duplicate update can't overwrite a
    newer one.
    """
    folder = _stream_folder(spark, root, "statuses")
    ledger = read_table(spark, data_dir, "file_ledger")
    table = registers.sequenced_ledger(ledger, build_uri(folder, "ledger"))
    start_query = partial(registers.start_status_merge, table=table)
    replay(
        read_table(spark, data_dir, "status_updates"), F.col("seq"), folder, start_query
    )
    return table.read()


def stream_transfer_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain hourly metrics per transfer type for a live dashboard.

    Each attempt is counted once, in the hour it started, regardless of when it is logged.
    """
    folder = _stream_folder(spark, root, "hourly")
    table = monitors.hourly_table(spark, build_uri(folder, "table"))
    counted_attempts = monitors.attempts_table(spark, build_uri(folder, "attempts"))
    start_query = partial(monitors.start_hourly, table=table, counted=counted_attempts)
    replay(
        read_table(spark, data_dir, "transfer_log"),
        F.col("attempt_id"),
        folder,
        start_query,
    )
    return table.read()


def stream_publish_lag(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure the lag between each file's download and its upload.

    Returns every successful download. `upload_id` is null if the file wasn't published within 24
    hours.
    """
    folder = _stream_folder(spark, root, "publish-lag")
    matches = monitors.matches_table(spark, build_uri(folder, "matches"))
    uploads = monitors.uploads_table(spark, build_uri(folder, "uploads"))
    start_query = partial(monitors.start_publish_lag, matches=matches, uploads=uploads)
    replay(
        read_table(spark, data_dir, "transfer_log"),
        F.col("attempt_id"),
        folder,
        start_query,
    )
    return matches.read()


def _stream_folder(spark: SparkSession, root: str | None, stream: str) -> str:
    return build_uri(dataset.job_folder(spark, root), "streams", stream)
