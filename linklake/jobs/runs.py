"""Ingestion jobs: end-to-end runs and the individual discover, stage and publish steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.common.scratch import materialize
from linklake.functions.names import lake_key
from linklake.jobs import dataset
from linklake.operators import links
from linklake.plans import discover, history, ingest, publish, stage
from linklake.plans.workspace import Workspace
from linklake.reports.hosts import failure_summary
from linklake.schemas import LEDGER_COLUMNS
from linklake.sources.datasets import read_table


def ingest_watch_list(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the daily ingestion: fetch the watch list pages and load every new file into the lake.

    Also publishes files left staged by earlier runs. Returns the updated ledger, in which each
    file's status is `uploaded`, `missing` or `error`.
    """
    workspace = dataset.open_workspace(spark, data_dir, root, staging=True)
    watch_list = read_table(spark, data_dir, "watch_list")
    recorded_web = dataset.recorded_web(spark, data_dir)
    ingest.ingest_watch_list(workspace, watch_list, recorded_web, dataset.OPTIONS)
    return workspace.ledger.read()


def ingest_captures(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run ingestion on browser-rendered page captures, for sites that require JavaScript.

    Returns the size and digest of every lake object, read back after the run, and whether it was
    `written` by this run.
    """
    workspace = dataset.open_workspace(spark, data_dir, root, staging=True, lake=True)
    uploads = _ingest_captures(spark, data_dir, workspace).published.names.where(
        "uploaded > 0"
    )
    lake_keys = (
        read_table(spark, data_dir, "lake_objects")
        .select("lake_path", F.lit(False).alias("written"))
        .union(
            uploads.select(lake_key(F.col("name"), workspace.key_prefix), F.lit(True))
        )
        .groupBy("lake_path")
        .agg(F.bool_or("written").alias("written"))
    )
    lake_objects = workspace.lake.scan(lake_keys, "lake_path")
    return lake_objects.select("lake_path", "n_bytes", "sha256", "written")


def run_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the captured pages and write a single row of run metrics for monitoring.

    `discovered` counts all links on the pages, `downloaded` the new files fetched, and `uploaded`
    the staged rows published to the lake, including those from earlier runs.
    """
    workspace = dataset.open_workspace(spark, data_dir, root, staging=True)
    counts = _ingest_captures(spark, data_dir, workspace).counts()
    columns = [
        F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
    ]
    counts_df = spark.range(1, numPartitions=1).select(columns)
    return materialize(counts_df, workspace.new_record("counts"))


def ingest_daily_runs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill historical scraped links, producing the same ledger as one run per day.

    Returns the number of links discovered, registered, downloaded and uploaded per `run_date`.
    """
    workspace = dataset.open_workspace(spark, data_dir, root, staging=True)
    link_feed = read_table(spark, data_dir, "link_feed")
    recorded_web = dataset.recorded_web(spark, data_dir)
    return ingest.ingest_by_day(workspace, link_feed, recorded_web, dataset.OPTIONS)


def discover_links(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse the captured pages and save their links for staging (step 1).

    Each link has its position on the page, its trimmed label as `name`, and the `url` to request.
    """
    discovered_links = links.discover_links(
        read_table(spark, data_dir, "page_captures")
    )
    saved_links, _ = discover.save_links(
        discovered_links, dataset.new_record(spark, root, "discovered")
    )
    return saved_links


def stage_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Download one file for each new scraped name and register it in the ledger (step 2).

    Returns the inserted ledger rows, with the size and digest of each downloaded file.
    """
    staging_result = _stage_link_feed(
        spark, data_dir, dataset.open_workspace(spark, data_dir, root)
    )
    return staging_result.rows.select(*LEDGER_COLUMNS, "n_bytes", "sha256")


def download_failures(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage the scraped links and report failure causes, which the ledger's `error` status omits.

    Returns the number of failed files per host and cause, with the first one as an example.
    """
    workspace = dataset.open_workspace(spark, data_dir, root)
    _stage_link_feed(spark, data_dir, workspace)
    return failure_summary(history.read_download_receipts(workspace))


def publish_staged(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Copy every file with ledger status `staged` to its key in the lake (step 3).

    Returns the updated ledger. Files no longer in the staging area are marked `missing`.
    """
    workspace = dataset.open_workspace(spark, data_dir, root, staging=True)
    publish.publish_backlog(workspace)
    return workspace.ledger.read()


def publish_by_prefix(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish staged files by name prefix, in the order given by `publish_rules`.

    Each file is published by the first matching rule, and unmatched files stay staged. Returns
    the number of rows each rule selected and their outcomes.
    """
    workspace = dataset.open_workspace(spark, data_dir, root, staging=True)
    return publish.publish_by_rules(
        workspace, read_table(spark, data_dir, "publish_rules")
    )


def publish_valid_archives(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate each staged `.zip` by extracting it, and publish only the valid archives.

    Invalid archives are recorded in a quarantine table. Returns each row's `verdict` and, for
    valid archives, the number and size of their members.
    """
    workspace = dataset.open_workspace(spark, data_dir, root, staging=True)
    return publish.publish_valid_archives(workspace)


def _ingest_captures(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> ingest.RunReport:
    captures = read_table(spark, data_dir, "page_captures")
    recorded_web = dataset.recorded_web(spark, data_dir)
    return ingest.ingest_pages(workspace, captures, recorded_web, dataset.OPTIONS)


def _stage_link_feed(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> stage.StagingResult:
    return stage.stage_links(
        workspace,
        dataset.selected_links(spark, data_dir),
        dataset.recorded_web(spark, data_dir),
        order=links.SCRAPE_ORDER,
        run_at=dataset.RUN_AT,
    )
