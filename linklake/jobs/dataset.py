"""Initialize workspaces and job inputs so that runs can resume from a dataset's state."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linklake.common.scratch import new_scratch_path
from linklake.common.storage import build_uri
from linklake.operators.links import is_in_range
from linklake.plans.ingest import RunOptions
from linklake.plans.workspace import Workspace
from linklake.reports.audits import build_inventory
from linklake.sources.datasets import read_table
from linklake.sources.packed import PackedStore
from linklake.sources.web import RecordedWeb

# Dataset runs register files with a fixed timestamp so that their results are reproducible.
RUN_AT = datetime(2024, 2, 1)
OPTIONS = RunOptions(run_at=RUN_AT)


def job_folder(spark: SparkSession, root: str | None) -> str:
    """Return the job's output directory: `root` if given, otherwise a new one on shared storage."""
    return build_uri(root) if root else new_scratch_path(spark, "job")


def empty_workspace(spark: SparkSession, root: str | None) -> Workspace:
    """Return the workspace at `root` without seeding it with data."""
    return Workspace.at(spark, job_folder(spark, root))


def new_record(spark: SparkSession, root: str | None, artifact_type: str) -> str:
    """Return a unique path under `root` for a job's output table or model."""
    return empty_workspace(spark, root).new_record(artifact_type)


def open_workspace(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    *,
    staging: bool = False,
    lake: bool = False,
) -> Workspace:
    """Open the workspace at `root`, optionally seeding `staging` and `lake` from the dataset.

    A new workspace is initialized with the dataset's ledger. An existing ledger is preserved, so
    jobs that share a `root` build on each other's results.
    """
    workspace = empty_workspace(spark, root)
    if not workspace.ledger.version():
        workspace.ledger.replace(read_table(spark, data_dir, "file_ledger"))
    if staging:
        workspace = with_staged_files(workspace, data_dir)
    if lake:
        workspace = replace(workspace, lake=open_lake(spark, data_dir, workspace.root))
    return workspace


def with_staged_files(workspace: Workspace, data_dir: str) -> Workspace:
    """Return a copy of the workspace whose staging area is seeded with the dataset's files."""
    files = read_table(workspace.spark, data_dir, "staging_files").select(
        "staging_path", "content"
    )
    return replace(workspace, staging=PackedStore(workspace.staging.root, files))


def open_lake(spark: SparkSession, data_dir: str, root: str | None) -> PackedStore:
    """Open the lake of the workspace at `root`, seeded with the dataset's objects."""
    objects = read_table(spark, data_dir, "lake_objects").select("lake_path", "content")
    return PackedStore(empty_workspace(spark, root).lake.root, objects)


def recorded_web(spark: SparkSession, data_dir: str) -> RecordedWeb:
    """Return a web source that replays the dataset's recorded HTTP responses."""
    return RecordedWeb(read_table(spark, data_dir, "web_responses"))


def selected_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped links whose position is within the ingestion range."""
    return read_table(spark, data_dir, "link_feed").where(is_in_range())


def staging_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and checksum of each staged file."""
    return build_inventory(read_table(spark, data_dir, "staging_files"))


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and checksum of each lake object."""
    return build_inventory(read_table(spark, data_dir, "lake_objects"))
