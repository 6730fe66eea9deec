"""Jobs that export to the lake and report on the contents of the lake and the staging area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.common.scratch import checkpoint, materialize
from linklake.common.storage import build_uri
from linklake.jobs import dataset
from linklake.operators.archives import inspect_packed_archives, list_members
from linklake.reports import audits, markets, revisions
from linklake.schemas import LEDGER_SCHEMA
from linklake.sources.csv import export_csv, export_csv_object, read_csv, read_records
from linklake.sources.datasets import read_table, read_tables
from linklake.sources.packed import PackedStore

ROWS_EXPORT_KEY = "exports/rows"
LEDGER_EXPORT_KEY = "exports/ledger.csv"


def csv_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write `export_rows` to the lake as CSV part files, overwriting any previous export.

    Returns the raw text of each `record` as read back from the files, including its quoting.
    """
    lake = dataset.empty_workspace(spark, root).lake
    lake.create()
    export_csv(read_table(spark, data_dir, "export_rows"), lake, ROWS_EXPORT_KEY)
    record_id = F.substring_index("record", ",", 1).cast("bigint").alias("id")
    return read_records(spark, build_uri(lake.root, ROWS_EXPORT_KEY)).select(
        record_id, "record"
    )


def ledger_csv_object(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the ledger as the single file `exports/ledger.csv`, for tools that can't read folders.

    Returns the rows parsed back from it. CSV can't tell an empty string from null, so both come
    back as null.
    """
    lake = dataset.empty_workspace(spark, root).lake
    export_csv_object(
        read_table(spark, data_dir, "file_ledger"), lake, LEDGER_EXPORT_KEY
    )
    return read_csv(spark, build_uri(lake.root, LEDGER_EXPORT_KEY), LEDGER_SCHEMA)


def staged_file_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate the ledger's staging paths against storage by opening each file.

    Returns each row's `state` (`present`, `absent`, `unreadable` or `no_path`), plus the size and
    checksum of present files. Entries that can't be unpacked to files are read from the table.
    """
    staging = dataset.empty_workspace(spark, root).staging
    files = read_table(spark, data_dir, "staging_files").select(
        "staging_path", "content"
    )
    if staging.unpack(files, "staging_path"):
        staging = PackedStore(staging.root, files)
    paths = read_table(spark, data_dir, "file_ledger").select("id", "staging_path")
    return staging.scan(paths, "staging_path")


def staging_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staging inventory with the ledger as a check before publishing.

    A path referenced by staged rows is `ready` or `missing`. Any other file is either `leftover`
    from a completed row or an `orphan`.
    """
    ledger = read_table(spark, data_dir, "file_ledger")
    return audits.staging_reconcile(ledger, dataset.staging_inventory(spark, data_dir))


def staging_cleanup_plan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List the staged files that are safe to delete because the lake has identical content.

    Nothing is deleted. Publishing only copies files, so the staging area grows until this plan is
    applied. Returns a `decision` for every file.
    """
    plan = checkpoint(
        audits.staging_cleanup_plan(
            dataset.staging_inventory(spark, data_dir),
            read_table(spark, data_dir, "file_ledger"),
            dataset.lake_inventory(spark, data_dir),
        )
    )
    removable_files = plan.where(F.col("decision") == "remove").drop("decision")
    removable_files.write.parquet(dataset.new_record(spark, root, "removable"))
    return plan


def lake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger's uploads with the lake objects and the staged source files.

    Returns a `finding` for every key in the ledger or the lake: `verified`, `differs`,
    `unverified`, `lost` or `orphan`.
    """
    return audits.lake_audit(
        read_table(spark, data_dir, "file_ledger"),
        dataset.lake_inventory(spark, data_dir),
        dataset.staging_inventory(spark, data_dir),
    )


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the storage wasted by identical files published under different names.

    Returns every object that has a duplicate, with the oldest in its group as `original_path`.
    """
    return audits.duplicate_objects(dataset.lake_inventory(spark, data_dir))


def mislabelled_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose content doesn't match their extension, such as HTML saved as `.zip`.

    Sites serve notice pages with a successful HTTP status, so ingestion accepts them. Returns the
    expected (`promised`) and detected (`found`) file types.
    """
    return audits.mislabelled_objects(read_table(spark, data_dir, "lake_objects"))


def archive_members(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write an index of the lake's ZIP members, so consumers don't have to open every archive.

    Returns each member's name, size and checksum. Archives with any corruption are skipped in full.
    """
    objects = read_table(spark, data_dir, "lake_objects").select("lake_path", "content")
    members = list_members(inspect_packed_archives(objects), "lake_path")
    return materialize(members, dataset.new_record(spark, root, "catalogue"))


def archive_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the lake's archives against their sources to find lines a refresh would add or remove.

    Returns each changed `record` of a `.csv` member, with its count in the current archive
    (`n_old`) and in the new source version (`n_new`). A corrupt version is treated as empty.
    """
    ledger, objects = read_tables(spark, data_dir, "file_ledger", "lake_objects")
    return revisions.archive_revisions(
        ledger, objects, dataset.recorded_web(spark, data_dir)
    )


def archive_shipments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse the trade files in the lake's archives and write them to a shipments table.

    Each row includes its source archive, member and line for lineage.
    """
    shipments = markets.parse_shipments(read_table(spark, data_dir, "lake_objects"))
    return materialize(shipments, dataset.new_record(spark, root, "shipments"))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lake's shipments by tariff chapter: volume, price and port concentration."""
    return markets.market_segments(
        markets.parse_shipments(read_table(spark, data_dir, "lake_objects"))
    )
