"""Jobs that update and report on the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.common.scratch import materialize
from linklake.jobs import dataset
from linklake.operators.ledger import apply_updates, backlog, match_rules
from linklake.operators.links import SCRAPE_ORDER, discover_links, is_in_range
from linklake.plans.stage import register_links
from linklake.plans.upkeep import merge_duplicates
from linklake.reports import audits, statuses
from linklake.schemas import LEDGER_COLUMNS
from linklake.sources.datasets import read_table, read_tables


def ledger_bootstrap(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create a ledger from scratch and register the file names found on the captured pages.

    IDs start at 1 and no files are downloaded. Returns the ledger as read back from storage.
    """
    workspace = dataset.empty_workspace(spark, root)
    workspace.ledger.create()
    links = discover_links(read_table(spark, data_dir, "page_captures"), distinct=False)
    register_links(workspace, links.where(is_in_range()), run_at=dataset.RUN_AT)
    # Every subsequent run starts with this call, which must leave an existing ledger unchanged.
    workspace.ledger.create()
    return workspace.ledger.read()


def register_new(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert new scraped file names into the ledger without downloading the files.

    New IDs continue from the current maximum, in link order. Returns the full ledger, with
    `is_new` flagging the inserted rows.
    """
    workspace = dataset.open_workspace(spark, data_dir, root)
    existing_rows = workspace.ledger.read().withColumn("is_new", F.lit(False))
    links = dataset.selected_links(spark, data_dir)
    new_rows = register_links(
        workspace, links, order=SCRAPE_ORDER, run_at=dataset.RUN_AT
    )
    return existing_rows.union(new_rows.select(*LEDGER_COLUMNS, F.lit(True)))


def status_update(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply `status_updates` to the ledger atomically and return the updated ledger.

    For each name, the update with the highest `seq` sets the status and lake path of all its rows.
    """
    store = dataset.empty_workspace(spark, root).ledger
    ledger = (
        store.read() if store.version() else read_table(spark, data_dir, "file_ledger")
    )
    store.replace(apply_updates(ledger, read_table(spark, data_dir, "status_updates")))
    return store.read()


def ledger_dedup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the ledger by name, merging the duplicates that concurrent runs create.

    The merged row combines the earliest occurrence with the most advanced status. Returns the new
    ledger; the replaced rows are archived in a separate table.
    """
    return merge_duplicates(dataset.open_workspace(spark, data_dir, root))


def prefix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what the publish rules match, since `%` and `_` in a prefix are wildcards.

    Returns each staged row once for every rule that matches its name.
    """
    ledger, rules = read_tables(spark, data_dir, "file_ledger", "publish_rules")
    return match_rules(backlog(ledger), rules).select(
        "rule_id", "id", "name", "staging_path"
    )


def outcome_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the transfer log to find rows that missed an update.

    Returns the rows that don't match the outcome of the latest transfer for their name, or that
    have no logged transfer.
    """
    return statuses.outcome_mismatches(
        *read_tables(spark, data_dir, "transfer_log", "file_ledger")
    )


def status_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each name's status history as an SCD Type 2 table for point-in-time queries.

    Each `version` is valid from `valid_from` to `valid_to`, which is null for the current version.
    """
    ledger, updates = read_tables(spark, data_dir, "file_ledger", "status_updates")
    history = statuses.status_history(ledger, updates)
    return materialize(history, dataset.new_record(spark, root, "history"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between each pair of statuses.

    Runs only transition files out of `staged`, so a transition that isn't `allowed` indicates a
    repair, a manual edit or an error.
    """
    ledger, updates = read_tables(spark, data_dir, "file_ledger", "status_updates")
    return statuses.status_transitions(ledger, updates)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the backlog of pending and failed files over the date range of the status updates.

    Returns the file count and the age in days of the oldest file, by day and status.
    """
    return statuses.daily_backlog(
        *read_tables(spark, data_dir, "file_ledger", "status_updates")
    )


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the ledger for duplicate or unsafe names, unknown statuses and inconsistent paths.

    Returns one row per ledger row and violated `rule`, so the result is empty for a valid ledger.
    """
    return audits.ledger_audit(read_table(spark, data_dir, "file_ledger"))


def ledger_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up row counts, name counts and lake bytes by host and status.

    Subtotal and grand total rows have `*` in the rolled-up columns.
    """
    ledger = read_table(spark, data_dir, "file_ledger")
    return audits.ledger_rollup(ledger, dataset.lake_inventory(spark, data_dir))
