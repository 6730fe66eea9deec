"""Streaming jobs that ingest incoming pages and publish incoming files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linklake.common.joins import lookup, lookup_content, filter_by_keys
from linklake.common.scratch import materialize
from linklake.functions.content import byte_length, sha256
from linklake.functions.names import KEY_PREFIX, is_safe_name, lake_key
from linklake.functions.statuses import ERROR, UPLOADED
from linklake.operators.ledger import backlog
from linklake.plans.ingest import RunOptions, ingest_pages
from linklake.plans.workspace import Workspace
from linklake.sources.files import FileStore
from linklake.sources.tables import VersionedTable
from linklake.sources.transfers import ContentColumnSource, transfer
from linklake.sources.web import WebSource
from linklake.streaming.runner import StreamConfig


def start_ingest(
    pages: DataFrame,
    run: StreamConfig,
    workspace: Workspace,
    web: WebSource,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Run the full ingest pipeline on each micro-batch of pages.

    The ledger is the stream's only state, so a redelivered page triggers no transfer. Across
    batches, a name's first link is determined by arrival order.
    """
    workspace.create()
    return run.start(pages, lambda batch: ingest_pages(workspace, batch, web, options))


def receipts_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of `start_publish_arrivals` results, keyed by ledger row id."""
    schema = "id bigint, name string, status string, lake_path string, n_bytes bigint, sha256 string"
    return VersionedTable(spark, root, schema, ("id",))


def start_publish_arrivals(
    files: DataFrame,
    run: StreamConfig,
    ledger: DataFrame,
    lake: FileStore,
    receipts: VersionedTable,
    key_prefix: str = KEY_PREFIX,
) -> StreamingQuery:
    """Publish streamed files (`staging_path`, `content`) that match staged ledger rows.

    Files with no matching staged row are skipped. When several files share a name, the lake keeps
    the one with the highest ledger id, regardless of arrival order. The ledger is read once, at
    startup, and is not modified.
    """
    pending = materialize(backlog(ledger).select("id", "name", "staging_path"))
    name, content = F.col("name"), F.col("content")
    key = F.when(is_safe_name(name) & F.isnotnull("sha256"), lake_key(name, key_prefix))

    def publish_batch(batch: DataFrame) -> None:
        stat_columns = byte_length(content).alias("n_bytes"), sha256(content).alias(
            "sha256"
        )
        file_stats = batch.select("staging_path", *stat_columns).dropDuplicates(
            ["staging_path"]
        )
        matched = lookup(pending, file_stats, "staging_path", "inner")
        keyed = materialize(matched.withColumn("key", key))
        uploads = materialize(
            _get_latest_files(keyed.where("key IS NOT NULL"), receipts.read_unmerged())
        )
        uploads = lookup_content(
            uploads, batch.select("staging_path", content), "staging_path", "inner"
        )
        results = transfer(
            uploads, ContentColumnSource(), "staging_path", lake, "key"
        ).rows
        failures = results.groupBy("name").agg(F.max("error").alias("error"))

        is_uploaded = F.isnotnull("key") & F.isnull("error")
        column_map = {"lake_path": "key", "n_bytes": "n_bytes", "sha256": "sha256"}
        receipts.upsert(
            lookup(keyed, failures, "name")
            .withColumn("status", F.when(is_uploaded, UPLOADED).otherwise(ERROR))
            .withColumns(
                {col: F.when(is_uploaded, F.col(column_map[col])) for col in column_map}
            )
        )

    lake.create()
    return run.start(files, publish_batch)


def _get_latest_files(incoming: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the file with the highest id per name, unless a higher id is already uploaded."""
    uploaded = receipts.where(F.col("status") == UPLOADED).select("id", "name")
    existing = filter_by_keys(uploaded, incoming.select("name").distinct(), "name")
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy("name")
        .agg(F.max(F.struct("id", "staging_path", "key")).alias("last"))
        .select("name", "last.staging_path", "last.key")
        .where("key IS NOT NULL")
    )
