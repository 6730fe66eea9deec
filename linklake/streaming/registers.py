"""Tables maintained by streaming jobs: scraped names, page listings and ledger statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linklake.common.joins import filter_by_keys
from linklake.common.scratch import materialize
from linklake.operators.ledger import get_latest_updates
from linklake.operators.links import SCRAPE_ORDER, parse_pages, with_links
from linklake.schemas import LEDGER_SCHEMA
from linklake.sources.tables import VersionedTable
from linklake.streaming.runner import StreamConfig


def sightings_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of all scraped names, with when and where each was first and last seen."""
    schema = (
        "name string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
        "first_url string, last_url string"
    )
    return VersionedTable(spark, root, schema, ("name",))


def start_sightings(
    links: DataFrame, run: StreamConfig, table: VersionedTable
) -> StreamingQuery:
    """Maintain `sightings_table` from a stream of scraped links."""
    sighting = F.struct("scraped_at", *SCRAPE_ORDER, "url")
    first_and_last = links.groupBy("name").agg(
        F.min(sighting).alias("first"), F.max(sighting).alias("last")
    )
    sightings = first_and_last.select(
        "name",
        F.col("first.scraped_at").alias("first_seen"),
        F.col("last.scraped_at").alias("last_seen"),
        F.col("first.url").alias("first_url"),
        F.col("last.url").alias("last_url"),
    )
    return run.start(sightings, table.upsert, "update")


def listings_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of each page's latest capture and links, including pages with no links."""
    schema = (
        "page_url string, page_id bigint, captured_at timestamp_ntz, "
        "links array<struct<link_id: int, name: string, url: string>>"
    )
    return VersionedTable(spark, root, schema, ("page_url",))


def start_listings(
    captures: DataFrame, run: StreamConfig, table: VersionedTable
) -> StreamingQuery:
    """Maintain `listings_table` from a stream of captures. Failed fetches are ignored.

    Each batch is deduplicated against its pages' stored captures, which have no HTML and win ties.
    Only a page's latest capture so far is parsed, and pages outside the batch aren't shuffled.
    """
    capture = F.struct("page_id", "captured_at", "html")
    is_stored = F.col("html").isNull()

    def merge_batch(batch: DataFrame) -> None:
        stored = (
            table.read_unmerged().drop("links").withColumnRenamed("page_url", "url")
        )
        existing = filter_by_keys(
            stored, materialize(batch.select("url").distinct()), "url"
        )
        newer_captures = (
            batch.unionByName(existing, allowMissingColumns=True)
            .groupBy("url")
            .agg(
                F.max_by(capture, F.struct("captured_at", "page_id", is_stored)).alias(
                    "newest"
                )
            )
            .select("url", "newest.*")
            .where(~is_stored)
        )
        table.upsert(with_links(parse_pages(newer_captures, distinct=False)))

    return run.start(captures.where(F.col("html").isNotNull()), merge_batch)


def explode_listings(listings: DataFrame) -> DataFrame:
    """Explode `listings_table` into one row per link."""
    return listings.select("*", F.inline("links")).select(
        "page_url", "link_id", "page_id", "captured_at", "name", "url"
    )


def sequenced_ledger(ledger: DataFrame, root: str) -> VersionedTable:
    """Return a ledger table tracking each row's `last_seq`, initialized from `ledger` if new."""
    table = VersionedTable(
        ledger.sparkSession, root, f"{LEDGER_SCHEMA}, last_seq bigint", ("id",)
    )
    if not table.version():
        table.replace(ledger.withColumn("last_seq", F.lit(None).cast("bigint")))
    return table


def start_status_merge(
    updates: DataFrame, run: StreamConfig, table: VersionedTable
) -> StreamingQuery:
    """Merge streamed status updates into a `sequenced_ledger`, using the highest `seq` per name."""

    def merge_batch(batch: DataFrame) -> None:
        matched = table.updated_by(get_latest_updates(batch), "name")
        newer_updates = matched.where(
            F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
        )
        table.upsert(newer_updates.withColumn("last_seq", F.col("seq")))

    return run.start(updates, merge_batch)
