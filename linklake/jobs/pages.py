"""Jobs that parse page HTML to preview what an ingestion run would extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.common.scratch import materialize
from linklake.jobs import dataset
from linklake.operators import links
from linklake.operators.ledger import filter_unregistered
from linklake.operators.links import PAGE_ORDER
from linklake.reports import pages
from linklake.sources.datasets import read_table, read_tables


def extract_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the `<a>` elements from captured pages, before any cleaning or filtering.

    Each row has the anchor's position as `link_id`, its raw `href`, and its text as `label`.
    """
    parsed_pages = links.parse_pages(read_table(spark, data_dir, "page_captures"))
    return links.list_anchors(parsed_pages).select(*PAGE_ORDER, "href", "label")


def first_link_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the links that a run with an empty ledger would collect from arbitrary web pages.

    Returns the first in-range link for each name, ordered by page and position.
    """
    discovered_links = links.discover_links(
        read_table(spark, data_dir, "pages"), distinct=False
    )
    first_links = links.get_first_link_per_name(
        discovered_links.where(links.is_in_range())
    )
    return first_links.select(*PAGE_ORDER, "name", "url")


def unregistered_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links that would be downloaded from the captured pages, as a dry run.

    Returns each new name with its selected link and the number of links that share the name.
    """
    captures, ledger = read_tables(spark, data_dir, "page_captures", "file_ledger")
    in_range_links = links.discover_links(captures).where(links.is_in_range())
    return filter_unregistered(
        links.get_first_link_per_name(in_range_links, n_links=F.count("*")), ledger
    )


def captures_to_link_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the captured pages' links in the `link_feed` schema for downstream reports."""
    link_feed = links.as_link_feed(read_table(spark, data_dir, "page_captures"))
    return materialize(link_feed, dataset.new_record(spark, root, "link-feed"))


def page_link_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each capture's anchors by outcome to explain why a page yields few files.

    The outcomes are missing href, blank label, out-of-range position, duplicate name and
    `selected`.
    """
    return pages.link_funnel(read_table(spark, data_dir, "page_captures"))


def collapsed_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find captures that lost most of a page's links, which a run would treat as no new data.

    Returns each degraded capture with its current and previous link counts and the likely `cause`.
    """
    return pages.degraded_captures(read_table(spark, data_dir, "page_captures"))


def url_repair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check normalized URLs against server responses to find sites where normalization fails.

    Returns link, URL and failure counts for each site and href `form`.
    """
    captures = read_table(spark, data_dir, "page_captures")
    return pages.url_repair_outcomes(captures, dataset.recorded_web(spark, data_dir))


def watch_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watch list entries that yield no files, so they can be fixed or removed.

    Returns a `finding` for every entry, with its links and the names first discovered through it.
    """
    watch_list = read_table(spark, data_dir, "watch_list")
    return pages.watch_list_audit(watch_list, dataset.recorded_web(spark, data_dir))
