"""Name and URL analysis jobs that measure the impact of identifying files by link label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.common.bloom import BloomFilterTable
from linklake.common.scratch import materialize
from linklake.jobs import dataset
from linklake.operators import links
from linklake.operators.ledger import with_ledger_id
from linklake.operators.links import SCRAPE_ORDER
from linklake.reports import estimates, identity
from linklake.sources.datasets import read_table, read_tables


def known_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each scraped link's name in the ledger, adding a `known` flag and the ledger ID.

    Status is ignored: a name whose download failed is still known, and runs skip it.
    """
    link_feed, ledger = read_tables(spark, data_dir, "link_feed", "file_ledger")
    scraped_links = link_feed.select(*SCRAPE_ORDER, "name")
    return with_ledger_id(scraped_links, ledger, keys_like=link_feed, distinct=True)


def known_name_prefilter(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the ledger's names and probe it with each scraped name.

    At 12 bits per name, the filter is much cheaper to join than the ledger. It has no false
    negatives, so a name that isn't `maybe_known` is guaranteed to be new.
    """
    link_feed, ledger = read_tables(spark, data_dir, "link_feed", "file_ledger")
    bloom_filter = BloomFilterTable.build(
        ledger, "name", dataset.new_record(spark, root, "known-names")
    )
    return bloom_filter.probe(
        link_feed.select("name").distinct(), "name", "maybe_known"
    )


def name_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine links whose label is too long for a file name or would allow path traversal.

    Returns each rejected name with its `reason`, link count and first URL.
    """
    rejected_links = links.find_rejected_links(read_table(spark, data_dir, "link_feed"))
    quarantined = materialize(
        rejected_links, dataset.new_record(spark, root, "quarantined-links")
    )
    aggs = {"reason": F.min("reason"), "n_links": F.count("*")}
    return links.get_first_link_per_name(quarantined, SCRAPE_ORDER, **aggs).select(
        "name", *aggs, "url"
    )


def names_beyond_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unregistered names that appear only outside the collected position range.

    Each name includes its lowest-position link, which shows the `end_id` needed to collect it.
    """
    return identity.out_of_range_names(
        *read_tables(spark, data_dir, "link_feed", "file_ledger")
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files missed because only the first URL for each name is downloaded.

    For each name with multiple URLs, `n_lost` counts the distinct response bodies never fetched.
    """
    link_feed = read_table(spark, data_dir, "link_feed")
    return identity.name_collisions(link_feed, dataset.recorded_web(spark, data_dir))


def url_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs with multiple labels, which are stored redundantly, once per label.

    Returns every (URL, name) pair for these URLs, along with the URL's first-seen name.
    """
    return identity.url_aliases(read_table(spark, data_dir, "link_feed"))


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names connected by shared URLs to track files across renames and moves.

    Returns every name with the minimum name and the size of its connected component.
    """
    return identity.alias_groups(read_table(spark, data_dir, "link_feed"))


def moved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ledger rows with a stale URL, along with the URL currently listed for the name.

    The ledger keeps the first-seen URL, so retries and refreshes would request the old location.
    """
    return identity.moved_files(
        *read_tables(spark, data_dir, "file_ledger", "link_feed")
    )


def redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the redirect chain of each URL in the ledger.

    Returns `final_url` and the number of `hops`. Both are null for loops and overlong chains.
    """
    return identity.redirect_targets(
        *read_tables(spark, data_dir, "file_ledger", "web_responses")
    )


def frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List labels used by at least 0.5% of links, which indicate navigation rather than files.

    Counts are estimated with a sketch to avoid shuffling the long tail of rare names.
    """
    return estimates.frequent_labels(read_table(spark, data_dir, "link_feed"))
