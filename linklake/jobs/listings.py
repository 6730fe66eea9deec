"""Reporting jobs for listing page history, based on the scrapes in `link_feed`."""

from pyspark.sql import DataFrame, SparkSession

from linklake.jobs import dataset
from linklake.reports import estimates, listings
from linklake.sources.datasets import read_table, read_tables


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every link in each page's latest scrape and return those that fail.

    The `reason` distinguishes broken links (`client`, `unrecorded`) from host failures (`server`,
    `transport`).
    """
    link_feed = read_table(spark, data_dir, "link_feed")
    return listings.dead_links(link_feed, dataset.recorded_web(spark, data_dir))


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lake's coverage of each page, based on the page's latest scrape.

    File names are counted as `uploaded`, `waiting`, `stuck` or `unregistered`.
    """
    return listings.page_coverage(
        *read_tables(spark, data_dir, "link_feed", "file_ledger")
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's change log: the file names `added`, `removed` or `moved` in each scrape.

    A name is `moved` if its URL changed. Changes in position on the page are ignored.
    """
    return listings.listing_changes(read_table(spark, data_dir, "link_feed"))


def link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long files remain listed on their pages and so are available for ingestion.

    Returns one row per `spell`, a sequence of consecutive scrapes in which a page listed a name.
    """
    return listings.link_lifetimes(read_table(spark, data_dir, "link_feed"))


def release_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each page's release frequency from the dates on which new file names appeared.

    Returns each page's number of release dates, the latest one and the median gap between them.
    """
    return listings.release_cadence(read_table(spark, data_dir, "link_feed"))


def visit_interval_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate scraping each site less often, to assess the impact of a schedule change.

    For intervals from a day to a month, returns the missed links and the rest's discovery delay.
    """
    return listings.visit_interval_losses(read_table(spark, data_dir, "link_feed"))


def missed_scrape_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each page's daily scrapes, during which files may have been missed.

    An `ongoing` gap means that the page's scraper has stopped.
    """
    return listings.missed_scrape_days(read_table(spark, data_dir, "link_feed"))


def approx_distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's distinct file name and URL counts, per month and overall (`all`).

    The counts come from sketches and are typically accurate to within one percent.
    """
    return estimates.approx_distinct_links(read_table(spark, data_dir, "link_feed"))
