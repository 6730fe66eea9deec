"""Extract links from listing pages.

A page has a `page_id`, a `url` and `html`. A link has a `link_id` (its anchor's position on the
page), a `name` and a `url`. Positions are assigned before filtering, so ids can have gaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.common.partitions import repartition_if_small
from linklake.functions.html import anchors
from linklake.functions.names import clean_label, name_defect
from linklake.functions.statuses import format_nullable
from linklake.functions.urls import host, origin, repair_url

# Default range of anchor positions to ingest; can be overridden per run or per page.
START_ID = 1
END_ID = 1000

PAGE_ORDER = ("page_id", "link_id")
SCRAPE_ORDER = ("scrape_id", "link_id")


def parse_pages(
    pages: DataFrame,
    distinct: bool = True,
    spread: bool = True,
    count_files: bool = False,
) -> DataFrame:
    """Replace each page's `html` with its parsed `anchors`, and rename `url` to `page_url`.

    Pages are deduplicated after parsing so that anchors are shuffled instead of HTML. Pass
    `distinct=False` to skip that shuffle when duplicates are absent or harmless, and
    `spread=False` when pages are already partitioned across cores. With `count_files`, a small
    table stored in enough files is treated like a large one and parsed without repartitioning.
    """
    parsed = (
        (repartition_if_small(pages, count_files=count_files) if spread else pages)
        .withColumn("anchors", anchors(F.col("html")))
        .drop("html")
        .withColumnRenamed("url", "page_url")
    )
    return parsed.dropDuplicates(["page_id"]) if distinct else parsed


def list_anchors(parsed: DataFrame) -> DataFrame:
    """Explode pages into one row per anchor, with page columns, `link_id`, `href` and `label`."""
    # For a plain explode Spark infers a filter on the array, which would parse each page twice.
    exploded = parsed.select(
        "*", F.posexplode_outer("anchors").alias("index", "anchor")
    )
    return exploded.where(F.col("index").isNotNull()).select(
        *parsed.drop("anchors").columns,
        (F.col("index") + 1).alias("link_id"),
        "anchor.*"
    )


def is_link(href: Column, label: Column) -> Column:
    """Check whether an anchor has a non-null (possibly empty) `href` and a non-blank label."""
    return href.isNotNull() & (clean_label(label) != "")


def filter_links(anchor_rows: DataFrame) -> DataFrame:
    """Keep the anchors that are links and add the trimmed label as `name`."""
    label = F.col("label")
    return anchor_rows.where(is_link(F.col("href"), label)).withColumn(
        "name", clean_label(label)
    )


def list_links(parsed: DataFrame, base: Column | None = None) -> DataFrame:
    """Explode parsed pages into one row per link, with anchor columns, `base`, `name` and `url`.

    Relative URLs are prefixed with `base`, falling back to the page's origin if `base` is null.
    """
    page_origin = origin(F.col("page_url"))
    pages = parsed.withColumn(
        "base", page_origin if base is None else F.coalesce(base, page_origin)
    )
    return filter_links(list_anchors(pages)).withColumn(
        "url", repair_url(F.col("href"), F.col("base"))
    )


def with_links(parsed: DataFrame) -> DataFrame:
    """Add `links` to parsed pages, as `array<struct<link_id, name, url>>`; it may be empty."""

    def build_link(anchor: Column, index: Column) -> Column:
        href, label = anchor["href"], anchor["label"]
        name = clean_label(label)
        url = repair_url(href, F.col("base"))
        fields = F.struct(
            (index + 1).alias("link_id"), name.alias("name"), url.alias("url")
        )
        return F.when(is_link(href, label), fields)

    pages = parsed.withColumn("base", origin(F.col("page_url")))
    return pages.withColumn(
        "links", F.array_compact(F.transform("anchors", build_link))
    )


def discover_links(
    pages: DataFrame, base: str | None = None, distinct: bool = True
) -> DataFrame:
    """Parse pages and return their links as `page_id`, `link_id`, `name` and `url`."""
    parsed = parse_pages(pages.select("page_id", "url", "html").dropna(), distinct)
    return list_links(parsed, F.lit(base) if base else None).select(
        *PAGE_ORDER, "name", "url"
    )


def as_link_feed(captures: DataFrame) -> DataFrame:
    """Convert captured pages to the link feed schema, treating each capture as one scrape."""
    parsed = parse_pages(captures).withColumn(
        "site", format_nullable(host(F.col("page_url")))
    )
    return (
        list_links(parsed)
        .withColumnsRenamed({"page_id": "scrape_id", "captured_at": "scraped_at"})
        .select(*SCRAPE_ORDER, "name", "url", "site", "page_url", "scraped_at")
    )


def is_in_range(
    start_id: int | Column = START_ID, end_id: int | Column = END_ID
) -> Column:
    """Check whether `link_id` is between `start_id` and `end_id`, inclusive."""
    return F.col("link_id").between(start_id, end_id)


def get_first_link_per_name(
    links: DataFrame, order: Sequence[str] = PAGE_ORDER, **aggregates: Column
) -> DataFrame:
    """Return each `name` with its first link's `order` columns and `url`, plus any `aggregates`.

    Uses an aggregation instead of a window to limit skew: partial aggregation reduces a label that
    appears on every page to one row per task before the shuffle.
    """
    first_link = F.min(F.struct(*order, "url")).alias("first")
    return (
        links.groupBy("name")
        .agg(first_link, *(expr.alias(name) for name, expr in aggregates.items()))
        .select("name", "first.*", *aggregates)
    )


def find_rejected_links(links: DataFrame) -> DataFrame:
    """Return the distinct links whose name isn't a valid file name, with the `reason`."""
    validated = links.withColumn("reason", name_defect(F.col("name")))
    return validated.where(F.col("reason").isNotNull()).distinct()
