"""Pipeline step 1: discover links on listing pages."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.common.scratch import materialize_counted
from linklake.operators.links import (
    END_ID,
    PAGE_ORDER,
    START_ID,
    is_in_range,
    is_link,
    list_links,
    parse_pages,
)
from linklake.plans.visits import PageCounts
from linklake.sources.web import WebSource

log = logging.getLogger(__name__)


def save_links(links: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write links for the staging step and return the stored table and its row count."""
    stored, totals = materialize_counted(links, path)
    log.info("Found %d links", totals["n_rows"])
    return stored, totals["n_rows"]


def extract_page_links(
    pages: DataFrame,
    start_id: int = START_ID,
    end_id: int = END_ID,
    base: str | None = None,
) -> DataFrame:
    """Extract links with their `page_url` and a `selected` flag for positions within range."""
    parsed = parse_pages(pages.select("page_id", "url", "html").dropna())
    return _with_selected_flag(
        list_links(parsed, F.lit(base)), is_in_range(start_id, end_id)
    )


def fetch_watched_pages(
    watch_list: DataFrame,
    web: WebSource,
    start_id: int = START_ID,
    end_id: int = END_ID,
    base: str | None = None,
) -> DataFrame:
    """Fetch and parse watched pages, returning one row per page with its receipt and `anchors`.

    `start_id`, `end_id` and `base` are defaults that per-page settings override. A page that can't
    be fetched has an `error` and no anchors.
    """
    pages = web.read_pages(
        watch_list.fillna({"start_id": start_id, "end_id": end_id})
    ).withColumns(
        {
            "base_url": F.coalesce("base_url", F.lit(base)),
            "n_bytes": F.octet_length("html").cast("bigint"),
        }
    )
    return parse_pages(
        pages.withColumnRenamed("watch_id", "page_id"), distinct=False, spread=False
    )


def save_visits(visits: DataFrame, path: str) -> tuple[DataFrame, int, PageCounts]:
    """Write a run's page visits and return the stored table, link count and page counts."""
    links = F.filter("anchors", lambda anchor: is_link(anchor["href"], anchor["label"]))
    counts = {
        "n_links": F.zeroifnull(F.sum(F.size(links))),
        "n_failed": F.count("error"),
    }
    stored, totals = materialize_counted(visits, path, **counts)
    page_counts = PageCounts(totals["n_rows"], totals["n_failed"])
    page_counts.report()
    log.info("Found %d links", totals["n_links"])
    return stored, totals["n_links"], page_counts


def extract_links_from_visits(visits: DataFrame) -> DataFrame:
    """Extract links from stored visits, with the `extract_page_links` columns plus `scraped_at`.

    `page_id` holds the page's `watch_id`.
    """
    links = list_links(visits, F.col("base_url"))
    return _with_selected_flag(
        links, is_in_range(F.col("start_id"), F.col("end_id")), "scraped_at"
    )


def _with_selected_flag(
    links: DataFrame, selected: Column, *extra_cols: str
) -> DataFrame:
    return links.select(
        *PAGE_ORDER, "name", "url", "page_url", selected.alias("selected"), *extra_cols
    )
