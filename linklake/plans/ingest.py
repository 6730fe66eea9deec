"""End-to-end ingestion pipeline: discover, stage and publish.

Runs are idempotent and restartable. Names already in the ledger are never fetched again, and
transfers completed by an interrupted run are recovered from its journal.
"""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.common.scratch import materialize
from linklake.functions.names import staging_path
from linklake.functions.times import timestamp_ntz_literal, utc_now
from linklake.operators.links import END_ID, SCRAPE_ORDER, START_ID, is_in_range
from linklake.plans.discover import (
    extract_page_links,
    save_links,
    save_visits,
    fetch_watched_pages,
    extract_links_from_visits,
)
from linklake.plans.publish import Published, publish_backlog, publish_new
from linklake.plans.stage import StagingResult, stage_links
from linklake.plans.visits import PageCounts
from linklake.plans.workspace import Workspace
from linklake.sources.web import WebSource


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a single run.

    `start_id` and `end_id` bound the anchor positions to ingest, and `base` overrides the page
    origin when resolving relative URLs; per-page settings in the watch list take precedence.
    Only names that start with the `name_prefix` pattern are published. `run_at` is recorded as
    the registration timestamp and defaults to the current UTC time.
    """

    start_id: int = START_ID
    end_id: int = END_ID
    base: str | None = None
    name_prefix: str | None = None
    run_at: datetime | None = None


class RunReport(NamedTuple):
    """Summary of a run. `discovered` counts links before range filtering and deduplication.

    `pages` counts only the pages fetched by this run.
    """

    discovered: int
    staged: StagingResult
    published: Published
    pages: PageCounts = PageCounts(0, 0)

    def counts(self) -> dict[str, int]:
        """Return the number of links discovered, files downloaded and files uploaded."""
        return {
            "discovered": self.discovered,
            "downloaded": self.staged.downloaded,
            "uploaded": self.published.uploaded,
        }


def ingest_watch_list(
    workspace: Workspace,
    watch_list: DataFrame,
    web: WebSource,
    options: RunOptions = RunOptions(),
) -> RunReport:
    """Fetch the watched pages, save a receipt for each, and ingest the files they link to."""
    options = replace(options, run_at=options.run_at or utc_now())
    visits = fetch_watched_pages(
        watch_list, web, options.start_id, options.end_id, options.base
    )
    visits, discovered, page_counts = save_visits(
        _with_scraped_at(visits, options), workspace.new_record("visits")
    )
    return RunReport(
        discovered,
        *_stage_and_publish(workspace, extract_links_from_visits(visits), web, options),
        page_counts
    )


def ingest_pages(
    workspace: Workspace,
    pages: DataFrame,
    web: WebSource,
    options: RunOptions = RunOptions(),
) -> RunReport:
    """Ingest the files linked from pages that have already been fetched or rendered."""
    options = replace(options, run_at=options.run_at or utc_now())
    links = extract_page_links(pages, options.start_id, options.end_id, options.base)
    links, discovered = save_links(
        _with_scraped_at(links, options), workspace.new_record("links")
    )
    return RunReport(discovered, *_stage_and_publish(workspace, links, web, options))


def ingest_by_day(
    workspace: Workspace,
    link_feed: DataFrame,
    web: WebSource,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Backfill scraped links as if the pipeline had run once per day, and save the daily counts.

    Each new name is attributed to the first day it appears, and the existing backlog to the
    earliest day in the feed, so the backfill does not need a separate pass for each day.
    """
    workspace.create()
    run_date = F.col("run_date")
    links = link_feed.withColumn("run_date", F.col("scraped_at").cast("date"))
    daily_link_counts = materialize(_count_links_per_day(links))
    first_date = daily_link_counts.agg(F.min(run_date)).first()[0]
    if first_date is None:
        batch_filters = []
    elif _backlog_can_be_overwritten(workspace):
        batch_filters = [run_date == first_date, run_date > first_date]
    else:
        batch_filters = [F.lit(True)]

    count_cols = ["discovered", "registered", "downloaded", "uploaded"]
    count_dfs = [
        daily_link_counts.withColumns({name: F.lit(0) for name in count_cols[1:]})
    ]
    for batch_filter in batch_filters:
        batch_links = links.where(
            batch_filter & is_in_range(options.start_id, options.end_id)
        )
        order = ("run_date", *SCRAPE_ORDER)
        new_rows = stage_links(
            workspace, batch_links, web, order=order, run_at=options.run_at
        ).rows
        publish_results = publish_backlog(workspace, options.name_prefix).names.select(
            "name", "uploaded"
        )
        count_dfs.append(
            new_rows.join(publish_results, "name", "full").select(
                F.coalesce(run_date, F.lit(first_date)).alias("run_date"),
                F.lit(0).alias("discovered"),
                F.col("id").isNotNull().cast("int").alias("registered"),
                F.col("sha256").isNotNull().cast("int").alias("downloaded"),
                "uploaded",
            )
        )
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    daily_counts = (
        reduce(DataFrame.unionByName, count_dfs).groupBy(run_date).agg(*sum_exprs)
    )
    return materialize(daily_counts, workspace.new_record("runs"))


def _with_scraped_at(df: DataFrame, options: RunOptions) -> DataFrame:
    return df.withColumn("scraped_at", timestamp_ntz_literal(options.run_at))


def _stage_and_publish(
    workspace: Workspace, links: DataFrame, web: WebSource, options: RunOptions
) -> tuple[StagingResult, Published]:
    was_drained = workspace.is_drained()
    staged = stage_links(workspace, links.where("selected"), web, run_at=options.run_at)
    if was_drained:
        return staged, publish_new(workspace, staged.rows, options.name_prefix)
    return staged, publish_backlog(workspace, options.name_prefix)


def _count_links_per_day(links: DataFrame) -> DataFrame:
    """Count distinct links per `run_date`, using 64-bit position bitmaps to reduce the shuffle."""
    bitmap_agg = F.bit_or(F.expr("shiftleft(1L, link_id & 63)")).alias("positions")
    bitmaps = links.groupBy("run_date", "scrape_id", F.shiftright("link_id", 6)).agg(
        bitmap_agg
    )
    return bitmaps.groupBy("run_date").agg(
        F.sum(F.bit_count("positions")).alias("discovered")
    )


def _backlog_can_be_overwritten(workspace: Workspace) -> bool:
    """Return whether any backlog row points to the staging path of a different name.

    A later day's download could overwrite that file, so the first day must be published first.
    """
    path = F.col("staging_path")
    basename = F.substring_index(path, "/", -1)
    has_path_conflict = (basename != F.col("name")) & (
        path == staging_path(basename, workspace.staging_prefix)
    )
    return not workspace.backlog().where(has_path_conflict).isEmpty()
