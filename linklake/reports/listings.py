"""Reports on the current links of listing pages and how they have changed over time.

A scrape is one visit to one page. A page's scrapes are ordered by `scraped_at` and then by
`scrape_id`, so late-arriving scrapes are ordered correctly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linklake.common.joins import lookup, sort_merge_lookup
from linklake.common.ordering import RangePartitionedWindow
from linklake.common.scratch import checkpoint, checkpoint_counted, materialize
from linklake.functions.statuses import STAGED, UPLOADED, has_status
from linklake.sources.web import WebSource, failure_cause

VISIT_INTERVALS = (1, 2, 7, 15, 30)

_SCRAPE_KEY = ["page_url", "scraped_at", "scrape_id"]
_PAGE_KEY = ["site", "page_url"]
_PAGE_BLOCK_KEY = [*_PAGE_KEY, "block_start"]

# Days per bitmap block: one per bit of a bigint, excluding the sign bit. Days are Unix epoch days.
_BLOCK_DAYS = 63


def dead_links(link_feed: DataFrame, web: WebSource) -> DataFrame:
    """Return the links in each page's latest scrape that fail to download, with the `reason`."""
    columns = ["scrape_id", "link_id", "page_url", "name", "url"]
    links = checkpoint(
        _filter_latest_scrapes(link_feed.drop("site")).select(*columns).distinct()
    )
    return (
        web.measure(links)
        .where(F.col("error").isNotNull())
        .select(*columns, failure_cause(F.col("error")).alias("reason"), "http_status")
    )


def page_coverage(link_feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Summarize the ingestion progress of the names in each page's latest scrape."""
    latest_names = (
        _filter_latest_scrapes(link_feed.select(*_SCRAPE_KEY, "name"))
        .drop("scrape_id")
        .distinct()
    )
    best_progress = (
        F.when(F.bool_or(has_status(UPLOADED)), "uploaded")
        .when(F.bool_or(has_status(STAGED)), "waiting")
        .otherwise("stuck")
    )
    progress_by_name = ledger.groupBy("name").agg(best_progress.alias("progress"))
    progress = F.coalesce("progress", F.lit("unregistered"))
    categories = ["uploaded", "waiting", "stuck", "unregistered"]
    return (
        lookup(latest_names, progress_by_name, "name", keys_like=link_feed)
        .groupBy("page_url", "scraped_at")
        .agg(
            F.count("*").alias("offered"),
            *(F.count_if(progress == c).alias(c) for c in categories)
        )
        .withColumn("coverage", F.col("uploaded") / F.col("offered"))
    )


def listing_changes(link_feed: DataFrame) -> DataFrame:
    """Return the names `added`, `removed` or `moved` between consecutive scrapes of a page."""
    change_type = (
        F.when(F.col("old_url").isNull(), "added")
        .when(F.col("new_url").isNull(), "removed")
        .otherwise("moved")
    )
    return (
        _diff_consecutive_scrapes(link_feed)
        .where((F.col("step") > 1) & F.col("scrape_id").isNotNull())
        .select(*_SCRAPE_KEY, "name", change_type.alias("change"), "old_url", "new_url")
    )


def link_lifetimes(link_feed: DataFrame) -> DataFrame:
    """Return each run of consecutive scrapes (`spell`) in which a page listed a name.

    A name's add and remove events alternate, so each run is found by pairing an add event with
    the next event.
    """
    events = (
        _diff_consecutive_scrapes(link_feed, needs_urls=False)
        .where(F.col("old_url").isNull() | F.col("new_url").isNull())
        .select("page_url", "name", "step", "earlier_at", "scraped_at")
    )
    end_event = F.struct("step", "earlier_at", "scraped_at")
    return (
        RangePartitionedWindow.of(events, ["page_url", "name"], ["step"])
        .annotate(following={"end": end_event}, position="event")
        .rows.where(F.col("event") % 2 == 1)
        .select(
            "page_url",
            "name",
            F.ceil(F.col("event") / 2).cast("int").alias("spell"),
            F.col("scraped_at").alias("first_seen"),
            F.col("end.earlier_at").alias("last_seen"),
            (F.col("end.step") - F.col("step")).alias("n_scrapes"),
            F.col("end.scraped_at").alias("gone_at"),
        )
    )


def release_cadence(link_feed: DataFrame) -> DataFrame:
    """Summarize how often each page publishes names that it hasn't listed before."""
    observations = link_feed.select("page_url", "name", _scrape_day())
    first_seen = observations.groupBy("page_url", "name").agg(F.min("day").alias("day"))
    daily_counts = (
        first_seen.unionByName(observations.drop("name"), allowMissingColumns=True)
        .groupBy("page_url", "day")
        .agg(F.count("name").alias("debuts"))
    )
    # From here on, a page has at most one row per calendar day, regardless of its link count.
    preceding_window = _page_day_window().rowsBetween(Window.unboundedPreceding, -1)
    is_release = (F.col("debuts") > 0) & (F.count("*").over(preceding_window) > 0)
    return (
        daily_counts.withColumn("release", F.when(is_release, F.col("day")))
        .withColumn(
            "gap", F.datediff("release", F.max("release").over(preceding_window))
        )
        .groupBy("page_url")
        .agg(
            F.count("*").alias("scraped_days"),
            F.count("release").alias("release_days"),
            F.sum(F.nvl2("release", "debuts", F.lit(0))).alias("new_names"),
            F.max("release").alias("last_release"),
            F.median("gap").alias("median_gap_days"),
        )
    )


def visit_interval_losses(
    link_feed: DataFrame, intervals: Sequence[int] = VISIT_INTERVALS
) -> DataFrame:
    """Simulate what would be missed per site if pages were visited once every `interval_days`.

    A page's history is split into periods of that length, starting on its first day. The first
    scraped day of each period is the simulated visit. An offer is a (page, name) pair. An offer
    that no visit observes counts as waiting if it was still listed on the page's last scraped
    day, and as missed otherwise.

    The days on which an offer was seen are packed into bitmaps as the feed is scanned, so it takes
    one row per block of days regardless of how often it was seen.
    """
    day = F.col("day")
    day_offset = F.pmod("day", F.lit(_BLOCK_DAYS))
    offer_bitmaps = materialize(
        link_feed.select(*_PAGE_KEY, "name", F.unix_date(_scrape_day()).alias("day"))
        .withColumn("block_start", day - day_offset)
        .groupBy(*_PAGE_BLOCK_KEY, "name")
        .agg(F.bit_or(_day_bitmask(day)).alias("seen"))
    )
    seen_bitmap = F.col("seen")

    def build_outcome(index: int, interval: int) -> Column:
        collected_on = F.min(
            _first_day_in_bitmap(seen_bitmap.bitwiseAND(F.col("visits")[index]))
        )
        delay = collected_on - F.min(_first_day_in_bitmap(seen_bitmap))
        return F.struct(F.lit(interval).alias("interval_days"), delay.alias("delay"))

    outcomes = F.array(
        [build_outcome(*indexed_interval) for indexed_interval in enumerate(intervals)]
    )
    seen_on_last_day = seen_bitmap.bitwiseAND(F.col("last")) != 0
    is_unseen = F.col("delay").isNull()
    is_still_listed = F.col("still_offered")
    return (
        sort_merge_lookup(
            offer_bitmaps,
            _build_visit_bitmaps(offer_bitmaps, intervals),
            _PAGE_BLOCK_KEY,
        )
        .groupBy(*_PAGE_KEY, "name")
        .agg(
            outcomes.alias("outcomes"),
            F.bool_or(seen_on_last_day).alias("still_offered"),
        )
        .select("site", "still_offered", F.inline("outcomes"))
        .groupBy("site", "interval_days")
        .agg(
            F.count("*").alias("n_offers"),
            F.count_if(is_unseen & ~is_still_listed).alias("n_missed"),
            F.count_if(is_unseen & is_still_listed).alias("n_waiting"),
            F.avg("delay").alias("mean_delay_days"),
        )
    )


def missed_scrape_days(link_feed: DataFrame) -> DataFrame:
    """Return the date ranges with no scrape between a page's first day and the feed's last day."""
    scraped_days = link_feed.select("page_url", _scrape_day()).distinct()
    days, metrics = checkpoint_counted(
        scraped_days, last_day=F.max("day").cast("string")
    )
    last_day = F.lit(metrics["last_day"]).cast("date")
    next_day = F.lead("day").over(_page_day_window())
    gaps = days.select(
        "page_url",
        F.date_add("day", 1).alias("gap_start"),
        F.coalesce(F.date_sub(next_day, 1), last_day).alias("gap_end"),
        next_day.isNull().alias("ongoing"),
    )
    n_days = F.datediff("gap_end", "gap_start") + 1
    return gaps.where(n_days > 0).select(
        "page_url", "gap_start", "gap_end", n_days.alias("n_days"), "ongoing"
    )


def _scrape_day() -> Column:
    return F.col("scraped_at").cast("date").alias("day")


def _page_day_window() -> WindowSpec:
    return Window.partitionBy("page_url").orderBy("day")


def _day_bitmask(day: Column) -> Column:
    """Return the bitmask for `day` within the row's block."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), day - F.col("block_start")
    )


def _first_day_in_bitmap(bits: Column) -> Column:
    """Return the earliest day set in a bitmap of the row's block, or null if no bit is set."""
    return F.when(
        bits != 0, F.col("block_start") + F.bit_count(bits.bitwiseXOR(bits - 1)) - 1
    )


def _build_visit_bitmaps(
    offer_bitmaps: DataFrame, intervals: Sequence[int]
) -> DataFrame:
    """Build bitmaps per page and block: the `visits` at each interval and the page's `last` day."""
    block_start = F.col("block_start")
    days = F.col("days")
    block_days = F.sequence(block_start, block_start + _BLOCK_DAYS - 1)
    block_window = Window.partitionBy(*_PAGE_KEY).orderBy("block_start")

    def build_bitmap(interval: int) -> Column:
        def period_index(day: Column) -> Column:
            return F.floor((day - F.col("first_day")) / interval)

        def is_visit(day: Column, index: Column) -> Column:
            return ~period_index(day).eqNullSafe(
                period_index(F.coalesce(F.get(days, index - 1), "day_before"))
            )

        empty_bitmap = F.lit(0).cast("bigint")
        return F.aggregate(
            F.filter(days, is_visit),
            empty_bitmap,
            lambda acc, day: acc + _day_bitmask(day),
        )

    last_day_mask = F.when(
        F.lead(block_start).over(block_window).isNull(), _day_bitmask(F.array_max(days))
    ).otherwise(0)
    return (
        offer_bitmaps.groupBy(*_PAGE_BLOCK_KEY)
        .agg(F.bit_or("seen").alias("scraped"))
        .withColumn(
            "days", F.filter(block_days, lambda _, i: F.bit_get("scraped", i) == 1)
        )
        .withColumns(
            {
                "first_day": F.first(F.array_min(days)).over(block_window),
                "day_before": F.lag(F.array_max(days)).over(block_window),
                "last": last_day_mask,
            }
        )
        .select(
            *_PAGE_BLOCK_KEY,
            F.array([build_bitmap(n) for n in intervals]).alias("visits"),
            "last"
        )
    )


def _filter_latest_scrapes(links: DataFrame) -> DataFrame:
    latest = links.groupBy("page_url").agg(
        F.max(F.struct("scraped_at", "scrape_id")).alias("last")
    )
    return lookup(
        links,
        materialize(latest.select("page_url", "last.*")),
        _SCRAPE_KEY,
        "left_semi",
    )


def _diff_consecutive_scrapes(
    link_feed: DataFrame, needs_urls: bool = True
) -> DataFrame:
    """Return the names whose URL differs between consecutive scrapes of a page.

    `step` is the later scrape's position in the page's history and `earlier_at` is the earlier
    scrape's timestamp. `old_url` or `new_url` is null if the name is missing from that side. An
    empty sentinel scrape is assumed before the first and after the last; the trailing one has a
    null `scraped_at` and `scrape_id`.
    If `needs_urls` is false, callers may only rely on whether `old_url` and `new_url` are null.
    """
    links = link_feed.select(*_SCRAPE_KEY, "link_id", "name", "url")
    links_to_compare = links if needs_urls else _prune_position_and_url(links)
    seen_at = F.col("scraped_at").alias("seen_at")
    comparison_rows = lookup(
        links_to_compare, _find_changed_scrapes(links), _SCRAPE_KEY, "inner"
    ).select("page_url", "name", "link_id", "url", seen_at, F.inline("sides"))
    is_later = F.col("is_later")
    return (
        comparison_rows.groupBy("scrape_id", "page_url", "scraped_at", "step", "name")
        .agg(
            F.min_by("url", F.when(~is_later, F.col("link_id"))).alias("old_url"),
            F.min_by("url", F.when(is_later, F.col("link_id"))).alias("new_url"),
            F.max(F.when(~is_later, F.col("seen_at"))).alias("earlier_at"),
        )
        .where(~F.col("old_url").eqNullSafe(F.col("new_url")))
    )


def _prune_position_and_url(links: DataFrame) -> DataFrame:
    """Replace `link_id` and `url` with constants so that neither column is read or shuffled.

    If either column has nulls, the input is returned unchanged, because a name only counts as
    listed if its first link has a URL. Parquet statistics can rule out nulls without a scan.
    """
    if not links.where(F.isnull("link_id") | F.isnull("url")).isEmpty():
        return links
    return links.withColumns({"link_id": F.lit(1), "url": F.lit(True)})


def _find_changed_scrapes(links: DataFrame) -> DataFrame:
    """Return the scrapes that differ from an adjacent scrape, with their comparison `sides`.

    A scrape is the later side of its own comparison and the earlier side of the next scrape's.
    Most scrapes are identical to the previous one. A checksum (a sum of 64-bit hashes) detects
    these to avoid shuffling their links.
    """
    checksum = F.sum(F.xxhash64("link_id", "name", "url").cast("decimal(20, 0)"))
    scrapes = links.groupBy(*_SCRAPE_KEY).agg(checksum.alias("checksum"))
    scrapes = scrapes.withColumn(
        "this", F.struct("scraped_at", "scrape_id", "checksum")
    )
    with_neighbours = RangePartitionedWindow.of(
        scrapes, ["page_url"], ["scraped_at", "scrape_id"]
    ).annotate(
        previous={"before": F.col("this")},
        following={"after": F.col("this")},
        position="place",
    )

    def build_side(neighbour_col: str, later_col: str, step: Column) -> Column:
        fields = F.struct(
            step.alias("step"),
            F.col(later_col)["scraped_at"].alias("scraped_at"),
            F.col(later_col)["scrape_id"].alias("scrape_id"),
            F.lit(later_col == "this").alias("is_later"),
        )
        return F.when(
            ~F.col("checksum").eqNullSafe(F.col(neighbour_col)["checksum"]), fields
        )

    position = F.col("place")
    sides = F.array(
        build_side("before", "this", position),
        build_side("after", "after", position + 1),
    )
    with_sides = with_neighbours.rows.select(
        *_SCRAPE_KEY, F.array_compact(sides).alias("sides")
    )
    return materialize(with_sides.where(F.size("sides") > 0))
