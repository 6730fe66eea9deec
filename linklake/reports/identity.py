"""Reports on the side effects of keying files by link label: skipped, duplicate and moved files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.common.joins import lookup
from linklake.common.scratch import checkpoint, materialize
from linklake.operators.graph import connected_components, follow_pointers
from linklake.operators.links import SCRAPE_ORDER, is_in_range
from linklake.sources.web import WebSource

MAX_REDIRECTS = 30


def out_of_range_names(link_feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find unregistered names that only appear outside the ingested range of link positions."""
    link_struct = F.struct("link_id", "scrape_id", "page_url", "url")
    out_of_range = (
        link_feed.where(~is_in_range())
        .groupBy("name")
        .agg(
            F.min(link_struct).alias("link"),
            F.count_distinct("scrape_id").alias("n_scrapes"),
        )
    )
    covered_names = (
        link_feed.where(is_in_range())
        .select("name")
        .union(ledger.select("name"))
        .distinct()
    )
    return out_of_range.join(covered_names, "name", "left_anti").select(
        "name", "link.link_id", "link.page_url", "link.url", "n_scrapes"
    )


def name_collisions(link_feed: DataFrame, web: WebSource) -> DataFrame:
    """Find names shared by multiple URLs and count the distinct files lost to deduplication."""
    distinct_links = checkpoint(
        link_feed.where(is_in_range())
        .groupBy("name", "url", "site")
        .agg(F.min(F.struct(*SCRAPE_ORDER)).alias("first"))
    )
    collision_flags = distinct_links.groupBy("name").agg(
        (F.min("url") < F.max("url")).alias("is_contested")
    )
    colliding_links = lookup(
        distinct_links, collision_flags.where("is_contested"), "name", "left_semi"
    )
    return (
        web.measure(colliding_links)
        .groupBy("name")
        .agg(
            F.count_distinct("url").alias("n_urls"),
            F.count_distinct("site").alias("n_sites"),
            F.count_distinct("sha256").alias("n_contents"),
            F.min_by(F.struct("url", "sha256"), "first").alias("kept"),
        )
        .select(
            "name",
            "n_urls",
            "n_sites",
            F.col("kept.url").alias("kept_url"),
            "n_contents",
            (F.col("n_contents") - F.col("kept.sha256").isNotNull().cast("int")).alias(
                "n_lost"
            ),
        )
    )


def url_aliases(link_feed: DataFrame) -> DataFrame:
    """List the aliases of URLs that have multiple names and are therefore downloaded repeatedly.

    Filters to these URLs before deduplicating links to avoid shuffling the entire feed.
    """
    in_range_links = link_feed.where(is_in_range()).select(*SCRAPE_ORDER, "url", "name")
    has_aliases = (F.min("name") != F.max("name")).alias("has_aliases")
    aliased_urls = materialize(
        in_range_links.groupBy("url")
        .agg(has_aliases)
        .where("has_aliases")
        .select("url")
    )
    aliased_links = lookup(in_range_links, aliased_urls, "url", "left_semi").distinct()
    name_url_pairs = checkpoint(
        aliased_links.groupBy("url", "name").agg(
            F.min(F.struct(*SCRAPE_ORDER)).alias("first"), F.count("*").alias("n_links")
        )
    )
    alias_counts = (
        name_url_pairs.groupBy("url")
        .agg(
            F.count("*").alias("n_names"), F.min_by("name", "first").alias("first_name")
        )
        .where(F.col("n_names") > 1)
    )
    return lookup(name_url_pairs, alias_counts, "url", "inner").select(
        "url", "name", "n_names", "first_name", "n_links"
    )


def moved_files(ledger: DataFrame, link_feed: DataFrame) -> DataFrame:
    """Find ledger rows whose URL is not among the most recently scraped URLs for their name."""
    # Invert the link order so that max() picks the latest scrape and breaks ties by earliest link.
    recency = F.struct("scraped_at", *map(F.bitwise_not, SCRAPE_ORDER))
    name_url_pairs = checkpoint(
        link_feed.groupBy("name", "url").agg(F.max(recency).alias("recency"))
    )
    link_struct = F.struct(
        F.col("url").alias("new_url"), F.col("recency.scraped_at").alias("seen_at")
    )
    latest_links = name_url_pairs.groupBy("name").agg(
        F.max_by(link_struct, "recency").alias("latest")
    )

    ledger_rows = ledger.select("id", "name", "url")
    candidates = lookup(ledger_rows, latest_links, "name", "inner").where(
        "url != latest.new_url"
    )
    last_seen = name_url_pairs.select(
        "name", "url", F.col("recency.scraped_at").alias("own_seen_at")
    )
    return (
        lookup(candidates, last_seen, ["name", "url"], keys_like=ledger_rows)
        .where(~F.col("own_seen_at").eqNullSafe(F.col("latest.seen_at")))
        .select("id", "name", F.col("url").alias("old_url"), "latest.*")
    )


def alias_groups(link_feed: DataFrame) -> DataFrame:
    """Group names into connected components, where two names are connected if they share a URL.

    Each name is linked to its URL's minimum name rather than to every other name, so the edge
    count is bounded by the number of distinct (name, URL) pairs.
    """
    name_url_pairs = checkpoint(link_feed.select("name", "url").distinct())
    hubs = name_url_pairs.groupBy("url").agg(F.min("name").alias("hub"))
    edges = checkpoint(
        lookup(name_url_pairs, hubs, "url", "inner").groupBy("name", "hub").count()
    )
    components = connected_components(edges.select("name", "hub").toDF("left", "right"))

    # Attribute each URL to its minimum name to avoid double counting.
    hub_url_count = F.when(F.col("name") == F.col("hub"), F.col("count")).otherwise(0)
    name_components = checkpoint(
        edges.groupBy("name")
        .agg(F.sum(hub_url_count).alias("own_urls"))
        .join(components.withColumnRenamed("node", "name"), "name", "left")
        .withColumn("component", F.coalesce("component", "name"))
    )
    component_stats = name_components.groupBy("component").agg(
        F.min("name").alias("group_name"),
        F.count("*").alias("n_names"),
        F.sum("own_urls").alias("n_urls"),
    )
    return lookup(name_components, component_stats, "component", "inner").select(
        "name", "group_name", "n_names", "n_urls"
    )


def redirect_targets(
    ledger: DataFrame, responses: DataFrame, max_hops: int = MAX_REDIRECTS
) -> DataFrame:
    """Follow each ledger URL's redirects and report `resolved`, `unrecorded` or `too_many` hops."""
    redirects = responses.select("url", "moved_to").dropna().toDF("node", "target")
    final_urls = (
        ledger.select("url")
        .distinct()
        .join(
            follow_pointers(redirects, max_hops).withColumnRenamed("node", "url"),
            "url",
            "left",
        )
        .select(
            "url",
            F.coalesce("target", "url").alias("end"),
            F.zeroifnull("hops").alias("hops"),
        )
    )
    recorded_urls = responses.select(
        F.col("url").alias("end"), F.lit("resolved").alias("outcome")
    )
    within_hop_limit = F.col("hops") <= max_hops
    outcome = F.when(
        within_hop_limit, F.coalesce("outcome", F.lit("unrecorded"))
    ).otherwise("too_many")
    return lookup(final_urls, recorded_urls, "end").select(
        "url",
        outcome.alias("outcome"),
        F.when(within_hop_limit, F.col("end")).alias("final_url"),
        F.when(within_hop_limit, F.col("hops")).alias("hops"),
    )
