"""Crawl links to discover additional listing pages, such as older archives."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.common.joins import lookup
from linklake.common.scratch import materialize
from linklake.functions.urls import host
from linklake.operators.graph import breadth_first_search
from linklake.operators.links import parse_pages, with_links
from linklake.sources.web import RecordedWeb, WebSource


def crawl(seeds: DataFrame, web: WebSource, same_hosts: bool = False) -> DataFrame:
    """Return every page reachable from a seed `url`, with its `depth` and `n_links`.

    Each URL is requested once, and the crawl continues until no new pages are found. On the live
    web it won't terminate unless `same_hosts` restricts it to the seed hosts.
    """
    host_col = host(F.col("url")).alias("host")
    seed_hosts = seeds.select(host_col).distinct()
    frontier = seeds.select("url").distinct()
    levels: list[DataFrame] = []
    while True:
        frontier = materialize(frontier)
        level = frontier.join(
            _extract_outlinks(web.read_pages(frontier, html_only=True)), "url", "left"
        )
        levels.append(materialize(level.withColumn("depth", F.lit(len(levels)))))
        visited = reduce(DataFrame.unionByName, levels)
        if levels[-1].where(F.col("n_links") > 0).isEmpty():
            return visited.where(F.col("n_links").isNotNull()).select(
                "url", "depth", "n_links"
            )
        targets = levels[-1].select(F.explode("targets").alias("url")).distinct()
        if same_hosts:
            targets = lookup(
                targets.select("url", host_col), seed_hosts, "host", "left_semi"
            )
        frontier = targets.select("url").join(visited.select("url"), "url", "left_anti")


def crawl_recording(seeds: DataFrame, web: RecordedWeb) -> DataFrame:
    """Return the same result as `crawl`, scanning the recording once instead of once per depth."""
    graph = _extract_outlinks(web.all_pages()).toDF("node", "value", "targets")
    reachable = breadth_first_search(graph, seeds.select(F.col("url").alias("node")))
    return reachable.select("node", "depth", "value").toDF("url", "depth", "n_links")


def _extract_outlinks(responses: DataFrame) -> DataFrame:
    """Return the `url`, `n_links` and distinct link `targets` of each HTML response."""
    parsed = parse_pages(responses.select("url", "html").dropna(), distinct=False)
    return with_links(parsed).select(
        F.col("page_url").alias("url"),
        F.size("links").cast("bigint").alias("n_links"),
        F.array_distinct("links.url").alias("targets"),
    )
