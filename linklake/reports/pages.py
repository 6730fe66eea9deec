"""Reports on how well the link extraction rules perform on scraped pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.common.ordering import RangePartitionedWindow
from linklake.common.scratch import checkpoint
from linklake.functions.urls import classify_href
from linklake.operators.links import (
    END_ID,
    START_ID,
    is_in_range,
    is_link,
    list_links,
    parse_pages,
    with_links,
)
from linklake.sources.web import WebSource

MIN_LINK_RATIO = 0.5


def link_funnel(pages: DataFrame, end_id: int = END_ID) -> DataFrame:
    """Count, per page, the anchors dropped by each rule and those that remain as `selected`.

    All counts are computed from the page's own anchors array, so only the counts are shuffled.
    """
    parsed = with_links(
        parse_pages(pages.select("page_id", "url", "html"), distinct=False)
    )
    links_in_range = F.filter("links", lambda link: link["link_id"] <= end_id)
    stage_counts = parsed.select(
        "page_id",
        F.col("page_url").alias("url"),
        F.size("anchors").alias("found"),
        F.size(F.array_compact("anchors.href")).alias("addressed"),
        F.size("links").alias("named"),
        F.size(links_in_range).alias("within"),
        F.size(F.array_distinct(links_in_range["name"])).alias("unique"),
    ).distinct()
    metrics = {
        "anchors": F.col("found"),
        "no_href": F.col("found") - F.col("addressed"),
        "empty_label": F.col("addressed") - F.col("named"),
        "beyond_range": F.col("named") - F.col("within"),
        "repeated": F.col("within") - F.col("unique"),
        "selected": F.col("unique"),
    }
    count_columns = [
        count.cast("bigint").alias(name) for name, count in metrics.items()
    ]
    return stage_counts.select("page_id", "url", *count_columns)


def degraded_captures(
    captures: DataFrame, min_ratio: float = MIN_LINK_RATIO
) -> DataFrame:
    """Return captures whose link count is below `min_ratio` of the page's previous nonzero count.

    `cause` is `failed_visit` if the HTML is null, `cut_off` if it has no closing body or html tag,
    and `fewer_links` otherwise (for example, a maintenance notice or a new layout).
    """
    html = F.col("html")
    cause = (
        F.when(html.isNull(), "failed_visit")
        .when(~html.rlike(r"(?i)</(body|html)\s*>"), "cut_off")
        .otherwise("fewer_links")
    )
    links = F.filter("anchors", lambda anchor: is_link(anchor["href"], anchor["label"]))
    link_counts = (
        parse_pages(captures.withColumn("cause", cause), distinct=False)
        .select(
            "page_id",
            "page_url",
            "captured_at",
            F.size(links).alias("n_links"),
            "cause",
        )
        .distinct()
    )
    return (
        RangePartitionedWindow.of(link_counts, ["page_url"], ["captured_at", "page_id"])
        .annotate(previous={"links_before": F.nullifzero("n_links")})
        .rows.where(F.col("n_links") < min_ratio * F.col("links_before"))
        .select(
            "page_id", "page_url", "captured_at", "n_links", "links_before", "cause"
        )
    )


def watch_list_audit(watch_list: DataFrame, web: WebSource) -> DataFrame:
    """Report what each watch list row contributes to a run, as a `finding` and three counts.

    A name is attributed to the first row that selects it, so a row with zero `n_own_names` is
    redundant.
    """
    with_defaults = watch_list.fillna({"start_id": START_ID, "end_id": END_ID})
    pages = checkpoint(parse_pages(web.read_pages(with_defaults), distinct=False))
    links = list_links(pages, F.col("base_url"))
    is_selected = is_in_range(F.col("start_id"), F.col("end_id"))
    link_counts = links.groupBy("watch_id").agg(
        F.count("*").alias("n_links"), F.count_if(is_selected).alias("n_selected")
    )
    own_name_counts = (
        links.where(is_selected)
        .groupBy("name")
        .agg(F.min("watch_id").alias("watch_id"))
        .groupBy("watch_id")
        .agg(F.count("*").alias("n_own_names"))
    )
    finding = (
        F.when(F.col("error").isNotNull(), "unreachable")
        .when(F.col("n_links") == 0, "no_links")
        .when(F.col("start_id") > F.col("end_id"), "reversed_range")
        .when(F.col("n_selected") == 0, "nothing_in_range")
        .when(F.col("n_own_names") == 0, "redundant")
        .otherwise("useful")
    )
    count_columns = ["n_links", "n_selected", "n_own_names"]
    return (
        pages.join(link_counts, "watch_id", "left")
        .join(own_name_counts, "watch_id", "left")
        .fillna(0, count_columns)
        .select(
            "watch_id",
            F.col("page_url").alias("url"),
            finding.alias("finding"),
            *count_columns
        )
    )


def url_repair_outcomes(pages: DataFrame, web: WebSource) -> DataFrame:
    """Count links, distinct repaired URLs and failing URLs by site and href form."""
    parsed = parse_pages(
        pages.select("page_id", "url", "html"), distinct=False, count_files=True
    )
    links = list_links(_deduplicate_and_prune_labels(parsed))
    url_counts = checkpoint(
        links.groupBy("base", classify_href(F.col("href")).alias("form"), "url").count()
    )
    return (
        web.measure(url_counts)
        .groupBy("base", "form")
        .agg(
            F.sum("count").alias("n_links"),
            F.count("*").alias("n_urls"),
            F.count("error").alias("n_failing"),
        )
    )


def _deduplicate_and_prune_labels(parsed: DataFrame) -> DataFrame:
    """Deduplicate pages by `page_id`, keeping only anchors that are links, with a constant label.

    Labels are checked and dropped before deduplication so that they aren't shuffled with the hrefs.
    """
    links = F.filter("anchors", lambda anchor: is_link(anchor["href"], anchor["label"]))
    anchors = F.transform(
        "hrefs", lambda href: F.struct(href.alias("href"), F.lit("link").alias("label"))
    )
    return (
        parsed.select("page_id", "page_url", links["href"].alias("hrefs"))
        .dropDuplicates(["page_id"])
        .select("page_id", "page_url", anchors.alias("anchors"))
    )
