"""Test the physical plan properties that jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from linklake.common.ordering import RangePartitionedWindow
from linklake.functions.html import register_anchors_udf
from linklake.jobs import get_job_registry
from linklake.operators.ledger import backlog
from linklake.operators.links import discover_links, is_in_range
from linklake.reports import pages as page_reports
from linklake.sources.datasets import read_table, write_table
from linklake.sources.web import RecordedWeb
from tests.support import (
    assert_rows,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
    make_session,
)


def get_exchange_columns(plan, exchange_type="Exchange"):
    inputs = re.findall(rf"\) {exchange_type}\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#", ", ".join(inputs)))


def capture_plans(monkeypatch, target, func_name):
    """Patch a function to record its input plans before checkpointing truncates their lineage."""
    plans = []
    original_func = getattr(target, func_name)

    def wrapper(df, *args):
        plans.append(get_physical_plan(df))
        return original_func(df, *args)

    monkeypatch.setattr(target, func_name, wrapper)
    return plans


def test_discover_links_parses_each_page_once(spark, sample_dir):
    links_df = discover_links(
        read_table(spark, sample_dir, "page_captures"), distinct=False
    )
    assert (
        get_physical_plan(links_df.where(is_in_range())).count(") ArrowEvalPython") == 1
    )


def test_discover_links_does_not_shuffle_html_for_large_input(spark):
    text_col = F.col("id").cast("string")
    pages_df = (
        spark.range(10**12)
        .select("id", text_col, text_col)
        .toDF("page_id", "url", "html")
    )
    assert "Exchange" not in get_physical_plan(discover_links(pages_df, distinct=False))
    assert "html" not in get_exchange_columns(
        get_physical_plan(discover_links(pages_df))
    )


def test_backlog_pushes_down_status_and_literal_prefix_filters(spark, sample_dir):
    plan = get_physical_plan(
        backlog(read_table(spark, sample_dir, "file_ledger"), "ma")
    )
    assert "EqualTo(status,staged)" in plan and "StringStartsWith(name,ma)" in plan


def test_dedup_pushes_down_range_filter_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(get_job_registry()["first_wins_dedup"](spark, sample_dir))
    assert "LessThanOrEqual(link_id,1000)" in plan
    assert (
        "ReadSchema: struct<scrape_id:bigint,link_id:int,name:string,url:string>"
        in plan
    )
    assert "partial_min" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "job", ["fetch_files", "lake_audit", "staging_reconcile", "dead_links"]
)
def test_binary_columns_are_not_shuffled(large_spark, sample_dir, job):
    shuffled_cols = get_exchange_columns(
        get_physical_plan(get_job_registry()[job](large_spark, sample_dir))
    )
    assert shuffled_cols and not shuffled_cols & {"body", "content"}


def test_link_lifetimes_does_not_shuffle_url_or_link_id(
    large_spark, sample_dir, monkeypatch
):
    plans = capture_plans(monkeypatch, RangePartitionedWindow, "of")
    get_job_registry()["link_lifetimes"](large_spark, sample_dir)
    shuffled_cols = get_exchange_columns("".join(plans))
    assert "name" in shuffled_cols and not shuffled_cols & {"url", "link_id"}


def test_url_repair_outcomes_parses_once_and_does_not_shuffle_labels(
    spark, sample_dir, monkeypatch
):
    plans = capture_plans(monkeypatch, page_reports, "checkpoint")
    get_job_registry()["url_repair_outcomes"](spark, sample_dir)
    assert set(re.findall(r"partial_first\((\w+)#", plans[0])) == {"page_url", "hrefs"}
    assert plans[0].count(") ArrowEvalPython") == 1


@pytest.mark.parametrize(("n_files", "is_dealt_out"), [(1, True), (4, False)])
def test_url_repair_outcomes_repartitions_only_with_few_input_files(
    spark, sample_dir, tmp_path, monkeypatch, n_files, is_dealt_out
):
    captures_df = read_table(spark, sample_dir, "page_captures")
    write_table(captures_df.repartition(n_files), str(tmp_path), "page_captures")
    web = RecordedWeb(read_table(spark, sample_dir, "web_responses"))
    expected = collect_rows(page_reports.url_repair_outcomes(captures_df, web))

    plans = capture_plans(monkeypatch, page_reports, "checkpoint")
    reloaded_df = read_table(spark, str(tmp_path), "page_captures")
    assert_rows(page_reports.url_repair_outcomes(reloaded_df, web), expected)
    assert ("html" in get_exchange_columns(plans[0])) is is_dealt_out


def test_dead_links_prunes_body_column(large_spark, sample_dir):
    assert "body:binary" not in get_physical_plan(
        get_job_registry()["dead_links"](large_spark, sample_dir)
    )


@pytest.mark.parametrize(
    "n_requests", [10, 10**7], ids=["few requests", "many requests"]
)
def test_bodies_are_not_broadcast_regardless_of_size_estimate(
    spark, sample_dir, n_requests
):
    web = RecordedWeb(read_table(spark, sample_dir, "web_responses"))
    requests_df = spark.range(n_requests).select(
        (F.col("id") % 9).cast("string").alias("url")
    )
    broadcast_cols = get_exchange_columns(
        get_physical_plan(web.read_pages(requests_df)), "BroadcastExchange"
    )
    assert broadcast_cols and not broadcast_cols & {"body", "html"}


def test_small_shuffle_join_output_preserves_parallelism(spark, sample_dir):
    session = make_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    web = RecordedWeb(read_table(session, sample_dir, "web_responses"))
    pages_df = web.read_pages(read_table(session, sample_dir, "watch_list"))
    assert max_partition_fraction(pages_df) < 0.5


def test_anchors_udf_is_callable_from_sql(spark):
    register_anchors_udf(spark)
    anchors_df = spark.sql("""
        SELECT pos + 1 AS link_id, col.href, col.label
        FROM VALUES ('<a>x</a><a href=y>z'), (NULL) AS pages (html),
             LATERAL posexplode(html_anchors(html))
        """)
    assert_rows(anchors_df, [(1, None, "x"), (2, "y", "z")])
