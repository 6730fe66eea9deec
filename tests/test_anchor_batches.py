"""Tests for batched anchor parsing, using synthetic pages."""

import inspect
import tracemalloc
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

from linklake.functions.html import anchors, find_anchors, register_anchors_udf
from linklake.operators.links import discover_links
from linklake.schemas import PAGES_SCHEMA
from tests.support import assert_rows, make_df, collect_rows


def make_page(page_id: int, n_bytes: int) -> str:
    return f'<a href="{page_id}">first</a>{" " * n_bytes}<a href="z">last ñ</a>'


def test_parser_peak_memory_stays_well_below_batch_size(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: lambda _: func)
    parse = anchors(None)
    batch = pa.array([make_page(page_id, 50_000) for page_id in range(800)])
    tracemalloc.start()
    try:
        chunks = (
            parse(iter([batch]))
            if inspect.isgeneratorfunction(parse)
            else [parse(batch)]
        )
        n_anchors = sum(len(chunk.flatten()) for chunk in chunks)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_anchors == 1600
    assert peak < batch.nbytes / 10


def test_parses_pages_of_any_size_and_preserves_row_alignment(spark):
    texts = [
        make_page(0, 3 << 20),
        None,
        "",
        *(make_page(n % 3, 300_000) for n in range(9)),
        None,
    ]
    pages = make_df(spark, enumerate(texts), "page_id bigint, html string").coalesce(1)
    actual = collect_rows(pages.select("page_id", anchors(F.col("html"))))
    assert [(n, [(a["href"], a["label"]) for a in parsed]) for n, parsed in actual] == [
        (n, find_anchors(text or "")) for n, text in enumerate(texts)
    ]


def test_discover_links_parses_large_batch_in_chunks_without_losing_links(
    spark, monkeypatch
):
    arrow_udf = F.arrow_udf

    def size_checked_udf(parse, return_type):
        def check_chunk_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in parse(batches):
                if len(chunk) > 4:
                    raise ValueError(f"{len(chunk)} large pages were parsed at once")
                yield chunk

        return arrow_udf(check_chunk_sizes, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_checked_udf)
    rows = [(n, "http://h", make_page(n, 250_000)) for n in range(30)]
    assert_rows(
        discover_links(make_df(spark, rows + rows[:2], PAGES_SCHEMA)),
        [(n, 1, "first", f"http://h/{n}") for n in range(30)]
        + [(n, 2, "last ñ", "http://h/z") for n in range(30)],
    )


def test_udf_parses_two_columns_in_one_query(spark):
    register_anchors_udf(spark)
    pages = make_df(spark, [("<a>x", "<a>y<a>z")], "earlier string, later string")
    counts = pages.selectExpr(
        "size(html_anchors(earlier)) AS a", "size(html_anchors(later)) AS b"
    )
    assert_rows(counts, [(1, 2)])
