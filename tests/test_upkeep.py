"""Tests for workspace repair operations, checking the requests sent and the resulting files."""

from dataclasses import replace

import pytest
from linklake.plans.stage import stage_links, stage_skipped_urls
from linklake.schemas import LEDGER_SCHEMA
from tests.sites import FakeResponse, Sites
from tests.support import assert_rows, digest, read_files, make_df

FILES_SCHEMA = "key string, content binary"


@pytest.fixture
def sites(tmp_path):
    responses = {
        f"http://h/{name}": FakeResponse(name.encode()) for name in ("a", "b", "c")
    }
    return Sites(responses, tmp_path / "log")


def populate_workspace(workspace, *ledger_rows, staging=None, lake=None):
    spark = workspace.ledger.spark
    workspace.ledger.replace(make_df(spark, ledger_rows, LEDGER_SCHEMA))
    for store, files in ((workspace.staging, staging), (workspace.lake, lake)):
        if files:
            store.unpack(make_df(spark, files.items(), FILES_SCHEMA), "key")


def test_urls_sharing_a_label_are_each_staged_once(spark, workspace, sites):
    link_rows = [
        (1, n, "Download", f"http://h/{name}") for n, name in enumerate("abba")
    ]
    links_df = make_df(
        spark, link_rows, "page_id bigint, link_id int, name string, url string"
    )
    stage_links(workspace, links_df, sites.web())

    results = [stage_skipped_urls(workspace, links_df, sites.web()) for _ in range(2)]

    assert [result.downloaded for result in results] == [1, 0]
    hashed_key = f"staging/{digest(b'http://h/b')}"
    assert read_files(workspace.staging.root) == {
        "staging/Download": b"a",
        hashed_key: b"b",
    }


def test_urls_with_colliding_hash_prefixes_and_long_label_get_distinct_files(
    spark, workspace, tmp_path
):
    urls = [f"http://h/f{number}.zip" for number in (0, 4377302, 11738588)]
    assert digest(urls[1].encode())[:12] == digest(urls[2].encode())[:12]
    label = "x" * 246 + ".zip"
    link_rows = [(1, n, label, url) for n, url in enumerate(urls)]
    links_df = make_df(
        spark, link_rows, "page_id bigint, link_id int, name string, url string"
    )
    web = Sites(
        {url: FakeResponse(url.encode()) for url in urls}, tmp_path / "log"
    ).web()
    stage_links(workspace, links_df, web)

    staged_df = stage_skipped_urls(workspace, links_df, web).rows

    expected = [(f"{digest(url.encode())}.zip", label, "staged") for url in urls[1:]]
    assert_rows(staged_df.select("name", "label", "status"), expected)
    assert set(read_files(workspace.staging.root).values()) == {
        url.encode() for url in urls
    }
