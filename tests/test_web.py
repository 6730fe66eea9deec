import pytest

from linklake.jobs.fetches import fetch_live_throttled
from linklake.plans.crawl import crawl, crawl_recording
from linklake.schemas import WEB_RESPONSES_SCHEMA
from linklake.sources.files import FileStore
from linklake.sources.live import LiveWeb
from linklake.sources.transfers import transfer
from linklake.sources.web import RecordedWeb, failure_cause
from tests.sites import FakeResponse, Sites, make_page_response
from tests.support import (
    T0,
    assert_rows,
    digest,
    read_files,
    make_df,
    make_response,
    collect_rows,
    write_dataset,
)

RESPONSES = {
    "http://h/zip": FakeResponse(b"PK\3\4"),
    "http://h/empty": FakeResponse(b"", 204),
    "http://h/gone": FakeResponse(b"not found", 404),
    "http://h/down": FakeResponse(b"try later", 503),
    "http://h/cut": FakeResponse(b"half a file", breaks_off=True),
    "http://h/latin": FakeResponse(
        b"a\xf1o", content_type="Text/HTML; charset=iso-8859-1"
    ),
    "http://h/list": make_page_response(
        ("zip", "a"), ("older", "b"), ("list", "c"), ("gone", "d")
    ),
    "http://h/older": make_page_response(("latin", "e"), ("list", "f")),
}


def make_urls_df(spark, *paths):
    return make_df(
        spark, [(path, f"http://h/{path}") for path in paths], "path string, url string"
    )


def recording(spark):
    rows = [
        make_response(
            url,
            response.body,
            response.status_code,
            content_type=response.content_type,
            error="connection" if response.breaks_off else None,
        )
        for url, response in RESPONSES.items()
    ]
    timeout_row = make_response("http://h/silent", None, None, error="timeout")
    return RecordedWeb(make_df(spark, [*rows, timeout_row], WEB_RESPONSES_SCHEMA))


@pytest.fixture(params=["live", "recorded"])
def web(request, spark, tmp_path):
    return (
        Sites(RESPONSES, tmp_path / "log").web()
        if request.param == "live"
        else recording(spark)
    )


def test_measure_reports_body_metadata_and_per_row_errors(spark, web):
    responses_df = web.measure(
        make_urls_df(spark, "zip", "empty", "gone", "down", "cut", "silent")
    )
    assert_rows(
        responses_df.withColumn("error", failure_cause(responses_df.error)).drop("url"),
        [
            ("zip", 200, None, 4, digest(b"PK\3\4"), True),
            ("empty", 204, None, 0, digest(b""), False),
            ("gone", 404, "client", None, None, None),
            ("down", 503, "server", None, None, None),
            ("cut", 200, "transport", None, None, None),
            ("silent", None, "transport", None, None, None),
        ],
    )


@pytest.mark.parametrize("html_only", [False, True])
def test_pages_are_read_as_text(spark, web, html_only):
    pages_df = web.read_pages(make_urls_df(spark, "latin", "zip", "gone"), html_only)
    expected = {"latin": "año", "zip": None if html_only else "PK\3\4", "gone": None}
    assert dict(collect_rows(pages_df, "path", "html")) == expected


def test_only_complete_downloads_are_stored(spark, web, tmp_path):
    store = FileStore(str(tmp_path / "store"))
    transfer(
        make_urls_df(spark, "zip", "empty", "gone", "cut", "silent"),
        web,
        "url",
        store,
        "path",
    )
    assert read_files(store.root) == {"zip": b"PK\3\4", "empty": b""}


def test_live_crawl_requests_each_url_once_and_matches_recorded_crawl(spark, tmp_path):
    sites = Sites(RESPONSES, tmp_path / "log")
    seeds_df = make_urls_df(spark, "list", "list", "silent")
    expected = [
        ("http://h/list", 0, 4),
        ("http://h/older", 1, 2),
        ("http://h/latin", 2, 0),
    ]
    assert_rows(crawl(seeds_df, sites.web()), expected)
    assert_rows(crawl_recording(seeds_df, recording(spark)), expected)
    assert set(sites.asked().values()) == {1}


def test_live_downloads_respect_per_host_concurrency_limit(spark, tmp_path):
    hosts = ["http://a.example/", "http://b.example/", "http://c.example/"]
    urls = [f"{host}{i}" for host in hosts for i in range(20)]
    sites = Sites(
        {url: FakeResponse(url.encode()) for url in urls}, tmp_path / "log", delay=0.05
    )
    link_rows = [
        (1, n, "name", url, "site", "page", T0) for n, url in enumerate(urls * 2)
    ]
    data_dir = write_dataset(tmp_path / "data", link_feed=link_rows)

    receipts_df = fetch_live_throttled(
        spark, data_dir, str(tmp_path / "job"), sites.web(per_host=2)
    )

    expected = {
        path: url.encode()
        for path, url in collect_rows(receipts_df.where("ok"), "path", "url")
    }
    assert read_files(tmp_path / "job" / "landing") == expected and len(
        expected
    ) == len(urls)
    assert sites.asked() == dict.fromkeys(urls, 1)
    assert {request["timeout"] for request in sites.requests()} == {30}
    assert max(map(sites.most_at_once, hosts)) <= 2 < sites.most_at_once("http")


def test_duplicate_urls_are_requested_once(spark, tmp_path):
    sites = Sites(RESPONSES, tmp_path / "log")
    responses_df = sites.web().measure(make_urls_df(spark, *["zip"] * 50))
    pages_df = sites.web().read_pages(make_urls_df(spark, *["latin"] * 50))
    assert (
        collect_rows(responses_df, "n_bytes") == [(4,)] * 50
        and collect_rows(pages_df, "html") == [("año",)] * 50
    )
    assert sites.asked() == {"http://h/zip": 1, "http://h/latin": 1}


def test_only_transient_failures_are_retried(spark, tmp_path):
    sites = Sites(
        RESPONSES | {"http://h/busy": FakeResponse(b"ok", busy_at_first=1)},
        tmp_path / "log",
    )
    expected_attempts = {"zip": 1, "gone": 1, "busy": 2, "down": 3, "silent": 3}

    responses_df = sites.web(retries=2, retry_delay=0).measure(
        make_urls_df(spark, *expected_attempts)
    )

    assert_rows(
        responses_df.where("error IS NULL").select("path"), [("zip",), ("busy",)]
    )
    assert sites.asked() == {
        f"http://h/{path}": count for path, count in expected_attempts.items()
    }


def test_real_client_reports_invalid_urls_as_transport_errors(spark):
    invalid_df = make_df(
        spark, [("httpdocs/a.zip",), ("",), ("http://",), ("mailto:x",)], "url string"
    )
    responses_df = LiveWeb().measure(invalid_df)
    assert_rows(
        responses_df.select(failure_cause(responses_df.error)), [("transport",)] * 4
    )
