"""Test that archives contain valid WARC records and lookups return exactly the requested captures."""

import gzip
import os
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from linklake.llm import jobs, sql
from linklake.llm.capture_index import surt_key
from linklake.llm.gzip_members import MemberWriter
from linklake.llm.warc import WarcArchive
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_rows,
    read_files,
    make_df,
    max_partition_fraction,
    local_path,
    collect_rows,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
HOT_URL = "http://hot.example.org/"
EDGE_CASE_URLS = [
    None,
    "",
    "#top",
    "not a url",
    "http://h/a\r\nWARC-Type: x",
    "http://ü.example/😀 ",
]
ROWS = [
    *(
        (n, f"https://www.site{n % 7}.example.com/p/{n}", prose(n, 30))
        for n in range(150)
    ),
    *((n, HOT_URL, prose(n % 4)) for n in range(150, 300)),
    (300, "http://blog.site1.example.com:8080/", "a\r\n\r\nWARC/1.1\r\n\r\n"),
    (301, "http://site10.example.com/", prose(0, 50_000)),
]


@pytest.fixture(scope="module")
def archive(wide_spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("archive"))
    pages = make_df(wide_spark, ROWS, PAGES_SCHEMA)
    captured_at = datetime(2024, 2, 1, tzinfo=UTC)
    WarcArchive.write(
        pages, root, captured_at=captured_at, max_file_bytes=5000, lines_per_block=4
    )
    return WarcArchive.open(wide_spark, root)


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_round_trip_matches_reference_sql(
    spark, wide_spark, sample_dir, tmp_path, corpus
):
    rows = [
        (-n, EDGE_CASE_URLS[n % 6], text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    pages = with_conflicting_columns(
        make_df(spark, rows if corpus == "odd" else [], PAGES_SCHEMA)
    )
    data_dir = sample_dir if corpus == "sample" else write_corpus(tmp_path, pages=pages)
    result = jobs.warc_round_trip(wide_spark if corpus == "odd" else spark, data_dir)
    assert_rows(result, run_corpus_sql(data_dir, sql.WARC_ROUND_TRIP))


def test_files_can_be_read_sequentially_without_index(archive):
    files = read_files(f"{archive.root}/records")
    records = {}
    for remaining in map(gzip.decompress, files.values()):
        while remaining:
            header_block, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header_block.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            length = int(headers["Content-Length"])
            assert (
                version == "WARC/1.1" and headers["WARC-Date"] == "2024-02-01T00:00:00Z"
            )
            assert (
                remaining.startswith(b"HTTP/1.1 200 OK\r\n")
                and remaining[length:][:4] == b"\r\n\r\n"
            )
            records[headers["WARC-Record-ID"]], remaining = (
                headers,
                remaining[length + 4 :],
            )
    assert len(records) == len(ROWS) and len(files) > 8

    revisits = [
        headers for headers in records.values() if headers["WARC-Type"] == "revisit"
    ]
    assert len(revisits) == 146
    for revisit in revisits:
        response = records[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_index_is_sorted_and_block_directory_is_sparse(archive):
    files = read_files(f"{archive.root}/index")
    shards = archive.index.shard_names
    lines = b"".join(gzip.decompress(files[name]) for name in shards).splitlines()
    n_entries = sum(len(files[f"{name}.idx"].splitlines()) for name in shards)
    assert (
        lines == sorted(lines) and len(lines) == len(ROWS) and n_entries < len(ROWS) / 3
    )


def test_url_lookup_returns_full_pages_for_all_captures(wide_spark, archive):
    urls = [
        "HTTP://site3.example.com/p/10#x",
        HOT_URL,
        HOT_URL,
        "http://site3.example.com/p/1",
        "http://a",
    ]
    captures = archive.index.find(make_df(wide_spark, zip(urls), "url string"))
    assert_rows(
        archive.pages(captures),
        [row for row in ROWS if row[0] == 10 or row[1] == HOT_URL],
    )
    assert max_partition_fraction(captures) < 0.6


def test_domain_lookup_matches_subdomains_and_ports_but_not_partial_names(
    wide_spark, archive
):
    requested = ["Site1.example.com", "blog.site1.example.com", None]
    domains = make_df(wide_spark, zip(requested), "domain string")
    expected = [(url,) for _, url, _ in ROWS if "site1." in url]
    assert_rows(archive.index.find_domains(domains).select("url"), expected)


def test_lookup_reads_only_matching_blocks_and_detects_corruption(spark, tmp_path):
    pages = make_df(
        spark, [(n, f"http://h/{n:03}", prose(n, 5)) for n in range(100)], PAGES_SCHEMA
    )
    archive = WarcArchive.write(pages.coalesce(1), str(tmp_path), lines_per_block=10)
    shard_path = local_path(archive.index.folder) / archive.index.shard_names[0]
    # Deliberately corrupt the first block.
    shard_path.write_bytes(bytes(40) + shard_path.read_bytes()[40:])
    assert collect_rows(archive.index.find(pages.where("page_id = 50")), "url") == [
        ("http://h/050",)
    ]
    with pytest.raises(PythonException):
        archive.index.find(pages.where("page_id = 3")).collect()


def test_archive_is_complete_after_writer_crash(spark, tmp_path, monkeypatch):
    crash_marker = tmp_path / "died"

    class CrashOnceWriter(MemberWriter):
        def append(self, content):
            location = super().append(content)
            if b"Page-ID: 70\r" in content and not crash_marker.exists():
                crash_marker.touch()
                os._exit(1)
            return location

    monkeypatch.setattr("linklake.llm.warc.MemberWriter", CrashOnceWriter)
    pages = make_df(spark, ROWS[:200], PAGES_SCHEMA)
    archive = WarcArchive.write(pages, str(tmp_path / "archive"), max_file_bytes=2000)
    assert crash_marker.exists()
    assert_rows(archive.pages(archive.index.find(pages)), ROWS[:200])


def test_deduplicates_rows_but_not_small_payloads(spark, tmp_path):
    rows = [(2, "u", "long"), (2, "u", "long"), (1, "v", "long"), (None, "a", "long")]
    pages = make_df(
        spark, [*rows, (3, "w", "ab"), (4, "x", "ab"), (4, "x", "ab")], PAGES_SCHEMA
    )
    archive = WarcArchive.write(pages, str(tmp_path), min_revisit_bytes=3)
    records = archive.records(archive.index.find(pages))
    expected = [(1, None), (2, "v"), (None, "v"), (3, None), (4, None)]
    assert_rows(records.select("page_id", "refers_to_url"), expected)


def test_surt_keys_start_with_reversed_host(spark):
    expected_keys = {
        "http://www.Example.org/a?c&b#d": "org,example)/a?b&c",
        "https://user@a.b.example.org:443": "org,example,b,a)/",
        "http://example.org.:8080?q=a b": "org,example:8080)/?q=a%20b",
        "mailto:X": "mailto:x",
        None: "about:blank",
    }
    urls = make_df(spark, zip(expected_keys), "url string")
    assert dict(collect_rows(urls.select("url", surt_key("url")))) == expected_keys
