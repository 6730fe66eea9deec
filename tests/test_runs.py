"""End-to-end ingestion tests against fake sites, checking the requests sent and files written."""

from dataclasses import replace

import pytest

from linklake import RunOptions, Workspace, ingest_pages, ingest_watch_list
from linklake.operators.links import discover_links
from linklake.plans.history import read_download_receipts
from linklake.plans.stage import stage_links
from linklake.schemas import LEDGER_SCHEMA, PAGES_SCHEMA, WATCH_LIST_SCHEMA
from linklake.sources.tables import VersionedTable
from tests.sites import FakeResponse, Sites, make_page_response
from tests.support import (
    T0,
    assert_rows,
    read_files,
    make_df,
    make_ledger_row,
    local_path,
    collect_rows,
)

OPTIONS = RunOptions(run_at=T0)
LISTING = make_page_response(
    ("\\data\\ma1.zip", " ma1.zip&nbsp;"),
    ("data/ma1.zip", ""),
    ("data/other.zip", "ma1.zip"),
    ("data/gone.zip", "ma2.zip"),
    ("data/other.zip", "ma2.zip"),
    ("http://mirror/empty", "x1.zip"),
    ("data/other.zip", "../escape.zip"),
    ("data/cut.zip", "x2.zip"),
)
RESPONSES = {
    "http://h/list.htm": LISTING,
    "http://h/data/ma1.zip": FakeResponse(bytes(range(256))),
    "http://h/data/other.zip": FakeResponse(b"other"),
    "http://h/data/gone.zip": FakeResponse(b"not found", 404),
    "http://h/data/cut.zip": FakeResponse(b"half", breaks_off=True),
    "http://mirror/empty": FakeResponse(b""),
}
FILES = {"ma1.zip": bytes(range(256)), "x1.zip": b""}
FINAL_LEDGER = [
    make_ledger_row(1, "ma1.zip", "uploaded", url="http://h/data/ma1.zip"),
    make_ledger_row(2, "ma2.zip", "error", url="http://h/data/gone.zip"),
    make_ledger_row(3, "x1.zip", "uploaded", url="http://mirror/empty"),
    make_ledger_row(
        4, "../escape.zip", "error", url="http://h/data/other.zip", staging_path=None
    ),
    make_ledger_row(5, "x2.zip", "error", url="http://h/data/cut.zip"),
]


class SimulatedCrash(Exception):
    """Raised to simulate a driver crash during a run."""


class CrashOnAppendLedger(VersionedTable):
    def append(self, df, based_on=None):
        raise SimulatedCrash


class CrashOnUpsertLedger(VersionedTable):
    def upsert(self, df):
        raise SimulatedCrash


class NamesOnlyLedger(VersionedTable):
    def read(self, *args):
        raise AssertionError("The ledger's rows were read.")

    updated_by = read


@pytest.fixture
def sites(tmp_path):
    return Sites(RESPONSES, tmp_path / "log")


@pytest.fixture
def pages(spark):
    return make_df(
        spark, [(1, "http://h/list.htm", LISTING.body.decode())], PAGES_SCHEMA
    )


def in_folder(folder, files):
    return {f"{folder}/{name}": content for name, content in files.items()}


def with_ledger_class(workspace, ledger_cls):
    return replace(workspace, ledger=ledger_cls(**vars(workspace.ledger)))


def test_ingestion_deduplicates_by_name_and_is_idempotent(spark, workspace, sites):
    watch_rows = [
        (1, "http://h/gone.htm", None, None, None),
        (2, "http://h/list.htm", None, None, 99),
    ]
    watch_list_df = make_df(spark, watch_rows, WATCH_LIST_SCHEMA)

    first_run = ingest_watch_list(workspace, watch_list_df, sites.web(), OPTIONS)
    version = workspace.ledger.version()
    second_run = ingest_watch_list(workspace, watch_list_df, sites.web(), OPTIONS)

    assert first_run.pages == (2, 1)
    assert first_run.counts() == {"discovered": 7, "downloaded": 2, "uploaded": 2}
    assert second_run.counts() == {"discovered": 7, "downloaded": 0, "uploaded": 0}
    assert workspace.ledger.version() == version
    assert_rows(workspace.ledger.read(), FINAL_LEDGER)
    assert read_files(workspace.staging.root) == in_folder("staging", FILES)
    assert read_files(workspace.lake.root) == in_folder("raw", FILES)
    expected_downloads = {
        row[2]: 1 for row in FINAL_LEDGER if row[1] != "../escape.zip"
    }
    assert sites.asked() == expected_downloads | {
        "http://h/gone.htm": 2,
        "http://h/list.htm": 2,
    }
    assert dict(
        collect_rows(
            read_download_receipts(workspace).dropna(subset="error"), "name", "error"
        )
    ) == {
        "ma2.zip": "client: HTTP 404",
        "../escape.zip": "skipped",
        "x2.zip": "transport: ConnectionResetError",
    }


def test_ingestion_uses_configured_link_range_base_url_and_storage_paths(
    spark, sites, pages, tmp_path
):
    roots = {
        f"{store}_root": str(tmp_path / store)
        for store in ("ledger", "staging", "lake")
    }
    workspace = Workspace.at(
        spark, str(tmp_path / "root"), key_prefix="in/box", **roots
    )
    mirrored_pages_df = pages.selectExpr("page_id", "'http://cache/1' AS url", "html")

    ingest_pages(
        workspace, mirrored_pages_df, sites.web(), RunOptions(2, 3, base="http://h")
    )

    # The range filter runs before deduplication by name, so the name's second link is kept.
    assert read_files(tmp_path / "lake") == {"in/box/ma1.zip": b"other"}
    assert read_files(tmp_path / "staging") == {"staging/ma1.zip": b"other"}
    assert collect_rows(workspace.ledger.read(), "id", "lake_path") == [
        (1, "in/box/ma1.zip")
    ]


def test_run_without_pages_publishes_backlog_left_by_prefix_filter(
    workspace, sites, pages
):
    ingest_pages(workspace, pages, sites.web(), replace(OPTIONS, name_prefix="m_1"))
    assert list(read_files(workspace.lake.root)) == ["raw/ma1.zip"]

    second_run = ingest_pages(workspace, pages.limit(0), sites.web(), OPTIONS)

    assert second_run.counts() == {"discovered": 0, "downloaded": 0, "uploaded": 1}
    assert_rows(workspace.ledger.read(), FINAL_LEDGER)


def test_run_after_completed_run_reads_only_ledger_names(workspace, sites, pages):
    ingest_pages(workspace, pages, sites.web(), replace(OPTIONS, end_id=1))

    second_run = ingest_pages(
        with_ledger_class(workspace, NamesOnlyLedger), pages, sites.web(), OPTIONS
    )

    assert second_run.counts() == {"discovered": 7, "downloaded": 1, "uploaded": 1}
    assert_rows(workspace.ledger.read(), FINAL_LEDGER)
    assert read_files(workspace.lake.root) == in_folder("raw", FILES)


def test_crashed_run_resumes_without_duplicate_transfers(workspace, sites, pages):
    with pytest.raises(SimulatedCrash):
        ingest_pages(
            with_ledger_class(workspace, CrashOnAppendLedger),
            pages,
            sites.web(),
            OPTIONS,
        )
    assert workspace.ledger.read().isEmpty()
    with pytest.raises(SimulatedCrash):
        crashing_workspace = with_ledger_class(workspace, CrashOnUpsertLedger)
        ingest_pages(crashing_workspace, pages, sites.web(), OPTIONS)
    published_path = local_path(workspace.lake.root) / "raw" / "ma1.zip"
    original_mtime_ns = published_path.stat().st_mtime_ns

    ingest_pages(workspace, pages, sites.web(), OPTIONS)

    assert_rows(workspace.ledger.read(), FINAL_LEDGER)
    assert read_files(workspace.lake.root) == in_folder("raw", FILES)
    assert sites.asked()["http://h/data/ma1.zip"] == 1
    assert published_path.stat().st_mtime_ns == original_mtime_ns


def test_new_ids_continue_from_max_id_in_link_order(spark, workspace, sites):
    workspace.ledger.replace(
        make_df(spark, [make_ledger_row(2**40, "known", None)], LEDGER_SCHEMA)
    )
    link_rows = [
        (2, 1, "c", "u"),
        (1, 10, "b", "u"),
        (1, 9, "Known", "u"),
        (1, 1, "known", "u"),
    ]
    links_df = make_df(
        spark, link_rows, "page_id bigint, link_id int, name string, url string"
    )

    inserted_df = stage_links(workspace, links_df, sites.web()).rows

    assert_rows(
        inserted_df.select("id", "name"), enumerate(["Known", "b", "c"], 2**40 + 1)
    )
