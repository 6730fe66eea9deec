"""Tests of job results and persisted output on synthetic rows, against hand-computed values."""

from datetime import date, datetime, timedelta

import pytest

from linklake import Workspace
from linklake.jobs import (
    fetches,
    hosts,
    lake,
    ledger,
    listings,
    names,
    pages,
    runs,
    steps,
)
from linklake.sources.datasets import read_table
from tests.sites import make_page_response
from tests.support import (
    T0,
    assert_rows,
    read_files,
    make_ledger_row,
    make_response,
    collect_rows,
    write_dataset,
    zip_bytes,
)


def day(number):
    return T0 + timedelta(days=number - 1)


def make_scrape_rows(scrape_id, scrape_day, *link_specs, page_url="p"):
    """Build the link feed rows for one scrape. Each link is a name or a (name, url) tuple."""
    links = (
        link if isinstance(link, tuple) else (link, f"http://h/{link}")
        for link in link_specs
    )
    return [
        (scrape_id, n, *link, "h", page_url, day(scrape_day))
        for n, link in enumerate(links, 1)
    ]


def make_attempt_row(attempt_id, error, name=None, step="download", host="h"):
    return (
        attempt_id,
        day(attempt_id),
        step,
        host,
        name,
        f"u{attempt_id}",
        None,
        None,
        None,
        error,
    )


def make_file_rows(folder, **contents):
    return [(f"{folder}/{name}", content, T0) for name, content in contents.items()]


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that writes the given tables and returns a job's (spark, data_dir) args."""
    return lambda **tables: (spark, write_dataset(tmp_path / "data", **tables))


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "root")


@pytest.fixture
def stored(spark, root):
    return lambda table: spark.read.parquet(f"{root}/{table}/*")


@pytest.fixture
def statuses(spark, root):
    return lambda: sorted(
        collect_rows(Workspace.at(spark, root).ledger.read(), "id", "name", "status")
    )


def test_daily_runs(given, root, stored, statuses):
    late_scrape = make_scrape_rows(9, 1, "a", "gone")
    out_of_range = (2, 1001, "far", "u", "h", "p", day(3))
    job_args = given(
        link_feed=[
            *make_scrape_rows(2, 3, "b", "a", "gone", "old"),
            out_of_range,
            *late_scrape * 2,
        ],
        file_ledger=[make_ledger_row(5, "old")],
        staging_files=make_file_rows("staging", old=b"0"),
        web_responses=[
            make_response("http://h/a", b"1"),
            make_response("http://h/b", b"2"),
        ],
    )
    expected = [(date(2024, 1, 1), 2, 2, 1, 2), (date(2024, 1, 3), 5, 1, 1, 1)]
    assert_rows(runs.ingest_daily_runs(*job_args, root), expected)
    assert_rows(stored("runs"), expected)
    assert read_files(f"{root}/lake") == {"raw/old": b"0", "raw/a": b"1", "raw/b": b"2"}
    assert statuses()[1:] == [
        (6, "a", "uploaded"),
        (7, "gone", "error"),
        (8, "b", "uploaded"),
    ]


def test_publish_by_prefix(given, root, statuses):
    job_args = given(
        file_ledger=[
            make_ledger_row(*row)
            for row in enumerate(["ma1", "mb1", "m_2", "mc", "Ma"])
        ],
        staging_files=make_file_rows("staging", ma1=b"1", m_2=b"2", mc=None, Ma=b"3"),
        publish_rules=[(30, "m"), (10, "m\\_"), (20, "m_1"), (40, "ma")],
    )
    expected = [(10, 1, 1, 0, 0), (20, 2, 1, 1, 0), (30, 1, 0, 0, 1), (40, 0, 0, 0, 0)]
    assert_rows(runs.publish_by_prefix(*job_args, root), expected)
    assert read_files(f"{root}/lake") == {"raw/ma1": b"1", "raw/m_2": b"2"}
    assert [row[2] for row in statuses()] == [
        "uploaded",
        "missing",
        "uploaded",
        "error",
        "staged",
    ]


def test_marks_absent_archive_missing_and_unreadable_archive_error(
    given, root, statuses
):
    job_args = given(
        file_ledger=[
            make_ledger_row(1, "absent.zip"),
            make_ledger_row(2, "unreadable.zip"),
        ],
        staging_files=[("staging/unreadable.zip", None, T0)],
    )
    assert_rows(
        runs.publish_valid_archives(*job_args, root).select("verdict"),
        [("no_file",)] * 2,
    )
    assert statuses() == [(1, "absent.zip", "missing"), (2, "unreadable.zip", "error")]


def test_lake_key_is_null_for_unsafe_name(given):
    rows = [
        make_ledger_row(1, "a.zip"),
        make_ledger_row(2, "../ms.zip"),
        make_ledger_row(3, "b", "uploaded"),
    ]
    expected = [(1, "a.zip", "raw/a.zip"), (2, "../ms.zip", None)]
    assert_rows(steps.lake_key(*given(file_ledger=rows)), expected)


LEDGER = [
    make_ledger_row(1, "a"),
    make_ledger_row(2, "a", "error"),
    make_ledger_row(3, "b", None, download_date=day(3)),
]
UPDATES = [
    (1, "a", "staged", None, day(2)),
    (2, "a", "uploaded", "raw/a", day(4)),
    (2, "a", "uploaded", "raw/a", day(4)),
    (3, "a", "missing", None, day(3)),
    (4, "unknown", "error", None, day(2)),
]


def test_status_history(given, root, stored):
    expected = [
        ("a", 1, "staged", None, day(1), day(4)),
        ("a", 2, "uploaded", "raw/a", day(4), day(3)),
        ("a", 3, "missing", None, day(3), None),
        ("b", 1, None, None, day(3), None),
    ]
    job_args = given(file_ledger=LEDGER, status_updates=UPDATES)
    assert_rows(ledger.status_history(*job_args, root), expected)
    assert_rows(stored("history"), expected)


def test_status_transitions(given):
    assert_rows(
        ledger.status_transitions(*given(file_ledger=LEDGER, status_updates=UPDATES)),
        [
            ("staged", "staged", 1, 1, False),
            ("staged", "uploaded", 1, 1, True),
            ("uploaded", "missing", 1, 1, False),
        ],
    )


def test_daily_backlog(given):
    assert_rows(
        ledger.daily_backlog(*given(file_ledger=LEDGER, status_updates=UPDATES)),
        [
            (date(2024, 1, 2), "staged", 2, 1),
            (date(2024, 1, 3), "missing", 2, 2),
            (date(2024, 1, 3), "(none)", 1, 0),
            (date(2024, 1, 4), "missing", 2, 3),
            (date(2024, 1, 4), "(none)", 1, 1),
        ],
    )


def test_host_outages(given):
    log = [
        make_attempt_row(1, "http", "a"),
        make_attempt_row(2, "timeout", step="page"),
    ]
    log += [make_attempt_row(3, None, step="upload")]
    log += [
        make_attempt_row(4, None, host="other"),
        make_attempt_row(5, "http", "a"),
        make_attempt_row(6, None),
    ]
    log += [
        make_attempt_row(7, "http"),
        make_attempt_row(8, "http"),
        make_attempt_row(8, "http"),
        make_attempt_row(9, None),
    ]
    log += [make_attempt_row(n, "connection", f"f{n}") for n in (10, 11, 12)]
    assert_rows(
        hosts.host_outages(*given(transfer_log=log)),
        [
            ("h", 1, day(1), day(5), 3, 1, day(6)),
            ("h", 10, day(10), day(12), 3, 3, None),
        ],
    )


def test_link_lifetimes(given):
    feed = make_scrape_rows(4, 1, "a", "a") + make_scrape_rows(1, 2, "a", "b")
    feed += make_scrape_rows(2, 5, "b") + make_scrape_rows(3, 6, "a", "b")
    assert_rows(
        listings.link_lifetimes(*given(link_feed=feed)),
        [
            ("p", "a", 1, day(1), day(2), 2, day(5)),
            ("p", "a", 2, day(6), day(6), 1, None),
            ("p", "b", 1, day(2), day(6), 3, None),
        ],
    )


def test_url_changes_and_duplicates_do_not_end_link_lifetime(given):
    feed = (
        make_scrape_rows(1, 1, "a", None)
        + make_scrape_rows(2, 2, None, ("a", "moved")) * 2
        + make_scrape_rows(3, 3, "a")
    )
    feed += make_scrape_rows(4, 1, "a", page_url=None)
    assert_rows(
        listings.link_lifetimes(*given(link_feed=feed)),
        [
            ("p", "a", 1, day(1), day(3), 3, None),
            ("p", None, 1, day(1), day(2), 2, day(3)),
        ],
    )


@pytest.mark.parametrize(
    "links", [[(2, None), (3, "u")], [(None, "u")]], ids=["no address", "no position"]
)
def test_first_link_with_null_url_or_id_ends_link_lifetime(given, links):
    feed = make_scrape_rows(1, 1, "a", "b") + make_scrape_rows(2, 2, "a")
    feed += [
        (2, link_id, name, url, "h", "p", day(2))
        for link_id, url in links
        for name in "ab"
    ]
    assert_rows(
        listings.link_lifetimes(*given(link_feed=feed)),
        [
            ("p", "a", 1, day(1), day(2), 2, None),
            ("p", "b", 1, day(1), day(1), 1, day(2)),
        ],
    )


@pytest.mark.parametrize("page_id", [1, None])
def test_url_repair_outcomes_deduplicates_by_page_id(given, page_id):
    html = '<a href="/a">a</a><a href="/a">b</a><a href="">c</a><a href="/x">&nbsp;</a><a>y</a>'
    captures = [
        (page_id, "http://g/", f'<a href="{href}">x</a>', T0) for href in ("one", "two")
    ]
    captures += [(2, "http://h/p", html, T0)] * 3
    captures += [(3, "http://h/q", None, T0), (4, "http://h/r", "", T0)]
    captures += [(5, None, '<a href="/a">a</a><a href="http://h//a">b</a>', T0)]
    responses = [
        make_response("http://h//a", b"a"),
        make_response("http://h/", b"", 404),
    ]
    assert_rows(
        pages.url_repair_outcomes(
            *given(page_captures=captures, web_responses=responses)
        ),
        [
            ("http://g", "relative", 1, 1, 1),
            ("http://h", "rooted", 2, 1, 0),
            ("http://h", "relative", 1, 1, 1),
            (None, "rooted", 1, 1, 1),
            (None, "absolute", 1, 1, 0),
        ],
    )


def test_release_cadence(given):
    feed = (
        make_scrape_rows(1, 1, "a")
        + make_scrape_rows(2, 2, "b", "c")
        + make_scrape_rows(3, 3, "a")
        + make_scrape_rows(4, 4, "d")
    )
    feed += make_scrape_rows(5, 9, "e", "b") + make_scrape_rows(
        6, 9, "a", page_url="quiet"
    )
    assert_rows(
        listings.release_cadence(*given(link_feed=feed)),
        [("p", 5, 3, 4, date(2024, 1, 9), 3.5), ("quiet", 1, 0, 0, None, None)],
    )


def test_visit_interval_losses(given):
    feed = (
        make_scrape_rows(1, 1, "a")
        + make_scrape_rows(2, 2, "brief", "b")
        + make_scrape_rows(3, 3, "b")
        + make_scrape_rows(4, 4, "new")
    )
    long_interval_rows = [("h", interval, 4, 2, 1, 0.0) for interval in (7, 15, 30)]
    assert_rows(
        listings.visit_interval_losses(*given(link_feed=feed)),
        [("h", 1, 4, 0, 0, 0.0), ("h", 2, 4, 1, 1, 0.5), *long_interval_rows],
    )


URL_CHANGE_TABLES = {
    "file_ledger": [make_ledger_row(n, name, "error") for n, name in enumerate("abcd")],
    "link_feed": make_scrape_rows(2, 1, "a", ("c", "x"))
    + make_scrape_rows(1, 2, ("a", "new"), ("a", "newer"), ("b", "mirror"), "b", "c"),
    "web_responses": [
        make_response("new", b"1"),
        make_response("mirror", b"2"),
        make_response("http://h/d", b""),
    ],
}


def test_moved_files(given):
    assert_rows(
        names.moved_files(*given(**URL_CHANGE_TABLES)),
        [(0, "a", "http://h/a", "new", day(2))],
    )


def test_name_validation(given, root, stored):
    reasons = {"/" * 256: "too_long", "..": "no_name", "a\\b": "bad_character"}
    reasons["ñ" * 128] = "too_many_bytes"
    feed = make_scrape_rows(2, 1, *reasons, "x" * 255, "...") * 2 + make_scrape_rows(
        1, 2, ("..", "first")
    )
    expected = [
        (name, reason, 1, f"http://h/{name}")
        for name, reason in reasons.items()
        if name != ".."
    ]

    rejected = names.name_validation(*given(link_feed=feed), root)

    assert_rows(rejected, [*expected, ("..", "no_name", 2, "first")])
    quarantined = stored("quarantined-links").select("name", "reason")
    assert_rows(quarantined, [*reasons.items(), ("..", "no_name")])


def test_staging_cleanup_plan(given, root, stored):
    uploaded = [
        make_ledger_row(*row, "uploaded")
        for row in enumerate(["same", "differs", "twice"])
    ]
    job_args = given(
        file_ledger=[*uploaded, make_ledger_row(9, "twice", None)],
        staging_files=make_file_rows(
            "staging", same=b"123", differs=b"1", twice=b"1", stray=b"1"
        ),
        lake_objects=make_file_rows(
            "raw", same=b"123", differs=b"2", twice=b"1", stray=b"1"
        ),
    )
    assert_rows(
        lake.staging_cleanup_plan(*job_args, root),
        [
            ("staging/same", "remove", 3),
            ("staging/differs", "keep_unverified", 0),
            ("staging/twice", "keep_unpublished", 0),
            ("staging/stray", "keep_orphan", 0),
        ],
    )
    assert_rows(stored("removable"), [("staging/same", 3)])


def test_detects_degraded_captures(given):
    link = "<a href=x>x</a>"
    snapshots = [
        link * 5 + "</body>",
        None,
        link + "<a hr",
        link * 4,
        link * 2,
        "<a></a></html>",
    ]
    captures = [(n, "p", html, day(n)) for n, html in enumerate(snapshots, 1)]
    assert_rows(
        pages.collapsed_captures(*given(page_captures=captures * 2)),
        [
            (2, "p", day(2), 0, 5, "failed_visit"),
            (3, "p", day(3), 1, 5, "cut_off"),
            (6, "p", day(6), 0, 2, "fewer_links"),
        ],
    )


def test_watch_list_audit(given):
    entries = [("p", 1, 1), ("p", None, None), ("p", 2, 9), ("p", 3, 9), ("p", 2, 1)]
    entries += [("blank", None, None), ("gone", None, None)]
    job_args = given(
        watch_list=[
            (n, url, None, *bounds) for n, (url, *bounds) in enumerate(entries)
        ],
        web_responses=[
            make_response("p", make_page_response(("a", "a"), ("b", "b")).body),
            make_response("blank", b""),
        ],
    )
    assert_rows(
        pages.watch_list_audit(*job_args),
        [
            (0, "p", "useful", 2, 1, 1),
            (1, "p", "useful", 2, 2, 1),
            (2, "p", "redundant", 2, 1, 0),
            (3, "p", "nothing_in_range", 2, 0, 0),
            (4, "p", "reversed_range", 2, 0, 0),
            (5, "blank", "no_links", 0, 0, 0),
            (6, "gone", "unreachable", 0, 0, 0),
        ],
    )


def test_mislabelled_objects(given):
    objects = {
        "comment.html": b"<!-- saved\n-->\n<!DOCTYPE html><p>",
        "xhtml.htm": b'\xef\xbb\xbf<?xml version="1.0"?>\n<html>',
        "keys.csv": b"PK;name\n1;a\n",
        "full.xlsx": zip_bytes(("a", b"")),
        "memberless.zip": zip_bytes(),
        "unknown.bin": b"",
        "notice.ZIP": b"<html>",
        "cut.zip": b"PK",
        "nothing.pdf": b"",
    }
    assert_rows(
        lake.mislabelled_objects(
            *given(lake_objects=[(*entry, T0) for entry in objects.items()])
        ),
        [
            ("notice.ZIP", "zip", "html", 6),
            ("cut.zip", "zip", "other", 2),
            ("nothing.pdf", "pdf", "empty", 0),
        ],
    )


def test_archive_revisions(given):
    latin1_line = "año\r\n".encode("latin-1")
    old = zip_bytes(("a.csv", b"head\nkept\ntwice\ntwice\n\n"), ("b.CSV", latin1_line))
    new = zip_bytes(
        ("c.csv", "twice\r\naño\nkept\nhead\n a\rb\r\r".encode()), ("d.txt", b"no")
    )
    versions = {
        "new": (old, new),
        "same": (old, old),
        "empty": (zip_bytes(("a.csv", b"x")), None),
    }
    job_args = given(
        file_ledger=[
            make_ledger_row(n, name, "uploaded")
            for n, name in enumerate([*versions, "gone"])
        ],
        lake_objects=make_file_rows(
            "raw", gone=old, **{name: pair[0] for name, pair in versions.items()}
        ),
        web_responses=[
            make_response(f"http://h/{name}", pair[1])
            for name, pair in versions.items()
        ]
        + [make_response("http://h/gone", new, 404)],
    )
    assert_rows(
        lake.archive_revisions(*job_args),
        [
            ("raw/new", "twice", 2, 1),
            ("raw/new", " a\rb\r", 0, 1),
            ("raw/empty", "x", 1, 0),
        ],
    )


@pytest.mark.parametrize(("status", "n_failed"), [(200, 1), (503, 2)])
def test_page_visits_are_appended_to_transfer_log(
    spark, given, root, stored, status, n_failed
):
    job_args = given(
        watch_list=[
            (*row, None, None, None) for row in enumerate(["http://A/", "down", "down"])
        ],
        web_responses=[make_response("http://A/", b"abc", status)],
        transfer_log=[make_attempt_row(7, None)],
    )
    timestamps = [datetime(2024, 2, 1, 0, minutes) for minutes in (0, 5, 10, 15)]
    outcome = (3, None) if status == 200 else (None, "http")
    expected = [("http://A/", 1, 9, timestamps[0], "page", "a", status, *outcome)]
    for n, attempt_id in enumerate([8, 10, 11, 12]):
        expected.append(
            (
                "down",
                n + 1,
                attempt_id,
                timestamps[n],
                "page",
                None,
                None,
                None,
                "connection",
            )
        )

    assert_rows(fetches.log_page_visits(*job_args, root), expected)

    log = read_table(spark, f"{root}/log", "transfer_log")
    assert_rows(log.select("attempt_id"), zip(range(7, 13)))
    assert_rows(stored("page_counts"), [(2, n_failed, n_failed == 2)])
