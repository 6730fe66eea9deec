import json

import pyarrow.parquet as pq
import pytest

from linklake.cli import main
from linklake.jobs import get_job_registry
from linklake.schemas import PAGES_SCHEMA
from tests.support import (
    make_arrow_table,
    read_files,
    make_response,
    write_dataset,
    zip_bytes,
)

HTML = '<a href="a">a.zip</a><a href="b">b.zip</a><a href="gone">c.zip</a><a href="http://o/">o</a>'
ARCHIVE = zip_bytes(("a.csv", b"1"))
RESPONSES = [
    make_response("http://h/", HTML.encode(), content_type="text/html"),
    make_response("http://o/", b"", content_type="text/html"),
    make_response("http://h/a", ARCHIVE),
    make_response("http://h/b", b"not an archive"),
]


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_cli


@pytest.fixture
def recording(tmp_path):
    data_dir = write_dataset(tmp_path / "data", web_responses=RESPONSES)
    return "--recording", f"{data_dir}/web_responses.parquet"


def test_workspace_lifecycle(run, recording, tmp_path):
    root_args = ("--root", tmp_path / "work", "--lake-root", tmp_path / "lake")
    lake = tmp_path / "lake"
    ingest_args = "--url", "http://h/", "--end-id", 3, "--name-prefix", "a"

    counts = run("ingest", *root_args, *recording, *ingest_args)
    assert counts == dict(
        discovered=4, downloaded=2, uploaded=1, pages=1, failed_pages=0
    )
    assert run("status", *root_args) == {"error": 1, "staged": 1, "uploaded": 1}
    assert run("publish-archives", *root_args) == {"not_zip": 1}
    assert run("retry", *root_args, *recording) == {"error": 1, "staged": 1}
    assert run("publish", *root_args) == {"uploaded": 1}

    (lake / "raw" / "a.zip").unlink()
    (lake / "raw" / "b.zip").write_bytes(b"stale")
    assert run("restore", *root_args) == {"lost": 1, "restored": 1}
    assert run("refresh", *root_args, *recording) == {"unchanged": 1, "updated": 1}
    assert read_files(lake) == {"raw/a.zip": ARCHIVE, "raw/b.zip": b"not an archive"}

    assert run("merge-ledger", *root_args) == {"error": 1, "uploaded": 2}
    run("export-ledger", *root_args)
    assert len((lake / "exports" / "ledger.csv").read_text().splitlines()) == 4
    error_sql = "SELECT DISTINCT name, error FROM ledger JOIN downloads USING (name) WHERE id = 3"
    assert (
        run("query", *root_args, "--output", tmp_path / "why", error_sql)["rows"] == 1
    )
    assert pq.read_table(tmp_path / "why")["error"].to_pylist() == [
        "unrecorded: no such address"
    ]


def test_ingest_exits_and_records_errors_when_all_pages_fail(run, recording, tmp_path):
    with pytest.raises(SystemExit, match="None of the 2 pages"):
        run(
            "ingest",
            "--root",
            tmp_path,
            *recording,
            "--url",
            "http://down/1",
            "http://down/2",
        )
    run(
        "query",
        "--root",
        tmp_path,
        "--output",
        tmp_path / "why",
        "SELECT error FROM visits",
    )
    errors = pq.read_table(tmp_path / "why")["error"].to_pylist()
    assert errors == ["unrecorded: no such address"] * 2


def test_job_that_writes_requires_root_option(run, sample_dir):
    with pytest.raises(SystemExit, match="--root"):
        run("job", "stage_files", "--data", sample_dir)


def test_stream_ingests_pages_from_inbox(run, recording, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table([(1, "http://h/", HTML)], PAGES_SCHEMA),
        tmp_path / "inbox" / "1.parquet",
    )
    statuses = run(
        "stream", "--root", tmp_path / "work", "--inbox", tmp_path / "inbox", *recording
    )
    assert statuses == {"error": 1, "uploaded": 3}


def test_crawl_is_restricted_to_seed_hosts(run, recording, tmp_path):
    run("crawl", "--url", "http://h/", *recording, "--output", tmp_path / "pages")
    assert pq.read_table(tmp_path / "pages")["url"].to_pylist() == ["http://h/"]


def test_empty_workspace_can_be_checked_and_queried(run, tmp_path):
    assert run("check-lake", "--root", tmp_path) == {"rows": 10}
    union_sql = "SELECT name FROM ledger UNION ALL SELECT name FROM downloads"
    assert (
        run("query", "--root", tmp_path, "--output", tmp_path / "names", union_sql)[
            "rows"
        ]
        == 0
    )


def test_jobs_are_listed_and_run_by_name(run, capsys, sample_dir, tmp_path):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_job_registry()
    )

    assert run("job", "ledger_audit", "--data", sample_dir) == {"output": None}
    run("job", "ledger_csv_object", "--data", sample_dir, "--root", tmp_path)
    assert list(read_files(tmp_path)) == ["lake/exports/ledger.csv"]
