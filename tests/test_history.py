"""Test that reports can run on the history exported from a workspace's ingestion runs."""

from datetime import timedelta

from linklake import RunOptions, ingest_watch_list
from linklake.cli import main
from linklake.jobs import hosts, ledger, listings
from linklake.plans import history
from linklake.schemas import LINK_FEED_SCHEMA, TRANSFER_LOG_SCHEMA, WATCH_LIST_SCHEMA
from tests.sites import FakeResponse, Sites, make_page_response
from tests.support import T0, assert_rows, make_df, local_path

FILES = {
    "http://h/a": FakeResponse(b"123"),
    "http://h/b": FakeResponse(b"1"),
    "http://h/c": FakeResponse(b"", 404),
}


def test_jobs_can_read_history_exported_from_two_runs(spark, workspace, tmp_path):
    watch_rows = [
        (7, "http://h/", None, None, None),
        (8, "http://down/", None, None, None),
    ]
    watch_list_df = make_df(spark, watch_rows, WATCH_LIST_SCHEMA)

    def run_ingestion(day_offset, names, **options):
        listing = make_page_response(*((name, name) for name in names))
        web = Sites(FILES | {"http://h/": listing}, tmp_path / "log").web()
        run_at = T0 + timedelta(days=day_offset)
        ingest_watch_list(
            workspace, watch_list_df, web, RunOptions(run_at=run_at, **options)
        )

    run_ingestion(0, ["a", "b"], name_prefix="a")
    (local_path(workspace.staging.root) / "staging" / "b").unlink()
    run_ingestion(1, ["a", "c", "silent"])
    data_dir = str(tmp_path / "dataset")
    main(["export-history", "--root", workspace.root, "--data", data_dir])

    assert_rows(
        history.transfer_log(workspace).select(
            "step", "name", "http_status", "n_bytes", "error"
        ),
        [
            ("page", None, 200, 34, None),
            ("page", None, 200, 61, None),
            ("page", None, None, None, "timeout"),
            ("page", None, None, None, "timeout"),
            ("download", "a", None, 3, None),
            ("download", "b", None, 1, None),
            ("upload", "a", None, 3, None),
            ("download", "c", 404, None, "http"),
            ("download", "silent", None, None, "timeout"),
            ("upload", "b", None, None, "not_found"),
        ],
    )
    assert_rows(ledger.outcome_reconcile(spark, data_dir), [])
    health_df = (
        hosts.host_health(spark, data_dir).groupBy("host").sum("attempts", "timeouts")
    )
    assert_rows(health_df, [("h", 6, 1), ("down", 2, 2)])
    changes_df = listings.listing_changes(spark, data_dir).select(
        "scrape_id", "name", "change"
    )
    assert_rows(
        changes_df, [(2, "b", "removed"), (2, "c", "added"), (2, "silent", "added")]
    )


def test_new_workspace_has_empty_history(spark, workspace):
    for read_history, schema in (
        (history.link_feed, LINK_FEED_SCHEMA),
        (history.transfer_log, TRANSFER_LOG_SCHEMA),
    ):
        df = read_history(workspace)
        assert df.dtypes == make_df(spark, [], schema).dtypes and df.isEmpty()
