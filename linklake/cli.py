"""Ingest files linked from web pages into a data lake."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake import jobs, schemas
from linklake.common.scratch import materialize_counted
from linklake.functions.html import register_anchors_udf
from linklake.functions.names import KEY_PREFIX
from linklake.jobs.lake import LEDGER_EXPORT_KEY
from linklake.operators.links import END_ID, START_ID
from linklake.plans import upkeep
from linklake.plans.adopt import rebase_paths
from linklake.plans.crawl import crawl
from linklake.plans.history import (
    read_download_receipts,
    export_history,
    read_page_receipts,
)
from linklake.plans.ingest import RunOptions, ingest_pages, ingest_watch_list
from linklake.plans.publish import publish_backlog, publish_valid_archives
from linklake.plans.workspace import Workspace
from linklake.session import get_session
from linklake.sources.csv import export_csv_object
from linklake.sources.database import read_database_ledger
from linklake.sources.live import LiveWeb
from linklake.sources.web import RecordedWeb, WebSource
from linklake.streaming.ingest import start_ingest
from linklake.streaming.runner import StreamConfig, read_inbox


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its summary as a line of JSON."""
    args = _build_parser().parse_args(argv)
    if args.command is _list_jobs:
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linklake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session(args.master)
    print(json.dumps(args.command(spark, args)))


def _run_ingest(spark: SparkSession, args: Namespace) -> dict:
    """Extract links from pages, then download and publish new files."""
    workspace = _build_workspace(spark, args)
    web = _build_web_client(spark, args)
    options = _build_run_options(args)
    if args.pages:
        pages_df = spark.read.schema(schemas.PAGES_SCHEMA).parquet(args.pages)
        return ingest_pages(workspace, pages_df, web, options).counts()
    report = ingest_watch_list(workspace, _build_watch_list(spark, args), web, options)
    if report.pages.all_failed:
        raise SystemExit(
            f"None of the {report.pages.visited} pages loaded; see the view `visits`."
        )
    return report.counts() | {
        "pages": report.pages.visited,
        "failed_pages": report.pages.failed,
    }


def _stream(spark: SparkSession, args: Namespace) -> dict:
    """Incrementally ingest pages added to a directory since the last run."""
    workspace = _build_workspace(spark, args)
    pages_df = read_inbox(spark, args.inbox, schemas.PAGES_SCHEMA, args.files_per_batch)
    config = StreamConfig(f"{workspace.root}/streams/ingest/progress", args.interval)
    query = start_ingest(
        pages_df,
        config,
        workspace,
        _build_web_client(spark, args),
        _build_run_options(args),
    )
    query.awaitTermination()
    return _count_by(workspace.ledger.read(), "status")


def _run_publish(spark: SparkSession, args: Namespace) -> dict:
    """Copy the staged backlog to the lake."""
    return {
        "uploaded": publish_backlog(
            _build_workspace(spark, args), args.name_prefix
        ).uploaded
    }


def _run_publish_archives(spark: SparkSession, args: Namespace) -> dict:
    """Publish valid staged ZIP files and quarantine the rest."""
    return _count_by(publish_valid_archives(_build_workspace(spark, args)), "verdict")


def _run_crawl(spark: SparkSession, args: Namespace) -> dict:
    """Crawl from the seed pages and list reachable pages on the same hosts."""
    return _write_or_show(
        crawl(
            _build_watch_list(spark, args),
            _build_web_client(spark, args),
            same_hosts=True,
        ),
        args,
    )


def _run_retry(spark: SparkSession, args: Namespace) -> dict:
    """Retry downloads for failed or missing files."""
    workspace = _build_workspace(spark, args)
    web = _build_web_client(spark, args)
    if args.moved_in:
        link_feed_df = spark.read.schema(schemas.LINK_FEED_SCHEMA).parquet(
            args.moved_in
        )
        ledger_df = upkeep.retry_moved(workspace, link_feed_df, web)
    else:
        ledger_df = upkeep.retry_failed(workspace, web)
    return _count_by(ledger_df.where("retried"), "status")


def _run_refresh(spark: SparkSession, args: Namespace) -> dict:
    """Republish files that were lost or have changed at the source."""
    workspace = _build_workspace(spark, args)
    actions_df = upkeep.refresh_changed(
        workspace.ledger.read(), _build_web_client(spark, args), workspace.lake
    )
    return _count_by(actions_df, "action")


def _run_restore(spark: SparkSession, args: Namespace) -> dict:
    """Restore missing lake objects from the staging area."""
    missing_df = upkeep.restore_lost(_build_workspace(spark, args))
    count_exprs = F.count("*").alias("lost"), F.count_if("restored").alias("restored")
    return missing_df.agg(*count_exprs).first().asDict()


def _run_status(spark: SparkSession, args: Namespace) -> dict:
    """Count the ledger's rows by status."""
    return _count_by(_build_workspace(spark, args).ledger.read(), "status")


def _run_query(spark: SparkSession, args: Namespace) -> dict:
    """Run Spark SQL over a workspace's `ledger`, `downloads` and `visits` views."""
    workspace = _build_workspace(spark, args)
    workspace.ledger.read().createOrReplaceTempView("ledger")
    read_download_receipts(workspace).createOrReplaceTempView("downloads")
    read_page_receipts(workspace).createOrReplaceTempView("visits")
    register_anchors_udf(spark)
    return _write_or_show(spark.sql(args.sql), args)


def _run_import_ledger(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite the ledger with one imported from a database."""
    workspace = _build_workspace(spark, args)
    path_col = args.lake_path_column
    ledger_df = read_database_ledger(
        spark, args.jdbc_url, args.table, lake_path_column=path_col
    )
    if args.staging_folder:
        ledger_df = rebase_paths(
            ledger_df, args.staging_folder, workspace.staging_prefix
        )
    workspace.ledger.replace(ledger_df)
    return _count_by(workspace.ledger.read(), "status")


def _run_export_ledger(spark: SparkSession, args: Namespace) -> dict:
    """Write the ledger to the lake as one CSV object."""
    workspace = _build_workspace(spark, args)
    export_csv_object(workspace.ledger.read(), workspace.lake, args.key)
    return {"object": f"{workspace.lake.root}/{args.key}"}


def _run_export_history(spark: SparkSession, args: Namespace) -> dict:
    """Export the ledger and each run's links and transfers as a reporting dataset."""
    export_history(_build_workspace(spark, args), args.data)
    return {"data": args.data}


def _run_merge_ledger(spark: SparkSession, args: Namespace) -> dict:
    """Merge ledger rows with duplicate names."""
    return _count_by(upkeep.merge_duplicates(_build_workspace(spark, args)), "status")


def _run_check_lake(spark: SparkSession, args: Namespace) -> dict:
    """Verify the lake's location and credentials by writing and reading back a small sample."""
    return {
        "rows": upkeep.check_lake(spark, _build_workspace(spark, args).lake).count()
    }


def _run_job(spark: SparkSession, args: Namespace) -> dict:
    """Run a built-in job on a dataset."""
    job = jobs.get_job_registry()[args.name]
    requires_root = "root" in inspect.signature(job).parameters
    if requires_root and not args.root:
        raise SystemExit(
            f"{args.name} writes files or tables, so say where with --root."
        )
    result_df = (
        job(spark, args.data, root=args.root)
        if requires_root
        else job(spark, args.data)
    )
    return _write_or_show(result_df, args)


def _list_jobs() -> None:
    """List the built-in jobs."""
    for name, job in jobs.get_job_registry().items():
        print(f"{name:<27}{job.__doc__.splitlines()[0]}")


def _build_workspace(spark: SparkSession, args: Namespace) -> Workspace:
    return Workspace.at(
        spark,
        args.root,
        ledger_root=args.ledger_root,
        staging_root=args.staging_root,
        lake_root=args.lake_root,
        key_prefix=args.key_prefix,
        endpoint=args.endpoint,
        region=args.region,
    )


def _build_watch_list(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.watch_list:
        return spark.read.schema(schemas.WATCH_LIST_SCHEMA).parquet(args.watch_list)
    rows = [(index, url, None, None, None) for index, url in enumerate(args.url, 1)]
    return spark.createDataFrame(rows, schemas.WATCH_LIST_SCHEMA)


def _build_web_client(spark: SparkSession, args: Namespace) -> WebSource:
    if args.recording:
        return RecordedWeb(
            spark.read.schema(schemas.WEB_RESPONSES_SCHEMA).parquet(args.recording)
        )
    return LiveWeb(timeout=args.timeout, per_host=args.per_host, retries=args.retries)


def _build_run_options(args: Namespace) -> RunOptions:
    return RunOptions(args.start_id, args.end_id, args.base, args.name_prefix)


def _count_by(df: DataFrame, column: str) -> dict:
    return dict(df.groupBy(column).count().orderBy(column).collect())


def _write_or_show(df: DataFrame, args: Namespace) -> dict:
    """Write the full result to `--output` if set; otherwise show its first rows."""
    if not args.output:
        df.show(truncate=60)
        return {"output": None}
    _, totals = materialize_counted(df, args.output)
    return {"output": args.output, "rows": totals["n_rows"]}


def _add_workspace_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="the workspace, on shared storage"
    )
    for component in ("ledger", "staging", "lake"):
        parser.add_argument(
            f"--{component}-root", help="if it isn't under the workspace's root"
        )
    parser.add_argument(
        "--key-prefix", default=KEY_PREFIX, help="the folder within the lake"
    )
    parser.add_argument("--endpoint", help="the address of an S3-compatible store")
    parser.add_argument("--region", help="the region of a lake or staging area in S3")


def _add_web_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--recording", help="a table of responses to use instead of the live web"
    )
    parser.add_argument(
        "--timeout", type=float, default=LiveWeb.timeout, help="seconds"
    )
    parser.add_argument(
        "--per-host", type=int, default=LiveWeb.per_host, help="requests at a time"
    )
    parser.add_argument(
        "--retries", type=int, default=LiveWeb.retries, help="when a host is busy"
    )


def _add_link_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start-id", type=int, default=START_ID, help="first anchor position"
    )
    parser.add_argument(
        "--end-id", type=int, default=END_ID, help="last anchor position"
    )
    parser.add_argument(
        "--base", help="put before relative addresses instead of the page's origin"
    )


def _add_prefix_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--name-prefix", help="publish only names that start with this pattern"
    )


def _add_output_argument(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="a new folder for the result, as Parquet")


def _add_page_arguments(parser: ArgumentParser, rendered: bool = False) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--url", nargs="+", help="listing pages to fetch")
    source_group.add_argument("--watch-list", help="a table of listing pages to fetch")
    if rendered:
        source_group.add_argument(
            "--pages", help="a table of pages that were rendered beforehand"
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="linklake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless the deployment sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *argument_builders: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_arguments in argument_builders:
            add_arguments(subparser)
        return subparser

    run_arguments = (
        _add_workspace_arguments,
        _add_web_arguments,
        _add_link_arguments,
        _add_prefix_argument,
    )
    _add_page_arguments(
        add_command("ingest", _run_ingest, *run_arguments), rendered=True
    )
    stream = add_command("stream", _stream, *run_arguments)
    stream.add_argument(
        "--inbox", required=True, help="a folder of Parquet files with pages"
    )
    stream.add_argument(
        "--interval", help="keep running and look this often, e.g. '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="work a backlog off in smaller runs"
    )
    add_command("publish", _run_publish, _add_workspace_arguments, _add_prefix_argument)
    add_command("publish-archives", _run_publish_archives, _add_workspace_arguments)
    add_command(
        "crawl",
        _run_crawl,
        _add_page_arguments,
        _add_web_arguments,
        _add_output_argument,
    )

    retry = add_command(
        "retry", _run_retry, _add_workspace_arguments, _add_web_arguments
    )
    retry.add_argument(
        "--moved-in", help="a table of scraped links; retry only moved files, there"
    )
    add_command("refresh", _run_refresh, _add_workspace_arguments, _add_web_arguments)
    add_command("restore", _run_restore, _add_workspace_arguments)
    add_command("check-lake", _run_check_lake, _add_workspace_arguments)

    add_command("status", _run_status, _add_workspace_arguments)
    add_command(
        "query", _run_query, _add_workspace_arguments, _add_output_argument
    ).add_argument("sql")
    add_command("merge-ledger", _run_merge_ledger, _add_workspace_arguments)
    export_ledger = add_command(
        "export-ledger", _run_export_ledger, _add_workspace_arguments
    )
    export_ledger.add_argument("--key", default=LEDGER_EXPORT_KEY)
    import_ledger = add_command(
        "import-ledger", _run_import_ledger, _add_workspace_arguments
    )
    import_ledger.add_argument("--jdbc-url", required=True)
    import_ledger.add_argument("--table", required=True)
    import_ledger.add_argument("--lake-path-column", default="lake_path")
    import_ledger.add_argument(
        "--staging-folder", help="the folder that its absolute paths are in"
    )

    history = add_command(
        "export-history", _run_export_history, _add_workspace_arguments
    )
    history.add_argument("--data", required=True, help="a new folder for the dataset")
    add_command("jobs", _list_jobs)
    job = add_command("job", _run_job, _add_output_argument)
    job.add_argument(
        "name",
        choices=jobs.get_job_registry(),
        metavar="NAME",
        help="see `linklake jobs`",
    )
    job.add_argument("--data", required=True, help="the dataset's folder")
    job.add_argument("--root", help="where the job keeps what it writes, if it writes")
    return parser
