"""Streaming jobs produce the same tables despite out-of-order rows and replayed batches."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linklake.jobs import dataset, sql
from linklake.schemas import LEDGER_SCHEMA
from linklake.sources.datasets import read_table
from linklake.sources.files import FileStore
from linklake.streaming import ingest, monitors, registers
from linklake.streaming.runner import StreamConfig, read_inbox, replay
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    digest,
    read_files,
    make_df,
    make_ledger_row,
    collect_rows,
)


class BatchReplayingRun(StreamConfig):
    """Process each micro-batch twice to simulate a restart just before the checkpoint commit."""

    def start(self, stream, handle_batch, mode="append"):
        return super().start(
            stream, lambda batch_df: [handle_batch(batch_df) for _ in range(2)], mode
        )


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a function that streams a table in two micro-batches, out of order by default."""

    def replay_table(table_name, start_query, arrival_col=None):
        df = read_table(spark, awkward_dir, table_name)
        # Hash the row index rather than the contents so duplicates can land in different batches.
        arrivals_df = df.withColumn("arrival", F.hash(F.col("_metadata.row_index")))
        replay(
            arrivals_df,
            F.col(arrival_col or "arrival"),
            str(tmp_path),
            lambda stream, config: start_query(
                stream.drop("arrival"), BatchReplayingRun(config.progress)
            ),
            batches=2,
        )

    return replay_table


@pytest.fixture
def check(awkward_dir):
    return lambda result_df, job_name: assert_matches_sql(
        result_df, awkward_dir, sql.load_statement(job_name)
    )


def test_publish_arrivals_matches_sql_and_writes_files(
    spark, awkward_dir, tmp_path, deliver, check
):
    receipts = ingest.receipts_table(spark, str(tmp_path / "receipts"))
    ledger_df = read_table(spark, awkward_dir, "file_ledger")
    lake = FileStore(str(tmp_path / "lake"))
    start_query = partial(
        ingest.start_publish_arrivals, ledger=ledger_df, lake=lake, receipts=receipts
    )
    deliver("staging_files", start_query)

    check(receipts.read(), "stream_publish_arrivals")
    expected_digests = dict(
        collect_rows(receipts.read().dropna().orderBy("id"), "lake_path", "sha256")
    )
    assert {
        key: digest(content) for key, content in read_files(lake.root).items()
    } == expected_digests


@pytest.mark.parametrize(
    "arrivals", [(1, 2), (2, 1), (1, 1)], ids=["last", "first", "together"]
)
def test_lake_keeps_highest_id_per_name_regardless_of_arrival_order(
    spark, tmp_path, arrivals
):
    rows = [
        make_ledger_row(1, "a", staging_path="low"),
        make_ledger_row(2, "a", staging_path="high"),
    ]
    receipts = ingest.receipts_table(spark, str(tmp_path / "receipts"))
    ledger_df = make_df(spark, rows, LEDGER_SCHEMA)
    lake = FileStore(str(tmp_path / "lake"))
    start_query = partial(
        ingest.start_publish_arrivals, ledger=ledger_df, lake=lake, receipts=receipts
    )
    files = zip(("low", "high"), (b"1", b"22"), arrivals)
    arrivals_df = make_df(
        spark, files, "staging_path string, content binary, arrival int"
    )

    replay(arrivals_df, F.col("arrival"), str(tmp_path), start_query, batches=2)

    assert read_files(lake.root) == {"raw/a": b"22"}
    expected = [(1, "uploaded", 1), (2, "uploaded", 2)]
    assert_rows(receipts.read().select("id", "status", "n_bytes"), expected)


def test_first_seen_matches_sql(spark, tmp_path, deliver, check):
    table = registers.sightings_table(spark, str(tmp_path / "table"))
    deliver("link_feed", partial(registers.start_sightings, table=table))
    check(table.read(), "stream_first_seen")


def test_status_merge_matches_sql(spark, awkward_dir, tmp_path, deliver, check):
    ledger_df = read_table(spark, awkward_dir, "file_ledger")
    table = registers.sequenced_ledger(ledger_df, str(tmp_path / "table"))
    deliver("status_updates", partial(registers.start_status_merge, table=table))
    check(table.read(), "stream_status_merge")


def test_hourly_metrics_match_sql(spark, tmp_path, deliver, check):
    table = monitors.hourly_table(spark, str(tmp_path / "table"))
    attempts = monitors.attempts_table(spark, str(tmp_path / "attempts"))
    deliver(
        "transfer_log", partial(monitors.start_hourly, table=table, counted=attempts)
    )
    check(table.read(), "stream_transfer_windows")


def test_publish_lag_matches_sql(spark, tmp_path, deliver, check):
    matches = monitors.matches_table(spark, str(tmp_path / "matches"))
    uploads = monitors.uploads_table(spark, str(tmp_path / "uploads"))
    deliver(
        "transfer_log",
        partial(monitors.start_publish_lag, matches=matches, uploads=uploads),
    )
    check(matches.read(), "stream_publish_lag")


def test_restart_reads_only_new_files_regardless_of_mtime(spark, tmp_path):
    inbox, batches = tmp_path / "inbox", []
    inbox.mkdir()

    def write_input_file(number, days_old=0):
        path = inbox / f"{number}.parquet"
        pq.write_table(make_arrow_table([(number,)], "n int"), path)
        mtime = path.stat().st_mtime - days_old * 86400
        os.utime(path, (mtime, mtime))

    def process_available_files():
        stream = read_inbox(spark, str(inbox), "n int", files_per_batch=1)
        config = StreamConfig(str(tmp_path / "progress"))
        config.start(
            stream, lambda batch_df: batches.append(collect_rows(batch_df))
        ).awaitTermination()

    write_input_file(1, days_old=1)
    write_input_file(2)
    process_available_files()
    write_input_file(3, days_old=400)
    process_available_files()

    assert batches == [[(1,)], [(2,)], [(3,)]]
