"""Copy files into a store from the web or from another store.

Tasks stream content from source to store in chunks; only transfer receipts become rows. Writes are
atomic, so tasks can safely fail or be retried. With a journal, an interrupted job can resume
without repeating completed transfers.
"""

from collections.abc import Iterable
from contextlib import nullcontext
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from linklake.common import storage
from linklake.common.partitions import repartition_if_small
from linklake.common.scratch import MaterializedResult, materialize_counted
from linklake.sources.files import FileStore
from linklake.sources.journal import read_journal
from linklake.sources.sink import RECEIPT_SCHEMA, Sink, read_inline

_FINISHED = "finished"
_RECEIPTS = "receipts"


class TransferSource(Protocol):
    """A source of files to transfer."""

    def send(self, transfers_df: DataFrame, sink: Sink) -> DataFrame:
        """Partition the transfers across tasks and pass them to `sink.receive` with a reader."""


class ContentColumnSource:
    """A transfer source that reads each file from its row's `content` column."""

    def send(self, transfers_df: DataFrame, sink: Sink) -> DataFrame:
        return sink.receive(
            repartition_if_small(transfers_df),
            lambda: nullcontext(read_inline),
            ["content"],
        )


def transfer(
    transfers_df: DataFrame,
    origin: TransferSource,
    source: str,
    store: FileStore,
    key: str,
    journal: str | None = None,
    **aggregates: Column,
) -> MaterializedResult:
    """Eagerly copy each row's file from `source` in `origin` to `key` in `store`.

    Returns the rows with either `n_bytes` and `sha256` or a per-row `error`, plus any `aggregates`
    over them. Rows with a null source or key are skipped. These receipts are materialized, so
    downstream actions never repeat a transfer.

    If a `journal` folder is given, transfers completed by a previous call with the same folder
    are not repeated, and the receipts are persisted there.
    """
    entries_path = journal and storage.build_uri(journal, _FINISHED)
    receipts_path = journal and storage.build_uri(
        journal, _RECEIPTS, storage.unique_name()
    )
    pending_df, completed_df = transfers_df, None
    if entries_path and storage.exists(entries_path):
        column_mapping = {"key": key, "source": source}
        journal_df = read_journal(
            transfers_df.sparkSession, entries_path
        ).withColumnsRenamed(column_mapping)
        pending_df = transfers_df.join(journal_df, [key, source], "left_anti").select(
            transfers_df.columns
        )
        completed_df = transfers_df.join(journal_df, [key, source])

    with store.partial_folder() as staging_dir:
        sink = Sink(
            source,
            key,
            partial(store.open_folder, staging_dir),
            store.threads,
            entries_path,
        )
        receipts_df = origin.send(pending_df, sink)
        if completed_df is not None:
            receipts_df = receipts_df.unionByName(
                completed_df, allowMissingColumns=True
            )
        return materialize_counted(receipts_df, receipts_path, **aggregates)


def read_receipts(
    spark: SparkSession, journals: Iterable[str], input_schema: str
) -> DataFrame:
    """Read the receipts in `journals`, with the transfer input columns given by `input_schema`."""
    receipt_paths = (storage.build_uri(journal, _RECEIPTS) for journal in journals)
    reader = spark.read.schema(f"{input_schema}, {RECEIPT_SCHEMA}").option(
        "recursiveFileLookup", True
    )
    return reader.parquet(*filter(storage.exists, receipt_paths))
