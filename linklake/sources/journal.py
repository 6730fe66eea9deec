"""A journal of completed transfers, so an interrupted job can resume without repeating them."""

import threading
import time
import uuid
from contextlib import AbstractContextManager
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.sources.folder import Folder

_JOURNAL_ENTRY_SCHEMA = (
    "key string, source string, n_bytes bigint, sha256 string, started_at timestamp_ntz, "
    "elapsed_ms bigint"
)
_FLUSH_SECONDS = 30


class JournalEntry(NamedTuple):
    """A record of a file successfully written to `key`."""

    key: str
    source: str
    n_bytes: int
    sha256: str
    started_at: datetime
    elapsed_ms: int


def read_journal(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest journal entry for each key."""
    latest_entry = F.max_by(F.struct(*JournalEntry._fields), "started_at").alias("last")
    return (
        spark.read.schema(_JOURNAL_ENTRY_SCHEMA)
        .parquet(root)
        .groupBy("key")
        .agg(latest_entry)
        .select("last.*")
    )


class JournalWriter(AbstractContextManager):
    """Buffers one task's entries, flushing periodically and on exit. A no-op without a `root`."""

    def __init__(self, root: str | None):
        self._folder = Folder(root, "_partial") if root else None
        self._notes: list[dict] = []
        self._flushed_at = time.monotonic()
        self._lock = threading.Lock()

    def add(self, entry: JournalEntry) -> None:
        """Add an entry to the journal. Thread-safe."""
        if self._folder is None:
            return
        with self._lock:
            self._notes.append(entry._asdict())
            if time.monotonic() - self._flushed_at >= _FLUSH_SECONDS:
                self._flush()

    def __exit__(self, *exc_info) -> None:
        if self._notes:
            self._flush()

    def _flush(self) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist(self._notes), buffer)
        self._folder.write(f"{uuid.uuid4().hex}.parquet", [buffer.getvalue()])
        self._notes, self._flushed_at = [], time.monotonic()
