"""The transfer sink, which writes files from a source to the destination store."""

import errno
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame

from linklake.common.rows import RowHandler, map_rows
from linklake.functions.times import utc_now
from linklake.sources.folder import Folder
from linklake.sources.journal import JournalWriter, JournalEntry

RECEIPT_SCHEMA = "n_bytes bigint, sha256 string, error string, started_at timestamp_ntz, elapsed_ms bigint"

# A full or read-only store would mark every file as permanently failed, so fail the job instead.
_FATAL_STORAGE_ERRNOS = (errno.ENOSPC, errno.EDQUOT, errno.EROFS)

Reader = Callable[..., AbstractContextManager[Iterable[bytes]]]


class TransferError(Exception):
    """Raised when a source can't provide a file. The message is recorded as that file's `error`."""


@dataclass(frozen=True)
class Sink:
    """Writes files to a store. `source` and `key` are column names in the input DataFrame."""

    source: str
    key: str
    open_folder: Callable[[], Folder]
    threads: int
    journal: str | None

    def receive(
        self,
        transfers_df: DataFrame,
        open_reader: Callable[[], AbstractContextManager[Reader]],
        extra: Sequence[str] = (),
        threads: int = 1,
        lane: str | None = None,
    ) -> DataFrame:
        """Write each row's file and add the `RECEIPT_SCHEMA` columns.

        Each task opens one reader. `reader(source, *extra)` provides a file's chunks, and the
        `extra` columns are dropped afterwards. See `map_rows` for `threads` and `lane`.
        """

        @contextmanager
        def open_handler() -> Iterator[RowHandler]:
            folder = self.open_folder()
            with open_reader() as read, JournalWriter(self.journal) as journal:
                yield partial(_receive_file, read, folder, journal)

        input_cols = [self.key, self.source, *extra]
        threads = max(threads, self.threads)
        return map_rows(
            transfers_df,
            input_cols,
            RECEIPT_SCHEMA,
            open_handler,
            drop=extra,
            threads=threads,
            lane=lane,
        )


def read_inline(
    source: str, content: bytes | None, failure: str = "unreadable"
) -> AbstractContextManager[Iterable[bytes]]:
    """Read content stored inline in a row. Raises `TransferError(failure)` if it is null."""
    if content is None:
        raise TransferError(failure)
    return nullcontext([content])


def _receive_file(
    read: Reader,
    folder: Folder,
    journal: JournalWriter,
    key: str | None,
    source: str | None,
    *extra,
) -> tuple:
    started_at = utc_now()
    timer_start = time.monotonic()
    n_bytes, sha256, error = _copy(read, folder, key, source, extra)
    elapsed_ms = ceil(1000 * (time.monotonic() - timer_start))
    if error is None:
        journal.add(JournalEntry(key, source, n_bytes, sha256, started_at, elapsed_ms))
    return n_bytes, sha256, error, started_at, elapsed_ms


def _copy(
    read: Reader, folder: Folder, key: str | None, source: str | None, extra: tuple
) -> tuple:
    """Copy one file and return `(n_bytes, sha256, error)`."""
    if key is None or source is None:
        return None, None, "skipped"
    try:
        with read(source, *extra) as chunks:
            return *folder.write(key, chunks), None
    except TransferError as exc:
        return None, None, str(exc)
    except OSError as exc:
        if exc.errno in _FATAL_STORAGE_ERRNOS:
            raise
        return None, None, f"storage: {exc}"
