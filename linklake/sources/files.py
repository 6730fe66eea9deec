"""File stores for the staging area and the lake, each under a root path on shared storage.

Files are accessed by key and never listed, because listing a large flat folder doesn't scale.
Spark's `binaryFile` source is also unsuitable: it treats paths as glob patterns, and skips empty
files and names that start with `_` or `.`.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, nullcontext, suppress
from dataclasses import dataclass, field
from functools import partial

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from linklake.common import storage
from linklake.common.partitions import repartition_for_io, repartition_if_small
from linklake.common.rows import map_rows
from linklake.sources.folder import (
    ABSENT,
    PRESENT,
    INVALID_KEY_ERRNOS,
    UNREADABLE,
    FileReader,
    Folder,
    measure,
)
from linklake.sources.sink import Sink, TransferError

_REMOTE_THREADS = 16


@dataclass(frozen=True)
class FileStore:
    """A store of files under `root`. Methods take a DataFrame and the name of its key column.

    `filesystem` overrides the default file system for the root's URI scheme.
    """

    root: str
    filesystem: FileSystem | None = field(default=None, kw_only=True)

    def __post_init__(self) -> None:
        object.__setattr__(self, "root", storage.build_uri(self.root))

    @property
    def threads(self) -> int:
        """Number of files each task processes concurrently, to hide remote storage latency."""
        return 1 if storage.is_mounted(self.root) else _REMOTE_THREADS

    @property
    def open_folder(self) -> Callable[..., Folder]:
        """Factory that opens the store within a task. Pass a `partial_folder` to enable writes."""
        return partial(Folder, self.root, filesystem=self.filesystem)

    def create(self) -> None:
        """Create the root folder if it doesn't exist."""
        filesystem, base_path = storage.resolve(self.root, self.filesystem)
        filesystem.create_dir(base_path)

    def examine(
        self,
        df: DataFrame,
        key: str,
        output_schema: str,
        inspect_file: Callable[[FileReader, str], tuple],
    ) -> DataFrame:
        """Add the `output_schema` columns by calling `inspect_file(folder, key)` for each row."""
        open_folder = self.open_folder
        return map_rows(
            repartition_for_io(df),
            [key],
            output_schema,
            lambda: nullcontext(partial(inspect_file, open_folder())),
            threads=self.threads,
        )

    def probe(self, df: DataFrame, key: str) -> DataFrame:
        """Add a `state` column: `no_path`, `absent`, `unreadable` or `present`."""
        return self.examine(
            df, key, "state string", lambda folder, key: (folder.state(key),)
        )

    def scan(self, df: DataFrame, key: str) -> DataFrame:
        """Read each file and add its `state`, plus `n_bytes` and `sha256` if it is present."""
        return self.examine(
            df, key, "state string, n_bytes bigint, sha256 string", _scan_file
        )

    def send(self, transfers_df: DataFrame, sink: Sink) -> DataFrame:
        """Stream files to `sink`, acting as the source of a `transfers.transfer`."""
        open_folder = self.open_folder

        def open_reader():
            folder = open_folder()
            return nullcontext(lambda key: closing(_read_source_chunks(folder, key)))

        return sink.receive(
            repartition_for_io(transfers_df), open_reader, threads=self.threads
        )

    def unpack(self, packed_df: DataFrame, key: str) -> int:
        """Write each row's `content` to a file at its key. Null becomes an unreadable entry.

        Returns the number of rows whose key is not a valid file path in this store.
        """
        open_folder = self.open_folder
        with self.partial_folder() as staging_dir:
            results_df = map_rows(
                repartition_if_small(packed_df.select(key, "content")),
                [key, "content"],
                "refused boolean",
                lambda: nullcontext(partial(_unpack_file, open_folder(staging_dir))),
                drop=["content"],
                threads=self.threads,
            )
            return results_df.where("refused").count()

    @contextmanager
    def partial_folder(self) -> Iterator[str]:
        """Yield a new staging folder, deleted on exit along with any files left by failed tasks."""
        filesystem, base_path = storage.resolve(self.root, self.filesystem)
        name = f"_partial-{uuid.uuid4().hex}"
        filesystem.create_dir(f"{base_path}/{name}")
        try:
            yield name
        finally:
            # Tasks of a failed job may still be writing; don't let cleanup mask the job's error.
            with suppress(OSError):
                filesystem.delete_dir(f"{base_path}/{name}")


def _read_source_chunks(folder: FileReader, key: str) -> Iterator[bytes]:
    try:
        yield from folder.chunks(key)
    except FileNotFoundError as exc:
        raise TransferError(ABSENT) from exc


def _scan_file(folder: FileReader, key: str | None) -> tuple:
    state = folder.state(key)
    if state != PRESENT:
        return state, None, None
    try:
        return PRESENT, *measure(folder.chunks(key))
    except OSError:
        return UNREADABLE, None, None


def _unpack_file(folder: Folder, key: str, content: bytes | None) -> tuple:
    try:
        if content is None:
            folder.write_unreadable(key)
        else:
            folder.write(key, [content])
    except OSError as exc:
        if exc.errno not in INVALID_KEY_ERRNOS:
            raise
        return (True,)
    return (False,)
