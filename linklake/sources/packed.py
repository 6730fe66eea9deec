"""A file store whose initial contents are rows in a table, such as a dataset or a backup.

The table is never unpacked, so the number of files a run accesses depends on its workload rather
than on the total size of the store.
"""

from collections.abc import Callable, Iterator
from contextlib import closing, nullcontext
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.common import storage
from linklake.common.joins import lookup, lookup_content
from linklake.common.rows import map_rows
from linklake.common.scratch import materialize
from linklake.functions.content import byte_length, sha256
from linklake.sources.files import FileStore
from linklake.sources.folder import (
    ABSENT,
    NO_PATH,
    PRESENT,
    UNREADABLE,
    FileReader,
    Folder,
)
from linklake.sources.sink import Sink

_PACKED_COLUMNS = ["_is_packed", "_content"]


@dataclass(frozen=True)
class PackedStore(FileStore):
    """A store backed by the `packed` table. Files written under `root` take precedence.

    `packed` has two columns: a unique key and the file content, which is null if unreadable.
    """

    packed: DataFrame

    def probe(self, rows: DataFrame, key: str) -> DataFrame:
        # Materialize because a transfer usually follows, and its join strategy depends on input size.
        return materialize(self._describe(rows, key, FileStore.probe))

    def scan(self, rows: DataFrame, key: str) -> DataFrame:
        content = F.col("_content")
        stats = {"n_bytes": byte_length(content), "sha256": sha256(content)}
        return self._describe(rows, key, FileStore.scan, **stats)

    def examine(
        self,
        rows: DataFrame,
        key: str,
        output_schema: str,
        inspect_file: Callable[[FileReader, str], tuple],
    ) -> DataFrame:
        open_folder = self.open_folder

        def open_handler():
            folder = open_folder()
            return nullcontext(
                lambda key, *entry: inspect_file(
                    _resolve_file_reader(folder, key, *entry), key
                )
            )

        joined_df = self._with_entries(rows, key)
        input_cols = [key, *_PACKED_COLUMNS]
        return map_rows(
            joined_df,
            input_cols,
            output_schema,
            open_handler,
            drop=_PACKED_COLUMNS,
            threads=self.threads,
        )

    def send(self, transfers_df: DataFrame, sink: Sink) -> DataFrame:
        open_folder = self.open_folder

        def open_reader():
            folder = open_folder()
            return nullcontext(
                lambda key, *entry: closing(
                    _resolve_file_reader(folder, key, *entry).chunks(key)
                )
            )

        joined_df = self._with_entries(transfers_df, sink.source)
        return sink.receive(joined_df, open_reader, _PACKED_COLUMNS, self.threads)

    def _with_entries(self, rows: DataFrame, key: str) -> DataFrame:
        entries_df = self.packed.toDF(key, "_content").withColumn(
            "_is_packed", F.lit(True)
        )
        return lookup_content(rows, entries_df, key).select(
            *rows.columns, *_PACKED_COLUMNS
        )

    def _describe(
        self, rows: DataFrame, key: str, describe_written: Callable, **stats: Column
    ) -> DataFrame:
        """Add `state` and the `stats` columns, computing them before the join for packed files."""
        metadata_cols = {
            "state": F.nvl2("_content", F.lit(PRESENT), F.lit(UNREADABLE))
        } | stats
        metadata_struct = F.struct(
            *(col.alias(name) for name, col in metadata_cols.items())
        ).alias("_packed")
        packed_df = self.packed.toDF(key, "_content").select(key, metadata_struct)

        if storage.may_have_entries(self.root):
            written_df = describe_written(FileStore(self.root), rows, key)
        else:
            absent_state = {"state": F.nvl2(key, F.lit(ABSENT), F.lit(NO_PATH))}
            written_df = rows.withColumns(
                dict.fromkeys(stats, F.lit(None)) | absent_state
            )

        is_packed = (F.col("state") == ABSENT) & F.col("_packed").isNotNull()
        merged_cols = (
            F.when(is_packed, F.col("_packed")[name]).otherwise(F.col(name)).alias(name)
            for name in metadata_cols
        )
        return lookup(written_df, packed_df, key, keys_like=rows).select(
            *rows.columns, *merged_cols
        )


@dataclass(frozen=True)
class _PackedFile:
    """A `FileReader` over content stored inline in a row."""

    content: bytes | None

    def state(self, key: str) -> str:
        return UNREADABLE if self.content is None else PRESENT

    def open(self, key: str) -> pa.NativeFile:
        return pa.BufferReader(next(self.chunks(key)))

    def chunks(self, key: str) -> Iterator[bytes]:
        if self.content is None:
            raise OSError(f"{key} is unreadable")
        yield self.content


def _resolve_file_reader(
    folder: Folder, key: str, is_packed: bool | None, content: bytes | None
) -> FileReader:
    return _PackedFile(content) if is_packed and folder.state(key) == ABSENT else folder
