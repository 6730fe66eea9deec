"""Validate and read ZIP archives.

An archive is valid if it starts with `PK`, its central directory is readable and every member
decompresses to its recorded size and CRC-32. Members are streamed in chunks to bound memory use.
"""

import codecs
import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from functools import partial
from itertools import batched
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linklake.common.partitions import repartition_if_small
from linklake.common.rows import map_rows
from linklake.functions.content import ZIP_MAGIC, looks_like_zip
from linklake.sources.files import FileStore
from linklake.sources.folder import (
    CHUNK_BYTES,
    PRESENT,
    UNREADABLE,
    FileReader,
    measure,
)

VALID = "valid"

_LINES_PER_BATCH = 10_000
_INSPECTION_SCHEMA = (
    "verdict string, "
    "members array<struct<member_no: int, member_name: string, n_bytes: bigint, sha256: string>>"
)


class ArchiveMember(NamedTuple):
    """A file in an archive. `member_no` is its 1-based position, counting directory entries."""

    member_no: int
    member_name: str
    n_bytes: int
    sha256: str


def inspect_stored_archives(df: DataFrame, store: FileStore, key: str) -> DataFrame:
    """Validate each row's file, adding `state`, `verdict` and, for valid archives, `members`.

    The verdict is `no_file`, `empty`, `not_zip`, `corrupt` or `valid`.
    """
    return store.examine(
        df, key, f"state string, {_INSPECTION_SCHEMA}", _inspect_stored
    )


def inspect_packed_archives(objects: DataFrame) -> DataFrame:
    """Validate `content` and replace it with `verdict` and `members`, dropping non-ZIP rows."""
    return map_rows(
        _filter_likely_archives(objects),
        ["content"],
        _INSPECTION_SCHEMA,
        lambda: nullcontext(lambda content: inspect_archive(io.BytesIO(content))),
        drop=["content"],
    )


def list_members(inspected: DataFrame, key: str) -> DataFrame:
    """Return one row per file in each valid archive."""
    return inspected.select(key, F.inline("members"))


def read_member_lines(objects: DataFrame, key: str, suffix: str) -> DataFrame:
    """Read each `line` of the members matching `*suffix` from the valid archives in `content`.

    Each row has the archive's `key`, the member's `member_no` and `sha256`, and a 1-based
    `line_no`.
    """
    archives = _filter_likely_archives(objects.select(key, "content"))
    row_ddl = "member_no int, sha256 string, line_no bigint, line string"
    return _flat_map_archives(
        archives, key, row_ddl, partial(_iter_member_lines, suffix=suffix)
    )


def read_member_records(archives: DataFrame, key: str, suffix: str) -> DataFrame:
    """Like `read_member_lines`, but return only `key` and each raw non-empty line as `record`.

    Members that aren't valid UTF-8 are decoded as ISO-8859-1. Lines are split on LF only, and a
    single trailing CR is stripped.
    """
    return _flat_map_archives(
        archives, key, "record string", partial(_iter_member_records, suffix=suffix)
    )


def inspect_archive(file: BinaryIO) -> tuple[str, list[ArchiveMember] | None]:
    """Validate an open file and return its verdict and, if valid, its non-directory members."""
    magic = file.read(len(ZIP_MAGIC))
    if magic != ZIP_MAGIC:
        return "not_zip" if magic else "empty", None
    members = []
    try:
        with zipfile.ZipFile(file) as archive:
            for member_no, entry in enumerate(archive.infolist(), 1):
                with archive.open(entry) as stream:
                    n_bytes, sha256 = measure(
                        iter(partial(stream.read, CHUNK_BYTES), b"")
                    )
                if n_bytes != entry.file_size:
                    return "corrupt", None
                if not entry.filename.endswith("/"):
                    members.append(
                        ArchiveMember(member_no, entry.filename, n_bytes, sha256)
                    )
    except MemoryError:
        raise
    except (
        Exception
    ):  # Each decompressor raises its own exception types on corrupt input.
        return "corrupt", None
    return VALID, members


def _filter_likely_archives(objects: DataFrame) -> DataFrame:
    return repartition_if_small(objects.where(looks_like_zip(F.col("content"))))


def _flat_map_archives(
    archives: DataFrame,
    key: str,
    row_ddl: str,
    read_rows: Callable[[BinaryIO], Iterator[tuple]],
) -> DataFrame:
    schema = StructType.fromDDL(f"{key} string, {row_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            (path, *line)
            for batch in batches
            for path, content in zip(
                batch[key].to_pylist(), batch["content"], strict=True
            )
            for line in read_rows(io.BytesIO(content.as_py() or b""))
        )
        for rows in batched(lines, _LINES_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return archives.select(key, "content").mapInArrow(extract_batches, schema)


def _open_members(
    file: BinaryIO, suffix: str
) -> Iterator[tuple[ArchiveMember, BinaryIO]]:
    """Yield matching members and their streams, or none if any part of the archive is corrupt."""
    _, members = inspect_archive(file)
    matching = [
        member
        for member in members or []
        if member.member_name.lower().endswith(suffix)
    ]
    if not matching:
        return
    with zipfile.ZipFile(file) as archive:
        for member in matching:
            with archive.open(archive.infolist()[member.member_no - 1]) as stream:
                yield member, stream


def _iter_member_lines(
    file: BinaryIO, suffix: str
) -> Iterator[tuple[int, str, int, str]]:
    for member, stream in _open_members(file, suffix):
        for line_no, line in enumerate(
            io.TextIOWrapper(stream, "utf-8", errors="replace"), 1
        ):
            yield member.member_no, member.sha256, line_no, line.removesuffix("\n")


def _iter_member_records(file: BinaryIO, suffix: str) -> Iterator[tuple[str]]:
    for _, stream in _open_members(file, suffix):
        encoding = "utf-8" if _is_utf8(stream) else "iso-8859-1"
        stream.seek(0)
        for line in stream:
            if record := line.removesuffix(b"\n").removesuffix(b"\r"):
                yield (record.decode(encoding),)


def _is_utf8(stream: BinaryIO) -> bool:
    try:
        return all(
            codecs.iterdecode(iter(partial(stream.read, CHUNK_BYTES), b""), "utf-8")
        )
    except UnicodeDecodeError:
        return False


def _inspect_stored(
    folder: FileReader, key: str | None
) -> tuple[str, str, list[ArchiveMember] | None]:
    if (state := folder.state(key)) != PRESENT:
        return state, "no_file", None
    try:
        with folder.open(key) as file:
            return state, *inspect_archive(_buffer_for_zipfile(file))
    except OSError:
        return UNREADABLE, "no_file", None


def _buffer_for_zipfile(file: pa.NativeFile) -> BinaryIO:
    """Buffer a file for `zipfile`.

    `zipfile` makes many small reads and seeks before the start of an archive with no members.
    """
    if file.size() <= CHUNK_BYTES:
        return io.BytesIO(file.read())
    return io.BufferedReader(file, CHUNK_BYTES)
