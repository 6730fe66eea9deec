"""Parallel CSV reader and writer for the dialect used by pandas and most spreadsheet tools.

Files are UTF-8 with a header and LF line endings. A field is quoted only if it contains a comma,
quote or line break, and quotes are doubled. Nulls and empty strings are written as empty fields.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import nullcontext
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linklake.common import storage
from linklake.common.partitions import repartition_for_io
from linklake.common.rows import RowHandler, map_rows, force_evaluation
from linklake.sources.files import FileStore
from linklake.sources.folder import ABSENT, CHUNK_BYTES

DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_QUOTE, _LINE_FEED = ord('"'), ord("\n")
_MIN_RANGE_BYTES = 2 << 20
_MAX_RANGE_BYTES = 32 << 20
_SIZE_SCHEMA = "n_bytes bigint"
_SUCCESS_MARKER = "_SUCCESS"
_REPLACED = "_replaced"


def export_csv(df: DataFrame, store: FileStore, key: str) -> None:
    """Write CSV part files with headers to the folder `key`, replacing any previous export.

    Spark writes to a staging folder that is then swapped in, so the two exports are never mixed.
    The previous export is archived under `_replaced`. Raises `ValueError` if the target contains
    anything other than an export, so a mistyped key can't replace other data in the lake.
    """
    existing_entries = storage.list_folder(
        storage.build_uri(store.root, key), store.filesystem
    )
    if any(
        not entry.base_name.startswith(("part-", "_", "."))
        for entry in existing_entries
    ):
        raise ValueError(f"{key} holds files that are not an export.")
    with store.partial_folder() as staging_dir:
        _write_parts(df, store, staging_dir, header=True)
        if existing_entries:
            archive_key = f"{_REPLACED}/{storage.unique_name()}/{key}"
            _move_folder(df.sparkSession, store, key, archive_key)
        _move_folder(df.sparkSession, store, f"{staging_dir}/parts", key)


def export_csv_object(df: DataFrame, store: FileStore, key: str) -> None:
    """Write a single CSV object with one header, atomically replacing any existing object.

    Part files are written in parallel. On a mounted file system they are also copied in parallel
    to their offsets in the output. Other stores require a single stream, which one task uploads.
    """
    concat_parts = (
        _concat_parts_in_place
        if storage.is_mounted(store.root)
        else _concat_parts_as_stream
    )
    with store.partial_folder() as staging_dir:
        parts = _write_parts(df, store, staging_dir, header=False)
        concat_parts(
            df.sparkSession, store, staging_dir, key, _format_header(df), parts
        )


def read_records(
    spark: SparkSession,
    path: str,
    range_bytes: int | None = None,
    filesystem: FileSystem | None = None,
) -> DataFrame:
    """Read each raw `record` of a CSV file or complete export, without headers or line endings.

    Spark reads a file with quoted line breaks in one task, because it can't tell where a record
    starts. Here a first pass counts the quotes in each byte range. A line feed ends a record if
    the number of quotes before it is even, so a second pass can read all ranges independently.
    """
    uri = storage.build_uri(path)
    info = storage.file_info(uri, filesystem)
    if (
        not info.is_file
        and not storage.file_info(f"{uri}/{_SUCCESS_MARKER}", filesystem).is_file
    ):
        raise FileNotFoundError(f"{uri} is not a complete export.")
    files = [info] if info.is_file else _list_data_files(uri, filesystem)
    root = uri.rpartition("/")[0] if info.is_file else uri
    open_folder = FileStore(root, filesystem=filesystem).open_folder
    sizes = {file.base_name: file.size for file in files if file.size}
    bytes_per_core = sum(sizes.values()) // spark.sparkContext.defaultParallelism + 1
    range_bytes = range_bytes or min(
        max(bytes_per_core, _MIN_RANGE_BYTES), _MAX_RANGE_BYTES
    )

    starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ).alias("start")
    ranges_df = _create_small_df(spark, sizes.items(), "file", "size").select(
        "file", starts
    )
    if any(size > range_bytes for size in sizes.values()):
        splits_df = _with_preceding_quote_count(ranges_df, open_folder, range_bytes)
    else:
        splits_df = ranges_df.withColumn("quotes_before", F.lit(0))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = open_folder()
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with folder.open(row["file"]) as stream:
                records = _read_records_in_range(
                    stream, row["start"], range_bytes, row["quotes_before"]
                )
            yield pa.record_batch({"record": pa.array(records, pa.string())})

    return repartition_for_io(splits_df).mapInArrow(read_splits, "record string")


def read_csv(
    spark: SparkSession, path: str, schema: str, filesystem: FileSystem | None = None
) -> DataFrame:
    """Parse a CSV file or export. Empty fields become null; a malformed record fails the job."""
    row = F.from_csv("record", schema, DIALECT | {"mode": "FAILFAST"})
    records_df = read_records(spark, path, filesystem=filesystem)
    return records_df.select(row.alias("row")).select("row.*")


def _with_preceding_quote_count(
    ranges_df: DataFrame, open_folder: Callable, range_bytes: int
) -> DataFrame:
    def count_quotes(file: str, start: int) -> tuple[int]:
        with open_folder().open(file) as stream:
            return (stream.read_at(range_bytes, start).count(_QUOTE),)

    # Each window partition has one row per byte range, not one per record.
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = _map_on_executors(ranges_df, "quotes bigint", count_quotes)
    return counts_df.withColumn(
        "quotes_before", F.zeroifnull(F.sum("quotes").over(preceding_window))
    )


def _read_records_in_range(
    stream: pa.NativeFile, start: int, length: int, quotes_before: int
) -> list[bytes]:
    """Read the record after each record delimiter in the range, which also skips the header."""
    stream.seek(start)
    data = stream.read(length)
    ends = _find_record_ends(data, quotes_before)
    if not ends:
        return []
    records = [data[end + 1 : next_end] for end, next_end in zip(ends, ends[1:])]

    last_record = bytearray(data[ends[-1] + 1 :])
    while chunk := stream.read(CHUNK_BYTES):
        chunk_ends = _find_record_ends(chunk, last_record.count(_QUOTE))
        if chunk_ends:
            return [*records, bytes(last_record + chunk[: chunk_ends[0]])]
        last_record += chunk
    return [*records, bytes(last_record)] if last_record else records


def _find_record_ends(data: bytes, quotes_before: int) -> list[int]:
    """Return the offsets of line feeds outside quoted fields."""
    codes = np.frombuffer(data, np.uint8)
    line_feeds = np.flatnonzero(codes == _LINE_FEED)
    quote_counts = quotes_before + np.searchsorted(
        np.flatnonzero(codes == _QUOTE), line_feeds
    )
    return line_feeds[quote_counts % 2 == 0].tolist()


def _write_parts(
    df: DataFrame, store: FileStore, work: str, header: bool
) -> dict[str, int]:
    """Write part files under the staging folder `work` and return their sizes by key."""
    path = storage.build_uri(store.root, work, "parts")
    df.write.options(**DIALECT).csv(path, header=header)
    parts = _list_data_files(path, store.filesystem)
    return {f"{work}/parts/{part.base_name}": part.size for part in parts}


def _move_folder(spark: SparkSession, store: FileStore, key: str, new_key: str) -> None:
    """Move a folder with a single rename, or file by file on the executors for an object store.

    On an object store, neither folder has a `_SUCCESS` marker while the move is in progress.
    """
    open_folder = store.open_folder
    if not storage.is_object_store(store.root):
        open_folder().rename(key, new_key)
        return

    def move_file(name: str, size: int) -> tuple[int]:
        folder = open_folder()
        if (
            folder.state(f"{new_key}/{name}") == ABSENT
        ):  # a previous task attempt may have moved it
            folder.rename(f"{key}/{name}", f"{new_key}/{name}")
        return (size,)

    entries = storage.list_folder(storage.build_uri(store.root, key), store.filesystem)
    sizes = {entry.base_name: entry.size for entry in entries if entry.is_file}
    if is_complete := sizes.pop(_SUCCESS_MARKER, None) is not None:
        open_folder().rename(f"{key}/{_SUCCESS_MARKER}", f"{new_key}/_MOVING")
    force_evaluation(
        _map_on_executors(
            _create_small_df(spark, sizes.items(), "name", "size"),
            _SIZE_SCHEMA,
            move_file,
        )
    )
    if is_complete:
        open_folder().rename(f"{new_key}/_MOVING", f"{new_key}/{_SUCCESS_MARKER}")


def _concat_parts_in_place(
    spark: SparkSession,
    store: FileStore,
    work: str,
    key: str,
    header: bytes,
    parts: dict[str, int],
) -> None:
    open_folder = store.open_folder
    folder = store.open_folder(work)
    temp_key = f"{work}/joined"
    folder.write(temp_key, [header])

    def copy_part(part: str, offset: int) -> tuple[int]:
        source = open_folder()
        with open(source.path(temp_key), "r+b") as target:
            target.seek(offset)
            return (sum(target.write(chunk) for chunk in source.chunks(part)),)

    offsets = list(zip(parts, accumulate(parts.values(), initial=len(header))))
    force_evaluation(
        _map_on_executors(
            _create_small_df(spark, offsets, "part", "offset"), _SIZE_SCHEMA, copy_part
        )
    )
    folder.rename(temp_key, key)


def _concat_parts_as_stream(
    spark: SparkSession,
    store: FileStore,
    work: str,
    key: str,
    header: bytes,
    parts: dict[str, int],
) -> None:
    open_folder = store.open_folder

    def upload_parts(_: int) -> tuple[int]:
        folder = open_folder(work)
        return folder.write(key, chain([header], *map(folder.chunks, parts)))[:1]

    force_evaluation(_map_on_executors(spark.range(1), _SIZE_SCHEMA, upload_parts))


def _map_on_executors(
    work: DataFrame, output_schema: str, handler: RowHandler
) -> DataFrame:
    return map_rows(
        repartition_for_io(work),
        work.columns,
        output_schema,
        lambda: nullcontext(handler),
    )


def _create_small_df(
    spark: SparkSession, rows: Iterable[tuple[str, int]], text: str, number: str
) -> DataFrame:
    schema = pa.schema({text: pa.string(), number: pa.int64()})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def _list_data_files(folder: str, filesystem: FileSystem | None) -> list[FileInfo]:
    entries = storage.list_folder(folder, filesystem)
    return [
        entry for entry in entries if entry.is_file and entry.base_name[0] not in "._"
    ]


def _format_header(df: DataFrame) -> bytes:
    return (",".join(map(_quote_field, df.columns)) + "\n").encode()


def _quote_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
