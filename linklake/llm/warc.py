"""Write pages to WARC 1.1 archives and read them back by random access through a capture index.

Executors write the files with one gzip member per record, so fetching a record takes a single range
read. Payloads are deduplicated: each is stored once, and duplicates become `revisit` records.
"""

import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linklake.common.joins import lookup, lookup_content
from linklake.common.partitions import get_shuffle_partitions
from linklake.common.scratch import materialize, materialize_counted
from linklake.common.storage import build_uri, make_folder
from linklake.llm.batches import as_objects, to_valid_utf8
from linklake.llm.capture_index import CAPTURES_SCHEMA, CaptureIndex, target_uri
from linklake.llm.gzip_members import GzipMemberReader, MemberWriter

RECORD_SCHEMA = (
    "page_id bigint, url string, date string, record_id string, record_type string, "
    "refers_to string, refers_to_url string, payload_digest string, payload binary"
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"
_BYTES_PER_RANGE = 1 << 18
_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class WarcArchive:
    """A folder containing `records/*.warc.gz`, a `captures` table listing them, and an `index`.

    A failed task may leave an orphan file in `records`. It isn't in `captures` and is never read.
    """

    root: str
    index: CaptureIndex

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        root: str,
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        max_file_bytes: int = 10**9,
        lines_per_block: int = 1000,
    ) -> Self:
        """Archive the `page_id`, `url` and `html` of every page in a new folder.

        The payload is the UTF-8 encoded `html`, or empty if that is null. Among pages with
        identical payloads of at least `min_revisit_bytes`, the one with the smallest ID (nulls
        last, ties broken by URL) gets the response record and the rest get revisit records. Rows
        are deduplicated on all three columns, and URLs are stored as returned by `target_uri`.
        Other columns are ignored, and empty input produces an archive with no records.
        """
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        make_folder(folder := build_uri(root, "records"))
        write_partition = partial(
            _write_records, folder=folder, date=date, max_bytes=max_file_bytes
        )
        written = _with_original_refs(pages, min_revisit_bytes).mapInArrow(
            write_partition, CAPTURES_SCHEMA
        )
        captures = materialize(written, build_uri(root, "captures"))
        return cls(
            root,
            CaptureIndex.write(captures, build_uri(root, "index"), lines_per_block),
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open an archive created by a successful `write`."""
        return cls(root, CaptureIndex.open(spark, build_uri(root, "index")))

    def records(self, captures: DataFrame) -> DataFrame:
        """Read the records for captures returned by the index, as `RECORD_SCHEMA` rows.

        Revisit records have a null `payload`. A payload digest mismatch fails the job.
        """
        offset_bucket = F.expr(f"offset div {_BYTES_PER_RANGE}")
        schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
        read_partition = partial(
            _read_records, folder=build_uri(self.root, "records"), schema=schema
        )
        return (
            captures.select("file", "offset", "length")
            .repartition(
                get_shuffle_partitions(captures.sparkSession), "file", offset_bucket
            )
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, RECORD_SCHEMA)
        )

    def pages(self, captures: DataFrame) -> DataFrame:
        """Read each capture's `page_id`, `url` and `html`, resolving revisits to their response."""
        captures = materialize(captures)
        is_revisit = F.col("record_type") == "revisit"
        revisits = materialize(self.records(captures.where(is_revisit)).drop("payload"))
        referenced = self.index.find(
            revisits.select(F.col("refers_to_url").alias("url"))
        )
        payloads = self.records(referenced.where(~is_revisit)).select(
            "record_id", "payload"
        )
        payloads = materialize(payloads.withColumnRenamed("record_id", "refers_to"))
        return (
            self.records(captures.where(~is_revisit))
            .unionByName(lookup_content(revisits, payloads, "refers_to"))
            .select("page_id", "url", F.col("payload").cast("string").alias("html"))
        )


def _with_original_refs(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original_id` and `original_url`, which identify the first page with a shared payload.

    The lookup table contains only duplicated payloads, so both columns are null for other pages.
    """
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        target_uri("url").alias("url"),
        to_valid_utf8("html").cast("binary").alias("payload"),
    ).withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    digests = materialize(
        payloads.withColumn("n_bytes", F.length("payload")).drop("payload")
    )
    first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url"))
    duplicates, totals = materialize_counted(
        digests.groupBy("sha256", "n_bytes", "page_id", "url")
        .count()
        .groupBy("sha256", "n_bytes")
        .agg(
            first_page.alias("first"),
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_pages"),
        )
        .where("n_rows > 1"),
        n_repeated=F.count_if(F.col("n_rows") > F.col("n_pages")),
    )
    originals = duplicates.where(F.col("n_bytes") >= min_bytes).selectExpr(
        "sha256", "first.page_id AS original_id", "first.url AS original_url"
    )
    if totals["n_repeated"]:
        payloads = payloads.dropDuplicates(["sha256", "page_id", "url"])
    return lookup(payloads, originals, "sha256", keys_like=digests)


def _write_records(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    with MemberWriter(folder, ".warc.gz", max_bytes) as writer:
        for batch in batches:
            captures = []
            for page, payload in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"]
            ):
                record_type, record = _build_record(payload.as_py(), date, **page)
                location = dict(
                    zip(
                        ("file", "offset", "length"), writer.append(record), strict=True
                    )
                )
                captures.append(
                    dict(
                        url=page["url"], date=date, record_type=record_type, **location
                    )
                )
            yield pa.RecordBatch.from_pylist(captures)


def _build_record(
    payload: bytes,
    date: str,
    *,
    sha256: bytes,
    page_id: int | None,
    url: str,
    original_id: int | None,
    original_url: str | None,
) -> tuple[str, bytes]:
    """Serialize a page as a WARC record and return the record's type and bytes."""

    def build_record_id(target_id: int | None, target_url: str) -> str:
        capture_key = f"{target_url} {date} {target_id} {sha256.hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"

    is_revisit = original_url is not None and (original_id, original_url) != (
        page_id,
        url,
    )
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id(original_id, original_url),
            "WARC-Refers-To-Target-URI": original_url,
            "WARC-Refers-To-Date": date,
        }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        headers["WARC-Type"],
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _DOUBLE_CRLF
        + block
        + _DOUBLE_CRLF,
    )


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    with GzipMemberReader(folder) as reader:
        for batch in batches:
            for location in zip(*map(as_objects, batch.columns), strict=True):
                records.append(_parse_record(record := reader.read(*location)))
                if (n_bytes := n_bytes + len(record)) >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(_DOUBLE_CRLF)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == "response":
        payload = body[
            body.index(_DOUBLE_CRLF)
            + len(_DOUBLE_CRLF) : int(headers["Content-Length"])
        ]
        if _sha1_base32(payload) != digest:
            raise ValueError(
                f"The payload of {headers['WARC-Record-ID']} has another digest."
            )
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "date": headers["WARC-Date"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": headers.get("WARC-Refers-To"),
        "refers_to_url": headers.get("WARC-Refers-To-Target-URI"),
        "payload_digest": digest,
        "payload": payload,
    }


def _sha1_base32(content: bytes) -> str:
    return b32encode(hashlib.sha1(content).digest()).decode()
