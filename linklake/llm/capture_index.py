"""A two-level index that maps URLs to web archive records.

The lower level has one CDXJ line per capture: its key, its timestamp and its location as JSON. Keys
begin with the reversed host, so a domain and its subdomains sort together. The sorted lines are
compressed in blocks. The upper level is a sparse index with the first key and the byte range of
each block, so a lookup is a binary search followed by a range read of one or two blocks.

Both levels are sharded by range partition. No machine holds the whole sparse index, and the
captures of a hot URL can span several shards.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched
from math import inf
from typing import Self

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.common.partitions import get_shuffle_partitions
from linklake.common.scratch import materialize
from linklake.common.storage import build_uri, make_folder, read_bytes, write_bytes
from linklake.llm.batches import as_objects, apply_sliced_udf, to_valid_utf8
from linklake.llm.gzip_members import GzipMemberReader, MemberWriter

CAPTURES_SCHEMA = "url string, date string, record_type string, file string, offset bigint, length bigint"

_SHARDS_SCHEMA = "number bigint, name string, key string"
_URL_PATTERN = (
    r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?]*@)?(?:www\d*\.)?"
    r"([^/?]+?)\.?(:\d*)?(/[^?]*)?(?:\?(.*))?\z"
)
_LINES_PER_BATCH = 4096


def target_uri(url: str | Column) -> Column:
    """Sanitize a URL for use in a WARC header.

    Spaces and control characters become `%20`. A null or empty URL becomes `about:blank`.
    """
    uri = F.coalesce(F.nullif(to_valid_utf8(url), F.lit("")), F.lit("about:blank"))
    return F.regexp_replace(uri, r"[\x00-\x20\x7F]", "%20")


def surt_key(url: str | Column) -> Column:
    """The sort key of an address: `http://www.Example.org/a?c&b#d` gives `org,example)/a?b&c`.

    The key of anything without a host is its `target_uri` in lower case, without the fragment.
    """

    def build_key(parts: Column) -> Column:
        host, port, path, query = (parts[i] for i in range(4))
        surt = F.concat(
            _reverse_host(host),
            F.when(port.isin(":", ":80", ":443"), "").otherwise(port),
            F.when(path == "", ")/").otherwise(F.concat(F.lit(")"), path)),
            F.when(query == "", "").otherwise("?"),
            F.array_join(F.sort_array(F.split(query, "&")), "&"),
        )
        return F.when(F.size(parts) == 1, host).otherwise(surt)

    cleaned = F.substring_index(F.lower(target_uri(url)), "#", 1)
    # Bind the parts to a lambda argument so Spark parses the URL once, not once per reference.
    parsed = F.split(F.regexp_replace(cleaned, _URL_PATTERN, "$1 $2 $3 $4"), " ")
    return F.transform(F.array(parsed), build_key)[0]


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in `folder`, with each shard's name and first key in sort order."""

    folder: str
    shard_names: list[str]
    shard_keys: list[str]

    @classmethod
    def write(
        cls, captures: DataFrame, folder: str, lines_per_block: int = 1000
    ) -> Self:
        """Build an index in a new folder from a materialized table with `CAPTURES_SCHEMA`."""
        timestamp = F.regexp_replace("date", r"\D", "")
        line = F.concat_ws(
            " ", surt_key("url"), timestamp, F.to_json(F.struct(*captures.columns))
        )
        lines = captures.select(line.alias("line")).repartitionByRange("line")
        make_folder(folder)
        write_shard = partial(
            _write_shard, folder=folder, lines_per_block=lines_per_block
        )
        shards = lines.sortWithinPartitions("line").mapInArrow(
            write_shard, _SHARDS_SCHEMA
        )
        materialize(shards, build_uri(folder, "shards"))
        return cls.open(captures.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open an index created by a completed `write`."""
        shards = sorted(
            spark.read.schema(_SHARDS_SCHEMA)
            .parquet(build_uri(folder, "shards"))
            .collect()
        )
        return cls(
            folder, [shard.name for shard in shards], [shard.key for shard in shards]
        )

    def find(self, urls: DataFrame) -> DataFrame:
        """Return each capture matching the SURT key of any `url` once, with `CAPTURES_SCHEMA`."""
        return self._with_prefixes(urls.select(F.concat(surt_key("url"), F.lit(" "))))

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return distinct captures of each `domain` and its subdomains, with `CAPTURES_SCHEMA`."""
        host = _reverse_host(F.regexp_replace(F.lower("domain"), r"^www\d*\.", ""))
        prefixes = F.explode(
            F.array(*(F.concat(host, F.lit(separator)) for separator in "),:"))
        )
        return self._with_prefixes(
            domains.where("domain != ''").select(prefixes)
        ).distinct()

    def _with_prefixes(self, prefixes: DataFrame) -> DataFrame:
        def find_candidate_shards(batch: pa.Array) -> pa.Array:
            shards = (
                _candidate_range(self.shard_keys, prefix)
                for prefix in as_objects(batch)
            )
            return pa.array(map(list, shards), pa.list_(pa.int32()))

        shards = F.explode(
            apply_sliced_udf(find_candidate_shards, "array<int>", F.col("prefix"))
        )
        lookups = materialize(
            prefixes.toDF("prefix").distinct().withColumn("shard", shards)
        )
        return (
            lookups.repartitionByRange(
                get_shuffle_partitions(lookups.sparkSession), "shard", "prefix"
            )
            .sortWithinPartitions("shard", "prefix")
            .mapInArrow(self._search, "json string")
            .select(F.from_json("json", CAPTURES_SCHEMA).alias("capture"))
            .select("capture.*")
        )

    def _search(self, lookups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the JSON of the captures that match each (shard, prefix) lookup.

        Lookups are sorted, so a task only needs to cache its most recent sparse index and blocks.
        """

        @lru_cache(1)
        def read_sparse_index(name: str) -> tuple[list[str], list[tuple[int, int]]]:
            index_text = read_bytes(build_uri(self.folder, f"{name}.idx")).decode()
            entries = [entry.split("\t") for entry in index_text.split("\n")]
            return [key for key, _, _ in entries], [
                (int(pos), int(size)) for _, pos, size in entries
            ]

        @lru_cache(2)
        def read_block(name: str, offset: int, length: int) -> list[str]:
            return reader.read(name, offset, length).decode().split("\n")[:-1]

        def iter_matching_lines() -> Iterator[str]:
            for batch in lookups:
                for shard, prefix in zip(
                    batch["shard"].to_numpy(), as_objects(batch["prefix"])
                ):
                    first_keys, byte_ranges = read_sparse_index(
                        name := self.shard_names[shard]
                    )
                    for block_id in _candidate_range(first_keys, prefix):
                        lines = read_block(name, *byte_ranges[block_id])
                        yield from lines[_prefix_slice(lines, prefix)]

        with GzipMemberReader(self.folder) as reader:
            for matches in batched(iter_matching_lines(), _LINES_PER_BATCH):
                yield pa.record_batch(
                    {"json": [line.split(" ", 2)[2] for line in matches]}
                )


def _reverse_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def _candidate_range(first_keys: list[str], prefix: str) -> range:
    """Return the range of shards or blocks that may contain `prefix`, given their first keys."""
    matching = _prefix_slice(first_keys, prefix)
    return range(max(matching.start - 1, 0), matching.stop)


def _prefix_slice(sorted_values: list[str], prefix: str) -> slice:
    """Return the slice of values starting with `prefix`, which must end in an ASCII separator."""
    upper_bound = prefix[:-1] + chr(ord(prefix[-1]) + 1)
    return slice(
        bisect_left(sorted_values, prefix), bisect_left(sorted_values, upper_bound)
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, lines_per_block: int
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in as_objects(batch["line"]))
    sparse_index = []
    with MemberWriter(folder, ".cdxj.gz", inf) as writer:
        for block in batched(lines, lines_per_block):
            name, offset, length = writer.append(
                "".join(f"{line}\n" for line in block).encode()
            )
            sparse_index.append((_extract_line_key(block[0]), offset, length))
    if sparse_index:
        index_text = "\n".join("\t".join(map(str, entry)) for entry in sparse_index)
        write_bytes(build_uri(folder, f"{name}.idx"), index_text.encode())
        shard = {
            "number": TaskContext.get().partitionId(),
            "name": name,
            "key": sparse_index[0][0],
        }
        yield pa.RecordBatch.from_pylist([shard])


def _extract_line_key(line: str) -> str:
    """Return a line's key, including the trailing space so it sorts the same way as the line."""
    return line[: line.index(" ") + 1]
