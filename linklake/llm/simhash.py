"""Near-duplicate detection and removal with SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the similarity
search (see `hamming`), so exact duplicates add no search cost. Near-duplicate groups are the
connected components of the resulting graph.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linklake.common.joins import lookup
from linklake.common.scratch import materialize, materialize_counted
from linklake.llm.batches import (
    as_objects,
    apply_sliced_udf,
    unused_column_name,
    text_bytes,
)
from linklake.llm.hamming import find_spanning_edges
from linklake.operators.graph import connected_components

_SEED = 42
_HASH_BATCH_SIZE = 65_535


def simhash(text: str | Column = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of each full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in the XXH64 of more than half of the shingles, counting duplicates. A text with fewer than
    `shingle_words` words is a single shingle. Null, empty and blank texts have fingerprint 0.
    """
    return apply_sliced_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
        text_bytes(text),
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, the hex `fingerprint` of its `text`, and its `component_id`.

    Fingerprints within a Hamming distance of `max_distance` are connected, and `component_id` is
    the smallest `doc_id` in the connected component. Texts without words form one group. A row with
    a null ID is grouped like any other but never supplies the group's ID. Duplicate rows are
    preserved, other columns are ignored, and empty input produces no groups.
    """
    grouped = _with_group_representative(
        docs, F.col("doc_id"), shingle_words, max_distance
    )
    return grouped.select(
        F.col("member").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, with all its columns.

    Null IDs sort last. Exactly one row is kept per group, even if IDs or entire rows are
    duplicated. Empty input produces empty output.
    """
    is_null_id = F.isnull("doc_id").alias("no_id")
    text_hash = F.xxhash64("text").alias("text_hash")
    member_key = F.struct(is_null_id, "doc_id", text_hash)
    key_col = unused_column_name(docs, "member")
    grouped = materialize(
        _with_group_representative(docs, member_key, shingle_words, max_distance)
    )
    duplicates, totals = materialize_counted(
        grouped.groupBy("member", (F.col("member") == F.col("first")).alias("stays"))
        .count()
        .where("NOT stays OR count > 1"),
        n_repeated=F.count_if("stays"),
    )
    keys_to_drop = duplicates.where("NOT stays").select(F.col("member").alias(key_col))
    all_keys = grouped.select(F.col("member").alias(key_col))
    retained = lookup(
        docs.withColumn(key_col, member_key),
        keys_to_drop,
        key_col,
        "left_anti",
        keys_like=all_keys,
    )
    return (
        retained.dropDuplicates([key_col]) if totals["n_repeated"] else retained
    ).drop(key_col)


def _with_group_representative(
    docs: DataFrame, member_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `member` key, `fingerprint`, and its group's smallest key as `first`."""
    fingerprints = materialize(
        docs.select(
            member_key.alias("member"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    min_member = F.min("member").alias("first")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            min_member, F.count("*").alias("n_rows")
        )
    )
    components = connected_components(find_spanning_edges(distinct, max_distance))
    # Most documents are singletons and need no entry in the lookup table.
    non_singletons = materialize(
        distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .where("component IS NOT NULL OR n_rows > 1")
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = non_singletons.groupBy("component").agg(
        F.min("first").alias("first")
    )
    groups = materialize(
        lookup(non_singletons.drop("first"), representatives, "component").drop(
            "component"
        )
    )
    return lookup(fingerprints, groups, "fingerprint").withColumn(
        "first", F.coalesce("first", "member")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for bits, text in zip(fingerprint_bits, as_objects(texts), strict=True):
        words = text.lower().split()
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            hash_bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += hash_bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        bits[:] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))
