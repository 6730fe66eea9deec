"""Skew-aware joins that keep tasks balanced when there are hot keys.

A single label, URL or host often accounts for 10% or more of a table. Aggregations tolerate this
through map-side partial aggregation; joins need this module, and windows need
`ordering.RangePartitionedWindow`. A side is broadcast only if it is within the session's broadcast
threshold, and there is always a fallback.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linklake.common.bloom import bloom_prefilter
from linklake.common.partitions import (
    has_full_parallelism,
    repartition_to_cores,
    get_shuffle_partitions,
    repartition_if_small,
)
from linklake.common.salting import (
    SKEW_SAMPLE_FRACTION,
    SALT_COL,
    compute_salt_counts,
    salt_join_inputs,
)
from linklake.common.scratch import checkpoint
from linklake.common.sizes import is_broadcastable


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with one row per join key.

    Equivalent to `rows.join(table, on, how)` for inner, left, semi and anti joins. If both sides
    exceed the broadcast threshold, keys with more rows than an average partition are salted across
    as many partitions as needed. With a large table, `rows` is scanned twice; if that is
    expensive, pass a cheaper DataFrame containing all of its keys as `keys_like`.

    If `distinct` is set, `rows` is deduplicated in the same shuffle as the join.

    Adaptive query execution alone is not enough: it can't split a skewed join when the lookup
    table is an aggregate.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_df = rows.distinct() if distinct else rows
    if is_broadcastable(table):
        return left_df.join(table, keys, how)
    keys_like = rows if keys_like is None else keys_like
    if is_broadcastable(keys_like):
        return left_df.join(
            table if how == "inner" else _prefilter_by_keys(table, keys_like, keys),
            keys,
            how,
        )
    if distinct:
        rows, table = _salt_and_deduplicate(rows, table, keys)
    else:
        salt_counts = compute_salt_counts(keys_like, keys, SKEW_SAMPLE_FRACTION)
        rows, table = salt_join_inputs(rows, table, keys, salt_counts)
    return rows.join(table, [*keys, SALT_COL], how).drop(SALT_COL)


def sort_merge_lookup(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Run an inner `lookup` as a sort-merge join, so each task holds only its own partition.

    Neither side is broadcast. Use this for highly compressible tables that are much larger in
    memory than on disk.
    """
    rows, table = salt_join_inputs(
        rows, table, keys, compute_salt_counts(rows, keys, SKEW_SAMPLE_FRACTION)
    )
    return rows.join(table.hint("merge"), [*keys, SALT_COL]).drop(SALT_COL)


def lookup_content(
    work: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a left or inner `lookup` of file or page content for downstream writing or parsing.

    The content table is never broadcast: duplicate content is stored once, so its size on disk is
    unreliable. A small work list is broadcast instead. For a large one, a Bloom filter drops
    unreferenced content before the shuffle. In both cases, content is replicated only for hot
    keys, once per task that processes the key.
    """
    if not is_broadcastable(work):
        salt_counts = compute_salt_counts(work, [key])
        salted_df, content_df = salt_join_inputs(
            work, bloom_prefilter(table, work, key), [key], salt_counts
        )
        joined_df = salted_df.join(content_df.hint("merge"), [key, SALT_COL], how).drop(
            SALT_COL
        )
        return repartition_if_small(joined_df, table)

    is_large = has_full_parallelism(table)
    if is_large and (salt_counts := compute_salt_counts(work, [key])):
        content_df = table.join(F.broadcast(work.select(key)), key, "left_semi")
        salted_df, content_df = salt_join_inputs(work, content_df, [key], salt_counts)
        repartitioned_df = content_df.repartition(
            get_shuffle_partitions(work.sparkSession), key, SALT_COL
        )
        joined_df = (
            F.broadcast(salted_df)
            .join(repartitioned_df, [key, SALT_COL])
            .drop(SALT_COL)
        )
    else:
        joined_df = F.broadcast(work).join(table, key)
    if how == "left":
        joined_df = joined_df.unionByName(
            anti_join(work, table, key), allowMissingColumns=True
        )
    return joined_df if is_large else repartition_to_cores(joined_df)


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large `table` to `keys_df`, pruning unmatched rows before any shuffle."""
    if is_broadcastable(keys_df):
        return table.join(keys_df, key, "left_semi")
    return bloom_prefilter(table, keys_df, key).join(
        keys_df.distinct(), key, "left_semi"
    )


def anti_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the `rows` with no matching key in `table`. Only `table` may be skewed."""
    keys_df = table.select(key)
    if not is_broadcastable(keys_df):
        keys_df = (
            _prefilter_by_keys(keys_df, rows, [key])
            if is_broadcastable(rows)
            else keys_df
        ).distinct()
    return rows.join(keys_df, key, "left_anti")


def _salt_and_deduplicate(
    rows: DataFrame, table: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides salted, with `rows` deduplicated and partitioned for the join.

    All duplicates of a row go to the same task. Rows frequent enough to overload that task are
    deduplicated first.
    """
    sample_df = checkpoint(rows.sample(fraction=SKEW_SAMPLE_FRACTION, seed=0))
    salt_counts = compute_salt_counts(sample_df, keys)
    if salt_counts and (hot_rows := compute_salt_counts(sample_df, rows.columns)):
        is_hot = F.xxhash64(*rows.columns).isin(*hot_rows)
        rows = rows.where(~is_hot).union(rows.where(is_hot).distinct())
    salted_df, table = salt_join_inputs(
        rows, table, keys, salt_counts, part_copies=False
    )

    # Spark drops a constant salt from the join keys, and the partitioning must match those keys.
    join_keys = [*keys, SALT_COL] if salt_counts else keys
    # Double the partition count so that tasks keep their usual size if every row appears twice.
    repartitioned_df = salted_df.repartition(
        2 * get_shuffle_partitions(rows.sparkSession), *join_keys
    )
    # A window shares the sort that the join needs anyway, whereas `distinct` adds hash tables.
    dedup_window = Window.partitionBy(*join_keys, *rows.drop(*keys).columns).orderBy(
        *keys
    )
    numbered_df = repartitioned_df.withColumn(
        "_copy", F.row_number().over(dedup_window)
    )
    return numbered_df.where(F.col("_copy") == 1).drop("_copy"), table


def _prefilter_by_keys(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Filter a large table to the join keys present in a small DataFrame.

    An outer or anti join can't broadcast its left side, so joining a small batch would otherwise
    shuffle the entire table.
    """
    return table.join(rows.select(*keys), keys, "left_semi")
