"""Detect skewed join keys and salt them to spread their rows across tasks."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.common.partitions import get_shuffle_partitions

SALT_COL = "_join_salt"
SKEW_SAMPLE_FRACTION = 0.02

# Minimum skew threshold: this few rows never overload a task, regardless of the partition count.
_MIN_ROWS_PER_PARTITION = 32


def compute_salt_counts(
    df: DataFrame, keys: list[str], fraction: float = 1.0
) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    If `fraction` is below 1, counts are estimated from a sample; errors only affect performance.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    hashes_df = df.select(F.xxhash64(*keys).alias("key"))
    # PySpark ignores the `seed` keyword unless `fraction` is also passed by keyword.
    sample_df = (
        hashes_df.sample(fraction=fraction, seed=0) if fraction < 1 else hashes_df
    )
    counts_df = sample_df.rollup("key").count()
    top_counts = dict(counts_df.orderBy(F.desc("count"), "key").take(n_partitions + 1))
    skew_threshold = max(
        _MIN_ROWS_PER_PARTITION, top_counts.pop(None, 0) / n_partitions
    )
    return {
        # Use twice the minimum number of salts, since some hash to the same partition.
        key: ceil(2 * count / skew_threshold)
        for key, count in top_counts.items()
        if count - 3 * (count * (1 - fraction)) ** 0.5 > skew_threshold
    }


def salt_join_inputs(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    salt_counts: dict[int, int],
    part_copies: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of `df` one salt, and replicate each row of `table` for all its key's salts.

    If `part_copies` is false, duplicate rows get the same salt.
    """
    n_salts = F.lit(1)
    if salt_counts:
        counts_by_hash = F.expr(
            f"map({', '.join(f'{key}L, {n}' for key, n in salt_counts.items())})"
        )
        n_salts = F.when(
            F.xxhash64(*keys).isin(*salt_counts), counts_by_hash[F.xxhash64(*keys)]
        ).otherwise(1)
    # Unlike a random value, the partition id is stable on task retry, and still spreads duplicates.
    partition_id = F.spark_partition_id() if part_copies else F.lit(0)
    hashable_cols = (
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if _is_hashable(dtype)
    )
    row_salt = (
        F.pmod(F.hash(partition_id, *hashable_cols), n_salts)
        if salt_counts
        else F.lit(0)
    )
    all_salts = (
        F.explode(F.sequence(F.lit(0), n_salts - 1)) if salt_counts else F.lit(0)
    )
    return df.withColumn(SALT_COL, row_salt), table.withColumn(SALT_COL, all_salts)


def _is_hashable(dtype: str) -> bool:
    return "map<" not in dtype and "variant" not in dtype
