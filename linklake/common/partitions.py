"""Repartitioning helpers for stages whose rows are expensive to process relative to their size.

Spark sizes tasks by bytes, so a megabyte of URLs looks small but can take hours to download.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from linklake.common.sizes import estimate_size_bytes

_WORK_LIST_BYTES_PER_TASK = 4 << 20
_CONTENT_BYTES_PER_TASK = 128 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(work_df: DataFrame) -> int:
    """Estimate the number of tasks needed to process a list of files or URLs.

    Uses at least one task per core. Larger lists get more, up to the shuffle partition count, to
    limit the impact of stragglers and failed tasks and to let an autoscaling cluster scale out.
    """
    spark = work_df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    max_tasks = get_shuffle_partitions(spark)
    if max_tasks <= n_cores:
        return n_cores
    return max(
        n_cores,
        ceil(min(estimate_size_bytes(work_df) / _WORK_LIST_BYTES_PER_TASK, max_tasks)),
    )


def repartition_for_io(work_df: DataFrame) -> DataFrame:
    """Repartition a list of files or URLs evenly before per-row I/O."""
    return work_df.repartition(estimate_task_count(work_df))


def has_full_parallelism(content_df: DataFrame) -> bool:
    """Return whether the content is large enough for a scan to use every core."""
    n_cores = content_df.sparkSession.sparkContext.defaultParallelism
    return estimate_size_bytes(content_df) >= n_cores * _CONTENT_BYTES_PER_TASK


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition evenly into one partition per core."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_if_small(
    df: DataFrame, source_df: DataFrame | None = None, count_files: bool = False
) -> DataFrame:
    """Repartition content rows unless the data is already large enough to use every core.

    Size estimates for join results are unreliable, so pass the content table as `source_df`.

    Set `count_files` when `df` is read directly from a table. Each file can be read by its own
    task, so the content is then shuffled only if most cores would be idle.
    """
    if has_full_parallelism(df if source_df is None else source_df):
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if count_files and len(df.inputFiles()) >= n_cores / 2:
        return df
    return repartition_to_cores(df)
