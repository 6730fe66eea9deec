"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linklake.common.storage import build_uri, resolve, unique_name

# Table paths to clean up, by thread id. Unlike a thread-local, a dict can be pickled with a task.
_intermediate_paths: dict[int, list[str]] = {}


class MaterializedResult(NamedTuple):
    """A materialized DataFrame and its aggregate metrics. `totals` always includes `n_rows`."""

    rows: DataFrame
    totals: dict[str, Any]


def get_scratch_dir(spark: SparkSession) -> str:
    """This session's folder under `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="linklake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return build_uri(get_scratch_dir(spark), f"{prefix}-{unique_name()}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` once and return a DataFrame backed by a reliable checkpoint."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table and read it back.

    Unlike a checkpoint, a table has size statistics and supports column pruning, which benefits
    downstream joins.
    """
    spark = df.sparkSession
    path = build_uri(path) if path else _new_intermediate_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_counted(
    df: DataFrame, path: str | None = None, **totals: Column
) -> MaterializedResult:
    """Like `materialize`, but also compute aggregate metrics in the same pass."""
    return _materialize_with_metrics(df, partial(materialize, path=path), totals)


def checkpoint_counted(df: DataFrame, **totals: Column) -> MaterializedResult:
    """Like `checkpoint`, but also compute aggregate metrics in the same pass."""
    return _materialize_with_metrics(df, checkpoint, totals)


@contextmanager
def removing_intermediates() -> Iterator[None]:
    """On exit, delete tables that `materialize` wrote in this context without an explicit path.

    A long-running stream would otherwise leak intermediate tables on every micro-batch.
    """
    thread_id = threading.get_ident()
    _intermediate_paths[thread_id] = []
    try:
        yield
    finally:
        for filesystem, path in map(resolve, _intermediate_paths.pop(thread_id, [])):
            with suppress(OSError):  # The directory may not exist if the write failed
                filesystem.delete_dir(path)


def _new_intermediate_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "table")
    _intermediate_paths.get(threading.get_ident(), []).append(path)
    return path


def _materialize_with_metrics(
    df: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame],
    totals: dict[str, Column],
) -> MaterializedResult:
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in totals.items()]
    materialized_df = materialize_fn(
        df.observe(observation, F.count("*").alias("n_rows"), *metric_exprs)
    )
    return MaterializedResult(materialized_df, observation.get)
