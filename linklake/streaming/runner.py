"""Helpers for starting streaming queries and backfilling them from a stored table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linklake.common.scratch import removing_intermediates
from linklake.common.storage import build_uri

_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location (`progress`) and trigger `interval`.

    Without an interval, it processes all available input and stops, which suits a daily schedule.
    """

    progress: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        handle_batch: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch of the stream to `handle_batch`, resuming from the checkpoint."""

        def process_batch(batch: DataFrame, _: int) -> None:
            with removing_intermediates():
                handle_batch(batch)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", build_uri(self.progress))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory as a stream. By default, a batch includes all available files."""
    # By default Spark ignores files a week older than the newest, which could drop a late copy.
    options = {"maxFileAge": _MAX_FILE_AGE}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.schema(schema).options(**options).parquet(build_uri(path))


def replay(
    table: DataFrame,
    arrival_order: Column,
    folder: str,
    start_query: Callable[[DataFrame, StreamConfig], StreamingQuery],
    batches: int = 3,
) -> None:
    """Backfill a streaming job from a table, ordered by the non-null numeric `arrival_order`.

    All rows are written in one pass to a new inbox under `folder`, in `batches` partitions of
    roughly equal size. Each run exposes one more partition and resumes from the checkpoint.
    """
    quantiles = [n / batches for n in range(1, batches + 1)]
    bounds = sorted(
        set(table.agg(F.percentile_approx(arrival_order, quantiles)).first()[0] or [])
    )[:-1]
    inbox = build_uri(folder, "inbox")
    config = StreamConfig(build_uri(folder, "progress"))
    partition_id = sum(
        ((arrival_order > bound).cast("int") for bound in bounds), F.lit(0)
    )
    table.withColumn("delivery", partition_id).write.parquet(
        inbox, "append", partitionBy="delivery"
    )
    for n_partitions in range(1, len(bounds) + 2):
        input_glob = f"{inbox}/delivery={{{','.join(map(str, range(n_partitions)))}}}"
        start_query(
            read_inbox(table.sparkSession, input_glob, table.schema), config
        ).awaitTermination()
