"""Streaming metrics over the transfer log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linklake.common.joins import lookup
from linklake.common.ordering import RangePartitionedWindow
from linklake.common.scratch import materialize_counted
from linklake.sources.tables import VersionedTable
from linklake.streaming.runner import StreamConfig

PUBLISH_SLA_HOURS = 24

_EPOCH_HOUR_EXPR = "(unix_date(date(window_start)) * 24 + hour(window_start))"
_HOURS_PER_PARTITION = 7 * 24


def hourly_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of attempts, failures, bytes and maximum duration per hour and step."""
    schema = (
        "window_start timestamp_ntz, step string, attempts bigint, failures bigint, "
        "n_bytes bigint, max_ms bigint"
    )
    return VersionedTable(spark, root, schema, ("window_start", "step"))


def attempts_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of attempts counted so far, partitioned by the week they started in."""
    schema = (
        "attempt_id bigint, window_start timestamp_ntz, step string, failed boolean, "
        "n_bytes bigint, elapsed_ms bigint"
    )
    week_expr = f"floor({_EPOCH_HOUR_EXPR} / {_HOURS_PER_PARTITION})"
    return VersionedTable(spark, root, schema, ("attempt_id",), part=week_expr)


def start_hourly(
    attempts: DataFrame,
    run: StreamConfig,
    table: VersionedTable,
    counted: VersionedTable,
) -> StreamingQuery:
    """Maintain `hourly_table`, counting each attempt once however late a duplicate arrives.

    Each batch appends its new attempts to an `attempts_table` and re-aggregates the affected
    hours. Other weekly partitions aren't read, and other hours aren't shuffled.
    """

    def merge_batch(batch: DataFrame) -> None:
        batch, metrics = materialize_counted(
            batch.distinct(), hours=F.collect_set(F.expr(_EPOCH_HOUR_EXPR))
        )
        if not (hours := metrics["hours"]):
            return
        affected_weeks = counted.read({hour // _HOURS_PER_PARTITION for hour in hours})
        existing = affected_weeks.where(
            f"{_EPOCH_HOUR_EXPR} IN ({', '.join(map(str, hours))})"
        )
        new_attempts = batch.join(existing, "attempt_id", "left_anti")
        table.upsert(
            new_attempts.unionByName(existing)
            .groupBy("window_start", "step")
            .agg(
                F.count("*").alias("attempts"),
                F.count_if("failed").alias("failures"),
                F.zeroifnull(F.sum(F.when(~F.col("failed"), F.col("n_bytes")))).alias(
                    "n_bytes"
                ),
                F.max("elapsed_ms").alias("max_ms"),
            )
        )
        counted.append(new_attempts)

    window_start = F.window("started_at", "1 hour")["start"].alias("window_start")
    failed = F.isnotnull("error").alias("failed")
    windowed = attempts.select(
        "attempt_id", window_start, "step", failed, "n_bytes", "elapsed_ms"
    )
    return run.start(windowed, merge_batch)


def matches_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of successful downloads, each with its upload within the SLA, if any."""
    schema = (
        "download_id bigint, name string, downloaded_at timestamp_ntz, "
        "upload_id bigint, lag_seconds bigint"
    )
    return VersionedTable(spark, root, schema, ("download_id",))


def uploads_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of successful uploads, retained to match late-arriving download events."""
    schema = "attempt_id bigint, name string, started_at timestamp_ntz"
    return VersionedTable(spark, root, schema, ("attempt_id",))


def start_publish_lag(
    attempts: DataFrame,
    run: StreamConfig,
    matches: VersionedTable,
    uploads: VersionedTable,
    within_hours: int = PUBLISH_SLA_HOURS,
) -> StreamingQuery:
    """Match each download with the first upload of the same name at most `within_hours` later.

    A stream-stream join would produce every download-upload pair for a hot key, and could only
    emit unmatched downloads by dropping late rows. Instead, each batch is sorted by event time
    together with the nearby stored attempts, and the downloads it can affect are rematched.
    """
    max_lag = F.make_dt_interval(hours=F.lit(within_hours))
    is_upload = F.col("is_upload")

    def merge_batch(batch: DataFrame) -> None:
        downloads = matches.read_unmerged().select(
            "download_id", "name", "downloaded_at"
        )
        stored = uploads.read_unmerged().withColumn("is_upload", F.lit(True))
        stored = stored.union(downloads.withColumn("is_upload", F.lit(False)))
        events = (
            _find_match_candidates(batch, stored, max_lag).unionByName(batch).distinct()
        )
        timeline = RangePartitionedWindow.of(
            events, ["name"], ["started_at", "is_upload", "attempt_id"]
        )
        matches.upsert(_match_downloads_to_uploads(timeline, max_lag))
        uploads.upsert(timeline.rows.where(is_upload))

    successes = (
        attempts.where(F.col("step").isin("download", "upload"))
        .where(F.col("error").isNull() & F.col("name").isNotNull())
        .select(
            "attempt_id",
            "name",
            "started_at",
            (F.col("step") == "upload").alias("is_upload"),
        )
    )
    return run.start(successes, merge_batch)


def _find_match_candidates(
    batch: DataFrame, stored: DataFrame, max_lag: Column
) -> DataFrame:
    """Return the stored downloads a batch can affect and the stored uploads needed for matching."""
    started_at = F.col("started_at")

    def is_candidate(start: Column, end: Column) -> Column:
        in_range = started_at.between(start - max_lag, end + max_lag)
        return in_range & (F.col("is_upload") | (started_at <= end))

    # The batch-wide time bounds let the scan skip older files; the per-name bounds are exact.
    bounds = F.min(started_at).alias("first"), F.max(started_at).alias("last")
    batch_bounds = batch.agg(*(bound.cast("string") for bound in bounds)).first()
    pruned = stored.where(
        is_candidate(*(F.lit(ts).cast("timestamp_ntz") for ts in batch_bounds))
    )
    with_bounds = lookup(pruned, batch.groupBy("name").agg(*bounds), "name", "inner")
    return with_bounds.where(is_candidate(F.col("first"), F.col("last"))).select(
        stored.columns
    )


def _match_downloads_to_uploads(
    attempts: RangePartitionedWindow, max_lag: Column
) -> DataFrame:
    """Return each download with the next upload of the same name, if it is within `max_lag`."""
    upload = F.when(F.col("is_upload"), F.struct("attempt_id", "started_at"))
    downloads = attempts.annotate(following={"upload": upload}).rows.where(
        "NOT is_upload"
    )
    lag = F.col("upload.started_at") - F.col("started_at")
    return downloads.select(
        F.col("attempt_id").alias("download_id"),
        "name",
        F.col("started_at").alias("downloaded_at"),
        F.when(lag <= max_lag, F.col("upload.attempt_id")).alias("upload_id"),
        F.when(lag <= max_lag, lag.cast("bigint")).alias("lag_seconds"),
    )
