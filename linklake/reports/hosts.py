"""Source host health reports, built from the transfer log and transfer receipts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklake.common.ordering import RangePartitionedWindow
from linklake.functions.statuses import format_nullable
from linklake.functions.urls import host
from linklake.sources.web import failure_cause

MIN_OUTAGE_FAILURES = 3


def logged_requests(transfer_log: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `attempt_id` and the given columns for page and download requests, deduplicated."""
    source_requests = transfer_log.where(F.col("step").isin("page", "download"))
    return source_requests.select("attempt_id", *columns).distinct()


def host_health(transfer_log: DataFrame) -> DataFrame:
    """Compute daily requests, failures and bytes per host, with a rolling 7-day failure rate."""
    log_date = F.col("started_at").cast("date").alias("log_date")
    requests = logged_requests(
        transfer_log, "host", log_date, "error", "n_bytes", "elapsed_ms"
    )
    succeeded = F.col("error").isNull()
    daily_metrics = (
        requests.where(F.col("host").isNotNull())
        .groupBy("host", "log_date")
        .agg(
            F.count("*").alias("attempts"),
            F.count("error").alias("failures"),
            F.count_if(F.col("error") == "timeout").alias("timeouts"),
            F.zeroifnull(F.sum(F.when(succeeded, F.col("n_bytes")))).alias("n_bytes"),
            F.avg(F.when(succeeded, F.col("elapsed_ms"))).alias("mean_ms"),
        )
    )
    # Rows are pre-aggregated by host and day, so high-traffic hosts do not skew the window.
    window_7d = (
        Window.partitionBy("host").orderBy(F.unix_date("log_date")).rangeBetween(-6, 0)
    )
    failure_rate = F.sum("failures").over(window_7d) / F.sum("attempts").over(window_7d)
    return daily_metrics.withColumn("failure_rate_7d", failure_rate)


def host_outages(
    transfer_log: DataFrame, min_failures: int = MIN_OUTAGE_FAILURES
) -> DataFrame:
    """Find outages, defined as at least `min_failures` consecutive failed requests to a host.

    Failures are grouped into outages by the host's next successful request.
    """
    failed = F.col("error").isNotNull()
    failed_file_name = F.when(failed & (F.col("step") == "download"), F.col("name"))
    requests = logged_requests(
        transfer_log,
        "host",
        "started_at",
        failed.alias("failed"),
        failed_file_name.alias("lost_file"),
    ).where(F.col("host").isNotNull())
    sort_key = F.struct("started_at", "attempt_id")
    return (
        RangePartitionedWindow.of(requests, ["host"], ["started_at", "attempt_id"])
        .annotate(following={"recovery": F.when(~F.col("failed"), sort_key)})
        .rows.where("failed")
        .groupBy("host", "recovery")
        .agg(
            F.min_by("attempt_id", sort_key).alias("first_attempt_id"),
            F.min("started_at").alias("began_at"),
            F.max("started_at").alias("ended_at"),
            F.count("*").alias("n_failures"),
            F.count_distinct("lost_file").alias("n_files"),
        )
        .where(F.col("n_failures") >= min_failures)
        .withColumn("recovered_at", F.col("recovery.started_at"))
        .drop("recovery")
    )


def failure_summary(receipts: DataFrame) -> DataFrame:
    """Count failed downloads by `host` and `cause`, with the first by name as an example."""
    error = F.col("error")
    first_failure = F.min(
        F.struct(F.col("name").alias("first_name"), error.alias("first_error"))
    )
    return (
        receipts.where(error.isNotNull())
        .groupBy(
            format_nullable(host(F.col("url"))).alias("host"),
            failure_cause(error).alias("cause"),
        )
        .agg(F.count("*").alias("n_files"), first_failure.alias("first"))
        .select("host", "cause", "n_files", "first.*")
    )
