"""Reporting jobs for source hosts, based on `transfer_log`."""

from pyspark.sql import DataFrame, SparkSession

from linklake.reports import estimates, hosts
from linklake.sources.datasets import read_table


def host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics per host: attempts, failures, timeouts, bytes and mean duration.

    `failure_rate_7d` is a rolling seven-day rate that separates sustained degradation from spikes.
    """
    return hosts.host_health(read_table(spark, data_dir, "transfer_log"))


def host_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List host outages (three or more consecutive failed requests) and their recovery times.

    The `n_files` requested during an outage are probably valid and should be retried first.
    """
    return hosts.host_outages(read_table(spark, data_dir, "transfer_log"))


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 of download duration and file size for each host.

    The upper percentiles show whether the timeout is appropriate for the host.
    """
    return estimates.transfer_quantiles(read_table(spark, data_dir, "transfer_log"))
