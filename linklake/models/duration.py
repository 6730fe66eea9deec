"""Predict the duration of a successful request."""

from math import log
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.common.joins import lookup
from linklake.common.scratch import checkpoint_counted
from linklake.models.stored import TableModel

# Controls how strongly each host's slope is shrunk toward the pooled slope across all hosts.
_RIDGE_PENALTY = 0.5
_DEFAULT_DURATION_MS = 1000


class DurationModel(TableModel):
    """Per-host ridge regression of log duration on log size.

    Sizes are offset by the median size to model the fixed latency of even an empty response.
    Slopes are clamped to [0, 1], so a larger file is never faster overall or slower per byte.
    """

    @classmethod
    def train(cls, requests: DataFrame, path: str) -> Self:
        """Train on rows with `host`, `n_bytes` and a positive `elapsed_ms`, and save to `path`."""
        log_time = F.log("elapsed_ms")
        median_bytes, median_log_time = requests.agg(
            F.percentile_approx("n_bytes", 0.5), F.percentile_approx(log_time, 0.5)
        ).first()
        typical_bytes = max(median_bytes or 1, 1)

        log_size = _log_size(typical_bytes)
        host_stats, totals = checkpoint_counted(
            requests.where(F.col("host").isNotNull())
            .groupBy("host")
            .agg(
                F.percentile_approx(log_time, 0.5).alias("centre_time"),
                F.percentile_approx(log_size, 0.5).alias("centre_size"),
                F.zeroifnull(F.regr_sxy(log_time, log_size)).alias("sxy"),
                F.zeroifnull(F.regr_sxx(log_time, log_size)).alias("sxx"),
            ),
            common_slope=_ridge_slope(F.sum("sxy"), F.sum("sxx"), 0.0),
        )
        common_slope = totals["common_slope"]
        slope = _ridge_slope(F.col("sxy"), F.col("sxx"), common_slope)
        constants = {
            "typical_bytes": typical_bytes,
            "centre_time": (
                log(_DEFAULT_DURATION_MS)
                if median_log_time is None
                else median_log_time
            ),
            "centre_size": log(2 * typical_bytes),
            "slope": common_slope,
        }
        return cls._store(
            host_stats.withColumn("slope", slope).drop("sxy", "sxx"), constants, path
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Add `predicted_ms`. Unseen hosts use the global fit, and unknown sizes use the median."""
        centre_time, centre_size, slope = (
            F.coalesce(name, F.lit(self.constants[name]))
            for name in ("centre_time", "centre_size", "slope")
        )
        size_delta = F.zeroifnull(
            _log_size(self.constants["typical_bytes"]) - centre_size
        )
        return lookup(requests, self.table, "host").select(
            *requests.columns,
            F.exp(centre_time + slope * size_delta).alias("predicted_ms")
        )


def _log_size(typical_bytes: float) -> Column:
    n_bytes = F.col("n_bytes")
    return F.when(n_bytes >= 0, F.log(n_bytes + float(typical_bytes)))


def _ridge_slope(sxy: Column, sxx: Column, prior: float) -> Column:
    return F.least(
        F.greatest((sxy + _RIDGE_PENALTY * prior) / (sxx + _RIDGE_PENALTY), F.lit(0.0)),
        F.lit(1.0),
    )
