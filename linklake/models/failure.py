"""Predict the probability that a request fails."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.common.joins import lookup
from linklake.functions.names import is_safe_name
from linklake.models.stored import TableModel

# Weight of the prior rate at each level, as a pseudo-count of attempts. Failure rates vary widely
# across hosts, but little between page requests and downloads on the same host.
_GLOBAL_PRIOR_WEIGHT = 4
_SEGMENT_PRIOR_WEIGHT = 200


class FailureModel(TableModel):
    """Failure rates with hierarchical shrinkage: step toward segment, segment toward global.

    Requests are segmented by host. Those with a malformed URL or an unsafe name get separate
    segments because they fail regardless of the host.
    """

    @classmethod
    def train(cls, requests: DataFrame, path: str) -> Self:
        """Train on rows with `step`, `host`, `name`, `url` and `failed`, and save to `path`."""
        failed = F.col("failed").cast("int")
        global_rate = requests.agg(_smoothed_rate(failed, F.lit(0.5), 1)).first()[0]
        segment_rate = _smoothed_rate(failed, F.lit(global_rate), _GLOBAL_PRIOR_WEIGHT)

        def step_rate(step: str) -> Column:
            failed_in_step = F.when(F.col("step") == step, failed)
            return _smoothed_rate(
                failed_in_step, segment_rate, _SEGMENT_PRIOR_WEIGHT
            ).alias(f"p_{step}")

        rates = requests.groupBy(_segment()).agg(
            step_rate("page"), step_rate("download")
        )
        return cls._store(rates, {"overall": global_rate}, path)

    def score(self, requests: DataFrame) -> DataFrame:
        """Add `p_fail`. Segments not seen in training fall back to the global rate."""
        rate = F.when(F.col("step") == "page", F.col("p_page")).otherwise(
            F.col("p_download")
        )
        p_fail = F.coalesce(rate, F.lit(self.constants["overall"]))
        return lookup(requests.select("*", _segment()), self.table, "segment").select(
            *requests.columns, p_fail.alias("p_fail")
        )


def _segment() -> Column:
    return (
        F.when(~F.col("url").rlike("(?i)^https?://"), "malformed address")
        .when(~is_safe_name(F.col("name")), "unsafe name")
        .otherwise(F.concat(F.lit("host "), F.col("host")))
        .alias("segment")
    )


def _smoothed_rate(failed: Column, prior_rate: Column, weight: float) -> Column:
    return (F.zeroifnull(F.sum(failed)) + weight * prior_rate) / (
        F.count(failed) + weight
    )
