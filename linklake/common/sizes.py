"""Estimate the size of a DataFrame from plan statistics, without executing it."""

import re
from math import inf

from pyspark.sql import DataFrame

_SIZE_PATTERN = re.compile(r"(-?[\d.]+(?:e\+\d+)?)\s*([kmgtpe]?)")
_UNITS = ("", "k", "m", "g", "t", "p", "e")


def estimate_size_bytes(df: DataFrame) -> float:
    """Return the optimizer's size estimate, which is close for scans but far too high for joins."""
    # Spark unpersists a DataFrame passed to `sql`, so pass a derived one to preserve the cache.
    explain_df = df.sparkSession.sql(
        "EXPLAIN COST SELECT * FROM {df}", df=df.where("true")
    )
    size_match = re.search(r"sizeInBytes=([^,)]+)", explain_df.collect()[0].plan)
    return _parse_bytes(size_match[1]) if size_match else inf


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    threshold = _parse_bytes(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    return threshold >= 0 and estimate_size_bytes(df) <= threshold


def _parse_bytes(text: str) -> float:
    """Parse a size from a query plan or config value (`1.5 GiB`, `10MB`, `-1`) into bytes."""
    number, unit = _SIZE_PATTERN.match(text.strip().lower()).groups()
    return float(number) * 1024 ** _UNITS.index(unit)
