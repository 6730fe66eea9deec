"""Timestamp helpers. All timestamps are timezone-naive; those the library generates are in UTC."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: date) -> Column:
    """Create a `timestamp_ntz` literal. A plain `lit` would shift it by the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
