"""File lifecycle statuses: `staged`, followed by `uploaded`, `missing` or `error`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STAGED = "staged"
UPLOADED = "uploaded"
MISSING = "missing"
ERROR = "error"

FINAL_STATUSES = (UPLOADED, MISSING, ERROR)
STATUSES = (STAGED, *FINAL_STATUSES)


def has_status(*statuses: str) -> Column:
    """Return whether `status` exactly matches one of `statuses`. A null status yields false."""
    status = F.col("status")
    return status.isNotNull() & status.isin(*statuses)


def format_nullable(value: Column) -> Column:
    """Replace null with `(none)` for display in reports."""
    return F.coalesce(value, F.lit("(none)"))


def progress_rank(status: Column) -> Column:
    """Rank a status by progress, starting at 1 for the most advanced. Unknown ones rank last."""
    return (
        F.when(status == UPLOADED, 1)
        .when(status == STAGED, 2)
        .when(status == MISSING, 3)
        .when(status == ERROR, 4)
        .otherwise(5)
    )


def status_from_attempt(step: Column, error: Column) -> Column:
    """Derive a file's status from a logged `download` or `upload` attempt."""
    is_upload = step == "upload"
    return (
        F.when(error.isNull(), F.when(is_upload, UPLOADED).otherwise(STAGED))
        .when(is_upload & (error == "not_found"), MISSING)
        .otherwise(ERROR)
    )
