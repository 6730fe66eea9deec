"""Availability checks for watched pages. Every attempt is logged to make failures visible."""

import logging
import time
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.common.ordering import add_row_numbers
from linklake.common.scratch import materialize, materialize_counted
from linklake.functions.times import timestamp_ntz_literal
from linklake.functions.urls import host
from linklake.sources.web import WebSource, failure_cause, to_transfer_log_error

log = logging.getLogger(__name__)


class PageCounts(NamedTuple):
    """The number of pages `visited`, and how many of them `failed`."""

    visited: int
    failed: int

    @property
    def all_failed(self) -> bool:
        """Whether at least one page was visited and none loaded, which counts as a failed run."""
        return 0 < self.visited == self.failed

    def report(self) -> None:
        """Log the counts, at ERROR level if all pages failed."""
        level = logging.ERROR if self.all_failed else logging.INFO
        log.log(level, "Visited %d pages, of which %d failed", *self)


def visit_pages(
    watch_list: DataFrame,
    web: WebSource,
    started_at: datetime,
    id_offset: int = 0,
    max_retries: int = 3,
    retry_delay: timedelta = timedelta(minutes=5),
    wait: Callable[[float], object] = time.sleep,
) -> tuple[DataFrame, PageCounts]:
    """Request each distinct `url`, retrying after `retry_delay` if there is no response.

    Returns one transfer log row per attempt, with its `try_no`, and the page counts.
    Attempt ids start at `id_offset + 1`, and each row's timestamp is its scheduled start time.
    """
    is_retryable = failure_cause(F.col("error")).isin("transport", "unrecorded")
    pending_urls = materialize(watch_list.select("url").distinct())
    attempt_dfs = []
    n_pages = 0
    n_loaded = 0
    while True:
        scheduled_at = timestamp_ntz_literal(
            started_at + len(attempt_dfs) * retry_delay
        )
        responses, metrics = materialize_counted(
            web.measure(pending_urls).withColumns(
                {"try_no": F.lit(len(attempt_dfs) + 1), "started_at": scheduled_at}
            ),
            n_failed=F.count("error"),
            n_silent=F.count_if(is_retryable),
        )
        attempt_dfs.append(responses)
        n_pages = n_pages or metrics["n_rows"]
        n_loaded += metrics["n_rows"] - metrics["n_failed"]
        if not metrics["n_silent"] or len(attempt_dfs) > max_retries:
            break
        wait(retry_delay.total_seconds())
        pending_urls = responses.where(is_retryable).select("url")

    attempts = reduce(DataFrame.union, attempt_dfs).select(
        "url",
        "try_no",
        "started_at",
        F.lit("page").alias("step"),
        host(F.col("url")).alias("host"),
        "http_status",
        "n_bytes",
        to_transfer_log_error(F.col("error")).alias("error"),
    )
    counts = PageCounts(n_pages, n_pages - n_loaded)
    counts.report()
    return add_row_numbers(attempts, ["try_no", "url"], "attempt_id", id_offset), counts
