"""A live HTTP source with a per-host concurrency limit.

The limit applies cluster-wide without coordination. Each request is hashed to one of its host's
`per_host` slots, each slot is shuffled to a single task, and that task sends the slot's requests
sequentially. Keep speculative execution disabled, or two attempts may run the same slot at once.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.common.joins import lookup, lookup_content
from linklake.common.partitions import estimate_task_count
from linklake.common.rows import map_rows
from linklake.common.scratch import materialize
from linklake.functions.urls import host
from linklake.sources.client import (
    RESPONSE_METADATA_SCHEMA,
    PAGE_RESPONSE_SCHEMA,
    HttpClient,
    http_session,
)
from linklake.sources.sink import Sink
from linklake.sources.web import decode_body

_SLOT_COLUMN = "_lane"
_PAGES_PER_BATCH = 64


@dataclass(frozen=True)
class LiveWeb:
    """A `WebSource` that sends plain GET requests and follows redirects.

    `read_pages` and `measure` eagerly fetch each distinct URL and materialize the responses, so
    downstream actions never refetch. Only pages are fully buffered; files are streamed in chunks.

    `timeout` is the inactivity timeout in seconds, not a limit on total download time. If there is
    no response or the host is busy, a request is retried up to `retries` times with exponential
    backoff, starting at `retry_delay` seconds and doubling. A task processes up to `threads` slots
    concurrently. Use `new_session` to configure proxies, headers and credentials.
    """

    timeout: float = 30
    per_host: int = 4
    retries: int = 0
    retry_delay: float = 2
    threads: int = 16
    new_session: Callable[[], Any] = http_session

    def read_pages(self, requests_df: DataFrame, html_only: bool = False) -> DataFrame:
        fetch = partial(HttpClient.read_page, html_only=html_only)
        responses_df = self._ask(
            requests_df, fetch, PAGE_RESPONSE_SCHEMA, batch_rows=_PAGES_PER_BATCH
        )
        pages_df = responses_df.withColumn("html", decode_body(html_only)).drop(
            "content_type", "body"
        )
        return _join_responses(requests_df, pages_df, lookup_content)

    def measure(self, requests_df: DataFrame) -> DataFrame:
        return _join_responses(
            requests_df,
            self._ask(requests_df, HttpClient.measure, RESPONSE_METADATA_SCHEMA),
            lookup,
        )

    def send(self, transfers_df: DataFrame, sink: Sink) -> DataFrame:
        open_reader = self._opener(HttpClient.stream)
        return sink.receive(
            self._in_lanes(transfers_df),
            open_reader,
            threads=self.threads,
            lane=_SLOT_COLUMN,
        )

    def _ask(
        self,
        requests_df: DataFrame,
        fetch: Callable,
        output_schema: str,
        **options: int
    ) -> DataFrame:
        urls_df = self._in_lanes(requests_df.select("url").distinct())
        open_handler = self._opener(fetch)
        return map_rows(
            urls_df,
            ["url"],
            output_schema,
            open_handler,
            threads=self.threads,
            lane=_SLOT_COLUMN,
            **options
        )

    def _in_lanes(self, requests_df: DataFrame) -> DataFrame:
        row_hash = F.xxhash64(*requests_df.columns)
        slot = F.xxhash64(host(F.col("url")), F.pmod(row_hash, F.lit(self.per_host)))
        partitioned_df = requests_df.withColumn(_SLOT_COLUMN, slot).repartition(
            estimate_task_count(requests_df), _SLOT_COLUMN
        )
        # Tasks process rows in batches, so interleave the slots to keep them all busy in each batch.
        return partitioned_df.sortWithinPartitions(row_hash)

    def _opener(
        self, method: Callable
    ) -> Callable[[], AbstractContextManager[Callable]]:
        """Return a factory that binds `method` to a per-task client, without capturing `self`."""
        delays = [self.retry_delay * 2**attempt for attempt in range(self.retries)]
        return partial(
            _open_client,
            partial(HttpClient, self.new_session, self.timeout, delays),
            method,
        )


@contextmanager
def _open_client(
    new_client: Callable[[], HttpClient], method: Callable
) -> Iterator[Callable]:
    with closing(new_client()) as client:
        yield partial(method, client)


def _join_responses(
    requests_df: DataFrame, responses_df: DataFrame, join_fn: Callable
) -> DataFrame:
    joined_df = join_fn(requests_df, materialize(responses_df), "url")
    return joined_df.select(*requests_df.columns, *responses_df.drop("url").columns)
