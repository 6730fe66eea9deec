"""The web source interface used by jobs, and an implementation backed by recorded responses.

A request succeeds if it gets a response with a status outside 400-599; an empty body is a success.
A failure has an `error` of the form `<cause>: <detail>`, with one of these causes:

    transport    no response: timeout, broken connection, too many redirects, invalid URL
    client       status 400-499
    server       status 500-599
    unrecorded   the URL has no recorded response
"""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.common.joins import lookup, lookup_content
from linklake.functions.content import (
    byte_length,
    decode_page,
    is_html,
    looks_like_zip,
    sha256,
)
from linklake.sources.sink import Sink, read_inline
from linklake.sources.transfers import TransferSource


class WebSource(TransferSource, Protocol):
    """Fetches the URLs in a `url` column, either into rows or as the source of a transfer.

    Both methods add `http_status` and `error`; their other columns are null on failure.
    """

    def read_pages(self, requests: DataFrame, html_only: bool = False) -> DataFrame:
        """Add each decoded response body as `html`. Scripts are not run.

        With `html_only`, `html` is null for responses whose content type is not HTML.
        """

    def measure(self, requests: DataFrame) -> DataFrame:
        """Add each body's `n_bytes`, `sha256` and `is_archive` (detected from its magic bytes).

        These are computed where the response is read, to avoid shuffling the bodies.
        """


@dataclass(frozen=True)
class RecordedWeb:
    """Serves requests from a table of responses, for replays, dry runs and archived crawls."""

    responses: DataFrame

    def read_pages(self, requests: DataFrame, html_only: bool = False) -> DataFrame:
        raw_columns = {name: F.col(name) for name in ("body", "content_type")}
        responses = self._answer(requests, lookup_content, **raw_columns)
        return responses.withColumn("html", decode_body(html_only)).drop(*raw_columns)

    def measure(self, requests: DataFrame) -> DataFrame:
        body = F.col("body")
        return self._answer(
            requests,
            lookup,
            n_bytes=byte_length(body),
            sha256=sha256(body),
            is_archive=looks_like_zip(body),
        )

    def send(self, work: DataFrame, sink: Sink) -> DataFrame:
        responses = self._answer(work, lookup_content, body=F.col("body")).drop(
            "http_status"
        )
        return sink.receive(
            responses, lambda: nullcontext(read_inline), ["body", "error"]
        )

    def all_pages(self) -> DataFrame:
        """Return the `url` and `html` of every successful recorded HTML response."""
        return (
            self._answers(html=decode_body(html_only=True))
            .select("url", "html")
            .dropna()
        )

    def _answer(
        self, requests: DataFrame, join_fn: Callable, **derived: Column
    ) -> DataFrame:
        unrecorded_error = F.when(
            F.col("http_status").isNull(), "unrecorded: no such address"
        )
        return (
            join_fn(requests, self._answers(**derived), "url")
            .withColumn("error", F.coalesce("error", unrecorded_error))
            .select(*requests.columns, "http_status", "error", *derived)
        )

    def _answers(self, **derived: Column) -> DataFrame:
        """Return each URL's status, error and columns `derived` from `body` and `content_type`."""
        status = F.col("http_status")
        error = (
            F.when(
                F.col("error").isNotNull(), F.format_string("transport: %s", "error")
            )
            .when(status.isNull(), "transport: no status")
            .when(status.between(400, 499), F.format_string("client: HTTP %d", status))
            .when(status.between(500, 599), F.format_string("server: HTTP %d", status))
        )
        normalized = {"error": error, "body": F.coalesce("body", F.lit(b""))}
        succeeded = F.col("error").isNull()
        values = [
            F.when(succeeded, value).alias(name) for name, value in derived.items()
        ]
        return self.responses.withColumns(normalized).select(
            "url", "http_status", "error", *values
        )


def decode_body(html_only: bool) -> Column:
    """Decode a response's `body` to text according to its `content_type`."""
    content_type = F.col("content_type")
    text = decode_page(F.col("body"), content_type)
    return F.when(is_html(content_type), text) if html_only else text


def failure_cause(error: Column) -> Column:
    """Extract the cause prefix from an `error`."""
    return F.substring_index(error, ":", 1)


def to_transfer_log_error(error: Column) -> Column:
    """Map a request or download `error` to a transfer log error code."""
    cause = failure_cause(error)
    detail = F.regexp_extract(error, "(?s): (.*)", 1)
    # Live requests report an exception name, while recorded responses already use the log's codes.
    transport_error = (
        F.when((cause == "unrecorded") | (detail == "no status"), "connection")
        .when(~detail.rlike("^[A-Z][A-Za-z]*[a-z]$"), detail)
        .when(detail.contains("Timeout"), "timeout")
        .when(
            detail.isin("InvalidURL", "InvalidSchema", "MissingSchema"), "invalid_url"
        )
        .otherwise("connection")
    )
    return (
        F.when(cause.isin("client", "server"), "http")
        .when(cause.isin("transport", "unrecorded"), transport_error)
        .when(error.isNotNull(), "write")
    )
