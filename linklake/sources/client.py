"""Sending HTTP requests from within one task."""

import threading
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from linklake.functions.content import HTML_TYPE, ZIP_MAGIC
from linklake.sources.folder import CHUNK_BYTES, measure
from linklake.sources.sink import TransferError

PAGE_RESPONSE_SCHEMA = "http_status int, error string, content_type string, body binary"
RESPONSE_METADATA_SCHEMA = (
    "http_status int, error string, n_bytes bigint, sha256 string, is_archive boolean"
)

# The HTTP statuses with which a host says that it can't answer just now.
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)


def http_session() -> Any:
    """A `requests` session. The package is only needed on executors, and only for live runs."""
    try:
        import requests
    except ImportError as missing:
        raise RuntimeError(
            "Live downloads need the 'requests' package on executors."
        ) from missing
    return requests.Session()


class RequestError(TransferError):
    """A failed request, with its `status` if an answer came."""

    def __init__(self, message: str, status: int | None):
        super().__init__(message)
        self.status = status

    @property
    def may_pass(self) -> bool:
        """Whether asking again could help. A malformed address fails with a `ValueError`."""
        if self.status is None:
            return not isinstance(self.__cause__, ValueError)
        return self.status in _RETRYABLE_STATUSES


class HttpClient:
    """One task's connections, with a session for each of its threads."""

    def __init__(
        self,
        new_session: Callable[[], Any],
        timeout: float,
        retry_delays: Sequence[float],
    ):
        self._sessions: dict[int, Any] = defaultdict(new_session)
        self._timeout = timeout
        self._retry_delays = retry_delays

    def read_page(self, url: str, html_only: bool) -> tuple:
        """The values of `PAGE`. With `html_only`, the body of anything else isn't even read."""
        try:
            with closing(self._get(url)) as response:
                content_type = response.headers.get("Content-Type", "")
                is_wanted = not html_only or content_type.lower().startswith(HTML_TYPE)
                body = b"".join(_iter_chunks(response)) if is_wanted else None
                return response.status_code, None, content_type, body
        except RequestError as failure:
            return failure.status, str(failure), None, None

    def measure(self, url: str) -> tuple:
        """The values of `MEASURES`. The body is read to its end and not kept."""
        start = bytearray()

        def keep_start(chunk: bytes) -> None:
            start.extend(chunk[: len(ZIP_MAGIC) - len(start)])

        try:
            with closing(self._get(url)) as response:
                n_bytes, sha256 = measure(_iter_chunks(response), keep_start)
                return response.status_code, None, n_bytes, sha256, start == ZIP_MAGIC
        except RequestError as failure:
            return failure.status, str(failure), None, None, None

    @contextmanager
    def stream(self, url: str) -> Iterator[Iterable[bytes]]:
        """The body's chunks as they arrive. Any failure raises a `RequestError`."""
        with closing(self._get(url)) as response:
            yield _iter_chunks(response)

    def close(self) -> None:
        """Close all connections."""
        for session in self._sessions.values():
            session.close()

    def _get(self, url: str) -> Any:
        """A good answer whose body is still unread."""
        for delay in self._retry_delays:
            try:
                return self._get_once(url)
            except RequestError as failure:
                if not failure.may_pass:
                    raise
            time.sleep(delay)
        return self._get_once(url)

    def _get_once(self, url: str) -> Any:
        session = self._sessions[threading.get_ident()]
        with _wrap_transport_errors():
            response = session.get(url, timeout=self._timeout, stream=True)
        status = response.status_code
        if 400 <= status <= 599:
            response.close()
            cause = "client" if status < 500 else "server"
            raise RequestError(f"{cause}: HTTP {status}", status)
        return response


def _iter_chunks(response: Any) -> Iterator[bytes]:
    with _wrap_transport_errors(response.status_code):
        yield from response.iter_content(CHUNK_BYTES)


@contextmanager
def _wrap_transport_errors(status: int | None = None) -> Iterator[None]:
    """Scraped addresses make the HTTP stack fail in many ways; each fails only its own row."""
    try:
        yield
    except Exception as failure:
        raise RequestError(f"transport: {type(failure).__name__}", status) from failure
