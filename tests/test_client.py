"""Tests for the HTTP client, using a real `requests` session with a stub transport adapter."""

import gzip
import io

import pytest
import requests
from requests.adapters import HTTPAdapter
from urllib3 import HTTPResponse

from linklake.sources.client import HttpClient
from linklake.sources.folder import CHUNK_BYTES
from tests.support import digest

LARGE = b"PK" + bytes(2 * CHUNK_BYTES)
RESPONSES = {
    "/large": (200, {}, LARGE),
    "/moved": (302, {"Location": "/large"}, b""),
    "/packed": (200, {"Content-Encoding": "gzip"}, gzip.compress(LARGE)),
    "/loop": (301, {"Location": "/loop"}, b""),
    "/short": (200, {"Content-Length": "100"}, b"less"),
    "/denied": (403, {}, b"go away"),
}


class StubAdapter(HTTPAdapter):
    def send(self, request, **options):
        status, headers, body = RESPONSES[request.path_url]
        raw = HTTPResponse(io.BytesIO(body), headers, status, preload_content=False)
        return self.build_response(request, raw)


@pytest.fixture
def client():
    session = requests.Session()
    session.mount("http://", StubAdapter())
    return HttpClient(lambda: session, timeout=30, retry_delays=[])


@pytest.mark.parametrize("path", ["large", "moved", "packed"])
def test_follows_redirects_and_decompresses_body(client, path):
    assert client.measure(f"http://h/{path}") == (
        200,
        None,
        len(LARGE),
        digest(LARGE),
        True,
    )


@pytest.mark.parametrize(
    ("path", "status", "error"),
    [
        ("loop", None, "transport: TooManyRedirects"),
        ("short", 200, "transport: ChunkedEncodingError"),
        ("denied", 403, "client: HTTP 403"),
    ],
)
def test_failed_requests_return_errors(client, path, status, error):
    assert client.measure(f"http://h/{path}") == (status, error, None, None, None)


def test_streams_body_in_bounded_chunks(client):
    with client.stream("http://h/large") as chunks:
        assert list(map(len, chunks)) == [CHUNK_BYTES, CHUNK_BYTES, 2]
