"""A fake `requests` session that serves canned responses so tests can run offline."""

import json
import time
import uuid
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

from linklake.sources.live import LiveWeb


@dataclass
class FakeResponse:
    body: bytes = b""
    status_code: int = 200
    content_type: str = "application/zip"
    breaks_off: bool = False
    busy_at_first: int = 0

    @property
    def headers(self):
        return {"Content-Type": self.content_type}

    def iter_content(self, _):
        yield self.body[:1]
        if self.breaks_off:
            raise ConnectionResetError
        yield self.body[1:]

    def close(self):
        pass


def make_page_response(*links: tuple[str, str]) -> FakeResponse:
    html = "".join(f'<a href="{href}">{label}</a>' for href, label in links)
    return FakeResponse(html.encode(), content_type="text/html")


@dataclass
class Sites:
    """Fake HTTP session that records requests from all processes in `log`. Unknown URLs time out."""

    answers: dict[str, FakeResponse]
    log: Path
    delay: float = 0

    def __post_init__(self):
        self.log.mkdir(exist_ok=True)

    def web(self, **options) -> LiveWeb:
        return LiveWeb(new_session=lambda: self, **options)

    def get(self, url, timeout, stream):
        start_time = time.monotonic()
        time.sleep(self.delay)
        log_entry = {
            "url": url,
            "timeout": timeout,
            "began": start_time,
            "ended": time.monotonic(),
        }
        url_hash = uuid.uuid5(uuid.NAMESPACE_URL, url).hex
        (self.log / f"{url_hash}-{uuid.uuid4().hex}").write_text(json.dumps(log_entry))
        if url not in self.answers:
            raise TimeoutError
        response = self.answers[url]
        is_unavailable = (
            len(list(self.log.glob(f"{url_hash}-*"))) <= response.busy_at_first
        )
        return FakeResponse(b"try later", 503) if is_unavailable else response

    def close(self):
        pass

    def requests(self) -> list[dict]:
        return [json.loads(log_file.read_text()) for log_file in self.log.iterdir()]

    def asked(self) -> Counter:
        return Counter(request["url"] for request in self.requests())

    def most_at_once(self, prefix: str) -> int:
        requests = [
            request for request in self.requests() if request["url"].startswith(prefix)
        ]
        events = [(r["began"], 1) for r in requests] + [
            (r["ended"], -1) for r in requests
        ]
        return max(accumulate(delta for _, delta in sorted(events)))
