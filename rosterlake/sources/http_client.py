"""Throttled HTTP client. This module is serialized to the executors, so it must not import from the package."""

import time
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.parse import quote, urljoin
from urllib.request import (
    HTTPHandler,
    HTTPSHandler,
    OpenerDirector,
    ProxyHandler,
    Request,
)

USER_AGENT = "rosterlake/0.1 (character roster collector)"
_TIMEOUT_SECONDS = 30


class FetchResponse(NamedTuple):
    fetched_at: datetime
    status: int | None
    reason: str | None
    redirect_url: str | None = None
    html: str | None = None


def fetch_over_http(request: dict, not_before: datetime) -> FetchResponse:
    """Wait until `not_before`, then fetch the URL. Redirects and errors are returned, not followed or retried."""
    time.sleep(max(0.0, (not_before - datetime.now(UTC)).total_seconds()))
    url = request["url"]
    try:
        with _open(
            Request(
                quote(url, safe="%/:?&=+,;@'()!*"), headers={"User-Agent": USER_AGENT}
            )
        ) as response:
            body = response.read().decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )
            location = response.headers.get("Location")
            redirect_url = urljoin(url, location) if location else None
            return FetchResponse(
                datetime.now(UTC), response.status, response.reason, redirect_url, body
            )
    except (OSError, HTTPException, LookupError, ValueError) as exc:
        return FetchResponse(datetime.now(UTC), None, str(exc))


def _open(request: Request):
    """Send the request with minimal handlers, since urllib's defaults follow redirects and raise on error statuses."""
    if request.type not in ("http", "https"):
        raise ValueError(f"not a web address: {request.full_url}")
    opener = OpenerDirector()
    for handler in (ProxyHandler(), HTTPHandler(), HTTPSHandler()):
        opener.add_handler(handler)
    return opener.open(request, timeout=_TIMEOUT_SECONDS)
