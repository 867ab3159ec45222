"""HTTP client for the history service.

This module runs in the executors' Python workers. It imports nothing from the rest of the library
and is serialized with the task, so the library does not need to be installed on the executors.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa

RETRYABLE_STATUS_CODES = frozenset({408, 429, 500, 502, 503, 504})

FETCHED_PAGE_SCHEMA = pa.schema(
    {
        "listing": pa.int64(),
        "page_no": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
    }
)


class ServiceError(RuntimeError):
    """The service rejected a request, or all retries were exhausted."""


def send_over_http(request: Request, timeout_seconds: float) -> bytes:
    with urlopen(request, timeout=timeout_seconds) as response:
        return response.read()


def file_token_provider(path: str) -> Callable[[], str]:
    """Return a token provider that reads a file kept up to date on every node, such as a mounted secret."""
    return lambda: Path(path).read_text(encoding="utf-8").strip()


@dataclass
class ServiceClient:
    """Sends authenticated requests, retrying with exponential backoff on overload, timeouts and truncated responses.

    ``history_url`` lists queries and ``identity_url`` describes the token's owner. ``send`` performs one request
    and can be replaced to use another HTTP stack. ``token`` is a string, or a callable that returns a valid token.
    Every task invokes the callable before its first request, and again when the service stops accepting the token.
    """

    history_url: str
    token: str | Callable[[], str] = field(repr=False)
    identity_url: str | None = None
    attempts: int = 6
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 60.0
    send: Callable[[Request, float], bytes] = send_over_http
    _current_token: str | None = field(default=None, init=False, repr=False)

    def __post_init__(self) -> None:
        if not self.token:
            raise ValueError("the service needs an access token")
        for url in filter(None, (self.history_url, self.identity_url)):
            if not url.startswith("https://"):
                raise ValueError(f"refusing to send a token without TLS to {url}")

    def current_user_id(self) -> int | None:
        user_id = (
            self._get(self.identity_url, {})[1].get("id") if self.identity_url else None
        )
        return int(user_id) if user_id else None

    def pages(
        self, filters: Mapping[str, object], options: Mapping[str, object]
    ) -> Iterator[str]:
        """Yield the body of each page of a listing. After the first page, the page token replaces the filters."""
        params = {f"filter_by.{name}": value for name, value in filters.items()}
        seen_page_tokens = set()
        while True:
            body, payload = self._get(self.history_url, {**params, **options})
            page_token = payload.get("next_page_token")
            if payload.get("has_next_page") and not page_token:
                raise ServiceError(
                    "the service announced another page but gave no token for it"
                )
            yield body
            if not page_token:
                return
            if page_token in seen_page_tokens:
                raise ServiceError("the service handed out the same page token twice")
            seen_page_tokens.add(page_token)
            params = {"page_token": page_token}

    def _get(self, url: str, params: Mapping[str, object]) -> tuple[str, dict]:
        request_url = f"{url}?{urlencode(params, doseq=True)}" if params else url
        for attempt in range(self.attempts):
            is_new_token = self._current_token is None
            if is_new_token:
                self._current_token = (
                    self.token() if callable(self.token) else self.token
                )
            request = Request(request_url)
            request.add_unredirected_header(
                "Authorization", f"Bearer {self._current_token}"
            )
            backoff_seconds = (
                self.first_pause_seconds * 2**attempt * random.uniform(0.5, 1.0)
            )
            try:
                body = self.send(request, self.timeout_seconds).decode()
                if isinstance(payload := json.loads(body), dict):
                    return body, payload
                failure_reason = "an answer that is no JSON object"
            except HTTPError as error:
                failure_reason = f"status {error.code}"
                if (
                    error.code == HTTPStatus.UNAUTHORIZED
                    and callable(self.token)
                    and not is_new_token
                ):
                    self._current_token = None
                    continue
                if error.code not in RETRYABLE_STATUS_CODES:
                    raise ServiceError(
                        f"{url} refused the request with {failure_reason}"
                    ) from error
                retry_after = (error.headers or {}).get("Retry-After", "")
                backoff_seconds = (
                    max(backoff_seconds, int(retry_after))
                    if retry_after.isdecimal()
                    else backoff_seconds
                )
            except (OSError, HTTPException, ValueError) as error:
                failure_reason = type(error).__name__
            if attempt + 1 < self.attempts:
                time.sleep(backoff_seconds)
        raise ServiceError(
            f"{url} failed {self.attempts} times, last with {failure_reason}"
        )


def fetch_listings(
    listings: Iterator[pa.RecordBatch],
    client: ServiceClient,
    filters: Mapping[str, object],
    options: Mapping[str, object],
) -> Iterator[pa.RecordBatch]:
    """Yield every page of each listing, holding one in memory at a time. Extra listing columns are used as filters."""
    for listing in (row for batch in listings for row in batch.to_pylist()):
        listing_id = listing.pop("listing")
        time_range = {
            "query_start_time_range.start_time_ms": listing.pop("first_ms"),
            "query_start_time_range.end_time_ms": listing.pop("last_ms"),
        }
        for page_no, body in enumerate(
            client.pages({**filters, **listing, **time_range}, options), start=1
        ):
            page = {
                "listing": listing_id,
                "page_no": page_no,
                "fetched_at": datetime.now(timezone.utc),
                "body": body,
            }
            yield pa.RecordBatch.from_pylist([page], FETCHED_PAGE_SCHEMA)
