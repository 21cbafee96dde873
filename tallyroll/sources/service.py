"""Asking the paged service for one listing. This module runs inside tasks and needs only the standard library."""

import gzip
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

# Any callable that answers `(chamber or member id, page number)` with `(status, body)`, or raises. One that lists
# expenses for a collection also takes the keyword `after`: a date up to which nothing is wanted, or None.
PageSource = Callable[..., tuple[int, str | None]]

# The JSON key under which the service sends a page's records.
RECORDS_KEY = "dados"
# The statuses that tell of a passing trouble.
RETRIED_STATUSES = frozenset({429, 500, 502, 503, 504})


@dataclass(frozen=True)
class Manners:
    """How hard the service may be pressed."""

    concurrency: int = 5
    pause_seconds: float = 1.0
    retries: int = 5
    backoff_seconds: float = 5.0
    longest_backoff_seconds: float = 120.0

    def backoff(self, failures: int) -> float:
        return min(
            self.backoff_seconds * 2 ** (failures - 1), self.longest_backoff_seconds
        )


@dataclass(frozen=True)
class HttpSource:
    """A `PageSource` over HTTP. `{id}` in the URL stands for the chamber or member.

    If the service can list from a given day on, `since_parameter` names the parameter that takes that day.
    """

    url: str
    order_by: str
    page_size: int = 100
    timeout_seconds: float = 30.0
    since_parameter: str | None = None

    def address(self, key: int, page: int, after: date | None = None) -> str:
        # The names of the service's paging parameters.
        parameters = {
            "pagina": page,
            "itens": self.page_size,
            "ordem": "ASC",
            "ordenarPor": self.order_by,
        }
        if after and self.since_parameter:
            parameters[self.since_parameter] = after + timedelta(days=after < date.max)
        query = urllib.parse.urlencode(parameters)
        return f"{self.url.replace('{id}', str(key))}{'&' if '?' in self.url else '?'}{query}"

    def __call__(
        self, key: int, page: int, after: date | None = None
    ) -> tuple[int, str]:
        headers = {
            "Accept": "application/json",
            "Accept-Encoding": "gzip",
            "User-Agent": "tallyroll",
        }
        request = urllib.request.Request(
            self.address(key, page, after), headers=headers
        )
        try:
            answer = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as refusal:
            answer = refusal
        with answer:
            content = answer.read()
        if answer.headers.get("Content-Encoding") == "gzip":
            content = gzip.decompress(content)
        return answer.status, content.decode(
            answer.headers.get_content_charset("utf-8"), errors="replace"
        )


class Response(NamedTuple):
    page: int
    fetched_at: datetime
    status: int | None
    body: str | None
    error: str | None
    attempts: int

    def has_records(self) -> bool:
        try:
            records = json.loads(self.body)[RECORDS_KEY]
        except (TypeError, ValueError, KeyError, RecursionError):
            return False
        return self.status == 200 and isinstance(records, list) and bool(records)


def request_page(source: PageSource, key: int, page: int, manners: Manners) -> Response:
    """The service's last word on a page. An error is recorded and not raised, so it harms no other listing."""
    for attempt in itertools.count(1):
        asked_at = datetime.now(timezone.utc)
        try:
            status, body = source(key, page)
            response = Response(page, asked_at, status, body, None, attempt)
        except Exception as error:
            response = Response(
                page, asked_at, None, None, f"{type(error).__name__}: {error}", attempt
            )
        is_final = attempt > manners.retries or (
            response.error is None and response.status not in RETRIED_STATUSES
        )
        wait = (
            manners.pause_seconds
            if is_final
            else max(manners.pause_seconds, manners.backoff(attempt))
        )
        if wait:
            time.sleep(wait)
        if is_final:
            return response


def request_listing(
    source: PageSource,
    key: int,
    manners: Manners,
    first_page: int = 1,
    at_hand: Iterable[tuple[int, bool]] = (),
) -> Iterator[Response]:
    """Pages from `first_page` on, through the first that fails or has no records.

    `at_hand` lists, in ascending order, later pages that need no request, each with whether it has records.
    """
    at_hand = iter(at_hand)
    next_at_hand, has_records = next(at_hand, (None, None))
    for page in itertools.count(first_page):
        if page == next_at_hand:
            goes_on, (next_at_hand, has_records) = has_records, next(
                at_hand, (None, None)
            )
        else:
            yield (response := request_page(source, key, page, manners))
            goes_on = response.has_records()
        if not goes_on:
            return
