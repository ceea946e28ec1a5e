"""Rate-limited fetching of web pages from Spark tasks."""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a request row and a zero-based attempt number; returns (status, body), each None if unavailable.
Transport = Callable[[dict, int], tuple[int | None, str | None]]

USER_AGENT = "sidelined/0.1"
TIMEOUT_SECONDS = 30
# Transient failures: no response, rate limiting and server errors.
RETRYABLE_STATUSES = frozenset({None, 429, 500, 502, 503, 504})

_FETCHES_PER_BATCH = 200
_FETCH_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "html": pa.string(),
    }
)


class ThrottlePolicy(NamedTuple):
    """Each of ``connections`` tasks waits ``pause_seconds`` before a request, with exponential backoff on retries."""

    connections: int = 4
    pause_seconds: float = 1.0
    attempts: int = 3


def http_get(request: dict, attempt: int) -> tuple[int | None, str | None]:
    """Fetch a URL from a live site. URLs come from scraped pages, so only HTTP(S) is allowed."""
    url = urllib.parse.quote(request["url"], safe="%/:?#[]@!$&'()*+,;=")
    if not url.startswith(("http://", "https://")):
        return None, None
    try:
        http_request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
        with urllib.request.urlopen(http_request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, LookupError, ValueError):
        return None, None


def fetch_pages(
    requests: DataFrame,
    transport: Transport = http_get,
    manners: ThrottlePolicy = ThrottlePolicy(),
) -> DataFrame:
    """Fetch each request's ``url`` and return one row per attempt, with ``fetched_at``, ``http_status`` and ``html``.

    Failures are returned as rows, not raised. Every evaluation refetches, so materialize the result before using it.
    """

    def fetch_with_retries(request: dict) -> Iterator[dict]:
        for attempt in range(manners.attempts):
            time.sleep(manners.pause_seconds * 2**attempt)
            status, html = transport(request, attempt)
            yield {
                "url": request["url"],
                "fetched_at": datetime.now(UTC),
                "http_status": status,
                "html": html,
            }
            if status not in RETRYABLE_STATUSES:
                return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _FETCHES_PER_BATCH):
                request_chunk = batch.slice(offset, _FETCHES_PER_BATCH).to_pylist()
                results = [
                    result
                    for request in request_chunk
                    for result in fetch_with_retries(request)
                ]
                yield pa.RecordBatch.from_pylist(results, _FETCH_SCHEMA)

    partitioned_df = requests.repartition(manners.connections, "url")
    return partitioned_df.mapInArrow(
        fetch_partition,
        "url string, fetched_at timestamp, http_status int, html string",
    )
