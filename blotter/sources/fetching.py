"""Fetch pages on the executors, retrying transport failures."""

import sys
import time
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.schemas import REPLIES

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Backoff in seconds before each retry of a page.
RETRY_DELAYS = (1, 2, 4, 8)
MAX_ATTEMPTS = len(RETRY_DELAYS) + 1

_CHARACTERS_PER_BATCH = 2 << 20

# Fetches a page once, given a request row and a zero-based attempt number. Returns the
# `http_status`, `fault` and `body`, or None if no reply will ever be available.
Fetch = Callable[[dict[str, Any], int], dict[str, Any] | None]
Wait = Callable[[float], None]


def fetch_with_retries(
    request: dict[str, Any], fetch: Fetch, wait: Wait
) -> Iterator[dict[str, Any]]:
    """Yield each attempt's reply. Only transport failures (no HTTP status) are retried."""
    for attempt in range(MAX_ATTEMPTS):
        if attempt:
            wait(RETRY_DELAYS[attempt - 1])
        started_at = datetime.now(timezone.utc).replace(tzinfo=None)
        reply = fetch(request, attempt)
        if reply is None:
            return
        yield {
            "reply_id": request["page_no"] * MAX_ATTEMPTS + attempt,
            "pull_id": request["pull_id"],
            "page_no": request["page_no"],
            "fetched_at": started_at,
            **reply,
        }
        if reply.get("http_status") is not None:
            return


def read_pages(
    requests: Iterable[dict[str, Any]], fetch: Fetch, wait: Wait
) -> Iterator[dict[str, Any]]:
    """Fetch one reader's pages, skipping those past the end of a pull to reduce source load."""
    ended_pull_id = end_page = None
    for request in requests:
        if request["pull_id"] == ended_pull_id and request["page_no"] > end_page:
            continue
        reply = {}
        for reply in fetch_with_retries(request, fetch, wait):
            yield reply
        has_records = reply.get("http_status") == 200 and "{" in (
            reply.get("body") or ""
        )
        if not has_records and request["page_no"] >= 0:
            ended_pull_id = request["pull_id"]
            end_page = request["page_no"]


def fetch_replies(
    requests: DataFrame, fetch: Fetch, max_readers: int, wait: Wait = time.sleep
) -> DataFrame:
    """Fetch each requested page (`pull_id`, `page_no`, ...) using at most `max_readers` tasks.

    Returns one row per attempt. Materialize the result before reusing it to avoid refetching.
    If the request rows are large, materialize it within `small_arrow_batches`.
    """
    arrow_schema = to_arrow_schema(REPLIES)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for reply in read_pages(
            (row for b in batches for row in b.to_pylist()), fetch, wait
        ):
            buffer.append(reply)
            buffer_size += len(reply.get("body") or "") + 100
            if buffer_size >= _CHARACTERS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return requests.coalesce(max_readers).mapInArrow(fetch_partition, REPLIES)
