"""Ingest records from the live feed, an HTTP API with limit/offset pagination."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from http.client import HTTPException, IncompleteRead
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from blotter.schemas import REPLIES
from blotter.session import small_arrow_batches
from blotter.sources import pulls
from blotter.sources.fetching import Wait, fetch_replies
from blotter.sources.pages import explode_replies
from blotter.storage.files import read_parquet
from blotter.storage.scratch import materialize, scratch_scope
from blotter.storage.table import Table

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pagination settings. `id` breaks ties within a case to keep the order stable across pages.
PAGE_SIZE = 20_000
PAGE_ORDER = ("case_number", "id")

# Layout of the landing table. A pull started with a different layout is not resumed.
_LAYOUT = "by record"


class PullFailed(RuntimeError):
    """The pull stopped before the last page, so the records fetched so far must not be loaded."""

    def __init__(self, page_no: int, cause: str) -> None:
        super().__init__(f"the pull failed at page {page_no}: {cause}")
        self.page_no, self.cause = page_no, cause


@dataclass(frozen=True)
class Feed:
    """Feed endpoint and request limits. `open_url` and `wait` can be overridden."""

    url: str
    token: str | None = field(default=None, repr=False)
    page_size: int = PAGE_SIZE
    timeout_seconds: float = 180
    max_readers: int = 8
    pages_per_task: int = 10
    # Maximum age of a resumable pull, because offsets shift when the feed is republished.
    resume_hours: float = 6
    open_url: Callable[..., Any] = urlopen
    wait: Wait = time.sleep

    def request(self, page_no: int, since: str | None) -> Request:
        """Build the request for one page, optionally filtered to records updated since a cursor."""
        query = {
            "$limit": self.page_size,
            "$offset": page_no * self.page_size,
            "$order": ",".join(PAGE_ORDER),
        }
        if since:
            query["$where"] = f"updated_on >= '{since}'"
        headers = {"X-App-Token": self.token} if self.token else {}
        return Request(f"{self.url}?{urlencode(query)}", headers=headers)

    def attempt(self, page_no: int, since: str | None) -> dict[str, Any]:
        """Request a page once and return the reply or failure details."""
        try:
            with self.open_url(
                self.request(page_no, since), timeout=self.timeout_seconds
            ) as reply:
                return {"http_status": reply.status, "body": reply.read().decode()}
        except UnicodeDecodeError:
            return {"http_status": reply.status, "fault": "not_utf8"}
        except HTTPError as error:
            return {"http_status": error.code, "body": str(error.reason)}
        except TimeoutError:
            return {"fault": "read_timeout"}
        except IncompleteRead:
            return {"fault": "chunked_transfer"}
        except (OSError, HTTPException):
            return {"fault": "connection"}


def pull(
    feed: Feed,
    since: str | None,
    landing: Table,
    decode: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Fetch and store all typed records updated since a cursor, with `reply_id` and `record_no`.

    The feed reports no total count, so pages are fetched in batches until the last page is found.
    Each finished batch is committed to `landing`, and a retry of the same pull resumes from there.
    Raises `PullFailed` if the pull is incomplete: a partial load would advance the cursor past
    records that were never fetched.
    """

    def fetch(request: dict[str, Any], _attempt: int) -> dict[str, Any]:
        return feed.attempt(request["page_no"], since)

    spark = landing.spark
    pages_per_batch = feed.max_readers * feed.pages_per_task
    params = [feed.url, feed.page_size, since, decode.__name__, _LAYOUT]
    now = time.time()
    state = landing.progress("pull")
    if (
        not state
        or state["asked"] != params
        or now - state["begun"] > 3600 * feed.resume_hours
    ):
        state = {"asked": params, "begun": now, "next_page": 0, "is_complete": False}
    while not state["is_complete"]:
        first_page = state["next_page"]
        replies = fetch_replies(
            _build_request_batch(spark, feed, first_page),
            fetch,
            feed.max_readers,
            feed.wait,
        )
        with scratch_scope(), small_arrow_batches(spark):
            # Stage one reply per file first, so `max_readers` does not limit parsing parallelism.
            records = explode_replies(
                decode(materialize(replies, "replies", maxRecordsPerFile=1))
            )
            parts = landing.write(records)
        landed = read_parquet(spark, records.schema, *parts)
        reply_rows = landed.filter(col("record_no").isNull() | (col("record_no") == 1))
        pages = pulls.page_results(reply_rows, col("n_records"))
        (end,) = pulls.pull_ends(pages, first_page).collect()
        state |= {
            "next_page": end.end_page,
            "is_complete": end.outcome == pulls.COMPLETE,
        }
        if not state["is_complete"] and end.end_page < first_page + pages_per_batch:
            raise PullFailed(end.end_page, end.outcome)
        snapshot = landing.snapshot()
        existing_parts = snapshot.parts if first_page else []
        landing.commit(
            snapshot, records.schema, existing_parts + parts, {"pull": state}
        )
    is_delivered = col("record_no").isNotNull() & (col("page_no") <= state["next_page"])
    metadata_columns = {*REPLIES.names, "reason", "n_records"} - {"reply_id"}
    return landing.read().filter(is_delivered).drop(*metadata_columns)


def clear_pull(landing: Table) -> None:
    """Clear the landing table and pull state after a load so the next pull starts from scratch."""
    snapshot = landing.current()
    landing.commit(snapshot, snapshot.schema, [], {"pull": None})


def _build_request_batch(spark: SparkSession, feed: Feed, first_page: int) -> DataFrame:
    """Assign page requests round-robin so that even a short feed is spread across all readers."""
    readers = spark.range(feed.max_readers, numPartitions=feed.max_readers)
    last_page = first_page + feed.max_readers * feed.pages_per_task - 1
    page_numbers = sequence(
        col("id") + first_page, lit(last_page), lit(feed.max_readers)
    )
    return readers.select(
        lit(0).alias("pull_id"), explode(page_numbers).alias("page_no")
    )
