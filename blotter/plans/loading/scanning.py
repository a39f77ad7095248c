"""Scan a paginated feed in parallel and return records from complete pulls only."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct

from blotter.schemas import RECORD_FIELDS
from blotter.session import small_arrow_batches
from blotter.sources import pulls
from blotter.sources.dataset import read_table
from blotter.sources.fetching import Fetch, Wait, fetch_replies
from blotter.sources.pages import decode_incidents, explode_records
from blotter.storage.scratch import new_folder_path, materialize
from blotter.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScanResult:
    """Records from complete pulls, plus the `page_no` and `cause` of each failed pull."""

    records: DataFrame
    failures: DataFrame


def scan(
    requests: DataFrame,
    fetch: Fetch,
    wait: Wait,
    max_readers: int,
    fields: Sequence[str] = RECORD_FIELDS,
) -> ScanResult:
    """Fetch the requested pages of any number of pulls, parallelizing by page rather than pull."""
    # Materialize before and after the fetch so that `max_readers` limits only the fetch stage.
    fetched = fetch_replies(materialize(requests, "requests"), fetch, max_readers, wait)
    with small_arrow_batches(requests.sparkSession):
        replies = materialize(fetched, "replies")
        decoded = materialize(decode_incidents(replies, fields), "pages")
    pull_outcomes = materialize(
        pulls.pull_ends(pulls.page_results(decoded)), "pull-ends"
    )
    failures = pull_outcomes.filter(col("outcome") != pulls.COMPLETE).select(
        "pull_id", col("end_page").alias("page_no"), col("outcome").alias("cause")
    )
    pages = pulls.filter_complete_pull_pages(decoded, pull_outcomes)
    return ScanResult(explode_records(pages, "pull_id", "page_no"), failures)


def replay_feed(
    recorded_replies: DataFrame, max_readers: int, fields: Sequence[str] = RECORD_FIELDS
) -> ScanResult:
    """Run `scan` on a recorded feed, serving a page's next reply on each attempt, with no delay."""
    ordered_replies = sort_array(
        collect_list(struct("reply_id", "http_status", "fault", "body"))
    )
    pages = pulls.limit_attempts(recorded_replies).groupBy("pull_id", "page_no")
    requests = pages.agg(ordered_replies.alias("answers"))

    def fetch_recorded_reply(request: dict, attempt: int) -> dict | None:
        return (
            request["answers"][attempt] if attempt < len(request["answers"]) else None
        )

    return scan(requests, fetch_recorded_reply, lambda _: None, max_readers, fields)


def paged_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feed and return the records of its complete pulls, with raw values."""
    recorded_replies = read_table(spark, data_dir, "feed_pages")
    max_readers = spark.sparkContext.defaultParallelism
    result = replay_feed(
        recorded_replies, max_readers, fields=("id", "case_number", "updated_on")
    )
    failures_table = Table(spark, new_folder_path(spark, "failed-pulls"))
    failures_table.replace(result.failures)
    log.info(
        "failed pulls are listed with their page and cause in %s", failures_table.folder
    )
    return result.records
