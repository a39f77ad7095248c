"""Tests for reading the paginated feed. Requests go to a fake `urlopen`, so no server runs."""

import gc
import io
import json
import sys
from dataclasses import dataclass, field
from http.client import IncompleteRead
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.request import Request

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from blotter.plans.loading import scanning
from blotter.plans.loading.loader import LoadReport, load_live
from blotter.plans.loading.scanning import replay_feed
from blotter.schemas import RECORD_FIELDS, REPLIES
from blotter.sources import live
from blotter.sources.fetching import fetch_with_retries, fetch_replies, read_pages
from blotter.sources.live import Feed, PullFailed
from blotter.sources.pages import decode_incidents
from tests.support import assert_same_rows, make_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy URL and token, used only in tests.
URL = "https://feed.invalid/incidents.json"
TOKEN = "test-token"


class FakeResponse(io.BytesIO):
    status = 200


@dataclass
class FakeUrlopen:
    """Fake `urlopen`. `trouble` maps each offset to failures injected before its page is served."""

    records: list[dict]
    trouble: dict[int, list] = field(default_factory=dict)

    def __call__(self, request: Request, timeout: float) -> FakeResponse:
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        assert (request.get_header("X-app-token"), timeout) == (TOKEN, 180)
        offset = int(query["$offset"])
        if self.trouble.get(offset):
            fault = self.trouble[offset].pop(0)
            if isinstance(fault, bytes):
                return FakeResponse(fault)
            raise (
                HTTPError(URL, fault, "no", None, None)
                if isinstance(fault, int)
                else fault
            )

        since = query.get("$where", "").removeprefix("updated_on >= ").strip("'")
        matches = [record for record in self.records if record["updated_on"] >= since]
        matches.sort(
            key=lambda record: [record[name] for name in query["$order"].split(",")]
        )
        return FakeResponse(
            json.dumps(matches[offset : offset + int(query["$limit"])]).encode()
        )


def cases(ids: range, day: int = 1) -> list[dict]:
    updated_on = f"2025-07-{day:02}T08:00:00.000"
    return [
        {"id": str(n), "case_number": f"C{n}", "updated_on": updated_on} for n in ids
    ]


def make_feed(source: FakeUrlopen, **options) -> Feed:
    return Feed(
        URL, TOKEN, page_size=2, open_url=source, wait=lambda _: None, **options
    )


def test_request_includes_pagination_order_cursor_and_token():
    feed = Feed(URL, TOKEN)
    request = feed.request(3, "2025-07-01T08:00:00.000")
    assert dict(parse_qsl(urlsplit(request.full_url).query)) == {
        "$limit": "20000",
        "$offset": "60000",
        "$order": "case_number,id",
        "$where": "updated_on >= '2025-07-01T08:00:00.000'",
    }
    assert request.get_header("X-app-token") == TOKEN and TOKEN not in repr(feed)
    assert "where" not in feed.request(0, None).full_url


@pytest.mark.parametrize(
    ("trouble", "outcomes", "waits"),
    [
        ([], [200], []),
        (
            [TimeoutError(), IncompleteRead(b"")],
            ["read_timeout", "chunked_transfer", 200],
            [1, 2],
        ),
        ([URLError("down")] * 6, ["connection"] * 5, [1, 2, 4, 8]),
        ([ConnectionResetError(), 503], ["connection", 503], [1]),
    ],
)
def test_retries_only_transport_errors_with_exponential_backoff(
    trouble, outcomes, waits
):
    feed = make_feed(FakeUrlopen([], {0: trouble}))
    actual_waits = []
    request = {"pull_id": 0, "page_no": 0}
    replies = fetch_with_retries(
        request, lambda *_: feed.attempt(0, None), actual_waits.append
    )
    assert [reply.get("http_status") or reply["fault"] for reply in replies] == outcomes
    assert actual_waits == waits


def test_reader_stops_at_first_empty_page_unless_page_number_is_negative():
    bodies = {-1: "[]", 0: "[{}]", 1: "[]", 2: "[{}]"}
    requests = [
        {"pull_id": pull, "page_no": page} for pull in (7, 8) for page in bodies
    ]

    def fetch(request: dict, _attempt: int) -> dict:
        return {"http_status": 200, "body": bodies[request["page_no"]]}

    assert [reply["page_no"] for reply in read_pages(requests, fetch, print)] == [
        -1,
        0,
        1,
    ] * 2


def test_fetch_partitions_are_limited_to_max_readers(spark):
    requests = spark.range(64, numPartitions=16).selectExpr(
        "id AS pull_id", "0 AS page_no"
    )
    replies = fetch_replies(requests, lambda *_: {"http_status": 200}, max_readers=3)
    assert replies.rdd.getNumPartitions() == 3 and replies.count() == 64


@pytest.mark.parametrize(("max_readers", "pages_per_task"), [(1, 2), (3, 1), (4, 10)])
def test_loads_each_record_once_for_any_reader_count(
    table, max_readers, pages_per_task
):
    source = FakeUrlopen(cases(range(7)), {2: [TimeoutError()] * 4})
    feed = make_feed(source, max_readers=max_readers, pages_per_task=pages_per_task)
    assert load_live(table, feed) == LoadReport("full", None, 7, 7, 0)
    assert_same_rows(table.read().select("id"), [(str(n),) for n in range(7)])


def test_pages_from_single_reader_are_parsed_in_parallel(table):
    partition_counts = []

    def decode(replies):
        partition_counts.append(
            replies.selectExpr("spark_partition_id()").distinct().count()
        )
        return decode_incidents(replies)

    df = live.pull(
        make_feed(FakeUrlopen(cases(range(7))), max_readers=1), None, table, decode
    )
    assert partition_counts[0] >= min(2, table.spark.sparkContext.defaultParallelism)
    assert_same_rows(
        df.select("id", "record_no"), [(str(n), n % 2 + 1) for n in range(7)]
    )


def test_live_load_keeps_unlisted_fields_that_collide_with_reply_columns(table):
    records = [
        record | {"reason": "late", "page_no": 1.5} for record in cases(range(3))
    ]
    load_live(table, make_feed(FakeUrlopen(records)), keep_unlisted=True)
    assert table.read().columns == [*map(str.upper, RECORD_FIELDS), "PAGE_NO", "REASON"]
    assert_same_rows(table.read().select("page_no", "reason"), [("1.5", "late")] * 3)


def test_incremental_load_requests_only_changed_records(table):
    load_live(
        table,
        make_feed(FakeUrlopen(cases(range(6), day=1) + cases(range(6, 7), day=2))),
    )
    records = (
        cases(range(5), day=1)
        + cases(range(6, 7), day=2)
        + cases(range(5, 8, 2), day=3)
    )
    # Only a full load would reach the page that returns HTTP 500.
    report = load_live(table, make_feed(FakeUrlopen(records, {6: [500]})))
    assert report == LoadReport("incremental", "2025-07-02T08:00:00.000", 3, 1, 1)


@pytest.mark.parametrize(
    ("trouble", "cause"),
    [
        ([500], "refused"),
        ([OSError()] * 5, "exhausted"),
        ([b'[{"id": "4'], "bad_body"),
        ([b'[{"id": "\xff"}]'], "bad_body"),
    ],
)
def test_incomplete_pull_loads_nothing(table, trouble, cause):
    with pytest.raises(PullFailed) as exc_info:
        load_live(table, make_feed(FakeUrlopen(cases(range(9)), {4: trouble})))
    assert (exc_info.value.page_no, exc_info.value.cause) == (2, cause)
    assert table.snapshot() is None


def test_retried_pull_skips_completed_batches_unless_stale(table):
    def load(refused: list[int], **options) -> LoadReport:
        source = FakeUrlopen(cases(range(9)), {offset: [500] for offset in refused})
        return load_live(
            table, make_feed(source, max_readers=2, pages_per_task=1, **options)
        )

    with pytest.raises(PullFailed, match="page 3"):
        load(refused=[6])
    with pytest.raises(PullFailed, match="page 0"):
        load(refused=[0, 2], resume_hours=0)
    assert table.snapshot() is None
    assert load(refused=[0, 2]).rows_processed == 9
    assert_same_rows(table.read().select("id"), [(str(n),) for n in range(9)])


def test_scan_reports_failed_pulls_and_returns_records_from_successful_pulls(spark):
    page = (200, '[{"id": 1}]')
    empty_page = (200, "[]")
    transport_error = (None, None)
    pulls = [
        [[transport_error, page, (500, "")], [empty_page], [page]],
        [[page], [(429, "[]"), empty_page]],
        [[page], [transport_error] * 5 + [empty_page]],
        [[page], [], [empty_page]],
        [[(200, "[{")]],
    ]
    attempts = [
        {"pull_id": pull_id, "page_no": page_no, "http_status": status, "body": body}
        for pull_id, pull in enumerate(pulls)
        for page_no, replies in enumerate(pull)
        for status, body in replies
    ]
    reply_rows = [
        {"reply_id": reply_id, **attempt} for reply_id, attempt in enumerate(attempts)
    ]
    scan = replay_feed(
        make_df(spark, reply_rows, REPLIES), max_readers=2, fields=["id"]
    )
    assert_same_rows(scan.records, [(0, 0, 1, "1")])
    expected = [
        (1, 1, "refused"),
        (2, 1, "exhausted"),
        (3, 1, "missing"),
        (4, 0, "bad_body"),
    ]
    assert_same_rows(scan.failures, expected)


@pytest.mark.parametrize("chosen", [None, "128m"])
def test_reader_limits_arrow_batch_size_for_large_requests(spark, configure, chosen):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({config_key: chosen} if chosen else {})
    requests = spark.range(31, numPartitions=1).selectExpr(
        "0 AS pull_id", "int(id) AS page_no", "repeat('x', 1000000) AS padding"
    )

    def report_batch_bytes(request: dict, _attempt: int) -> dict:
        max_bytes = max(
            obj.nbytes for obj in gc.get_objects() if type(obj) is pa.RecordBatch
        )
        page = [{"id": max_bytes}] if request["page_no"] < 30 else []
        return {"http_status": 200, "body": json.dumps(page)}

    rows = scanning.scan(
        requests, report_batch_bytes, print, 1, ["id"]
    ).records.collect()
    assert sorted(row.page_no for row in rows) == list(range(30))
    assert max(int(row.id) for row in rows) < 6_000_000
    assert spark.conf.get(config_key, None) == chosen
