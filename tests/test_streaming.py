"""Test that streaming jobs match batch results regardless of arrival order, restarts, or crashes."""

import random
from collections.abc import Callable
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blotter.operators.skew import HOT_KEY_ROWS, HotKeys
from blotter.plans.loading.raw_table import copy_raw_table
from blotter.sources.dataset import (
    TABLE_SCHEMAS,
    read_raw,
    stream_changes,
    stream_table,
    table_path,
)
from blotter.storage.table import Table, split_of
from blotter.streaming import activity, cases, chunks, ingest, monitoring
from blotter.streaming.batches import MicroBatch, StreamWorkspace
from tests import by_hand
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    make_df_from_tuples,
    count_input_rows,
    count_shuffle_rows,
    fetch_sql_records,
    read_table_records,
    write_dataset,
)


@pytest.fixture
def home(spark, tmp_path) -> StreamWorkspace:
    return StreamWorkspace(spark, str(tmp_path / "home"))


@pytest.fixture(autouse=True)
def few_state_stores(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "2"})


def write_landing_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(exist_ok=True)
    # The underscore prefix hides the file from the stream until it is fully written.
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[table_name]), table_dir / "_landing"
    )
    (table_dir / "_landing").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def crash_after_first_commit(
    run_job: Callable[[], object], expected_error=StreamingQueryException
) -> None:
    """Crash the job after its first table commit, before its checkpoint advances."""
    original_commit = Table.commit

    def commit_and_crash(*args, **kwargs) -> None:
        original_commit(*args, **kwargs)
        raise RuntimeError("crashed for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "commit", commit_and_crash)
        with pytest.raises(expected_error, match="crashed for the test"):
            run_job()


def run_in_three_batches(
    start_query: Callable, source_dir: str, landing_dir: Path, table_name: str
) -> None:
    """Stream a table's rows in three randomized batches, crashing and restarting on the second."""
    rows = read_table_records(source_dir, table_name)
    random.Random(0).shuffle(rows)
    for batch_id in range(3):
        write_landing_file(landing_dir, table_name, rows[batch_id::3])
        if batch_id == 1:
            crash_after_first_commit(lambda: start_query().awaitTermination())
        start_query().awaitTermination()


@pytest.mark.parametrize(
    ("statement", "job", "result"),
    [
        ("stream_latest_cases", cases.keep_latest_cases, cases.CASES),
        ("stream_type_mart", cases.keep_type_mart, cases.TYPE_MART),
        ("stream_drop_replays", ingest.drop_replays, ingest.RECORDS),
        ("stream_district_windows", activity.keep_district_windows, activity.WINDOWS),
        ("stream_feed_checks", monitoring.keep_feed_report, monitoring.REPORT),
    ],
)
def test_change_stream_jobs_match_reference_sql(
    spark, awkward_data, tmp_path, home, statement, job, result
):
    def start_query():
        return job(stream_changes(spark, tmp_path), home)

    run_in_three_batches(start_query, awkward_data, tmp_path, "feed_changes")
    assert home.table(result).progress("batch") == 2
    assert_matches_sql(home.read(result), awkward_data, statement)


def make_case_reports(*case_numbers: str | None, **overrides) -> list[dict]:
    report = {"district": "007", "date": "2025-06-30"} | overrides
    return [
        report | {"change_id": n, "case_number": case}
        for n, case in enumerate(case_numbers)
    ]


@pytest.mark.parametrize(("n_flooding", "n_salts"), [(0, 0), (2000, 64)])
def test_only_hot_key_duplicates_reach_period_shuffle(
    spark, tmp_path, configure, n_flooding, n_salts
):
    configure({HOT_KEY_ROWS: "100"})
    reports = make_case_reports(*map(str, range(99)), "", None) + make_case_reports(
        "1", date="bad"
    )
    reports = (
        reports * 5
        + make_case_reports("2", district=None)
        + make_case_reports("flood") * n_flooding
    )
    changes = [
        record | {"change_id": change_id} for change_id, record in enumerate(reports)
    ]
    data_dir = write_dataset(tmp_path, feed_changes=changes)
    results = []

    def run_job() -> None:
        results.append(activity.stream_district_windows(spark, data_dir))

    *_, period_shuffle_rows, _window_shuffle_rows = count_shuffle_rows(spark, run_job)
    assert period_shuffle_rows == 7 * (100 + n_salts)
    assert_matches_sql(results[0], data_dir, "stream_district_windows")


def test_changing_hot_keys_between_restarts_does_not_affect_counts(
    spark, tmp_path, home, configure
):
    configure({HOT_KEY_ROWS: "1"})
    no_hot_keys, one_hot_key = (
        HotKeys(
            make_df_from_tuples(spark, "case_number string", *rows), ["case_number"]
        )
        for rows in ([], [("A",)])
    )
    for new_case, hot_keys in zip("BCD", (no_hot_keys, one_hot_key, None)):
        write_landing_file(
            tmp_path, "feed_changes", make_case_reports("A", "A", new_case)
        )
        changes_df = stream_changes(spark, tmp_path)
        activity.keep_district_windows(
            changes_df, home, hot=hot_keys
        ).awaitTermination()
    assert_same_rows(home.read(activity.WINDOWS).select("n_cases"), [(4,)] * 7)


def test_late_reports_extend_and_merge_episodes(spark, awkward_data, tmp_path, home):
    def start_query():
        return activity.sessionize_block_reports(stream_changes(spark, tmp_path), home)

    run_in_three_batches(start_query, awkward_data, tmp_path, "feed_changes")
    assert_matches_sql(
        activity.read_multi_case_episodes(home), awkward_data, "stream_block_episodes"
    )


def test_each_case_keeps_its_earliest_alert(spark, awkward_data, tmp_path, home):
    def start_query():
        raw_df = read_raw(spark, awkward_data)
        return cases.watch_for_arrests(stream_changes(spark, tmp_path), raw_df, home)

    run_in_three_batches(start_query, awkward_data, tmp_path, "feed_changes")
    assert_matches_sql(home.read(cases.ALERTS), awkward_data, "stream_arrest_updates")


def test_pages_load_exactly_once_and_invalid_responses_are_quarantined(
    spark, awkward_data, tmp_path, home
):
    def start_query():
        return ingest.ingest_pages(stream_table(spark, tmp_path, "feed_pages"), home)

    run_in_three_batches(start_query, awkward_data, tmp_path, "feed_pages")
    assert_matches_sql(
        home.table(ingest.RECORDS).read(), awkward_data, "stream_landed_pages"
    )
    responses = fetch_sql_records(awkward_data, "parsed_replies")
    invalid_responses = [
        (resp["reply_id"], resp["body"])
        for resp in responses
        if resp["objects"] is None
    ]
    assert_same_rows(
        home.table(ingest.QUARANTINE).read().select("reply_id", "body"),
        invalid_responses,
    )


def test_running_query_processes_new_files(spark, awkward_data, tmp_path):
    workspace = StreamWorkspace(spark, str(tmp_path / "home"), every="0 seconds")
    rows = read_table_records(awkward_data, "feed_changes")
    write_landing_file(tmp_path, "feed_changes", rows[:200])
    query = ingest.drop_replays(stream_changes(spark, tmp_path), workspace)
    try:
        query.processAllAvailable()
        write_landing_file(tmp_path, "feed_changes", rows[200:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        workspace.table(ingest.RECORDS).read(), awkward_data, "stream_drop_replays"
    )


def test_daily_write_appends_only_changes_and_keeps_existing_files(
    spark, tmp_path, home
):
    previous_files = set()
    for day in range(1, 8):
        changed_cases = range(day * 10, day * 10 + 15)
        write_landing_file(
            tmp_path,
            "feed_changes",
            [{"change_id": day, "case_number": str(n)} for n in changed_cases],
        )
        cases.keep_latest_cases(
            stream_changes(spark, tmp_path), home
        ).awaitTermination()
        snapshot = home.table(cases.CASES).current()
        assert (
            previous_files < set(snapshot.files)
            and snapshot.read(set(snapshot.files) - previous_files).count() == 15
        )
        previous_files = set(snapshot.files)
    expected = [(str(n), min(n // 10, 7)) for n in range(10, 85)]
    assert_same_rows(
        home.read(cases.CASES).select("case_number", "change_id"), expected
    )


def test_type_mart_raises_on_invalid_year_until_corrected(spark, tmp_path, home):
    def ingest_change(change_id: int, year: str) -> None:
        record = {"change_id": change_id, "id": "1", "case_number": "A", "year": year}
        write_landing_file(tmp_path, "feed_changes", [record])
        cases.keep_type_mart(stream_changes(spark, tmp_path), home).awaitTermination()

    ingest_change(0, "n/a")
    with pytest.raises(ValueError, match='not an integer: "n/a"'):
        cases.type_mart(home)
    ingest_change(1, "2024")
    assert_same_rows(cases.type_mart(home), [(2024, None, 1, 0, 0.0)])


def test_append_rejects_table_ahead_of_checkpoint(spark, table):
    MicroBatch(spark.range(1), number=5).append(table, spark.range(1))
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        MicroBatch(spark.range(1), number=0).append(table, spark.range(1))


def reference_snapshots(data_dir: str) -> list[list[dict]]:
    """Return the expected raw table rows before the first merge and after each daily merge."""
    snapshots = [read_table_records(data_dir, "incident_raw")]
    for daily_changes in by_hand.group_by_day(
        fetch_sql_records(data_dir, "typed_changes")
    ).values():
        snapshots.append(by_hand.merge(snapshots[-1], daily_changes)[0])
    return snapshots


def test_resumed_load_matches_daily_merges(spark, any_data):
    assert_same_rows(
        chunks.resumable_load(spark, any_data), reference_snapshots(any_data)[-1]
    )


def test_chunks_merge_exactly_once_after_crash_or_redelivery(
    spark, awkward_data, tmp_path, home, as_if_large
):
    table = copy_raw_table(spark, awkward_data)
    expected_snapshots = reference_snapshots(awkward_data)
    day1, day2, day3 = by_hand.group_by_day(
        read_table_records(awkward_data, "feed_changes")
    ).values()

    def run_merge(**kwargs) -> int:
        return chunks.merge_chunks(
            stream_changes(spark, tmp_path), table, home, **kwargs
        )

    write_landing_file(tmp_path, "feed_changes", day2 + day1)
    crash_after_first_commit(run_merge)
    assert_same_rows(table.read(), expected_snapshots[0])
    crash_after_first_commit(run_merge, RuntimeError)
    assert_same_rows(table.read(), expected_snapshots[1])

    # Corrupt an already merged chunk to verify that a restart does not reread it.
    deliveries = home.table(chunks.DELIVERIES).current()
    for path in deliveries.read([min(deliveries.parts, key=split_of)]).inputFiles():
        Path(urlsplit(path).path).write_text("corrupted for the test")
    assert run_merge(max_chunks=0) == 0 and run_merge() == 1
    assert_same_rows(table.read(), expected_snapshots[2])

    replayed_day2 = [record | {"change_id": record["change_id"] + 1} for record in day2]
    write_landing_file(tmp_path, "feed_changes", replayed_day2 + day3)
    assert run_merge() == 1
    assert_same_rows(table.read(), expected_snapshots[3])

    null_key_records = [record for record in day3 if record["case_number"] is None]
    for redelivery in (day3 + day3, null_key_records[:1]):
        write_landing_file(tmp_path, "feed_changes", redelivery)
        assert run_merge() == 0
    assert_same_rows(table.read(), expected_snapshots[3])
    write_landing_file(
        tmp_path,
        "feed_changes",
        [null_key_records[0], null_key_records[0] | {"ward": "new"}],
    )
    assert run_merge() == 1 and table.read().count() == len(expected_snapshots[3]) + 1


def seed_cases(table: Table, n_cases: int) -> None:
    rows = (
        {"case_number": str(n), "updated_on": at("2025-06-30")} for n in range(n_cases)
    )
    table.replace(make_df(table.spark, rows, TABLE_SCHEMAS["incident_raw"]).coalesce(1))


def make_revisions(days: range, *case_numbers: str | None) -> list[dict]:
    """Build one change record per case for each given day of July 2025."""
    revisions = [(date(2025, 7, day), case) for day in days for case in case_numbers]
    return [
        {
            "change_id": change_id,
            "batch_date": day,
            "case_number": case,
            "updated_on": str(day),
        }
        for change_id, (day, case) in enumerate(revisions)
    ]


def test_backlog_chunks_do_not_rescan_unrelated_cases(spark, tmp_path, table, home):
    def run_merge(**kwargs) -> None:
        chunks.merge_chunks(stream_changes(spark, tmp_path), table, home, **kwargs)

    n_cases = 5000
    seed_cases(table, n_cases)
    write_landing_file(
        tmp_path, "feed_changes", make_revisions(range(1, 4), "7", "new", None)
    )
    # Allow three scans: detect hot keys, find the affected files, and rewrite them.
    assert (
        n_cases < count_input_rows(spark, lambda: run_merge(max_chunks=1)) < 4 * n_cases
    )
    assert count_input_rows(spark, run_merge) < n_cases

    changed_df = (
        table.read()
        .selectExpr("case_number", "day(updated_on) AS day")
        .filter("day < 30")
    )
    assert_same_rows(
        changed_df, [("7", 3), ("new", 3), (None, 1), (None, 2), (None, 3)]
    )
    assert table.read().count() == n_cases + 4


def test_resumed_merge_updates_case_outside_original_backlog(
    spark, tmp_path, table, home
):
    seed_cases(table, 2)
    write_landing_file(tmp_path, "feed_changes", make_revisions(range(1, 4), "new"))
    chunks.merge_chunks(stream_changes(spark, tmp_path), table, home, max_chunks=2)
    write_landing_file(tmp_path, "feed_changes", make_revisions(range(4, 5), "1"))
    chunks.merge_chunks(stream_changes(spark, tmp_path), table, home)
    update_days_df = table.read().selectExpr("case_number", "day(updated_on)")
    assert_same_rows(update_days_df, [("0", 30), ("1", 4), ("new", 3)])
