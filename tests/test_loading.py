"""Tests for the loader and the other jobs that write or export the raw table."""

import json
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from blotter.plans.loading import loader, repairs
from blotter.plans.loading.cursor import load_cursor
from blotter.plans.loading.export import export_pages
from blotter.plans.loading.loader import LoadReport
from blotter.plans.loading.raw_table import copy_raw_table, read_stored_records
from blotter.schemas import RAW, RECORD_FIELDS, REPLIES
from blotter.sources.dataset import read_raw, read_table
from blotter.sources.pages import read_page_files
from blotter.storage.table import Table
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_df,
    records,
    make_responses,
    fetch_sql_records,
)

JOB_FAILURES = (PySparkException, Py4JJavaError)


@pytest.fixture
def rejects(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "rejects"))


@pytest.fixture
def load(spark, table, rejects):
    """Return a function that loads the given response bodies into the table."""

    def run_load(*bodies, **options) -> LoadReport:
        responses = make_df(spark, make_responses(*bodies), REPLIES)
        return loader.load_pages(table, responses, rejects, **options)

    return run_load


def case(case_number: str, update_time: str | None, **fields) -> dict:
    return {
        "case_number": case_number,
        "updated_on": update_time and f"2025-07-01T{update_time}",
        **fields,
    }


def test_initial_load_is_full_and_quarantines_invalid_responses(load, table, rejects):
    report = load(
        [case("A", "08:00:00"), case("A", "08:00:00")], "<html>", [case("B", None)]
    )
    assert report == LoadReport("full", None, 3, 3, 0)
    assert table.read().columns == [name.upper() for name in RECORD_FIELDS]
    assert_same_rows(rejects.read().select("body", "reason"), [("<html>", "bad_body")])


def test_incremental_load_starts_at_cursor_truncated_to_seconds(load, table):
    load([case("A", "08:00:00.750"), case("B", "07:00:00")])
    report = load(
        [
            case("A", "08:00:00.750"),
            case("B", "09:00:00", ward="2"),
            case("C", "08:00:00"),
        ],
        [case("B", "09:00:00", ward="1"), case("D", "07:59:59.999"), case("E", None)],
    )
    assert report == LoadReport("incremental", "2025-07-01T08:00:00.000", 4, 1, 1)
    wards = read_stored_records(table).select("case_number", "ward")
    assert_same_rows(wards, [("A", None), ("B", "1"), ("C", None)])


def test_missing_cursor_or_forced_full_load_overwrites_table(load, table):
    load([case("A", None)])
    assert load([case("B", "08:00:00")]).load_mode == "full"
    assert load([case("C", "07:00:00")], full=True).load_mode == "full"
    assert_same_rows(table.read().select("case_number"), [("C",)])


def test_empty_feed_leaves_table_unchanged(load, table):
    load([case("A", "08:00:00")])
    before = table.current()
    assert load([], "<html>", full=True).rows_processed == 0
    assert table.current() == before


def test_failed_full_load_does_not_commit(spark, load, table, stored):
    load([case("A", "08:00:00")])
    before = table.current()
    failing_df = stored(make_df(spark, [{}], RAW)).withColumn(
        "id", raise_error("lost").cast("string")
    )
    with pytest.raises(JOB_FAILURES, match="lost"):
        loader.load(table, lambda _cursor: failing_df, full=True)
    assert table.current() == before


def test_load_fails_without_overwriting_corrupt_table(load, table, rejects):
    load([case("A", "08:00:00")])
    before = table.current(), rejects.current()
    Path(urlsplit(table.current().files[-1]).path).write_text("corrupted for the test")
    with pytest.raises(JOB_FAILURES):
        load([case("B", "09:00:00")])
    assert (table.current(), rejects.current()) == before


def test_cursor_selects_full_load_for_missing_table_but_fails_on_corrupt_table(
    spark, tmp_path
):
    assert {row.load_mode for row in load_cursor(spark, str(tmp_path)).collect()} == {
        "full"
    }
    (tmp_path / "incident_raw.parquet").write_text("corrupted for the test")
    with pytest.raises(JOB_FAILURES):
        load_cursor(spark, str(tmp_path)).collect()


def test_daily_load_log_matches_reference_implementation(spark, awkward_data):
    expected = by_hand.expected_load_log(
        fetch_sql_records(awkward_data, "typed_changes")
    )
    assert [entry[1] for entry in expected] == ["full", "incremental", "incremental"]
    assert_same_rows(loader.load_day_by_day(spark, awkward_data), expected)


def test_backfill_is_idempotent(spark, awkward_data):
    table = copy_raw_table(spark, awkward_data)
    archive = read_table(spark, awkward_data, "incident_archive")
    assert repairs.backfill(table, archive).count() > 0
    assert repairs.backfill(table, archive).count() == 0


def test_deduplication_retains_or_quarantines_every_row(
    spark, awkward_data, table, rejects
):
    raw = read_raw(spark, awkward_data)
    repairs.deduplicate_by_id(raw, table, rejects)
    rejected = records(rejects.read())
    assert all((row["reason"] == "null_id") == (row["id"] is None) for row in rejected)
    all_rows = records(table.read()) + [
        row for row in rejected for _ in range(row["copies"])
    ]
    assert_same_rows(map(by_hand.as_stored, all_rows), raw)


@pytest.mark.parametrize("page_size", [25, 1000])
def test_exported_pages_are_full_and_in_order(
    spark, awkward_data, tmp_path, stored, page_size
):
    raw = stored(read_raw(spark, awkward_data).repartition(3))
    index = records(
        export_pages(raw, str(tmp_path / "pages"), page_size).orderBy("row_offset")
    )

    offsets = range(0, len(index), page_size)
    assert len(list(tmp_path.glob("pages/*/part-*"))) == len(offsets)
    for page_no, offset in enumerate(offsets):
        (file,) = tmp_path.glob(f"pages/page_no={page_no}/part-*")
        page = json.loads(file.read_bytes())
        exported = [
            (page_no, record.get("case_number"), record.get("id")) for record in page
        ]
        index_rows = index[offset : offset + page_size]
        assert exported == [
            (row["page_no"], row["case_number"], row["id"]) for row in index_rows
        ]


def test_export_and_load_round_trip(spark, small_data, tmp_path, table, rejects):
    raw = read_raw(spark, small_data)
    export_dir = str(tmp_path / "pages")
    export_pages(raw, export_dir, page_size=200)
    loader.load_pages(table, read_page_files(spark, export_dir), rejects)
    assert_same_rows(table.read(), raw)
    assert rejects.read().isEmpty()
