"""Tests for query plan scalability: column pruning, limit pushdown and shuffle counts."""

import re

import pytest
from pyspark.sql import DataFrame

from blotter.operators.upsert import upsert
from blotter.plans.estimates.sampling import audit_sample
from blotter.plans.history.revisions import field_change_counts
from blotter.plans.loading.cleaning import normalize_feed
from blotter.plans.loading.merging import CHANGE_ID_MERGE_RULE
from blotter.plans.models import marts
from blotter.plans.models.staging import stage_epoch_nanos
from blotter.plans.quality.records import cross_field_checks
from blotter.plans.reports.repeats import repeat_block_intervals
from blotter.plans.reports.trends import year_to_date
from blotter.plans.spatial.areas import area_from_coordinates
from blotter.sources import pages
from blotter.sources.dataset import read_changes, read_raw, read_table
from tests.support import get_query_plan


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    """Return the columns read by each Parquet scan."""
    scans = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"Arguments: (?:hash|range)partitioning", get_query_plan(df)))


@pytest.mark.parametrize(
    ("mart", "columns"),
    [
        (marts.mart_by_type, "year primary_type"),
        (marts.mart_by_district_area, "district community_area domestic"),
        (marts.mart_by_location_type, "location_description domestic"),
        (marts.mart_monthly_trend, "year date"),
        (marts.mart_top_districts, "year district"),
        (marts.mart_hotspots, "year community_area primary_type domestic"),
        (marts.mart_year_over_year, "year"),
    ],
)
def test_mart_uses_single_scan_with_column_pruning(spark, small_data, mart, columns):
    df = mart(spark, small_data)
    assert get_scanned_columns(df) == [{"id", "arrest", *columns.split()}]
    assert re.search(r"PushedFilters: .*IsNotNull\(id\)", get_query_plan(df))
    assert "partial_count" in get_query_plan(df) and "Python" not in get_query_plan(df)


@pytest.mark.parametrize(
    "job", [marts.mart_top_districts, marts.mart_hotspots, audit_sample]
)
def test_top_k_jobs_use_partial_window_group_limit(spark, small_data, job):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial", get_query_plan(job(spark, small_data))
    )


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (normalize_feed, 0),
        (stage_epoch_nanos, 0),
        (cross_field_checks, 0),
        (area_from_coordinates, 0),
        (repeat_block_intervals, 1),
        (field_change_counts, 1),
    ],
)
def test_jobs_avoid_unnecessary_shuffles(spark, small_data, job, n_shuffles):
    assert count_shuffles(job(spark, small_data)) == n_shuffles


def test_upsert_does_not_shuffle_unchanged_rows_or_read_overwritten_values(
    spark, small_data
):
    merged = upsert(
        read_raw(spark, small_data),
        read_changes(spark, small_data),
        CHANGE_ID_MERGE_RULE,
    )
    assert count_shuffles(merged.kept) == 0
    assert {"case_number", "updated_on"} in get_scanned_columns(merged.added)


def test_upsert_without_broadcast_scans_target_values_once(
    spark, small_data, as_if_large
):
    merged = upsert(
        read_raw(spark, small_data),
        read_changes(spark, small_data),
        CHANGE_ID_MERGE_RULE,
    )
    scans = re.findall(
        r"incident_raw.*\n(?:.+\n)?ReadSchema: .*", get_query_plan(merged.rows())
    )
    assert sorted("block:" in scan for scan in scans) == [False, True]


def test_year_to_date_pushes_down_date_filter(spark, small_data):
    assert "GreaterThanOrEqual(date,2024-01-01T00:00)" in get_query_plan(
        year_to_date(spark, small_data)
    )


def test_downstream_filters_do_not_duplicate_json_parsing(spark, small_data):
    decoded = pages.decode(
        read_table(spark, small_data, "feed_pages"), pages.MINIMAL_RECORD_SCHEMA
    )
    filtered = pages.explode_records(decoded.filter("reason IS NULL")).filter(
        "id > '5'"
    )
    assert get_query_plan(filtered).count("from_json(") == 1
