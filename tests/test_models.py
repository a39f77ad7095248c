"""Tests for warehouse models: mart calculations, publishing and incremental refreshes."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from blotter.operators.upsert import upsert
from blotter.plans.loading.formats import convert_from_archive
from blotter.plans.loading.merging import merge
from blotter.plans.models import maintenance, marts, publishing
from blotter.plans.models.fact import fact
from blotter.plans.models.staging import build_staging
from blotter.plans.models.warehouse import FACT, STAGING, create_warehouse
from blotter.plans.quality.dictionary import data_dictionary
from blotter.schemas import ARCHIVE, RAW
from blotter.sources.dataset import read_table
from blotter.storage.table import split_of
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    records,
)


def make_staged_incidents(spark, counts: dict[tuple, int]):
    """Build staged incidents with the given row count for each (year, district)."""
    rows = [
        {"id": "1", "year": y, "district": d}
        for (y, d), n in counts.items()
        for _ in range(n)
    ]
    return build_staging(make_df(spark, rows, RAW))


def test_top_districts_includes_all_ties_with_equal_rank(spark):
    incidents = make_staged_incidents(
        spark, {("2020", d): n for d, n in zip("abcde", (9, 9, 7, 7, 5))}
    )
    for k, ranks in {2: [1, 1], 3: [1, 1, 3, 3]}.items():
        assert (
            sorted(row.rank for row in marts.top_districts(incidents, k).collect())
            == ranks
        )


def test_year_over_year_compares_with_previous_available_year(spark):
    counts = {("2019", ""): 32, (" 2020 ", ""): 31, ("2022", ""): 62, (None, ""): 1}
    assert_same_rows(
        marts.year_over_year(make_staged_incidents(spark, counts)).drop(
            "total_arrests"
        ),
        [
            (2019, 32, None, None, None),
            (2020, 31, 32, -1, -3.13),
            (2022, 62, 31, 31, 100.0),
        ],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("year", ["", "2020.5", "soon"])
def test_non_integer_year_fails_job(spark, configure, ansi, year):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="the year is not an integer"):
        marts.by_type(make_staged_incidents(spark, {(year, ""): 1})).collect()


def test_epoch_nanos_map_to_correct_date_at_day_boundaries(spark):
    rows = [
        {"id": "", "date": nanos}
        for nanos in (-1, 0, 86_400 * 10**9 - 1, 86_400 * 10**9)
    ]
    days = [
        row.crime_date for row in build_staging(make_df(spark, rows, ARCHIVE)).collect()
    ]
    assert days == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]


def test_staging_matches_across_formats_and_uses_single_load_timestamp(
    spark, awkward_data
):
    archive = read_table(spark, awkward_data, "incident_archive")
    legacy = build_staging(archive)
    converted = build_staging(convert_from_archive(archive))
    assert (
        legacy.dtypes == converted.dtypes
        and legacy.select("loaded_at").distinct().count() == 1
    )
    assert_same_rows(legacy.drop("loaded_at"), converted.drop("loaded_at"))


def _latest_first(row: dict) -> float:
    return -float("inf") if row["crime_year"] is None else -row["crime_year"]


SORT_KEYS = {
    marts.mart_by_type: lambda row: (_latest_first(row), -row["total_crimes"]),
    marts.mart_by_district_area: lambda row: -row["total_crimes"],
    marts.mart_by_location_type: lambda row: -row["total_crimes"],
    marts.mart_monthly_trend: lambda row: (_latest_first(row), row["crime_month"]),
    marts.mart_top_districts: lambda row: (-_latest_first(row), row["rank"]),
    marts.mart_hotspots: lambda row: (_latest_first(row), row["hotspot_rank"]),
    marts.mart_year_over_year: lambda row: row["crime_year"],
}


@pytest.mark.parametrize("mart", SORT_KEYS)
def test_mart_output_is_sorted(spark, awkward_data, mart):
    sort_keys = [SORT_KEYS[mart](row) for row in records(mart(spark, awkward_data))]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_views_reflect_merges_and_reject_overwrite_by_another_warehouse(
    spark, empty_data, small_data
):
    warehouse = create_warehouse(spark, empty_data, prefix="")
    publishing.publish_models(warehouse)
    merge(warehouse.table("incident_raw"), make_df(spark, [{"id": "1"}], RAW))
    assert spark.table(f"staging.{STAGING}").count() == 1

    publishing.build_models(spark, small_data)
    other_warehouse = create_warehouse(spark, small_data, prefix="")
    other_warehouse.table("incident_raw").append(make_df(spark, [{"id": "2"}], RAW))
    with pytest.raises(ValueError, match="another warehouse"):
        publishing.publish_models(other_warehouse)
    assert [warehouse.published()[name].count() for name in (STAGING, FACT)] == [1, 0]


@pytest.fixture
def moved_case(spark):
    """Return raw rows spanning three years and an upsert that moves the only 2020 row to 2021."""
    years = {"A": "2019", "B": "2020", "C": "2021", "D": None}
    old_ts = at("2024-01-01")
    new_ts = at("2024-01-02")
    rows = [
        {"id": "1", "case_number": c, "year": y, "updated_on": old_ts}
        for c, y in years.items()
    ]
    revision = {
        "id": "1",
        "case_number": "B",
        "year": "2021",
        "updated_on": new_ts,
        "arrest": True,
    }
    raw = make_df(spark, rows, RAW)
    return raw, upsert(raw, make_df(spark, [revision], RAW))


def test_refresh_rewrites_only_affected_year_partitions(table, moved_case):
    raw, merged = moved_case
    maintenance.write_fact_by_year(table, raw)
    before = table.current().parts
    assert_same_rows(
        maintenance.refresh_fact_years(table, merged), [(2020, 1, 0), (2021, 0, 1)]
    )
    assert {split_of(part) for part in table.current().parts if part in before} == {
        2019,
        None,
    }
    assert_same_rows(table.read(), fact(build_staging(merged.rows())))


def test_refresh_does_not_read_unaffected_partitions_or_unchanged_raw_rows(
    table, moved_case
):
    raw, merged = moved_case
    maintenance.write_fact_by_year(table, raw)
    (file_2019,) = (path for path in table.current().files if "=2019/" in path)
    Path(urlsplit(file_2019).path).write_text("corrupted for the test")
    assert (
        maintenance.refresh_fact_years(table, replace(merged, kept=None)).count() == 2
    )


def test_incremental_mart_update_matches_full_rebuild(table, moved_case):
    raw, merged = moved_case
    table.replace(marts.by_type(build_staging(raw)))
    maintenance.update_type_mart(table, merged)
    assert table.read().filter(col("crime_year") == 2020).isEmpty()
    assert_same_rows(table.read(), marts.by_type(build_staging(merged.rows())))
