"""Tests for fitted models, evaluated on holdout data and on synthetic patterns."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, concat_ws, sort_array

from blotter.plans.learning import arrests, breaks, forecast, peers, wards
from blotter.plans.models.coverage import compute_coverage
from tests.support import (
    assert_same_rows,
    at,
    filter_not_null,
    make_incidents_df,
    records,
    make_df_from_tuples,
    fetch_sql_records,
    read_table_records,
    write_dataset,
)


def is_before(year: int, row: dict) -> bool:
    return row["date"] is not None and row["date"].year < year


def write_dataset_with_modified_future(
    data_dir: str, output_dir, year: int, **overrides
) -> str:
    """Write a dataset with `overrides` applied to incidents undated or dated `year` or later."""
    raw = read_table_records(data_dir, "incident_raw")
    modified = [row if is_before(year, row) else row | overrides for row in raw]
    beats = read_table_records(data_dir, "police_beats")
    return write_dataset(output_dir, incident_raw=modified, police_beats=beats)


def get_logged_scores(caplog) -> dict:
    (entry,) = (entry for entry in caplog.records if "held-out scores" in entry.msg)
    return entry.args[-1]


def test_arrest_model_outperforms_crime_type_baseline(spark, large_data, caplog):
    caplog.set_level("INFO", "blotter")
    scored = records(arrests.arrest_model(spark, large_data))

    dated = filter_not_null(fetch_sql_records(large_data, "incidents"), "date")
    holdout = [row for row in dated if not is_before(2022, row)]
    counts = Counter(
        (row["crime_type"], row["is_arrest"]) for row in dated if is_before(2022, row)
    )

    def baseline(crime_type: str, outcome: bool) -> float:
        return (counts[crime_type, outcome] + 1) / (
            counts[crime_type, True] + counts[crime_type, False] + 2
        )

    likelihoods = (
        abs(row["arrest_probability"] - (not row["is_arrest"])) for row in scored
    )
    log_loss = -fmean(map(math.log, likelihoods))
    baseline_loss = -fmean(
        math.log(baseline(r["crime_type"], r["is_arrest"])) for r in holdout
    )
    assert len(scored) == len(holdout) and log_loss < baseline_loss
    assert list(get_logged_scores(caplog).values()) == pytest.approx(
        [log_loss, baseline_loss]
    )


def test_arrest_model_does_not_leak_holdout_labels(spark, awkward_data, tmp_path):
    all_arrested_dir = write_dataset_with_modified_future(
        awkward_data, tmp_path, 2022, arrest=True
    )
    original, modified = (
        sorted(
            row["arrest_probability"]
            for row in records(arrests.arrest_model(spark, data_dir))
        )
        for data_dir in (awkward_data, all_arrested_dir)
    )
    assert 0 < original[0] < original[-1] < 1 and original == pytest.approx(modified)


def test_arrest_probability_is_one_half_without_training_data(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, incident_raw=[{"id": "1", "date": at("2022-01-01")}]
    )
    (scored,) = records(arrests.arrest_model(spark, data_dir))
    assert scored["arrest_probability"] == pytest.approx(0.5)


@pytest.mark.parametrize("data", ["typical_data", "large_data"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, data, caplog):
    caplog.set_level("INFO", "blotter")
    forecasts = forecast.monthly_forecast(
        spark, request.getfixturevalue(data)
    ).collect()
    actual, naive, predicted = np.array([row[2:] for row in forecasts]).T
    error = abs(predicted - actual).sum()
    naive_error = abs(naive - actual).sum()
    assert error <= 0.9 * naive_error
    scores = [actual.sum(), error, naive_error]
    assert list(get_logged_scores(caplog).values()) == pytest.approx(scores)


def test_every_known_district_gets_twelve_valid_forecasts(spark, any_data):
    dated = filter_not_null(fetch_sql_records(any_data, "incidents"), "date")
    counts = Counter(
        (row["district"], row["date"].year, row["date"].month) for row in dated
    )
    expected = [
        (
            district,
            date(2024, month, 1),
            counts[district, 2024, month],
            counts[district, 2023, month],
        )
        for district in {
            beat["district"] for beat in read_table_records(any_data, "police_beats")
        }
        for month in range(1, 13)
    ]
    forecasts = forecast.monthly_forecast(spark, any_data).collect()
    assert_same_rows((row[:4] for row in forecasts), expected)
    assert all(0 <= row.forecast_crimes < math.inf for row in forecasts)


def test_forecast_does_not_leak_target_year_data(spark, awkward_data, tmp_path):
    modified_dir = write_dataset_with_modified_future(
        awkward_data, tmp_path, 2024, district="002"
    )
    assert_same_rows(
        forecast.monthly_forecast(spark, modified_dir).drop("actual_crimes"),
        forecast.monthly_forecast(spark, awkward_data).drop("actual_crimes"),
    )


def test_forecast_training_data_includes_all_years(spark):
    days = ["1990-05-01", "2008-12-31", "2023-01-01"]
    incidents = make_incidents_df(
        spark, [{"id": "", "district": "7", "date": at(d)} for d in days]
    )
    counts = forecast.count_by_district_month(
        incidents, make_df_from_tuples(spark, "district string", "7"), 2024
    )
    assert_same_rows(
        counts.filter("crimes > 0").select("year"), [(1990,), (2008,), (2023,)]
    )


def test_ward_imputation_supports_high_cardinality(spark, tmp_path):
    base_row = {"id": "", "date": at("2020-01-01"), "longitude": 1.0}
    rows = [base_row | {"ward": str(n), "latitude": n / 1000} for n in range(10_001)]
    unlabelled = {"id": "?", "latitude": 7.7772, "longitude": 1.0}
    predicted = wards.ward_imputation(
        spark, write_dataset(tmp_path, incident_raw=[*rows, unlabelled])
    )
    assert_same_rows(predicted.select("crime_id", "predicted_ward"), [("?", "7777")])


def test_ward_accuracy_is_at_least_nearest_centroid_baseline(
    spark, typical_data, caplog
):
    caplog.set_level("INFO", "blotter")
    points_by_ward = defaultdict(list)
    for row in filter_not_null(
        fetch_sql_records(typical_data, "located_incidents"), "ward"
    ):
        if is_before(2022, row):
            points_by_ward[row["ward"]].append((row["latitude"], row["longitude"]))
    centroids = {
        ward: np.mean(points, axis=0).tolist()
        for ward, points in points_by_ward.items()
    }

    def find_nearest_ward(row: dict) -> str:
        return min(
            centroids,
            key=lambda w: math.dist(centroids[w], (row["latitude"], row["longitude"])),
        )

    labelled = filter_not_null(
        records(wards.ward_imputation(spark, typical_data)), "recorded_ward"
    )
    accuracy = fmean(row["predicted_ward"] == row["recorded_ward"] for row in labelled)
    baseline = fmean(find_nearest_ward(row) == row["recorded_ward"] for row in labelled)
    assert accuracy >= baseline
    assert list(get_logged_scores(caplog).values()) == pytest.approx(
        [accuracy, baseline]
    )


def test_predicted_ward_depends_only_on_coordinates(spark, awkward_data, tmp_path):
    located = fetch_sql_records(awkward_data, "located_incidents")
    training = [row for row in filter_not_null(located, "ward") if is_before(2022, row)]
    relabelled_dir = write_dataset_with_modified_future(
        awkward_data, tmp_path, 2022, ward="unseen"
    )

    wards_by_point = defaultdict(set)
    for data_dir in (awkward_data, relabelled_dir):
        predicted = records(wards.ward_imputation(spark, data_dir))
        assert len(predicted) == len(located) - len(training)
        for row in predicted:
            wards_by_point[row["latitude"], row["longitude"]].add(row["predicted_ward"])
    assert all(len(predicted_wards) == 1 for predicted_wards in wards_by_point.values())
    assert set.union(*wards_by_point.values()) <= {row["ward"] for row in training}


def test_predicted_ward_is_null_without_training_data(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, incident_raw=[{"id": "", "latitude": 1.0, "longitude": 2.0}]
    )
    assert_same_rows(
        wards.ward_imputation(spark, data_dir), [("", 1.0, 2.0, None, None)]
    )


def test_each_area_is_assigned_to_nearest_centroid(spark, any_data):
    known_areas = {
        area["community_area"]
        for area in read_table_records(any_data, "community_areas")
    }
    incidents = filter_not_null(fetch_sql_records(any_data, "incidents"), "crime_type")
    counts = Counter((row["community_area"], row["crime_type"]) for row in incidents)
    crime_types = {crime_type for _, crime_type in counts}

    result = peers.area_profile_clusters(spark, any_data).collect()
    assert {row.community_area for row in result} == known_areas.intersection(
        a for a, _ in counts
    )
    assert {row.cluster_no for row in result} == set(range(min(5, len(result))))
    count_matrix = np.array(
        [[counts[row.community_area, t] for t in crime_types] for row in result]
    )
    profiles = count_matrix / count_matrix.sum(axis=-1, keepdims=True)
    clusters = np.array([row.cluster_no for row in result])
    for row, profile, area_counts in zip(result, profiles, count_matrix):
        distances = [
            math.dist(profile, profiles[clusters == n].mean(axis=0)) for n in range(5)
        ]
        assert row.distance == pytest.approx(distances[row.cluster_no], abs=1e-7)
        assert (
            row.distance <= min(distances) + 1e-7
            and row.total_crimes == area_counts.sum()
        )


def test_areas_with_identical_profiles_share_a_cluster(spark):
    crimes = {
        "1": "aab",
        "2": "aabaab",
        "3": "b",
        "4": "bb",
        "5": "bbb",
        "6": "c",
        "unlisted": "d",
    }
    rows = [
        {"id": "", "community_area": a, "primary_type": t}
        for a in crimes
        for t in crimes[a]
    ]
    areas = make_df_from_tuples(spark, "community_area string", *"123456")
    clusters = peers.cluster_areas(make_incidents_df(spark, rows), areas).groupBy(
        "cluster_no"
    )
    members = concat_ws("", sort_array(collect_list("community_area")))
    assert sorted(row[1] for row in clusters.agg(members).collect()) == [
        "12",
        "345",
        "6",
    ]


def test_area_clustering_supports_high_cardinality(spark):
    rows = [
        {"id": "", "community_area": str(n), "primary_type": str(n % 5)}
        for n in range(1001)
    ]
    areas = make_df_from_tuples(
        spark, "community_area string", *zip(map(str, range(1001)))
    )
    result = peers.cluster_areas(make_incidents_df(spark, rows), areas).collect()
    assert len(result) == 1001 and {row.cluster_no for row in result} == set(range(5))
    assert len({(int(row.community_area) % 5, row.cluster_no) for row in result}) == 5


def test_coverage_separates_outlier_dates_in_sparse_data(spark):
    days = [
        "0001-01-01",
        "1969-12-31",
        "2020-03-05",
        "2020-11-01",
        "2021-09-30",
        "9999-12-31",
    ]
    incidents = make_incidents_df(spark, [{"id": "", "date": at(day)} for day in days])
    coverage = compute_coverage(incidents)
    assert coverage.stretches == [(date(2020, 3, 5), date(2021, 9, 30))]
    assert coverage.strays == {
        date(1, 1, 1): 1,
        date(1969, 12, 31): 1,
        date(9999, 12, 31): 1,
    }
    assert compute_coverage(incidents, date(2021, 1, 9)).stretches == [
        (date(2020, 3, 5), date(2021, 1, 9))
    ]


def make_monthly_incidents(spark, counts: list[int]):
    """Generate incidents from monthly counts starting in January 2010, spread over each month."""
    months = [
        (date(2010 + n // 12, n % 12 + 1, 1), count) for n, count in enumerate(counts)
    ]
    return (
        make_df_from_tuples(spark, "start date, n int", *months)
        .selectExpr(
            "*", "posexplode(array_repeat('007', n)) AS (number, police_district)"
        )
        .selectExpr(
            "*",
            "start + number % day(last_day(start)) AS crime_date",
            "'x' AS crime_type",
        )
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([300] * 120 + [20] * 60, [("level", date(2020, 1, 1))]),
        ([300] * 96 + [0] * 24 + [40] * 36, [("level", date(2020, 1, 1))]),
        ([300] * 23, [("too_short", None)]),
    ],
    ids=["deep fall", "smaller after a gap", "too short"],
)
def test_change_point_detection_includes_low_volume_periods(spark, counts, expected):
    result = breaks.detect_change_points(make_monthly_incidents(spark, counts)).filter(
        "series = 'type'"
    )
    assert_same_rows(result.select("kind", "break_month"), expected)


def test_detects_level_shift_despite_frequent_spikes_or_low_counts():
    month = np.arange(240)
    detector = breaks.ChangePointDetector(month, np.full(240, 30))
    spiky_counts = np.where(month >= 120, 1100, 1000) * np.where(month % 7 == 3, 4, 1)
    for counts, start in ((spiky_counts, 120), (np.where(month >= 220, 2, 0), 220)):
        assert [(b["kind"], b["month"]) for b in detector.breaks(counts)] == [
            ("level", start)
        ]


def test_detects_injected_change_points_and_ignores_seasonality_trend_and_spikes(spark):
    month = np.arange(180)
    baseline = 300 * (1 + 0.3 * np.sin(np.pi * month / 6)) * 0.98 ** (month / 12)
    rates = {
        "steady": baseline,
        "surge": baseline * np.where(month == 70, 3, 1),
        "step": baseline * np.where(month >= 96, 1.5, 1),
        "bend": baseline * 1.1 ** (np.maximum(month - 60, 0) / 12),
    }
    rng = np.random.default_rng(0)
    counts = [
        (crime_type, date(2010 + n // 12, n % 12 + 1, 1), int(count))
        for crime_type, rate in rates.items()
        for n, count in enumerate(rng.poisson(rate * _days_in_month(month) / 30))
    ]
    outlier = ("steady", date(1969, 12, 31), 1)
    incidents = (
        make_df_from_tuples(
            spark, "crime_type string, start date, n int", *counts, outlier
        )
        .selectExpr(
            "*", "posexplode(array_repeat('007', n)) AS (number, police_district)"
        )
        .selectExpr("*", "start + number % day(last_day(start)) AS crime_date")
    )
    result = (
        breaks.detect_change_points(incidents)
        .filter("series = 'type'")
        .orderBy("crime_type")
    )
    slope, level = result.collect()

    assert (level.crime_type, level.kind, level.break_month) == (
        "step",
        "level",
        date(2018, 1, 1),
    )
    assert level.change_pct == pytest.approx(50, abs=6)
    assert (slope.crime_type, slope.kind) == ("bend", "slope")
    assert abs((slope.break_month - date(2015, 1, 1)).days) < 200
    assert slope.change_pct == pytest.approx(10, abs=2)


def _days_in_month(months_since_2010: np.ndarray) -> np.ndarray:
    starts = np.datetime64(datetime(2010, 1, 1), "M") + months_since_2010
    return ((starts + 1).astype("datetime64[D]") - starts).astype(int)


def test_change_points_are_unique_with_finite_metrics(spark, any_data):
    result = breaks.trend_breaks(spark, any_data).collect()
    assert len({row[:5] for row in result}) == len(result)
    assert all(math.isfinite(row.change_pct) and row.evidence > 0 for row in result)


def test_detects_change_points_in_large_dataset(spark, large_data):
    assert not breaks.trend_breaks(spark, large_data).filter("evidence > 0").isEmpty()
