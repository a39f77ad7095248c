"""Tests that estimates and samples are within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col

from blotter.plans.estimates import sampling, sketches
from blotter.plans.models.staging import read_incidents
from tests.support import assert_same_rows, filter_not_null, records, fetch_sql_records


def test_distinct_counts_are_within_error_bounds(spark, any_data):
    groups = defaultdict(list)
    for row in filter_not_null(
        fetch_sql_records(any_data, "incidents"), "district", "date"
    ):
        for key in product((row["district"], None), (row["date"].year, None)):
            groups[key].append(row)

    actual = sketches.approx_distinct_cases(spark, any_data).collect()
    assert_same_rows(
        (row[:3] for row in actual), ((*key, len(rows)) for key, rows in groups.items())
    )
    for district, year, _, *estimates in actual:
        for column, estimate in zip(("case_number", "block"), estimates):
            exact_count = len({row[column] for row in groups[district, year]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_merging_duplicate_summaries_changes_only_the_total(spark, typical_data):
    summaries_df = sketches.distinct_summaries(read_incidents(spark, typical_data))
    baseline_df = sketches.estimate_distinct_counts(summaries_df)
    actual_df = sketches.estimate_distinct_counts(summaries_df.union(summaries_df))
    assert_same_rows(
        actual_df, baseline_df.withColumn("total_crimes", 2 * col("total_crimes"))
    )


def test_distinct_counts_ignore_row_order_and_duplicates_in_large_group(spark):
    incidents_df = spark.range(30_000, numPartitions=1).selectExpr(
        "'007' AS police_district",
        "DATE '2024-01-01' AS crime_date",
        "string(id) AS case_number",
        "string(id % 3000) AS incident_occured_block",
    )
    baseline_df, actual_df = (
        sketches.estimate_distinct_counts(sketches.distinct_summaries(df)).drop(
            "total_crimes"
        )
        for df in (incidents_df, incidents_df.union(incidents_df).repartition(5))
    )
    assert_same_rows(actual_df, baseline_df)
    assert baseline_df.first()[2:] == pytest.approx((30_000, 3000), rel=0.05)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, any_data):
    lags = defaultdict(list)
    for row in filter_not_null(
        fetch_sql_records(any_data, "incidents"), "date", "updated_on"
    ):
        lags[row["crime_type"]].append(
            (row["updated_on"] - row["date"]) / timedelta(hours=1)
        )

    actual = sketches.approx_update_lag(spark, any_data).collect()
    assert_same_rows(
        (row[:2] for row in actual),
        ((crime_type, len(values)) for crime_type, values in lags.items()),
    )
    for crime_type, n, *estimates in actual:
        sorted_lags = sorted(lags[crime_type])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            assert (
                sorted_lags[min_rank - 1]
                <= estimate
                <= sorted_lags[math.ceil((quantile + 0.005) * n) - 1]
            )


def assert_frequency_estimates(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {tuple(key): estimate for *key, estimate, _ in actual}
    assert len(estimates) == len(actual) and all(row[-1] == total for row in actual)
    assert {
        key for key, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert abs(estimate - exact_counts[key]) <= 0.0005 * total <= exact_counts[key]


def test_finds_all_frequent_blocks_and_excludes_rare_blocks(spark, any_data):
    columns = ("block", "crime_type", "location_type")
    non_null_rows = filter_not_null(fetch_sql_records(any_data, "incidents"), *columns)
    exact_counts = Counter(
        tuple(row[column] for column in columns) for row in non_null_rows
    )
    assert_frequency_estimates(
        sketches.approx_frequent_blocks(spark, any_data).collect(), exact_counts
    )


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    # Three items cover a third, exactly 0.1% and just under 0.05% of the rows; the rest are unique.
    case_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2003 = 0 THEN -2 WHEN id % 3 = 0 THEN -3"
    items_df = spark.range(400_000, numPartitions=4).selectExpr(
        f"{case_expr} ELSE id END AS item"
    )
    exact_counts = Counter((item,) for item in items_df.toArrow()["item"].to_pylist())
    assert_frequency_estimates(
        sketches.find_frequent_combinations(items_df).collect(), exact_counts
    )


def test_sample_draws_twenty_rows_per_stratum_without_bias(spark, any_data):
    strata = defaultdict(set)
    samples = defaultdict(list)
    for row in filter_not_null(
        fetch_sql_records(any_data, "incidents"), "district", "date"
    ):
        strata[row["district"], row["date"].year].add(row["id"])
    for row in records(sampling.audit_sample(spark, any_data)):
        samples[row["police_district"], row["calendar_year"]].append(row)

    assert samples.keys() == strata.keys()
    rank_offsets = []
    for stratum, sample in samples.items():
        ids = sorted(strata[stratum])
        assert sorted(row["sample_no"] for row in sample) == list(
            range(1, min(len(ids), 20) + 1)
        )
        assert {row["stratum_size"] for row in sample} == {len(ids)}
        assert len({row["crime_id"] for row in sample}) == len(sample)
        rank_offsets += [
            (ids.index(row["crime_id"]) + 0.5) / len(ids) - 0.5 for row in sample
        ]
    assert abs(sum(rank_offsets)) <= 1.5 * math.sqrt(len(rank_offsets))


def test_sample_ignores_row_order_and_duplicates(spark, awkward_data):
    incidents_df = read_incidents(spark, awkward_data)
    shuffled_df = incidents_df.union(incidents_df).repartition(5)
    assert_same_rows(
        sampling.draw_stratified_sample(shuffled_df),
        sampling.draw_stratified_sample(incidents_df),
    )
