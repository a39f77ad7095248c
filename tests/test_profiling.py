"""Tests for exact column profiling at any cardinality."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession

from blotter.operators.frequencies import VALUES_PER_TASK, value_counts
from blotter.operators.skew import HOT_KEY_ROWS
from blotter.plans.quality.profiling import profile_columns
from tests.support import assert_same_rows


def make_mixed_df(spark: SparkSession) -> DataFrame:
    return spark.range(600).selectExpr(
        "string(id) AS `Case.No`",
        "CASE id % 3 WHEN 0 THEN 'none' WHEN 1 THEN string(id) END AS block",
        "CASE id % 3 WHEN 0 THEN double('-0.0') WHEN 1 THEN 0D ELSE id END AS latitude",
        "timestampadd(MICROSECOND, id DIV 2, TIMESTAMP_NTZ '2025-03-09 02:30:00') AS date",
        "map('n', id % 100) AS extra",
        "id % 2 = 0 AS arrest",
        "string(NULL) AS ward",
    )


@pytest.mark.parametrize("values_per_task", [50, 500, 1_000_000])
def test_profile_is_independent_of_partitioning(spark, configure, values_per_task):
    configure({VALUES_PER_TASK: str(values_per_task), HOT_KEY_ROWS: "5"})
    expected = [
        ("case.no", 600, 0, 600, 3, "0", 1),
        ("block", 600, 200, 201, 4, "none", 200),
        ("latitude", 600, 0, 201, None, None, None),
        ("date", 600, 0, 300, None, None, None),
        ("extra", 600, 0, 100, None, None, None),
        ("arrest", 600, 0, 2, None, None, None),
        ("ward", 600, 600, 0, None, None, None),
    ]
    assert_same_rows(profile_columns(make_mixed_df(spark)), expected)


@pytest.mark.parametrize("n_rows", [5_000, 20_000])
def test_values_per_task_stay_bounded_as_table_grows(spark, configure, n_rows):
    configure({VALUES_PER_TASK: "1000"})
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id", "string(id) AS case_number"
    )
    task_rows = value_counts(df).selectExpr("spark_partition_id() AS task").collect()
    counts_by_task = Counter(row.task for row in task_rows)
    assert counts_by_task.total() == 2 * n_rows and max(counts_by_task.values()) < 1_200
