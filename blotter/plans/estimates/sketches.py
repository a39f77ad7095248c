"""Approximate aggregations that use mergeable sketches to avoid shuffling incident rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    year,
)

from blotter.functions.times import MICROS_PER_HOUR, epoch_micros
from blotter.plans.models.staging import read_incidents
from blotter.sources.dataset import read_raw
from blotter.storage.scratch import new_folder_path
from blotter.storage.table import Table

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Pre-merge the per-task sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def distinct_summaries(incidents_df: DataFrame) -> DataFrame:
    """Count incidents and build HLL sketches of cases and blocks per district and calendar year."""

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        hashed_value = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed_value, _REGISTER_BITS)

    return (
        incidents_df.dropna(subset=["police_district", "crime_date"])
        .groupBy("police_district", year("crime_date").alias("calendar_year"))
        .agg(
            count("*").alias("total_crimes"),
            build_sketch("case_number").alias("cases"),
            build_sketch("incident_occured_block").alias("blocks"),
        )
    )


def estimate_distinct_counts(summaries_df: DataFrame) -> DataFrame:
    """Merge `distinct_summaries` from any number of loads into a cube over district and year."""

    def estimate_cardinality(column: str) -> Column:
        # A sketch's estimate depends on input order until it is merged with a populated sketch.
        merged_sketch = hll_union_agg(column)
        return hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))

    return summaries_df.cube("police_district", "calendar_year").agg(
        F.sum("total_crimes").alias("total_crimes"),
        estimate_cardinality("cases").alias("approx_cases"),
        estimate_cardinality("blocks").alias("approx_blocks"),
    )


def estimate_update_lags(raw_df: DataFrame) -> DataFrame:
    """Estimate quantiles of the hours from an incident to its last update, by offense type."""
    valid_df = raw_df.dropna(subset=["id", "date", "updated_on"])
    lag_hours = (
        epoch_micros(col("updated_on")) - epoch_micros(col("date"))
    ) / MICROS_PER_HOUR
    probabilities = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    quantiles = percentile_approx(
        lag_hours, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return valid_df.groupBy(col("primary_type").alias("crime_type")).agg(
        count("*").alias("n"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def find_frequent_combinations(df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return value combinations that meet `min_support`, with `approx_count` and `total_count`.

    A frequent-items sketch with 20 / `min_support` counters has error below `min_support` / 7, so
    a cutoff at 75% of `min_support` keeps every item that meets it and none below half of it.
    """
    n_counters = round(20 / min_support)
    max_items = round(2 / min_support)
    sketches_df = (
        df.select(
            to_json(struct("*")).alias("item"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(item, {n_counters})").alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of failing the sketch merge.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        F.sum("n").alias("total_count"),
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
    )
    return (
        merged_df.selectExpr(
            "total_count", f"inline(approx_top_k_estimate(sketch, {max_items}))"
        )
        .filter(col("count") >= 0.75 * min_support * col("total_count"))
        .withColumn("row", from_json("item", df.schema))
        .select("row.*", col("count").alias("approx_count"), "total_count")
    )


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per district and year, then estimate distinct cases and blocks from them."""
    summary_table = Table(spark, new_folder_path(spark, "distinct-summaries"))
    summary_table.replace(distinct_summaries(read_incidents(spark, data_dir)))
    return estimate_distinct_counts(summary_table.read())


def approx_update_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lag between an incident and its record's last update."""
    return estimate_update_lags(read_raw(spark, data_dir))


def approx_frequent_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block, offense type and location type combinations with at least 0.1% of incidents."""
    combinations_df = read_incidents(spark, data_dir).select(
        col("incident_occured_block").alias("block"), "crime_type", "location_type"
    )
    return find_frequent_combinations(combinations_df.dropna()).withColumnsRenamed(
        {"approx_count": "approx_crimes", "total_count": "total_crimes"}
    )
