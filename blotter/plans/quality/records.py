"""Trace check failures to raw records: duplicate keys, unknown codes and inconsistent fields."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    lpad,
    struct,
    when,
    year,
)

from blotter.operators.checks import repeated_keys
from blotter.operators.skew import salted_join
from blotter.session import run_concurrently
from blotter.sources.dataset import read_raw, read_table
from blotter.storage.scratch import materialize


def find_duplicate_keys(raw_df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of `key` with their total and distinct row counts.

    Duplicates are detected from the key column alone, so only their rows are compared in full.
    """
    duplicate_keys_df = materialize(repeated_keys(raw_df, key), "repeated-keys")
    variants_df = (
        salted_join(raw_df, duplicate_keys_df, [key], "left_semi")
        .groupBy(*raw_df.columns)
        .count()
    )
    return variants_df.groupBy(
        lit(key).alias("key_column"), col(key).alias("key_value")
    ).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_variants"),
        F.min("updated_on").alias("first_update"),
        F.max("updated_on").alias("last_update"),
    )


def find_unknown_codes(
    raw_df: DataFrame, lookup_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each given column's codes missing from the same-named column of its lookup table."""
    observed_codes_df = (
        raw_df.unpivot("date", list(lookup_tables), "column_name", "code")
        .filter(col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(
            count("*").alias("n_rows"),
            F.min("date").cast("date").alias("first_seen"),
            F.max("date").cast("date").alias("last_seen"),
        )
    )
    known_code_dfs = [
        df.unpivot([], column, "column_name", "code")
        for column, df in lookup_tables.items()
    ]
    return observed_codes_df.join(
        reduce(DataFrame.unionByName, known_code_dfs),
        ["column_name", "code"],
        "left_anti",
    )


def find_inconsistencies(
    raw_df: DataFrame, offense_codes_df: DataFrame, police_beats_df: DataFrame
) -> DataFrame:
    """Return one row per record and violated rule. Comparisons with null are not violations."""
    labels = struct("primary_type", "description")
    offenses_df = offense_codes_df.select("iucr", labels.alias("offense"))
    beats_df = police_beats_df.select("beat", col("district").alias("district_of_beat"))
    enriched_df = salted_join(
        salted_join(raw_df, offenses_df, ["iucr"], "left"), beats_df, ["beat"], "left"
    )
    year_of_date = lpad(year(col("date").cast("date")).cast("string"), 4, "0")
    violation_conditions: dict[str, Column] = {
        "year_vs_date": col("year") != year_of_date,
        "updated_before_date": col("updated_on") < col("date"),
        "type_vs_code": col("primary_type") != col("offense.primary_type"),
        "description_vs_code": col("description") != col("offense.description"),
        "district_vs_beat": col("district") != col("district_of_beat"),
        "half_coordinates": col("latitude").isNull() != col("longitude").isNull(),
    }
    violated_rules = array(
        *(when(condition, rule) for rule, condition in violation_conditions.items())
    )
    violations_df = enriched_df.select(
        "id", "case_number", explode(violated_rules).alias("rule")
    )
    return violations_df.filter(col("rule").isNotNull())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated ids and case numbers of the raw table. One variant means exact repeats only."""
    raw_df = read_raw(spark, data_dir)
    duplicate_ids_df, duplicate_cases_df = run_concurrently(
        spark,
        lambda: find_duplicate_keys(raw_df, "id"),
        lambda: find_duplicate_keys(raw_df, "case_number"),
    )
    return duplicate_ids_df.unionByName(duplicate_cases_df)


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offense, beat, district and area codes missing from the published lookup tables."""
    beats_df = read_table(spark, data_dir, "police_beats")
    lookup_tables = {
        "iucr": read_table(spark, data_dir, "offense_codes"),
        "beat": beats_df,
        "district": beats_df,
        "community_area": read_table(spark, data_dir, "community_areas"),
    }
    return find_unknown_codes(read_raw(spark, data_dir), lookup_tables)


def cross_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records whose fields are inconsistent with each other or with the lookup tables."""
    return find_inconsistencies(
        read_raw(spark, data_dir),
        read_table(spark, data_dir, "offense_codes"),
        read_table(spark, data_dir, "police_beats"),
    )
