"""Detect silent data loss: records skipped by the cursor, truncated pulls and incomplete copies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    get,
    least,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from blotter.functions.text import to_lossless_string
from blotter.operators.skew import salted_join, semi_join_on_keys
from blotter.plans.loading.cursor import is_changed_since, read_cursor
from blotter.plans.loading.formats import convert_from_archive
from blotter.sources import pulls
from blotter.sources.dataset import read_changes, read_raw, read_table
from blotter.sources.pages import MINIMAL_RECORD_SCHEMA, decode
from blotter.storage.scratch import materialize


def find_missed_records(raw_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """The changes that the cursor filters out although the table lacks them, with the reason."""
    passes_cursor = coalesce(is_changed_since(read_cursor(raw_df)), lit(False))
    skipped_df = changes_df.filter(col("case_number").isNotNull() & ~passes_cursor)
    matched_df = semi_join_on_keys(raw_df, skipped_df, ["case_number"])
    stored_cases_df = matched_df.groupBy("case_number").agg(
        F.min("updated_on").alias("stored_updated_on"), lit(True).alias("is_stored")
    )
    reason = when(col("is_stored").isNull(), "never_loaded").when(
        col("stored_updated_on") < col("updated_on"), "stale_in_table"
    )
    return (
        salted_join(skipped_df, stored_cases_df, ["case_number"], "left")
        .withColumn("reason", reason)
        .select("change_id", "case_number", "updated_on", "stored_updated_on", "reason")
        .filter(col("reason").isNotNull())
    )


def reconcile_tables(raw_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Compare two tables with the same columns and return row counts and differences per case.

    Row counts use only the case number, and only cases present in both tables are compared in full.
    Grouping keys include the column values as well as the case, to avoid skew from large cases.
    """
    fields = [field for field in raw_df.schema if field.name != "case_number"]
    side = col("side")
    combined_df = raw_df.withColumn("side", lit(1)).unionByName(
        archive_df.withColumn("side", lit(-1))
    )
    # Build a null-safe join key so rows without a case number still match.
    combined_df = combined_df.withColumn(
        "case", coalesce(concat(lit("#"), "case_number"), lit(""))
    )
    counts_df = combined_df.groupBy("case", "case_number").agg(
        count_if(side > 0).alias("raw_rows"), count_if(side < 0).alias("archive_rows")
    )
    cases_df = materialize(counts_df, "cases")
    is_in_both = least("raw_rows", "archive_rows") > 0

    side_bounds = F.min("low").alias("low"), F.max("high").alias("high")
    values = array(
        *(to_lossless_string(col(field.name), field.dataType) for field in fields)
    )
    differing_positions = sort_array(
        collect_set(when(col("low") == col("high"), col("pos")))
    )
    diff_df = (
        salted_join(
            combined_df,
            cases_df.filter(is_in_both).select("case"),
            ["case"],
            "left_semi",
        )
        .withColumns({"low": side, "high": side})
        .groupBy("case", *(field.name for field in fields))
        .agg((F.sum(side) != 0).alias("uneven"), *side_bounds)
        .select("case", "uneven", "low", "high", posexplode(values))
        .groupBy("case", "pos", "col")
        .agg(bool_or("uneven").alias("uneven"), *side_bounds)
        .groupBy("case")
        .agg(bool_or("uneven").alias("uneven"), differing_positions.alias("differing"))
    )
    status = (
        when(col("archive_rows") == 0, "only_raw")
        .when(col("raw_rows") == 0, "only_archive")
        .when(col("uneven"), "different")
        .otherwise("same")
    )
    differing_names = transform(
        "differing", lambda pos: get(lit([field.name for field in fields]), pos)
    )
    return cases_df.join(diff_df, "case", "left").select(
        "case_number",
        "raw_rows",
        "archive_rows",
        status.alias("status"),
        array_join(differing_names, ",").alias("differing_fields"),
    )


def audit_pulls(responses_df: DataFrame) -> DataFrame:
    """Return each pull's outcome with page, record and failed transfer counts up to its end page."""
    pages_df = materialize(
        pulls.page_results(decode(responses_df, MINIMAL_RECORD_SCHEMA)), "page-results"
    )
    is_reached = col("page_no").between(0, col("end_page"))

    def sum_through_end_page(column: str) -> Column:
        return F.sum(when(is_reached, col(column)).otherwise(0))

    return (
        salted_join(pages_df, pulls.pull_ends(pages_df), ["pull_id"])
        .groupBy("pull_id", "outcome")
        .agg(
            count_if(is_reached & col("ending").isNull()).alias("pages_read"),
            sum_through_end_page("n_records").alias("records_read"),
            sum_through_end_page("broken_transfers").alias("broken_transfers"),
        )
    )


def cursor_missed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving records and corrections that an incremental load would miss."""
    return find_missed_records(read_raw(spark, data_dir), read_changes(spark, data_dir))


def pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed pulls completed and which ended early."""
    return audit_pulls(read_table(spark, data_dir, "feed_pages"))


def reconcile_raw_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify a migration by checking the raw table and archive for missing or mismatched cases."""
    archive_df = convert_from_archive(read_table(spark, data_dir, "incident_archive"))
    return reconcile_tables(read_raw(spark, data_dir), archive_df)
