"""Quarantine feed records that would fail data quality checks or break the model build."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from blotter.functions.parsing import lenient_time
from blotter.session import run_concurrently
from blotter.sources.dataset import read_table, cast_records
from blotter.storage.scratch import new_folder_path
from blotter.storage.table import Table


def faulty_fields() -> Column:
    """Return a comma-separated list of an untyped record's missing or invalid required fields."""
    required_fields = {
        "id": col("id"),
        "case_number": col("case_number"),
        "date": lenient_time(col("date")),
        "primary_type": col("primary_type"),
        "year": when(col("year").rlike(r"\A[0-9]{4}\z"), col("year")),
        "updated_on": lenient_time(col("updated_on")),
    }
    return concat_ws(
        ",", *(when(value.isNull(), name) for name, value in required_fields.items())
    )


def validate_and_quarantine(
    records_df: DataFrame, accepted_table: Table, quarantine_table: Table
) -> None:
    """Cast and append valid records to `accepted_table`; append the rest as is to `quarantine_table`."""
    checked_df = records_df.withColumn("faulty_fields", faulty_fields())
    is_valid = col("faulty_fields") == ""
    run_concurrently(
        records_df.sparkSession,
        lambda: accepted_table.append(
            cast_records(checked_df.filter(is_valid).drop("faulty_fields"))
        ),
        lambda: quarantine_table.append(checked_df.filter(~is_valid)),
    )


def quarantine_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed changes and return each one's acceptance status and invalid fields."""
    accepted_table = Table(spark, new_folder_path(spark, "accepted"))
    quarantine_table = Table(spark, new_folder_path(spark, "quarantine"))
    validate_and_quarantine(
        read_table(spark, data_dir, "feed_changes"), accepted_table, quarantine_table
    )
    columns = ("change_id", "case_number", "faulty_fields")
    accepted_df = (
        accepted_table.read().withColumn("faulty_fields", lit("")).select(*columns)
    )
    return accepted_df.unionByName(quarantine_table.read().select(*columns)).select(
        "change_id",
        "case_number",
        (col("faulty_fields") == "").alias("is_accepted"),
        "faulty_fields",
    )
