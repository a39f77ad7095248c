"""Case-level views of the change stream: latest records, running totals and arrest alerts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.ranking import max_row_per_key
from blotter.operators.skew import salted_join, semi_join_on_keys
from blotter.plans.models.maintenance import apply_type_mart_delta
from blotter.session import run_concurrently
from blotter.sources.dataset import read_raw, stream_changes
from blotter.storage.keyed import lookup_current_rows
from blotter.storage.scratch import new_folder_path, materialize
from blotter.streaming.batches import MicroBatch, StreamWorkspace

CASES = "cases"
TYPE_MART = "type_mart"
OPEN_CASES = "open_cases"
ALERTS = "alerts"
BAD_YEARS = "bad_years"

# A case's current record is the maximum by these columns, regardless of arrival order.
_RECENCY_COLUMNS = ("updated_on", "id", "change_id")

_TOTALS_SCHEMA = (
    "crime_year int, crime_type string, total_crimes bigint, total_arrests bigint"
)


def keep_latest_cases(changes: DataFrame, home: StreamWorkspace) -> StreamingQuery:
    """Maintain the latest record and the record count for each case in `CASES`."""
    records_df = changes.filter(col("case_number").isNotNull()).drop("batch_date")
    latest_df = max_row_per_key(
        records_df, ["case_number"], _RECENCY_COLUMNS, count("*").alias("n_records")
    )
    return home.update_in(CASES, latest_df, ["case_number"])


def keep_type_mart(changes: DataFrame, home: StreamWorkspace) -> StreamingQuery:
    """Maintain totals by year and offense type in `TYPE_MART`, using each case's latest record.

    `CASES` stores each case's contribution so that an update can retract it. A case with a
    non-integer year is counted in `BAD_YEARS` instead, since a correction may still arrive.
    """
    cases_table = home.table(CASES)
    year = col("year").try_cast("int")
    is_invalid_year = col("year").isNotNull() & year.isNull()

    def process_batch(batch: MicroBatch) -> None:
        existing_df = lookup_current_rows(
            cases_table, batch.rows.select("case_number"), batch.rows.schema.toDDL()
        )
        before_df = (
            materialize(existing_df, "cases-before")
            if cases_table.snapshot()
            else existing_df
        )
        after_df = max_row_per_key(
            before_df.unionByName(batch.rows), ["case_number"], _RECENCY_COLUMNS
        )
        after_df = materialize(after_df, "cases-after")

        def update_totals(table_name: str, condition: Column, type_col: str) -> None:
            retracted_df, added_df = (
                df.filter(col("id").isNotNull() & condition)
                .select(year, type_col, "arrest")
                .toDF("crime_year", "crime_type", "is_arrest")
                for df in (before_df, after_df)
            )
            totals_table = home.table(table_name)
            batch.replace(
                totals_table,
                apply_type_mart_delta(
                    totals_table.read_or_empty(_TOTALS_SCHEMA), retracted_df, added_df
                ),
            )

        run_concurrently(
            home.spark,
            partial(update_totals, TYPE_MART, ~is_invalid_year, "primary_type"),
            partial(update_totals, BAD_YEARS, is_invalid_year, "year"),
        )
        batch.replace_keys(cases_table, after_df, ["case_number"])

    records_df = changes.filter(col("case_number").isNotNull())
    return home.for_each_batch(
        records_df.select(
            "case_number", *_RECENCY_COLUMNS, "year", "primary_type", "arrest"
        ),
        process_batch,
    )


def type_mart(home: StreamWorkspace) -> DataFrame:
    """Read the `keep_type_mart` totals. Raise ValueError if a case's current year is malformed."""
    if invalid_row := home.read(BAD_YEARS).first():
        raise ValueError(f'the year is not an integer: "{invalid_row.crime_type}"')
    return home.read(TYPE_MART)


def open_cases(raw_df: DataFrame) -> DataFrame:
    """Return the cases with no arrest, with their latest update time and earliest incident date."""
    return (
        raw_df.filter(col("case_number").isNotNull())
        .groupBy("case_number")
        .agg(
            count_if("arrest").alias("arrests"),
            F.max("updated_on").alias("stored_updated_on"),
            F.min("date").cast("date").alias("first_day"),
        )
        .filter((col("arrests") == 0) & col("stored_updated_on").isNotNull())
        .drop("arrests")
    )


def watch_for_arrests(
    changes: DataFrame, raw_df: DataFrame, home: StreamWorkspace
) -> StreamingQuery:
    """Maintain the earliest arrest report in `ALERTS` for each case that was open in `raw_df`.

    The open cases are saved on the first run, so a restart monitors the same set.
    """
    open_cases_table = home.table(OPEN_CASES)
    alerts_table = home.table(ALERTS)
    if open_cases_table.snapshot() is None:
        open_cases_table.replace(open_cases(raw_df))

    def process_batch(batch: MicroBatch) -> None:
        reported_at = col("updated_on")
        matched_cases_df = semi_join_on_keys(
            open_cases_table.read(), batch.rows, ["case_number"]
        )
        reports_df = (
            salted_join(batch.rows, matched_cases_df, ["case_number"])
            .filter(reported_at > col("stored_updated_on"))
            .select(
                "case_number",
                "stored_updated_on",
                reported_at.alias("reported_at"),
                datediff(reported_at.cast("date"), "first_day").alias("days_to_report"),
            )
        )
        existing_df = lookup_current_rows(
            alerts_table, batch.rows.select("case_number"), reports_df.schema.toDDL()
        )
        earliest_df = (
            existing_df.unionByName(reports_df)
            .groupBy("case_number", "stored_updated_on")
            .agg(
                *(F.min(name).alias(name) for name in ("reported_at", "days_to_report"))
            )
        )
        batch.replace_keys(alerts_table, earliest_df, ["case_number"])

    arrests_df = changes.filter("arrest").select("case_number", "updated_on").dropna()
    return home.for_each_batch(arrests_df, process_batch)


def stream_latest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each case in the change stream."""
    home = StreamWorkspace(spark, new_folder_path(spark, "latest-cases"))
    keep_latest_cases(stream_changes(spark, data_dir), home).awaitTermination()
    return home.read(CASES)


def stream_type_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming totals by year and offense type from each case's latest record."""
    home = StreamWorkspace(spark, new_folder_path(spark, "live-type-mart"))
    keep_type_mart(stream_changes(spark, data_dir), home).awaitTermination()
    return type_mart(home)


def stream_arrest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's open cases for which the change stream reports an arrest."""
    home = StreamWorkspace(spark, new_folder_path(spark, "arrest-alerts"))
    changes = stream_changes(spark, data_dir)
    watch_for_arrests(changes, read_raw(spark, data_dir), home).awaitTermination()
    return home.read(ALERTS)
