"""The raw layer's data quality checks, run on records as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, when
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.times import day_literal
from blotter.operators.checks import ERROR, PASS
from blotter.sources.dataset import list_delivery_days, stream_changes
from blotter.storage.scratch import new_folder_path
from blotter.streaming.batches import MicroBatch, StreamWorkspace

REPORT, TALLIES = "report", "tallies"

_NULL_CHECKS = {
    "null_ids": "id",
    "null_case_numbers": "case_number",
    "null_updates": "updated_on",
}
_DAY_AND_ID = ("batch_date", "id")


def keep_feed_report(changes: DataFrame, home: StreamWorkspace) -> StreamingQuery:
    """Maintain volume, freshness and failure metrics per delivery day in `REPORT`.

    Failed checks never stop the stream. `TALLIES` stores each batch's counts by day and ID, so
    duplicate IDs are also detected across batches. Only days affected by a batch are re-aggregated.
    """
    report_table = home.table(REPORT)
    counts_table = home.table(TALLIES)

    def process_batch(batch: MicroBatch) -> None:
        batch_counts_df = batch.rows.groupBy(*_DAY_AND_ID).agg(
            count("*").alias("n_records"),
            *(
                count_if(isnull(column)).alias(name)
                for name, column in _NULL_CHECKS.items()
            ),
            F.max("updated_on").alias("latest_update"),
        )
        batch.append(counts_table, batch_counts_df)
        days = map(day_literal, list_delivery_days(batch.rows))
        affected_df = counts_table.read().filter(col("batch_date").isin(list(days)))
        batch.replace_keys(report_table, _aggregate_by_day(affected_df), ["batch_date"])

    return home.for_each_batch(
        changes.select("batch_date", *_NULL_CHECKS.values()), process_batch
    )


def _aggregate_by_day(counts_df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("n_records", *_NULL_CHECKS)]
    latest_update = F.max("latest_update").alias("latest_update")
    is_duplicate = col("id").isNotNull() & (col("n_records") > 1)
    passes_checks = greatest(*_NULL_CHECKS, "repeated_ids") == 0
    return (
        counts_df.groupBy(*_DAY_AND_ID)
        .agg(*sum_exprs, latest_update)
        .groupBy("batch_date")
        .agg(*sum_exprs, count_if(is_duplicate).alias("repeated_ids"), latest_update)
        .withColumn("status", when(passes_checks, PASS).otherwise(ERROR))
    )


def stream_feed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the change stream, and return the data quality report for each delivery day."""
    home = StreamWorkspace(spark, new_folder_path(spark, "feed-checks"))
    keep_feed_report(stream_changes(spark, data_dir), home).awaitTermination()
    return home.read(REPORT)
