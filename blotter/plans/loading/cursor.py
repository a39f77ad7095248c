"""Incremental load cursor: the raw table's latest `updated_on`, truncated to seconds.

It is derived from the table on every load and never stored, so the two cannot get out of sync.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from blotter.functions.times import cursor_text, from_epoch_nanos
from blotter.schemas import RAW
from blotter.sources.dataset import read_changes, read_raw, table_path
from blotter.storage import files
from blotter.storage.table import empty_dataframe

FULL, INCREMENTAL = "full", "incremental"


def high_water_mark(raw_df: DataFrame) -> DataFrame:
    """Return a single row with `high_water_mark`, `cursor_text` and the resulting `load_mode`.

    `updated_on` may be stored as a timestamp or as epoch nanoseconds.
    """
    max_updated_on = F.max("updated_on")
    if raw_df.select("updated_on").dtypes[0][1] == "bigint":
        max_updated_on = from_epoch_nanos(max_updated_on)
    return raw_df.agg(
        max_updated_on.alias("high_water_mark"),
        cursor_text(max_updated_on).alias("cursor_text"),
        when(max_updated_on.isNull(), FULL).otherwise(INCREMENTAL).alias("load_mode"),
    )


def read_cursor(raw_df: DataFrame) -> str | None:
    """Return the cursor string, or None if no row has an `updated_on` and a full load is needed."""
    return high_water_mark(raw_df).select("cursor_text").collect()[0].cursor_text


def is_changed_since(cursor: str | None) -> Column:
    """Build the load filter. The bound is inclusive, as more records can arrive in that second."""
    if cursor is None:
        return lit(True)
    return col("updated_on") >= lit(cursor).cast("timestamp_ntz")


def changes_since(records: DataFrame, cursor: str | None) -> DataFrame:
    return records.filter(is_changed_since(cursor))


def load_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursors of the raw and archive tables.

    A missing table is reported as needing a full load. Any other read error fails the job.
    """

    def read_table_cursor(table_name: str) -> DataFrame:
        path = table_path(data_dir, table_name)
        if files.exists(spark, path):
            df = spark.read.parquet(files.literal_pattern(path))
        else:
            df = empty_dataframe(spark, RAW)
        return high_water_mark(df).select(lit(table_name).alias("table_name"), "*")

    return read_table_cursor("incident_raw").unionByName(
        read_table_cursor("incident_archive")
    )


def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records updated at or after the raw table's cursor."""
    return changes_since(
        read_changes(spark, data_dir), read_cursor(read_raw(spark, data_dir))
    )
