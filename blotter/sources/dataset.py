"""Readers for a dataset: a folder with one Parquet file or folder, `<name>.parquet`, per table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter import schemas
from blotter.operators.normalize import drop_noise, parse_string_columns
from blotter.storage.files import literal_pattern, read_parquet

TABLE_SCHEMAS = {
    "incident_raw": schemas.RAW,
    "incident_archive": schemas.ARCHIVE,
    "feed_changes": schemas.CHANGES,
    "feed_pages": schemas.REPLIES,
    "offense_codes": schemas.OFFENSE_CODES,
    "police_beats": schemas.POLICE_BEATS,
    "community_areas": schemas.COMMUNITY_AREAS,
    "check_rules": schemas.CHECK_RULES,
}

# Process a backlog in micro-batches of this size to limit reprocessing after a restart.
BYTES_PER_BATCH = 256 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, TABLE_SCHEMAS[name], table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # By default, Spark skips files with a timestamp more than a week older than the newest file's.
    reader = reader.option("maxFileAge", "50000d")
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(
        literal_pattern(table_path(data_dir, name)).removesuffix("t") + "[t]"
    )


def cast_records(records: DataFrame) -> DataFrame:
    """Drop noise columns and parse timestamps, coordinates and flags. No rows are dropped."""
    return parse_string_columns(
        drop_noise(records),
        schemas.TIME_FIELDS,
        schemas.COORDINATE_FIELDS,
        schemas.FLAG_FIELDS,
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_raw")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed change records, each with its arrival sequence number `change_id`."""
    return cast_records(read_table(spark, data_dir, "feed_changes")).drop("batch_date")


def stream_changes(
    spark: SparkSession, data_dir: str, bytes_per_batch: int | None = BYTES_PER_BATCH
) -> DataFrame:
    """Stream typed change records, with `change_id` and the delivery date `batch_date`."""
    return cast_records(stream_table(spark, data_dir, "feed_changes", bytes_per_batch))


def list_delivery_days(changes: DataFrame) -> list[date]:
    """Return the distinct batch dates in ascending order."""
    date_rows = changes.select("batch_date").distinct().collect()
    return sorted(row.batch_date for row in date_rows)
