"""Load pages without a declared schema, so that new feed fields are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    map_keys,
    transform,
    upper,
)

from blotter.operators.measuring import count_non_nulls
from blotter.operators.normalize import is_noise_key, parse_string_columns
from blotter.schemas import COORDINATE_FIELDS, TIME_FIELDS
from blotter.sources.dataset import read_table
from blotter.sources.pages import (
    OPEN_RECORD_SCHEMA,
    decode,
    extract_keys_and_values,
    get_last_value,
)
from blotter.storage.scratch import new_folder_path
from blotter.storage.table import Table


def parse_open_schema_records(replies: DataFrame) -> DataFrame:
    """Return one row per record, with an upper-case column for each non-noise key in any page.

    Keys that differ only in case map to the same column, and the last value in a record wins.
    Times and coordinates are parsed; other values stay strings, with nested values as JSON.
    """
    pages = decode(replies, OPEN_RECORD_SCHEMA)
    records = pages.select(explode("records").alias("record"))
    keys = records.select(explode(map_keys("record")).alias("key")).distinct()
    valid_keys = keys.filter(~is_noise_key(col("key"))).select(upper("key")).distinct()
    column_names = sorted(name for (name,) in valid_keys.collect())

    # Use a single transform: a separate lookup per column would generate too much code to compile.
    ordered_values = transform(
        lit(column_names).cast("array<string>"), lambda key: get_last_value(key)
    )
    df = extract_keys_and_values(pages).withColumn(
        "keys", transform("keys", lambda key: upper(key))
    )
    df = df.select(explode(array(ordered_values)).alias("row"))
    columns = (
        get("row", position).alias(name) for position, name in enumerate(column_names)
    )
    return parse_string_columns(df.select(*columns), TIME_FIELDS, COORDINATE_FIELDS)


def load_open_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every field of the landed pages and return the non-null count of each column."""
    records = parse_open_schema_records(read_table(spark, data_dir, "feed_pages"))
    if records.columns:
        records = (
            Table(spark, new_folder_path(spark, "raw-open")).replace(records).read()
        )
    return count_non_nulls(records)
