"""Profile the feed responses and the raw table, without sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    left,
    length,
    lit,
    map_keys,
    regexp_replace,
    row_number,
    struct,
    substr,
    when,
)

from blotter.operators.bounded import create_local_dataframe
from blotter.operators.frequencies import value_counts
from blotter.sources.dataset import read_raw, read_table
from blotter.sources.pages import (
    OPEN_RECORD_SCHEMA,
    decode,
    extract_keys_and_values,
    get_last_value,
)

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def profile_fields(responses_df: DataFrame) -> DataFrame:
    """Count the records that contain each top-level key."""
    records_df = decode(responses_df, OPEN_RECORD_SCHEMA).select(
        explode("records").alias("record")
    )
    return (
        records_df.select(explode(array_distinct(map_keys("record"))).alias("field"))
        .groupBy("field")
        .agg(F.count("*").alias("n_present"))
        .withColumn("is_computed", col("field").rlike("(?i)computed_region"))
    )


def profile_json_types(responses_df: DataFrame) -> DataFrame:
    """Return counts and time ranges per field and JSON type, flagging the dominant non-null type."""
    # Values are parsed as strings, making "7" and 7 indistinguishable. Prefix every JSON string,
    # including keys, with "s" so that a value's first character identifies its type.
    prefixed_df = decode(
        responses_df, OPEN_RECORD_SCHEMA, regexp_replace("body", _JSON_STRING, '"s$1"')
    )
    fields_df = extract_keys_and_values(prefixed_df, "fetched_at").withColumn(
        "key", explode(array_distinct("keys"))
    )
    first_char = col("initial")
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("number")
    )
    type_counts_df = (
        fields_df.withColumn("initial", left(get_last_value(col("key")), lit(1)))
        .groupBy(substr("key", lit(2)).alias("field"), json_type.alias("json_type"))
        .agg(
            F.count("*").alias("n_records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    is_null = col("json_type") == "null"
    frequency_window = Window.partitionBy("field").orderBy(
        is_null, desc("n_records"), "json_type"
    )
    return type_counts_df.withColumn(
        "is_usual", ~is_null & (row_number().over(frequency_window) == 1)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null and exact distinct counts per column, plus max length and mode for strings.

    The input is scanned more than once, so it should be materialized.
    """
    fields = df.schema.fields
    counts_df = value_counts(df)
    value, count = col("value"), col("count")
    string_positions = [
        i for i, f in enumerate(fields) if f.dataType.typeName() == "string"
    ]
    is_string = col("position").isin(string_positions) & value.isNotNull()
    summary_df = counts_df.groupBy("position").agg(
        F.sum(count).alias("n_rows"),
        F.sum(when(value.isNull(), count)).alias("n_null"),
        F.count(value).alias("n_distinct"),
        F.max(when(is_string, length(value))).alias("max_length"),
        F.min(when(is_string, struct(-count, value, count))).alias("top"),
    )
    indexed_names = [
        (position, field.name.lower()) for position, field in enumerate(fields)
    ]
    columns_df = create_local_dataframe(
        df.sparkSession, indexed_names, "position int, column_name string"
    )
    return columns_df.join(summary_df, "position", "left").select(
        "column_name",
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("n_rows", "n_null", "n_distinct")
        ),
        "max_length",
        col("top.value").alias("top_value"),
        col("top.count").alias("top_count"),
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feed field is present and flag the unneeded computed-region fields."""
    return profile_fields(read_table(spark, data_dir, "feed_pages"))


def feed_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed field's JSON types and when they were seen, to detect type drift."""
    return profile_json_types(read_table(spark, data_dir, "feed_pages"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw table."""
    return profile_columns(read_raw(spark, data_dir))
