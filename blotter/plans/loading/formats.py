"""Conversions between the current and legacy raw table schemas, with or without extra fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    transform,
    try_multiply,
    when,
)

from blotter.functions.times import epoch_micros, from_epoch_nanos
from blotter.operators.normalize import parse_string_columns
from blotter.schemas import FLAG_FIELDS, TIME_FIELDS
from blotter.sources.pages import UNLISTED, get_last_value


def convert_from_archive(archive_df: DataFrame) -> DataFrame:
    """Convert legacy epoch-nanosecond timestamps and string flags to the raw table's types."""
    converted_df = archive_df.withColumns(
        {name: from_epoch_nanos(col(name)) for name in TIME_FIELDS}
    )
    return parse_string_columns(converted_df, flags=FLAG_FIELDS)


def cast_to_stored_format(stored_df: DataFrame, typed_df: DataFrame) -> DataFrame:
    """Cast timestamps to epoch nanoseconds and flags to strings where `stored_df` uses those types.

    Timestamps that overflow a long as nanoseconds become null.
    """
    mismatched_dtypes = {
        name.lower(): dtype for name, dtype in stored_df.dtypes
    }.items() - set(typed_df.dtypes)
    timestamp_casts = {
        name: try_multiply(epoch_micros(col(name)), lit(1000))
        for name in TIME_FIELDS
        if (name, "bigint") in mismatched_dtypes
    }
    flag_casts = {
        name: when(col(name), "True").when(~col(name), "False")
        for name in FLAG_FIELDS
        if (name, "string") in mismatched_dtypes
    }
    return typed_df.withColumns(timestamp_casts | flag_casts)


def expand_unlisted_fields(df: DataFrame) -> DataFrame:
    """Flatten `UNLISTED` into one string column per distinct key in the stored records."""
    keys = col(UNLISTED)["keys"]
    values = col(UNLISTED)["values"]
    names = sorted(name for (name,) in df.select(explode(keys)).distinct().collect())
    # Use a single transform: one lookup expression per name would generate too much code to compile.
    names_array = lit(names).cast("array<string>")
    aligned_values = transform(
        names_array, lambda key: get_last_value(key, keys, values)
    )
    extra_columns = (
        get(UNLISTED, index).alias(name) for index, name in enumerate(names)
    )
    aligned_df = df.withColumn(UNLISTED, explode(array(aligned_values)))
    return aligned_df.select(*df.drop(UNLISTED).columns, *extra_columns)
