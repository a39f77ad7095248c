"""Normalize decoded feed records: drop redundant columns, standardize names and parse types."""

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper

from blotter.functions.parsing import lenient_flag, lenient_number, lenient_time
from blotter.functions.text import quoted

# The feed's redundant fields: a second copy of the coordinates, and map-region lookups.
NOISE_FIELD = "LOCATION"
NOISE_PREFIX = ":@COMPUTED_REGION_"


def is_noise(name: str) -> bool:
    return name.upper() == NOISE_FIELD or name.upper().startswith(NOISE_PREFIX)


def is_noise_key(key: Column) -> Column:
    """Apply the `is_noise` check to a column of field names."""
    return (upper(key) == NOISE_FIELD) | upper(key).startswith(NOISE_PREFIX)


def drop_noise(df: DataFrame) -> DataFrame:
    return df.drop(*filter(is_noise, df.columns))


def upper_case_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.upper() for name in df.columns))


def lower_case_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def sanitize_column_names(
    df: DataFrame, internal_cols: Collection[str], reserved_cols: Collection[str]
) -> DataFrame:
    """Lowercase column names and hex-encode unsafe or reserved ones, skipping `internal_cols`.

    Feed field names are arbitrary and may collide with the job's `reserved_cols`.
    """

    def sanitize(name: str) -> str:
        is_safe = (
            re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
            and name.lower() not in reserved_cols
        )
        return name.lower() if is_safe else f"_x{name.upper().encode().hex()}"

    return df.toDF(
        *(name if name in internal_cols else sanitize(name) for name in df.columns)
    )


def parse_string_columns(
    df: DataFrame,
    timestamps: Iterable[str] = (),
    numbers: Iterable[str] = (),
    flags: Iterable[str] = (),
) -> DataFrame:
    """Parse the named columns (case-insensitive), skipping missing and non-string columns."""
    parser_specs = (
        (timestamps, lenient_time),
        (numbers, lenient_number),
        (flags, lenient_flag),
    )
    parsers = {name.lower(): parser for names, parser in parser_specs for name in names}
    return df.withColumns(
        {
            name: parsers[name.lower()](col(quoted(name)))
            for name, data_type in df.dtypes
            if data_type == "string" and name.lower() in parsers
        }
    )
