"""SQL quoting and lossless string serialization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json, unix_micros
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    TimestampType,
)

# JSON options that preserve microseconds; by default Spark writes only milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quoted(*parts: str) -> str:
    """Quote a Spark SQL identifier whose parts may contain dots, spaces or backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_string(value: str) -> str:
    """Build an escaped Spark SQL string literal for statements that cannot be parameterized."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_lossless_string(value: Column, data_type: DataType) -> Column:
    """Serialize values to strings that are equal if and only if the values are equal.

    This lets columns of different types share a single shuffle.
    """
    if isinstance(data_type, (DoubleType, FloatType)):
        # Adding zero normalizes -0.0 to 0.0.
        return (value + 0.0).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, TimestampType):
        return unix_micros(value).cast("string")
    if isinstance(data_type, AtomicType):
        return value.cast("string")
    return to_json(value, LOSSLESS_JSON_OPTIONS)
