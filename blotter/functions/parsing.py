"""Lenient parsers for feed strings: malformed values become null instead of failing the job.

Spark's casts accept values that are invalid in the feed (a bare year, a time zone suffix, `1d`,
`NaN`), so each parser validates the format and uses the cast only for calendar validation and
type conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_ISO_TIME = r"\A *(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)? *\z"
_DECIMAL_NUMBER = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def lenient_time(text: Column) -> Column:
    """Parse `YYYY-MM-DD`, optionally followed by `T` or a space and a time, with no time zone."""
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def lenient_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return when((F.abs(number) < float("inf")) & text.rlike(_DECIMAL_NUMBER), number)


def lenient_flag(text: Column) -> Column:
    """Parse `true` or `false` case-insensitively; padded or other strings become null."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))
