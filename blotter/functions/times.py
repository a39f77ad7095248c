"""Arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ).

Incident timestamps are wall-clock times. This module avoids `date_trunc`, `date_format` and
`unix_micros`, which convert through the session time zone and shift values in a DST transition.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    dayofweek,
    expr,
    lit,
    month,
    replace,
    substring_index,
    year,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards negative infinity."""
    return call_function("div", number, lit(divisor)) - (number % divisor < 0).cast(
        "long"
    )


def epoch_micros(time: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    return ((time - expr(_EPOCH)).cast("decimal(19,6)") * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to TIMESTAMP_NTZ."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert nanoseconds since 1970-01-01 00:00 to TIMESTAMP_NTZ, floored to microseconds."""
    return from_epoch_micros(floor_div(nanos, 1000))


def cursor_text(time: Column) -> Column:
    """Format a timestamp as a feed cursor, truncated to seconds: `YYYY-MM-DDTHH:MM:SS.000`."""
    whole_seconds = substring_index(time.cast("string"), ".", 1)
    return concat(replace(whole_seconds, lit(" "), lit("T")), lit(".000"))


def day_literal(day: date | None) -> Column:
    """Build a date literal. Plain `lit` fails before the year 1000 and leaves None untyped."""
    return lit(day and day.isoformat()).cast("date")


def weekday(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def month_number(time: Column) -> Column:
    """Return months since January 1970, so that consecutive months are consecutive integers."""
    day = time.cast("date")
    return (year(day) - 1970) * 12 + month(day) - 1


def month_start(number: Column) -> Column:
    """Return the first day of the month for a given `month_number`."""
    return add_months(expr("DATE '1970-01-01'"), number)
