"""Ratios of counts, rounded without floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, signum, when


def rate(part: Column, whole: Column, per: int) -> Column:
    """Return `per * part / whole` to two decimal places, or null if `whole` is not positive.

    Rounds half away from zero using integer arithmetic. In floating point, 201 out of 20,000 would
    round to 1.0% instead of 1.01%.
    """
    numerator = F.abs(part).cast("decimal(20,0)")
    denominator = whole.cast("decimal(20,0)")
    hundredths = call_function(
        "div", numerator * (200 * per) + denominator, denominator * 2
    )
    return when(whole > 0, hundredths * signum(part).cast("long") / 100.0)


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, rounded to two decimal places."""
    return rate(part, whole, per=100)
