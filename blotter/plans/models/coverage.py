"""Date ranges covered by the incidents, and outlier dates caused by mistyped years."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from blotter.functions.times import day_literal
from blotter.operators.bounded import create_local_dataframe
from blotter.storage.scratch import new_folder_path
from blotter.storage.table import Table

log = logging.getLogger(__name__)

_MAX_GAP = timedelta(days=366)


@dataclass(frozen=True)
class Coverage:
    """Inclusive date ranges (`stretches`) and incident counts per outlier date (`strays`)."""

    stretches: list[tuple[date, date]]
    strays: dict[date, int]

    @property
    def last_day(self) -> date | None:
        return self.stretches[-1][1] if self.stretches else None


def compute_coverage(incidents: DataFrame, as_of: date | None = None) -> Coverage:
    """Split incident dates, up to `as_of` if given, into ranges at gaps of more than a year.

    Incident volume does not affect the ranges. A single date with such a gap on both sides is an
    outlier, provided a longer range exists. Outlier counts are written to a table and logged.
    """
    crime_date = col("crime_date")
    dated = incidents.filter(
        crime_date <= day_literal(as_of) if as_of else crime_date.isNotNull()
    )
    # Safe to collect: at most one row per calendar month, regardless of table size.
    months = dated.groupBy(trunc(crime_date, "month")).agg(
        F.min(crime_date).alias("first"),
        F.max(crime_date).alias("last"),
        count("*").alias("crimes"),
    )
    month_rows = sorted(months.collect()) + [
        Row(first=as_of, last=as_of, crimes=0)
    ] * bool(as_of)

    periods: list[list[Row]] = []
    for month in month_rows:
        if not periods or month.first - periods[-1][-1].last > _MAX_GAP:
            periods.append([])
        periods[-1].append(month)
    single_day_periods = [
        period for period in periods if as_of != period[0].first == period[-1].last
    ]
    outliers = (
        {period[0].first: period[0].crimes for period in single_day_periods}
        if len(single_day_periods) < len(periods)
        else {}
    )
    if outliers:
        spark = incidents.sparkSession
        outliers_table = Table(spark, new_folder_path(spark, "stray-days"))
        outliers_table.replace(
            create_local_dataframe(
                spark, list(outliers.items()), "crime_date date, crimes bigint"
            )
        )
        log.warning(
            "%d incidents have a stray date; see %s",
            sum(outliers.values()),
            outliers_table.folder,
        )
    date_ranges = [
        (period[0].first, period[-1].last)
        for period in periods
        if period[0].first not in outliers
    ]
    return Coverage(date_ranges, outliers)
