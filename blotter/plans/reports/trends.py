"""Yearly, monthly and weekly trends in incidents and arrests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    sqrt,
    trunc,
    unix_date,
    when,
    year,
)

from blotter.functions.ratios import percent
from blotter.functions.times import day_literal, month_number, month_start
from blotter.operators.ranking import with_period_change
from blotter.plans.models.counting import count_by
from blotter.plans.models.staging import read_incidents


def yearly_change_by_type(incidents: DataFrame) -> DataFrame:
    """Compare each offense type's yearly total to the most recent prior year in which it occurs."""
    yearly_counts = count_by(
        incidents.filter(col("crime_year").isNotNull()), "crime_type", "crime_year"
    )
    return with_period_change(
        yearly_counts, "crime_year", "total_crimes", within=["crime_type"]
    ).select(
        "crime_type",
        "crime_year",
        "total_crimes",
        col("previous_period").alias("prev_year"),
        col("previous").alias("prev_year_crimes"),
        col("change").alias("yoy_change"),
        col("change_pct").alias("yoy_change_pct"),
    )


def trailing_arrest_rates(incidents: DataFrame) -> DataFrame:
    """Compute trailing 12-month totals and arrest rates per offense type, filling missing months."""
    dated_incidents = incidents.filter(col("occurred_at").isNotNull())
    month_key = month_number(col("crime_date")).alias("busy_month")
    monthly_counts = count_by(dated_incidents, "crime_type", month_key)

    # Fill gaps by exploding each observed month into all months before the next observed one.
    observed_month = col("busy_month")
    next_observed = lead(observed_month).over(
        Window.partitionBy("crime_type").orderBy(observed_month)
    )
    all_months = monthly_counts.withColumn(
        "until", coalesce(next_observed - 1, observed_month)
    ).withColumn("month", explode(sequence(observed_month, "until")))
    count_columns = ("total_crimes", "total_arrests")
    zero_filled = all_months.withColumns(
        {
            name: when(col("month") == observed_month, col(name)).otherwise(0)
            for name in count_columns
        }
    )
    trailing_window = (
        Window.partitionBy("crime_type").orderBy("month").rowsBetween(-11, 0)
    )
    return zero_filled.select(
        "crime_type",
        month_start(col("month")).alias("month_start"),
        *count_columns,
        F.sum("total_crimes").over(trailing_window).alias("crimes_12m"),
        F.sum("total_arrests").over(trailing_window).alias("arrests_12m"),
    ).withColumn("arrest_rate_12m_pct", percent(col("arrests_12m"), col("crimes_12m")))


def compare_year_to_date(incidents: DataFrame) -> DataFrame:
    """Compare year-to-date counts, as of the latest incident, to the same period a year earlier."""
    crime_date = col("crime_date")
    as_of = day_literal(incidents.agg(F.max(crime_date)).collect()[0][0])
    is_current_ytd = year(crime_date) == year(as_of)
    is_prior_ytd = (year(crime_date) == year(as_of) - 1) & (
        crime_date <= add_months(as_of, -12)
    )
    current_count = count_if(is_current_ytd)
    prior_count = count_if(is_prior_ytd)
    # Filter directly on the stored column so predicate pushdown can skip files from earlier years.
    prior_year_start = trunc(add_months(as_of, -12), "year").cast("timestamp_ntz")
    return (
        incidents.filter(
            (col("occurred_at") >= prior_year_start) & (is_current_ytd | is_prior_ytd)
        )
        .groupBy("police_district", "crime_type")
        .agg(
            as_of.alias("as_of"),
            current_count.alias("ytd_crimes"),
            prior_count.alias("prior_ytd_crimes"),
            percent(current_count - prior_count, prior_count).alias("change_pct"),
        )
    )


def detect_spikes(
    incidents: DataFrame,
    baseline_weeks: int = 52,
    z_threshold: int = 3,
    min_crimes: int = 3,
) -> DataFrame:
    """Find weeks when a district's count is over `z_threshold` standard deviations above baseline.

    The test uses the sum and sum of squares of the preceding `baseline_weeks`, in exact integer
    arithmetic. Empty weeks contribute to neither sum, so no gap filling is needed.
    """
    valid_incidents = incidents.dropna(subset=["crime_date", "police_district"])
    weekly_counts = count_by(
        valid_incidents,
        "police_district",
        trunc("crime_date", "week").alias("week_start"),
    )

    count = col("total_crimes").cast("decimal(14,0)")
    epoch_day = unix_date("week_start")
    district_window = Window.partitionBy("police_district").orderBy(epoch_day)
    baseline_window = district_window.rangeBetween(-7 * baseline_weeks, -7)
    with_baseline = weekly_counts.withColumns(
        {
            "days_known": epoch_day - F.min(epoch_day).over(district_window),
            "total": coalesce(F.sum(count).over(baseline_window), lit(0)),
            "squares": coalesce(F.sum(count * count).over(baseline_window), lit(0)),
        }
    )
    # The excess over the mean is scaled by `baseline_weeks`, and the variance by its square.
    scaled_excess = count * baseline_weeks - col("total")
    scaled_variance = col("squares") * baseline_weeks - col("total") * col("total")
    return with_baseline.filter(
        (col("days_known") >= 7 * baseline_weeks)
        & (count >= min_crimes)
        & (scaled_excess > 0)
        & (scaled_excess * scaled_excess > scaled_variance * z_threshold**2)
    ).select(
        "police_district",
        "week_start",
        "total_crimes",
        (col("total").cast("double") / baseline_weeks).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_weeks).alias("baseline_sd"),
    )


def type_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the year-over-year change for each offense type."""
    return yearly_change_by_type(read_incidents(spark, data_dir))


def arrest_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trailing 12-month arrest rate by offense type and month."""
    return trailing_arrest_rates(read_incidents(spark, data_dir))


def year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current and prior year-to-date counts by district and offense type."""
    return compare_year_to_date(read_incidents(spark, data_dir))


def weekly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weeks when a district's incident count spiked above its trailing 52-week baseline."""
    return detect_spikes(read_incidents(spark, data_dir))
