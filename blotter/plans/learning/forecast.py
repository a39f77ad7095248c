"""Year-ahead forecasts of monthly incidents per district, as level * trend * seasonality.

District-level counts are noisy and have occasional spikes. Seasonality and trend are therefore
estimated citywide, outliers are capped, and the weight of a district's latest year grows with its
incident count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    make_date,
    month,
    percentile,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from blotter.plans.learning.evaluation import report_scores
from blotter.plans.models.staging import read_incidents
from blotter.sources.dataset import read_table
from blotter.storage.scratch import materialize, materialize_with_aggregate

HOLDOUT_YEAR = 2024

_LEVEL_YEARS = 3

# Monthly counts are capped at this many Poisson standard deviations above the year's median.
_OUTLIER_DEVIATIONS = 4

# Incident count at which a district's latest year and its citywide share get equal weight.
_CREDIBLE_INCIDENTS = 400

# Damping factor for recent citywide yearly growth, and the cap on the damped growth's magnitude.
_TREND_DAMPING = 0.5
_MAX_GROWTH = 0.25


def count_by_district_month(
    incidents_df: DataFrame, districts_df: DataFrame, year: int
) -> DataFrame:
    """Count `crimes` per listed district and month through `year`, zero-filling missing months."""
    counts_df = incidents_df.groupBy(
        "police_district",
        F.year("crime_date").alias("year"),
        month("crime_date").alias("month"),
    ).agg(count("*").alias("crimes"))
    min_year = least(F.min("year"), lit(year - _LEVEL_YEARS))
    counts_df, first_year = materialize_with_aggregate(
        counts_df, "counted-months", min_year
    )
    calendar_df = (
        districts_df.select(col("district").alias("police_district"))
        .distinct()
        .withColumn("year", explode(sequence(lit(first_year), lit(year))))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
    )
    return calendar_df.join(counts_df, calendar_df.columns, "left").fillna(
        {"crimes": 0}
    )


def _compute_seasonal_indices(history_df: DataFrame) -> DataFrame:
    """Compute each month's `season` index from its volume-weighted median share of the year."""
    city_df = history_df.groupBy("year", "month").agg(F.sum("crimes").alias("crimes"))
    city_df = city_df.withColumn(
        "in_year", F.sum("crimes").over(Window.partitionBy("year"))
    )
    # Additive smoothing of 0.5 per month avoids a zero seasonal index when history is sparse.
    share = (col("crimes") + 0.5) / (col("in_year") + 6)
    shares_df = city_df.groupBy("month").agg(
        coalesce(percentile(share, 0.5, col("in_year")), lit(1.0)).alias("share")
    )
    mean_share = shares_df.agg(avg("share")).scalar()
    return shares_df.select("month", (col("share") / mean_share).alias("season"))


def _levels(history_df: DataFrame, seasonality_df: DataFrame, year: int) -> DataFrame:
    """Estimate each district's deseasonalized monthly `level` for `year`."""
    recent_df = history_df.filter(col("year") >= year - _LEVEL_YEARS).join(
        seasonality_df, "month"
    )
    deseasonalized = col("crimes") / col("season")
    median = F.median(deseasonalized).over(
        Window.partitionBy("police_district", "year")
    )
    capped = least(deseasonalized, median + _OUTLIER_DEVIATIONS * sqrt(median + 1))
    by_district = recent_df.withColumn("capped", capped).groupBy("police_district")
    districts_df = by_district.agg(
        avg("capped").alias("overall"),
        avg(when(col("year") == year - _LEVEL_YEARS, col("capped"))).alias("earliest"),
        avg(when(col("year") == year - 1, col("capped"))).alias("latest"),
    )
    city_totals = struct(
        *(F.sum(name).alias(name) for name in ("overall", "earliest", "latest"))
    )
    districts_df = districts_df.withColumn(
        "city", districts_df.agg(city_totals).scalar()
    )

    city, latest = col("city"), col("latest")
    share_estimate = zeroifnull(try_divide(col("overall") * city.latest, city.overall))
    credibility = 12 * latest / (12 * latest + _CREDIBLE_INCIDENTS)
    growth = zeroifnull(log(try_divide(city.latest, city.earliest))) / (
        _LEVEL_YEARS - 1
    )
    trend = least(
        greatest(_TREND_DAMPING * growth, lit(-_MAX_GROWTH)), lit(_MAX_GROWTH)
    )
    level = (credibility * latest + (1 - credibility) * share_estimate) * exp(trend)
    return districts_df.select("police_district", level.alias("level"))


def forecast(incidents_df: DataFrame, districts_df: DataFrame, year: int) -> DataFrame:
    """Forecast each month of `year` from earlier years, including actuals and prior-year counts."""
    counts_df = materialize(
        count_by_district_month(incidents_df, districts_df, year), "district-months"
    )
    history_df = counts_df.filter(col("year") < year)
    seasonality_df = materialize(_compute_seasonal_indices(history_df), "seasons")
    monthly_df = counts_df.groupBy("police_district", "month").agg(
        F.sum(when(col("year") == year, col("crimes"))).alias("actual_crimes"),
        F.sum(when(col("year") == year - 1, col("crimes"))).alias("naive_crimes"),
    )
    return (
        monthly_df.join(_levels(history_df, seasonality_df, year), "police_district")
        .join(seasonality_df, "month")
        .select(
            "police_district",
            make_date(lit(year), "month", lit(1)).alias("month_start"),
            "actual_crimes",
            "naive_crimes",
            (col("level") * col("season")).alias("forecast_crimes"),
        )
    )


def compute_absolute_errors(forecasts_df: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and of the seasonal naive baseline."""
    actual = col("actual_crimes")
    return forecasts_df.agg(
        F.sum(actual).alias("actual_crimes"),
        F.sum(F.abs(col("forecast_crimes") - actual)).alias("model_error"),
        F.sum(F.abs(col("naive_crimes") - actual)).alias("baseline_error"),
    )


def monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly incidents per listed district for the 2024 holdout and report the errors."""
    beats_df = read_table(spark, data_dir, "police_beats")
    forecasts_df = forecast(read_incidents(spark, data_dir), beats_df, HOLDOUT_YEAR)
    forecasts_df = materialize(forecasts_df, "forecasts")
    report_scores(compute_absolute_errors(forecasts_df), "monthly-forecast")
    return forecasts_df
