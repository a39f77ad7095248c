"""District arrest rates adjusted for case mix by indirect standardization.

Some offenses nearly always end in an arrest and others rarely do, so a crude arrest rate reflects
a district's offense mix more than how it is policed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide

from blotter.plans.models.counting import arrest_rate, count_by
from blotter.plans.models.staging import read_incidents

_CASE_MIX_KEYS = ("crime_year", "crime_type", "is_domestic")


def compare_arrests_to_expected(incidents: DataFrame) -> DataFrame:
    """Compare each district's yearly arrests to those expected for its case mix at citywide rates.

    `arrest_ratio` is observed divided by expected arrests. `z_score` expresses the difference in
    binomial standard deviations, so that noise in a small district is not mistaken for an effect.
    """
    valid_incidents = incidents.dropna(subset=["police_district", "crime_year"])
    stratum_window = Window.partitionBy(*_CASE_MIX_KEYS)
    city_rate = F.sum("total_arrests").over(stratum_window) / F.sum(
        "total_crimes"
    ).over(stratum_window)
    strata = count_by(valid_incidents, "police_district", *_CASE_MIX_KEYS).withColumn(
        "rate", city_rate
    )

    crimes = col("total_crimes")
    rate = col("rate")
    observed = F.sum("total_arrests")
    expected = F.sum(crimes * rate)
    stddev = sqrt(F.sum(crimes * rate * (1 - rate)))
    districts = strata.groupBy("police_district", "crime_year").agg(
        F.sum(crimes).alias("total_crimes"),
        observed.alias("total_arrests"),
        expected.alias("expected_arrests"),
        try_divide(observed, expected).alias("arrest_ratio"),
        F.round(try_divide(observed - expected, stddev), 4).alias("z_score"),
    )
    return districts.withColumn("arrests_rate_pct", arrest_rate())


def adjusted_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which districts made more or fewer arrests than expected for their case mix."""
    return compare_arrests_to_expected(read_incidents(spark, data_dir))
