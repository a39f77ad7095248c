"""Totals broken down by time of week, by the police hierarchy and by neighborhood."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    hour,
    struct,
    when,
)

from blotter.functions.ratios import percent
from blotter.functions.times import weekday
from blotter.plans.models.counting import (
    TOTAL_COLUMNS,
    arrest_rate,
    count_by,
    total_aggregates,
)
from blotter.plans.models.staging import read_incidents
from blotter.sources.dataset import read_table
from blotter.storage.scratch import materialize


def count_by_weekday_hour(incidents: DataFrame) -> DataFrame:
    """Count incidents by offense type, weekday and hour, with their share of the type's total."""
    hourly_counts = count_by(
        incidents.filter(col("occurred_at").isNotNull()),
        "crime_type",
        weekday(col("crime_date")).alias("crime_day_of_week"),
        hour("occurred_at").alias("crime_hour"),
    )
    return (
        hourly_counts.withColumn(
            "of_type", F.sum("total_crimes").over(Window.partitionBy("crime_type"))
        )
        .withColumn("share_pct", percent(col("total_crimes"), col("of_type")))
        .drop("of_type", "total_domestic_cases")
    )


def police_rollup(incidents: DataFrame, police_beats: DataFrame) -> DataFrame:
    """Roll up totals by beat, sector, district and city. Unmatched beats are grouped under null."""
    hierarchy = ("district", "sector", "beat")
    beat_lookup = police_beats.select("beat", struct(*hierarchy).alias("place"))
    beat_counts = (
        count_by(incidents, "beat")
        .join(beat_lookup, "beat", "left")
        .select("place.*", *TOTAL_COLUMNS)
    )
    level = (
        when(grouping("district") == 1, "city")
        .when(grouping("sector") == 1, "district")
        .when(grouping("beat") == 1, "sector")
        .otherwise("beat")
    )
    rolled_up = beat_counts.rollup(*hierarchy).agg(
        level.alias("level"), *total_aggregates(beat_counts)
    )
    return rolled_up.select("level", *hierarchy, *TOTAL_COLUMNS)


def cube(incidents: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct case counts over year, offense type and district.

    A distinct count in a cube shuffles every case eight times. Nearly all cases fall in a single
    cell, so their counts are additive; only multi-cell cases need a distinct count by case number.
    """
    dimensions = ("crime_year", "crime_type", "police_district")
    case_number = col("case_number")
    # Pre-aggregate to one row per case and cell, regardless of the case's incident count.
    case_cells = count_by(incidents, *dimensions, case_number).drop(
        "total_domestic_cases"
    )
    case_cells = case_cells.withColumn(
        "is_spread", count("*").over(Window.partitionBy(case_number)) > 1
    )
    multi_cell_case = when(col("is_spread"), case_number).alias("spread_case")
    cells = case_cells.groupBy(*dimensions, multi_cell_case).agg(
        *total_aggregates(case_cells),
        count_if(case_number.isNotNull() & ~col("is_spread")).alias("local_cases"),
    )
    return (
        cells.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("summed_over"),
            *total_aggregates(cells),
            (F.sum("local_cases") + count_distinct("spread_case")).alias(
                "distinct_cases"
            ),
        )
        .select(
            "summed_over",
            *dimensions,
            "total_crimes",
            "total_arrests",
            "distinct_cases",
            arrest_rate().alias("arrests_rate_pct"),
        )
    )


def compute_location_quotients(incidents: DataFrame) -> DataFrame:
    """Compute the ratio of each offense type's share in each area to its citywide share."""
    valid_incidents = incidents.select("community_area", "crime_type").dropna()
    counts = valid_incidents.groupBy(*valid_incidents.columns).agg(
        count("*").alias("total_crimes")
    )
    counts = materialize(counts, "area-types")
    area_total = F.sum("total_crimes").over(Window.partitionBy("community_area"))
    type_total = F.sum("total_crimes").over(Window.partitionBy("crime_type"))
    city_total = counts.agg(F.sum("total_crimes")).scalar()
    return counts.withColumns(
        {
            "area_share": col("total_crimes") / area_total,
            "city_share": type_total / city_total,
        }
    ).withColumn("concentration", col("area_share") / col("city_share"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of each offense type by weekday and hour."""
    return count_by_weekday_hour(read_incidents(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incident totals rolled up from beat to sector, district and city."""
    beats = read_table(spark, data_dir, "police_beats")
    return police_rollup(read_incidents(spark, data_dir), beats)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard cube. `summed_over` is a grouping bitmask: year=4, type=2, district=1."""
    return cube(read_incidents(spark, data_dir))


def area_type_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which offense types are over- or under-represented in each neighborhood."""
    return compute_location_quotients(read_incidents(spark, data_dir))
