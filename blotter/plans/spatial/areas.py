"""Validate and backfill the recorded community area using incident coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from blotter.functions.geometry import has_valid_coordinates
from blotter.operators.polygons import with_containing_polygon
from blotter.plans.models.staging import read_incidents
from blotter.sources.dataset import read_table


def locate_areas(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Find each incident's area by point-in-polygon lookup and compare it to the recorded area."""
    points = incidents.filter(has_valid_coordinates()).select(
        "crime_id",
        "latitude",
        "longitude",
        col("community_area").alias("recorded_area"),
    )
    polygons = areas.select(
        col("community_area").alias("label"), col("boundary").alias("ring")
    )
    recorded_area = col("recorded_area")
    located_area = col("located_area")
    match_status = (
        when(located_area.isNull(), "outside")
        .when(recorded_area.isNull(), "filled")
        .when(recorded_area == located_area, "agrees")
        .otherwise("differs")
    )
    return with_containing_polygon(points, polygons, "located_area").withColumn(
        "verdict", match_status
    )


def area_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing areas, whose rows the hotspot mart drops, and flag mismatched ones."""
    areas = read_table(spark, data_dir, "community_areas")
    return locate_areas(read_incidents(spark, data_dir), areas)
