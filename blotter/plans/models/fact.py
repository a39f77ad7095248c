"""The fact table: one row per staged incident, with its date, location and offense."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month

from blotter.functions.times import weekday
from blotter.plans.models.staging import read_incidents
from blotter.storage.scratch import new_folder_path
from blotter.storage.table import Table


def fact(staged: DataFrame) -> DataFrame:
    return staged.select(
        "crime_id",
        "case_number",
        "crime_date",
        "crime_year",
        month("crime_date").alias("crime_month"),
        weekday(col("crime_date")).alias("crime_day_of_week"),
        "incident_occured_block",
        "police_district",
        "ward",
        "community_area",
        "location_type",
        "latitude",
        "longitude",
        "iucr",
        "crime_type",
        "crime_description",
        "fbi_code",
        "is_arrest",
        "is_domestic",
        "updated_on",
    )


def fact_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table in full and return it."""
    table = Table(spark, new_folder_path(spark, "fact"))
    return table.replace(fact(read_incidents(spark, data_dir))).read()
