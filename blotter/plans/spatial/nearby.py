"""Near-repeat analysis: offenses of the same type that are close in space and time."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    unix_date,
)

from blotter.functions.geometry import (
    chord_metres,
    has_valid_coordinates,
    cartesian_coordinates,
)
from blotter.operators.components import connected_components
from blotter.operators.proximity import SITE_COLUMNS, find_neighbours
from blotter.operators.skew import salted_join
from blotter.plans.models.staging import read_incidents
from blotter.storage.scratch import materialize

NEAR_METRES = 200
NEAR_DAYS = 7


def _filter_known_sites(incidents: DataFrame) -> DataFrame:
    """Keep incidents with a type, date and valid coordinates, which together form the site key."""
    valid_incidents = incidents.filter(has_valid_coordinates()).dropna(
        subset=["crime_type", "crime_date"]
    )
    return valid_incidents.withColumns(
        {"kind": col("crime_type"), "day": unix_date("crime_date")}
    )


def count_prior_nearby_incidents(
    incidents: DataFrame, metres: float = NEAR_METRES, days: int = NEAR_DAYS
) -> DataFrame:
    """For each incident, count same-type incidents within `metres` in the preceding `days` days."""
    valid_incidents = _filter_known_sites(incidents)
    sites = valid_incidents.groupBy(*SITE_COLUMNS).agg(
        count("*").alias("weight"), lit(0).alias("label")
    )
    prior_counts = (
        find_neighbours(materialize(sites, "sites"), metres, range(1, days + 1))
        .groupBy(*SITE_COLUMNS)
        .agg(
            F.sum("near_weight").alias("n_earlier"),
            F.max("near_day").alias("latest_day"),
        )
    )
    return salted_join(valid_incidents, prior_counts, SITE_COLUMNS, "left").select(
        "crime_id",
        "crime_type",
        "crime_date",
        coalesce("n_earlier", lit(0)).alias("n_precursors"),
        (col("day") - col("latest_day")).alias("days_since_precursor"),
    )


def series(
    incidents: DataFrame, metres: float = NEAR_METRES, days: int = NEAR_DAYS
) -> DataFrame:
    """Find groups of two or more same-type incidents transitively linked within `metres` and `days`.

    Same-type incidents in a small enough voxel and time bucket are always linked to each other.
    Collapsing each bucket into a single node keeps the graph small where incidents are dense.
    """
    voxel_size = 0.999 * chord_metres(metres) / math.sqrt(3)
    bucket_key = concat_ws(
        " ",
        *(floor(axis / voxel_size) for axis in cartesian_coordinates().values()),
        floor(col("day") / (days + 1)),
        "kind",
    )
    valid_incidents = _filter_known_sites(incidents)
    sites = valid_incidents.groupBy(*SITE_COLUMNS).agg(
        count("*").alias("weight"),
        count_if("is_arrest").alias("arrests"),
        F.min("crime_id").alias("smallest_id"),
    )
    sites = materialize(sites.withColumn("label", bucket_key), "sites")
    edges = find_neighbours(
        sites.select(*SITE_COLUMNS, "weight", "label"), metres, range(days + 1)
    )
    components = connected_components(edges.select("label", "near_label"))
    return (
        salted_join(
            sites, components.withColumnRenamed("node", "label"), ["label"], "left"
        )
        .withColumn("series", coalesce("component", "label"))
        .groupBy("series", col("kind").alias("crime_type"))
        .agg(
            F.min("smallest_id").alias("smallest_id"),
            F.sum("weight").alias("n_incidents"),
            F.sum("arrests").alias("total_arrests"),
            date_from_unix_date(F.min("day")).alias("first_date"),
            date_from_unix_date(F.max("day")).alias("last_date"),
        )
        .filter(col("n_incidents") >= 2)
        .drop("series")
    )


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, count same-type offenses within 200 metres in the preceding week."""
    return count_prior_nearby_incidents(read_incidents(spark, data_dir))


def incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report series of same-type offenses, each within 200 metres and a week of another."""
    return series(read_incidents(spark, data_dir))
