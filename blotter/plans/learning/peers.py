"""Clustering of neighborhoods into peer groups by offense type distribution.

Runs k-means on sparse profiles. In each iteration, executors assign areas to the nearest centroid
and sum their profiles, so only the k new centroids are collected to the driver.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    inline,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    sort_array,
    sqrt,
    struct,
    transform,
    transform_values,
)

from blotter.plans.models.staging import read_incidents
from blotter.sources.dataset import read_table
from blotter.storage.scratch import materialize

# Maps each offense type to its share of incidents.
Profile = dict[str, float]

# Squared distances below this are treated as rounding error.
_EPSILON = 1e-20


def cluster_areas(
    incidents_df: DataFrame, areas_df: DataFrame, k: int = 5
) -> DataFrame:
    """Group listed areas with incidents into `k` clusters, or one per distinct profile if fewer."""
    profiles_df = materialize(_build_profiles(incidents_df, areas_df), "area-profiles")
    centroids: list[Profile] = [{}]
    # Every centroid update reduces the within-cluster variance, so the loop terminates.
    while (new_centroids := _update_centroids(profiles_df, centroids, k)) != centroids:
        centroids = new_centroids
    return _assign_clusters(profiles_df, centroids).select(
        "community_area", "total_crimes", "cluster_no", sqrt("square").alias("distance")
    )


def _build_profiles(incidents_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    counts = map_from_entries(sort_array(collect_list(struct("crime_type", "count"))))
    shares = transform_values("profile", lambda _, count: count / col("total_crimes"))
    return (
        incidents_df.filter(col("crime_type").isNotNull())
        .groupBy("community_area", "crime_type")
        .count()
        .join(areas_df, "community_area", "left_semi")
        .groupBy("community_area")
        .agg(F.sum("count").alias("total_crimes"), counts.alias("profile"))
        .withColumn("profile", shares)
    )


def _assign_clusters(profiles_df: DataFrame, centroids: list[Profile]) -> DataFrame:
    """Add the nearest centroid's `cluster_no` and the squared distance to it (`square`)."""

    def squared_diff(_key: Column, left: Column, right: Column) -> Column:
        return (coalesce(left, lit(0.0)) - coalesce(right, lit(0.0))) ** 2

    def compute_distance(centroid: Column, cluster_no: Column) -> Column:
        squared_diffs = map_values(map_zip_with("profile", centroid, squared_diff))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("square"), cluster_no.alias("cluster_no"))

    centroid_array = from_json(
        lit(json.dumps(centroids, sort_keys=True)), "array<map<string, double>>"
    )
    return profiles_df.select(
        "*", inline(array(array_min(transform(centroid_array, compute_distance))))
    )


def _update_centroids(
    profiles_df: DataFrame, centroids: list[Profile], k: int
) -> list[Profile]:
    """Recompute the cluster means. If fewer than `k`, seed another from the farthest area."""
    assigned_df = _assign_clusters(profiles_df, centroids)
    # Decimal sums are order-independent, which keeps the clustering deterministic.
    sums_df = (
        assigned_df.select("cluster_no", explode("profile"))
        .groupBy("cluster_no", "key")
        .agg(F.sum(col("value").cast("decimal(20,18)")))
    )
    cluster_sums = defaultdict(dict)
    for cluster_no, crime_type, share in sorted(sums_df.collect()):
        cluster_sums[cluster_no][crime_type] = share
    new_centroids = []
    for shares in cluster_sums.values():
        n_areas = round(sum(shares.values()))
        new_centroids.append(
            {crime_type: float(share / n_areas) for crime_type, share in shares.items()}
        )
    if len(new_centroids) < k:
        candidates_df = assigned_df.filter(col("square") > _EPSILON)
        new_centroids += [
            row.profile
            for row in candidates_df.orderBy(desc("square"), "community_area").take(1)
        ]
    return new_centroids


def area_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighborhoods into five groups by offense type distribution."""
    areas_df = read_table(spark, data_dir, "community_areas")
    return cluster_areas(read_incidents(spark, data_dir), areas_df)
