"""Exact spatiotemporal neighbour search that avoids pairwise comparisons in dense areas.

A site is a distinct `kind`, `day`, `latitude` and `longitude`. Space is divided into cubes, and
each site probes the few cubes within its search radius. In a cube with few sites for a day, sites
are compared individually. A dense cube is aggregated into one group with a bounding box: a box
fully inside the radius matches as a group, one fully outside is pruned, and one that straddles the
boundary is recursively subdivided into smaller cubes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    xxhash64,
)

from blotter.functions.geometry import chord_metres, cartesian_coordinates
from blotter.operators.skew import HotKeys, salted_join, shuffle_partitions
from blotter.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregate,
)

# Here and in the joins below, the highest-cardinality key comes first to keep Spark's sorts cheap.
SITE_COLUMNS = ("latitude", "longitude", "day", "kind")

_AXES = ("x", "y", "z")
_BBOX_COLUMNS = [f"{bound}_{axis}" for bound in ("low", "high") for axis in _AXES]
_INITIAL_EDGE_TO_RADIUS_RATIO = 8
_SUBDIVISIONS_PER_EDGE = 4
_DAYS_PER_PERIOD = 16

# Sites in a cube with an edge below this length, in metres, are treated as co-located.
_MIN_EDGE_LENGTH = 1e-7

# Distances from a probing site, or across a bounding box, along the axis `{0}`.
_SITE_DELTA_EXPR = "near_{0} - {0}"
_BBOX_MIN_DELTA_EXPR = "greatest(low_{0} - {0}, {0} - high_{0}, 0D)"
_BBOX_MAX_DELTA_EXPR = "greatest({0} - low_{0}, high_{0} - {0})"
_BBOX_EXTENT_EXPR = "high_{0} - low_{0}"


def find_neighbours(
    sites_df: DataFrame,
    radius_metres: float,
    lookback_days: range,
    max_uncrowded: int = 16,
) -> DataFrame:
    """Find each site's neighbours of the same kind within `radius_metres` and `lookback_days`.

    `sites_df` must have `SITE_COLUMNS` (with an integer `day`), `weight` and `label`. It is read
    several times, so it should be materialized. The result has one row per site and neighbour
    group: the site's columns plus `near_day`, `near_weight` (sum) and `near_label` (minimum).
    Every neighbour is in exactly one of a site's groups. The members of a group have the same day
    and are all within `radius_metres` of each other.
    """
    chord_radius = chord_metres(radius_metres)
    edge_length = chord_radius * _INITIAL_EDGE_TO_RADIUS_RATIO
    points_df = sites_df.withColumns(cartesian_coordinates())
    probes_df = _explode_candidate_cubes(
        points_df, chord_radius, edge_length, lookback_days
    )
    period = floor(col("day") / _DAYS_PER_PERIOD)
    candidates_df = points_df.withColumn("address", _cube_key(edge_length, period))

    is_in_lookback = (col("day") - col("near_day")).between(
        lookback_days[0], lookback_days[-1]
    )

    def is_within_radius(delta_expr: str) -> Column:
        squared_distance = " + ".join(
            f"({delta_expr}) * ({delta_expr})".format(axis) for axis in _AXES
        )
        return expr(squared_distance) <= chord_radius**2

    neighbour_dfs = []
    while True:
        probe_hot_keys = HotKeys(probes_df, ["address", "kind"])
        candidates_df = candidates_df.withColumn(
            "cube", _cube_key(edge_length, col("day"))
        )
        sparse_df, dense_df = _split_by_density(candidates_df, max_uncrowded)
        joined_df = salted_join(
            probes_df, _to_singleton_groups(sparse_df), probe_hot_keys
        )
        neighbour_dfs.append(
            joined_df.filter(is_in_lookback & is_within_radius(_SITE_DELTA_EXPR))
        )
        if dense_df is None:
            break

        bbox_df = materialize(_group_by_cube(dense_df), "crowd-boxes")
        joined_df = salted_join(probes_df, bbox_df, probe_hot_keys).filter(
            is_in_lookback & is_within_radius(_BBOX_MIN_DELTA_EXPR)
        )
        is_full_match = is_within_radius(_BBOX_MAX_DELTA_EXPR) & is_within_radius(
            _BBOX_EXTENT_EXPR
        )
        joined_df = joined_df.withColumn(
            "opens", ~is_full_match & lit(edge_length >= _MIN_EDGE_LENGTH)
        ).drop(*_BBOX_COLUMNS)
        joined_df, n_to_subdivide = materialize_with_aggregate(
            joined_df, "crowd-visits", count_if("opens")
        )
        neighbour_dfs.append(joined_df.filter("NOT opens"))
        if not n_to_subdivide:
            break

        # These probes are small in bytes but fan out in the join, so spread them across all tasks.
        to_subdivide_df = joined_df.filter("opens").repartition(
            shuffle_partitions(sites_df.sparkSession), *SITE_COLUMNS
        )
        probes_df = to_subdivide_df.select(
            *points_df.columns, col("cube").alias("address")
        )
        candidates_df = dense_df.withColumn("address", col("cube"))
        edge_length /= _SUBDIVISIONS_PER_EDGE

    output_cols = (*sites_df.columns, "near_day", "near_weight", "near_label")
    return reduce(
        DataFrame.unionByName, (df.select(*output_cols) for df in neighbour_dfs)
    )


def _cube_key(edge_length: float, time_bucket: Column) -> Column:
    """Hash a point's cube indices and time bucket into a single key."""
    return xxhash64(
        *(floor(col(axis) / edge_length) for axis in _AXES), time_bucket.cast("long")
    )


def _explode_candidate_cubes(
    points_df: DataFrame, radius: float, edge_length: float, lookback_days: range
) -> DataFrame:
    """Explode each point into one row per cube and period that could contain a neighbour."""
    search_ranges = {
        axis: (col(axis) - radius, col(axis) + radius, edge_length) for axis in _AXES
    }
    day = col("day")
    search_ranges["day"] = (
        day - lookback_days[-1],
        day - lookback_days[0],
        _DAYS_PER_PERIOD,
    )
    probes_df = points_df
    for name, (low, high, bucket_size) in search_ranges.items():
        buckets = sequence(floor(low / bucket_size), floor(high / bucket_size))
        probes_df = probes_df.withColumn(f"step_{name}", explode(buckets))
    join_key = xxhash64(*(f"step_{name}" for name in search_ranges))
    return probes_df.select(*points_df.columns, join_key.alias("address"))


def _split_by_density(
    sites_df: DataFrame, max_uncrowded: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the sites in sparse cubes and the sites in dense cubes (None if no cube is dense)."""
    hot_keys = HotKeys(sites_df, ["cube", "kind"])
    counts_df = sites_df.groupBy(*hot_keys.keys).count()
    dense_cubes_df, n_dense_cubes = materialize_with_count(
        counts_df.filter(col("count") > max_uncrowded), "crowds"
    )
    if not n_dense_cubes:
        return sites_df, None
    dense_df = materialize(
        salted_join(sites_df, dense_cubes_df, hot_keys, "left_semi"), "crowd-members"
    )
    return salted_join(sites_df, dense_cubes_df, hot_keys, "left_anti"), dense_df


def _group_by_cube(sites_df: DataFrame) -> DataFrame:
    """Aggregate each cube's sites into one group with a bounding box."""
    return sites_df.groupBy(
        "cube", "address", "kind", col("day").alias("near_day")
    ).agg(
        F.sum("weight").alias("near_weight"),
        F.min("label").alias("near_label"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _to_singleton_groups(sites_df: DataFrame) -> DataFrame:
    """Convert each site into a single-member neighbour group."""
    neighbour_cols = (
        col(name).alias(f"near_{name}") for name in ("day", "weight", "label", *_AXES)
    )
    return sites_df.select("address", "kind", *neighbour_cols)
