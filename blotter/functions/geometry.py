"""Geospatial expressions on the `latitude` and `longitude` columns, both in degrees."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, cos, floor, radians, sin

EARTH_RADIUS_METRES = 6_371_000

# A (latitude, longitude) pair.
Position = tuple[float, float]


def has_valid_coordinates() -> Column:
    """Check that coordinates are in range and not (0, 0), the feed's unknown-location sentinel."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def grid_cell(cells_per_degree: float | Column) -> tuple[Column, Column]:
    """Return `cell_row` and `cell_col` in a regular latitude/longitude grid."""
    return (
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_row"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_col"),
    )


def cartesian_coordinates() -> dict[str, Column]:
    """Return Earth-centred `x`, `y` and `z` in metres, avoiding pole and date line edge cases."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": EARTH_RADIUS_METRES * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_METRES * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_METRES * sin(latitude),
    }


def chord_metres(great_circle_metres: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return (
        2
        * EARTH_RADIUS_METRES
        * math.sin(great_circle_metres / (2 * EARTH_RADIUS_METRES))
    )


def nearest_centre(centres: Sequence[Position], start_index: int = 0) -> Column:
    """Return the nearest centre's squared distance in degrees (`square`) and index (`number`).

    Ties go to the first centre. The index is -1 if there are no centres.

    With a few dozen centres, NumPy is several times faster than a Spark expression, which is
    either interpreted or too large for the JVM to compile.
    """
    centres = list(centres)

    @arrow_udf("struct<square double, number long>")
    def nearest(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
        y, x = (axis.to_numpy(zero_copy_only=False) for axis in (latitudes, longitudes))
        nearest_indices = np.full(len(y), -1, np.int64)
        min_sq_distances = np.full(len(y), np.inf)
        for index, (latitude, longitude) in enumerate(centres, start_index):
            sq_distances = (y - latitude) ** 2 + (x - longitude) ** 2
            nearest_indices[sq_distances < min_sq_distances] = index
            min_sq_distances = np.minimum(min_sq_distances, sq_distances)
        return pa.StructArray.from_arrays(
            [min_sq_distances, nearest_indices], ["square", "number"]
        )

    return nearest("latitude", "longitude")
