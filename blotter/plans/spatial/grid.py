"""Incident density on a fine grid: a heat map and connected zones of dense cells."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    min_by,
    sequence,
    struct,
    when,
)

from blotter.functions.geometry import grid_cell, has_valid_coordinates
from blotter.operators.components import connected_components
from blotter.operators.skew import salted_join
from blotter.plans.models.counting import count_by
from blotter.plans.models.staging import read_incidents
from blotter.storage.scratch import materialize_with_aggregate

# A cell is about 220 metres from south to north.
CELLS_PER_DEGREE = 500
CELL_KEYS = ("cell_row", "cell_col")


def explode_to_neighbors(cells: DataFrame, radius: int | Column) -> DataFrame:
    """Explode each row to every cell (`to_row`, `to_col`) within `radius` rows and columns."""
    for source, target in zip(CELL_KEYS, ("to_row", "to_col")):
        indices = sequence(F.col(source) - radius, F.col(source) + radius)
        cells = cells.withColumn(target, explode(indices))
    return cells


def build_heat_map(incidents: DataFrame) -> DataFrame:
    """Compute each occupied cell's totals, 3x3 neighborhood count and most frequent offense type."""
    type_counts = count_by(
        incidents.filter(has_valid_coordinates()),
        *grid_cell(CELLS_PER_DEGREE),
        "crime_type"
    )
    has_type = F.col("crime_type").isNotNull()
    sort_key = when(has_type, struct(-F.col("total_crimes"), "crime_type"))
    cells = type_counts.groupBy(*CELL_KEYS).agg(
        F.sum("total_crimes").alias("total_crimes"),
        F.sum("total_arrests").alias("total_arrests"),
        F.min(sort_key)["crime_type"].alias("top_type"),
    )
    is_centre_cell = (F.col("to_row") == F.col("cell_row")) & (
        F.col("to_col") == F.col("cell_col")
    )

    def centre_cell_value(name: str) -> Column:
        return F.max(when(is_centre_cell, F.col(name))).alias(name)

    return (
        explode_to_neighbors(cells, 1)
        .groupBy("to_row", "to_col")
        .agg(
            centre_cell_value("total_crimes"),
            centre_cell_value("total_arrests"),
            F.sum("total_crimes").alias("surrounding_crimes"),
            centre_cell_value("top_type"),
        )
        .filter(F.col("total_crimes").isNotNull())
        .withColumnsRenamed({"to_row": "cell_row", "to_col": "cell_col"})
    )


def _cell_number(row: str, col: str) -> Column:
    """Encode a cell as a single integer in row-major order."""
    return F.col(row).cast("long") * (1000 * CELLS_PER_DEGREE) + F.col(col)


def find_dense_zones(incidents: DataFrame) -> DataFrame:
    """Find cells with at least 1.5 times the mean count and label each with its connected zone."""
    geocoded = incidents.filter(has_valid_coordinates())
    cells = geocoded.groupBy(*grid_cell(CELLS_PER_DEGREE)).agg(
        count("*").alias("total_crimes")
    )
    totals = struct(count("*"), F.sum("total_crimes"))
    cells, (n_cells, n_crimes) = materialize_with_aggregate(cells, "cells", totals)
    density_threshold = -(-3 * n_crimes // (2 * n_cells)) if n_cells else 0
    dense_cells = cells.filter(F.col("total_crimes") >= density_threshold)
    dense_cells = dense_cells.withColumn("node", _cell_number(*CELL_KEYS))

    neighbors = explode_to_neighbors(dense_cells, 1).select(
        "node", _cell_number("to_row", "to_col").alias("other")
    )
    edges = neighbors.filter(F.col("node") < F.col("other")).join(
        dense_cells.select(F.col("node").alias("other")), "other", "left_semi"
    )
    labeled_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    zones = labeled_cells.groupBy("component").agg(
        min_by("cell_row", "node").alias("zone_row"),
        min_by("cell_col", "node").alias("zone_col"),
        count("*").alias("zone_cells"),
        F.sum("total_crimes").alias("zone_crimes"),
    )
    return salted_join(labeled_cells, zones, ["component"]).drop("component", "node")


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of all incidents."""
    return build_heat_map(read_incidents(spark, data_dir))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hotspots as connected components of dense cells, ignoring administrative borders."""
    return find_dense_zones(read_incidents(spark, data_dir))
