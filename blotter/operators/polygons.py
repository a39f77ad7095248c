"""Point-in-polygon join using a grid index of polygon edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from blotter.functions.geometry import grid_cell
from blotter.operators.skew import salted_join
from blotter.storage.scratch import materialize_with_aggregate

_CELL_KEY = ["cell_row", "cell_col"]
_COORDINATE_LIMITS = {"latitude": 90.0, "longitude": 180.0}

# Target number of cells across the median polygon, and the maximum across the largest.
_TYPICAL_CELLS, _MOST_CELLS = 8, 128

# At about 50 bytes per edge, this broadcasts a grid index of up to 25 MB.
_MAX_BROADCAST_EDGES = 500_000


def with_containing_polygon(
    points_df: DataFrame, polygons_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the minimum `label` of the polygons containing each point, or null.

    A polygon's `ring` lists its vertices as (latitude, longitude). Coordinates are treated as
    planar and containment follows the even-odd rule. Rings with fewer than three vertices or a
    non-finite vertex are ignored.
    """
    valid_df = polygons_df.filter((size("ring") >= 3) & forall("ring", _is_finite))
    cells_per_degree = _cells_per_degree(valid_df)

    edge_count = zeroifnull(F.sum(size(flatten("candidates.edges"))))
    grid_df, n_edges = materialize_with_aggregate(
        _build_grid_index(valid_df, cells_per_degree), "polygon-grid", edge_count
    )
    point_cells_df = points_df.select("*", *grid_cell(cells_per_degree))
    if n_edges <= _MAX_BROADCAST_EDGES:
        candidates_df = point_cells_df.join(broadcast(grid_df), _CELL_KEY, "left")
    else:
        candidates_df = salted_join(point_cells_df, grid_df, _CELL_KEY, "left")

    containing_polygons = F.filter(
        "candidates", lambda c: size(F.filter(c.edges, _ray_crosses_edge)) % 2 == 1
    )
    return candidates_df.select(
        *points_df.columns, array_min(containing_polygons["label"]).alias(output_col)
    )


def _is_finite(corner: Column) -> Column:
    return (F.abs(corner.latitude) < float("inf")) & (
        F.abs(corner.longitude) < float("inf")
    )


def _ray_crosses_edge(edge: Column) -> Column:
    """Check whether a ray cast east from the point crosses the edge."""
    y, x = col("latitude"), col("longitude")
    intersection_x = edge.x1 + try_divide(y - edge.y1, edge.y2 - edge.y1) * (
        edge.x2 - edge.x1
    )
    return ((edge.y1 > y) != (edge.y2 > y)) & (x < intersection_x)


def _extent(axis: str) -> tuple[Column, Column]:
    """Return the ring's minimum and maximum along `axis`, clamped to the valid coordinate range."""
    limit = _COORDINATE_LIMITS[axis]
    coordinates = col("ring")[axis]
    low, high = (
        least(greatest(bound, lit(-limit)), lit(limit))
        for bound in (array_min(coordinates), array_max(coordinates))
    )
    return low, high


def _cells_per_degree(polygons_df: DataFrame) -> float:
    width = greatest(*(high - low for low, high in map(_extent, _COORDINATE_LIMITS)))
    cell_size = greatest(
        percentile_approx(width, 0.5) / _TYPICAL_CELLS,
        F.max(width) / _MOST_CELLS,
        lit(1e-6),
    )
    return 1 / polygons_df.agg(cell_size).collect()[0][0]


def _build_grid_index(polygons_df: DataFrame, cells_per_degree: float) -> DataFrame:
    """Map each cell to its candidate polygons and their edges that intersect the cell's row."""

    def to_cell_index(degrees: Column) -> Column:
        return floor(degrees * cells_per_degree)

    def explode_cell_indices(axis: str) -> Column:
        return explode(
            sequence(*(to_cell_index(bound).cast("int") for bound in _extent(axis)))
        )

    def build_edge(corner: Column, index: Column) -> Column:
        next_corner = get("ring", (index + 1) % size("ring"))
        return struct(
            corner.latitude.alias("y1"),
            corner.longitude.alias("x1"),
            next_corner.latitude.alias("y2"),
            next_corner.longitude.alias("x2"),
        )

    def intersects_row(edge: Column) -> Column:
        endpoint_rows = (to_cell_index(edge.y1), to_cell_index(edge.y2))
        return col("cell_row").between(least(*endpoint_rows), greatest(*endpoint_rows))

    return (
        polygons_df.withColumn("cell_row", explode_cell_indices("latitude"))
        .withColumn("edges", F.filter(transform("ring", build_edge), intersects_row))
        .withColumn("cell_col", explode_cell_indices("longitude"))
        .groupBy(*_CELL_KEY)
        .agg(collect_list(struct("label", "edges")).alias("candidates"))
    )
