"""K-means clustering of incident locations, with one patrol centre per police district."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, least, lit, when, zeroifnull

from blotter.functions.geometry import has_valid_coordinates, nearest_centre
from blotter.operators.numbering import OFFSET, RowNumbering
from blotter.plans.models.staging import read_incidents
from blotter.sources.dataset import read_table
from blotter.storage.scratch import materialize

_COORDINATE_COLUMNS = ("latitude", "longitude")


def fit_centroids(
    incidents: DataFrame,
    police_beats: DataFrame,
    iterations: int = 10,
    batch_size: int = 10_000,
) -> DataFrame:
    """Run k-means, initialized at the mean incident location of each district in `police_beats`.

    Incidents are scanned once into counts by location, and each iteration is one aggregation of
    those counts. `n_incidents` is the cluster size in the last iteration. Centroids are stored in
    a table and sent to tasks `batch_size` at a time, which affects performance but not the result.
    """
    geocoded = incidents.filter(has_valid_coordinates()).withColumnRenamed(
        "police_district", "district"
    )
    points = materialize(
        geocoded.groupBy(*_COORDINATE_COLUMNS, "district").count(), "places"
    )
    district_means = points.groupBy("district").agg(
        *(_weighted_mean(axis).alias(axis) for axis in _COORDINATE_COLUMNS)
    )
    initial_centroids = materialize(
        district_means.join(police_beats, "district", "left_semi"), "districts"
    )
    numbering = RowNumbering(initial_centroids, ["district"])
    centroids = numbering.in_blocks(batch_size).withColumn(
        "n_incidents", lit(0).cast("long")
    )
    for _ in range(iterations if numbering.n_rows else 0):
        centroids = materialize(centroids, "centres")
        centroids = _moved(
            centroids, _assign_clusters(points, centroids, numbering.n_rows, batch_size)
        )
    return centroids.select("district", *_COORDINATE_COLUMNS, "n_incidents")


def _weighted_mean(axis: str) -> Column:
    return F.sum(col(axis) * col("count")) / F.sum("count")


def _assign_clusters(
    points: DataFrame, centroids: DataFrame, n_centroids: int, batch_size: int
) -> DataFrame:
    """Assign each point the `OFFSET` of its nearest centroid, breaking ties by lowest offset."""
    for start in range(0, n_centroids, batch_size):
        batch = centroids.filter(col(OFFSET).between(start, start + batch_size - 1))
        coordinates = [
            row[1:]
            for row in sorted(batch.select(OFFSET, *_COORDINATE_COLUMNS).collect())
        ]
        nearest = nearest_centre(coordinates, start)
        if start:
            points = materialize(points, "places")
            nearest = least("nearest", nearest)
        points = points.withColumn("nearest", nearest)
    return points.select(
        col("nearest.number").alias(OFFSET), *_COORDINATE_COLUMNS, "count"
    )


def _moved(centroids: DataFrame, assignments: DataFrame) -> DataFrame:
    """Update each centroid to the weighted mean of its assigned points.

    Centroids are unioned in as rows with a null count, so empty clusters keep their position.
    """
    previous_position = {
        axis: F.max(when(isnull("count"), col(axis))) for axis in _COORDINATE_COLUMNS
    }
    return (
        centroids.unionByName(assignments, allowMissingColumns=True)
        .groupBy(OFFSET)
        .agg(
            F.max("district").alias("district"),
            *(
                coalesce(_weighted_mean(axis), previous_position[axis]).alias(axis)
                for axis in _COORDINATE_COLUMNS
            ),
            zeroifnull(F.sum("count")).alias("n_incidents"),
        )
    )


def patrol_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each district's patrol centre and its cluster size after ten k-means iterations."""
    beats = read_table(spark, data_dir, "police_beats")
    return fit_centroids(read_incidents(spark, data_dir), beats)
