"""Imputation of missing wards from incident coordinates.

Labeled incidents are counted on grids of several resolutions. A location gets the ward of the
smallest enclosing square with a clear majority, which follows boundaries closely where incidents
are dense. If no square has one, the prediction falls back to the ward with the nearest centroid.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from blotter.functions.geometry import grid_cell, has_valid_coordinates
from blotter.operators.skew import salted_join
from blotter.plans.learning.evaluation import report_scores
from blotter.plans.models.staging import read_incidents
from blotter.storage.scratch import materialize, materialize_with_aggregate

HOLDOUT_START_DATE = date(2022, 1, 1)

# The finest cells are about 30 meters wide. Square sizes are in cells per side, up to 900 meters.
_CELLS_PER_DEGREE = 4000
_SQUARE_SIZES = (1, 4, 8, 16, 32)

# A clear majority requires this lead over all other wards combined and this share of the
# incidents, so that a single mislabeled incident cannot determine the result.
_MIN_MAJORITY_LEAD = 2
_MIN_MAJORITY_SHARE = 0.75

_WARDS_PER_BLOCK = 1000

_COORDINATE_COLUMNS = ("latitude", "longitude")
_CELL_KEYS = ["cell_row", "cell_col"]
_SQUARE_KEYS = ["across", "square_row", "square_col"]


@dataclass(frozen=True)
class WardModel:
    """Ward centroids (`centres`) in numbered blocks, and the ward of each clear-majority square."""

    blocks: DataFrame
    n_blocks: int
    squares: DataFrame


def _explode_to_squares(cells_df: DataFrame) -> DataFrame:
    """Explode each row into one row per square size, keyed by the square containing its cell."""
    square_size = col("across")
    return cells_df.withColumn("across", explode(lit(list(_SQUARE_SIZES)))).withColumns(
        {
            f"square_{axis}": floor(col(f"cell_{axis}") / square_size)
            for axis in ("row", "col")
        }
    )


def train(incidents_df: DataFrame) -> WardModel:
    """Fit the model to incidents with coordinates and a ward, scanning the input once."""
    cells_df = incidents_df.groupBy(*grid_cell(_CELLS_PER_DEGREE), "ward").agg(
        count("*").alias("votes"),
        *(F.sum(axis).alias(axis) for axis in _COORDINATE_COLUMNS),
    )
    cells_df, n_wards = materialize_with_aggregate(
        cells_df, "ward-cells", approx_count_distinct("ward")
    )
    n_blocks = max(math.ceil(n_wards / _WARDS_PER_BLOCK), 1)
    blocks_df = (
        cells_df.groupBy("ward")
        .agg(
            *(
                (F.sum(axis) / F.sum("votes")).alias(axis)
                for axis in _COORDINATE_COLUMNS
            )
        )
        .groupBy(pmod(F.hash("ward"), n_blocks).alias("block"))
        .agg(collect_list(struct("ward", *_COORDINATE_COLUMNS)).alias("centres"))
    )

    max_votes = F.max("votes")
    total_votes = F.sum("votes")
    has_majority = (2 * max_votes - total_votes >= _MIN_MAJORITY_LEAD) & (
        max_votes >= _MIN_MAJORITY_SHARE * total_votes
    )
    squares_df = (
        _explode_to_squares(cells_df)
        .groupBy(*_SQUARE_KEYS, "ward")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*_SQUARE_KEYS)
        .agg(when(has_majority, max_by("ward", "votes")).alias("ward"))
    )
    return WardModel(
        materialize(blocks_df, "ward-centres"), n_blocks, squares_df.dropna()
    )


def predict(model: WardModel, incidents_df: DataFrame) -> DataFrame:
    """Add `predicted_ward` and the baseline `nearest_ward`, using only the coordinates."""
    locations_df = _find_nearest_wards(
        model, incidents_df.select(*_COORDINATE_COLUMNS).distinct()
    )
    gridded_df = locations_df.select("*", *grid_cell(_CELLS_PER_DEGREE))
    # A square has at most 32 by 32 cells, so this join cannot be skewed.
    cell_wards_df = (
        _explode_to_squares(gridded_df.select(*_CELL_KEYS).distinct())
        .join(model.squares, _SQUARE_KEYS)
        .groupBy(*_CELL_KEYS)
        .agg(min_by("ward", "across").alias("voted"))
    )
    joined_df = salted_join(
        incidents_df,
        salted_join(gridded_df, cell_wards_df, _CELL_KEYS, "left"),
        _COORDINATE_COLUMNS,
        "left",
    )
    predicted_ward = coalesce("voted", "nearest_ward").alias("predicted_ward")
    return joined_df.select(*incidents_df.columns, predicted_ward, "nearest_ward")


def _find_nearest_wards(model: WardModel, locations_df: DataFrame) -> DataFrame:
    def compute_distance(centroid: Column) -> Column:
        dlat, dlon = (col(axis) - centroid[axis] for axis in _COORDINATE_COLUMNS)
        return struct(
            (dlat * dlat + dlon * dlon).alias("square"), centroid.ward.alias("ward")
        )

    block_ids = explode(sequence(lit(0), lit(model.n_blocks - 1)))
    nearest_df = (
        salted_join(
            locations_df.withColumn("block", block_ids), model.blocks, ["block"]
        )
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(
            F.min(array_min(transform("centres", compute_distance))).ward.alias(
                "nearest_ward"
            )
        )
    )
    return materialize(nearest_df, "nearest-wards")


def compute_accuracies(predictions_df: DataFrame) -> DataFrame:
    """Compute model and baseline accuracy on incidents with a recorded ward."""
    recorded_ward = col("recorded_ward")
    return predictions_df.agg(
        avg((col("predicted_ward") == recorded_ward).cast("double")).alias(
            "model_accuracy"
        ),
        avg((col("nearest_ward") == recorded_ward).cast("double")).alias(
            "baseline_accuracy"
        ),
    )


def ward_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pre-2022 incidents with a ward, and predict it for all other geocoded incidents."""
    geocoded_df = read_incidents(spark, data_dir).filter(has_valid_coordinates())
    is_training = col("ward").isNotNull() & (
        col("crime_date") < HOLDOUT_START_DATE
    ).eqNullSafe(True)
    inference_df = geocoded_df.filter(~is_training).select(
        "crime_id", *_COORDINATE_COLUMNS, col("ward").alias("recorded_ward")
    )
    predictions_df = materialize(
        predict(train(geocoded_df.filter(is_training)), inference_df),
        "ward-predictions",
    )
    report_scores(compute_accuracies(predictions_df), "ward-model")
    return predictions_df.drop("nearest_ward")
