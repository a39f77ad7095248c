"""Emerging hotspot detection using a prospective space-time permutation scan.

Based on Kulldorff et al., "A space-time permutation scan statistic for disease outbreak
detection" (PLoS Medicine, 2005). If location and time were independent, the share of a zone's
incidents in each recent period would match the citywide share. This requires no population data
and controls for persistent hotspots and seasonality. Instead of the paper's Monte Carlo
simulation, p-values come from Hoeffding's bound with a Bonferroni correction, so they are
conservative.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from blotter.functions.geometry import grid_cell, has_valid_coordinates
from blotter.functions.times import day_literal
from blotter.operators.ranking import max_row_per_key
from blotter.plans.models.coverage import compute_coverage
from blotter.plans.models.staging import read_incidents
from blotter.plans.spatial.grid import CELL_KEYS, CELLS_PER_DEGREE, explode_to_neighbors
from blotter.storage.scratch import materialize_with_aggregate

# Zone radii, in cells. Each zone is a square around an occupied cell.
_RADII = (0, 1, 2)


def detect_emerging_clusters(
    incidents: DataFrame,
    as_of: date | None = None,
    recent_weeks: Sequence[int] = (1, 2, 4, 8, 13, 26, 52),
    per_test_alpha: float = 0.001,
    familywise_alpha: float = 0.05,
) -> DataFrame:
    """Find zones with a recent excess of incidents, dropping any that overlap a higher-scoring one.

    All periods end on `as_of`, by default the latest non-outlier incident date, and are compared
    with the full history. A zone is reported with its highest-scoring period when that test's
    unadjusted p-value is at most `per_test_alpha`. `is_significant` is true when the
    Bonferroni-adjusted `p_value` is at most `familywise_alpha`.
    """
    valid_incidents = incidents.filter(
        has_valid_coordinates() & col("crime_date").isNotNull()
    )
    end_date = day_literal(as_of or compute_coverage(valid_incidents).last_day)
    age_days = datediff(end_date, "crime_date")
    period_columns = {weeks: f"last_{weeks}_weeks" for weeks in recent_weeks}
    # Deduplicate so that copies of a record are not detected as a cluster.
    study_incidents = valid_incidents.filter(age_days >= 0)
    events = study_incidents.select(
        "crime_id", "crime_date", *grid_cell(CELLS_PER_DEGREE)
    ).distinct()
    cells = events.groupBy(*CELL_KEYS).agg(
        count("*").alias("in_study"),
        *(
            count_if(age_days < 7 * weeks).alias(name)
            for weeks, name in period_columns.items()
        ),
    )
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("in_study", *period_columns.values())
    ]
    cells, city_totals = materialize_with_aggregate(
        cells, "cells", struct(count("*").alias("n_cells"), *sums)
    )
    n_tests = city_totals.n_cells * len(_RADII) * len(period_columns)

    periods = [
        struct(
            lit(weeks).alias("weeks"),
            col(name).alias("observed_crimes"),
            (
                col("in_study") * (city_totals[name] / max(city_totals.in_study, 1))
            ).alias("expected_crimes"),
        )
        for weeks, name in period_columns.items()
    ]
    tests = _aggregate_zones(cells, sums).select(
        *CELL_KEYS, "radius", "in_study", inline(array(*periods))
    )
    candidates = tests.withColumn("score", _log_likelihood_ratio()).filter(
        col("score") >= -math.log(per_test_alpha)
    )
    best_per_zone = max_row_per_key(candidates, [*CELL_KEYS, "radius"], ["score"])
    p_value = least(exp(-col("score")) * n_tests, lit(1.0))
    return _drop_overlapping_zones(best_per_zone).select(
        ((col("cell_row") + 0.5) / CELLS_PER_DEGREE).alias("latitude"),
        ((col("cell_col") + 0.5) / CELLS_PER_DEGREE).alias("longitude"),
        (2 * col("radius") + 1).alias("cells_across"),
        date_sub(end_date, 7 * col("weeks") - 1).alias("period_start"),
        end_date.alias("period_end"),
        "observed_crimes",
        "expected_crimes",
        (col("observed_crimes") / col("expected_crimes")).alias("relative_risk"),
        col("score").alias("log_likelihood_ratio"),
        p_value.alias("p_value"),
        (p_value <= familywise_alpha).alias("is_significant"),
    )


def _aggregate_zones(cells: DataFrame, sums: list[Column]) -> DataFrame:
    """Sum the counts in the square zone of each radius around each occupied cell."""
    distance = greatest(
        F.abs(col("to_row") - col("cell_row")), F.abs(col("to_col") - col("cell_col"))
    )
    return (
        explode_to_neighbors(
            cells.withColumn("radius", explode(lit(list(_RADII)))), col("radius")
        )
        .groupBy("to_row", "to_col", "radius")
        .agg(F.min(distance).alias("nearest"), *sums)
        .filter(col("nearest") == 0)
        .withColumnsRenamed({"to_row": "cell_row", "to_col": "cell_col"})
    )


def _log_likelihood_ratio() -> Column:
    """Return the binomial log-likelihood ratio for a zone and period, or 0 if it has no excess."""
    observed = col("observed_crimes")
    expected = col("expected_crimes")
    prior_count = col("in_study") - observed
    period_term = observed * log(try_divide(observed, expected))
    prior_term = prior_count * log(try_divide(prior_count, col("in_study") - expected))
    return when(observed > expected, period_term + zeroifnull(prior_term)).otherwise(
        0.0
    )


def _drop_overlapping_zones(zones: DataFrame) -> DataFrame:
    """Keep zones that score highest in every cell they cover, breaking ties by smaller radius."""
    cell_window = Window.partitionBy("to_row", "to_col").orderBy(
        desc("score"), "radius", *CELL_KEYS
    )
    return (
        explode_to_neighbors(zones, col("radius"))
        .withColumn("place", row_number().over(cell_window))
        .groupBy(*zones.columns)
        .agg(F.max("place").alias("worst_place"))
        .filter(col("worst_place") == 1)
    )


def emerging_cluster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recent clusters with more incidents than expected under space-time independence."""
    clusters = detect_emerging_clusters(read_incidents(spark, data_dir))
    return clusters.orderBy(desc("log_likelihood_ratio"), "latitude", "longitude")
