"""Change point detection for the level and slope of monthly series, adjusted for seasonality.

Each series is a Poisson regression on a trend and yearly harmonics. Level shifts, slope changes
and one-month spikes are added by forward selection while their gain meets a penalty that grows
with the series length. Spikes are fitted only so that they are not mistaken for change points.
"""

import sys
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    grouping,
    inline,
    pandas_udf,
    struct,
    when,
)

from blotter.functions.times import day_literal, month_number, month_start
from blotter.plans.models.coverage import compute_coverage
from blotter.plans.models.staging import read_incidents

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVEL = "level"
SLOPE = "slope"
_SURGE = "surge"
TOO_SHORT = "too_short"

# Minimum number of months required on each side of a change point.
_MARGIN_MONTHS = 12

_PENALTY_PER_LOG_MONTHS = 3

# Convergence threshold on the deviance gain. The ridge penalty keeps fits finite on runs of zeros.
_CONVERGENCE_TOLERANCE = 0.1
_MAX_FIT_STEPS = 12
_RIDGE_PENALTY = 1e-3

_BREAKS_SCHEMA = (
    "array<struct<month int, kind string, change_pct double, evidence double>>"
)

Term = tuple[str, int]


def _fit_poisson(design: np.ndarray, counts: np.ndarray, days: np.ndarray):
    """Fit a Poisson regression by IRLS and return the coefficients, fitted counts and deviance."""
    fitted = (counts + counts.mean()) / 2
    ridge = _RIDGE_PENALTY * np.eye(design.shape[1])
    for _ in range(_MAX_FIT_STEPS):
        working_response = np.log(fitted / days) + counts / fitted - 1
        weighted = design.T * fitted
        coefficients = np.linalg.solve(
            weighted @ design + ridge, weighted @ working_response
        )
        previous = fitted
        fitted = days * np.exp(np.clip(design @ coefficients, -30, 30))
        if np.sum((fitted - previous) ** 2 / fitted) < _CONVERGENCE_TOLERANCE:
            break
    deviance = 2 * np.sum(
        counts * np.log(np.maximum(counts, 1) / fitted) - counts + fitted
    )
    return coefficients, fitted, deviance


class ChangePointDetector:
    """Detects change points in series with the same `months` and observed `days` per month.

    A model term is a (kind, index) pair, where the index is the month in which its effect starts.
    """

    def __init__(self, months: np.ndarray, days: np.ndarray) -> None:
        self.months, self.days = months, days
        self.years = (months - months[:1]) / 12
        angles = 2 * np.pi * self.years
        harmonics = [
            func(order * angles) for order in (1, 2, 3) for func in (np.sin, np.cos)
        ]
        self.base = np.column_stack([np.ones(len(months)), self.years, *harmonics])

    def _column(self, kind: str, index: int) -> np.ndarray:
        elapsed_years = self.years - self.years[index]
        if kind == SLOPE:
            return np.maximum(elapsed_years, 0)
        return elapsed_years >= 0 if kind == LEVEL else elapsed_years == 0

    def _design(self, terms: list[Term]) -> np.ndarray:
        return np.column_stack([self.base, *(self._column(*term) for term in terms)])

    def _deviance(self, terms: list[Term], counts: np.ndarray) -> float:
        return _fit_poisson(self._design(terms), counts, self.days)[2]

    def _extended(self, terms: list[Term], counts: np.ndarray) -> list[Term]:
        """Add the term with the highest score statistic, scoring all months by cumulative sums."""
        design, years = self._design(terms), self.years
        fitted = _fit_poisson(design, counts, self.days)[1]

        def reverse_cumsum(values: np.ndarray) -> np.ndarray:
            return values[..., ::-1].cumsum(axis=-1)[..., ::-1]

        def dot_with_candidates(values: np.ndarray) -> np.ndarray:
            slope_products = reverse_cumsum(values * years) - years * reverse_cumsum(
                values
            )
            return np.concatenate(
                [reverse_cumsum(values), slope_products, values], axis=-1
            )

        weighted = design.T * fitted
        cross_products = dot_with_candidates(weighted)
        projection = (
            np.linalg.inv(weighted @ design + _RIDGE_PENALTY * np.eye(len(weighted)))
            @ cross_products
        )
        moment0, moment1, moment2 = (
            reverse_cumsum(fitted * years**power) for power in range(3)
        )
        raw_variance = np.concatenate(
            [moment0, moment2 - 2 * years * moment1 + years**2 * moment0, fitted]
        )
        variance = np.maximum(
            raw_variance - (cross_products * projection).sum(axis=0), 0
        )
        scores = (dot_with_candidates(counts - fitted) ** 2 / (variance + 1)).reshape(
            3, -1
        )
        scores[:2, :_MARGIN_MONTHS] = scores[:2, 1 - _MARGIN_MONTHS :] = -1
        kind_index, month_index = np.unravel_index(scores.argmax(), scores.shape)
        return [*terms, ((LEVEL, SLOPE, _SURGE)[kind_index], int(month_index))]

    def _evidence(
        self, terms: list[Term], counts: np.ndarray, first: int = 0
    ) -> np.ndarray:
        """Return the increase in scaled deviance from dropping each term from index `first` on."""
        _, fitted, deviance = _fit_poisson(self._design(terms), counts, self.days)
        # Estimate dispersion from differenced residuals so that undetected terms do not inflate it.
        # The median of a chi-squared variable with one degree of freedom is 0.455.
        squared_diffs = np.diff((counts - fitted) / np.sqrt(fitted)) ** 2 / 2
        dispersion = max(np.median(squared_diffs) / 0.455, 1)
        subsets = (terms[:i] + terms[i + 1 :] for i in range(first, len(terms)))
        return (
            np.array([self._deviance(subset, counts) for subset in subsets]) - deviance
        ) / dispersion

    def breaks(self, counts: np.ndarray) -> list[dict]:
        """Return the `month`, `kind`, `change_pct` and `evidence` of each change point."""
        if len(counts) < 2 * _MARGIN_MONTHS:
            return [
                {"month": None, "kind": TOO_SHORT, "change_pct": None, "evidence": None}
            ]
        penalty = _PENALTY_PER_LOG_MONTHS * np.log(len(counts))
        terms: list[Term] = []
        while True:
            candidate_terms = self._extended(terms, counts)
            if self._evidence(candidate_terms, counts, first=len(terms))[0] < penalty:
                break
            terms = candidate_terms
        # Early terms were selected without accounting for later ones, so reselect each, then prune.
        for _ in range(len(terms)):
            candidates = (terms[1:] + terms[:1], self._extended(terms[1:], counts))
            terms = min(
                candidates, key=lambda candidate: self._deviance(candidate, counts)
            )
        while (evidence := self._evidence(terms, counts)).min(initial=np.inf) < penalty:
            del terms[evidence.argmin()]

        effects = _fit_poisson(self._design(terms), counts, self.days)[0][
            self.base.shape[1] :
        ]
        term_stats = zip(terms, 100 * np.expm1(effects), evidence)
        return [
            {
                "month": self.months[index],
                "kind": kind,
                "change_pct": change_pct,
                "evidence": gain,
            }
            for (kind, index), change_pct, gain in term_stats
            if kind != _SURGE
        ]


def _get_observed_months(
    date_ranges: list[tuple[date, date]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `month_number` and observed day count of each month in the date ranges."""
    days = [
        np.arange(np.datetime64(start), np.datetime64(end) + 1)
        for start, end in date_ranges
    ]
    months = np.concatenate(days or [[]]).astype("datetime64[M]").astype(int)
    return np.unique(months, return_counts=True)


def detect_change_points(
    incidents_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Detect change points per district, per offense type, and per combination of the two.

    `series` identifies the grain of each row. For a level shift, `change_pct` is the step from
    `break_month` onward; for a slope change, it is the change in yearly growth. `evidence` is the
    deviance explained by the change point, with a threshold of about 17 for a twenty-year series.

    All series span the full `compute_coverage` period up to `as_of`. Under two years, change
    points are indistinguishable from seasonality, so each series gets one row of kind `TOO_SHORT`.
    """
    keys = ("police_district", "crime_type")
    crime_date = col("crime_date")
    coverage = compute_coverage(incidents_df, as_of)
    observed_months, days = _get_observed_months(coverage.stretches)
    is_outlier_date = crime_date.isin(*map(day_literal, coverage.strays))
    counts_df = (
        incidents_df.where(
            (crime_date <= day_literal(coverage.last_day)) & ~is_outlier_date
        )
        .groupBy(*keys, month_number(crime_date).alias("month"))
        .agg(count("*").alias("crimes"))
    )

    @pandas_udf(_BREAKS_SCHEMA)
    def find_change_points(months: pd.Series, crimes: pd.Series) -> pd.Series:
        detector = ChangePointDetector(observed_months, days)
        indices = (
            np.searchsorted(observed_months, series_months) for series_months in months
        )
        dense_counts = (
            np.bincount(*sparse, len(days)) for sparse in zip(indices, crimes)
        )
        return pd.Series([detector.breaks(counts) for counts in dense_counts])

    grain_label = (
        when(grouping("crime_type") == 1, "district")
        .when(grouping("police_district") == 1, "type")
        .otherwise("district_and_type")
    )
    grouping_sets = [[*keys, "month"], *([key, "month"] for key in keys)]
    monthly_df = counts_df.groupingSets(grouping_sets, *keys, "month").agg(
        grain_label.alias("series"), F.sum("crimes").alias("crimes")
    )
    # Each series is small (one entry per month) but slow to fit. An explicit partition count
    # prevents adaptive query execution from coalescing them all into one task.
    n_partitions = incidents_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = monthly_df.repartition(n_partitions, "series", *keys)
    series_df = repartitioned_df.groupBy("series", *keys).agg(
        collect_list(struct("month", "crimes")).alias("months")
    )
    change_points_df = series_df.select(
        "series", *keys, inline(find_change_points("months.month", "months.crimes"))
    )
    break_month = month_start(col("month")).alias("break_month")
    return change_points_df.select(
        "series", *keys, break_month, "kind", "change_pct", "evidence"
    )


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level and slope changes in monthly incident counts by district and offense type."""
    return detect_change_points(read_incidents(spark, data_dir))
