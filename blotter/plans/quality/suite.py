"""The 45 data quality checks that the raw table and the models must pass after every build."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.bounded import collect_at_most
from blotter.operators.checks import (
    ERROR,
    NOT_NULL,
    PASS,
    PROFILE_ROW_COUNT,
    UNIQUE,
    WARN,
    accepted_values,
    evaluate_checks,
    not_null,
    unique,
)
from blotter.plans.models.marts import TOP_DISTRICTS, TOP_HOTSPOTS
from blotter.plans.models.publishing import build_all_layers
from blotter.plans.models.warehouse import FACT, RAW, STAGING
from blotter.sources.dataset import read_raw

log = logging.getLogger(__name__)

_FLAG_COLUMNS = ("is_arrest", "is_domestic")

# Older records often lack a district or area, so nulls in those columns only produce warnings.
SUITE = (
    *not_null(RAW, "id", "case_number", "updated_on"),
    *unique(RAW, "id"),
    *not_null(
        STAGING, "crime_id", "case_number", "crime_date", *_FLAG_COLUMNS, "updated_on"
    ),
    *unique(STAGING, "crime_id"),
    *accepted_values(STAGING, *_FLAG_COLUMNS, values=(True, False)),
    *not_null(
        FACT,
        "crime_id",
        "case_number",
        "crime_date",
        "crime_year",
        "crime_type",
        *_FLAG_COLUMNS,
    ),
    *unique(FACT, "crime_id"),
    *accepted_values(FACT, *_FLAG_COLUMNS, values=(True, False)),
    *not_null(
        "mart_by_type", "crime_type", "crime_year", "total_crimes", "total_arrests_pct"
    ),
    *not_null(
        "mart_by_district_area", "police_district", "community_area", severity=WARN
    ),
    *not_null("mart_by_district_area", "total_crimes"),
    *not_null("mart_monthly_trend", "crime_year", "crime_month", "total_crimes"),
    *accepted_values("mart_monthly_trend", "crime_month", values=range(1, 13)),
    *not_null("mart_top_districts", "police_district", "crime_year", "rank"),
    *accepted_values("mart_top_districts", "rank", values=range(1, TOP_DISTRICTS + 1)),
    *not_null("mart_hotspots", "community_area", severity=WARN),
    *not_null("mart_hotspots", "crime_year", "hotspot_rank"),
    *accepted_values(
        "mart_hotspots", "hotspot_rank", values=range(1, TOP_HOTSPOTS + 1)
    ),
    *not_null("mart_year_over_year", "crime_year", "total_crimes"),
    *unique("mart_year_over_year", "crime_year"),
)

# Primary keys have both a not-null and a unique check, which together count each row exactly once.
PRIMARY_KEYS = {
    c.table: c.column
    for c in SUITE
    if c.rule == UNIQUE and replace(c, rule=NOT_NULL) in SUITE
}


class ChecksFailed(RuntimeError):
    """Raised when at least one check has error status. `report` holds the results of all checks."""

    def __init__(self, report_df: DataFrame, failed_checks: list[str]) -> None:
        super().__init__(
            f"{len(failed_checks)} checks failed: {', '.join(failed_checks)}"
        )
        self.report = report_df


def require_no_errors(report_df: DataFrame) -> DataFrame:
    """Return the report, or raise `ChecksFailed` if it contains errors. Warnings are only logged."""
    failed_checks = []
    for row in collect_at_most(report_df, len(SUITE), "rows in a report of the suite"):
        check_name = f"{row.rule}({row.table_name}.{row.column_name})"
        if row.status != PASS:
            log.info("%s: %s has %d failures", row.status, check_name, row.failures)
        if row.status == ERROR:
            failed_checks.append(check_name)
    if failed_checks:
        raise ChecksFailed(report_df, sorted(failed_checks))
    return report_df


def run_suite(tables: dict[str, DataFrame], *, keep_tallied: bool = False) -> DataFrame:
    """Run every check without failing fast, and report each as pass, warn or error."""
    results_df = evaluate_checks(tables, SUITE).drop("check_no")
    return results_df if keep_tallied else results_df.drop(PROFILE_ROW_COUNT)


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the suite on the raw table and on models built from it, without publishing them.

    Pass the report to `require_no_errors` to raise on errors, as the `check` command does.
    """
    return run_suite(build_all_layers(read_raw(spark, data_dir)))
