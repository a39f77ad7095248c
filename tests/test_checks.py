"""Tests for declarative data quality checks, the check suite, quarantine and spelling variants."""

import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from blotter.operators import checks
from blotter.plans.quality import quarantine, rules, spellings, suite
from blotter.sources.dataset import read_table, cast_records
from blotter.storage.table import Table
from tests.support import assert_same_rows, make_df_from_tuples, read_table_records

MONTH_CHECKS = [
    *checks.not_null("months", "month"),
    *checks.unique("months", "month", severity=checks.WARN),
    *checks.accepted_values("months", "month", values=[*range(1, 13), None]),
    *checks.accepted_values("months", "month", values=[]),
]


def outcomes(spark, *months: int | None) -> list[tuple]:
    tables = {
        "months": make_df_from_tuples(
            spark, "month int", *((month,) for month in months)
        )
    }
    report_df = checks.evaluate_checks(tables, MONTH_CHECKS).orderBy("check_no")
    return [(row.failures, row.status) for row in report_df.collect()]


def test_counts_nulls_per_row_and_other_failures_per_distinct_value(spark):
    actual = outcomes(spark, 1, 1, 1, 2, 13, 13, None, None, None)
    assert actual == [(3, "error"), (2, "warn"), (1, "error"), (3, "error")]


def test_empty_table_passes(spark):
    assert outcomes(spark) == [(0, "pass")] * 4


def test_rejects_invalid_rule_or_severity():
    with pytest.raises(ValueError, match="rule"):
        checks.Check("months", "month", "uniq")
    with pytest.raises(ValueError, match="severity"):
        checks.unique("months", "month", severity="warning")


def test_evaluates_large_rule_sets(spark):
    tables = {
        "wards": make_df_from_tuples(
            spark, "ward string", ("7",), ("7",), ("8",), ("x",), (None,)
        )
    }
    rule_id_str = col("id").cast("string")
    rules_df = spark.range(100_001).select(
        col("id").alias("rule_id"),
        lit("wards").alias("table_name"),
        lit("ward").alias("column_name"),
        lit("accepted_values").alias("rule_kind"),
        array(rule_id_str, rule_id_str, lit("8"), lit("x"), lit(None)).alias(
            "accepted"
        ),
        lit("warn").alias("severity"),
    )
    grouped_report = rules.run_rules(rules_df, tables).groupBy("failures", "status")
    actual_df = grouped_report.agg(count("*"), F.min("rule_id"))
    assert_same_rows(actual_df, [(0, "pass", 1, 7), (1, "warn", 100_000, 0)])


def test_suite_has_45_distinct_checks_including_three_warnings():
    rule_counts = Counter(check.rule for check in set(suite.SUITE))
    assert rule_counts == {"not_null": 34, "unique": 4, "accepted_values": 7}
    assert Counter(check.severity for check in suite.SUITE) == {"error": 42, "warn": 3}


def test_errors_fail_a_run_and_warnings_do_not(spark):
    schema = "table_name string, column_name string, rule string, failures long, status string"
    results = [("t", "a", "unique", 0, "pass"), ("t", "b", "unique", 1, "warn")]
    warning_report_df = make_df_from_tuples(spark, schema, *results)
    assert suite.require_no_errors(warning_report_df) is warning_report_df

    error_report_df = warning_report_df.union(
        make_df_from_tuples(spark, schema, ("t", "c", "not_null", 2, "error"))
    )
    with pytest.raises(suite.ChecksFailed, match=r"not_null\(t\.c\)") as exc_info:
        suite.require_no_errors(error_report_df)
    assert exc_info.value.report is error_report_df


def test_casts_valid_records_and_quarantines_invalid_records_unchanged(
    spark, awkward_data, tmp_path
):
    valid_table, quarantine_table = (
        Table(spark, str(tmp_path / name)) for name in ("accepted", "held")
    )
    source_df = read_table(spark, awkward_data, "feed_changes")
    quarantine.validate_and_quarantine(source_df, valid_table, quarantine_table)

    invalid_df = quarantine_table.read().drop("faulty_fields")
    assert not invalid_df.isEmpty()
    assert_same_rows(invalid_df, source_df.join(invalid_df, "change_id", "left_semi"))
    assert_same_rows(
        valid_table.read(),
        cast_records(source_df.join(invalid_df, "change_id", "left_anti")),
    )


def test_lists_spelling_variants_with_most_frequent_spelling(spark, any_data):
    def normalize(text: str) -> str:
        text = unicodedata.normalize("NFC", text.strip(" ")).lower()
        return str(int(text)) if text.isdecimal() else text

    raw_rows = read_table_records(any_data, "incident_raw")
    expected = []
    for column in spellings.GROUPED_COLUMNS:
        counts, canonical_by_key = (
            Counter(row[column] for row in raw_rows if row[column] is not None),
            {},
        )
        for value in sorted(counts, key=lambda value: (-counts[value], value)):
            canonical = canonical_by_key.setdefault(normalize(value), value)
            if canonical != value:
                expected.append(
                    (column, value, counts[value], canonical, counts[canonical])
                )
    assert bool(expected) == bool(raw_rows)
    assert_same_rows(spellings.spelling_variants(spark, any_data), expected)
