"""Run user-defined data quality checks from a rules table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)

from blotter.operators import checks
from blotter.operators.bounded import create_local_dataframe
from blotter.operators.checks import (
    ACCEPTED_VALUES,
    ERROR,
    NOT_NULL,
    PASS,
    UNIQUE,
    WARN,
    Check,
)
from blotter.sources.dataset import read_table
from blotter.storage.scratch import materialize

INVALID = "invalid"

_CHECK_KEYS = ["table_name", "column_name", "rule_kind"]
_NUMBERED_CHECK_SCHEMA = (
    "check_no int, table_name string, column_name string, rule_kind string"
)


def _list_supported_checks(tables: Mapping[str, DataFrame]) -> list[Check]:
    return [
        Check(table, column, rule_kind)
        for table, df in tables.items()
        for column, data_type in df.dtypes
        for rule_kind in (NOT_NULL, UNIQUE, ACCEPTED_VALUES)
        if rule_kind != ACCEPTED_VALUES or data_type in ("string", "boolean")
    ]


def _match_rules_to_checks(
    rules_df: DataFrame, candidate_checks: list[Check]
) -> DataFrame:
    """Return rules that match a check, with its `check_no`. A column has at most three checks."""
    rows = [
        (check_no, check.table, check.column, check.rule)
        for check_no, check in enumerate(candidate_checks)
    ]
    return rules_df.join(
        broadcast(
            create_local_dataframe(rules_df.sparkSession, rows, _NUMBERED_CHECK_SCHEMA)
        ),
        _CHECK_KEYS,
    )


def _count_rule_failures(
    rules_df: DataFrame, tables: Mapping[str, DataFrame], requested_checks: list[Check]
) -> DataFrame:
    """Count the check failures for each valid `rule_id`, excluding the rule's accepted values."""

    def has_rule_kind(rule_kind: str) -> Column:
        return col("check_no").isin(
            [i for i, check in enumerate(requested_checks) if check.rule == rule_kind]
        )

    failing_df = checks.profile_check_values(tables, requested_checks).filter(
        ~has_rule_kind(UNIQUE) | (col("count") > 1)
    )
    failing_df = materialize(failing_df, "failing-values")
    valid_rules_df = _match_rules_to_checks(rules_df, requested_checks)
    weight = when(has_rule_kind(NOT_NULL), col("count")).otherwise(1)
    check_counts_df = failing_df.groupBy("check_no").agg(F.sum(weight).alias("n_found"))
    accepted_counts_df = (
        valid_rules_df.filter(has_rule_kind(ACCEPTED_VALUES))
        .select(
            "rule_id", "check_no", explode(array_distinct("accepted")).alias("value")
        )
        .join(failing_df, ["check_no", "value"], "left_semi")
        .groupBy("rule_id")
        .agg(count("*").alias("n_accepted"))
    )
    results_df = valid_rules_df.join(
        broadcast(check_counts_df), "check_no", "left"
    ).join(accepted_counts_df, "rule_id", "left")
    failures = zeroifnull("n_found") - zeroifnull("n_accepted")
    return results_df.select("rule_id", failures.alias("failures"))


def run_rules(rules_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each rule's failure count and status. Invalid rules are reported without raising.

    Value counts are computed once per checked column and joined to the rules, so neither the query
    plan nor the number of scans grows with the number of rules or accepted values.
    """
    supported_checks = _list_supported_checks(tables)
    check_numbers = (
        _match_rules_to_checks(rules_df, supported_checks)
        .select("check_no")
        .distinct()
        .collect()
    )
    if requested_checks := [
        supported_checks[check_no] for (check_no,) in sorted(check_numbers)
    ]:
        results_df = rules_df.join(
            _count_rule_failures(rules_df, tables, requested_checks), "rule_id", "left"
        )
    else:
        results_df = rules_df.withColumn("failures", lit(None).cast("long"))

    failures = col("failures")
    severity = when(col("severity") == WARN, WARN).otherwise(ERROR)
    status = (
        when(failures.isNull(), INVALID).when(failures == 0, PASS).otherwise(severity)
    )
    return results_df.select(
        "rule_id",
        "table_name",
        "column_name",
        "rule_kind",
        severity.alias("severity"),
        failures,
        status.alias("status"),
    )


def rule_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dataset's rules against the raw table and the feed changes, both as stored."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("incident_raw", "feed_changes")
    }
    return run_rules(read_table(spark, data_dir, "check_rules"), tables)
