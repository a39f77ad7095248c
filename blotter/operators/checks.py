"""Declarative data quality checks, evaluated together in a single job."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from blotter.functions.text import to_lossless_string, quoted
from blotter.operators.bounded import create_local_dataframe

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
PASS, WARN, ERROR = "pass", "warn", "error"
PROFILE_ROW_COUNT = "rows_tallied"

# With many more checks per scan, the generated code becomes too large for the JVM to compile.
_CHECKS_PER_SCAN = 16


@dataclass(frozen=True)
class Check:
    """A rule applied to one column. Create with `not_null`, `unique` or `accepted_values`."""

    table: str
    column: str
    rule: str
    accepted: tuple = ()
    severity: str = ERROR

    def __post_init__(self) -> None:
        if self.rule not in (NOT_NULL, UNIQUE, ACCEPTED_VALUES):
            raise ValueError(f"unknown rule {self.rule!r}")
        if self.severity not in (WARN, ERROR):
            raise ValueError(f"unknown severity {self.severity!r}")


def not_null(table: str, *columns: str, severity: str = ERROR) -> list[Check]:
    """Create checks that count each null as a failure."""
    return [Check(table, column, NOT_NULL, severity=severity) for column in columns]


def unique(table: str, *columns: str, severity: str = ERROR) -> list[Check]:
    """Create checks that count each duplicated non-null value as one failure."""
    return [Check(table, column, UNIQUE, severity=severity) for column in columns]


def accepted_values(
    table: str, *columns: str, values: Iterable, severity: str = ERROR
) -> list[Check]:
    """Create checks that count each distinct non-null value not in `values` as a failure."""
    accepted = tuple(value for value in values if value is not None)
    return [
        Check(table, column, ACCEPTED_VALUES, accepted, severity) for column in columns
    ]


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys that fail a `unique` check, each with its row `count`."""
    return df.filter(col(key).isNotNull()).groupBy(key).count().filter(col("count") > 1)


def profile_check_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return the `count` of each potentially failing `value` per `check_no` (index in `checks`).

    One scan covers multiple checks of any rule type. Nulls are counted as empty strings. Other
    values are converted to strings so that all tables can share a single aggregation.
    """
    indices_by_table = defaultdict(list)
    for check_no, check in sorted(enumerate(checks), key=lambda entry: entry[1].column):
        indices_by_table[check.table].append(check_no)
    scans = (
        _select_candidate_violations(
            tables[name],
            {i: checks[i] for i in indices[start : start + _CHECKS_PER_SCAN]},
        )
        for name, indices in indices_by_table.items()
        for start in range(0, len(indices), _CHECKS_PER_SCAN)
    )
    candidates_df = reduce(DataFrame.union, scans)
    return candidates_df.groupBy("check_no", "value").count()


def evaluate_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its index (`check_no`), definition, `failures` and `status`.

    `PROFILE_ROW_COUNT` is the number of rows that `profile_check_values` counted for the check.
    """
    metrics_df = (
        profile_check_values(tables, checks)
        .groupBy("check_no")
        .agg(
            F.sum("count").alias(NOT_NULL),
            count_if(col("count") > 1).alias(UNIQUE),
            count("*").alias(ACCEPTED_VALUES),
            F.sum("count").alias(PROFILE_ROW_COUNT),
        )
    )
    checks_df = create_local_dataframe(
        metrics_df.sparkSession,
        [
            (check_no, c.table, c.column, c.rule, c.severity)
            for check_no, c in enumerate(checks)
        ],
        "check_no int, table_name string, column_name string, rule string, severity string",
    )
    failures_by_rule = [
        when(col("rule") == r, col(r)) for r in (NOT_NULL, UNIQUE, ACCEPTED_VALUES)
    ]
    failures = coalesce(*failures_by_rule, lit(0))
    return checks_df.join(metrics_df, "check_no", "left").select(
        *checks_df.columns,
        failures.alias("failures"),
        when(failures == 0, PASS).otherwise(col("severity")).alias("status"),
        zeroifnull(PROFILE_ROW_COUNT).alias(PROFILE_ROW_COUNT),
    )


def _null_marker(value: Column) -> Column:
    """Return an empty string if the value is null, and null otherwise."""
    return when(value.isNull(), "")


def _select_candidate_violations(
    df: DataFrame, checks: Mapping[int, Check]
) -> DataFrame:
    """Select the values that could violate each check, tagged with its `check_no`.

    Depending on the rule, these are nulls, all non-null values, or values outside the accepted set.
    """

    def build_candidate_expr(check: Check) -> Column:
        value = col(quoted(check.column))
        if check.rule == NOT_NULL:
            return _null_marker(value)
        value_str = to_lossless_string(value, df.select(value).schema[0].dataType)
        return (
            when(~value.isin(*check.accepted), value_str)
            if check.accepted
            else value_str
        )

    check_numbers = lit(list(checks))
    return (
        df.select(
            posexplode(array(*map(build_candidate_expr, checks.values()))).alias(
                "position", "value"
            )
        )
        .filter(col("value").isNotNull())
        .select(get(check_numbers, "position").alias("check_no"), "value")
    )
