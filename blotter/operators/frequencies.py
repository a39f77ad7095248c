"""Exact value counts for all columns, with a bounded number of distinct values per task."""

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count
from pyspark.sql.types import NumericType, StructField, TimestampNTZType, TimestampType

from blotter.functions.text import to_lossless_string, quoted
from blotter.operators.skew import find_hot_keys

# Session config key for the approximate maximum number of distinct values per task.
VALUES_PER_TASK = "spark.blotter.valuesPerTask"
DEFAULT_VALUES_PER_TASK = 1_000_000

_CELL_COLUMNS = ("position", "value")


def value_counts(df: DataFrame) -> DataFrame:
    """Return the `count` of each `value` (as a string or null) per column `position`.

    Low-cardinality columns are aggregated map-side. For high-cardinality columns that would hold
    nearly all of a task's input in memory, so their values are first repartitioned across as many
    tasks as needed. Their hot keys are still aggregated map-side to avoid partition skew.

    The input is scanned more than once, so it should be materialised first.
    """
    spark = df.sparkSession
    limit = int(spark.conf.get(VALUES_PER_TASK, str(DEFAULT_VALUES_PER_TASK)))
    names = [str(position) for position in range(len(df.columns))]
    values_df = df.select(*map(_to_hashable, df.schema)).toDF(*names)
    n_rows, high_cardinality_cols = _find_high_cardinality_columns(values_df, limit)

    map_side_dfs = (
        [_unpivot(values_df.drop(*high_cardinality_cols))]
        if len(high_cardinality_cols) < len(names)
        else []
    )
    shuffle_dfs = []
    if high_cardinality_cols:
        column_dfs = [
            values_df.select(col(name).alias("value")) for name in high_cardinality_cols
        ]
        for name, hot_keys in zip(
            high_cardinality_cols, find_hot_keys(*column_dfs, keys=["value"])
        ):
            shuffle_dfs.append(
                _unpivot(hot_keys.rows.filter(~hot_keys.matches()).toDF(name))
            )
            if hot_keys:
                map_side_dfs.append(
                    _unpivot(hot_keys.rows.filter(hot_keys.matches()).toDF(name))
                )

    parts = [reduce(DataFrame.union, map_side_dfs)] if map_side_dfs else []
    if shuffle_dfs:
        n_partitions = max(
            math.ceil(n_rows * len(shuffle_dfs) / limit),
            spark.sparkContext.defaultParallelism,
        )
        parts.append(
            reduce(DataFrame.union, shuffle_dfs).repartition(
                n_partitions, *_CELL_COLUMNS
            )
        )
    return reduce(
        DataFrame.union, (cells.groupBy(*_CELL_COLUMNS).count() for cells in parts)
    )


def _to_hashable(field: StructField) -> Column:
    """Convert a column to string, except numbers and timestamps, which are faster to hash as is."""
    value = col(quoted(field.name))
    if isinstance(field.dataType, (NumericType, TimestampType, TimestampNTZType)):
        return value
    return to_lossless_string(value, field.dataType)


def _find_high_cardinality_columns(df: DataFrame, limit: int) -> tuple[int, list[str]]:
    """Return the row count and the names of the high-cardinality columns.

    The remaining columns have at most about `limit` distinct values in total. The estimates affect
    only partitioning, never the results.
    """
    estimates = (approx_count_distinct(name, 0.15).alias(name) for name in df.columns)
    (stats,) = df.agg(count("*").alias("n_rows"), *estimates).collect()
    by_cardinality = sorted(df.columns, key=lambda name: stats[name])
    running_totals = accumulate(stats[name] for name in by_cardinality)
    return stats.n_rows, [
        name for name, total in zip(by_cardinality, running_totals) if total > limit
    ]


def _unpivot(df: DataFrame) -> DataFrame:
    """Unpivot columns named by their position into (`position`, `value`) rows."""
    string_cols = (
        to_lossless_string(col(f.name), f.dataType).alias(f.name) for f in df.schema
    )
    cells = df.select(*string_cols).unpivot([], df.columns, *_CELL_COLUMNS)
    return cells.withColumn("position", col("position").cast("int"))
