"""Aggregate metrics over multiple columns or tables in a single job."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, count, inline, lit, zeroifnull

from blotter.operators.bounded import create_local_dataframe


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return the total row count and the non-null count for each column."""
    positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    counts_df = positional_df.agg(
        count("*").alias("n_rows"),
        array(*map(count, positional_df.columns)).cast("array<long>").alias("n_filled"),
        lit(df.columns).cast("array<string>").alias("column_name"),
    )
    return counts_df.select(
        "n_rows", inline(arrays_zip("column_name", "n_filled"))
    ).select("column_name", "n_rows", "n_filled")


def sums_by_table(
    tables: Mapping[str, DataFrame],
    metrics_fn: Callable[[DataFrame], Mapping[str, Column]],
) -> DataFrame:
    """Sum the expressions from `metrics_fn` into one row per `table_name`, with 0 for empty tables."""
    metric_dfs = []
    for name, df in tables.items():
        metric_cols = [
            expr.cast("long").alias(metric) for metric, expr in metrics_fn(df).items()
        ]
        metric_dfs.append(df.select(lit(name).alias("table_name"), *metric_cols))
    names_df = create_local_dataframe(
        metric_dfs[0].sparkSession, [(name,) for name in tables], "table_name string"
    )
    union_df = reduce(DataFrame.unionByName, metric_dfs).unionByName(
        names_df, allowMissingColumns=True
    )
    sum_exprs = (
        zeroifnull(F.sum(metric)).alias(metric) for metric in union_df.columns[1:]
    )
    return union_df.groupBy("table_name").agg(*sum_exprs)
