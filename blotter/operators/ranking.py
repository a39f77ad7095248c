"""Top-k ranking, period-over-period comparison and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, struct

from blotter.functions.ratios import percent


def top_k_with_ties(
    df: DataFrame, within: Sequence[str], measure_col: str, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top `k` rows per group by `measure_col`. Ties share a rank and are all kept.

    Spark also applies the limit before the shuffle, so only each task's top rows are shuffled.
    """
    window = Window.partitionBy(*within).orderBy(desc(measure_col))
    return df.withColumn(rank, F.rank().over(window)).filter(col(rank) <= k)


def with_period_change(
    df: DataFrame, period_col: str, measure_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compare each row of an aggregated time series with the previous available period.

    Adds `previous_period`, `previous`, `change` and `change_pct`, all null in the first period.
    """
    window = Window.partitionBy(*within).orderBy(period_col)
    change = col(measure_col) - col("previous")
    return df.withColumns(
        {
            "previous_period": lag(period_col).over(window),
            "previous": lag(measure_col).over(window),
        }
    ).withColumns({"change": change, "change_pct": percent(change, col("previous"))})


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the maximum row for each key, plus any `aggregates` over all of the key's rows.

    Rows are compared by `order_by`, then by the remaining columns, with nulls lowest. Partial
    aggregation runs before the shuffle, so hot keys cost no more than other keys.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_row"), *aggregates
    )
    row_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return aggregated_df.select(*row_cols, *aggregated_df.columns[len(keys) + 1 :])
