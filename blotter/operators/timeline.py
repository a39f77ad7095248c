"""Skew-tolerant window functions over each key's preceding and following rows.

A standard window sends all rows of a key to one task. Here a hot key's rows are bucketed by
position range. The window is evaluated within each bucket, then combined with values from the
preceding and following buckets using a summary with one row per bucket.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from blotter.operators.skew import (
    HotKeys,
    Transform,
    shuffle_partitions,
    sample_for_hot_keys,
)
from blotter.storage.scratch import materialize


@dataclass(frozen=True)
class Timeline:
    """Window columns partitioned by `keys` and ordered by `position`.

    The keys and the numeric position must be non-null. Each mapping is from output column to
    source column: `sum_before` sums the preceding rows (0 if none), `last_before` takes their last
    non-null value, and `next_after` takes the next row's value.
    """

    keys: Sequence[str]
    position: Column
    sum_before: Mapping[str, str] = field(default_factory=dict)
    last_before: Mapping[str, str] = field(default_factory=dict)
    next_after: Mapping[str, str] = field(default_factory=dict)

    def scan(self, df: DataFrame, reduce_fn: Transform) -> DataFrame:
        """Reduce `df` to one row per key and position with `reduce_fn` and add the window columns.

        For keys that are not hot, both steps share one shuffle.
        """

        def scan_regular_keys(regular_df: DataFrame) -> DataFrame:
            key_window = Window.partitionBy(*self.keys).orderBy(self.position)
            return self._over(
                reduce_fn(regular_df.repartition(*self.keys)), key_window, self._sources
            )

        hot_keys = HotKeys(df, self.keys)
        return hot_keys.route(
            scan_regular_keys, lambda hot_df: self.scan_in_slices(reduce_fn(hot_df))
        )

    def scan_in_slices(self, df: DataFrame) -> DataFrame:
        """Add the window columns for a few hot keys. Positions must be unique within each key."""
        bucketed_df = _with_range_bucket(
            materialize(df.withColumn("_position", self.position), "hot-rows")
        )
        bucket_key = [*self.keys, "_slice"]
        summaries_df = bucketed_df.groupBy(*bucket_key).agg(
            *(F.sum(column).alias(name) for name, column in self.sum_before.items()),
            *(
                _last_value(column).alias(name)
                for name, column in self.last_before.items()
            ),
            *(
                _first_value(column).alias(name)
                for name, column in self.next_after.items()
            ),
        )
        cross_bucket_window = Window.partitionBy(*self.keys).orderBy("_slice")
        cross_bucket_df = self._over(
            summaries_df, cross_bucket_window, {name: name for name in self._sources}
        )
        in_bucket_window = Window.partitionBy(*bucket_key).orderBy("_position")
        in_bucket_df = self._over(bucketed_df, in_bucket_window, self._sources)

        def combine_results(name: str) -> Column:
            in_bucket = col(name)
            cross_bucket = col("_beyond")[name]
            return (
                in_bucket + cross_bucket
                if name in self.sum_before
                else coalesce(in_bucket, cross_bucket)
            )

        return (
            in_bucket_df.join(
                cross_bucket_df.select(*bucket_key, struct("*").alias("_beyond")),
                bucket_key,
            )
            .withColumns({name: combine_results(name) for name in self._sources})
            .drop("_position", "_slice", "_beyond")
        )

    @property
    def _sources(self) -> dict[str, str]:
        return {**self.sum_before, **self.last_before, **self.next_after}

    def _over(
        self, df: DataFrame, window: WindowSpec, source_cols: Mapping[str, str]
    ) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: zeroifnull(F.sum(source_cols[name]).over(preceding_window))
                for name in self.sum_before
            }
            | {
                name: last(source_cols[name], True).over(preceding_window)
                for name in self.last_before
            }
            | {name: lead(source_cols[name]).over(window) for name in self.next_after}
        )


def _first_value(column: str) -> Column:
    return min_by(column, "_position")


def _last_value(column: str) -> Column:
    return max_by(column, when(col(column).isNotNull(), col("_position")))


def _with_range_bucket(df: DataFrame) -> DataFrame:
    """Add `_slice`, which buckets positions into ranges with roughly equal row counts."""
    n_buckets = max(shuffle_partitions(df.sparkSession), 2)
    probabilities = [index / n_buckets for index in range(1, n_buckets)]
    quantiles = sample_for_hot_keys(df).approxQuantile(
        "_position", probabilities, 0.1 / n_buckets
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    return Bucketizer(
        splits=splits, inputCol="_position", outputCol="_slice"
    ).transform(df)
