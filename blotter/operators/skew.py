"""Hot key detection and salted joins for skewed data.

Placeholder case numbers, null keys and the busiest block can each account for much of a table.
Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. That excludes the most common join here: rows joined to an aggregate on the same key.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from blotter.session import run_concurrently

# Session config: a key with more rows than this threshold is spread across multiple tasks.
HOT_KEY_ROWS = "spark.blotter.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Only the most frequent keys are treated as hot. Any other key has under 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_OF_HOT_KEY = 50

Transform = Callable[[DataFrame], DataFrame]


class HotKeys:
    """The skewed values of a set of key columns. They affect partitioning only, never results.

    Hot keys are detected lazily, in a single pass over the key columns.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.rows = df
        self.keys = list(keys)

    @cached_property
    def hashes(self) -> list[int]:
        threshold = _hot_key_rows(self.rows.sparkSession)
        top_keys_df = (
            sample_for_hot_keys(self.rows.select(*self.keys))
            .groupBy(xxhash64(*self.keys).alias("key_hash"))
            .count()
            .filter(col("count") >= min(threshold, _SAMPLED_ROWS_OF_HOT_KEY))
            .orderBy(desc("count"))
            .limit(_MAX_HOT_KEYS)
        )
        return [row.key_hash for row in top_keys_df.collect()]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        return xxhash64(*self.keys).isin(self.hashes)

    def route(self, regular_fn: Transform, hot_fn: Transform) -> DataFrame:
        """Apply the costlier `hot_fn` to hot keys and `regular_fn` to the rest, then union them."""
        if not self:
            return regular_fn(self.rows)
        is_hot = self.matches()
        return regular_fn(self.rows.filter(~is_hot)).unionByName(
            hot_fn(self.rows.filter(is_hot))
        )


def find_hot_keys(*dfs: DataFrame, keys: Sequence[str]) -> list[HotKeys]:
    """Detect the `HotKeys` of multiple DataFrames concurrently."""
    results = [HotKeys(df, keys) for df in dfs]
    run_concurrently(
        dfs[0].sparkSession, *(partial(bool, hot_keys) for hot_keys in results)
    )
    return results


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def sample_for_hot_keys(df: DataFrame) -> DataFrame:
    """Sample just enough rows to detect every hot key."""
    fraction = _SAMPLED_ROWS_OF_HOT_KEY / _hot_key_rows(df.sparkSession)
    return df.sample(fraction=min(fraction, 1.0), seed=0)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str] | HotKeys, how: str = "inner"
) -> DataFrame:
    """Equi-join a possibly skewed `df` to a `lookup_df` with few rows per key.

    `on` names the join keys; pass `HotKeys` to reuse hot key detection across joins. Spark still
    decides whether to broadcast the lookup or to filter `df` by its keys. In a shuffle join, a hot
    key's rows stay as distributed as in the input, and its lookup rows are replicated for each
    salt. The salt comes from the input partition ID, so it is deterministic across task retries
    and also distributes exact duplicate rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup rows")
    hot_keys = on if isinstance(on, HotKeys) else HotKeys(df, on)
    if not hot_keys:
        return df.join(lookup_df, hot_keys.keys, how)

    # Align the join key types, since equal values of different types would hash differently.
    key_fields = zip(hot_keys.keys, df.select(*hot_keys.keys).schema)
    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(field.dataType) for key, field in key_fields}
    )
    n_salts = shuffle_partitions(df.sparkSession)
    salt = when(hot_keys.matches(), spark_partition_id() % n_salts).otherwise(0)
    max_salt = when(hot_keys.matches(), n_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    salted_df = df.withColumn("_salt", salt)
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        # With broadcast disabled the join always shuffles, so pin the partition count: similar
        # rows compress so well that AQE would coalesce too many of them into one task.
        salted_df = salted_df.repartition(n_salts, *hot_keys.keys, "_salt")
    return salted_df.join(replicated_df, [*hot_keys.keys, "_salt"], how).drop("_salt")


def semi_join_on_keys(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `large_df` whose key appears in `small_df`. Both may be skewed."""
    return salted_join(large_df, small_df.select(*keys).distinct(), keys, "left_semi")
