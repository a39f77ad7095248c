"""Version-based upsert implemented as DataFrame transforms.

| Batch record's key                      | Action                                               |
| --------------------------------------- | ---------------------------------------------------- |
| null or not in target                   | insert, including duplicates                         |
| in target with a strictly older version | update those rows if the record ranks first for key  |
| in target otherwise                     | ignore; a null version is neither older nor newer    |

Nothing is deleted or deduplicated. Columns missing from the batch keep their values on update
and are null on insert.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from blotter.operators.ranking import max_row_per_key
from blotter.operators.skew import HotKeys, find_hot_keys, salted_join
from blotter.storage.scratch import materialize

NEWER = "_newer"
N_OUTDATED = "_n_outdated"
IS_INSERT = "_is_insert"


@dataclass(frozen=True)
class MergeRule:
    """Defines how batch records are matched to target rows and ranked within a key.

    Records with the same key are ordered by `version`, then any `tie_breakers` present in the
    batch, then `arrival`. Arrival columns only track ingestion order and are not persisted.
    """

    key: str = "case_number"
    version: str = "updated_on"
    tie_breakers: tuple[str, ...] = ("id",)
    arrival: tuple[str, ...] = ()

    def precedence(self, batch_df: DataFrame) -> list[str]:
        available_tie_breakers = [
            name for name in self.tie_breakers if name in batch_df.columns
        ]
        return [self.version, *available_tie_breakers, *self.arrival]


def validate_merge_schema(
    target_df: DataFrame, batch_df: DataFrame, rule: MergeRule
) -> None:
    """Raise ValueError if the batch lacks required columns or does not fit the target schema."""
    missing_cols = {rule.key, rule.version, *rule.arrival}.difference(batch_df.columns)
    if missing_cols:
        raise ValueError(f"the batch lacks the columns {sorted(missing_cols)}")
    incompatible_cols = set(batch_df.drop(*rule.arrival).dtypes).difference(
        target_df.dtypes
    )
    if incompatible_cols:
        raise ValueError(f"the table lacks the columns {sorted(incompatible_cols)}")


@dataclass(frozen=True)
class MergeResult:
    """The output of a merge, split by change type.

    `removed` holds the pre-images of updated rows. `added` holds their post-images and the
    inserted rows, which are flagged by `IS_INSERT`. Together they are enough to incrementally
    refresh a downstream table.
    """

    kept: DataFrame
    removed: DataFrame
    added: DataFrame

    def rows(self) -> DataFrame:
        """Return the full table after the merge."""
        return self.kept.unionByName(self.added.drop(IS_INSERT))


def upsert(
    target_df: DataFrame, batch_df: DataFrame, rule: MergeRule = MergeRule()
) -> MergeResult:
    """Merge `batch_df` into `target_df`. Both are read repeatedly and should be materialized."""
    validate_merge_schema(target_df, batch_df, rule)
    target_hot_keys, batch_hot_keys = find_hot_keys(
        target_df, batch_df, keys=[rule.key]
    )
    matches_df = (
        compare_versions(target_df, batch_df, rule, target_hot_keys)
        .groupBy(rule.key)
        .agg(newer_version())
    )
    return apply_matches(
        target_df,
        batch_df,
        materialize(matches_df, "matches"),
        rule,
        target_hot_keys,
        batch_hot_keys,
    )


def compare_versions(
    target_df: DataFrame, batch_df: DataFrame, rule: MergeRule, target_hot_keys: HotKeys
) -> DataFrame:
    """Return matched target rows, with `NEWER` set to the latest batch version if it is newer."""
    latest_df = batch_df.groupBy(rule.key).agg(F.max(rule.version).alias(NEWER))
    version_if_newer = when(col(NEWER) > col(rule.version), col(NEWER))
    return salted_join(target_df, latest_df, target_hot_keys).withColumn(
        NEWER, version_if_newer
    )


def newer_version() -> Column:
    """Return the aggregate expression that reduces `compare_versions` output to one row per key."""
    return F.max(NEWER).alias(NEWER)


def apply_matches(
    target_df: DataFrame,
    batch_df: DataFrame,
    matches_df: DataFrame,
    rule: MergeRule,
    target_hot_keys: HotKeys,
    batch_hot_keys: HotKeys,
) -> MergeResult:
    """Apply a merge, given each matched key and its `NEWER` version, if any.

    The narrow `matches_df` alone determines which rows are unchanged, so they need no shuffle join
    with the batch. `target_df` may omit rows that are not updated.

    A batch with all target columns fully replaces updated rows. If `matches_df` also counts those
    rows in `N_OUTDATED`, the added rows are built without reading `target_df`, in one task per key.
    """
    key = rule.key
    version = col(rule.version)
    new_version = col(NEWER)
    schema = target_df.schema.toNullable()
    joined_df = salted_join(
        target_df, matches_df.filter(new_version.isNotNull()), target_hot_keys, "left"
    )
    is_outdated = (version < new_version).eqNullSafe(True)
    unchanged_df = joined_df.filter(~is_outdated).to(schema)
    removed_df = joined_df.filter(is_outdated).to(schema)

    candidates_df = (
        salted_join(batch_df, matches_df, batch_hot_keys)
        .filter(version == new_version)
        .drop(NEWER)
    )
    latest_df = max_row_per_key(candidates_df, [key], rule.precedence(batch_df))
    target_only_cols = [name for name in schema.names if name not in batch_df.columns]
    if N_OUTDATED in matches_df.columns and not target_only_cols:
        updated_df = latest_df.withColumn(
            "_copy", explode(sequence(lit(1), N_OUTDATED))
        )
    else:
        updated_df = salted_join(
            removed_df.select(key, *target_only_cols), latest_df, target_hot_keys
        )
    inserted_df = salted_join(batch_df, matches_df, batch_hot_keys, "left_anti")
    added_df = updated_df.withColumn(IS_INSERT, lit(False)).unionByName(
        inserted_df.withColumn(IS_INSERT, lit(True)), allowMissingColumns=True
    )
    return MergeResult(
        unchanged_df, removed_df, added_df.select(*schema.names, IS_INSERT)
    )


def outcomes(target_df: DataFrame, batch_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the action a merge would take for each batch record, identified by arrival columns.

    Adds `outcome`, `stored_rows` (the target row count for its key) and `rows_overwritten`.
    """
    key = rule.key
    version = col(rule.version)
    precedence = rule.precedence(batch_df)
    records_df = batch_df.select(key, *precedence)
    latest_df = records_df.groupBy(key).agg(F.max(struct(*precedence)).alias("_best"))
    key_stats_df = (
        salted_join(target_df.select(key, rule.version), latest_df, [key])
        .groupBy(key, "_best")
        .agg(
            count("*").alias("_stored"),
            F.min(version).alias("_earliest"),
            count_if(version < col("_best")[rule.version]).alias("_older"),
        )
    )
    is_newer = version > col("_earliest")
    is_update = is_newer & (struct(*precedence) == col("_best"))
    outcome = (
        when(col(key).isNull(), "insert_null_key")
        .when(col("_stored").isNull(), "insert")
        .when(is_update, "update")
        .when(is_newer, "superseded")
        .otherwise("ignored")
    )
    return salted_join(records_df, key_stats_df, [key], "left").select(
        *rule.arrival,
        key,
        outcome.alias("outcome"),
        coalesce("_stored", lit(0)).alias("stored_rows"),
        when(is_update, col("_older")).otherwise(0).alias("rows_overwritten"),
    )


def conflicts(target_df: DataFrame, batch_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Find keys where two or more batch records are newer than the same target row.

    Comparing each target row with the second-latest batch record for its key avoids a many-to-many
    join. Returns the key, `conflicted_rows`, `newer_records` and `latest_update`.
    """
    key, version = rule.key, col(rule.version)
    records_df = batch_df.select(key, rule.version).dropna()
    version_rank = row_number().over(Window.partitionBy(key).orderBy(version.desc()))
    second_latest_df = (
        records_df.withColumn("_place", version_rank)
        .filter(col("_place") == 2)
        .select(key, version.alias("_runner_up"))
    )
    conflicts_df = (
        salted_join(target_df.select(key, rule.version), second_latest_df, [key])
        .filter(version < col("_runner_up"))
        .groupBy(key)
        .agg(count("*").alias("conflicted_rows"), F.min(version).alias("_earliest"))
    )
    return (
        salted_join(records_df, conflicts_df, [key])
        .filter(version > col("_earliest"))
        .groupBy(key, "conflicted_rows")
        .agg(count("*").alias("newer_records"), F.max(version).alias("latest_update"))
    )
