"""Merge a batch into a stored table, rewriting only the files that contain updated rows."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from blotter.functions.text import quoted
from blotter.operators import upsert
from blotter.operators.normalize import sanitize_column_names
from blotter.operators.skew import HotKeys, find_hot_keys, salted_join
from blotter.operators.upsert import IS_INSERT, N_OUTDATED, NEWER, MergeRule
from blotter.plans.loading.raw_table import copy_raw_table, read_stored_records
from blotter.session import run_concurrently, unsorted_splits
from blotter.sources.dataset import read_changes, read_raw
from blotter.storage.catalog import WIDENED
from blotter.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregate,
)
from blotter.storage.table import FILE_TAG, SPLIT, Progress, Table, split_of

log = logging.getLogger(__name__)

# Break ties on version and id by arrival order: the last change wins.
CHANGE_ID_MERGE_RULE = MergeRule(arrival=("change_id",))

_UNRELATED_PARTS_KEY = "parts unrelated to"


class MergeConflict(RuntimeError):
    """Raised when a strict merge finds conflicting records. `conflicts` lists their keys."""

    def __init__(self, conflicts: DataFrame, n_keys: int) -> None:
        super().__init__(
            f"several newer records compete for a stored row of {n_keys} keys"
        )
        self.conflicts = conflicts


@dataclass(frozen=True)
class MergeCounts:
    """Row counts for a merge. `rows_processed` includes ignored records."""

    rows_processed: int
    rows_inserted: int
    rows_updated: int


def merge(
    table: Table,
    batch: DataFrame,
    rule: MergeRule = MergeRule(),
    *,
    strict: bool = False,
    new_columns: Sequence[str] = (),
    unrelated: Collection[str] = (),
    progress: Progress | None = None,
) -> MergeCounts:
    """Upsert a materialized batch (newer version wins) and commit it atomically with `progress`.

    With `strict`, multiple records newer than the same stored row raise `MergeConflict` and leave
    the table unchanged. `new_columns` are added to the schema as strings; any other column missing
    from the table is an error.

    `unrelated` lists table parts known to contain none of the batch's keys; they are not scanned.
    """
    base = table.current()
    if new_columns:
        new_fields = [StructField(name, StringType()) for name in new_columns]
        base = replace(base, schema=StructType([*base.schema, *new_fields]))
        progress = {**(progress or {}), WIDENED: True}
    pruned = replace(base, parts=sorted(set(base.parts).difference(unrelated)))
    target = sanitize_column_names(pruned.read_tagged(), [FILE_TAG], rule.arrival)
    batch = sanitize_column_names(batch, rule.arrival, rule.arrival)
    upsert.validate_merge_schema(target, batch, rule)
    if strict:
        conflicts, n_keys = materialize_with_count(
            upsert.conflicts(target, batch, rule), "conflicts"
        )
        if n_keys:
            raise MergeConflict(conflicts, n_keys)

    target_hot_keys, batch_hot_keys = find_hot_keys(target, batch, keys=[rule.key])
    if unrelated:
        # Force a sort-merge join: Spark underestimates this pruned scan and would broadcast it.
        target = target.hint("merge")
    # A single two-column scan of the table finds both the matched keys and the files to rewrite.
    version_matches = (
        upsert.compare_versions(target, batch, rule, target_hot_keys)
        .groupingSets([[rule.key], [FILE_TAG]], rule.key, FILE_TAG)
        .agg(upsert.newer_version(), count(NEWER).alias(N_OUTDATED))
    )
    is_outdated = col(NEWER).isNotNull()
    summary = struct(
        collect_set(when(is_outdated, col(FILE_TAG))),
        bool_or(is_outdated & col(rule.key).isNotNull() & target_hot_keys.matches()),
    )
    matches, (file_tags, overwrites_hot_key) = materialize_with_aggregate(
        version_matches, "matches", summary
    )
    if overwrites_hot_key:
        # A hot key has too many rows to generate from a count in one task, so read and join them.
        matches = matches.drop(N_OUTDATED)
    touched_files = base.files_tagged(file_tags)
    touched_rows = sanitize_column_names(base.read(touched_files), [], rule.arrival)
    merged = upsert.apply_matches(
        touched_rows,
        batch,
        matches.drop(FILE_TAG),
        rule,
        target_hot_keys,
        batch_hot_keys,
    )

    write_metrics = Observation()
    added = merged.added.observe(
        write_metrics, count("*").alias("added"), count_if(IS_INSERT).alias("inserted")
    )
    copied_parts, added_parts, rows_processed = run_concurrently(
        table.spark,
        lambda: (
            table.write(merged.kept.toDF(*base.schema.names)) if touched_files else []
        ),
        lambda: table.write(added.drop(IS_INSERT).toDF(*base.schema.names)),
        batch.count,
    )
    parts = base.parts_without(touched_files) + copied_parts + added_parts
    table.commit(base, base.schema, parts, progress)

    n_added = write_metrics.get["added"]
    n_inserted = write_metrics.get["inserted"]
    counts = MergeCounts(rows_processed, n_inserted, n_added - n_inserted)
    log.info("merged into %s: %s", table.folder, counts)
    return counts


def isolate_keys(table: Table, keys: DataFrame, name: str = "") -> None:
    """Move the rows matching `keys` into separate files without changing any data.

    Subsequent merges on those keys can then avoid reading and rewriting the other rows. The commit
    records the parts containing the other rows under `name`, for `get_unrelated_parts`.
    """
    base = table.current()
    keys = materialize(keys.distinct(), "keys")
    hot_keys = HotKeys(base.read(), keys.columns)
    matched_files = base.files_of(
        salted_join(base.read_tagged(), keys, hot_keys, "left_semi")
    )
    matched_parts, unmatched_parts = (
        _write_split_by_keys(table, base.read(matched_files), keys, hot_keys)
        if matched_files
        else ([], [])
    )
    unrelated_parts = base.parts_without(matched_files) + unmatched_parts
    table.commit(
        base,
        base.schema,
        unrelated_parts + matched_parts,
        {_UNRELATED_PARTS_KEY: {name: unrelated_parts}},
    )


def get_unrelated_parts(table: Table, name: str) -> list[str] | None:
    """Return the parts with none of the last isolated keys, or None if `name` does not match."""
    return (table.progress(_UNRELATED_PARTS_KEY) or {}).get(name)


def _write_split_by_keys(
    table: Table, df: DataFrame, keys: DataFrame, hot_keys: HotKeys
) -> list[list[str]]:
    """Write `df` split on the distinct `keys`, and return the matched and unmatched parts."""
    if SPLIT in map(str.lower, df.columns):
        # A partitioned write would overwrite the data column that shares the `SPLIT` name.
        subsets = (
            salted_join(df, keys, hot_keys, how) for how in ("left_semi", "left_anti")
        )
        return [table.write(subset.to(df.schema)) for subset in subsets]
    flagged = salted_join(df, keys.withColumn(SPLIT, lit(1)), hot_keys, "left")
    with unsorted_splits(table.spark, 2):
        parts = table.write(
            flagged.select(*map(quoted, df.columns), SPLIT), zeroifnull(SPLIT)
        )
    return [[part for part in parts if split_of(part) == flag] for flag in (1, 0)]


def upsert_newer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all feed changes, as one batch, into a copy of the raw table and return it."""
    table = copy_raw_table(spark, data_dir)
    merge(
        table, materialize(read_changes(spark, data_dir), "batch"), CHANGE_ID_MERGE_RULE
    )
    return read_stored_records(table)


def upsert_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the arrest and domestic flags of the changes, keeping all other stored values."""
    table = copy_raw_table(spark, data_dir)
    flag_updates = read_changes(spark, data_dir).select(
        "change_id", "case_number", "updated_on", "arrest", "domestic"
    )
    merge(table, materialize(flag_updates, "batch"), CHANGE_ID_MERGE_RULE)
    return read_stored_records(table)


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and report whether each change would be inserted, applied or ignored."""
    return upsert.outcomes(
        read_raw(spark, data_dir), read_changes(spark, data_dir), CHANGE_ID_MERGE_RULE
    )


def upsert_strict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict merge into a copy of the raw table and return the conflicting cases."""
    table = copy_raw_table(spark, data_dir)
    batch = read_changes(spark, data_dir)
    try:
        merge(table, batch, CHANGE_ID_MERGE_RULE, strict=True)
    except MergeConflict as exc:
        log.warning("%s is unchanged: %s", table.folder, exc)
        return exc.conflicts
    return upsert.conflicts(read_raw(spark, data_dir), batch, CHANGE_ID_MERGE_RULE)
