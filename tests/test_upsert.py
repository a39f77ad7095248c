"""Tests for upserts into DataFrames and stored tables, where newer versions replace older ones."""

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from blotter.operators.upsert import IS_INSERT, MergeRule, upsert
from blotter.plans.loading import merging
from blotter.plans.loading.merging import (
    MergeConflict,
    MergeCounts,
    merge,
    isolate_keys,
)
from tests.support import assert_same_rows, make_df_from_tuples, count_input_rows

MERGE_RULE = MergeRule(key="key", version="version", tie_breakers=())
SCHEMA = "key string, version int, value string"

# Maps each key to (target rows, batch rows, expected rows after the merge).
MERGE_SCENARIOS = {
    "newer": ([(1, "old")], [(2, "new")], [(2, "new")]),
    "equal": ([(2, "old")], [(2, "new")], [(2, "old")]),
    "older": ([(3, "old")], [(2, "new")], [(3, "old")]),
    "only stored": ([(1, "old")], [], [(1, "old")]),
    "new, without a version": ([], [(None, "new")], [(None, "new")]),
    "new twice": ([], [(1, "x"), (2, "y")], [(1, "x"), (2, "y")]),
    "value cleared": ([(1, "old")], [(2, None)], [(2, None)]),
    "no stored version": ([(None, "old")], [(2, "new")], [(None, "old")]),
    "no sent version": ([(1, "old")], [(None, "new")], [(1, "old")]),
    "stored twice": ([(1, "x"), (3, "y")], [(2, "new")], [(2, "new"), (3, "y")]),
    "exact repeats": ([(1, "x"), (1, "x")], [(2, "y"), (2, "y")], [(2, "y"), (2, "y")]),
    "two newer": ([(1, "old")], [(3, "x"), (2, "y")], [(3, "x")]),
    None: ([(1, "old")], [(2, "new")], [(1, "old"), (2, "new")]),
}
STORED, BATCH, EXPECTED = (
    [(key, *row) for key, scenario in MERGE_SCENARIOS.items() for row in scenario[i]]
    for i in range(3)
)


@pytest.fixture
def keyed(spark):
    return lambda *rows: make_df_from_tuples(spark, SCHEMA, *rows)


def test_upsert_handles_all_merge_scenarios(keyed, any_size):
    result = upsert(keyed(*STORED), keyed(*BATCH), MERGE_RULE)
    assert_same_rows(result.rows(), EXPECTED)
    assert_same_rows(result.kept.union(result.removed), STORED)
    assert result.added.filter(~col(IS_INSERT)).count() == result.removed.count() == 6


def test_table_merge_matches_upsert_and_counts_ignored_rows_as_processed(
    table, keyed, any_size
):
    before = table.replace(keyed(*STORED))
    counts = merge(table, keyed(*BATCH), MERGE_RULE)
    assert counts == MergeCounts(
        rows_processed=len(BATCH), rows_inserted=4, rows_updated=6
    )
    assert_same_rows(table.read(), EXPECTED)
    assert_same_rows(before.read(), STORED)


def test_replayed_batch_inserts_only_null_key_rows(keyed):
    result = upsert(keyed(*EXPECTED), keyed(*BATCH), MERGE_RULE)
    assert_same_rows(result.added.filter(IS_INSERT).drop(IS_INSERT), [(None, 2, "new")])
    assert_same_rows(result.removed, [("new twice", 1, "x")])


def test_version_ties_break_by_string_id_then_arrival_order(spark):
    schema = "key string, version int, id string, value string"
    target_df = make_df_from_tuples(spark, schema, ("a", 1, "1", "old"))
    batch_rows = [("a", 2, "10", "z", 9), ("a", 2, "9", "y", 1), ("a", 2, "9", "x", 2)]
    batch_df = make_df_from_tuples(
        spark, f"{schema}, no int", *batch_rows, ("a", 2, None, "w", 10)
    )
    result = upsert(target_df, batch_df, MergeRule("key", "version", ("id",), ("no",)))
    assert_same_rows(result.rows(), [("a", 2, "9", "x")])


def test_columns_missing_from_batch_are_preserved_on_update_and_null_on_insert(
    spark, keyed
):
    batch_df = make_df_from_tuples(spark, "key string, version int", ("a", 2), ("b", 2))
    result = upsert(keyed(("a", 1, "x"), ("a", 0, "y")), batch_df, MERGE_RULE)
    assert_same_rows(result.rows(), [("a", 2, "x"), ("a", 2, "y"), ("b", 2, None)])


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("key string, version int, extra string", "the table lacks"),
        ("key string, version string", "the table lacks"),
        ("key string, value string", "the batch lacks"),
    ],
)
def test_merge_rejects_incompatible_batch_schema(
    spark, table, keyed, columns, complaint
):
    before = table.replace(keyed(("a", 1, "x")))
    with pytest.raises(ValueError, match=complaint):
        merge(table, make_df_from_tuples(spark, columns), MERGE_RULE)
    assert table.current() == before


def test_strict_merge_rejects_conflicting_records(table, keyed):
    before = table.replace(keyed(*STORED))
    with pytest.raises(MergeConflict) as exc_info:
        merge(table, keyed(*BATCH), MERGE_RULE, strict=True)
    assert_same_rows(
        exc_info.value.conflicts, [("exact repeats", 2, 2, 2), ("two newer", 1, 2, 3)]
    )
    assert table.current() == before

    conflict_free_df = keyed(("newer", 2, "x"), ("newer", 1, "y"))
    assert merge(table, conflict_free_df, MERGE_RULE, strict=True).rows_updated == 1


def test_merge_write_failure_leaves_table_unchanged(table, keyed, stored):
    before = table.replace(keyed(*STORED))
    failing_df = stored(keyed(*BATCH)).withColumn(
        "value", raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException, match="lost"):
        merge(table, failing_df, MERGE_RULE)
    assert table.current() == before
    assert_same_rows(table.read(), STORED)


def test_task_retries_do_not_affect_rows_or_counts(table, keyed, stored, any_size):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    table.replace(keyed(*STORED))
    batch_df = stored(keyed(*BATCH).coalesce(2)).mapInArrow(
        fail_at_end_of_first_attempt, SCHEMA
    )
    assert merge(table, batch_df, MERGE_RULE) == MergeCounts(
        len(BATCH), rows_inserted=4, rows_updated=6
    )
    assert_same_rows(table.read(), EXPECTED)


def test_merge_rewrites_only_files_with_updated_rows(table, keyed):
    (unchanged_part,) = table.replace(
        keyed(("stale", 5, "x"), ("absent", 1, "x")).coalesce(1)
    ).parts
    _, affected_part = table.append(
        keyed(("a", 1, "x"), ("b", 1, "x")).coalesce(1)
    ).parts
    merge(table, keyed(("a", 2, "y"), ("stale", 4, "y")), MERGE_RULE)

    after = table.current()
    assert unchanged_part in after.parts and not any(
        path.startswith(affected_part) for path in after.files
    )
    expected = [("stale", 5, "x"), ("absent", 1, "x"), ("a", 2, "y"), ("b", 1, "x")]
    assert_same_rows(after.read(), expected)


def test_merge_rewrite_needs_only_one_extra_scan(spark, table, keyed, any_size):
    unrelated_rows = [(str(n) if n % 2 else None, 1, "old") for n in range(2000)]
    table.replace(keyed(*STORED, *unrelated_rows).coalesce(1))
    # Expect three scans: detect hot keys, compare versions, and copy the unchanged rows.
    assert (
        count_input_rows(spark, lambda: merge(table, keyed(*BATCH), MERGE_RULE))
        // len(unrelated_rows)
        == 3
    )
    assert_same_rows(table.read(), EXPECTED + unrelated_rows)


def test_hot_key_update_is_distributed_across_tasks(table, keyed, as_if_large):
    table.replace(keyed(*[("hot", 1, "old")] * 800).repartition(8))
    assert merge(table, keyed(("hot", 2, "new")), MERGE_RULE).rows_updated == 800
    assert_same_rows(table.read(), [("hot", 2, "new")] * 800)
    assert table.read().select("_metadata.file_name").distinct().count() > 1


def test_merge_of_isolated_keys_does_not_rewrite_other_rows(table, keyed, any_size):
    table.replace(keyed(*STORED).coalesce(1))
    batch_df = keyed(("newer", 2, "new"), (None, 2, "new"))
    isolate_keys(table, batch_df.select("key"))
    isolated_snapshot = table.current()
    assert_same_rows(isolated_snapshot.read(), STORED)

    merge(table, batch_df, MERGE_RULE)
    rewritten_files = set(isolated_snapshot.files) - set(table.current().files)
    assert_same_rows(isolated_snapshot.read(rewritten_files), [("newer", 1, "old")])


@pytest.mark.parametrize("field", ["VALUE", "SPLIT", "x.y"])
def test_merge_can_skip_parts_without_isolated_keys(table, keyed, field, any_size):
    column_names = ("KEY", "VERSION", field)
    table.replace(keyed(*STORED).toDF(*column_names).coalesce(1))
    isolate_keys(table, keyed(*BATCH).select("key"), "batch")
    unrelated_parts = merging.get_unrelated_parts(table, "batch")
    assert_same_rows(
        table.current().read(unrelated_parts),
        [("only stored", 1, "old"), (None, 1, "old")],
    )
    assert merging.get_unrelated_parts(table, "another batch") is None

    counts = merge(
        table, keyed(*BATCH).toDF(*column_names), MERGE_RULE, unrelated=unrelated_parts
    )
    assert counts == MergeCounts(len(BATCH), rows_inserted=4, rows_updated=6)
    assert_same_rows(table.read(), EXPECTED)
