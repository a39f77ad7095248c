"""Tests for table snapshots, catalog registration, and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from blotter.operators.bounded import collect_at_most
from blotter.session import run_concurrently
from blotter.storage import catalog, files, keyed
from blotter.storage.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
    get_shared_folder,
)
from blotter.storage.table import Table, split_of
from tests.support import assert_same_rows, make_df_from_tuples


def test_unwritten_table_is_missing_rather_than_empty(table):
    assert table.snapshot() is None and table.progress("run") is None
    assert table.read_or_empty("id long").collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_old_snapshots_stay_readable_and_progress_carries_over(spark, table):
    first = table.replace(spark.range(3), {"run": "monday"})
    second = table.append(spark.range(3, 5), {"batch": 0})
    table.replace(table.read().filter("id > 1"))
    assert [
        snapshot.read().count() for snapshot in (first, second, table.current())
    ] == [3, 5, 3]
    assert table.current().progress == {"run": "monday", "batch": 0}


def test_current_snapshot_lookup_does_not_list_full_history(spark, table, monkeypatch):
    monkeypatch.setattr("blotter.storage.table._SNAPSHOTS_PER_FOLDER", 6)
    snapshot = table.replace(spark.range(3))
    for batch_id in range(42):
        snapshot = table.commit(
            snapshot, snapshot.schema, snapshot.parts, {"batch": batch_id}
        )
        assert table.current() == snapshot

    listed_names = []
    original_names_in = files.names_in

    def spy_names_in(*args) -> list[str]:
        listed_names.extend(names := original_names_in(*args))
        return names

    monkeypatch.setattr(files, "names_in", spy_names_in)
    assert table.progress("batch") == 41 and len(listed_names) < 20
    assert table.unused_paths(n_kept=50) == []


def test_failed_write_commits_nothing(spark, table):
    before = table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert table.current() == before and table.read().count() == 3


def test_commit_rejects_stale_base_snapshot(spark, table):
    base = table.replace(spark.range(1))
    table.append(spark.range(1))
    with pytest.raises(FileExistsError):
        table.commit(base, base.schema, [])
    assert table.read().count() == 2


def test_split_by_writes_one_partition_value_per_part(spark, table):
    df = make_df_from_tuples(spark, "year int", (2020,), (-1,), (None,), (2020,))
    snapshot = table.replace(df, split_by="year")
    assert_same_rows(snapshot.read(), df)
    for part in snapshot.parts:
        assert {row.year for row in snapshot.read([part]).collect()} == {split_of(part)}


def test_table_path_is_not_parsed_as_glob_or_uri(spark, tmp_path):
    table = Table(spark, str(tmp_path / "it's [a] {50%} *folder"))
    table.replace(spark.range(4))
    snapshot = table.append(spark.range(2))
    assert (
        snapshot.read().count()
        == spark.sql(catalog.build_snapshot_query(snapshot)).count()
        == 6
    )
    assert snapshot.parts_without([]) == sorted(snapshot.parts)


def test_shallow_clone_shares_source_files_without_modifying_them(
    spark, table, tmp_path
):
    source_path = str(tmp_path / "original.parquet")
    spark.range(4).write.parquet(source_path)
    assert table.start_from(source_path, spark.range(4).schema).parts == [
        f"file://{source_path}/"
    ]
    table.append(spark.range(1))
    assert (table.read().count(), spark.read.parquet(source_path).count()) == (5, 4)


def test_shallow_clone_rejects_partitioned_source(spark, table, tmp_path):
    df = spark.range(2).withColumn("year", lit(2020))
    source_path = str(tmp_path / "original")
    df.write.partitionBy("year").parquet(source_path)
    with pytest.raises(ValueError, match="partitioned"):
        table.start_from(source_path, df.schema)


def test_snapshot_query_excludes_removed_files(spark, table):
    base = table.replace(spark.range(8, numPartitions=4))
    removed_files = base.files_of(base.read_tagged().filter("id = 7"))
    snapshot = table.commit(base, base.schema, base.parts_without(removed_files))
    assert_same_rows(spark.sql(catalog.build_snapshot_query(snapshot)), spark.range(6))


def test_paths_referenced_only_by_expired_snapshots_are_unused(spark, table):
    (replaced_part,) = table.replace(spark.range(1)).parts
    base = table.replace(spark.range(8, numPartitions=4))
    removed_files = base.files_of(base.read_tagged().filter("id = 7"))
    table.commit(base, base.schema, base.parts_without(removed_files))
    assert table.unused_paths() == sorted([replaced_part.rstrip("/"), *removed_files])
    assert (
        table.unused_paths(2) == [replaced_part.rstrip("/")]
        and table.unused_paths(3) == []
    )


def test_keyed_table_compaction_does_not_rewrite_large_part(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_PARTS", 3)
    for value, n_keys in enumerate([100, 3, 1, 2, 1, 1]):
        keyed.upsert_rows(
            table, spark.range(n_keys).withColumn("value", lit(value)), ["id"], {}
        )
        assert table.progress("sizes")[0] == 100 and len(table.current().parts) <= 3
    expected = [(0, 5), (1, 3), (2, 1), *((key, 0) for key in range(3, 100))]
    assert_same_rows(keyed.read_current_rows(table), expected)


def test_register_table_updates_entry_but_rejects_different_columns(spark, table):
    for n_rows in (2, 3):
        catalog.register_table(
            table.replace(spark.range(n_rows)), "numbers", "Some numbers"
        )
        assert spark.table("numbers").count() == n_rows
    with pytest.raises(ValueError, match="other columns"):
        catalog.register_table(
            table.replace(spark.range(1).toDF("other")), "numbers", ""
        )


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(2), "numbers")
    with scratch_scope():
        ((inner_df, n_rows),) = run_concurrently(
            spark, lambda: materialize_with_count(outer_df, "numbers")
        )
        scratch_file = Path(urlsplit(inner_df.inputFiles()[0]).path)
        assert n_rows == 2 and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists() and outer_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_at_most(spark.range(4), 3, "numbers")


def test_run_concurrently_waits_for_all_actions_before_raising(spark, table):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: table.replace(spark.range(1)))
    assert table.read().count() == 1
