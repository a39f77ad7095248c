"""Assign global row numbers in a given sort order without a single-partition window."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.operators.skew import shuffle_partitions
from blotter.storage.scratch import materialize_with_count

OFFSET = "row_offset"

_FILE_POSITION_COLUMNS = ("_file", "_index")

# The lower bits of `monotonically_increasing_id` hold the row number within a partition.
_IDS_PER_PARTITION = 1 << 33


class RowNumbering:
    """Assign consecutive zero-based offsets to Parquet rows in ascending order, nulls last.

    Only the sort keys are sorted to compute the offsets. File position breaks ties in `order_by`,
    so a long run of equal values can still be split across tasks.
    """

    def __init__(self, df: DataFrame, order_by: Sequence[str]) -> None:
        self._order = list(order_by)
        self._key = [*order_by, *_FILE_POSITION_COLUMNS]
        self._rows = df.select(
            "*",
            xxhash64("_metadata.file_path").alias("_file"),
            col("_metadata.row_index").alias("_index"),
        )
        keys_df = self._rows.select(*self._key).repartitionByRange(
            *_ascending(self._key)
        )
        sorted_keys_df = keys_df.sortWithinPartitions(
            *_ascending(self._key)
        ).withColumns({"_range": spark_partition_id(), "_serial": _serial()})
        # Materialize because range boundaries are sampled and could change on recomputation.
        self._ranged, self.n_rows = materialize_with_count(sorted_keys_df, "numbered")

    def offsets(self) -> DataFrame:
        """Return each row's `OFFSET` and its `order_by` columns."""
        return self._numbered_keys().drop(*_FILE_POSITION_COLUMNS)

    def in_blocks(self, block_size: int) -> DataFrame:
        """Return full rows with `OFFSET`, keeping each block of `block_size` rows in one partition.

        The partition boundary keys are already known, so this takes a single shuffle.
        """
        n_blocks = max(math.ceil(self.n_rows / block_size), 1)
        blocks_per_task = math.ceil(
            n_blocks / shuffle_partitions(self._rows.sparkSession)
        )
        n_tasks = math.ceil(n_blocks / blocks_per_task)
        rows_per_task = blocks_per_task * block_size

        # Structs compare nulls first, so precede each field with an is-null flag to put them last.
        sort_key = struct(
            *(part for name in self._key for part in (isnull(name), name))
        )
        boundary_df = self._numbered_keys().filter(col(OFFSET) % rows_per_task == 0)
        boundaries = boundary_df.agg(sort_array(collect_list(sort_key))).scalar()

        # Binary search over `boundaries`, which has at most one entry per shuffle partition.
        assigned_df = self._rows.withColumns({"_place": sort_key, "_task": lit(0)})
        for bit in reversed(range((n_tasks - 1).bit_length())):
            task_id = col("_task")
            candidate_id = col("_task") + (1 << bit)
            reaches_boundary = get(boundaries, candidate_id) <= col("_place")
            assigned_df = assigned_df.withColumn(
                "_task", when(reaches_boundary, candidate_id).otherwise(task_id)
            )
        return (
            assigned_df.drop("_place", *_FILE_POSITION_COLUMNS)
            .repartitionById(n_tasks, "_task")
            .sortWithinPartitions(*_ascending(self._order))
            .withColumn(OFFSET, col("_task").cast("long") * rows_per_task + _serial())
            .drop("_task")
        )

    def _numbered_keys(self) -> DataFrame:
        preceding_window = Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding_count = zeroifnull(F.sum("count").over(preceding_window))
        # One row per shuffle partition, regardless of table size.
        partition_offsets_df = (
            self._ranged.groupBy("_range").count().withColumn("_shift", preceding_count)
        )
        offset = (col("_shift") + col("_serial")).alias(OFFSET)
        return self._ranged.join(broadcast(partition_offsets_df), "_range").select(
            offset, *self._key
        )


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in columns]


def _serial() -> Column:
    return monotonically_increasing_id() % _IDS_PER_PARTITION
