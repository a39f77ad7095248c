"""Resumable, chunked merging of the feed into the raw table.

A stream casts incoming records and stages them once, partitioned by delivery day. Each day's new
parts form one chunk. Each chunk's commit to the raw table also records how many of that day's parts
have been merged.
"""

import logging
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from blotter.operators.skew import salted_join
from blotter.plans.loading.merging import (
    CHANGE_ID_MERGE_RULE,
    merge,
    isolate_keys,
    get_unrelated_parts,
)
from blotter.plans.loading.raw_table import copy_raw_table, read_stored_records
from blotter.sources.dataset import stream_changes
from blotter.storage.scratch import (
    new_folder_path,
    materialize_with_count,
    scratch_scope,
)
from blotter.storage.table import Snapshot, Table, split_of
from blotter.streaming.batches import MicroBatch, StreamWorkspace
from blotter.streaming.ingest import hash_identity, record_identity

log = logging.getLogger(__name__)

DELIVERIES = "deliveries"


def merge_chunks(
    changes: DataFrame,
    table: Table,
    home: StreamWorkspace,
    max_chunks: int | None = None,
) -> int:
    """Merge a stream of typed changes into the raw table, and return the number of chunks merged.

    Records with the same `batch_date` form a chunk. Chunks are merged oldest first, one commit
    each. If an already merged day is fully or partially redelivered, only records new to that day
    are merged; otherwise, records without a case number would be inserted again on every
    redelivery.

    If `max_chunks` is set, the load stops after that many and the next call resumes from there.
    """
    deliveries_table, n_merged = home.table(DELIVERIES), 0

    def merge_pending() -> None:
        nonlocal n_merged
        if staged := deliveries_table.snapshot():
            remaining_limit = None if max_chunks is None else max_chunks - n_merged
            n_merged += _merge_days(staged, table, remaining_limit)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(deliveries_table, batch.rows, split_by=unix_date("batch_date"))
        if home.every:
            merge_pending()

    # Stage the entire backlog before merging, since its files may arrive out of order.
    home.for_each_batch(changes, process_batch, stored=False).awaitTermination()
    merge_pending()
    return n_merged


def _merge_days(staged: Snapshot, table: Table, max_chunks: int | None) -> int:
    parts_by_day = defaultdict(list)
    offsets = table.current().progress
    for part in sorted(staged.parts, key=split_of):
        parts_by_day[f"parts of day {split_of(part)}"].append(part)
    pending = {
        day: new_parts
        for day, parts in parts_by_day.items()
        if (new_parts := parts[offsets.get(day, 0) :])
    }
    log.info("%d of %d chunks are still to be merged", len(pending), len(parts_by_day))
    if not pending:
        return 0

    # Identify the backlog by its last staged part, since any later part may contain other cases.
    backlog_id = staged.parts[-1]
    if len(pending) > 2 and get_unrelated_parts(table, backlog_id) is None:
        # Isolate the backlog's keys once, so its chunks need not read or rewrite unrelated cases.
        backlog_df = staged.read(part for parts in pending.values() for part in parts)
        with scratch_scope():
            isolate_keys(table, backlog_df.select(CHANGE_ID_MERGE_RULE.key), backlog_id)
    unrelated_parts = get_unrelated_parts(table, backlog_id) or []

    n_merged = 0
    for day, parts in pending.items():
        if n_merged == max_chunks:
            break
        merged_parts = [part for part in parts_by_day[day] if part not in parts]
        progress = {day: len(parts_by_day[day])}
        with scratch_scope():
            n_merged += _merge_chunk(
                staged, parts, merged_parts, table, unrelated_parts, progress
            )
    return n_merged


def _merge_chunk(
    staged: Snapshot,
    parts: list[str],
    merged_parts: list[str],
    table: Table,
    unrelated_parts: list[str],
    progress: dict,
) -> bool:
    """Merge the records in `parts` but not in `merged_parts`. Return whether there were any."""
    chunk_df = staged.read(parts).drop("batch_date")
    if merged_parts:
        digest = hash_identity(record_identity()).alias("digest")
        merged_digests_df = staged.read(merged_parts).select(digest).distinct()
        new_df = salted_join(
            chunk_df.select("*", digest), merged_digests_df, ["digest"], "left_anti"
        )
        chunk_df, n_new = materialize_with_count(new_df.drop("digest"), "chunk")
        if not n_new:
            base = table.current()
            table.commit(base, base.schema, base.parts, progress)
            return False
    merge(
        table,
        chunk_df,
        CHANGE_ID_MERGE_RULE,
        unrelated=unrelated_parts,
        progress=progress,
    )
    return True


def resumable_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change stream into a raw table copy, stopping after one chunk and then resuming."""
    table = copy_raw_table(spark, data_dir)
    home = StreamWorkspace(spark, new_folder_path(spark, "chunks"))
    changes = stream_changes(spark, data_dir)
    merge_chunks(changes, table, home, max_chunks=1)
    merge_chunks(changes, table, home)
    return read_stored_records(table)
