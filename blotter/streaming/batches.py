"""Exactly-once micro-batch writes from a stream to tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.session import is_local
from blotter.storage.keyed import read_current_rows, upsert_rows
from blotter.storage.scratch import materialize, scratch_scope
from blotter.storage.table import PartitionSpec, Table

# Without a watermark, state outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamWorkspace:
    """The directory holding a streaming job's checkpoint and tables.

    `every` is the trigger interval, such as "5 minutes". Without it, the job processes all
    available data and stops.
    """

    spark: SparkSession
    folder: str
    every: str | None = None

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the current rows of the named table."""
        return read_current_rows(self.table(name))

    def append_to(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Start a query that appends a stream to the named table."""
        return self._write_to(self.table(name), stream_df, MicroBatch.append, "append")

    def update_in(
        self, name: str, aggregate_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Start a query that upserts a streaming aggregate into the named table."""
        write_fn = partial(MicroBatch.replace_keys, keys=keys)
        return self._write_to(self.table(name), aggregate_df, write_fn, "update")

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[MicroBatch], None],
        stored: bool = True,
    ) -> StreamingQuery:
        """Start calling `batch_fn` on each micro-batch, materialized for reuse if `stored`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                batch_fn(
                    MicroBatch(
                        materialize(batch_df, "micro-batch") if stored else batch_df,
                        batch_id,
                    )
                )

        return self._start(stream_df.writeStream.foreachBatch(process_batch))

    def _write_to(
        self,
        table: Table,
        stream_df: DataFrame,
        write_fn: Callable[..., None],
        output_mode: str,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(batch_df, batch_id)
            if batch.is_in(table):
                # Stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_fn(batch, table, batch_df)

        return self._start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        settings = dict(_STATE_SETTINGS)
        if is_local(self.spark):
            # State store partitions are never coalesced; locally, the overhead of 200 dominates.
            settings["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        unset_keys = [key for key in settings if self.spark.conf.get(key, None) is None]
        # A query copies the session config on start, so the config can be restored immediately.
        try:
            for key in unset_keys:
                self.spark.conf.set(key, settings[key])
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes: each commits the batch ID and skips tables that have it.

    A job with several tables must first write those that depend on another table's previous state.
    After a crash between two writes, the remaining writes then see the same inputs on retry.
    """

    rows: DataFrame
    number: int

    def is_in(self, table: Table) -> bool:
        last_batch_id = table.progress("batch")
        if last_batch_id is not None and last_batch_id > self.number:
            raise RuntimeError(
                f"{table.folder} is ahead of the checkpoint; was that replaced?"
            )
        return last_batch_id == self.number

    def append(
        self, table: Table, df: DataFrame, split_by: PartitionSpec = None
    ) -> None:
        if not self.is_in(table):
            table.append(df, {"batch": self.number}, split_by)

    def replace(self, table: Table, df: DataFrame) -> None:
        if not self.is_in(table):
            table.replace(df, {"batch": self.number})

    def replace_keys(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` by `keys`, so that `StreamWorkspace.read` returns its rows as current."""
        if not self.is_in(table):
            upsert_rows(table, df, keys, {"batch": self.number})
