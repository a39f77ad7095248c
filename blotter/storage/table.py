"""A Parquet table with atomic, snapshot-based commits.

Plain Parquet cannot be merged into or overwritten while it is being read. Spark therefore writes to
a new directory under `data/`, which becomes visible when a numbered manifest of the table's parts
is committed under `_snapshots/`. A part is either a whole directory or a file retained from one
that a merge partially rewrote. A failed write leaves the previous snapshot current. Nothing is ever
deleted; `unused_paths` lists what can be cleaned up. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.types import StructType

from blotter.storage import files

FILE_TAG, SPLIT = "_file_tag", "split"

# Later manifests are grouped into subdirectories, so finding the latest avoids a full listing.
_SNAPSHOTS_PER_FOLDER = 200

PartitionSpec = Column | str | None

# Progress metadata that a job commits atomically with its data, for crash recovery.
Progress = Mapping[str, Any]


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of a table, which remains readable after later commits.

    Directory paths in `parts` end with a slash.
    """

    spark: SparkSession
    number: int
    schema: StructType
    parts: list[str]
    progress: Progress

    def read(self, paths: Iterable[str] | None = None) -> DataFrame:
        """Read the whole snapshot, or only the directories or files in `paths`."""
        return files.read_parquet(
            self.spark, self.schema, *(self.parts if paths is None else paths)
        )

    def read_tagged(self) -> DataFrame:
        """Read all rows with a source path hash in `FILE_TAG`, cheaper to shuffle than the path."""
        # Files from a partitioned write differ only in their directory name.
        tag_expr = "crc32(substring_index(_metadata.file_path, '/', -2))"
        return self.read().selectExpr("*", f"{tag_expr} AS {FILE_TAG}")

    @cached_property
    def _tags(self) -> dict[str, int]:
        return {
            files.uri_to_path(uri): zlib.crc32("/".join(uri.split("/")[-2:]).encode())
            for uri in self.read().inputFiles()
        }

    @cached_property
    def files(self) -> list[str]:
        return sorted(self._tags)

    def files_tagged(self, tags: Iterable[int]) -> list[str]:
        """Return files that cover all rows with the given file tags."""
        requested_tags = set(tags)
        if not requested_tags.issubset(self._tags.values()):
            # Spark escapes special characters in file names, so an unknown tag could be any file.
            return self.files
        return [path for path in self.files if self._tags[path] in requested_tags]

    def files_of(self, tagged_df: DataFrame) -> list[str]:
        """Return files that cover the given subset of rows from `read_tagged`."""
        return self.files_tagged(tagged_df.agg(collect_set(FILE_TAG)).collect()[0][0])

    def parts_without(self, removed_files: list[str]) -> list[str]:
        """Return the parts minus `removed_files`. Only affected directories expand into files."""
        intact_parts = set(self.parts).difference(
            files.split(path)[0] for path in removed_files
        )
        remaining = map(files.split, set(self.files).difference(removed_files))
        return sorted(
            {
                folder if folder in intact_parts else folder + name
                for folder, name in remaining
            }
        )


class Table:
    """A table stored in a directory, which need not exist before the first write."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    def snapshot(self) -> Snapshot | None:
        """Return the latest snapshot, or None if the table has never been written."""
        return next(self._latest_first(), None)

    def current(self) -> Snapshot:
        """Return the latest snapshot, raising FileNotFoundError if there is none."""
        snapshot = self.snapshot()
        if snapshot is None:
            raise FileNotFoundError(f"no table has been published in {self.folder}")
        return snapshot

    def read(self) -> DataFrame:
        return self.current().read()

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` before the first write."""
        snapshot = self.snapshot()
        return snapshot.read() if snapshot else empty_dataframe(self.spark, schema)

    def progress(self, key: str) -> Any:
        """Return the last committed progress value for `key`, or None."""
        snapshot = self.snapshot()
        return snapshot.progress.get(key) if snapshot else None

    def start_from(self, parquet_path: str, schema: StructType) -> Snapshot:
        """Create the table as a shallow clone of unpartitioned Parquet data.

        The source files are referenced, never copied or modified, and must remain unchanged.
        """
        path = files.qualify_path(self.spark, parquet_path)
        if not files.is_folder(self.spark, path):
            return self.commit(None, schema, [path])
        if any("=" in name for name in files.names_in(self.spark, path)):
            raise ValueError(
                f"{path} is partitioned, so its files lack a column; use `replace`"
            )
        return self.commit(None, schema, [f"{path}/"])

    def replace(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        split_by: PartitionSpec = None,
    ) -> Snapshot:
        return self.commit(
            self.snapshot(), df.schema, self.write(df, split_by), progress
        )

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        split_by: PartitionSpec = None,
    ) -> Snapshot:
        base = self.snapshot()
        if base is None:
            return self.commit(None, df.schema, self.write(df, split_by), progress)
        new_parts = self.write(df.to(base.schema), split_by)
        return self.commit(base, base.schema, base.parts + new_parts, progress)

    def write(self, df: DataFrame, split_by: PartitionSpec = None) -> list[str]:
        """Stage `df` as new parts, which are invisible to readers until passed to `commit`.

        Partitioning by `split_by`, an integer column, produces one part per value; see `split_of`.
        """
        folder = f"{self.folder}/data/{uuid.uuid4().hex}/"
        if split_by is None:
            df.write.parquet(folder)
            return [folder]
        partition_col = col(split_by) if isinstance(split_by, str) else split_by
        df.withColumn(SPLIT, partition_col).write.partitionBy(SPLIT).parquet(folder)
        names = files.names_in(self.spark, folder)
        return [f"{folder}{name}/" for name in names if name.startswith(f"{SPLIT}=")]

    def write_counted(self, df: DataFrame) -> tuple[list[str], int]:
        observation = Observation()
        return (
            self.write(df.observe(observation, count("*").alias("rows"))),
            observation.get["rows"],
        )

    def commit(
        self,
        base: Snapshot | None,
        schema: StructType,
        parts: list[str],
        progress: Progress | None = None,
    ) -> Snapshot:
        """Commit `parts` as the snapshot after `base`. Raise FileExistsError if one exists."""
        version = base.number + 1 if base else 0
        merged_progress = {**(base.progress if base else {}), **(progress or {})}
        snapshot = Snapshot(
            self.spark, version, schema.toNullable(), parts, merged_progress
        )
        manifest = {
            "schema": snapshot.schema.jsonValue(),
            "parts": parts,
            "progress": merged_progress,
        }
        files.create_text_atomically(
            self.spark, self._snapshot_path(version), json.dumps(manifest)
        )
        return snapshot

    def unused_paths(self, n_kept: int = 1) -> list[str]:
        """List the paths under `data/` that none of the latest `n_kept` snapshots references.

        They are safe to delete when no job is writing to the table or reading an older snapshot.
        """
        retained_snapshots = islice(self._latest_first(), max(n_kept, 1))
        referenced = {
            part.rstrip("/")
            for snapshot in retained_snapshots
            for part in snapshot.parts
        }
        ancestor_dirs = {
            part.rsplit("/", depth)[0] for part in referenced for depth in (1, 2)
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for name in files.names_in(self.spark, folder):
                if (path := f"{folder}/{name}") in referenced or name.startswith("_"):
                    continue
                yield from find_unreferenced(path) if path in ancestor_dirs else [path]

        return sorted(find_unreferenced(f"{self.folder}/data"))

    def _latest_first(self, relative_dir: str = "_snapshots") -> Iterator[Snapshot]:
        folder = f"{self.folder}/{relative_dir}"
        for name in sorted(files.names_in(self.spark, folder), reverse=True):
            if name.isdigit():
                yield from self._latest_first(f"{relative_dir}/{name}")
            elif re.fullmatch(r"\d+\.json", name):
                yield self._load(f"{folder}/{name}", int(name[:-5]))

    def _load(self, path: str, version: int) -> Snapshot:
        manifest = json.loads(files.read_text(self.spark, path))
        schema = StructType.fromJson(manifest["schema"])
        return Snapshot(
            self.spark, version, schema, manifest["parts"], manifest["progress"]
        )

    def _snapshot_path(self, version: int) -> str:
        """Return the manifest path. Subdirectories use their last version to keep sort order."""
        bucket = version // _SNAPSHOTS_PER_FOLDER
        subfolder = (
            f"{(bucket + 1) * _SNAPSHOTS_PER_FOLDER - 1:010d}/" if bucket else ""
        )
        return f"{self.folder}/_snapshots/{subfolder}{version:010d}.json"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return files.read_parquet(spark, schema).limit(0)


def split_of(part: str) -> int | None:
    """Return the partition value of a part written with `split_by`, or None if it has none."""
    match = re.search(r"/split=(-?\d+)/$", part)
    return int(match[1]) if match else None
