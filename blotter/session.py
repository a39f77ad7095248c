"""Helpers for creating a Spark session and running independent actions concurrently."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. On a cluster, let spark-submit set `master`."""
    builder = SparkSession.builder.appName("blotter")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about 4 MB for actions run within the block.

    Page-sized rows fill Spark's default 64 MB batch, and a worker holds several copies in memory.
    """
    previous = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
        else:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous)


@contextmanager
def unsorted_splits(spark: SparkSession, n_splits: int) -> Iterator[None]:
    """Use concurrent file writers to avoid a sort when writing to a few output partitions."""
    previous = spark.conf.get(_MAX_FILE_WRITERS_KEY)
    # Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_MAX_FILE_WRITERS_KEY, n_splits + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_KEY, previous)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
