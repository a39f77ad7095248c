"""Working space in the folder that the cluster shares, named by `spark.checkpoint.dir`."""

import gc
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from blotter.session import is_local
from blotter.storage import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_folder(spark)}/blotter-{app_id}/{label}-{uuid.uuid4().hex[:12]}"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` or application exits."""
    folder = new_folder_path(spark, label)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if scope := _scope.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame, label: str, **write_options: Any) -> DataFrame:
    """Write `df` to a scratch folder and read it back, so that it is computed only once.

    This truncates lineage, survives executor loss, and gives the planner the actual result size,
    which determines whether a later join can broadcast it.
    """
    folder = create_scratch_folder(df.sparkSession, label)
    df.write.options(**write_options).parquet(folder, mode="append")
    return files.read_parquet(df.sparkSession, df.schema, folder)


def materialize_with_aggregate(
    df: DataFrame, label: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return an aggregate observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, aggregate.alias("value")), label)
    return materialized, observation.get["value"]


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    return materialize_with_aggregate(df, label, count("*"))


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize a large job step, then clean up its intermediate scratch and shuffle files.

    Spark removes unused shuffle files only after garbage collection, which can take 30 minutes
    unless forced. Listeners briefly retain a finished query, so garbage collection runs twice.
    """
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        df = step()
        df.write.parquet(folder, mode="append")
    for delay in (0, 0.2):
        time.sleep(delay)
        gc.collect()
        spark._jvm.System.gc()
    return files.read_parquet(spark, df.schema, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created within the block on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
