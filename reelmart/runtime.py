"""Spark session utilities: scratch storage, caching and concurrent execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.paths import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let AQE coalesce cached partitions so small daily loads avoid backfill-sized partition counts.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Even 1 MB of shuffle data can take seconds to parse or produce dozens of output files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
}

# Maps each DataFrame returned by :func:`materialize` to its scratch directory.
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session, or create one with ``SESSION_SETTINGS``.

    All other configuration comes from spark-submit.
    """
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the session's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/reelmart/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = path
    return materialized_df


def get_materialized_folder(df: DataFrame) -> str:
    """Return the scratch directory of a DataFrame created by :func:`materialize`."""
    return _materialized_folders[df]


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed.

    DataFrames not created by :func:`materialize` are ignored.
    """
    for df in dfs:
        if path := _materialized_folders.pop(df, None):
            file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in argument order.

    Waits for all steps to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
