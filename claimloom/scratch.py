"""Materialize intermediate DataFrames in the cluster's shared checkpoint folder.

This truncates lineage and keeps results stable when tasks are retried after an executor is lost.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimloom.session import is_local
from claimloom.sinks.folders import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each DataFrame returned by `materialize` to its scratch folder. Only these DataFrames can be released.
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty, uniquely named folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/claimloom-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed once and Spark has accurate size statistics."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.parquet(f"{folder}/rows", partitionBy=partition_by)
    materialized = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _materialized_folders[materialized] = folder
    return materialized


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and collect aggregate metrics in the same pass. Metrics may be None for empty input."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized, dict.fromkeys(metrics) | observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the scratch folders of DataFrames returned by `materialize`. No plan may read them afterwards."""
    for df in dfs:
        file_system, path = hadoop_path(df.sparkSession, _materialized_folders.pop(df))
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files after each write instead of waiting for garbage collection.

    Useful for a sequence of steps that each materialize their result. An explicit user setting is left unchanged.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
