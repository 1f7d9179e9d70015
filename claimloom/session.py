"""Spark session setup shared by all jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # A single member, provider or invoice can account for a third of a table. Split skewed join
    # partitions across tasks, even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Streaming state is never evicted, so keep it on disk and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # JSON with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# In local mode a whole table may be smaller than one cluster partition, yet a hot key still causes stragglers.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
}

# This much Parquet expands to about 1 GB of rows. Above MAX_PARTITIONS, tracking shuffle
# blocks costs more than letting sorts spill.
SOURCE_BYTES_PER_PARTITION = 128 * 1024 * 1024
MAX_PARTITIONS = 100_000
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

MAX_CONCURRENT_STEPS = 16


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def _is_unset(spark: SparkSession, key: str) -> bool:
    return spark.conf.get(key, None) is None


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings, keeping any value that the caller has set."""
    settings = (
        DEFAULT_SETTINGS | LOCAL_SETTINGS if is_local(spark) else DEFAULT_SETTINGS
    )
    for key, value in settings.items():
        if _is_unset(spark, key):
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, source_bytes: int) -> None:
    """Set the initial shuffle partition count so each partition fits in task memory, unless already configured.

    Streaming state uses `spark.sql.shuffle.partitions` instead, which is fixed on a query's first run.
    """
    if _is_unset(spark, PARTITIONS_SETTING) and _is_unset(
        spark, "spark.sql.shuffle.partitions"
    ):
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(source_bytes / SOURCE_BYTES_PER_PARTITION),
        )
        spark.conf.set(PARTITIONS_SETTING, min(num_partitions, MAX_PARTITIONS))


def build_session(app_name: str = "claimloom") -> SparkSession:
    """Get or create a session with the Spark UI disabled; master, memory and parallelism come from spark-submit."""
    # Recording the call site of every column expression slows down the building of wide plans.
    settings = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return apply_default_settings(
        SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    )


def run_concurrently(spark: SparkSession, steps: Sequence[Callable]) -> list:
    """Run independent steps concurrently so their Spark jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
