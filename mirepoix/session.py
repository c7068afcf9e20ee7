"""SparkSession configuration tuned for the library's jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STATIC_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each shuffled recipe expands into dozens of lines, terms or pairs, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Micro-batches and iterative jobs repeat the same stages, so keep their compiled code in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL settings to a session. They tune query plans for large data without affecting results.

    Size estimates ignore ``explode``, so Spark can mistake millions of ingredient lines for a small table. Static
    broadcast joins are therefore disabled, and AQE applies the broadcast threshold to runtime sizes instead.
    """
    if spark.conf.get(_ADAPTIVE_BROADCAST_THRESHOLD_KEY, None) is None:
        spark.conf.set(
            _ADAPTIVE_BROADCAST_THRESHOLD_KEY,
            spark.conf.get(_STATIC_BROADCAST_THRESHOLD_KEY),
        )
    spark.conf.set(_STATIC_BROADCAST_THRESHOLD_KEY, "-1")
    for key, value in _SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("mirepoix").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def estimate_task_count(
    spark: SparkSession, total_work: int, work_per_task: int
) -> int:
    """Estimate a stage's task count, rounded up to a multiple of the default parallelism.

    Use this when ``total_work`` predicts the stage's cost better than its input size does.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * max(1, math.ceil(total_work / (work_per_task * parallelism)))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently to make use of idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
