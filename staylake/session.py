"""Helpers for creating a SparkSession, choosing parallelism and running steps concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

BYTES_PER_TASK = 128 * 1024 * 1024

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Both defaults add noticeable overhead to every plan step, and the jobs have many short steps.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Optimize skewed joins in a caller's own SQL, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load generates more classes than the default 100, and a stream needs them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# For local mode with small data, where task startup and file creation dominate the run time.
LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults. Jobs do not require these defaults."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("staylake").config(map=config).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as in ``explain("cost")``, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) <= threshold


def choose_task_count(df: DataFrame) -> int:
    """Choose at least one task per core, scaling with size up to the shuffle partition count."""
    spark = df.sparkSession
    tasks_by_size = min(
        estimate_size_bytes(df) // BYTES_PER_TASK, get_shuffle_partitions(spark)
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def leaves_cores_idle(df: DataFrame) -> bool:
    """Return whether ``df`` is too small to give every core a full input split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return estimate_size_bytes(df) < cores * BYTES_PER_TASK


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in separate threads so that their Spark tasks can overlap."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
