"""SparkSession setup, scoped caching, and concurrent execution of independent Spark actions."""

import os
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 12

# Streaming deduplication keeps state for every key, so use RocksDB to store it on disk instead of the heap.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# A random forest accesses thousands of small objects per row, which is far slower with 4 KB memory pages.
HUGE_PAGES_FLAG = "-XX:+UseTransparentHugePages"
# Java reads this variable before its command line, so a cluster's own Java options are kept and take precedence.
JVM_OPTIONS_ENV_VAR = "JDK_JAVA_OPTIONS"


def build_session(
    name: str = "epitherm", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create the SparkSession for a job; master, memory and parallelism come from ``spark-submit``.

    On Linux, newly launched JVMs request transparent huge pages; the option is unavailable on other platforms.
    """
    defaults = dict(SESSION_DEFAULTS)
    if sys.platform == "linux":
        os.environ.setdefault(JVM_OPTIONS_ENV_VAR, HUGE_PAGES_FLAG)
        defaults[f"spark.executorEnv.{JVM_OPTIONS_ENV_VAR}"] = HUGE_PAGES_FLAG
    return (
        SparkSession.builder.appName(name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def get_parallel_task_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy work on small data, which AQE would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to memory and disk within a ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run independent actions, up to ``max_workers`` at a time, so that small stages can use idle executors.

    Results are returned in the order of ``actions``. Each action inherits the caller's job group
    and scheduler pool. If one fails, its error is raised after the running actions finish.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
