"""Spark session setup, partition sizing and concurrent execution of independent actions."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    # Adaptive query execution splits skewed join partitions (see operators.joins). Both are Spark's defaults.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs repeatedly generate the same code and exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No stream relies on a watermark to emit results, so empty micro-batches would only add overhead.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8

# Maximum number of tasks that a full-size task is split into to use idle cores.
_MAX_TASK_SPLIT = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the library's jobs. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("propgraph").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for high-fan-out stages, which must not be coalesced by input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def partitions_for_rows(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return a partition count that averages at most ``rows_per_task`` rows per partition for any input size."""
    n_full_tasks = n_rows / rows_per_task
    return math.ceil(
        max(
            n_full_tasks,
            min(n_full_tasks * _MAX_TASK_SPLIT, spark.sparkContext.defaultParallelism),
            1,
        )
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
