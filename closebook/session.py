"""Spark session settings and helpers that depend on the session configuration."""

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and whole-stage codegen over 50 columns produces
    # one. Above this limit, Spark falls back to smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One close run generates several hundred classes, and later steps reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every Column costs more than planning a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rows take about 30x their Parquet size in memory during sorts and aggregations.
PARTITION_BYTES = 4 * 1024**2
MAX_PARTITIONS = 20_000
# Spark's size estimate exceeds this threshold when a DataFrame has no statistics.
_UNKNOWN_BYTES = 1024**5


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's settings. The caller sets master and resources."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("closebook").config(map=config).getOrCreate()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate from file sizes and statistics without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is estimated to stay within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def partitions_for(df: DataFrame) -> int:
    """Return a partition count: one per estimated ``PARTITION_BYTES``, and at least one per core.

    Falls back to ``spark.sql.shuffle.partitions`` when the DataFrame's size is unknown.
    """
    spark, size = df.sparkSession, estimated_bytes(df)
    if size >= _UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(size // PARTITION_BYTES, MAX_PARTITIONS),
        spark.sparkContext.defaultParallelism,
    )


def repartition_small_input(df: DataFrame, up_to_mb_per_core: int = 4) -> DataFrame:
    """Repartition a small input across all cores before work that costs far more than a shuffle.

    Larger inputs have enough file splits to saturate the cluster and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimated_bytes(df) >= cores * up_to_mb_per_core * 1024**2:
        return df
    return df.repartition(cores)


def memoize(action: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe wrapper that runs the action on first call and caches its result."""
    cached_action = cache(action)
    lock = threading.Lock()

    def wrapper() -> Any:
        with lock:
            return cached_action()

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
