"""Spark session setup and the library's two tuning settings."""

from __future__ import annotations

import gc
import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

TASK_ROWS_SETTING = "spark.stockflow.taskRows"
DEFAULT_TASK_ROWS = 200_000
BROADCAST_BYTES_SETTING = "spark.stockflow.broadcastBytes"
# Jobs run concurrently, and the driver holds several representations of each broadcast at once.
_BROADCASTS_PER_HEAP = 32

# Static settings, which must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A refresh plans more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No jars are added per session, and a class loader per session slows all code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every Column operation makes building plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults, applied only if not already set by the cluster or ``spark-submit``.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The streams never drop late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default settings, overridden by ``settings``."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("stockflow")
        .config(map=merged_settings)
        .getOrCreate()
    )
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one group that a task may process before the group is split."""
    max_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if max_rows < 1:
        raise ValueError(f"{TASK_ROWS_SETTING} must be at least 1, not {max_rows}")
    return max_rows


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the driver memory limit per broadcast table; by default a fraction of the heap."""
    configured_bytes = spark.conf.get(BROADCAST_BYTES_SETTING, None)
    if configured_bytes is not None:
        return int(configured_bytes)
    return _driver_heap_bytes(spark.sparkContext) // _BROADCASTS_PER_HEAP


@cache
def _driver_heap_bytes(context: SparkContext) -> int:
    return context._jvm.Runtime.getRuntime().maxMemory()


def release_driver_memory(spark: SparkSession) -> None:
    """Release the driver memory used by finished jobs back to the operating system.

    The JVM grows during query planning and rarely shrinks on its own, so hundreds of consecutive
    jobs can exhaust a driver that is large enough for any one of them. This is a no-op in local
    mode, where the driver heap also serves as executor memory.
    """
    context = spark.sparkContext
    if context.master.partition("[")[0] == "local":
        return
    gc.collect()
    context._jvm.System.gc()
    try:
        _trim_native_heap(context)
    except Py4JJavaError as error:
        _log.info("this JVM cannot give back native memory: %s", error.java_exception)


def _trim_native_heap(context: SparkContext) -> None:
    """Run the equivalent of ``jcmd System.trim_native_heap``. Py4J needs reflection to call it."""
    jvm = context._jvm
    methods = jvm.Class.forName("javax.management.MBeanServer").getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    args = context._gateway.new_array(jvm.Object, invoke_method.getParameterCount())
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
    )


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item concurrently so that independent Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return list(run_in_parallel(spark, lambda step: step(), steps).values())
