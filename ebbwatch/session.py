"""Spark session setup and helpers for running independent Spark actions concurrently."""

import gc
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Monetary amounts are summed as integers, and only ANSI mode raises an error on overflow.
    "spark.sql.ansi.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The panels are wide, so query planning and code generation add significant overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Shorter steps do not produce enough shuffle data to justify a garbage collection.
LONG_STEP_SECONDS = 30


def start_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("ebbwatch").config(
        map=SESSION_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Trigger cleanup of unreferenced shuffle files after a long-running block.

    Spark removes shuffle files only when the driver runs garbage collection. An idle driver rarely does, so a
    multi-step job would otherwise keep every step's shuffle files on disk until it finishes.
    """
    start_time = time.monotonic()
    yield
    if time.monotonic() - start_time >= LONG_STEP_SECONDS:
        gc.collect()
        # PySpark releases the JVM references of collected Python objects from a thread that polls once a second.
        time.sleep(1.5)
        spark._jvm.System.gc()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    This lets one Spark job start while another finishes its last tasks. All actions run to
    completion before the first exception is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
