"""Helpers for creating a Spark session and safely sharing an existing one."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SETTINGS_LOCK = threading.RLock()
_MAX_CONCURRENT_JOBS = 16


def create_session(
    cores: int | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session on `cores` local cores, or on the spark-submit master if `cores` is unset.

    These settings only affect performance. Every job returns the same rows in any other session.
    """
    options = {
        "spark.ui.enabled": "false",
        # Recording a Python call site per expression triples the time it takes to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Batches and jobs repeat the same stages, so raise the codegen cache size from 100.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    if cores:
        options |= {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            # A few megabytes of Parquet hold a million readings, enough to split across all cores.
            "spark.sql.files.openCostInBytes": "256k",
            "spark.ui.showConsoleProgress": "false",
        }
    builder = SparkSession.builder.appName("contractlake")
    return builder.config(map={**options, **(conf or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    with _SETTINGS_LOCK:
        original_values = {key: spark.conf.get(key, None) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, waiting for all before raising the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
