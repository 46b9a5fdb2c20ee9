"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# These settings only affect performance. Results are the same in any session and any time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE switch from sort-merge to shuffled hash join when partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A refresh exceeds the default cache of 100 generated classes and would recompile on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders would also force recompilation every time a stream starts.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings and optional overrides.

    Master and resource settings come from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("patronage")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent actions concurrently so that straggler tasks don't leave executors idle.

    Returns the results keyed by name. If an action fails, its error is raised after all finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
