"""Spark session configuration and helpers that reduce per-job overhead."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import lru_cache, wraps
from typing import Any, TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Built = TypeVar("Built")

# Performance tuning only; none of these settings affect results.
SETTINGS = {
    # Joins too large to broadcast are shuffled; AQE splits their skewed partitions across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load runs dozens of different query plans, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with SETTINGS, overridden by `settings`."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Returns their results in order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the column expressions that `build` returns, per SparkContext.

    Every column operation is a JVM call, and a wide table requires hundreds of them.
    """
    cached_build = lru_cache(maxsize=16)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
