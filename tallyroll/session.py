"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load reuses the same query plans on every run, and they exceed the default cache size of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Stack of previous values per (session, config key). The last block to exit restores the original value.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_override_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They are optional and do not affect results."""
    builder = SparkSession.builder.appName("tallyroll").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def enabled(spark: SparkSession, conf_key: str) -> Iterator[None]:
    """Enable a Spark setting for the duration of the block. Blocks may overlap across threads."""
    with _conf_override_lock:
        _conf_overrides.setdefault((spark, conf_key), []).append(
            spark.conf.get(conf_key, None)
        )
        spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        with _conf_override_lock:
            previous_value = _conf_overrides[spark, conf_key].pop()
            if not _conf_overrides[spark, conf_key]:
                del _conf_overrides[spark, conf_key]
            if previous_value is None:
                spark.conf.unset(conf_key)
            else:
                spark.conf.set(conf_key, previous_value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
