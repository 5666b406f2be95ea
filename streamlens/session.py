"""Spark session creation and configuration."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MIN_ROWS_PER_PARTITION = 10_000
MAX_ROWS_PER_PARTITION = 10_000_000

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Any other session also works, in any time zone."""
    builder = SparkSession.builder.appName("streamlens").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Scale ``shuffle_partitions`` up or down for ``row_count``, for shuffles that Spark cannot size adaptively."""
    base_partitions = min(
        shuffle_partitions(spark), 2 + row_count // MIN_ROWS_PER_PARTITION
    )
    return max(base_partitions, row_count // MAX_ROWS_PER_PARTITION)


@contextmanager
def scoped_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit.

    ``defaults`` apply only to keys unset in the session. The block holds a lock, so another thread's
    temporary overrides are never mistaken for session values.
    """
    with _settings_lock:
        applicable_defaults = {
            name: value
            for name, value in (defaults or {}).items()
            if spark.conf.get(name, None) is None
        }
        settings = {**applicable_defaults, **settings}
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
