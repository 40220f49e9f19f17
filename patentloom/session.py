"""Spark session configuration and concurrent execution of independent actions."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Results never depend on these; cluster size, memory and partition counts are left to spark-submit.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when AQE finds every partition of one side within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Limit how much data a Python worker holds in memory at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # List a table's year partitions on the driver instead of launching a separate listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Jobs run many similar plans; these three settings reduce codegen, plan description and debugging overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("patentloom").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_settings_lock = Lock()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply any of ``settings`` not already set on the session, and unset them when the last thread using them exits."""
    with _settings_lock:
        unset = [name for name in settings if spark.conf.get(name, None) is None]
        acquired = [
            (id(spark), name)
            for name in settings
            if name in unset or (id(spark), name) in _setting_ref_counts
        ]
        _setting_ref_counts.update(acquired)
        for name in unset:
            spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts.subtract(acquired)
            for key in (key for key in acquired if not _setting_ref_counts[key]):
                del _setting_ref_counts[key]
                spark.conf.unset(key[1])


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
