"""SparkSession setup and concurrent execution of independent Spark actions."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_concurrent_action_count: ContextVar[int] = ContextVar("n_side_by_side", default=1)


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. The master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("purser")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_available_cores(spark: SparkSession) -> int:
    """Return the cluster's core count, or the caller's share of it when called under ``run_concurrently``."""
    return math.ceil(
        spark.sparkContext.defaultParallelism / _concurrent_action_count.get()
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent actions in a thread pool and return their results in input order.

    Fitting a boosted model runs many short sequential stages, so concurrent fits greatly improve cluster
    utilization. Threads inherit the caller's job group, so cancelling it cancels them all. They also
    inherit its scratch scope, so their intermediate data is cleaned up when that scope exits.
    """
    actions, context = list(actions), copy_context()
    context.run(
        _concurrent_action_count.set,
        _concurrent_action_count.get() * min(len(actions), max_workers),
    )
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(context.copy().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
