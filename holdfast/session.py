"""SparkSession setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen produces such methods for wide rows.
# They run about five times slower than the fallback that Spark uses when this limit is configured.
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_JIT_METHOD_LIMIT_BYTES = "8000"

# Recommended settings for running the jobs; none of them affects results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    _HUGE_METHOD_LIMIT_KEY: _JIT_METHOD_LIMIT_BYTES,
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def start_session(app_name: str = "holdfast") -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override query planning settings for jobs run inside the block, and restore the previous values on exit.

    When blocks overlap in time, only the one that changed a setting restores it.
    """
    previous = {
        name: current
        for name, value in settings.items()
        if (current := spark.conf.get(name)) != value
    }
    try:
        for name in previous:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def tune_for_wide_rows(spark: SparkSession) -> None:
    """Cap generated method size at the JIT compilation limit, unless the session already sets a limit."""
    if not spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None):
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, _JIT_METHOD_LIMIT_BYTES)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    The jobs inherit the caller's working scope, job group and scheduler pool, so they are cancelled along with it.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
