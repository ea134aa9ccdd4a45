"""SparkSession configuration and helpers for running Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a high-volume lift, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Telemetry compresses so well that the default minimum would coalesce seconds of work into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # One micro-batch of a service generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation gives each streaming query its own class loader, so a service would recompile its plans on every start.
    "spark.sql.artifact.isolation.enabled": "false",
    # The default, INT96, has no column statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LEAST_LISTING_TASKS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for this library. The tuning does not affect results."""
    builder = SparkSession.builder.appName("hoistway").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit partition discovery to about one task per core, unless a limit is already configured.

    By default, Spark launches one listing task per directory on every table scan.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(
            LISTING_TASKS,
            max(spark.sparkContext.defaultParallelism, _LEAST_LISTING_TASKS),
        )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order.

    Only the first action runs in the calling thread, so only it may write to a table whose lock the caller holds.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in actions[1:]
        ]
        inline_results = [action() for action in actions[:1]]
    return inline_results + [future.result() for future in futures]
