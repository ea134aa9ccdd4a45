"""Reports on source reliability and latency."""

from pyspark.sql import DataFrame, SparkSession

from hoistway.operators import feed_health
from hoistway.sources import floor_feed
from hoistway.sources.dataset import FULL_SCOPE, Dataset, Scope


def poll_health(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return poll attempts, failures by type and the last success time per source and feed."""
    return feed_health.summarize_health(Dataset(spark, data_dir, scope).polls)


def unreadable_bodies(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count 2xx responses per source and feed that produced no rows because the body was not valid JSON."""
    return feed_health.count_unparseable_bodies(Dataset(spark, data_dir, scope).polls)


def poll_latency_histogram(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return a cumulative eight-bucket histogram of poll latency per source and feed."""
    return feed_health.latency_histogram(Dataset(spark, data_dir, scope).polls)


def poll_latency_quantiles(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the approximate p50, p95 and p99 poll latency per feed and hour."""
    return feed_health.latency_quantiles(Dataset(spark, data_dir, scope).polls)


def source_outages(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    threshold: int = feed_health.CIRCUIT_BREAKER_THRESHOLD,
) -> DataFrame:
    """Return each sequence of consecutive failed polls long enough to trip the source's circuit breaker."""
    return feed_health.detect_outages(Dataset(spark, data_dir, scope).polls, threshold)


def floor_poll_report(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count records by validation outcome per floor source. Fully rejected polls suggest an incorrect field mapping."""
    return floor_feed.report(
        Dataset(spark, data_dir, scope).polls, Dataset(spark, data_dir).lifts
    )
