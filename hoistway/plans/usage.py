"""Usage reports: lift positions, traffic patterns and recommended parking floors."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from hoistway.functions import clock
from hoistway.operators import events, usage
from hoistway.plans.defaults import AS_OF
from hoistway.sources.dataset import FULL_SCOPE, Dataset, Scope

UPWARD = MappingProxyType({"direction": "up"})


def recommended_floor(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE, zone: str = "UTC"
) -> DataFrame:
    """Recommend each lift's most frequent floor per hour of day as its parking floor, with a confidence measure."""
    dataset = Dataset(spark, data_dir, scope)
    return usage.recommended_floor(dataset.events, dataset.lifts, zone)


def current_floor(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each lift's latest reported floor and its timestamp."""
    dataset = Dataset(spark, data_dir, scope)
    return usage.current_floor(dataset.events, dataset.lifts)


def trips_per_hour(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count trips per lift and hourly bucket, omitting hours with no trips."""
    dataset = Dataset(spark, data_dir, scope)
    return usage.trips_per_hour(dataset.events, dataset.lifts)


def daily_trips(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE, zone: str = "UTC"
) -> DataFrame:
    """Count trips per lift and day, omitting days with no trips."""
    dataset = Dataset(spark, data_dir, scope)
    return usage.daily_trips(dataset.events, dataset.lifts, zone)


def floor_frequency(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count visits per lift and floor."""
    dataset = Dataset(spark, data_dir, scope)
    return usage.floor_frequency(dataset.events, dataset.lifts)


def hourly_pattern(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE, zone: str = "UTC"
) -> DataFrame:
    """Return each lift's typical trip count by hour of day."""
    dataset = Dataset(spark, data_dir, scope)
    return usage.hourly_pattern(dataset.events, dataset.lifts, zone)


def weekday_pattern(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE, zone: str = "UTC"
) -> DataFrame:
    """Return each lift's typical trip count by day of week."""
    dataset = Dataset(spark, data_dir, scope)
    return usage.weekday_pattern(dataset.events, dataset.lifts, zone)


def floor_by_hour(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE, zone: str = "UTC"
) -> DataFrame:
    """Return the floors each lift serves by hour of day."""
    dataset = Dataset(spark, data_dir, scope)
    return usage.floor_by_hour(dataset.events, dataset.lifts, zone)


def events_by_source(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count each lift's events by source: file imports, the live feed and others."""
    dataset = Dataset(spark, data_dir, scope)
    return usage.events_by_source(dataset.events, dataset.lifts)


def api_events(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return events from the live feed, enriched with the lift name and site."""
    dataset = Dataset(spark, data_dir, scope)
    return events.api_events(dataset.events, dataset.lifts)


def recent_assessed_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = clock.DAY,
    lift: str | None = None,
) -> DataFrame:
    """Return valid and suspect events in the ``span`` before ``as_of``, optionally filtered to one lift."""
    return events.filter_assessed(
        Dataset(spark, data_dir, Scope.of_lift(lift).trailing(as_of, span)).events
    )


def events_with_attributes(
    spark: SparkSession,
    data_dir: str,
    pairs: Mapping[str, str | float | bool] = UPWARD,
    as_of: datetime = AS_OF,
    span: timedelta | None = None,
) -> DataFrame:
    """Return events whose JSON attributes contain all ``pairs``, optionally within the ``span`` before ``as_of``."""
    scope = FULL_SCOPE if span is None else FULL_SCOPE.trailing(as_of, span)
    return events.filter_by_attributes(Dataset(spark, data_dir, scope).events, pairs)


def suspect_events(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE, n: int = 100
) -> DataFrame:
    """Return the latest imported events flagged as suspect, for manual review."""
    return events.get_latest_suspect_events(
        Dataset(spark, data_dir, scope).events, Dataset(spark, data_dir).sensors, n
    )
