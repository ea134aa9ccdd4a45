"""Weather reports: station observations and their relationship to trip, door, fault and drive metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoistway.forecasting.features import ForecastSettings
from hoistway.operators import doors, faults, maintenance, weather
from hoistway.operators.usage import daily_counts
from hoistway.plans.defaults import AS_OF
from hoistway.sources.dataset import FULL_SCOPE, Dataset, Scope


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and row count of each station's daily observations."""
    return weather.coverage(Dataset(spark, data_dir).daily_weather)


def weather_series(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each station's daily mean temperature and precipitation for charting."""
    return weather.aggregate_station_days(Dataset(spark, data_dir, scope).daily_weather)


def weather_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and precipitation climate normals per station and day of year."""
    return weather.climatology(Dataset(spark, data_dir).daily_weather)


def blend_weather(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return the daily weather used for forecasting.

    Hourly forecasts take precedence over observations. Climate normals fill any gaps within the forecast horizon.
    """
    dataset = Dataset(spark, data_dir)
    return weather.blend_with_normals(
        dataset.daily_weather, dataset.hourly_weather, *settings.horizon(as_of)
    )


def trips_with_weather(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Join each lift's daily trip count with its station's observations for that day."""
    dataset = Dataset(spark, data_dir, scope)
    return weather.trips_with_weather(
        daily_counts(dataset.events), dataset.lifts, dataset.daily_weather
    )


def weather_correlation(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the correlation of each lift's daily trips with temperature and with precipitation."""
    dataset = Dataset(spark, data_dir, scope)
    return weather.trip_correlation(
        daily_counts(dataset.events), dataset.lifts, dataset.daily_weather
    )


def trips_by_temperature(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each lift's mean daily trips per 5-degree temperature band, from 1 (below 0 C) to 7 (25 C and above)."""
    dataset = Dataset(spark, data_dir, scope)
    return weather.trips_by_temperature(
        daily_counts(dataset.events), dataset.lifts, dataset.daily_weather
    )


def trips_by_precipitation(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each lift's mean daily trips per precipitation band, from 1 (dry) to 5 (20 mm and above)."""
    dataset = Dataset(spark, data_dir, scope)
    return weather.trips_by_precipitation(
        daily_counts(dataset.events), dataset.lifts, dataset.daily_weather
    )


def reversals_by_temperature(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return mean door reversals per 10-degree temperature band, from 1 (below 0 C) to 5 (30 C and above)."""
    dataset = Dataset(spark, data_dir, scope)
    return doors.reversals_by_temperature(
        dataset.selected_doors, dataset.lifts, dataset.daily_weather
    )


def door_weather_overlay(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate door reversals and opening time per station and day, and join the daily weather."""
    dataset = Dataset(spark, data_dir, scope)
    return weather.join_daily_weather(
        doors.aggregate_daily(dataset.selected_doors, dataset.lifts, per_station=True),
        dataset.daily_weather,
    )


def error_weather_overlay(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count controller errors per station and day, and join the daily weather."""
    dataset = Dataset(spark, data_dir, scope)
    return weather.join_daily_weather(
        faults.errors_daily(dataset.faults, dataset.lifts, per_station=True),
        dataset.daily_weather,
    )


def drive_weather_overlay(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate motor starts and idle time per station and day, and join the daily weather."""
    dataset = Dataset(spark, data_dir, scope)
    daily_drive_stats = maintenance.drives_daily(
        dataset.hourly_stats, dataset.lifts, per_station=True
    )
    return weather.join_daily_weather(daily_drive_stats, dataset.daily_weather)
