"""Daily weather per station and its relationship to lift usage. Lifts are joined to weather on ``station_id``."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    dayofyear,
    explode,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    struct,
    try_element_at,
    when,
)

from hoistway.functions import clock
from hoistway.functions.labels import band_number
from hoistway.functions.numeric import correlation, round_mean
from hoistway.operators.joins import with_lift

MEASURES = (
    "temperature_min",
    "temperature_max",
    "temperature_avg",
    "precipitation",
    "wind_speed",
    "sunshine_min",
)
STATION_DAY_KEY = ["station_id", "day"]
MEAN_DIGITS = 6

# Band edges in °C and in mm; days with zero precipitation get a separate band.
TEMPERATURE_EDGES = (0, 5, 10, 15, 20, 25)
RAIN_EDGES = (1, 5, 20)
MIN_CORRELATION_DAYS = 10


def aggregate_station_days(observations: DataFrame) -> DataFrame:
    """Compute mean temperature and total precipitation per station and UTC day; all-null inputs yield null."""
    return observations.groupBy("station_id", clock.utc_day("ts").alias("day")).agg(
        avg("temperature_avg").alias("temperature_avg"),
        F.sum("precipitation").alias("precipitation"),
    )


def coverage(observations: DataFrame) -> DataFrame:
    return observations.groupBy("station_id").agg(
        clock.utc_day(F.min("ts")).alias("first_day"),
        clock.utc_day(F.max("ts")).alias("last_day"),
        count("*").alias("row_count"),
    )


def climatology(observations: DataFrame) -> DataFrame:
    """Compute mean temperature and precipitation per station and day of year."""
    normals = observations.groupBy(
        "station_id", dayofyear(clock.utc_day("ts")).alias("day_of_year")
    ).agg(
        avg("temperature_avg").alias("temperature_avg"),
        avg("precipitation").alias("precipitation"),
    )
    return _round_measures(normals)


def merge_daily_weather(
    observations: DataFrame, hourly: DataFrame, last_day: date
) -> DataFrame:
    """Merge observations and forecasts per station and day through ``last_day``, tagging each row's ``origin``.

    Hourly forecasts are more recent, so on days that have any, both measures come only from the forecasts.
    """
    combined = observations.select(
        "station_id",
        "ts",
        col("temperature_avg").alias("temperature"),
        "precipitation",
        lit(False).alias("hourly"),
    ).unionByName(
        hourly.select(
            "station_id",
            "ts",
            "temperature",
            "precipitation",
            lit(True).alias("hourly"),
        )
    )
    has_hourly = bool_or("hourly")

    def aggregate_preferring_hourly(agg_func, column: str) -> Column:
        return when(has_hourly, agg_func(when(col("hourly"), col(column)))).otherwise(
            agg_func(column)
        )

    daily_weather = combined.groupBy(
        "station_id", clock.utc_day("ts").alias("day")
    ).agg(
        aggregate_preferring_hourly(avg, "temperature").alias("temperature_avg"),
        aggregate_preferring_hourly(F.sum, "precipitation").alias("precipitation"),
        when(has_hourly, "hourly").otherwise("observed").alias("origin"),
    )
    return daily_weather.filter(col("day") <= last_day)


def get_daily_normals(
    observations: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return climate normals per station for a date range, falling back to its earliest available day of year."""
    normal = struct("temperature_avg", "precipitation")
    # A station has at most 366 normals, so it is safe to collect them into one row.
    station_normals = (
        climatology(observations)
        .groupBy("station_id")
        .agg(
            map_from_entries(collect_list(struct("day_of_year", normal))).alias(
                "normals"
            ),
            min_by(normal, "day_of_year").alias("fallback"),
        )
    )
    station_days = station_normals.withColumn(
        "day", explode(sequence(lit(first_day), lit(last_day)))
    )
    daily_normal = coalesce(try_element_at("normals", dayofyear("day")), "fallback")
    return station_days.withColumn("normal", daily_normal).select(
        *STATION_DAY_KEY, "normal.*", lit("climate").alias("origin")
    )


def blend_with_normals(
    observations: DataFrame, hourly: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return daily weather per station through ``last_day``, filling gaps from ``first_day`` onward with normals."""
    since_first_day = clock.between("ts", datetime.combine(first_day, time.min), None)
    covered_days = merge_daily_weather(
        observations.filter(since_first_day), hourly.filter(since_first_day), last_day
    )
    normals = get_daily_normals(observations, first_day, last_day).join(
        covered_days, STATION_DAY_KEY, "left_anti"
    )
    return _round_measures(
        merge_daily_weather(observations, hourly, last_day)
    ).unionByName(normals)


def join_daily_weather(daily_metrics: DataFrame, observations: DataFrame) -> DataFrame:
    """Full outer join daily metrics with daily weather on station and day."""
    return daily_metrics.join(
        aggregate_station_days(observations), STATION_DAY_KEY, "full"
    )


def trips_with_weather(
    daily_trips: DataFrame, lifts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Left join daily trips with all measures from the station's latest observation of that day."""
    latest_observations = observations.groupBy(
        "station_id", clock.utc_day("ts").alias("day")
    ).agg(*(max_by(measure, "ts").alias(measure) for measure in MEASURES))
    return (
        with_lift(daily_trips, lifts, "station_id")
        .join(latest_observations, STATION_DAY_KEY, "left")
        .select(
            "elevator_id",
            "elevator_name",
            "day",
            col("trips").alias("trip_count"),
            *MEASURES
        )
    )


def trip_correlation(
    daily_trips: DataFrame,
    lifts: DataFrame,
    observations: DataFrame,
    min_days: int = MIN_CORRELATION_DAYS,
) -> DataFrame:
    """Compute Pearson's r of daily trips with temperature and precipitation, per lift.

    Lifts with fewer than ``min_days`` observed days are excluded.
    """
    trips = col("trips")
    return (
        _join_observations(daily_trips, lifts, observations)
        .groupBy("elevator_id", "elevator_name")
        .agg(
            round_mean(correlation(trips, col("temperature_avg")), 3).alias(
                "corr_temperature"
            ),
            round_mean(correlation(trips, col("precipitation")), 3).alias(
                "corr_precipitation"
            ),
            count("*").alias("sample_days"),
        )
        .filter(col("sample_days") >= min_days)
    )


def trips_by_temperature(
    daily_trips: DataFrame,
    lifts: DataFrame,
    observations: DataFrame,
    edges: Sequence[float] = TEMPERATURE_EDGES,
) -> DataFrame:
    joined = _join_observations(
        daily_trips, lifts, observations.filter(col("temperature_avg").isNotNull())
    )
    return _trips_by_band(
        joined, band_number(col("temperature_avg"), edges).alias("temp_band")
    )


def trips_by_precipitation(
    daily_trips: DataFrame,
    lifts: DataFrame,
    observations: DataFrame,
    edges: Sequence[float] = RAIN_EDGES,
) -> DataFrame:
    rain = col("precipitation")
    joined = _join_observations(
        daily_trips, lifts, observations.filter(rain.isNotNull())
    )
    return _trips_by_band(
        joined,
        when(rain == 0, 1).otherwise(band_number(rain, edges) + 1).alias("rain_band"),
    )


def _join_observations(
    daily_trips: DataFrame, lifts: DataFrame, observations: DataFrame
) -> DataFrame:
    return with_lift(daily_trips, lifts, "station_id").join(
        aggregate_station_days(observations), STATION_DAY_KEY
    )


def _trips_by_band(daily_trips: DataFrame, band: Column) -> DataFrame:
    return daily_trips.groupBy("elevator_id", "elevator_name", band).agg(
        F.round(avg("trips"), 1).alias("avg_trips_per_day"),
        count("*").alias("sample_days"),
    )


def _round_measures(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            c: round_mean(col(c), MEAN_DIGITS)
            for c in ("temperature_avg", "precipitation")
        }
    )
