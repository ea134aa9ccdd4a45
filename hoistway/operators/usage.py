"""Lift usage patterns. Each floor reading counts as one trip, regardless of its source or flag.

Hours and days are in UTC unless a ``zone`` is given.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    dayofweek,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
)

from hoistway.functions import clock
from hoistway.operators.joins import with_lift


def daily_counts(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return ``(elevator_id, day, trips)`` for days with events, as input to weather, anomaly and forecast analysis."""
    return _count(events, "trips", clock.local_day("ts", zone).alias("day"))


def daily_trips(events: DataFrame, lifts: DataFrame, zone: str = "UTC") -> DataFrame:
    return with_lift(daily_counts(events, zone), lifts)


def trips_per_hour(events: DataFrame, lifts: DataFrame) -> DataFrame:
    return with_lift(
        _count(
            events,
            "trip_count",
            clock.period_start("ts", clock.HOUR).alias("hour_start"),
        ),
        lifts,
    )


def floor_frequency(events: DataFrame, lifts: DataFrame) -> DataFrame:
    return with_lift(_count(events, "visits", "floor_no"), lifts)


def events_by_source(events: DataFrame, lifts: DataFrame) -> DataFrame:
    return with_lift(_count(events, "event_count", "event_source"), lifts)


def floor_by_hour(events: DataFrame, lifts: DataFrame, zone: str = "UTC") -> DataFrame:
    return with_lift(_floor_demand(events, zone), lifts)


def hourly_pattern(events: DataFrame, lifts: DataFrame, zone: str = "UTC") -> DataFrame:
    """Compute trips per hour of the day, averaged over the days on which the lift ran in that hour."""
    # Count distinct days with 64-bit bitmaps, which shuffles one row per 64 days instead of one per day.
    epoch_day = clock.period_index(clock.to_local_timestamp("ts", zone), clock.DAY)
    day_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), epoch_day.bitwiseAND(63).cast("int")
    )
    hourly_stats = (
        events.groupBy(
            "elevator_id",
            clock.local_hour("ts", zone).alias("hour_of_day"),
            shiftright(epoch_day, 6),
        )
        .agg(count("*").alias("trips"), bit_count(bit_or(day_bit)).alias("days"))
        .groupBy("elevator_id", "hour_of_day")
        .agg(
            F.sum("trips").alias("total_events"),
            F.round(F.sum("trips") / F.sum("days"), 2).alias("avg_trips_per_hour"),
        )
    )
    return with_lift(hourly_stats, lifts)


def weekday_pattern(
    events: DataFrame, lifts: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Compute trips per weekday (0 is Sunday), averaged over the days on which the lift ran."""
    weekday_stats = (
        daily_counts(events, zone)
        .groupBy("elevator_id", (dayofweek("day") - 1).alias("day_of_week"))
        .agg(
            F.sum("trips").alias("total_events"),
            F.round(avg("trips"), 2).alias("avg_trips_per_day"),
        )
    )
    return with_lift(weekday_stats, lifts)


def recommended_floor(
    events: DataFrame, lifts: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Return the most frequent floor per lift and hour of the day, with its percentage of trips.

    Ties resolve to the lowest floor.
    """
    recommendations = (
        _floor_demand(events, zone)
        .groupBy("elevator_id", "hour_of_day")
        .agg(
            min_by("floor_no", struct(-col("occurrences"), "floor_no")).alias(
                "recommended_floor"
            ),
            F.max("occurrences").alias("occurrences"),
            F.round(100 * F.max("occurrences") / F.sum("occurrences"), 1).alias(
                "confidence_pct"
            ),
        )
    )
    return with_lift(recommendations, lifts)


def last_known_floor(events: DataFrame) -> DataFrame:
    """Return the floor and timestamp of each lift's latest event. Streaming state is one row per lift."""
    return events.groupBy("elevator_id").agg(
        max_by("floor_no", "ts").alias("current_floor"), F.max("ts").alias("last_seen")
    )


def current_floor(events: DataFrame, lifts: DataFrame) -> DataFrame:
    return with_lift(last_known_floor(events), lifts, "site")


def _floor_demand(events: DataFrame, zone: str) -> DataFrame:
    return _count(
        events,
        "occurrences",
        clock.local_hour("ts", zone).alias("hour_of_day"),
        "floor_no",
    )


def _count(events: DataFrame, output_col: str, *group_cols: Column | str) -> DataFrame:
    return events.groupBy("elevator_id", *group_cols).agg(count("*").alias(output_col))
