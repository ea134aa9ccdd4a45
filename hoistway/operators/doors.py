"""Aggregations for the door dashboard. Door times are means of the stored means, not weighted by cycle count."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from hoistway.functions import clock
from hoistway.functions.labels import band_number, floor_label, status_band
from hoistway.functions.numeric import merge_partial_means, partial_mean_aggs
from hoistway.operators.joins import (
    group_across_lifts,
    left_join_to_lifts,
    with_lift,
    with_station,
)

DOORS = ("DOOR_A", "DOOR_B", "DOOR_C")

# (warning, critical) thresholds for the dashboard tiles.
REVERSAL_THRESHOLDS = (10, 30)
PHOTOCELL_THRESHOLDS = (50, 200)
DOOR_TIME_THRESHOLDS_MS = (3000, 5000)

TEMPERATURE_EDGES = (0, 10, 20, 30)


def tiles(
    stats: DataFrame,
    lifts: DataFrame,
    as_of: datetime,
    start: datetime,
    end: datetime,
    total: bool = False,
) -> DataFrame:
    """Compute reversals and photocell activations since local midnight, and mean door times over the time range.

    Returns one row per lift, or a single row across all ``lifts`` if ``total`` is set.
    """
    is_today = clock.between("ts", clock.local_midnight(as_of), as_of)
    in_range = clock.between("ts", start, end)
    opening_ms, closing_ms = (
        when(in_range, col(column)) for column in ("avg_opening_ms", "avg_closing_ms")
    )
    partial_aggs = (
        stats.filter(is_today | in_range)
        .groupBy("elevator_id")
        .agg(
            F.sum(when(is_today, col("reversing_count"))).alias("reversals"),
            F.sum(when(is_today, col("photocell_activations"))).alias("photocell"),
            *partial_mean_aggs(opening_ms, "opening"),
            *partial_mean_aggs(closing_ms, "closing"),
        )
    )
    metrics = (
        left_join_to_lifts(partial_aggs, lifts)
        .groupBy([] if total else ["elevator_id", "elevator_name"])
        .agg(
            coalesce(F.sum("reversals"), lit(0)).alias("reversals_today"),
            coalesce(F.sum("photocell"), lit(0)).alias("photocell_today"),
            F.round(merge_partial_means("opening")).cast("bigint").alias("opening_ms"),
            F.round(merge_partial_means("closing")).cast("bigint").alias("closing_ms"),
        )
    )
    return metrics.withColumns(
        {
            "reversals_band": status_band(col("reversals_today"), REVERSAL_THRESHOLDS),
            "photocell_band": status_band(col("photocell_today"), PHOTOCELL_THRESHOLDS),
            "opening_band": status_band(col("opening_ms"), DOOR_TIME_THRESHOLDS_MS),
            "closing_band": status_band(col("closing_ms"), DOOR_TIME_THRESHOLDS_MS),
        }
    )


def build_time_series(stats: DataFrame, lifts: DataFrame) -> DataFrame:
    means = stats.groupBy("elevator_id", "ts").agg(
        avg("avg_opening_ms").alias("opening_ms"),
        avg("avg_closing_ms").alias("closing_ms"),
    )
    return with_lift(means, lifts)


def aggregate_hourly_activity(stats: DataFrame, lifts: DataFrame) -> DataFrame:
    """Sum reversals and cycles per lift and UTC hour, and add each lift's overall totals."""
    hourly = stats.groupBy(
        "elevator_id", clock.period_start("ts", clock.HOUR).alias("hour_start")
    ).agg(
        F.sum("reversing_count").alias("reversals"),
        F.sum("cycles_count").alias("cycles"),
    )
    # Each window partition has one row per hour, so high-volume lifts do not cause skew.
    lift_window = Window.partitionBy("elevator_id")
    totals = {
        "total_reversals": F.sum("reversals").over(lift_window),
        "total_cycles": F.sum("cycles").over(lift_window),
    }
    return with_lift(hourly.withColumns(totals), lifts)


def reversals_by_floor(stats: DataFrame, lifts: DataFrame) -> DataFrame:
    floor_totals = stats.groupBy("elevator_id", "floor_no").agg(
        F.sum("reversing_count").alias("reversals")
    )
    labelled = floor_totals.select(
        "elevator_id", floor_label(col("floor_no")).alias("floor_label"), "reversals"
    )
    return with_lift(labelled, lifts)


def pivot_by_lift(floor_reversals: DataFrame, lift_names: Sequence[str]) -> DataFrame:
    """Pivot ``reversals_by_floor`` to one row per floor and one column per named lift; missing values are null."""
    filtered = floor_reversals.filter(col("elevator_name").isin(*lift_names))
    return (
        filtered.groupBy("floor_label")
        .pivot("elevator_name", list(lift_names))
        .agg(F.sum("reversals"))
    )


def aggregate_daily(
    stats: DataFrame, lifts: DataFrame, per_station: bool = False
) -> DataFrame:
    """Compute total reversals and mean opening time per UTC day, across all ``lifts`` or per weather station."""
    partial_aggs = stats.groupBy("elevator_id", clock.utc_day("ts").alias("day")).agg(
        F.sum("reversing_count").alias("reversals"),
        *partial_mean_aggs(col("avg_opening_ms"), "opening"),
    )
    return group_across_lifts(partial_aggs, lifts, "day", per_station=per_station).agg(
        F.sum("reversals").alias("reversals"),
        merge_partial_means("opening").alias("opening_ms"),
    )


def reversals_by_temperature(
    stats: DataFrame,
    lifts: DataFrame,
    observations: DataFrame,
    edges: Sequence[float] = TEMPERATURE_EDGES,
    zone: str = clock.LOCAL_ZONE,
) -> DataFrame:
    """Compute mean reversals per door reading in each temperature band, joining on station and local day.

    A reading counts once for every observation of its station and day. Both sides are pre-aggregated and
    their counts multiplied, which avoids the fan-out of a row-level join.
    """
    day = clock.local_day("ts", zone).alias("day")
    daily_readings = stats.groupBy("elevator_id", day).agg(
        count("*").alias("readings"),
        *partial_mean_aggs(col("reversing_count"), "reversals"),
    )
    band_weights = (
        observations.filter(col("temperature_avg").isNotNull())
        .groupBy(
            "station_id",
            day,
            band_number(col("temperature_avg"), edges).alias("temp_band"),
        )
        .agg(count("*").alias("weight"))
    )

    def weighted_sum(column: str) -> Column:
        return F.sum(col(column) * col("weight"))

    return (
        with_station(daily_readings, lifts)
        .join(band_weights, ["station_id", "day"])
        .groupBy("temp_band")
        .agg(
            F.round(
                try_divide(
                    weighted_sum("reversals_sum"), weighted_sum("reversals_count")
                ),
                2,
            ).alias("avg_reversals"),
            weighted_sum("readings").alias("data_points"),
        )
    )
