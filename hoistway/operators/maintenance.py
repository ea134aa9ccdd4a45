"""Maintenance dashboard metrics: availability, motor starts, distance and time per operating state."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from hoistway.functions import clock
from hoistway.functions.labels import LOW_IS_BAD, status_band
from hoistway.functions.numeric import (
    merge_partial_means,
    partial_mean_aggs,
    round_mean,
)
from hoistway.operators import keyed
from hoistway.operators.doors import DOORS
from hoistway.operators.faults import is_error
from hoistway.operators.joins import (
    group_across_lifts,
    left_join_to_lifts,
    join_aggregate,
    with_lift,
)

# Availability is critical below the first percentage and a warning below the second.
AVAILABILITY_THRESHOLDS = (90, 98)
MM_PER_METRE = 1000


def tiles(
    availability: DataFrame, stats: DataFrame, lifts: DataFrame, total: bool = False
) -> DataFrame:
    """Compute mean, minimum and latest availability, and the distance travelled.

    Returns one row per lift, or a single row for all ``lifts`` if ``total`` is set.
    """
    pct = col("availability_pct")
    availability_stats = (
        availability.filter(pct.isNotNull())
        .groupBy("elevator_id")
        .agg(
            *partial_mean_aggs(pct, "pct"),
            F.min(pct).alias("least"),
            F.max(struct("ts", pct)).alias("newest"),
        )
    )
    distances = stats.groupBy("elevator_id").agg(
        F.sum(_counter_as_double("counts.total_distance_mm")).alias("mm")
    )
    mean_pct = round_mean(merge_partial_means("pct"), 1)
    return (
        left_join_to_lifts(availability_stats, lifts)
        .join(distances, "elevator_id", "left")
        .groupBy([] if total else ["elevator_id", "elevator_name"])
        .agg(
            coalesce(F.sum("pct_count"), lit(0)).alias("readings"),
            mean_pct.alias("mean_pct"),
            F.min("least").alias("min_pct"),
            F.max("newest")["availability_pct"].alias("last_pct"),
            status_band(mean_pct, AVAILABILITY_THRESHOLDS, LOW_IS_BAD).alias(
                "availability_band"
            ),
            (F.sum("mm") / MM_PER_METRE).alias("distance_m"),
        )
    )


def current_status(
    availability: DataFrame, lifts: DataFrame, zone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Return the latest availability snapshot for each lift.

    Timestamp ties are broken by highest percentage, then category in ascending order, then online before offline.
    """
    pct = col("availability_pct")
    category = col("operating_category")
    is_online = coalesce("is_online", lit(False))
    latest_ts = availability.groupBy("elevator_id").agg(F.max("ts").alias("ts"))
    snapshots = availability.select(
        *latest_ts.columns, pct, category, "is_online"
    ).join(latest_ts, latest_ts.columns)
    tiebreakers = [pct.isNull(), -pct, category.isNull(), category, ~is_online]
    status = keyed.first_per_key(snapshots, ["elevator_id"], tiebreakers).select(
        "elevator_id",
        "ts",
        F.round(pct, 1).alias("availability_pct"),
        category,
        when(is_online, "Online").otherwise("Offline").alias("connection_state"),
        clock.format_local_time("ts", zone).alias("last_check"),
    )
    return with_lift(status, lifts)


def availability_series(availability: DataFrame, lifts: DataFrame) -> DataFrame:
    """Return the availability time series, with the lift's mean and minimum on each row."""
    lift_stats = availability.groupBy("elevator_id").agg(
        avg("availability_pct").alias("lift_mean_pct"),
        F.min("availability_pct").alias("lift_min_pct"),
    )
    return join_aggregate(
        availability, with_lift(lift_stats, lifts), "elevator_id"
    ).select(
        "elevator_id",
        "elevator_name",
        "ts",
        "availability_pct",
        "lift_mean_pct",
        "lift_min_pct",
    )


def unpivot_metrics(stats: DataFrame, lifts: DataFrame) -> DataFrame:
    """Unpivot the hourly statistics to long format, omitting metrics from feeds with no row for that hour."""
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            value.alias("reading"),
            isnotnull(feed).alias("present"),
        )
        for feed, name, value in _metrics()
    ]
    enriched = with_lift(stats, lifts, spread_by="ts")
    unpivoted = enriched.select(
        "elevator_id", "elevator_name", "ts", inline(array(*metric_structs))
    )
    return unpivoted.filter("present").drop("present")


def summarize_metrics(stats: DataFrame, lifts: DataFrame) -> DataFrame:
    """Compute the count, sum, mean, minimum and latest of the non-null readings per lift and metric.

    These are the chart legend values for ``unpivot_metrics``.
    """
    metric_aggs = [
        struct(
            lit(name).alias("metric"),
            count(value).alias("readings"),
            F.sum(value).alias("total"),
            avg(value).alias("mean"),
            F.min(value).alias("minimum"),
            max_by(value, when(value.isNotNull(), col("ts"))).alias("newest"),
        )
        for _, name, value in _metrics()
    ]
    summaries = with_lift(
        stats.groupBy("elevator_id").agg(array(*metric_aggs).alias("legends")), lifts
    )
    return summaries.select("elevator_id", "elevator_name", inline("legends")).filter(
        col("readings") > 0
    )


def drives_daily(
    stats: DataFrame, lifts: DataFrame, per_station: bool = False
) -> DataFrame:
    """Compute total motor starts and mean idle time per UTC day, across all ``lifts`` or per weather station."""
    daily_totals = stats.groupBy("elevator_id", clock.utc_day("ts").alias("day")).agg(
        F.sum(_motor_starts()).alias("motor_starts"),
        *partial_mean_aggs(_counter_as_double("durations.idle_ms"), "idle"),
    )
    return group_across_lifts(daily_totals, lifts, "day", per_station=per_station).agg(
        F.sum("motor_starts").alias("motor_starts"),
        merge_partial_means("idle").alias("idle_ms"),
    )


def daily_scorecard(
    lifts: DataFrame,
    events: DataFrame,
    faults: DataFrame,
    door_stats: DataFrame,
    stats: DataFrame,
    availability: DataFrame,
    doors: Sequence[str] = DOORS,
) -> DataFrame:
    """Compute the daily metrics of all dashboards for each lift.

    The five fact tables are unioned and aggregated once, which needs a single shuffle and no join between them.
    """
    is_selected_door = col("door").isin(*doors)

    def select_measures(facts: DataFrame, **measures: Column) -> DataFrame:
        measure_cols = (measure.alias(name) for name, measure in measures.items())
        return facts.select(
            "elevator_id", clock.utc_day("ts").alias("day"), *measure_cols
        )

    measure_dfs = [
        select_measures(events, is_trip=lit(True)),
        select_measures(faults, is_error=is_error()),
        select_measures(
            door_stats,
            reversals=when(is_selected_door, col("reversing_count")),
            door_cycles=when(is_selected_door, col("cycles_count")),
        ),
        select_measures(stats, motor_starts=_motor_starts()),
        select_measures(availability, availability_pct=col("availability_pct")),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), measure_dfs
    )
    daily_metrics = unioned.groupBy("elevator_id", "day").agg(
        count_if("is_trip").alias("trips"),
        count_if("is_error").alias("errors"),
        *(
            F.sum(name).alias(name)
            for name in ("reversals", "door_cycles", "motor_starts")
        ),
        avg("availability_pct").alias("availability_pct"),
    )
    return with_lift(daily_metrics, lifts)


def _metrics() -> list[tuple[str, str, Column]]:
    """Return the feed, name and value expression of each charted metric."""
    counter_names = ("motor_start_up", "motor_start_down", "car_calls", "landing_calls")
    return [
        *(
            ("counts", name, _counter_as_double(f"counts.{name}"))
            for name in counter_names
        ),
        ("counts", "distance_m", col("counts.total_distance_mm") / MM_PER_METRE),
        *(
            ("durations", name, _counter_as_double(f"durations.{name}"))
            for name in ("drive_ms", "idle_ms", "loading_ms")
        ),
    ]


def _motor_starts() -> Column:
    """Return the sum of upward and downward motor starts, or null if either is null."""
    return col("counts.motor_start_up").cast("bigint") + col("counts.motor_start_down")


def _counter_as_double(counter: str) -> Column:
    """Cast a 64-bit counter to double so that an outlier cannot overflow a sum and fail the report."""
    return col(counter).cast("double")
