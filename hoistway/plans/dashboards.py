"""Reporting tables for the door, fault and maintenance dashboards."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hoistway.functions import clock, labels
from hoistway.operators import doors, faults, maintenance
from hoistway.plans.defaults import AS_OF, LABEL_RULES
from hoistway.sources.dataset import FULL_SCOPE, Dataset, Scope

MAINTENANCE_SPAN = 30 * clock.DAY


def door_dashboard_tiles(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
    total: bool = False,
) -> DataFrame:
    """Return today's reversals and photocell activations, and door times over the time range, each with a status.

    The range defaults to the last week unless set in ``scope``. ``total`` aggregates the selection into one row.
    """
    data, start, end = _load_tile_data(
        spark, data_dir, scope, as_of, clock.WEEK, clock.local_midnight(as_of)
    )
    return doors.tiles(data.selected_doors, data.lifts, as_of, start, end, total)


def door_time_series(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    short_labels: bool = False,
) -> DataFrame:
    """Return mean opening and closing times per lift and timestamp; an upward trend indicates door wear."""
    data = Dataset(spark, data_dir, scope)
    return _with_short_labels(
        doors.build_time_series(data.selected_doors, data.lifts), short_labels
    )


def door_activity_hourly(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return door reversals and cycles per lift and hour, with per-lift totals."""
    data = Dataset(spark, data_dir, scope)
    return doors.aggregate_hourly_activity(data.selected_doors, data.lifts)


def door_daily(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return daily door reversals and mean opening time across the selected lifts."""
    data = Dataset(spark, data_dir, scope)
    return doors.aggregate_daily(data.selected_doors, data.lifts)


def reversals_by_floor(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE, wide: bool = False
) -> DataFrame:
    """Return door reversals per lift and floor. ``wide`` pivots to one column per lift listed in ``scope``."""
    if wide and scope.lifts is None:
        raise ValueError("The wide form needs a selection of lifts")
    data = Dataset(spark, data_dir, scope)
    by_floor = doors.reversals_by_floor(data.selected_doors, data.lifts)
    return doors.pivot_by_lift(by_floor, scope.lifts) if wide else by_floor


def fault_dashboard_tiles(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
    total: bool = False,
) -> DataFrame:
    """Return 24-hour error counts, plus errors, safety messages and top category over the time range, with statuses.

    The range defaults to the last week unless set in ``scope``. ``total`` aggregates the selection into one row.
    """
    data, start, end = _load_tile_data(
        spark, data_dir, scope, as_of, clock.WEEK, clock.as_utc(as_of) - clock.DAY
    )
    return faults.tiles(data.faults, data.lifts, as_of, start, end, total)


def faults_by_category(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count controller messages and errors per category, flagging the category with the most errors."""
    data = Dataset(spark, data_dir, scope)
    return faults.by_category(data.faults, data.lifts)


def faults_hourly_by_category(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count controller messages per hour, split into door, drive, safety circuit and other."""
    data = Dataset(spark, data_dir, scope)
    return faults.hourly_by_category(data.faults, data.lifts)


def faults_by_hour_of_day(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count controller messages by local hour of day, split into door, drive, safety circuit and other."""
    data = Dataset(spark, data_dir, scope)
    return faults.by_hour_of_day(data.faults, data.lifts)


def faults_by_floor(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count controller messages by floor, split into door, drive and other."""
    data = Dataset(spark, data_dir, scope)
    return faults.by_floor(data.faults, data.lifts)


def errors_daily(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count controller errors per day across the selected lifts."""
    data = Dataset(spark, data_dir, scope)
    return faults.errors_daily(data.faults, data.lifts)


def recent_faults(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE, n: int = 200
) -> DataFrame:
    """Return the latest ``n`` controller messages with local timestamps, for the fault log."""
    data = Dataset(spark, data_dir, scope)
    return faults.newest(data.faults, data.lifts, n)


def maintenance_dashboard_tiles(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
    total: bool = False,
) -> DataFrame:
    """Return availability, its status and the distance travelled.

    The range defaults to the last 30 days unless set in ``scope``. ``total`` aggregates the selection into one row.
    """
    data = Dataset(spark, data_dir, scope.over(*scope.bounds(as_of, MAINTENANCE_SPAN)))
    return maintenance.tiles(data.availability, data.hourly_stats, data.lifts, total)


def current_status(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the latest availability, operating state and connection state for each lift."""
    data = Dataset(spark, data_dir, scope)
    return maintenance.current_status(data.availability, data.lifts)


def availability_series(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return every availability reading with the per-lift mean and minimum."""
    data = Dataset(spark, data_dir, scope)
    return maintenance.availability_series(data.availability, data.lifts)


def maintenance_series(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    short_labels: bool = False,
) -> DataFrame:
    """Unpivot motor starts, calls, distance and durations to one row per lift, hour and metric."""
    data = Dataset(spark, data_dir, scope)
    return _with_short_labels(
        maintenance.unpivot_metrics(data.hourly_stats, data.lifts), short_labels
    )


def maintenance_series_summary(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the total, mean, minimum and latest value per lift and metric, for the maintenance chart legends."""
    data = Dataset(spark, data_dir, scope)
    return maintenance.summarize_metrics(data.hourly_stats, data.lifts)


def drives_daily(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return daily motor starts and mean idle time across the selected lifts."""
    data = Dataset(spark, data_dir, scope)
    return maintenance.drives_daily(data.hourly_stats, data.lifts)


def lift_daily_scorecard(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return trips, errors, door activity, motor starts and availability per lift and day."""
    data = Dataset(spark, data_dir, scope)
    return maintenance.daily_scorecard(
        data.lifts,
        data.events,
        data.faults,
        data.door_stats,
        data.hourly_stats,
        data.availability,
        scope.doors,
    )


def _with_short_labels(df: DataFrame, short_labels: bool) -> DataFrame:
    """Add a ``short_label`` column with each lift's chart legend label if ``short_labels`` is set."""
    label = labels.short_label(df["elevator_name"], LABEL_RULES)
    return df.withColumn("short_label", label) if short_labels else df


def _load_tile_data(
    spark: SparkSession,
    data_dir: str,
    scope: Scope,
    as_of: datetime,
    span: timedelta,
    recent_start: datetime,
) -> tuple[Dataset, datetime, datetime]:
    """Return ``(dataset, start, end)`` for the tiles; the dataset also covers ``recent_start`` to ``as_of``."""
    start, end = scope.bounds(as_of, span)
    extended_scope = scope.over(min(start, recent_start), max(end, clock.as_utc(as_of)))
    return Dataset(spark, data_dir, extended_scope), start, end
