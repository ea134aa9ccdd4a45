"""Threshold alert rules, evaluated at regular ticks so that the same call can also replay history.

Fact rows are pre-aggregated to one row per tick interval and are never range-joined to ticks. A window
includes its start and excludes its tick. A breached rule is ``pending`` until the breach has lasted for
the ``hold`` duration, and ``firing`` from then on.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    from_utc_timestamp,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from hoistway.functions import clock
from hoistway.functions.numeric import mean_below
from hoistway.operators import keyed
from hoistway.operators.faults import is_error

OK = "ok"
PENDING = "pending"
FIRING = "firing"
ERROR = "error"
TICK_INTERVAL = 10 * clock.MINUTE
PENDING_DURATION = 5 * clock.MINUTE

NO_DATA_SPAN, MIN_EVENTS = 6 * clock.HOUR, 1
ERROR_SPAN, MAX_ERRORS = clock.HOUR, 5
AVAILABILITY_SPAN = clock.HOUR
MIN_AVAILABILITY_PCT = 95.0
BASELINE_WEEKS = 4
MAX_DEVIATION_PCT = 50.0
DEVIATION_HOLD = 15 * clock.MINUTE

SEVERITIES = {
    "no_data": "warning",
    "trip_deviation": "info",
    "error_rate": "critical",
    "low_availability": "critical",
}

_TICKS_PER_BLOCK = 1024

# Maps each count column of the trip deviation rule to its offset in weeks before the tick.
_WEEK_OFFSETS = {
    "trips_today": 0,
    **{f"week_{weeks}": weeks for weeks in range(BASELINE_WEEKS + 1)},
}


@dataclass(frozen=True)
class Ticks:
    """Evenly spaced evaluation times from ``start`` to ``end`` inclusive. Unbounded if ``end`` is None."""

    start: datetime = clock.EPOCH
    end: datetime | None = None
    every: timedelta = TICK_INTERVAL

    def __post_init__(self):
        if self.every <= timedelta(0):
            raise ValueError("The tick interval must be positive")

    def number(self, ts: Column | str, offset: timedelta = timedelta(0)) -> Column:
        """Return the index of the last tick at or before ``ts + offset``; ``start`` is tick 0."""
        return clock.period_index(ts, self.every, clock.as_utc(self.start) - offset)

    def time(self, tick_no: Column) -> Column:
        return timestamp_micros(
            tick_no * (self.every // clock.MICROSECOND) + clock.epoch_micros(self.start)
        )

    def count(self) -> int:
        if self.end is None:
            raise ValueError("A fleet-wide rule needs ticks that end")
        return (clock.as_utc(self.end) - clock.as_utc(self.start)) // self.every + 1

    def covering(self, hold: timedelta) -> int:
        """Convert ``hold`` to a number of ticks, rounding up."""
        return math.ceil(hold / self.every)


UNBOUNDED_TICKS = Ticks()


@dataclass(frozen=True, eq=False)
class LiftRule:
    """An alert rule evaluated per lift.

    ``value`` computes a window's ``rule_value``, ``if_empty`` is the default for an empty window, and
    ``breached`` is a predicate on ``rule_value``. An empty window must not be ``breached``, so that a lift
    that stops reporting returns to ok.
    """

    name: str
    value: Column
    if_empty: float
    breached: Column


def no_data(
    events: DataFrame,
    ticks: Ticks,
    threshold: int = MIN_EVENTS,
    hold: timedelta = PENDING_DURATION,
    weight: str | None = None,
) -> DataFrame:
    """Evaluate the fleet-wide no-data rule: fewer than ``threshold`` events in six hours.

    Each row counts as one event unless ``weight`` names a column of event counts.
    """
    counts = window_totals(
        events, ticks, NO_DATA_SPAN, {"event_count": _trip_count(weight)}
    )
    return _evaluate_fleet_rule(
        counts, col("event_count") < threshold, ticks, hold, "no_data"
    )


def error_rate(
    faults: DataFrame,
    ticks: Ticks,
    threshold: int = MAX_ERRORS,
    hold: timedelta = PENDING_DURATION,
) -> DataFrame:
    """Evaluate the fleet-wide error-rate rule: more than ``threshold`` errors in an hour."""
    return _evaluate_fleet_rule(
        error_windows(faults, ticks),
        col("error_count") > threshold,
        ticks,
        hold,
        "error_rate",
    )


def low_availability(
    snapshots: DataFrame,
    ticks: Ticks,
    threshold: float = MIN_AVAILABILITY_PCT,
    hold: timedelta = PENDING_DURATION,
) -> DataFrame:
    """Evaluate the fleet-wide availability rule: hourly mean below ``threshold``. Empty windows count as 100%."""
    means = (
        availability_windows(snapshots, ticks)
        .withColumn("mean_pct", _mean_pct())
        .drop("pct_sum")
    )
    return _evaluate_fleet_rule(
        means, mean_below(col("mean_pct"), threshold), ticks, hold, "low_availability"
    )


def trip_deviation(
    events: DataFrame,
    ticks: Ticks,
    threshold: float = MAX_DEVIATION_PCT,
    hold: timedelta = DEVIATION_HOLD,
    zone: str = clock.LOCAL_ZONE,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Evaluate whether trips since local midnight deviate from the baseline by more than ``threshold`` percent.

    The rule is fleet-wide, or is evaluated for each group of ``keys`` that has events. Each row counts as one
    event unless ``weight`` names a column of event counts.

    The baseline is the mean trip count per UTC day for the same weekday in the four weeks before the tick. The
    first and last of these days are partial, days without events are excluded, and the baseline is at least 1.
    """
    counts = _weekday_counts(
        _tick_contributions(events, ticks, zone, keys, weight), ticks, zone, keys
    )
    baseline_counts = [col(f"week_{weeks}") for weeks in range(BASELINE_WEEKS + 1)]
    baseline_total = greatest(sum(baseline_counts), lit(1))
    active_days = greatest(
        sum((count > 0).cast("int") for count in baseline_counts), lit(1)
    )
    deviations = counts.select(
        *keys,
        "tick",
        "trips_today",
        (baseline_total / active_days).alias("baseline"),
        (
            100
            * F.abs(col("trips_today") * active_days - baseline_total)
            / baseline_total
        ).alias("deviation_pct"),
    )
    return _evaluate_fleet_rule(
        deviations,
        col("deviation_pct") > threshold,
        ticks,
        hold,
        "trip_deviation",
        keys,
    )


def error_windows(
    faults: DataFrame, ticks: Ticks = UNBOUNDED_TICKS, keys: Sequence[str] = ()
) -> DataFrame:
    return window_totals(
        faults.filter(is_error()),
        ticks,
        ERROR_SPAN,
        {"error_count": F.count("*")},
        keys,
    )


def availability_windows(
    snapshots: DataFrame, ticks: Ticks = UNBOUNDED_TICKS, keys: Sequence[str] = ()
) -> DataFrame:
    measures = {"readings": F.count("*"), "pct_sum": F.sum("availability_pct")}
    return window_totals(
        snapshots.filter(isnotnull("availability_pct")),
        ticks,
        AVAILABILITY_SPAN,
        measures,
        keys,
    )


def error_episodes(
    faults: DataFrame, threshold: int = MAX_ERRORS, hold: timedelta = PENDING_DURATION
) -> DataFrame:
    """Evaluate the error-rate rule per lift, returning one row for each run of consecutive breached ticks."""
    breached = error_windows(faults, keys=["elevator_id"]).filter(
        col("error_count") > threshold
    )
    tick_no = UNBOUNDED_TICKS.number("tick")
    hold_ticks = UNBOUNDED_TICKS.covering(hold)
    # Each window partition has at most one row per tick, regardless of the lift's error count.
    run_id = tick_no - row_number().over(
        Window.partitionBy("elevator_id").orderBy("tick")
    )
    return (
        breached.withColumn("run", run_id)
        .groupBy("elevator_id", "run")
        .agg(
            F.min("tick").alias("pending_at"),
            when(
                F.count("*") > hold_ticks,
                UNBOUNDED_TICKS.time(F.min(tick_no) + hold_ticks),
            ).alias("fired_at"),
            UNBOUNDED_TICKS.time(F.max(tick_no) + 1).alias("resolved_at"),
            F.max("error_count").alias("peak_errors"),
        )
        .drop("run")
    )


def silence_episodes(
    events: DataFrame,
    lifts: DataFrame,
    since: datetime,
    as_of: datetime,
    span: timedelta = NO_DATA_SPAN,
    hold: timedelta = PENDING_DURATION,
) -> DataFrame:
    """Evaluate the no-data rule per lift, returning one row for each data gap of at least ``span``.

    Only gaps detected at a tick up to ``as_of`` are included. ``resolved_at`` is null while a gap is ongoing.
    A lift with no events has a null ``last_seen``, and its gap is measured from ``since``, the start of the data.
    """
    # Each window partition has at most one row per tick, regardless of the lift's event count.
    active_ticks = events.groupBy(
        "elevator_id", (UNBOUNDED_TICKS.number("ts") + 1).alias("tick_no")
    ).agg(F.max("ts").alias("ts"))
    gaps = active_ticks.withColumn(
        "next_heard",
        lead("tick_no").over(Window.partitionBy("elevator_id").orderBy("tick_no")),
    )
    gaps = gaps.join(lifts.select("elevator_id"), "elevator_id", "full")
    pending_tick = (
        UNBOUNDED_TICKS.number(coalesce("ts", clock.instant(since)), span) + 1
    )
    as_of_tick = UNBOUNDED_TICKS.number(clock.instant(as_of))
    firing_tick = pending_tick + UNBOUNDED_TICKS.covering(hold)
    end_tick = least("next_heard", as_of_tick + 1)
    return gaps.filter(pending_tick < end_tick).select(
        "elevator_id",
        col("ts").alias("last_seen"),
        UNBOUNDED_TICKS.time(pending_tick).alias("pending_at"),
        when(firing_tick < end_tick, UNBOUNDED_TICKS.time(firing_tick)).alias(
            "fired_at"
        ),
        when(end_tick <= as_of_tick, UNBOUNDED_TICKS.time(end_tick)).alias(
            "resolved_at"
        ),
    )


def availability_rule(threshold: float = MIN_AVAILABILITY_PCT) -> LiftRule:
    """Build the low-availability rule for per-lift ``availability_windows``."""
    return LiftRule(
        "low_availability", _mean_pct(), 100.0, mean_below(col("rule_value"), threshold)
    )


def error_rule(threshold: int = MAX_ERRORS) -> LiftRule:
    """Build the error-rate rule for per-lift ``error_windows``."""
    return LiftRule(
        "error_rate",
        col("error_count").cast("double"),
        0.0,
        col("rule_value") > threshold,
    )


def detect_state_changes(
    windows: DataFrame, rule: LiftRule, hold: timedelta = PENDING_DURATION
) -> DataFrame:
    """Return the ticks at which a lift's alert state changes under ``rule``."""
    # Add an empty window after each breached one so that a lift that stops reporting returns to ok.
    current_window = struct("tick", "rule_value")
    next_window = struct(
        clock.shift_timestamp("tick", UNBOUNDED_TICKS.every).alias("tick"),
        lit(None).cast("double").alias("rule_value"),
    )
    evaluations = (
        windows.withColumn("rule_value", rule.value)
        .select(
            "elevator_id",
            inline(
                when(rule.breached, array(current_window, next_window)).otherwise(
                    array(current_window)
                )
            ),
        )
        .groupBy("elevator_id", "tick")
        .agg(coalesce(F.max("rule_value"), lit(rule.if_empty)).alias("rule_value"))
    )
    states = with_states(
        evaluations.withColumn("breached", rule.breached),
        UNBOUNDED_TICKS,
        hold,
        ["elevator_id"],
    )
    changes = states.filter(col("state") != col("previous_state"))
    rule_name = lit(rule.name).alias("rule_name")
    return changes.select(
        rule_name, "elevator_id", "tick", "previous_state", "state", "rule_value"
    )


def reconcile_state_log(
    logged_changes: DataFrame, current_changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``current_changes`` into ``logged_changes``, marking unmatched logged rows as ``withdrawn``."""
    withdrawn = logged_changes.withColumn("withdrawn", lit(True))
    return keyed.upsert(
        withdrawn, current_changes.withColumn("withdrawn", lit(False)), key
    )


def expand_ticks(ticks: DataFrame, before: int, after: int) -> DataFrame:
    """Expand each ``(elevator_id, tick)`` by ``before`` preceding and ``after`` following ticks, then deduplicate."""
    tick_no = UNBOUNDED_TICKS.number("tick")
    expanded = ticks.select(
        "elevator_id",
        explode(sequence(tick_no - before, tick_no + after)).alias("tick_no"),
    )
    return expanded.distinct().select(
        "elevator_id", UNBOUNDED_TICKS.time(col("tick_no")).alias("tick")
    )


def window_totals(
    facts: DataFrame,
    ticks: Ticks,
    span: timedelta,
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate additive ``measures`` over a sliding window of length ``span`` ending at each tick.

    Without ``keys``, every tick has a row, with zeros for empty windows. With ``keys``, only non-empty windows
    are returned.
    """
    first_tick = ticks.number("ts") + 1
    last_tick = ticks.number("ts", span)
    intervals = facts.groupBy(
        *keys, first_tick.alias("first"), last_tick.alias("last")
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    tick_range = when(col("first") <= col("last"), sequence("first", "last"))
    partial_totals = intervals.select(
        *keys, explode(tick_range).alias("tick_no"), *measures
    )
    if not keys:
        partial_totals = _fill_missing_ticks(
            partial_totals.filter(_tick_in_range(ticks)), ticks
        )
    totals = partial_totals.groupBy(*keys, "tick_no").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select(*keys, ticks.time(col("tick_no")).alias("tick"), *measures)


def with_states(
    evaluations: DataFrame, ticks: Ticks, hold: timedelta, keys: Sequence[str] = ()
) -> DataFrame:
    """Derive ``state`` and ``previous_state`` from ``tick`` and ``breached``. Missing ticks count as not breached.

    A state depends only on the last few ticks, so rows are partitioned into time blocks and processed in
    parallel. The trailing ticks of each block are copied into the next one to provide its lookback.
    """
    hold_ticks = ticks.covering(hold)
    block_length = ticks.every * max(_TICKS_PER_BLOCK, hold_ticks + 1)
    primary_block = clock.period_index("tick", block_length)
    overlap_block = clock.period_index(
        "tick", block_length, clock.EPOCH - ticks.every * (hold_ticks + 1)
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("tick_no")

    def compute_state(lag: int) -> Column:
        def count_breaches(lookback: int) -> Column:
            return count_if("breached").over(
                block_window.rangeBetween(-lag - lookback, -lag)
            )

        return (
            when(count_breaches(hold_ticks) > hold_ticks, FIRING)
            .when(count_breaches(0) > 0, PENDING)
            .otherwise(OK)
        )

    return (
        evaluations.withColumn("block", explode(sequence(primary_block, overlap_block)))
        .withColumn("tick_no", ticks.number("tick"))
        .withColumns({"state": compute_state(0), "previous_state": compute_state(1)})
        .filter(col("block") == primary_block)
        .drop("block", "tick_no")
    )


def _weekday_counts(
    contributions: DataFrame, ticks: Ticks, zone: str, keys: Sequence[str]
) -> DataFrame:
    """Compute ``trips_today`` and the baseline day counts ``week_0`` to ``week_4`` for each tick.

    Each event is assigned to one tick of every day it affects. Window sums propagate it to that day's
    other ticks, which avoids joining the event to every tick that counts it.
    """
    per_tick = (
        _fill_missing_ticks(contributions, ticks, keys)
        .groupBy(*keys, "tick_no")
        .agg(
            *(
                F.sum(when(col("part") == column, col("trips")).otherwise(0)).alias(
                    column
                )
                for column in _WEEK_OFFSETS
            )
        )
        .withColumn("tick", ticks.time(col("tick_no")))
        .withColumns(
            {
                "utc_day": clock.utc_day("tick"),
                "local_day": clock.local_day("tick", zone),
            }
        )
    )
    running_window = Window.partitionBy(*keys, "utc_day").orderBy("tick_no")
    full_day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    _, today_col, *full_day_cols, oldest_col = _WEEK_OFFSETS
    counts = per_tick.withColumns(
        {
            "trips_today": F.sum("trips_today").over(
                Window.partitionBy(*keys, "local_day").orderBy("tick_no")
            ),
            today_col: F.sum(today_col).over(running_window),
            **{column: F.sum(column).over(full_day_window) for column in full_day_cols},
            oldest_col: F.sum(oldest_col).over(full_day_window)
            - F.sum(oldest_col).over(running_window)
            + col(oldest_col),
        }
    )
    return counts.filter(_tick_in_range(ticks))


def _tick_contributions(
    events: DataFrame, ticks: Ticks, zone: str, keys: Sequence[str], weight: str | None
) -> DataFrame:
    """Return ``(tick_no, part, trips)`` for time buckets sized so that none crosses a tick or midnight."""
    alignments = (
        ticks.every,
        clock.as_utc(ticks.start) - clock.EPOCH,
        15 * clock.MINUTE,
    )
    bucket_size = (
        math.gcd(*(duration // clock.MICROSECOND for duration in alignments))
        * clock.MICROSECOND
    )
    buckets = events.groupBy(
        *keys, clock.period_start("ts", bucket_size).alias("ts")
    ).agg(_trip_count(weight).alias("trips"))
    weeks, shifted_ts = col("weeks"), col("then")
    # Today's buckets count from the next tick on, and the oldest day's until the last tick whose window includes them.
    # Buckets from the days in between count for the whole day, so they are assigned to its first tick.
    tick_no = (
        when(weeks == 0, ticks.number(shifted_ts) + 1)
        .when(weeks == BASELINE_WEEKS, ticks.number(shifted_ts))
        .otherwise(
            ticks.number(
                clock.period_start(shifted_ts, clock.DAY),
                ticks.every - clock.MICROSECOND,
            )
        )
    )

    def get_day(ts: Column) -> Column:
        return clock.utc_day(
            when(col("part") == "trips_today", from_utc_timestamp(ts, zone)).otherwise(
                ts
            )
        )

    week_offset_map = map_from_arrays(
        lit(list(_WEEK_OFFSETS)), lit(list(_WEEK_OFFSETS.values()))
    )
    return (
        buckets.select("*", explode(week_offset_map).alias("part", "weeks"))
        .withColumn(
            "then",
            timestamp_micros(
                unix_micros("ts") + weeks * (clock.WEEK // clock.MICROSECOND)
            ),
        )
        .withColumn("tick_no", tick_no)
        .withColumn(
            "trips",
            when(
                get_day(ticks.time(col("tick_no"))) == get_day(shifted_ts), col("trips")
            ),
        )
        .select(*keys, "tick_no", "part", "trips")
    )


def _evaluate_fleet_rule(
    metrics: DataFrame,
    is_breached: Column,
    ticks: Ticks,
    hold: timedelta,
    rule_name: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    states = with_states(metrics.withColumn("breached", is_breached), ticks, hold, keys)
    return states.drop("previous_state").withColumn(
        "severity", lit(SEVERITIES[rule_name])
    )


def _fill_missing_ticks(
    df: DataFrame, ticks: Ticks, keys: Sequence[str] = ()
) -> DataFrame:
    all_ticks = df.sparkSession.range(ticks.count()).toDF("tick_no")
    if keys:
        tick_range = sequence(lit(0), lit(ticks.count() - 1))
        all_ticks = (
            df.select(*keys).distinct().withColumn("tick_no", explode(tick_range))
        )
    value_cols = [column for column in df.columns if column not in keys]
    return df.unionByName(all_ticks, allowMissingColumns=True).fillna(0, value_cols)


def _tick_in_range(ticks: Ticks) -> Column:
    return col("tick_no").between(0, ticks.count() - 1)


def _trip_count(weight: str | None) -> Column:
    return F.sum(weight) if weight else F.count("*")


def _mean_pct() -> Column:
    return coalesce(try_divide("pct_sum", "readings"), lit(100.0))
