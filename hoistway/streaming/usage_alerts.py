"""Evaluate the fleet-wide no-data and trip-deviation alert rules at each clock tick.

The rules read fleet trip counts in ten-minute buckets: a few thousand rows regardless of fleet size, retained
longer than the raw events. A heartbeat triggers each micro-batch, so missing data is detected even with no input.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hoistway.functions import clock
from hoistway.operators import rules
from hoistway.operators.rules import UNBOUNDED_TICKS, TICK_INTERVAL, Ticks
from hoistway.storage.store import Store
from hoistway.storage.tables import FLEET_TRIPS, USAGE_ALERTS, USAGE_CLOCK
from hoistway.streaming import runner
from hoistway.streaming.runner import CATCH_UP, TriggerConfig

# Rule name -> (rule function, value column, pending duration).
_RULES = {
    "no_data": (rules.no_data, "event_count", rules.PENDING_DURATION),
    "trip_deviation": (rules.trip_deviation, "deviation_pct", rules.DEVIATION_HOLD),
}
_BASELINE_LOOKBACK = rules.BASELINE_WEEKS * clock.WEEK
_WARMUP_PERIOD = (UNBOUNDED_TICKS.covering(rules.DEVIATION_HOLD) + 1) * TICK_INTERVAL


def start_usage_rules(
    store: Store, now: Column, since: datetime, cadence: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Start a streaming query that maintains ``usage_alerts`` for the ticks from ``since`` to ``now``.

    Each micro-batch evaluates the ticks elapsed since the previous batch and re-evaluates those after a changed count.
    """
    first_tick = clock.ceil_to_period(since, TICK_INTERVAL)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store.create(USAGE_ALERTS)
        store.recover(USAGE_CLOCK)
        earliest_change, current_tick = _aggregate_to_ticks(
            batch_df, F.min("bucket"), F.max("now")
        )
        (last_evaluated,) = _aggregate_to_ticks(store.read(USAGE_CLOCK), F.max("tick"))
        last_valid = (
            min(last_evaluated, earliest_change or last_evaluated)
            if last_evaluated
            else first_tick - TICK_INTERVAL
        )
        start = max(first_tick, last_valid + TICK_INTERVAL)
        end = max(current_tick or last_valid, last_evaluated or last_valid)
        if start <= end:
            _evaluate_rules(
                store, Ticks(max(first_tick, start - _WARMUP_PERIOD), end), start
            )
            store.overwrite(
                USAGE_CLOCK, USAGE_CLOCK.row(store.spark, tick=clock.instant(end))
            )

    trip_counts = runner.read_store_stream(store, FLEET_TRIPS).filter(
        clock.between("bucket", first_tick - _BASELINE_LOOKBACK, datetime.max)
    )
    stream = runner.with_heartbeat(trip_counts).select("bucket", now.alias("now"))
    return runner.start(USAGE_ALERTS.name, stream, store, process_batch, cadence)


def _evaluate_rules(store: Store, ticks: Ticks, start: datetime) -> None:
    """Upsert the state transitions from ``start`` onwards. Earlier ticks only establish each rule's prior state."""

    def get_transitions(rule_name: str) -> DataFrame:
        rule, value_column, pending_duration = _RULES[rule_name]
        states = rules.with_states(
            rule(trips, ticks, weight="trips").drop("state"), ticks, pending_duration
        )
        transitions = states.filter(
            (col("state") != col("previous_state")) & clock.between("tick", start, None)
        )
        return transitions.withColumns(
            {
                "rule_name": lit(rule_name),
                "rule_value": col(value_column),
                "withdrawn": lit(False),
            }
        )

    with store.turn(FLEET_TRIPS, USAGE_ALERTS):
        store.recover(FLEET_TRIPS)
        trips = store.read(
            FLEET_TRIPS, ticks.start - _BASELINE_LOOKBACK, ticks.end
        ).withColumnRenamed("bucket", "ts")
        computed_alerts = DataFrame.union(
            *(USAGE_ALERTS.conform(get_transitions(rule_name)) for rule_name in _RULES)
        )
        stored_alerts = store.read(USAGE_ALERTS, start, ticks.end)
        store.upsert(
            USAGE_ALERTS,
            rules.reconcile_state_log(stored_alerts, computed_alerts, USAGE_ALERTS.key),
        )


def _aggregate_to_ticks(
    df: DataFrame, *timestamp_aggs: Column
) -> list[datetime | None]:
    """Evaluate each timestamp aggregate and round it down to a tick. A null aggregate yields ``None``."""
    tick_indices = df.agg(*map(UNBOUNDED_TICKS.number, timestamp_aggs)).first()
    return [
        None if index is None else clock.EPOCH + index * TICK_INTERVAL
        for index in tick_indices
    ]
