"""Stateful streaming of each elevator's alert state (ok, pending or firing), with a log of every transition.

Spark keeps state per rule and elevator: its recent windows, plus those still ahead of the service clock. An event-time
timeout is set for the next tick at which the state would change without further input, so an idle elevator returns to
ok on its own, and nothing is logged ahead of the clock. The service clock is the watermark that fires the timeouts.

An updated window revises the log entries it affects. If that period has been evicted from state, the entries are
recomputed from the stored windows instead. The input is one row per window, so busy elevators cause no data skew.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial, reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hoistway.functions import clock
from hoistway.operators import rules
from hoistway.operators.rules import UNBOUNDED_TICKS, LiftRule
from hoistway.storage.folders import stage_temporarily
from hoistway.storage.store import Store
from hoistway.storage.tables import BATCH, Table, to_ddl
from hoistway.streaming import runner
from hoistway.streaming.runner import CATCH_UP, TriggerConfig

LOOKBACK = 3 * clock.HOUR

_LIFT_TICK_KEY = ["elevator_id", "tick"]
_TICK_MS = UNBOUNDED_TICKS.every // timedelta(milliseconds=1)
_SENTINEL_TICK = -(2**62)
_STATE_SCHEMA = (
    "evaluated long, forgotten long, ticks array<long>, batches array<long>, readings array<double>, "
    "breaches array<boolean>"
)
_OUTPUT_COLUMNS = {
    "rule_name": "string",
    "elevator_id": "bigint",
    "tick_no": "bigint",
    "previous_state": "string",
    "state": "string",
    "rule_value": "double",
    "withdrawn": "boolean",
}


class WindowReading(NamedTuple):
    """A window's value as of a given batch of its table."""

    batch: int
    value: float
    breached: bool


class StateLogEntry(NamedTuple):
    """A state transition to log or withdraw. If ``state`` is None, a tick to recompute from the stored windows."""

    tick: int
    previous_state: str | None = None
    state: str | None = None
    value: float | None = None
    withdrawn: bool = False


@dataclass
class AlertStateTracker:
    """Streaming state for one rule and elevator. Ticks are integers, and a breach stays pending for ``waiting`` ticks.

    Transitions are logged up to the tick ``evaluated``, and ``forgotten`` is the tick of the latest evicted window.
    """

    waiting: int
    if_empty: float
    evaluated: int = _SENTINEL_TICK
    forgotten: int = _SENTINEL_TICK
    windows: dict[int, WindowReading] = field(default_factory=dict)

    def advance(
        self, updates: list[tuple[int, WindowReading]], now: int, lookback: int
    ) -> list[StateLogEntry]:
        """Apply window updates, advance to the tick ``now``, and return the resulting changes to the log."""
        logged = {entry for entry in self._changes() if entry.tick <= self.evaluated}
        recompute_ticks = set()
        for tick, reading in updates:
            recompute_ticks.update(
                range(tick, min(tick, self.forgotten) + self._reach + 1)
            )
            if tick > self.forgotten:
                self.windows[tick] = max(reading, self.windows.get(tick, reading))
        self.evaluated = max(self.evaluated, now)
        current = {entry for entry in self._changes() if entry.tick <= self.evaluated}
        withdrawn = {
            entry.tick: entry._replace(withdrawn=True) for entry in logged - current
        }
        for tick in sorted(
            tick
            for tick in self.windows
            if tick + self._reach + lookback <= self.evaluated
        ):
            self.forgotten = tick
            del self.windows[tick]
        return [
            *(withdrawn | {entry.tick: entry for entry in current - logged}).values(),
            *map(StateLogEntry, recompute_ticks),
        ]

    def next_due(self, lookback: int) -> int | None:
        """Return the tick of the next transition given no new input, or else the last window's eviction tick."""
        future_ticks = (
            entry.tick for entry in self._changes() if entry.tick > self.evaluated
        )
        return (
            next(future_ticks, max(self.windows) + self._reach + lookback)
            if self.windows
            else None
        )

    @property
    def _reach(self) -> int:
        """The number of preceding ticks that a log entry depends on."""
        return self.waiting + 1

    def _changes(self) -> Iterator[StateLogEntry]:
        """Yield state transitions in tick order, using only the windows held in state."""
        breached_ticks = {
            tick for tick, reading in self.windows.items() if reading.breached
        }
        streak, previous_state = 0, rules.OK
        for tick in sorted(breached_ticks | {tick + 1 for tick in breached_ticks}):
            streak = streak + 1 if tick in breached_ticks else 0
            state = (
                rules.FIRING
                if streak > self.waiting
                else rules.PENDING if streak else rules.OK
            )
            if state != previous_state and tick > self.forgotten + self._reach:
                yield StateLogEntry(
                    tick,
                    previous_state,
                    state,
                    self.windows[tick].value if tick in self.windows else self.if_empty,
                )
            previous_state = state


def start_alert_states(
    store: Store,
    log: Table,
    watched: Mapping[Table, LiftRule],
    now: Column,
    hold: timedelta = rules.PENDING_DURATION,
    cadence: TriggerConfig = CATCH_UP,
    lookback: timedelta = LOOKBACK,
) -> StreamingQuery:
    """Start a query that evaluates each ``watched`` window table against its rule and updates ``log`` up to ``now``.

    Entries invalidated by later windows stay in the log, marked ``withdrawn``. ``lookback`` bounds the state size.
    """

    def read_rule_values(table: Table) -> DataFrame:
        rule = watched[table]
        values_df = runner.read_store_stream(store, table).withColumns(
            {"rule_name": lit(rule.name), "rule_value": rule.value}
        )
        tick_no = UNBOUNDED_TICKS.number("tick").alias("tick_no")
        return values_df.select(
            "rule_name",
            "elevator_id",
            tick_no,
            BATCH,
            "rule_value",
            rule.breached.alias("breached"),
        )

    def apply_batch(entries_df: DataFrame, _: int) -> None:
        with stage_temporarily(
            log.conform(
                entries_df.withColumn("tick", UNBOUNDED_TICKS.time(col("tick_no")))
            )
        ) as batch_df, store.turn(log):
            resolved_df = batch_df.where(isnotnull("state"))
            unresolved_df = batch_df.where(isnull("state")).select(*log.key)
            if not (store.holds(log) and resolved_df.isEmpty()):
                store.upsert(log, resolved_df)
            if not unresolved_df.isEmpty():
                revise_state_log(store, log, watched, unresolved_df, hold)

    # Only the heartbeat row has an event time, so the watermark never drops a window as late data.
    stream_df = runner.with_heartbeat(
        reduce(DataFrame.union, map(read_rule_values, watched))
    )
    timestamped_df = stream_df.withColumns(
        {"now": UNBOUNDED_TICKS.number(now), "clock": when(col("is_heartbeat"), now)}
    )
    if_empty = {rule.name: rule.if_empty for rule in watched.values()}
    update_state = partial(
        _update_alert_state,
        if_empty,
        UNBOUNDED_TICKS.covering(hold),
        UNBOUNDED_TICKS.covering(lookback),
    )
    grouped = timestamped_df.withWatermark("clock", "0 seconds").groupBy(
        "rule_name", "elevator_id"
    )
    changes_df = grouped.applyInPandasWithState(
        update_state,
        to_ddl(_OUTPUT_COLUMNS),
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return runner.start(log.name, changes_df, store, apply_batch, cadence)


def revise_state_log(
    store: Store,
    log: Table,
    watched: Mapping[Table, LiftRule],
    keys_df: DataFrame,
    hold: timedelta,
) -> None:
    """Recompute the log entries for the given (rule, elevator, tick) keys from the stored windows within ``hold``."""

    def recompute_changes(table: Table) -> DataFrame:
        rule_keys_df = keys_df.where(col("rule_name") == watched[table].name)
        required_ticks_df = rules.expand_ticks(
            rule_keys_df, UNBOUNDED_TICKS.covering(hold) + 1, 0
        )
        store.recover(table)
        windows_df = store.read_around(table, required_ticks_df).join(
            required_ticks_df, _LIFT_TICK_KEY, "left_semi"
        )
        return rules.detect_state_changes(windows_df, watched[table], hold)

    with store.turn(*watched):
        candidate_dfs = (
            store.read_around(log, keys_df),
            reduce(DataFrame.union, map(recompute_changes, watched)),
        )
        logged_df, recomputed_df = (
            df.join(keys_df, list(log.key), "left_semi") for df in candidate_dfs
        )
        store.upsert(log, rules.reconcile_state_log(logged_df, recomputed_df, log.key))


def _update_alert_state(
    if_empty: Mapping[str, float],
    waiting: int,
    lookback: int,
    key: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    input_columns = ("now", "tick_no", BATCH, "rule_value", "breached")
    rows = [
        row
        for batch in batches
        for row in zip(*(batch[name].tolist() for name in input_columns), strict=True)
    ]
    if key[0] not in if_empty:
        return
    tracker = AlertStateTracker(waiting, if_empty[key[0]])
    if state.exists:
        tracker.evaluated, tracker.forgotten, *columns = state.get
        tracker.windows = {
            tick: WindowReading(*reading)
            for tick, *reading in zip(*columns, strict=True)
        }
    updates = [
        (int(tick), WindowReading(int(batch_id), value, bool(breached)))
        for _, tick, batch_id, value, breached in rows
    ]
    now = max([state.getCurrentWatermarkMs() // _TICK_MS, *(row[0] for row in rows)])
    entries = tracker.advance(updates, now, lookback)
    columns = (
        [getattr(reading, name) for reading in tracker.windows.values()]
        for name in WindowReading._fields
    )
    state.update(
        (tracker.evaluated, tracker.forgotten, list(tracker.windows), *columns)
    )
    if (timeout_tick := tracker.next_due(lookback)) is not None:
        # Subtract 1 ms because a timeout only fires once the watermark has passed it.
        state.setTimeoutTimestamp(timeout_tick * _TICK_MS - 1)
    if entries:
        yield pd.DataFrame(
            [(*key, *entry) for entry in entries], columns=list(_OUTPUT_COLUMNS)
        )
