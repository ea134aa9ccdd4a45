"""Tests for stateful streaming services: state stays bounded and survives restarts, and late rows are not dropped."""

from functools import partial
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoistway.functions.clock import DAY, HOUR, MINUTE, SECOND
from hoistway.operators.usage import last_known_floor
from hoistway.sources.dataset import Dataset
from hoistway.storage import tables
from hoistway.storage.store import Store
from hoistway.storage.tables import AVAILABILITY, AVAILABILITY_ALERTS, EVENTS
from hoistway.streaming import monitors, runner, windows
from hoistway.streaming.alert_states import WindowReading, AlertStateTracker
from tests.building import at, make_event, make_fact, collect_sorted_rows
from tests.comparing import assert_results_equal

pytestmark = pytest.mark.usefixtures("two_partitions")

TEN_AM = at("2025-03-01 10:00")


def get_state_operator_progress(query):
    """Wait for the query to terminate and return its state operator's progress for each recent micro-batch."""
    query.awaitTermination()
    return [progress.stateOperators[0] for progress in query.recentProgress]


def test_last_known_floor_keeps_one_state_row_per_lift(spark, snapshot, store_dir):
    store = Store(spark, store_dir)
    for days, elevator_ids in [(0, (1, 2, 3)), (400, (1,)), (-5, (1, 2))]:
        snapshot.add(
            EVENTS,
            *(
                make_event(elevator_id, TEN_AM + days * DAY + n * MINUTE, days % 7 + n)
                for elevator_id in elevator_ids
                for n in (0, 1)
            )
        )
        (state_progress,) = get_state_operator_progress(
            monitors.start_last_known_floor(
                store, runner.read_landing_stream(spark, snapshot.folder, EVENTS)
            )
        )
        assert state_progress.numRowsTotal == 3 and any(
            name.startswith("rocksdb") for name in state_progress.customMetrics
        )
    assert list(Path(runner.checkpoint(store, "last_known_floor")).rglob("*.changelog"))
    assert_results_equal(
        store.read(tables.LAST_KNOWN_FLOOR),
        last_known_floor(Dataset(spark, snapshot.folder).events),
    )
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_SETTINGS)


def test_timer_resolves_alert_without_new_data_and_logs_no_future_transitions(
    spark, snapshot, store_dir
):
    def run_alerts_until(minutes):
        monitors.stream_availability_alerts(
            spark, snapshot.folder, store_dir, as_of=TEN_AM + minutes * MINUTE
        )
        entries = collect_sorted_rows(
            spark.read.parquet(AVAILABILITY_ALERTS.path(store_dir)),
            "tick",
            "state",
            "rule_value",
        )
        return [((tick - TEN_AM) // MINUTE, *rest) for tick, *rest in entries]

    snapshot.add(AVAILABILITY, make_fact(1, TEN_AM, availability_pct=91.0))
    expected_log = [(10, "pending", 91.0), (20, "firing", 91.0), (70, "ok", 100.0)]
    assert run_alerts_until(19) == expected_log[:1]
    assert run_alerts_until(69) == expected_log[:2]
    assert run_alerts_until(70) == expected_log


def compute_reference_state_log(window_values, pending_ticks, now):
    consecutive_breaches, previous_state = 0, "ok"
    for tick in range(now + 1):
        value = window_values.get(tick, 0.0)
        consecutive_breaches = consecutive_breaches + 1 if value > 1 else 0
        state = (
            "ok"
            if not consecutive_breaches
            else "pending" if consecutive_breaches <= pending_ticks else "firing"
        )
        if state != previous_state:
            yield tick, (previous_state, state, value)
        previous_state = state


ARRIVALS = st.dictionaries(
    st.integers(0, 20), st.sampled_from([1.0, 2.0, 3.0]), max_size=12
)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.tuples(ARRIVALS, st.integers(0, 8)), max_size=8),
    st.integers(0, 2),
    st.integers(0, 4),
)
def test_incremental_log_matches_full_recompute_for_any_arrival_order(
    batches, pending_ticks, lookback
):
    tracker, all_windows, log, now = AlertStateTracker(pending_ticks, 0.0), {}, {}, 0
    get_next_due = partial(tracker.next_due, lookback)
    for batch_id, (batch_windows, elapsed_ticks) in enumerate(batches):
        all_windows, now = all_windows | batch_windows, now + elapsed_ticks
        expected = dict(compute_reference_state_log(all_windows, pending_ticks, now))
        if batch_windows or (get_next_due() is not None and get_next_due() <= now):
            new_readings = [
                (tick, WindowReading(batch_id, value, value > 1))
                for tick, value in batch_windows.items()
            ]
            entries = tracker.advance(new_readings, now, lookback)
            assert len({entry.tick for entry in entries}) == len(entries)
            for entry in entries:
                assert entry.tick <= now
                log[entry.tick] = (
                    None
                    if entry.withdrawn
                    else entry[1:4] if entry.state else expected.get(entry.tick)
                )
            assert get_next_due() is None or get_next_due() > now
            assert all(
                tick > now - lookback - pending_ticks - 1 for tick in tracker.windows
            )
        assert {tick: entry for tick, entry in log.items() if entry} == expected
