"""Tests for concurrently running feeds: trigger intervals, failure isolation and recorded metrics."""

from random import Random

import pytest

from hoistway.functions.clock import HOUR, SECOND
from hoistway.plans import feed_health, loads
from hoistway.plans.defaults import AS_OF
from hoistway.storage import tables
from hoistway.storage.store import Store
from hoistway.storage.tables import EVENTS, FAULTS, LIFTS, POLLS
from hoistway.streaming import feeds, feeds_sql
from hoistway.streaming.feeds import FeedTriggers
from tests.building import (
    list_data_files,
    make_floor_poll,
    lift,
    make_poll,
    collect_sorted_rows,
    stop,
    wait_until,
)
from tests.comparing import assert_results_equal, run_sql

pytestmark = pytest.mark.usefixtures("two_partitions")


def test_failed_feed_is_isolated_and_resumes_on_restart(
    spark, awkward_fleet, snapshot, store_dir, monkeypatch
):
    shuffled_polls = Random(1).sample(
        awkward_fleet.rows[POLLS], len(awkward_fleet.rows[POLLS])
    )
    for table, rows in awkward_fleet.rows.items():
        snapshot.add(table, *(shuffled_polls[::2] if table is POLLS else rows))
    store = Store(spark, store_dir, snapshot.folder)
    with monkeypatch.context() as patch:
        patch.setattr(loads, "store_hourly_weather_polls", stop)
        assert list(
            feeds.start_feeds(store, snapshot.folder, catch_up=True).wait()
        ) == ["weather"]
    ((failed_feed, error),) = collect_sorted_rows(
        store.read(tables.FEED_FAILURES), "feed", "error"
    )
    assert failed_feed == "weather" and "on purpose" in error
    expected_counts = {
        feed: sum(row["feed"] == feed for row in shuffled_polls[::2])
        for feed in feeds.FEEDS
        if feed != "weather"
    }
    assert (
        dict(collect_sorted_rows(store.read(tables.FEED_BATCHES), "feed", "polls"))
        == expected_counts
    )

    snapshot.add(POLLS, *shuffled_polls)
    result = feeds.live_all_feeds(spark, snapshot.folder, store_dir)
    assert_results_equal(
        result, run_sql(awkward_fleet.folder, feeds_sql.LIVE_ALL_FEEDS)
    )
    report_df = feed_health.floor_poll_report(spark, awkward_fleet.folder)
    assert_results_equal(loads.floor_feed_counts(spark, store_dir), report_df)
    assert (
        store.read(tables.REFUSED_POLLS).count()
        == sum(collect_sorted_rows(report_df, "refused_polls"))
        > 0
    )


def test_only_non_json_responses_count_as_unparseable(spark, snapshot):
    # Synthetic responses: the first three are truncated, HTML and missing; the rest are valid JSON with no records.
    bodies = ['{"name":', "<html>", None, " null ", "[]"]
    polls = [
        make_poll(i, "floor", body, AS_OF + i * SECOND) for i, body in enumerate(bodies)
    ]
    snapshot.add(
        POLLS,
        *polls,
        polls[0],
        make_poll(9, "floor", "<html>", AS_OF + HOUR, http_status=503)
    )
    assert collect_sorted_rows(
        feed_health.unreadable_bodies(spark, snapshot.folder)
    ) == [("Lift 1", "floor", 5, 3, AS_OF + 2 * SECOND)]


def test_feeds_trigger_and_stop_independently(spark, snapshot, store_dir):
    def add_polls(index):
        fault_poll = make_poll(
            10 + index, "faults", [{"date": "2025-04-04T10:00:00Z", "id": index}]
        )
        snapshot.add(
            POLLS, make_floor_poll(index, index, AS_OF + index * SECOND), fault_poll
        )

    snapshot.add(LIFTS, lift(1))
    add_polls(1)
    store = Store(spark, store_dir, snapshot.folder)
    triggers = FeedTriggers(floor=SECOND, faults=10**6 * HOUR)
    running_feeds = feeds.start_feeds(
        store, snapshot.folder, triggers, feeds=["floor", "faults"]
    )
    floor_query, faults_query = running_feeds.queries.values()
    try:
        assert {floor_query.id, faults_query.id} <= {
            query.id for query in spark.streams.active
        }
        wait_until(lambda: faults_query.lastProgress and floor_query.lastProgress)
        add_polls(2)
        wait_until(lambda: store.read(tables.TAKEN_FLOOR_POLLS).count() == 2)
        faults_query.stop()
        assert floor_query.isActive and (
            store.read(EVENTS).count(),
            store.read(FAULTS).count(),
        ) == (2, 1)
        floor_query.processAllAvailable()
    finally:
        running_feeds.stop()
    assert running_feeds.wait() == {} and running_feeds.listener.finished.is_set()


def test_running_feed_compacts_micro_batch_files(spark, snapshot, store_dir):
    snapshot.add(LIFTS, lift(1))
    snapshot.add(POLLS, make_floor_poll(1, 1, AS_OF + SECOND))
    store = Store(spark, store_dir, snapshot.folder)
    running_feeds = feeds.start_feeds(
        store,
        snapshot.folder,
        FeedTriggers(floor=SECOND),
        feeds=["floor"],
        compact_every=1,
    )
    try:
        running_feeds.queries["floor"].processAllAvailable()
        snapshot.add(
            POLLS, *(make_floor_poll(i, i, AS_OF + i * SECOND) for i in (1, 2))
        )
        running_feeds.queries["floor"].processAllAvailable()
    finally:
        running_feeds.stop()
    assert running_feeds.wait() == {} and collect_sorted_rows(
        store.read(EVENTS), "floor_no"
    ) == [1, 2]
    assert [
        len(list_data_files(store_dir, table.name))
        for table in (EVENTS, tables.TAKEN_FLOOR_POLLS)
    ] == [1, 1]
