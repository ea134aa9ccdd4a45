"""Tests that a published store is queryable with plain SQL, including after jobs modify it."""

import pytest

from hoistway.functions.clock import HOUR, WEEK
from hoistway.plans import loads, publishing, publishing_sql
from hoistway.plans.defaults import AS_OF
from hoistway.storage.store import Store
from hoistway.storage.tables import CORRECTIONS, EVENTS, FORECASTS, LIFTS, POLLS
from tests.building import at, make_event, wait_until
from tests.comparing import assert_results_equal, run_sql


@pytest.fixture(scope="module", params=["awkward_fleet", "sample_fleet"])
def published(request, spark):
    fleet = request.getfixturevalue(request.param)
    snapshot_dir = getattr(fleet, "folder", fleet)
    store = Store(spark, snapshot=snapshot_dir)
    store.append(
        FORECASTS,
        spark.read.schema(FORECASTS.schema).parquet(FORECASTS.path(snapshot_dir)),
    )
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    reader_session.sql(f"USE {publishing.publish(store)}")
    return reader_session, snapshot_dir


@pytest.mark.parametrize("name", publishing.VIEWS)
def test_view_matches_reference_sql_in_another_session(published, name):
    reader_session, snapshot_dir = published
    expected = run_sql(snapshot_dir, publishing_sql.VIEWS[name])
    assert expected.num_rows > 0
    assert_results_equal(reader_session.sql(f"SELECT * FROM {name}"), expected)


def test_published_table_scan_avoids_one_listing_task_per_partition(
    spark, snapshot, store_dir, configure
):
    sc = spark.sparkContext
    num_weeks = 2 * max(spark.sparkContext.defaultParallelism, 8)
    snapshot.add(
        EVENTS,
        *(make_event(1, AS_OF - weeks_ago * WEEK) for weeks_ago in range(num_weeks)),
    )
    store = Store(spark, store_dir, snapshot.folder)
    store.create(EVENTS)
    table_name = store.database().register(EVENTS)
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": 1})
    sc.setLocalProperty("spark.jobGroup.id", table_name)
    try:
        assert spark.table(table_name).count() == num_weeks
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    wait_until(lambda: len(tracker.getJobIdsForGroup(table_name)) > 1)
    (listing_stage_id,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup(table_name))
    ).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks == num_weeks // 2
