"""End-to-end streaming services: each micro-batch of polls is stored, then propagated to rollups or alerts.

Results affected by a batch are recomputed from the stored facts rather than incremented. A batch can
therefore be replayed safely after an interruption at any point, and a late poll updates only the affected results.
"""

from collections.abc import Callable, Collection
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from hoistway.functions import clock
from hoistway.operators import rules
from hoistway.plans import imports, loads, rollups, summaries, upkeep
from hoistway.plans.defaults import AS_OF, LAST_POLL, RECORDS_START, WATCH_END
from hoistway.plans.summaries import Summary
from hoistway.session import run_in_parallel
from hoistway.sources.polls import FLOOR_FEED
from hoistway.storage.folders import cleanup_staged_data
from hoistway.storage.store import Store
from hoistway.storage.tables import (
    CORRECTIONS,
    EVENTS,
    IMPORT_FILES,
    LIFT_ALERTS,
    USAGE_ALERTS,
    Table,
)
from hoistway.streaming import runner
from hoistway.streaming.alert_states import start_alert_states
from hoistway.streaming.ingest import start_polls
from hoistway.streaming.runner import CATCH_UP, TriggerConfig
from hoistway.streaming.usage_alerts import start_usage_rules

_FLOOR_SERVICE = "live_floor"


def live_floor_rollups(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cadence: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Ingest the floor feed as events, update the hourly and daily rollups, and return both, labeled by ``grain``.

    ``added_trips`` counts the stored events in each bucket that were ingested by this service.
    """
    store = Store(spark, store_dir, data_dir)
    start_floor_feed(store, data_dir, [rollups.HOURS], cadence).awaitTermination()
    return _union_rollups(
        store,
        store.read(EVENTS).filter(col("service") == _FLOOR_SERVICE),
        "added_trips",
    )


def live_store_maintenance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cadence: TriggerConfig = CATCH_UP,
    as_of: datetime = AS_OF,
    upkeep_every: timedelta = clock.HOUR,
    landing_dir: str | None = None,
) -> DataFrame:
    """Import the historical files, then run the floor feed with periodic maintenance of the events table.

    Maintenance runs when the feed starts, then every ``upkeep_every``, and at the end if events have arrived since the
    last run. Its reference time is ``as_of``, which advances in continuous mode. Polls are read from ``landing_dir``,
    which defaults to ``data_dir``.

    Returns both rollups, labeled by ``grain``. Rollups are retained after their events expire; ``raw_trips`` counts
    the events still stored for each bucket.
    """
    store = Store(spark, store_dir, data_dir)
    clock_offset = clock.as_utc(as_of) - datetime.now(UTC)
    has_new_events = Event()

    def run_maintenance() -> None:
        with cleanup_staged_data(), store.turn(EVENTS):
            has_new_events.clear()
            run_event_maintenance(
                store, datetime.now(UTC) + clock_offset if cadence.every else as_of
            )

    if store.has(IMPORT_FILES):
        imports.import_floor_csv(spark, data_dir, store.root, as_of=as_of)
    query = start_floor_feed(
        store, landing_dir or data_dir, [rollups.HOURS], cadence, has_new_events.set
    )
    try:
        run_maintenance()
        while not query.awaitTermination(upkeep_every.total_seconds()):
            upkeep.compact_store(spark, store.root)
            run_maintenance()
    finally:
        query.stop()
    if has_new_events.is_set():
        run_maintenance()
    return _union_rollups(store, store.read(EVENTS), "raw_trips")


def run_event_maintenance(store: Store, as_of: datetime) -> None:
    """Apply pending corrections, expire old events and refresh the affected buckets of the maintained rollups.

    Feeds in the same process keep running, but their batches block until maintenance finishes. This prevents a late
    event from arriving after the corrections are applied and then expiring uncorrected.
    """
    with store.turn(EVENTS):
        if store.has(CORRECTIONS):
            refresh_callbacks = [
                partial(summary.catch_up, store)
                for summary in upkeep.kept_summaries(store, EVENTS)
            ]
            upkeep.correct_events(
                store, store.read(CORRECTIONS), followers=refresh_callbacks
            )
        upkeep.expire_events(store, as_of)


def live_controller_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cadence: TriggerConfig = CATCH_UP,
    last_tick: datetime = LAST_POLL,
    hold: timedelta = rules.PENDING_DURATION,
) -> DataFrame:
    """Ingest the fault and status feeds, and log each lift's state transitions for the error and availability rules.

    The log covers all stored facts up to ``last_tick``; in continuous mode the clock advances from there. Entries
    invalidated by later polls remain in ``lift_alerts``, marked ``withdrawn``. Data expiry never withdraws an entry.
    """
    store = Store(spark, store_dir, data_dir)
    now = cadence.clock_from(last_tick)
    service = "live_alerts"
    feeds = ("faults", "availability")
    summary_rules = {
        summaries.ERRORS: rules.error_rule(),
        summaries.AVAILABILITY: rules.availability_rule(),
    }
    table_rules = {summary.table: rule for summary, rule in summary_rules.items()}
    write_batch = partial(
        loads.store_controller_polls,
        store,
        service=service,
        feeds=feeds,
        then=_make_batch_callback(store, summary_rules),
    )
    run_in_parallel(
        spark, *(partial(summary.catch_up, store) for summary in summary_rules)
    )
    runner.run_chained(
        cadence,
        partial(start_polls, store, data_dir, service, feeds, write_batch, cadence),
        partial(
            start_alert_states, store, LIFT_ALERTS, table_rules, now, hold, cadence
        ),
    )
    return _read_valid_log_entries(store, LIFT_ALERTS).filter(col("tick") <= now)


def monitor_usage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cadence: TriggerConfig = CATCH_UP,
    now: datetime | None = None,
    since: datetime = RECORDS_START,
) -> DataFrame:
    """Ingest the floor feed, and log the fleet's state transitions for the no-data and trip-deviation rules.

    Every tick from ``since`` is evaluated once the clock reaches it, even if no poll has arrived. The clock starts
    at ``now``, which defaults to the current time. Entries invalidated by a late poll remain in ``usage_alerts``,
    marked ``withdrawn``. Event expiry never withdraws an entry. Returns the entries that have not been withdrawn.
    """
    store = Store(spark, store_dir, data_dir)
    current_time = cadence.clock_from(now or datetime.now(UTC))
    runner.run_chained(
        cadence,
        partial(start_floor_feed, store, data_dir, [summaries.FLEET_TRIPS], cadence),
        partial(start_usage_rules, store, current_time, since, cadence),
    )
    return _read_valid_log_entries(store, USAGE_ALERTS).filter(
        col("tick") <= current_time
    )


def live_usage_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    last_tick: datetime = WATCH_END,
) -> DataFrame:
    """Backfill after ``monitor_usage`` downtime: ingest all landed polls and log alerts up to ``last_tick``."""
    return monitor_usage(spark, data_dir, store_dir, now=last_tick)


def start_floor_feed(
    store: Store,
    landing_dir: str,
    following: Collection[Summary],
    cadence: TriggerConfig = CATCH_UP,
    notify: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Refresh the event summaries in ``following``, then start the floor feed, which updates them on each batch.

    ``notify`` is called for each batch that contains events.
    """
    for summary in following:
        summary.catch_up(store)
    write_batch = partial(
        loads.store_floor_polls,
        store,
        service=_FLOOR_SERVICE,
        then=_make_batch_callback(store, following, notify),
    )
    return start_polls(
        store, landing_dir, _FLOOR_SERVICE, [FLOOR_FEED], write_batch, cadence
    )


def _make_batch_callback(
    store: Store,
    following: Collection[Summary],
    notify: Callable[[], None] | None = None,
) -> loads.WriteCallback:
    def update_summaries(table: Table, batch_df: DataFrame) -> None:
        for summary in following:
            if summary.facts is table:
                summary.follow(store, batch_df)
        if notify:
            notify()

    return update_summaries


def _union_rollups(store: Store, events_df: DataFrame, count_col: str) -> DataFrame:
    def read_rollup_with_counts(grain: str) -> DataFrame:
        table, bucket_duration = rollups.GRAINS[grain]
        counts_df = events_df.groupBy(
            "elevator_id", clock.period_start("ts", bucket_duration).alias("bucket")
        ).count()
        joined_df = store.read(table).join(counts_df, list(table.key), "left")
        return joined_df.select(
            lit(grain).alias("grain"),
            *table.columns,
            zeroifnull("count").alias(count_col)
        )

    return reduce(DataFrame.unionByName, map(read_rollup_with_counts, rollups.GRAINS))


def _read_valid_log_entries(store: Store, log_table: Table) -> DataFrame:
    return store.read(log_table).filter(~col("withdrawn")).drop("withdrawn")
