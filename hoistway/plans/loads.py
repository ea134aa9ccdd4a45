"""Batch loads of landed polls and dead-letter replay. The streaming services reuse these steps.

Every load is idempotent: existing records are not inserted again. A load reads all landed polls, or only
those fetched ``since`` a given time.

Floor, fault and status polls feed aggregates that outlive the raw rows. Each of these polls is therefore marked
as processed after all other writes finish, and is skipped by later loads.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct, when

from hoistway.operators import constraints, dead_letters, keyed, weather
from hoistway.operators.keyed import new, old
from hoistway.plans.defaults import AS_OF
from hoistway.session import run_in_parallel
from hoistway.sources import controller_feeds, floor_feed, weather_feed
from hoistway.sources.dataset import Dataset
from hoistway.sources.polls import FLOOR_FEED, answered
from hoistway.storage import tables
from hoistway.storage.folders import stage, stage_temporarily
from hoistway.storage.store import Store
from hoistway.storage.tables import (
    DEAD_LETTERS,
    EVENTS,
    HOURLY_STATS,
    LIFTS,
    POLLS,
    TAKEN_FLOOR_POLLS,
    Table,
)

log = logging.getLogger(__name__)

# Target table for each controller feed. The two statistics feeds each populate one struct of the same row.
FEED_TABLES = {
    "availability": tables.AVAILABILITY,
    "faults": tables.FAULTS,
    "doors": tables.DOOR_STATS,
}
STATISTICS_FEEDS = {
    "counts": tables.COUNT_MEASURES,
    "durations": tables.DURATION_MEASURES,
}
_TAKEN = {
    "availability": tables.TAKEN_AVAILABILITY_POLLS,
    "faults": tables.TAKEN_FAULT_POLLS,
}

# Called after a batch is written, with the target table and the batch's rows. Rows that already existed are
# included, so a batch retried after an interruption passes the same rows to the callback.
WriteCallback = Callable[[Table, DataFrame], None]


def load_availability_polls(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Insert one availability snapshot per unprocessed status poll and return the inserted rows."""
    inserted = _load_feed(Store(spark, store_dir, data_dir), "availability", since)
    return inserted.select("poll_id", *tables.AVAILABILITY.columns)


def load_fault_polls(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Load deduplicated controller messages from the fault polls and return the inserted rows."""
    return _load_feed(Store(spark, store_dir, data_dir), "faults", since).drop(
        *tables.FAULTS.lineage
    )


def load_door_polls(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: datetime | None = None,
    per_floor: bool = False,
) -> DataFrame:
    """Load door statistics, deduplicated by door and period, and return the inserted rows.

    If a period has several floors, only the first is kept unless ``per_floor`` adds the floor to the key.
    """
    extra_keys = ["floor_no"] if per_floor else []
    return _load_feed(
        Store(spark, store_dir, data_dir), "doors", since, *extra_keys
    ).drop(*tables.DOOR_STATS.lineage)


def load_count_polls(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Load and return the counters for hours that have none yet."""
    return _load_statistics(Store(spark, store_dir, data_dir), "counts", since)


def load_duration_polls(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Load and return the duration metrics for hours that have none yet."""
    return _load_statistics(Store(spark, store_dir, data_dir), "durations", since)


def ingest_weather_polls(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert the weather polls into the daily and hourly tables and return the daily table."""
    store = Store(spark, store_dir, data_dir)
    store_weather_polls(store, store.read(POLLS, since))
    return store.read(tables.DAILY_WEATHER).drop(*tables.DAILY_WEATHER.lineage)


def replay_dead_letters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Retry open dead letters against the current registry, insert resolved ones as events, and return the queue."""
    store = Store(spark, store_dir, data_dir)
    unresolved = store.read(DEAD_LETTERS).filter(col("resolved_at").isNull())
    with stage_temporarily(
        dead_letters.retry(unresolved, store.read(LIFTS), as_of)
    ) as retried:
        resolved = retried.filter(col("resolved_at").isNotNull()).withColumnRenamed(
            "attempted_at", "fetched_at"
        )
        # Write events first: if the job fails in between, the dead letters stay open for the next replay.
        store.insert_absent(EVENTS, floor_feed.to_events(resolved))
        store.upsert(DEAD_LETTERS, retried)
        log.info(
            "%d dead letters are still open",
            retried.filter(col("resolved_at").isNull()).count(),
        )
    return dead_letters.with_payload_fields(store.read(DEAD_LETTERS)).select(
        "poll_id",
        "list_index",
        "attempted_at",
        "elevator_name",
        "floor_no",
        "retry_count",
        "resolved_at",
    )


def dead_letter_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a store's unresolved dead letters by unknown lift name."""
    return dead_letters.backlog(Dataset(spark, data_dir).read(DEAD_LETTERS))


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an action for each name in a legacy dead-letter queue: replay, rename, register or discard."""
    dataset = Dataset(spark, data_dir)
    return dead_letters.triage(
        dataset.read(tables.INHERITED_DEAD_LETTERS), dataset.lifts
    )


def floor_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts per source for a store's processed floor polls, without decoding them again."""
    return floor_feed.source_counts(Dataset(spark, data_dir).read(TAKEN_FLOOR_POLLS))


def store_floor_polls(
    store: Store, polls: DataFrame, service: str, then: WriteCallback | None = None
) -> None:
    """Store floor polls as events, routing unknown lifts to dead letters and quarantining out-of-range floors.

    Each poll's counts go to ``taken_floor_polls``, and to ``refused_floor_polls`` if all its records were rejected.
    """
    outcomes = (floor_feed.ACCEPTED, floor_feed.UNKNOWN_LIFT, floor_feed.OUT_OF_RANGE)
    lineage = {"service": lit(service)}
    with store.turn(EVENTS, TAKEN_FLOOR_POLLS):
        new_polls = store.absent(TAKEN_FLOOR_POLLS, answered(polls, FLOOR_FEED))
        observation = Observation()
        # Count outcomes during staging to determine which tables have rows to write.
        classified = floor_feed.classify(
            floor_feed.decode(new_polls), store.read(LIFTS)
        ).observe(
            observation,
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            ),
        )
        with store.incoming(EVENTS, classified) as records:
            accepted, unknown, out_of_range = (
                records.filter(col("outcome") == outcome) for outcome in outcomes
            )
            has_accepted, has_unknown, has_out_of_range = (
                observation.get.get(outcome) != 0 for outcome in outcomes
            )
            counts = floor_feed.poll_counts(new_polls, records).withColumns(lineage)
            rejects = [
                (
                    DEAD_LETTERS,
                    dead_letters.from_records(unknown).withColumns(lineage),
                    has_unknown,
                ),
                (tables.REJECTED_FLOORS, out_of_range, has_out_of_range),
                (
                    tables.REFUSED_POLLS,
                    counts.filter(floor_feed.is_refused()),
                    has_unknown or has_out_of_range,
                ),
            ]

            def store_events() -> None:
                if has_accepted:
                    _store_floor_events(
                        store, floor_feed.to_events(accepted).withColumns(lineage)
                    )
                if has_accepted and then:
                    then(EVENTS, accepted.withColumnRenamed("fetched_at", "ts"))

            run_in_parallel(
                store.spark,
                store_events,
                *(partial(_quarantine_records, store, *reject) for reject in rejects),
            )
            store.append(TAKEN_FLOOR_POLLS, counts)


def store_controller_polls(
    store: Store,
    polls: DataFrame,
    service: str,
    feeds: Collection[str] = tuple(controller_feeds.FEEDS),
    then: WriteCallback | None = None,
) -> None:
    """Route polls from the controller ``feeds`` to their tables. The table writes are independent."""
    polls_with_lifts = controller_feeds.attach_lifts(polls, store.read(LIFTS))

    def store_feed(feed: str) -> None:
        table = FEED_TABLES[feed]
        with _process_new_polls(store, polls_with_lifts, feed) as new_polls:
            records = controller_feeds.first_records(new_polls, feed).withColumn(
                "service", lit(service)
            )
            with store.incoming(table, table.conform(records)) as batch:
                store.append(table, store.absent(table, batch))
                if then:
                    then(table, batch)

    writes = [partial(store_feed, feed) for feed in feeds if feed in FEED_TABLES]
    if stats_feeds := [feed for feed in feeds if feed in STATISTICS_FEEDS]:
        writes.append(
            lambda: _upsert_statistics(
                store, _build_statistics_rows(polls_with_lifts, stats_feeds, service)
            )
        )
    run_in_parallel(store.spark, *writes)


def store_weather_polls(
    store: Store, polls: DataFrame, service: str | None = None
) -> None:
    """Upsert daily and hourly forecasts. Days with an out-of-range mean temperature go to ``rejected_weather_days``."""
    days = weather_feed.decode_days(polls).withColumn("service", lit(service))
    is_valid = constraints.temperature_in_range()
    run_in_parallel(
        store.spark,
        lambda: _upsert_latest_forecasts(
            store,
            tables.DAILY_WEATHER,
            days.filter(is_valid),
            [*weather.MEASURES, "icon"],
        ),
        lambda: _quarantine_records(
            store, tables.REJECTED_WEATHER_DAYS, days.filter(~is_valid)
        ),
        lambda: store_hourly_weather_polls(store, polls, service),
    )


def store_hourly_weather_polls(
    store: Store, polls: DataFrame, service: str | None = None
) -> None:
    """Upsert hourly forecasts. Rows without a valid timestamp go to ``rejected_weather_hours``."""
    hours = weather_feed.decode_hours(polls).withColumn("service", lit(service))
    has_ts = isnotnull("ts")
    run_in_parallel(
        store.spark,
        lambda: _upsert_latest_forecasts(
            store,
            tables.HOURLY_WEATHER,
            hours.filter(has_ts),
            ["temperature", "precipitation"],
        ),
        lambda: _quarantine_records(
            store, tables.REJECTED_WEATHER_HOURS, hours.filter(~has_ts)
        ),
    )


@contextmanager
def _process_new_polls(
    store: Store, polls: DataFrame, feed: str
) -> Iterator[DataFrame]:
    """Yield a feed's unprocessed polls and mark them as processed on success. Untracked feeds yield all polls."""
    if feed not in _TAKEN:
        yield polls
        return
    with store.turn(FEED_TABLES[feed], _TAKEN[feed]):
        new_polls = store.absent(_TAKEN[feed], answered(polls, feed))
        yield new_polls
        store.append(_TAKEN[feed], _TAKEN[feed].conform(new_polls).distinct())


def _load_feed(
    store: Store, feed: str, since: datetime | None, *extra_keys: str
) -> DataFrame:
    table = replace(FEED_TABLES[feed], key=FEED_TABLES[feed].key + extra_keys)
    with _process_new_polls(
        store,
        controller_feeds.attach_lifts(store.read(POLLS, since), store.read(LIFTS)),
        feed,
    ) as polls:
        return store.insert_absent_returning(
            table, controller_feeds.first_records(polls, feed, *extra_keys)
        )


def _load_statistics(store: Store, feed: str, since: datetime | None) -> DataFrame:
    polls = controller_feeds.attach_lifts(store.read(POLLS, since), store.read(LIFTS))
    with store.incoming(HOURLY_STATS, _build_statistics_rows(polls, [feed])) as batch:
        new_stats = stage(
            store.absent(HOURLY_STATS, batch, among=col(feed).isNotNull())
        )
    _upsert_statistics(store, new_stats)
    return new_stats.select("elevator_id", "ts", f"{feed}.*")


def _build_statistics_rows(
    polls_with_lifts: DataFrame, feeds: Sequence[str], service: str | None = None
) -> DataFrame:
    """Conform each feed's first record per key to the statistics schema, leaving other feeds' structs null."""
    feed_dfs = (
        controller_feeds.first_records(polls_with_lifts, feed).select(
            *HOURLY_STATS.key,
            struct(*STATISTICS_FEEDS[feed]).alias(feed),
            col("poll_id").alias(f"{feed}_poll_id"),
            lit(service).alias(f"{feed}_service"),
        )
        for feed in feeds
    )
    df = reduce(
        lambda left, right: left.join(right, list(HOURLY_STATS.key), "full"), feed_dfs
    )
    return HOURLY_STATS.conform(
        df.withColumns(
            {feed: lit(None) for feed in STATISTICS_FEEDS if feed not in feeds}
        )
    )


def _upsert_statistics(store: Store, stats: DataFrame) -> None:
    """Insert new hours and fill in the null structs of existing hours."""
    assignments = {
        column: when(old(feed).isNull(), new(column)).otherwise(old(column))
        for feed in STATISTICS_FEEDS
        for column in (feed, f"{feed}_poll_id", f"{feed}_service")
    }
    store.upsert(HOURLY_STATS, stats, assignments)


def _store_floor_events(store: Store, events: DataFrame) -> None:
    """Upsert floor events. For the same lift and timestamp, the lowest poll ID wins, even if it arrives late.

    Events from other sources or services, and events that have since been corrected, are never overwritten.
    """
    is_replaceable = (old("service") == new("service")) & (
        old("quality_flag") == new("quality_flag")
    )
    if store.archived(EVENTS):
        events = keyed.absent(
            events,
            store.read_expired(EVENTS, store.chunks_of(EVENTS, events)),
            EVENTS.key,
        )
    store.upsert(
        EVENTS, events, when=is_replaceable & (new("poll_id") < old("poll_id"))
    )


def _upsert_latest_forecasts(
    store: Store, table: Table, forecasts: DataFrame, measures: Sequence[str]
) -> None:
    """Upsert the latest forecast per key, overwriting stored ``measures`` only if the incoming poll is newer."""
    latest = keyed.last_per_key(
        forecasts, table.key, ["fetched_at", "poll_id", "list_index"]
    )
    is_newer = struct(new("fetched_at"), new("poll_id")) > struct(
        old("fetched_at"), old("poll_id")
    )
    store.upsert(
        table,
        latest,
        keyed.overwrite_columns([*measures, "fetched_at", "poll_id"]),
        when=is_newer,
    )


def _quarantine_records(
    store: Store, table: Table, records: DataFrame, may_have_any: bool = True
) -> None:
    """Deduplicate, count and quarantine a batch's rejected records. Most batches have none and write nothing."""
    if not may_have_any:
        store.create(table)
        return
    with store.incoming(table, table.conform(records).distinct()) as batch:
        if count := batch.count():
            log.warning("%d records set aside in %s", count, table.name)
            store.append(table, store.absent(table, batch))
