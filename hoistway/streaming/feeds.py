"""Run all feeds concurrently on one store, each as a separate streaming query with its own trigger and checkpoint.

The two statistics feeds share a table, so their writes are serialized; the others never block each other. A listener
records each feed's batches in ``feed_batches``, using Spark's observed metrics, and failures in ``feed_failures``.

Every batch adds files, so each feed periodically compacts its own tables between batches.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, fields
from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import count
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from hoistway.functions import clock
from hoistway.plans import loads
from hoistway.sources.polls import FLOOR_FEED, WEATHER_FEED, is_successful_poll
from hoistway.storage import tables
from hoistway.storage.store import Store
from hoistway.storage.tables import FEED_BATCHES, FEED_FAILURES, POLLS
from hoistway.streaming import ingest, runner
from hoistway.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

SERVICE = "all_feeds"

COMPACT_EVERY = 60

_ERROR_LENGTH = 2000
_LISTENER_PATIENCE_S = 60


@dataclass(frozen=True)
class FeedTriggers:
    """The trigger interval at which each feed checks for new polls."""

    floor: timedelta = clock.MINUTE
    availability: timedelta = clock.MINUTE
    faults: timedelta = 5 * clock.MINUTE
    doors: timedelta = 10 * clock.MINUTE
    counts: timedelta = clock.HOUR
    durations: timedelta = clock.HOUR
    weather: timedelta = clock.HOUR


FEEDS = tuple(field.name for field in fields(FeedTriggers))

# The tables that each feed's batches add files to.
_OWN_TABLES = {
    "floor": (
        tables.EVENTS,
        tables.TAKEN_FLOOR_POLLS,
        tables.DEAD_LETTERS,
        tables.REJECTED_FLOORS,
        tables.REFUSED_POLLS,
    ),
    "availability": (tables.AVAILABILITY, tables.TAKEN_AVAILABILITY_POLLS),
    "faults": (tables.FAULTS, tables.TAKEN_FAULT_POLLS),
    "doors": (tables.DOOR_STATS,),
    "counts": (tables.HOURLY_STATS,),
    "durations": (tables.HOURLY_STATS,),
    "weather": (
        tables.DAILY_WEATHER,
        tables.HOURLY_WEATHER,
        tables.REJECTED_WEATHER_DAYS,
        tables.REJECTED_WEATHER_HOURS,
    ),
}


class FeedProgressListener(StreamingQueryListener):
    """Records progress and failures for the given feeds of a store, and unregisters itself once all have terminated."""

    def __init__(self, store: Store, feeds: Collection[str]):
        self.finished = Event()
        self._store = store
        self._feeds = {
            runner.get_query_name(store, _service(feed)): feed for feed in feeds
        }
        self._names = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name in self._feeds and event.name not in self._names.values():
            self._names[event.runId] = event.name

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId in self._names and (
            metrics := progress.observedMetrics.get("polls")
        ):
            progress_df = FEED_BATCHES.row(
                self._store.spark,
                feed=self._feeds[progress.name],
                batch_no=progress.batchId,
                started_at=clock.instant(datetime.fromisoformat(progress.timestamp)),
                duration_ms=progress.batchDuration,
                polls=metrics["polls"],
                failed_polls=metrics["polls"] - metrics["answered"],
                newest_poll=timestamp_micros(
                    lit(metrics["newest_micros"]).cast("bigint")
                ),
            )
            self._store.append(FEED_BATCHES, progress_df)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId not in self._names:
            return
        feed = self._feeds.pop(self._names.pop(event.runId))
        try:
            if event.exception:
                log.error(
                    "The %s feed has failed; the others go on. %s",
                    feed,
                    event.exception,
                )
                failure = {
                    "feed": feed,
                    "failed_at": current_timestamp(),
                    "error": _extract_error_cause(event.exception),
                }
                self._store.append(
                    FEED_FAILURES, FEED_FAILURES.row(self._store.spark, **failure)
                )
        finally:
            if not self._feeds:
                self._store.spark.streams.removeListener(self)
                self.finished.set()


@dataclass(frozen=True)
class FeedQueries:
    """A handle to the running feeds. Each of the ``queries`` can be monitored and stopped independently."""

    queries: Mapping[str, StreamingQuery]
    listener: FeedProgressListener

    def wait(self) -> dict[str, StreamingQueryException]:
        """Block until every feed has terminated, and return the exceptions of those that failed."""
        failures = {}
        for feed, query in self.queries.items():
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                failures[feed] = error
        self.listener.finished.wait(_LISTENER_PATIENCE_S)
        return failures

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()


def start_feeds(
    store: Store,
    landing_dir: str,
    cadences: FeedTriggers = FeedTriggers(),
    catch_up: bool = False,
    feeds: Collection[str] = FEEDS,
    compact_every: int = COMPACT_EVERY,
) -> FeedQueries:
    """Start the ``feeds`` without blocking. Each resumes from its checkpoint, so this can also restart a feed.

    With ``catch_up`` they ignore their trigger intervals, process all available data and then terminate.
    Every ``compact_every`` batches, a feed compacts the partitions that have more than that many small files.
    """
    if compact_every < 1:
        raise ValueError("There must be a batch between two compactions")
    listener = FeedProgressListener(store, feeds)
    queries = {}
    store.spark.streams.addListener(listener)
    try:
        for feed in feeds:
            cadence = TriggerConfig(None if catch_up else vars(cadences)[feed])
            queries[feed] = _start_feed(
                store, landing_dir, feed, cadence, compact_every
            )
    except BaseException:
        FeedQueries(queries, listener).stop()
        store.spark.streams.removeListener(listener)
        raise
    return FeedQueries(queries, listener)


def live_all_feeds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cadences: FeedTriggers = FeedTriggers(),
    catch_up: bool = True,
) -> DataFrame:
    """Run all seven feeds, and count the rows they added and all other rows, per target table and UTC day.

    A failing feed does not stop the others. Its exception is raised once all feeds have terminated.
    """
    store = Store(spark, store_dir, data_dir)
    for feed, error in start_feeds(store, data_dir, cadences, catch_up).wait().items():
        error.add_note(
            f"This ended the {feed} feed. All failures are in the table {FEED_FAILURES.name}."
        )
        raise error
    other_tables = (tables.DAILY_WEATHER, tables.HOURLY_WEATHER, tables.DEAD_LETTERS)
    targets = {
        FLOOR_FEED: store.read(tables.EVENTS),
        **ingest.controller_rows(store),
        **{
            table.name: store.read(table).withColumn("ts", table.instant())
            for table in other_tables
        },
    }
    labelled_dfs = (
        df.select(lit(target).alias("target"), "ts", "service")
        for target, df in targets.items()
    )
    return ingest.count_own(
        reduce(DataFrame.union, labelled_dfs),
        SERVICE,
        "target",
        clock.utc_day("ts").alias("day"),
    )


def _start_feed(
    store: Store,
    landing_dir: str,
    feed: str,
    cadence: TriggerConfig,
    compact_every: int,
) -> StreamingQuery:
    def load_and_compact(batch_df: DataFrame) -> None:
        load_batch(batch_df)
        if next(batch_counter) % compact_every == 0:
            for table in filter(store.holds, (*_OWN_TABLES[feed], FEED_BATCHES)):
                store.compact(table, max_files=compact_every)

    batch_counter = count(1)
    loaders = {
        FLOOR_FEED: loads.store_floor_polls,
        WEATHER_FEED: loads.store_weather_polls,
    }
    load_batch = partial(
        loaders.get(feed, partial(loads.store_controller_polls, feeds=[feed])),
        store,
        service=SERVICE,
    )
    polls_df = runner.read_landing_stream(
        store.spark, landing_dir, POLLS, cadence
    ).filter(col("feed") == feed)
    observed_df = polls_df.observe(
        "polls",
        F.count("*").alias("polls"),
        count_if(is_successful_poll()).alias("answered"),
        F.max(unix_micros("fetched_at")).alias("newest_micros"),
    )
    return ingest.start_taking(
        store, _service(feed), observed_df, load_and_compact, cadence
    )


def _service(feed: str) -> str:
    return f"feed_{feed}"


def _extract_error_cause(error: str) -> str:
    """Return the tail of the message before the Java stack trace, which is where a Python traceback names the cause."""
    return error.partition("\n\tat ")[0].strip()[-_ERROR_LENGTH:]
