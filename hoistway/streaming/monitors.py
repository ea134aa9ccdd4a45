"""Streaming services that keep summaries and alert states up to date as facts arrive.

Each service holds recent data in Spark's state store. Late rows are never dropped, and a micro-batch writes only the
rows that it changes.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hoistway.functions import clock
from hoistway.operators import rules, totals, usage
from hoistway.plans.defaults import AS_OF
from hoistway.sources.dataset import Dataset
from hoistway.storage import tables
from hoistway.storage.store import Store
from hoistway.storage.tables import (
    AVAILABILITY_ALERTS,
    AVAILABILITY_WINDOWS,
    BATCH,
    ERROR_WINDOWS,
    LIVE_ROLLUP,
    Table,
)
from hoistway.streaming import runner
from hoistway.streaming.alert_states import LOOKBACK, start_alert_states
from hoistway.streaming.runner import CATCH_UP, TriggerConfig
from hoistway.streaming.windows import get_backlog_end, start_windows

# State retention for the buckets of each grain.
ROLLUP_LOOKBACK = {"hour": 3 * clock.HOUR, "day": 3 * clock.DAY}


def stream_floor_rollup(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cadence: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Aggregate incoming events, however late, into their hourly and daily buckets, and return all buckets."""
    store = Store(spark, store_dir, data_dir)
    events = runner.read_landing_stream(spark, data_dir, tables.EVENTS, cadence)
    backlog_end = get_backlog_end(
        store, LIVE_ROLLUP.name, Dataset(spark, data_dir).events
    )
    start_rollup = partial(
        start_floor_rollup, store, events, cadence=cadence, backlog_end=backlog_end
    )
    runner.run_concurrently(
        *(partial(start_rollup, grain) for grain in ROLLUP_LOOKBACK)
    )
    return store.read(LIVE_ROLLUP).drop("floor_sum")


def start_floor_rollup(
    store: Store,
    events: DataFrame,
    grain: str,
    cadence: TriggerConfig = CATCH_UP,
    backlog_end: datetime | None = None,
) -> StreamingQuery:
    """Start a query that maintains one grain of ``live_floor_rollup`` from any event stream."""
    name = f"live_rollup_{grain}"
    aggregation = totals.FLOOR_AGGREGATIONS[grain]
    lookback = ROLLUP_LOOKBACK[grain]
    return start_windows(
        name,
        events,
        aggregation,
        lookback,
        store,
        LIVE_ROLLUP,
        cadence,
        {"grain": grain},
        backlog_end,
    )


def stream_last_known_floor(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cadence: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Track and return each elevator's latest floor. An elevator that stops reporting keeps its last known floor."""
    store = Store(spark, store_dir, data_dir)
    start_last_known_floor(
        store,
        runner.read_landing_stream(spark, data_dir, tables.EVENTS, cadence),
        cadence,
    ).awaitTermination()
    return store.read(tables.LAST_KNOWN_FLOOR)


def start_last_known_floor(
    store: Store, events: DataFrame, cadence: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Maintain ``last_known_floor`` from any event stream. The state is one row per elevator and never expires."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(tables.LAST_KNOWN_FLOOR, batch_df.withColumn(BATCH, lit(batch_id)))

    return runner.start(
        "last_known_floor", usage.last_known_floor(events), store, apply_batch, cadence
    )


def stream_error_rate_windows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cadence: TriggerConfig = CATCH_UP,
    threshold: int = rules.MAX_ERRORS,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Count each elevator's errors in sliding one-hour windows, and return the windows with at least one error."""
    store = Store(spark, store_dir, data_dir)
    _start_hour_windows(
        store, tables.FAULTS, totals.ERRORS, ERROR_WINDOWS, lookback, cadence
    ).awaitTermination()
    windows_df = store.read(ERROR_WINDOWS).withColumnRenamed("tick", "window_end")
    return windows_df.withColumn("breached", col("error_count") > threshold)


def stream_availability_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cadence: TriggerConfig = CATCH_UP,
    as_of: datetime = AS_OF,
    threshold: float = rules.MIN_AVAILABILITY_PCT,
    hold: timedelta = rules.PENDING_DURATION,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Log each elevator's transitions between ok, pending and firing under the availability rule, up to ``as_of``.

    In a continuous service the clock advances from there. Entries invalidated by later snapshots stay in
    ``availability_alerts``, marked ``withdrawn``.
    """
    store = Store(spark, store_dir, data_dir)
    windows_table = AVAILABILITY_WINDOWS
    now = cadence.clock_from(as_of)
    rules_by_table = {windows_table: rules.availability_rule(threshold)}
    runner.run_chained(
        cadence,
        partial(
            _start_hour_windows,
            store,
            tables.AVAILABILITY,
            totals.AVAILABILITY,
            windows_table,
            lookback,
            cadence,
        ),
        partial(
            start_alert_states,
            store,
            AVAILABILITY_ALERTS,
            rules_by_table,
            now,
            hold,
            cadence,
            lookback,
        ),
    )
    valid_df = store.read(AVAILABILITY_ALERTS).filter(
        ~col("withdrawn") & (col("tick") <= now)
    )
    return valid_df.drop("rule_name", "withdrawn").withColumnRenamed(
        "rule_value", "mean_pct"
    )


def _start_hour_windows(
    store: Store,
    facts: Table,
    figures: totals.WindowedAggregation,
    windows: Table,
    lookback: timedelta,
    cadence: TriggerConfig,
) -> StreamingQuery:
    stream_df = runner.read_landing_stream(store.spark, store.snapshot, facts, cadence)
    backlog_end = get_backlog_end(
        store, windows.name, Dataset(store.spark, store.snapshot).read(facts)
    )
    return start_windows(
        windows.name,
        stream_df,
        figures,
        lookback,
        store,
        windows,
        cadence,
        backlog_end=backlog_end,
    )
