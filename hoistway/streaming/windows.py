"""Streaming event-time window aggregation with bounded state and no loss of late data.

Open windows live in Spark's state store, so a micro-batch appends their aggregates without reading the table. Once
the watermark passes a window, Spark evicts its state and drops further rows for it. Each fact is therefore also sent
through a stateless branch. Facts whose window has no stateful output in the batch are late, and are merged into the
stored row.

A new stream has no watermark yet and would load all history into the state store. Backlog windows are therefore
routed through the late-data path instead.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    current_timestamp,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hoistway.functions import clock
from hoistway.operators.totals import WindowedAggregation
from hoistway.storage.folders import stage_temporarily
from hoistway.storage.store import Store
from hoistway.storage.tables import BACKLOGS, BATCH, Table
from hoistway.streaming import runner
from hoistway.streaming.runner import CATCH_UP, TriggerConfig


def start_windows(
    name: str,
    facts: DataFrame,
    aggregation: WindowedAggregation,
    lookback: timedelta,
    store: Store,
    table: Table,
    cadence: TriggerConfig = CATCH_UP,
    labels: Mapping[str, str] | None = None,
    backlog_end: datetime | None = None,
) -> StreamingQuery:
    """Start aggregating a stream of ``facts`` into a batch-versioned table, appending one row per changed window.

    State is kept for windows within ``lookback`` of the latest fact; this duration does not affect the results.
    Services that share a table are distinguished by constant ``labels`` in its key. Windows more than ``lookback``
    before ``backlog_end`` bypass the state store. ``backlog_end`` must not move backwards when a service restarts.
    """
    label_columns = {column: lit(value) for column, value in (labels or {}).items()}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_windows(windows: DataFrame) -> None:
            store.append(
                table,
                aggregation.with_derived(windows).withColumn(BATCH, lit(batch_id)),
            )

        updates = _aggregate_per_window(batch_df, aggregation).withColumns(
            label_columns
        )
        if batch_id == 0:
            append_windows(updates)
            return
        with stage_temporarily(updates) as windows, store.turn(table):
            if windows.isEmpty():
                return
            open_windows, late_windows = (
                windows.filter(condition).drop("is_open")
                for condition in ("is_open", "NOT is_open")
            )
            store.recover(table)
            stored_windows = store.read_around(
                table, late_windows, with_batch=True
            ).join(late_windows, list(table.key), "left_semi")
            append_windows(
                open_windows.unionByName(
                    _merge_late_facts(
                        stored_windows, late_windows, aggregation, table, batch_id
                    )
                )
            )

    partials = aggregation.parts(facts)
    running_totals = aggregation.running(
        partials,
        lookback,
        since=backlog_end and backlog_end - lookback - aggregation.span,
    )
    stateful_stream = running_totals.withColumn("is_open", lit(True))
    stateless_stream = aggregation.in_windows(partials).withColumn(
        "is_open", lit(False)
    )
    return runner.start(
        name,
        stateful_stream.unionByName(stateless_stream),
        store,
        process_batch,
        cadence,
    )


def get_backlog_end(
    store: Store, service: str, landed_facts: DataFrame
) -> datetime | None:
    """Return the latest non-future timestamp in ``landed_facts``, as recorded when the service first started."""
    backlog_record = store.read(BACKLOGS).filter(col("service") == service)
    if not store.holds(BACKLOGS) or backlog_record.isEmpty():
        past_facts = landed_facts.filter(
            col("ts").between(clock.instant(clock.EPOCH), current_timestamp())
        )
        store.append(
            BACKLOGS,
            past_facts.agg(lit(service).alias("service"), F.max("ts").alias("newest")),
        )
        backlog_record = store.read(BACKLOGS).filter(col("service") == service)
    (micros,) = backlog_record.select(unix_micros("newest")).first()
    return None if micros is None else clock.EPOCH + micros * clock.MICROSECOND


def _aggregate_per_window(
    batch_df: DataFrame, aggregation: WindowedAggregation
) -> DataFrame:
    """Return one row per window: its running totals if it is open, otherwise the aggregate of this batch's facts."""

    def aggregate_measure(name: str) -> Column:
        return coalesce(
            F.max(when(col("is_open"), col(name))), aggregation.merged(name)
        ).alias(name)

    return batch_df.groupBy(*aggregation.key).agg(
        *map(aggregate_measure, aggregation.measures),
        bool_or("is_open").alias("is_open")
    )


def _merge_late_facts(
    stored_windows: DataFrame,
    late_windows: DataFrame,
    aggregation: WindowedAggregation,
    table: Table,
    batch_id: int,
) -> DataFrame:
    """Merge late facts into the stored windows. For idempotency, a replayed batch skips windows it already updated."""
    combined = stored_windows.unionByName(
        late_windows.withColumn(BATCH, lit(0)), allowMissingColumns=True
    )
    measures = (aggregation.merged(name).alias(name) for name in aggregation.measures)
    merged = combined.groupBy(*table.key).agg(*measures, F.max(BATCH).alias(BATCH))
    return merged.filter(col(BATCH) < batch_id).drop(BATCH)
