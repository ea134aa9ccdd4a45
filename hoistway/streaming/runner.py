"""Helpers for running streaming services: file and heartbeat sources, written to the store in micro-batches."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import cycle
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from hoistway import session
from hoistway.functions import clock
from hoistway.storage import folders, layout
from hoistway.storage.store import Store
from hoistway.storage.tables import CHUNK, EXPIRY, Table

# RocksDB keeps state off-heap and lets it exceed memory; changelog checkpointing writes only the keys a batch changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_UNBOUNDED_DURATION = timedelta(days=36_500)
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """A service's trigger interval and the maximum number of files it reads per trigger.

    Without ``every`` the service processes all available files and stops. With it, the service runs until stopped.
    ``remember`` sets ``maxFileAge``: how long processed files are tracked, relative to the latest modification time.
    Older files are ignored, so lower it to bound the tracked list only if files never land with an old timestamp.
    """

    every: timedelta | None = None
    max_files: int = 10_000
    remember: timedelta = _UNBOUNDED_DURATION

    def trigger(self) -> dict[str, object]:
        return (
            {"processingTime": f"{self.every.total_seconds()} seconds"}
            if self.every
            else {"availableNow": True}
        )

    def clock_from(self, start_time: datetime) -> Column:
        """Return a clock that starts at ``start_time``: advancing in a continuous service, fixed in catch-up mode."""
        if not self.every:
            return clock.instant(start_time)
        return clock.shift_timestamp(
            current_timestamp(), clock.as_utc(start_time) - datetime.now(UTC)
        )


CATCH_UP = TriggerConfig()


def read_landing_stream(
    spark: SparkSession, data_dir: str, table: Table, cadence: TriggerConfig = CATCH_UP
) -> DataFrame:
    """Read a table's files as a stream. Each file is read once, so the directory must be append-only."""
    if layout.is_stored(spark, data_dir, table) and folders.exists(
        spark, f"{table.path(data_dir)}/_SUCCESS"
    ):
        raise ValueError(
            f"{table.path(data_dir)} belongs to a store, whose rewritten files a stream would count again"
        )
    stream_df = _files(
        spark,
        table.path(data_dir),
        table.schema,
        cadence.remember,
        maxFilesPerTrigger=cadence.max_files,
    )
    return stream_df.drop(*table.lineage)


def read_store_stream(store: Store, table: Table) -> DataFrame:
    """Stream the rows of every file written to a stored table.

    A rewritten partition re-emits its rows, so use this stream to detect possible changes, not to count rows.
    A store's files appear soon after they are written, so only the last week's file names are tracked in memory.
    """
    path = f"{table.path(store.root)}/{CHUNK}=*"
    return _files(
        store.spark, path, table.file_schema, clock.WEEK, ignoreMissingFiles=True
    )


def read_store_and_archive_stream(store: Store, table: Table) -> DataFrame:
    """Like ``read_store_stream``, but also includes archived rows. Only those have a non-null ``expiry``."""
    path = f"{store.archive(table)}/{EXPIRY}=*"
    archived_df = _files(
        store.spark,
        path,
        table.file_schema,
        _UNBOUNDED_DURATION,
        ignoreMissingFiles=True,
    )
    expiry = regexp_extract("_metadata.file_path", rf"/{EXPIRY}=(\w+)/{CHUNK}=", 1)
    return read_store_stream(store, table).unionByName(
        archived_df.withColumn(EXPIRY, expiry), allowMissingColumns=True
    )


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Add a heartbeat row to each micro-batch, so that a batch runs even when there is no new data.

    The heartbeat row has ``is_heartbeat`` set to true and nulls in all other columns.
    """
    heartbeat_df = stream_df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return stream_df.unionByName(
        heartbeat_df.select(lit(True).alias("is_heartbeat")), allowMissingColumns=True
    )


def start(
    name: str,
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, int], None],
    cadence: TriggerConfig = CATCH_UP,
) -> StreamingQuery:
    """Start a streaming query without blocking. Its checkpoint is kept in the store, alongside the tables.

    Spark replays an unfinished batch after a restart, so ``apply_batch`` must be idempotent.
    """
    writer = (
        stream_df.writeStream.foreachBatch(apply_batch)
        .queryName(get_query_name(store, name))
        .outputMode("update")
        .option("checkpointLocation", checkpoint(store, name))
        .trigger(**cadence.trigger())
    )
    # A query copies the session configuration when it starts.
    with _QUERY_START_LOCK, session.use_default_settings(
        stream_df.sparkSession, STATE_SETTINGS
    ):
        return writer.start()


def get_query_name(store: Store, name: str) -> str:
    """Return the store-qualified name that identifies a service among the session's active queries."""
    return f"{store.name}.{name}"


def checkpoint(store: Store, name: str) -> str:
    return f"{store.root}/_streams/{name}"


def run_concurrently(*query_factories: Callable[[], StreamingQuery]) -> None:
    """Start the queries and block until all have terminated. If one fails, stop the others and raise its exception."""
    with ExitStack() as stack:
        queries = []
        for start_query in query_factories:
            queries.append(start_query())
            stack.callback(queries[-1].stop)
        terminated = set()
        for query in cycle(queries):
            if query.awaitTermination(1):
                terminated.add(query)
            if len(terminated) == len(queries):
                return


def run_chained(
    cadence: TriggerConfig, *query_factories: Callable[[], StreamingQuery]
) -> None:
    """Run queries that each consume the previous one's output: concurrently, or sequentially in catch-up mode."""
    for group in [query_factories] if cadence.every else zip(query_factories):
        run_concurrently(*group)


def _files(
    spark: SparkSession,
    path: str,
    schema: str,
    max_file_age: timedelta,
    **options: object,
) -> DataFrame:
    age_option = f"{max_file_age // clock.SECOND}s"
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=age_option, recursiveFileLookup=True, **options)
        .parquet(path)
    )
