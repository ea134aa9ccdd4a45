"""A directory of time-partitioned Parquet tables, with the idempotent writes that the jobs need."""

import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date, datetime, timedelta
from functools import partial
from hashlib import sha256
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from hoistway.functions import clock
from hoistway.operators import keyed
from hoistway.session import limit_listing_parallelism, run_in_parallel
from hoistway.storage import folders, layout
from hoistway.storage.extent import Extent
from hoistway.storage.external import Database
from hoistway.storage.tables import BATCH, CHUNK, EXPIRY, ISSUED_IDS, Table

log = logging.getLogger(__name__)

_SMALL_FILE_BYTES = 4 * 2**20

# Reading timestamps have high cardinality, so dictionary encoding would only slow the write.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "parquet.enable.dictionary#ts": "false",
}

_TABLE_LOCKS = {}


class Store:
    """Reads and writes the tables under ``root``, or under a new working directory if no root is given.

    A table that the store has not written yet is read from the ``snapshot`` directory, and is copied into the
    store on its first write. The snapshot is never modified.

    Every write is a native Spark append or dynamic partition overwrite. Plain Parquet has no transactions, so
    writes are not atomic across partitions, and every job is designed so that a rerun recovers from an interruption.
    Writes within a process are serialized by table locks; two processes must not write the same table concurrently.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, snapshot: str | None = None
    ):
        if snapshot is not None and not folders.exists(spark, snapshot):
            raise layout.MissingTableError(
                f"There is no folder of tables at {snapshot}"
            )
        limit_listing_parallelism(spark)
        self.spark = spark
        self.snapshot = snapshot
        self.root = (
            root.rstrip("/") if root else folders.WorkFolder(spark, "store").path
        )
        self._location = folders.qualify_path(spark, self.root)
        self.name = f"store_{sha256(self._location.encode()).hexdigest()[:12]}"

    @contextmanager
    def turn(self, *tables: Table) -> Iterator[None]:
        """Hold the write locks for ``tables``. List fact tables before derived ones for a consistent lock order."""
        with ExitStack() as locks:
            for table in tables:
                locks.enter_context(
                    _TABLE_LOCKS.setdefault(table.path(self._location), RLock())
                )
            yield

    def database(self, name: str | None = None) -> Database:
        """Return the store's catalog database. Without ``name``, reuse one or create one named after the store."""
        existing = [] if name else Database.all_of(self.spark, self._location)
        return (
            existing[0]
            if existing
            else Database.create(self.spark, self._location, name or self.name)
        )

    def holds(self, table: Table) -> bool:
        """Return whether the table has been written to the store."""
        return layout.is_stored(self.spark, self.root, table)

    def has(self, table: Table) -> bool:
        """Return whether the table exists in either the store or its snapshot."""
        return self._home(table) is not None

    def read(
        self, table: Table, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows from ``start`` to ``end`` inclusive. The result is empty if the table does not exist yet."""
        base_dir = self._home(table)
        return (
            layout.read(self.spark, base_dir, table, start, end)
            if base_dir
            else self._empty(table).drop(BATCH)
        )

    def read_chunks(self, table: Table, chunks: Collection[date]) -> DataFrame:
        return layout.read_chunks(
            self.spark, self._home(table) or self.root, table, chunks
        ).drop(BATCH)

    def chunks_of(self, table: Table, df: DataFrame) -> list[date]:
        """Collect the distinct chunks in ``df``. The result size depends on the time span, not on the row count."""
        return sorted(row[0] for row in df.select(table.chunk()).distinct().collect())

    def read_around(
        self,
        table: Table,
        df: DataFrame,
        span: timedelta = clock.MICROSECOND,
        with_batch: bool = False,
    ) -> DataFrame:
        """Read a superset of the stored rows that match a ``df`` row's lift and fall in the ``span`` from its time."""
        candidates_df = self._read_extent(table, Extent.of(table, df, span))
        return candidates_df if with_batch else candidates_df.drop(BATCH)

    def next_id(self, table: Table) -> int:
        """Return a registry's highest-ever id plus one, so that a new row never inherits a deleted row's facts."""
        issued_df = (
            self.read(ISSUED_IDS)
            .filter(col("table_name") == table.name)
            .select("highest_id")
        )
        return (
            issued_df.union(self.read(table).select(*table.key))
            .agg(F.max("highest_id"))
            .first()[0]
            or 0
        ) + 1

    def create(self, table: Table) -> None:
        """Prepare the table for writes. If it is not in the store, copy it from the snapshot or create it empty."""
        with self.turn(table):
            if self.holds(table):
                self.recover(table)
            else:
                df = self.read(table)
                self._write(
                    table,
                    (
                        df.dropDuplicates(list(table.key))
                        if table.distinct_batches
                        else df
                    ),
                    "append",
                )

    def recover(self, table: Table) -> None:
        """Recover from an interrupted Spark write. This runs before every write.

        The next append would commit an interrupted append's completed task output along with its own, so that
        output is quarantined. An overwrite deletes a partition before moving the new one in, so an overwrite that
        reached that stage is rolled forward.
        """

        def quarantine(path: str) -> None:
            folders.move(
                self.spark,
                path,
                folders.WorkFolder(self.spark, "_stopped", self.root).path,
            )

        with self.turn(table):
            for temp_dir in folders.glob_paths(
                self.spark, f"{table.path(self.root)}/_temporary"
            ):
                quarantine(temp_dir)
            for success_marker in folders.glob_paths(
                self.spark, f"{table.path(self.root)}/.spark-staging-*/_SUCCESS"
            ):
                staging_dir = success_marker.removesuffix("/_SUCCESS")
                paths = [
                    f"{staging_dir}/{name}"
                    for name in layout.partitions(self.spark, staging_dir, table)
                ]
                self._write(
                    table, layout.read_files(self.spark, table, paths), "overwrite"
                )
                quarantine(staging_dir)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is a registry."""
        with self.turn(table):
            self.recover(table)
            if table.is_registry and self.has(table):
                max_id = F.max(*table.key).alias("highest_id")
                self.append(
                    ISSUED_IDS,
                    self.read(table).agg(lit(table.name).alias("table_name"), max_id),
                )
            if table.is_registry and self.holds(table) and df.isEmpty():
                for path in layout.chunks(self.spark, self.root, table).values():
                    self._empty(table).write.parquet(path, mode="overwrite")
                df = self._empty(table)
            self._write(table, df, "overwrite")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table. For a batched table, ``df`` supplies the ``batch_id``."""
        with self.turn(table):
            if self.has(table):
                self.create(table)
            self._write(table, df, "append")

    def rewrite(
        self,
        table: Table,
        chunks: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``chunks`` by applying ``transform`` to their rows.

        ``transform`` must not empty a partition. It must also pass unrelated rows through unchanged, because a table
        that is still in the snapshot is transformed in full as it is copied into the store.
        """
        self._rewrite(table, [f"{CHUNK}={day}" for day in chunks], transform)

    def rewrite_around(
        self, table: Table, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Like ``rewrite``, but only for the partitions present in ``df``."""
        rows = (
            df.select(
                *(column.alias(name) for name, column in self._partition(table).items())
            )
            .distinct()
            .collect()
        )
        partitions = [
            "/".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in rows
        ]
        self._rewrite(table, partitions, transform)

    @contextmanager
    def incoming(self, table: Table, df: DataFrame) -> Iterator[DataFrame]:
        """Lock the table and yield a staged copy of ``df``. The table is prepared for writes in parallel."""
        with self.turn(table), ExitStack() as cleanup:
            stage_batch = partial(cleanup.enter_context, folders.stage_temporarily(df))
            yield run_in_parallel(self.spark, partial(self.create, table), stage_batch)[
                1
            ]

    def absent(
        self,
        table: Table,
        df: DataFrame,
        among: Column | None = None,
        bounds_df: DataFrame | None = None,
    ) -> DataFrame:
        """Anti-join ``df`` on the table key against the stored rows, optionally only those matching ``among``.

        Archived rows count as stored, so that overlapping input does not reinsert expired data. ``df`` is first
        scanned for its lifts and times, unless a cheaper ``bounds_df`` that covers them is given.
        """
        if not self.has(table):
            return df
        self.recover(table)
        extent = Extent.of(table, df if bounds_df is None else bounds_df)
        expired_df = self.read_expired(table, extent.chunks).filter(extent.is_near)
        stored_df = self._read_extent(table, extent).drop(BATCH).unionByName(expired_df)
        return keyed.absent(
            df, stored_df if among is None else stored_df.filter(among), table.key
        )

    def insert_absent(self, table: Table, df: DataFrame) -> None:
        """Append the rows whose key is not stored yet. ``df`` must not contain duplicate keys."""
        with self.turn(table):
            if not self.has(table):
                self.append(table, df)
                return
            with self.incoming(table, table.conform(df)) as batch_df:
                self.append(table, self.absent(table, batch_df))

    def insert_absent_returning(self, table: Table, df: DataFrame) -> DataFrame:
        """Like ``insert_absent``, but also return the inserted rows."""
        with self.incoming(table, table.conform(df)) as batch_df:
            inserted_df = folders.stage(self.absent(table, batch_df))
            self.append(table, inserted_df)
        return inserted_df

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        update: Mapping[str, Column] | None = None,
        when: Column | None = None,
    ) -> None:
        """Upsert ``df`` on the table key, as described in ``keyed.upsert``. Unchanged rows trigger no write.

        For a batched table, new and updated rows are appended as one batch, with an id above those of all the rows
        it supersedes. For other tables, new rows are appended and partitions with updated rows are rewritten.
        """
        df = table.conform(df)
        with self.turn(table):
            if not self.holds(table):
                merged_df = (
                    keyed.upsert(self.read(table), df, table.key, update, when)
                    if self.has(table)
                    else df
                )
                self._write(table, merged_df, "append")
                return
            with self.incoming(table, df) as batch_df:
                if not (extent := Extent.of(table, batch_df)).chunks:
                    return
                stored_df = self._read_extent(table, extent).withColumn(
                    "is_stored", lit(True)
                )
                with folders.stage_temporarily(
                    keyed.changes(stored_df, batch_df, table.key, update, when)
                ) as diff_df:
                    self._write_changes(table, diff_df)

    def compact(self, table: Table, max_files: int) -> list[date]:
        """Compact the chunks that average more than ``max_files`` small files per partition, and return them.

        For a batched table the threshold is one file per partition, and only the latest row per key is kept.
        """

        def is_fragmented(path: str) -> bool:
            num_files, size_bytes = folders.get_file_count_and_size(self.spark, path)
            num_partitions = max(len(folders.glob_paths(self.spark, f"{path}/*=*")), 1)
            return num_files > max(
                (1 if table.batched else max_files) * num_partitions,
                size_bytes // _SMALL_FILE_BYTES,
            )

        with self.turn(table):
            self.recover(table)
            chunk_paths = layout.chunks(self.spark, self.root, table)
            if paths := {
                day: path for day, path in chunk_paths.items() if is_fragmented(path)
            }:
                self._write(
                    table,
                    layout.read_current(self.spark, table, paths.values()),
                    "overwrite",
                    gather=True,
                )
        return list(paths)

    def expire(self, table: Table, cutoff: date) -> list[str]:
        """Archive the chunks that start before ``cutoff``, and return their new paths.

        The partitions are dropped from the catalog first, then moved out of the table directory so that path-based
        readers no longer see them. No files are deleted. A late-arriving row recreates its expired chunk.
        """
        with self.turn(table):
            self.recover(table)
            paths = {
                day: path
                for day, path in layout.chunks(self.spark, self.root, table).items()
                if day < cutoff
            }
            for database in (
                Database.all_of(self.spark, self._location) if paths else ()
            ):
                database.drop_chunks(table, paths)
            archive_dir = f"{self.archive(table)}/{EXPIRY}={uuid.uuid4().hex}"
            return [
                folders.move(self.spark, path, f"{archive_dir}/{CHUNK}={day}")
                for day, path in paths.items()
            ]

    def archive(self, table: Table) -> str:
        """Return the directory of a table's expired chunks, which has one subdirectory per expiry run."""
        return table.path(f"{self.root}/expired")

    def archived(self, table: Table) -> list[str]:
        """List the paths of the archived chunks."""
        return folders.glob_paths(
            self.spark, f"{self.archive(table)}/{EXPIRY}=*/{CHUNK}=*"
        )

    def read_expired(self, table: Table, chunks: Collection[date]) -> DataFrame:
        """Read the archived rows of the given chunks."""
        paths = [
            path
            for path in self.archived(table)
            if layout.parse_chunk_start_date(path) in chunks
        ]
        return layout.read_files(self.spark, table, paths).drop(BATCH)

    def _read_extent(self, table: Table, extent: Extent) -> DataFrame:
        base_dir = self._home(table) or self.root
        return layout.read_chunks(
            self.spark, base_dir, table, extent.chunks, extent.lift_groups
        ).filter(extent.is_near)

    def _write_changes(self, table: Table, diff_df: DataFrame) -> None:
        max_batch_id = F.max(BATCH if table.batched else lit(0))
        num_changes, num_updates, prev_batch_id = diff_df.agg(
            count("*"), count("is_stored"), max_batch_id
        ).first()
        if table.batched:
            if num_changes:
                self._write(
                    table,
                    diff_df.withColumn(BATCH, lit((prev_batch_id or 0) + 1)),
                    "append",
                )
            return
        if num_updates:
            updates_df = diff_df.filter("is_stored").drop("is_stored")
            self.rewrite_around(
                table,
                updates_df,
                lambda stored_df: keyed.upsert(stored_df, updates_df, table.key),
            )
        if num_changes > num_updates:
            self._write(table, diff_df.filter(isnull("is_stored")), "append")

    def _rewrite(
        self,
        table: Table,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        with self.turn(table):
            if not self.holds(table):
                self._write(table, transform(self.read(table)), "append")
            elif partitions:
                self.recover(table)
                paths = (f"{table.path(self.root)}/{name}" for name in partitions)
                existing_paths = [
                    path for path in paths if folders.exists(self.spark, path)
                ]
                self._write(
                    table,
                    transform(layout.read_current(self.spark, table, existing_paths)),
                    "overwrite",
                )

    def _write(
        self, table: Table, df: DataFrame, mode: str, gather: bool = False
    ) -> None:
        path = table.path(self.root)
        partition_cols = list(table.partition_columns)
        if layout.is_snapshot(self.spark, self.root, table):
            raise ValueError(
                f"{path} is a snapshot and cannot be written to; give the store its own folder"
            )
        batch_exprs = (
            [f"CAST({BATCH if BATCH in df.columns else 0} AS bigint) AS {BATCH}"]
            if table.batched
            else []
        )
        df = table.conform(df, *batch_exprs).withColumns(self._partition(table))
        if gather or table.writes_span_chunks:
            # Rebalancing splits large partitions across tasks and coalesces small ones.
            df = df.hint("rebalance", *partition_cols)
        # Sort by key so that Parquet statistics let a single-lift read skip most of each file.
        writer = df.sortWithinPartitions(*partition_cols, *table.key).write.options(
            **_WRITE_OPTIONS
        )
        if folders.exists(self.spark, path):
            writer.parquet(path, mode, partition_cols)
        else:
            # Stage the first write so that the table only becomes visible once it is complete.
            staging_dir = folders.WorkFolder(
                self.spark, f"_{table.name}", self.root
            ).path
            writer.parquet(staging_dir, "append", partition_cols)
            folders.move(self.spark, staging_dir, path)
        for database in Database.all_of(self.spark, self._location):
            database.refresh(table)
        log.info("Wrote %s", path)

    def _partition(self, table: Table) -> dict[str, Column]:
        return table.partition(
            layout.get_lift_group_count(self.spark, self.root, table)
        )

    def _home(self, table: Table) -> str | None:
        if self.holds(table):
            return self.root
        if self.snapshot is None or table.starts_empty:
            return None
        return (
            self.snapshot
            if folders.exists(self.spark, table.path(self.snapshot))
            else None
        )

    def _empty(self, table: Table) -> DataFrame:
        return layout.read_files(self.spark, table, [])
