"""On-disk table layout and partition-pruned reads.

``<name>.parquet`` is either an arbitrary Parquet file or directory (a *snapshot*), or a store table: plain Parquet
partitioned into ``chunk=<first day>/`` directories. Any Parquet reader can read it. For a *batched* table, a direct
read returns every appended row version, and the current one for each key is ``max_by(column, batch_id)``.
"""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hoistway.storage import folders
from hoistway.storage.tables import BATCH, CHUNK, LIFT_GROUP, LIFT_GROUPS, Table

# Number of lift groups in legacy stores. Each legacy group is a subset of one current group.
_FINE_GROUPS = 256

_ROWS_PER_TASK = 2_000_000


class MissingTableError(FileNotFoundError):
    """Raised when a table required by a report or job is missing from the directory."""


def is_stored(spark: SparkSession, folder: str, table: Table) -> bool:
    """Return whether the table exists in ``folder`` as a store table rather than a snapshot."""
    return folders.exists(spark, table.path(folder)) and not is_snapshot(
        spark, folder, table
    )


def is_snapshot(spark: SparkSession, folder: str, table: Table) -> bool:
    """Return whether the table in ``folder`` is a single file, or a directory with data but no chunk partitions."""
    path = table.path(folder)
    if folders.is_file(spark, path):
        return True
    return not folders.has_glob_match(
        spark, f"{path}/{CHUNK}=*"
    ) and folders.has_glob_match(spark, f"{path}/[^_.]*")


def parse_chunk_start_date(path: str) -> date:
    """Parse the chunk start date from a partition path."""
    return date.fromisoformat(path.rpartition(f"{CHUNK}=")[2][:10])


def chunks(spark: SparkSession, folder: str, table: Table) -> dict[date, str]:
    """Return a stored table's chunk paths, keyed and sorted by start date."""
    return dict(
        sorted(
            (parse_chunk_start_date(path), path)
            for path in folders.glob_paths(spark, f"{table.path(folder)}/{CHUNK}=*")
        )
    )


def partitions(spark: SparkSession, path: str, table: Table) -> list[str]:
    """The partition folders in ``path``, named as ``SHOW PARTITIONS`` names them."""
    pattern = "/".join(f"{column}=*" for column in table.partition_columns)
    depth = len(table.partition_columns)
    return [
        "/".join(partition_path.split("/")[-depth:])
        for partition_path in folders.glob_paths(spark, f"{path}/{pattern}")
    ]


def get_lift_group_count(spark: SparkSession, folder: str, table: Table) -> int:
    """Return the table's number of lift groups. Tables created with the finer legacy grouping keep it."""
    legacy_group_glob = f"{CHUNK}=*/{LIFT_GROUP}={{[{LIFT_GROUPS}-9],??*}}"
    patterns = (
        f"{table.path(folder)}/{prefix}{legacy_group_glob}"
        for prefix in ("", ".spark-staging-*/")
    )
    has_legacy_groups = table.by_lift_group and any(
        folders.has_glob_match(spark, pattern) for pattern in patterns
    )
    return _FINE_GROUPS if has_legacy_groups else LIFT_GROUPS


def read_files(spark: SparkSession, table: Table, paths: Collection[str]) -> DataFrame:
    """Read all files under ``paths`` with the table's declared schema. Return no rows if ``paths`` is empty."""
    if not paths:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in table.file_columns.items()
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)
    return spark.read.schema(table.file_schema).parquet(
        *paths, recursiveFileLookup=True
    )


def read_current(
    spark: SparkSession, table: Table, paths: Collection[str]
) -> DataFrame:
    """Read whole partitions. For a batched table, return the latest record per key with its ``batch_id``."""
    df = read_files(spark, table, paths)
    if not table.batched:
        return df
    if not (table.distinct_batches and paths):
        return _get_latest_records(table, df)
    # Only chunks with multiple batches need deduplication. One row per such chunk is collected to the driver.
    chunk_stats = df.groupBy(table.chunk().alias(CHUNK)).agg(
        count("*").alias("size"), (F.min(BATCH) < F.max(BATCH)).alias("is_revised")
    )
    if not (
        revised_chunk_sizes := dict(
            chunk_stats.filter("is_revised").select(CHUNK, "size").collect()
        )
    ):
        return df
    # Duplicate keys are rare, so map-side aggregation would hold a task's whole input in memory for no benefit.
    revised_df = read_files(
        spark,
        table,
        [path for path in paths if parse_chunk_start_date(path) in revised_chunk_sizes],
    )
    num_partitions = sum(revised_chunk_sizes.values()) // _ROWS_PER_TASK
    needs_more_partitions = num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = (
        revised_df.repartition(num_partitions, *table.key)
        if needs_more_partitions
        else revised_df.repartition(*table.key)
    )
    unrevised_df = read_files(
        spark,
        table,
        [
            path
            for path in paths
            if parse_chunk_start_date(path) not in revised_chunk_sizes
        ],
    )
    return _get_latest_records(table, repartitioned_df).union(unrevised_df)


def _get_latest_records(table: Table, df: DataFrame) -> DataFrame:
    agg_exprs = (
        expr(f"max_by({name}, {BATCH}) AS {name}")
        for name in table.file_columns
        if name not in table.key
    )
    return df.groupBy(*table.key).agg(*agg_exprs).select(*table.file_columns)


def read(
    spark: SparkSession,
    folder: str,
    table: Table,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the table's rows from ``start`` to ``end`` inclusive, without listing files in out-of-range chunks."""
    if not folders.exists(spark, table.path(folder)):
        raise MissingTableError(f"{folder} has no table {table.name}")
    if is_snapshot(spark, folder, table):
        df = spark.read.schema(table.schema).parquet(table.path(folder))
    else:
        first_chunk = table.chunk_of(start) if start else date.min
        last_chunk = table.chunk_of(end) if end else date.max
        paths = [
            path
            for day, path in chunks(spark, folder, table).items()
            if first_chunk <= day <= last_chunk
        ]
        df = read_current(spark, table, paths).drop(BATCH)
    return df.filter(table.during(start, end)) if table.time and (start or end) else df


def read_chunks(
    spark: SparkSession,
    folder: str,
    table: Table,
    wanted: Collection[date],
    lift_groups: Collection[int] | None = None,
) -> DataFrame:
    """Read the chunks whose start dates are in ``wanted``, including ``batch_id`` if present."""
    if not (wanted and is_snapshot(spark, folder, table)):
        paths = [
            path for day, path in chunks(spark, folder, table).items() if day in wanted
        ]
        if lift_groups and len(lift_groups) < LIFT_GROUPS:
            group_paths = (
                group_path
                for path in paths
                for group_path in folders.glob_paths(spark, f"{path}/{LIFT_GROUP}=*")
            )
            paths = [
                path
                for path in group_paths
                if int(path.rpartition("=")[2]) % LIFT_GROUPS in lift_groups
            ]
        return read_current(spark, table, paths)
    # A snapshot has no chunk partitions to prune, but a time range filter still lets Parquet skip row groups.
    date_bounds = (min(wanted), table.chunk_of(max(wanted), later=1))
    start, end = (
        datetime.combine(day, time.min) if date.min < day < date.max else None
        for day in date_bounds
    )
    return read(spark, folder, table, start, end).filter(table.in_chunks(wanted))
