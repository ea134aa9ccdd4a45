"""DataFrame utilities shared by the corpus operators: deduplication, size-checked broadcasts and salted joins."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    sequence,
    signum,
    struct,
    to_json,
    xxhash64,
)

from hoistway.session import use_default_settings
from hoistway.storage.folders import stage, stage_temporarily

BROADCAST_BYTES = 64 << 20
NUM_SALTS = 64
_ID_ROW_BYTES = 64
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_storage() -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in shared storage. All staged data is deleted on exit."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(stage_temporarily(df))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action instead of at garbage collection."""
    return use_default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def limit_arrow_batch_bytes(spark: SparkSession, max_bytes: int = 4 << 20) -> None:
    """Limit Arrow batches sent to Python workers to ``max_bytes``, unless the session already sets a limit.

    With Spark's default, each task holds several off-heap copies of tens of megabytes of text.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, max_bytes)


def to_valid_utf8(column: str) -> Column:
    """Convert a column to valid UTF-8. Nulls become empty strings and malformed bytes become U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def raw_bytes(column: str) -> Column:
    """Cast a text column to binary without altering its bytes. Nulls become empty values."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def deduplicate_by_id(
    df: DataFrame,
    id_col: str = "doc_id",
    content_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Return one row per id, as required by operators that relate rows to each other.

    Rows with a null id cannot be referenced and are dropped. Among duplicates, the row with the greatest
    ``content_col`` is kept, with ties broken by the other columns. Rows with a unique id are not shuffled unless
    the duplicate ids exceed ``broadcast_bytes``. If ``id_col`` is expensive to compute, pass the precomputed id
    of every row as ``ids``, which is then scanned for duplicates instead.
    """
    non_null_df = df.filter(col(id_col).isNotNull())
    columns = [f"`{name}`" for name in non_null_df.columns]

    def select_max_per_id(candidates_df: DataFrame) -> DataFrame:
        row = struct(*columns)
        return (
            candidates_df.groupBy(id_col)
            .agg(max_by(row, struct(content_col, to_json(row))).alias("row"))
            .select("row.*")
        )

    ids = non_null_df if ids is None else ids.filter(col(id_col).isNotNull())
    duplicate_ids_df = ids.groupBy(id_col).count().filter("count > 1").select(id_col)
    if not (num_duplicate_ids := duplicate_ids_df.count()):
        return non_null_df
    if num_duplicate_ids * _ID_ROW_BYTES > broadcast_bytes:
        return select_max_per_id(non_null_df)
    duplicate_ids_df = broadcast(stage(duplicate_ids_df))
    deduplicated_df = stage(
        select_max_per_id(non_null_df.join(duplicate_ids_df, id_col, "left_semi"))
    )
    return (
        non_null_df.join(duplicate_ids_df, id_col, "left_anti")
        .select(*columns)
        .union(deduplicated_df)
    )


def total_bytes(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def fits_broadcast(
    df: DataFrame, row_bytes: int, max_bytes: int = BROADCAST_BYTES
) -> bool:
    """Return whether ``df`` is small enough to broadcast, given at most ``row_bytes`` per row. Triggers a count."""
    return df.count() * row_bytes <= max_bytes


def broadcast_if_small(df: DataFrame, row_bytes: int = _ID_ROW_BYTES) -> DataFrame:
    """Add a broadcast hint if ``df`` has few enough rows. Otherwise, joining it requires a shuffle."""
    return broadcast(df) if fits_broadcast(df, row_bytes) else df


def salt(*columns: str | Column, ways: int | Column = NUM_SALTS) -> Column:
    return pmod(xxhash64(*columns), lit(ways)).cast("int")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this never moves a whole group into one task. Partial aggregation runs before the
    shuffle. The results are replicated for each salt the group uses, then joined back on the keys and a salt
    derived from ``salt_by``. Adaptive query execution can split that join further. Keys must not be null.
    """
    salted_df = df.withColumn("_salt", salt(salt_by))
    aggregated_df = salted_df.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1L, _salt))").alias("_salt"), *aggregates
    )
    if having is not None:
        aggregated_df = aggregated_df.filter(having)
    used_salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda bit: bit_get("_salt", bit) == 1
    )
    return salted_df.join(
        aggregated_df.withColumn("_salt", explode(used_salts)), [*keys, "_salt"]
    ).drop("_salt")


def replicate_to_tiles(
    df: DataFrame, group_col: str, block: Column, num_partner_blocks: Column
) -> DataFrame:
    """Replicate each row to pair its ``block`` with every block of its group numbered below ``num_partner_blocks``.

    Each pair of blocks forms a ``tile``, so a group of any size can be compared in tasks of bounded size.
    ``side`` is -1 for the lower block, 1 for the higher block, and 0 when a block is paired with itself.
    """
    partner = col("_partner")
    replicated_df = df.withColumn(
        "_partner", explode(sequence(lit(0), num_partner_blocks.cast("int") - 1))
    )
    tile = xxhash64(
        group_col,
        least(block, partner).cast("int"),
        greatest(block, partner).cast("int"),
    )
    return replicated_df.withColumns(
        {"tile": tile, "side": signum(block - partner).cast("int")}
    ).drop("_partner")


class WorkerSingleton[T]:
    """An object built lazily from broadcast arguments, once per Python worker, and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
