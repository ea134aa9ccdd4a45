"""Split documents into contiguous shards of nearly equal byte size.

Documents are range-partitioned by id. Per-partition byte totals give each partition's start offset, and a running
sum within the partition gives each document's. The total byte range is divided evenly, and each document is assigned
to the shard containing its midpoint, so every shard boundary is the document boundary nearest to its target offset.

Text is shuffled once; the sums read only sizes. Nothing is grouped by source or duplicate text, so neither causes skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    octet_length,
    struct,
    xxhash64,
)

from hoistway.llm.frames import broadcast_if_small, raw_bytes
from hoistway.llm.ordering import (
    RANGE_BYTES,
    range_partition_with_index,
    exclusive_prefix_sum,
)
from hoistway.storage.folders import stage

# Per-record overhead in addition to the text: the 8-byte id.
RECORD_BYTES = 8

_OUTPUT_COLUMNS = ("size", "shard", "slot")


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    record_bytes: int = RECORD_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and ``slot``, its gapless zero-based position in the shard.

    ``size`` is the UTF-8 byte length of ``text`` (0 if null) plus ``record_bytes``. A shard's size differs from the
    mean by at most the largest document. Documents are never split, so shards can be empty if a document exceeds the
    shard size or there are fewer documents than shards. The result does not depend on how the input is partitioned.

    Every row is assigned, including duplicates. Null ids sort first, and rows with the same id sort by text hash.
    Other columns pass through, unless an output column overwrites them. Empty input produces empty output.
    """
    if num_shards < 1 or record_bytes < 1:
        raise ValueError("There must be a shard, and a record must take a byte")
    size = octet_length(raw_bytes("text")).cast("long") + record_bytes
    records = documents.drop(*_OUTPUT_COLUMNS).select(
        struct("*").alias("row"),
        "doc_id",
        xxhash64("text").alias("content"),
        size.alias("size"),
    )
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    partitioned = range_partition_with_index(
        records, ["doc_id", "content"], total_bytes, range_bytes
    )
    bounds = broadcast_if_small(
        stage(
            _compute_shard_bounds(
                partitioned.select("range", "index", "size"), num_shards
            )
        )
    )
    assigned = partitioned.join(bounds, "range").filter(
        col("index").between(col("first"), col("last"))
    )
    return assigned.selectExpr(
        "row.*", "size", "shard", "slots_before + index - first AS slot"
    )


def write_shards(assigned: DataFrame, output_dir: str) -> DataFrame:
    """Write ``assign_shards`` output to a new ``output_dir``; return row count, bytes and id range per written shard.

    Each shard is a subdirectory of Parquet files sorted by slot. Writing even a large shard is spread across tasks.
    """
    assigned.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )
    written = assigned.sparkSession.read.schema(assigned.schema).parquet(output_dir)
    return written.groupBy("shard").agg(
        count("*").alias("documents"),
        F.sum("size").alias("bytes"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
    )


def _compute_shard_bounds(sizes: DataFrame, num_shards: int) -> DataFrame:
    """Return each shard's ``first`` and ``last`` index per range, and its row count in earlier ranges (``slots_before``)."""
    range_totals = sizes.groupBy("range").agg(F.sum("size").alias("bytes"))
    range_offsets = range_totals.select(
        "range",
        exclusive_prefix_sum("bytes", "range").alias("start"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    doc_offset = col("start") + exclusive_prefix_sum("size", "index", "range")
    doubled_midpoint = (2 * doc_offset + col("size")).cast("decimal(20, 0)")
    shard = call_function("div", doubled_midpoint * num_shards, 2 * col("total")).cast(
        "int"
    )
    return (
        sizes.join(broadcast_if_small(stage(range_offsets)), "range")
        .withColumn("shard", shard)
        .groupBy("range", "shard")
        .agg(
            F.min("index").alias("first"),
            F.max("index").alias("last"),
            count("*").alias("slots"),
        )
        .withColumn("slots_before", exclusive_prefix_sum("slots", "range", "shard"))
    )
