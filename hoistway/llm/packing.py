"""Harmonic bin packing (Lee and Lee, 1985) of tokenised documents into training sequences.

A chunk is in size class ``k`` if ``k`` chunks of its length fit into a sequence but ``k + 1`` do not. A sequence of
class ``k`` holds exactly ``k`` chunks, so a chunk's rank within its class determines its sequence, and workers can
fill sequences independently.

On its own, this can leave up to half of a sequence as padding. ``chunk_documents`` therefore splits at class
boundaries so that chunks fill their slots, and ``pack`` combines the leftovers of all classes into shared sequences.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    row_number,
    rpad,
    struct,
    when,
)

from hoistway.llm.arrays import Ragged, lengths_to_offsets, rebatch_by_size
from hoistway.llm.frames import deduplicate_by_id, salt, to_valid_utf8
from hoistway.llm.tokenizing import create_shared_encoder
from hoistway.storage.folders import stage

_PIECES_PER_LANE = 20_000


def piece_lengths(
    num_tokens: int, capacity: int, max_padding_ratio: float
) -> list[int]:
    """Return chunk lengths, splitting until the last slot's padding is at most ``max_padding_ratio * num_tokens``."""
    num_full, remaining = divmod(num_tokens, capacity)
    lengths = [capacity] * num_full
    while remaining:
        slots = capacity // remaining
        length = (
            remaining
            if capacity // slots - remaining <= max_padding_ratio * num_tokens
            else capacity // (slots + 1)
        )
        lengths.append(length)
        remaining -= length
    return lengths


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_padding_ratio: float = 0.02,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into chunks that fit the harmonic size classes.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit integers).
    A larger ``max_padding_ratio`` gives fewer splits but more padding.

    A null or empty text yields only ``end_id``; a long one yields as many full chunks as needed. Rows with a null
    id are dropped, duplicate ids keep the maximum text, and other columns are ignored.
    """
    encoder = create_shared_encoder(documents.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", 2 << 20):
            ids = encoder.get().encode(batch["text"], end_id)
            lengths = Ragged.of_rows(
                [
                    piece_lengths(n, capacity, max_padding_ratio)
                    for n in ids.lengths.tolist()
                ],
                np.int64,
            )
            doc_indices = lengths.owners()
            offsets = lengths_to_offsets(lengths.values)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": offsets[:-1] - ids.offsets[doc_indices],
                    "length": lengths.values,
                    "doc_tokens": ids.lengths[doc_indices],
                    "ids": Ragged(ids.values.astype("<u4"), offsets).to_binary(),
                }
            )

    texts = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), to_valid_utf8("text"))
    )
    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each chunk a dense, zero-based ``sequence_id`` and a contiguous ``offset`` within that sequence.

    Chunks are keyed by ``doc_id`` and ``start``; other columns pass through. Each size class is salted into buckets
    that are ranked separately to avoid skew. The result does not depend on partitioning.
    Raises ``ValueError`` unless every chunk has from 1 to ``capacity`` tokens.
    """
    spark = chunks.sparkSession
    chunks = stage(chunks.drop("sequence_id", "offset"))
    slots_expr = f"if(length > 0, {capacity} div length, 0) AS _slots"
    classified = chunks.selectExpr("struct(*) AS piece", slots_expr)
    # Safe to collect: there are fewer than 2 * sqrt(capacity) classes, regardless of corpus size.
    class_counts = dict(classified.groupBy("_slots").count().collect())
    if 0 in class_counts:
        raise ValueError(
            f"{class_counts[0]} pieces do not have from 1 to {capacity} tokens"
        )
    key_cols = ("piece.doc_id", "piece.start")
    classified = classified.withColumn(
        "_lane",
        salt(*key_cols, ways=sum(class_counts.values()) // _PIECES_PER_LANE + 1),
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("_slots").orderBy("_lane")
    ) - col("count")
    buckets = (
        classified.groupBy("_slots", "_lane")
        .count()
        .select("_slots", "_lane", bucket_offset.alias("_earlier"))
    )
    plan = spark.createDataFrame(_plan_size_classes(class_counts, capacity))
    bucket_window = Window.partitionBy("_slots", "_lane").orderBy(*key_cols)
    ranked = classified.join(buckets, ["_slots", "_lane"]).withColumn(
        "_number", col("_earlier") + row_number().over(bucket_window) - 1
    )
    leftover_index = col("_number") - col("_in_full")
    sequence_id = when(
        leftover_index < 0, expr("_first + _number div _slots")
    ).otherwise(get("_shared", leftover_index.cast("int")))
    assigned = ranked.join(broadcast(plan), "_slots").select(
        "piece.*", sequence_id.alias("sequence_id")
    )
    sequence_window = (
        Window.partitionBy("sequence_id")
        .orderBy("doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return assigned.withColumn(
        "offset", F.sum("length").over(sequence_window) - col("length")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``n_tokens``, chunk ``offsets`` and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded = rpad(
        ids, (padded_length * 4).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _plan_size_classes(class_counts: dict[int, int], capacity: int) -> pa.Table:
    """Return each class's first sequence id, chunk count in full sequences, and shared sequence id per leftover chunk.

    Shared sequences follow all full ones and are packed first-fit decreasing by slot size.
    """
    classes = sorted(class_counts)
    first_ids = lengths_to_offsets([class_counts[slots] // slots for slots in classes])
    free_capacity = np.full(len(classes), capacity)
    shared_ids = []
    for slots in classes:
        shared_ids.append([])
        for _ in range(class_counts[slots] % slots):
            first_fit = np.argmax(free_capacity >= capacity // slots)
            free_capacity[first_fit] -= capacity // slots
            shared_ids[-1].append(first_ids[-1] + first_fit)
    return pa.table(
        {
            "_slots": pa.array(classes, pa.int64()),
            "_first": first_ids[:-1],
            "_in_full": pa.array(
                [
                    class_counts[slots] - class_counts[slots] % slots
                    for slots in classes
                ],
                pa.int64(),
            ),
            "_shared": pa.array(shared_ids, pa.list_(pa.int64())),
        }
    )
