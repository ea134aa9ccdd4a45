"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by document id.

A store is a directory containing:

- ``shard-N.bin``: raw little-endian token ids. Ordered by ``N``, the shards contain all documents in
  ascending ``doc_id`` order, so a trainer can memory-map them directly.
- ``index-N.mph``: one index partition: an eight-byte length prefix, the serialised perfect hash, and one
  fixed-size entry per document. Each entry has a fingerprint that is used to reject unknown document ids.
- ``catalog``: a Parquet table of the documents, from which the index is built.
- ``store.json``: the token dtype and the number of index partitions. It is written last, as the commit marker.

Tasks write to a hidden temporary file and then rename it, so task retries are idempotent. The directory must
be on a file system that all executors share and that Arrow can open.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hoistway.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    run_offsets,
    run_starts,
    rebatch_by_size,
    xxhash64,
)
from hoistway.llm.frames import deduplicate_by_id, salt, total_bytes, to_valid_utf8
from hoistway.llm.perfect_hash import PerfectHash
from hoistway.llm.tokenizing import get_max_token_id, create_shared_encoder
from hoistway.storage import folders

# ``offset`` is a document's token offset within its shard; ``start`` is its token offset within the whole store.
_LOCATION_FIELDS = ("shard", "offset", "start", "n_tokens")
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("offset", "<u8"),
        ("start", "<u8"),
        ("n_tokens", "<u4"),
    ]
)
_TOKENS_PER_READ = 1 << 20


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 32 << 20,
    keys_per_index: int = 1 << 16,
) -> None:
    """Tokenise documents into a new store, appending ``end_id`` to each. A shard covers about ``shard_bytes`` of text.

    Null or empty text is encoded as just ``end_id``, and a document is never split across shards. Rows with a null
    id are dropped, duplicate ids keep the lexicographically greatest text, and other columns are ignored. Empty
    input produces an empty store.
    """
    spark = documents.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.exists(spark, folder):
        raise FileExistsError(f"A token store needs a new folder: {folder}")
    encoder = create_shared_encoder(spark, tokenizer_file)
    id_type = (
        "<u2" if max(get_max_token_id(tokenizer_file), end_id) < 1 << 16 else "<u4"
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resized_batches = rebatch_by_size(batches, "text", 2 << 20)
        if (first_batch := next(resized_batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with _open_atomic_output(folder, _shard_name(shard)) as output:
            for batch in chain([first_batch], resized_batches):
                token_ids = encoder.get().encode(batch["text"], end_id)
                output.write(token_ids.values.astype(id_type))
                locations = {
                    "shard": np.full(len(token_ids), shard),
                    "offset": tokens_written + token_ids.offsets[:-1],
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        **locations,
                        "n_tokens": token_ids.lengths,
                    }
                )
                tokens_written += len(token_ids.values)

    texts = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    num_shards = total_bytes(texts, "text") // shard_bytes + 1
    sorted_texts = (
        texts.repartitionByRange(num_shards, "doc_id")
        .sortWithinPartitions("doc_id")
        .select("doc_id", to_valid_utf8("text"))
    )
    catalog = sorted_texts.mapInArrow(
        write_shard, "doc_id long, shard long, offset long, n_tokens long"
    )
    catalog.write.parquet(f"{folder}/catalog")
    index_parts = _write_index(
        spark.read.schema(catalog.schema).parquet(f"{folder}/catalog"),
        folder,
        keys_per_index,
    )
    with _open_atomic_output(folder, "store.json") as output:
        output.write(
            json.dumps(
                {"id_type": id_type, "end_id": end_id, "index_parts": index_parts}
            ).encode()
        )


def read_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``doc_id`` of every document in a store."""
    return spark.read.schema("doc_id long").parquet(f"{folder}/catalog")


def read_tokens(keys: DataFrame, folder: str) -> DataFrame:
    """Look up each distinct ``doc_id`` in the index and read its token ids. Null and unknown keys are dropped.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian 32-bit integers). Only keys and
    locations are shuffled, and reads of contiguous documents are coalesced.
    """
    store = TokenStore(folders.qualify_path(keys.sparkSession, folder))

    def lookup_locations(partition_keys: pa.Table) -> pa.Table:
        doc_ids = np.unique(partition_keys["doc_id"].to_numpy())
        matched, entries = store.locate(partition_keys["part"][0].as_py(), doc_ids)
        return pa.table(
            {
                "doc_id": doc_ids[matched],
                **{name: entries[name].astype(np.int64) for name in _LOCATION_FIELDS},
            }
        )

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, offsets, lengths = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            batch_offsets = lengths_to_offsets(lengths)
            is_read_start = (
                run_starts(shards)
                | run_starts(offsets - batch_offsets[:-1])
                | run_starts(batch_offsets[:-1] // _TOKENS_PER_READ)
            )
            for start, stop in pairwise(run_offsets(np.cumsum(is_read_start)).tolist()):
                token_ids = store.read(
                    shards[start],
                    offsets[start],
                    batch_offsets[stop] - batch_offsets[start],
                )
                rows = Ragged(
                    token_ids.astype("<u4"),
                    batch_offsets[start : stop + 1] - batch_offsets[start],
                )
                yield batch[start:stop].select(
                    ["doc_id", "start", "n_tokens"]
                ).append_column("ids", rows.to_binary())

    lookup_keys = (
        keys.select(col("doc_id").cast("long"))
        .dropna()
        .withColumn("part", salt("doc_id", ways=store.parts))
    )
    locations = lookup_keys.groupBy("part").applyInArrow(
        lookup_locations,
        ", ".join(f"{name} long" for name in ("doc_id", *_LOCATION_FIELDS)),
    )
    # Set the partition count explicitly: location rows are tiny compared with the token data they point to.
    num_partitions = max(
        store.parts * 4, keys.sparkSession.sparkContext.defaultParallelism
    )
    sorted_locations = locations.repartition(
        num_partitions, expr(f"start div {_TOKENS_PER_READ}")
    ).sortWithinPartitions("start")
    return sorted_locations.mapInArrow(
        fetch_tokens, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenStore:
    """Random-access reader for a token store, usable in a Spark task or in a trainer without Spark."""

    def __init__(self, folder: str):
        self._folder = folder
        self._hashes: dict[int, tuple[PerfectHash, int]] = {}
        with _open_input_file(folder, "store.json") as source:
            metadata = json.loads(source.read())
        self._id_type = np.dtype(metadata["id_type"])
        self.parts: int = metadata["index_parts"]

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store.

        Once the partition's perfect hash is cached, this reads one index entry and one shard range.
        """
        keys = np.array([doc_id], np.int64)
        _, entries = self.locate(int(xxhash64(keys)[0]) % self.parts, keys)
        return (
            self.read(*entries[["shard", "offset", "n_tokens"]][0])
            if len(entries)
            else None
        )

    def locate(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in an index partition and return the positions of the matches and their index entries."""
        with _open_input_file(self._folder, _index_name(partition_id)) as source:
            if partition_id not in self._hashes:
                header_size = int.from_bytes(source.read(8), "little")
                self._hashes[partition_id] = (
                    PerfectHash.from_bytes(source.read(header_size)),
                    8 + header_size,
                )
            perfect_hash, entries_offset = self._hashes[partition_id]
            slots = perfect_hash.numbers(keys)
            candidates = np.flatnonzero(slots >= 0)
            if not len(candidates):
                return candidates, np.zeros(0, _INDEX_ENTRY_DTYPE)
            low = int(slots[candidates].min())
            high = int(slots.max()) + 1
            buffer = source.read_at(
                (high - low) * _INDEX_ENTRY_DTYPE.itemsize,
                entries_offset + low * _INDEX_ENTRY_DTYPE.itemsize,
            )
        entries = np.frombuffer(buffer, _INDEX_ENTRY_DTYPE)[slots[candidates] - low]
        is_match = entries["fingerprint"] == _fingerprints(keys[candidates])
        return candidates[is_match], entries[is_match]

    def read(self, shard: int, offset: int, count: int) -> np.ndarray:
        bytes_per_token = self._id_type.itemsize
        with _open_input_file(self._folder, _shard_name(shard)) as source:
            buffer = source.read_at(
                int(count) * bytes_per_token, int(offset) * bytes_per_token
            )
        if len(buffer) != int(count) * bytes_per_token:
            raise OSError(f"{_shard_name(shard)} is shorter than its index says")
        return np.frombuffer(buffer, self._id_type)


def _write_index(catalog: DataFrame, folder: str, keys_per_index: int) -> int:
    """Write the index as hash partitions of bounded size, each built in a task, and return the partition count."""

    def write_partition(partition_row: pa.Table, locations: pa.Table) -> pa.Table:
        keys = locations["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        slots = perfect_hash.numbers(keys)
        entries = np.zeros(len(keys), _INDEX_ENTRY_DTYPE)
        entries["fingerprint"][slots] = _fingerprints(keys)
        for name in _LOCATION_FIELDS:
            entries[name][slots] = locations[name].to_numpy()
        header = perfect_hash.to_bytes()
        with _open_atomic_output(
            folder, _index_name(partition_row["part"][0].as_py())
        ) as output:
            output.write(len(header).to_bytes(8, "little") + header + entries.tobytes())
        return partition_row

    num_partitions = catalog.count() // keys_per_index + 1
    shard_sizes = catalog.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    # The unpartitioned window is safe because there is only one row per shard.
    shard_offsets = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("base"),
    )
    locations = catalog.join(shard_offsets, "shard").withColumns(
        {
            "start": col("base") + col("offset"),
            "part": salt("doc_id", ways=num_partitions),
        }
    )
    partition_ids = catalog.sparkSession.range(num_partitions).select(
        col("id").cast("int").alias("part")
    )
    written = (
        partition_ids.groupBy("part")
        .cogroup(locations.groupBy("part"))
        .applyInArrow(write_partition, "part int")
    )
    return written.count()


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Compute key fingerprints. The mapping is bijective, so lookups have no false positives."""
    return mix64(keys.astype(np.uint64) ^ GOLDEN_GAMMA)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _index_name(partition_id: int) -> str:
    return f"index-{partition_id:08d}.mph"


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(folder)
        if "://" in folder
        else (fs.LocalFileSystem(), folder.removeprefix("file:"))
    )


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{name}")


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as output:
        yield output
    file_system.move(temp_path, f"{path}/{name}")
