"""Find near-duplicate documents using MinHash (Broder, 1997) and LSH banding, without enumerating all bucket pairs.

A document's signature is the minimum of each of many universal hash functions over its shingles. Documents that
match on a whole band share a bucket. Two of them are linked if their signatures match in enough positions and their
full shingle sets meet the Jaccard threshold. Only the connected components are needed, so most pairs are skipped:

1. Documents with identical shingle sets are linked to the one with the smallest id, and only it is processed further.
2. Each bucket member is compared with a single pivot. This resolves a duplicate cluster of any size in linear time.
3. In buckets that still span several components, a member is pruned if it shares too few shingles with other
   components to meet the threshold. This resolves buckets caused by a shared passage.
4. The remaining members are compared across components, in bounded-size tiles that emit only links that merge two.

Bucket sizes are not capped, so the result is the same as comparing all pairs in every bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    size,
    struct,
    when,
    xxhash64,
)

from hoistway.llm import words
from hoistway.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    iter_groups,
    gather,
    mix64,
    run_starts,
    rebatch_by_size,
)
from hoistway.llm.calibration import binomial_lower_bound
from hoistway.llm.components import connected_components
from hoistway.llm.frames import (
    Materializer,
    broadcast_if_small,
    deduplicate_by_id,
    replicate_to_tiles,
    raw_bytes,
    salt,
    scratch_storage,
    with_group_aggregates,
)
from hoistway.llm.shared_hashes import find_shared_hashes
from hoistway.storage.folders import stage

_TEXT_BYTES_PER_SKETCH = 1 << 18
_SIGNATURE_MISS_PROBABILITY = 1e-6
# A pivot's load counts each neighbour once per shared band, so it greatly overestimates the actual work.
_PIVOT_TILE_FACTOR = 8
_TILES_PER_BLOCK = 2


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. The defaults miss about 6 in a million pairs that are exactly at the threshold."""

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_size: int = 4
    seed: int = 1
    tile_shingles: int = 1 << 18

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text. A text with too few words forms one shingle."""
        hashes = words.hash_words(words.lower_ascii(Ragged.of_bytes(texts)))
        padding = self.shingle_words - 1
        windows = words.hash_windows(
            np.insert(hashes.values, np.repeat(hashes.offsets[1:], padding), 0),
            padding + 1,
        )
        starts = hashes.offsets[:-1] + padding * np.arange(len(hashes))
        sets = gather(
            windows, starts, np.maximum(hashes.lengths - padding, hashes.lengths > 0)
        )
        for shingle_set in sets:
            shingle_set.sort()
        distinct = run_starts(sets.values)
        distinct[sets.offsets[:-1][sets.lengths > 0]] = True
        return Ragged(
            sets.values[distinct],
            sets.offsets - np.searchsorted(np.flatnonzero(~distinct), sets.offsets),
        )

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-add-shift hash functions (Dietzfelbinger, 1996)."""
        n_hashes = self.bands * self.band_size
        factors, addends = np.random.default_rng(self.seed).integers(
            0, 2**64, (2, n_hashes), np.uint64
        )
        keys = sets.values >> 32
        non_empty = np.flatnonzero(sets.lengths)
        hashed = np.empty_like(keys)
        starts = sets.offsets[non_empty]
        minima = np.zeros((len(sets), n_hashes), np.uint64)
        for i in range(n_hashes):
            np.multiply(keys, factors[i], out=hashed)
            hashed += addends[i]
            minima[non_empty, i] = np.minimum.reduceat(hashed, starts)
        return (minima >> 32).astype(np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        keys = np.tile(
            mix64(np.arange(self.bands, dtype=np.uint64)), (len(signatures), 1)
        )
        for i in range(self.band_size):
            keys = mix64(keys + signatures[:, i :: self.band_size])
        return keys.view(np.int64)

    def reached[T: (Column, np.ndarray)](self, overlap: T, size_a: T, size_b: T) -> T:
        """Return whether two sets of the given sizes, sharing ``overlap`` shingles, meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


def find_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    unique_ids: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents and flag one document to keep per cluster.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``
    (true for the document with that id).

    Words are compared after ASCII lowercasing, and the similarity threshold is inclusive. Text that is null or has no
    words has no shingles or links, and long text is compared in full. Rows with a null id are dropped, duplicate ids
    are deduplicated by keeping the maximum text, and other columns are ignored. Set ``unique_ids`` to skip the
    deduplication pass when all ids are known to be unique and non-null.
    """
    texts = documents.select(col("doc_id").cast("long"), raw_bytes("text"))
    texts = texts if unique_ids else deduplicate_by_id(texts)
    with scratch_storage() as materialize:
        sketches = materialize(_compute_sketches(texts, config))
        non_empty = sketches.filter("n_shingles > 0")
        exact_links = materialize(_link_exact_duplicates(non_empty))
        deduplicated = non_empty.join(
            broadcast_if_small(exact_links), "doc_id", "left_anti"
        )
        candidates = materialize(
            _find_candidates(
                deduplicated,
                _ways(non_empty.count() * config.bands, config),
                materialize,
            )
        )
        candidate_ids = broadcast_if_small(candidates.select("doc_id"))
        sets = materialize(
            _compute_shingle_sets(
                texts.join(candidate_ids, "doc_id", "left_semi"), config
            )
        )

        components = connected_components(
            exact_links.union(
                _links(_build_pivot_tiles(candidates, config), sets, config)
            ),
            materialize,
        )
        extra_links = materialize(
            _links(
                _build_remaining_tiles(
                    candidates, components, sets, config, materialize
                ),
                sets,
                config,
            )
        )
        if extra_links.count():
            components = connected_components(
                components.union(extra_links), materialize
            )
        labelled = _with_components(sketches.select("doc_id", "n_shingles"), components)
        return stage(labelled.withColumn("kept", col("doc_id") == col("component_id")))


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_SKETCH):
            sets = config.shingles(batch["text"])
            row_offsets = np.arange(len(sets) + 1)
            buckets = config.buckets(config.signatures(sets))
            checksums = [
                sets.sums(np.uint64),
                Ragged(mix64(sets.values + GOLDEN_GAMMA), sets.offsets).sums(np.uint64),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.lengths,
                    "fingerprint": Ragged(
                        np.column_stack(checksums).ravel(), row_offsets * 2
                    ).to_binary(),
                    "buckets": Ragged(
                        buckets.ravel(), row_offsets * config.bands
                    ).to_binary(),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, buckets binary",
    )


def _compute_shingle_sets(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_SKETCH):
            sets = config.shingles(batch["text"])
            # One byte per MinHash value is enough: collisions only send extra pairs to the exact Jaccard check.
            truncated = config.signatures(sets).astype(np.uint8)
            signatures = Ragged(
                truncated.ravel(), np.arange(len(sets) + 1) * truncated.shape[1]
            ).to_binary()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "signature": signatures,
                    "shingles": sets.to_binary(),
                }
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id long, signature binary, shingles binary"
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link each duplicate to the smallest document id with the same shingle set."""
    bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    fingerprints = sketches.select("doc_id", "fingerprint")
    grouped = with_group_aggregates(
        fingerprints, ["fingerprint"], "doc_id", *bounds, having=expr("first < last")
    )
    return grouped.filter("doc_id != first").select("doc_id", "first")


def _ways(n_hashes: int, config: MinHashConfig) -> int:
    return n_hashes // (config.tile_shingles * _TILES_PER_BLOCK) + 1


def _find_candidates(
    sketches: DataFrame, n_splits: int, materialize: Materializer
) -> DataFrame:
    """Return documents with shared ``buckets``, and the total shingle count across those buckets as ``load``."""
    hashes = sketches.selectExpr(
        "doc_id", "n_shingles AS size", "doc_id AS label", "buckets AS hashes"
    )
    members = _explode_buckets(
        materialize(
            find_shared_hashes(hashes, n_splits).toDF("doc_id", "n_shingles", "buckets")
        )
    )
    with_load = with_group_aggregates(
        members, ["bucket"], "doc_id", F.sum("n_shingles").alias("load")
    )
    buckets = collect_list("bucket").alias("buckets")
    load = F.sum("load").alias("load")
    return with_load.groupBy("doc_id", "n_shingles").agg(buckets, load)


def _explode_buckets(documents: DataFrame) -> DataFrame:
    return documents.withColumn("bucket", explode("buckets")).drop("buckets")


def _with_components(documents: DataFrame, components: DataFrame) -> DataFrame:
    labelled = documents.join(
        broadcast_if_small(components.withColumnRenamed("node", "doc_id")),
        "doc_id",
        "left",
    )
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def _build_pivot_tiles(candidates: DataFrame, config: MinHashConfig) -> DataFrame:
    """Build tiles that compare each bucket's pivot with its other members.

    The pivot is the member with the highest load, which identifies the original among edited copies.
    """
    pivot = F.max(struct("load", "doc_id", "n_shingles")).alias("pivot")
    members = with_group_aggregates(
        _explode_buckets(candidates), ["bucket"], "doc_id", pivot
    )
    sizes = col("n_shingles"), col("pivot.n_shingles")
    members = members.filter(
        (col("doc_id") != col("pivot.doc_id")) & config.reached(least(*sizes), *sizes)
    )
    n_salts = expr(f"pivot.load div {config.tile_shingles * _PIVOT_TILE_FACTOR} + 1")
    tile = xxhash64("pivot.doc_id", salt("doc_id", ways=n_salts)).alias("tile")
    assignments = members.select(
        tile, expr("stack(2, pivot.doc_id, -1, doc_id, 1) AS (doc_id, side)")
    ).distinct()
    return assignments.withColumn("component_id", col("doc_id"))


def _build_remaining_tiles(
    candidates: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    config: MinHashConfig,
    materialize: Materializer,
) -> DataFrame:
    """Build tiles for a bucket's pairs that could still merge components, skipping pairs within its main component."""
    bounds = (F.min("component_id").alias("first"), F.max("component_id").alias("last"))
    is_mixed = expr("first < last")
    main = F.max(struct("load", "component_id"))["component_id"].alias("main")
    min_size = F.min("n_shingles").alias("smallest")
    members = _explode_buckets(_with_components(candidates, components))
    members = materialize(
        with_group_aggregates(
            members, ["bucket"], "doc_id", *bounds, main, min_size, having=is_mixed
        )
    )

    labels = materialize(
        members.select("doc_id", "component_id", "n_shingles").distinct()
    )
    n_splits = _ways(labels.agg(F.sum("n_shingles")).first()[0] or 0, config)
    unresolved = broadcast_if_small(labels).join(sets, "doc_id")
    hashes = unresolved.selectExpr(
        "doc_id", "n_shingles AS size", "component_id AS label", "shingles AS hashes"
    )
    overlaps = find_shared_hashes(hashes, n_splits).select(
        "doc_id", size("shared").cast("long").alias("count")
    )
    can_match = config.reached(
        col("count"), col("n_shingles"), greatest("count", "smallest")
    )
    members = materialize(members.join(overlaps, "doc_id").filter(can_match))

    in_main = col("component_id") == col("main")
    block_counts = [
        ceil(
            F.sum(col("n_shingles") * condition.cast("int")) / config.tile_shingles
        ).alias(name)
        for name, condition in (("main_blocks", in_main), ("other_blocks", ~in_main))
    ]
    members = with_group_aggregates(
        members.drop("first", "last"),
        ["bucket"],
        "doc_id",
        *bounds,
        *block_counts,
        having=is_mixed,
    )
    n_main = col("main_blocks")
    n_other = col("other_blocks")
    block = when(in_main, n_other + salt("doc_id", ways=n_main)).otherwise(
        salt("doc_id", ways=n_other)
    )
    tiles = replicate_to_tiles(
        members, "bucket", block, when(in_main, n_other).otherwise(n_other + n_main)
    )
    return tiles.select("tile", "doc_id", "side", "component_id")


def _links(tiles: DataFrame, sets: DataFrame, config: MinHashConfig) -> DataFrame:
    min_matches = binomial_lower_bound(
        config.bands * config.band_size,
        config.percent / 100,
        _SIGNATURE_MISS_PROBABILITY,
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = [
            link
            for tile in iter_groups(batches, "tile")
            for link in _find_tile_links(tile, config, min_matches)
        ]
        yield pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    # Sort deterministically so that a retried task emits the same links.
    partitioned = (
        tiles.join(sets, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return partitioned.mapInArrow(verify_pairs, "one long, other long")


def _decode_shingle_sets(batch: pa.RecordBatch) -> Ragged:
    encoded = Ragged.of_bytes(batch["shingles"])
    return Ragged(encoded.values.view(np.uint64), encoded.offsets // 8)


def _find_tile_links(
    tile: pa.RecordBatch, config: MinHashConfig, min_matches: int
) -> Iterator[tuple[int, int]]:
    """Yield near-duplicate links between the two sides of a tile, skipping pairs that are already connected."""
    doc_ids, sides, labels = (
        tile[name].to_numpy() for name in ("doc_id", "side", "component_id")
    )
    signatures = Ragged.of_bytes(tile["signature"]).values.reshape(tile.num_rows, -1)
    sets = _decode_shingle_sets(tile)
    pending = sides >= 0
    for row in np.flatnonzero(sides <= 0):
        pending[row] = False
        candidates = np.flatnonzero(pending & (labels != labels[row]))
        candidates = candidates[
            np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
            >= min_matches
        ]
        if not len(candidates):
            continue
        row_set = sets[row]
        other_sets = sets.take(candidates)
        shared = (
            row_set[
                np.minimum(
                    np.searchsorted(row_set, other_sets.values), len(row_set) - 1
                )
            ]
            == other_sets.values
        )
        linked = candidates[
            config.reached(
                Ragged(shared, other_sets.offsets).sums(),
                len(row_set),
                other_sets.lengths,
            )
        ]
        merged_labels, first_indices = np.unique(labels[linked], return_index=True)
        yield from (
            (doc_ids[row], other_id) for other_id in doc_ids[linked[first_indices]]
        )
        labels = np.where(np.isin(labels, merged_labels), labels[row], labels)
