"""Exact substring deduplication across documents, using a distributed suffix array.

Sorting suffixes by their first ``length`` bytes makes those with the same prefix adjacent, and all but those from
the earliest document are repeats. The array is built in buckets, so no task has to hold all of it:

1. A suffix's bucket is its minimizer: the minimum hash of the half-length substrings in its first ``length`` bytes.
   Equal prefixes get the same bucket. Consecutive suffixes usually do too, so they are shuffled as one *run* of bytes.
2. Each block of documents counts its runs per bucket. A bucket with one run in the whole corpus has no repeats, so its
   bytes are not sent. Hashes only drive this pruning and the routing; a collision adds work but cannot change results.
3. The remaining runs are shuffled by bucket, where deep-shallow sorting orders the runs and then their suffixes.
4. The repeated spans are cogrouped with their documents and removed.

Each block deduplicates its own runs before the shuffle. A hot bucket, such as that of a common footer, is split to
avoid skew: its suffixes are routed individually by the hash of their full prefix. Among documents with the same
SHA-256 digest, only the first is searched, as every suffix of the others is a repeat. The text is shuffled only once.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, octet_length, sha2, unhex

from hoistway.llm import arrays
from hoistway.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_starts,
)
from hoistway.llm.deep_shallow import rank_suffixes, suffix_keys
from hoistway.llm.frames import (
    deduplicate_by_id,
    raw_bytes,
    salt,
    with_group_aggregates,
)
from hoistway.storage.folders import stage, stage_temporarily

_ALONE, _SHARED, _CROWDED = 0, 1, 2
_SUFFIXES_PER_RUN = 32
_SUFFIXES_PER_SORT = 1 << 16
_BYTES_PER_SCAN = 1 << 15
_BLOCKS_PER_COUNT_SHARD = 4
_MATCH_SCHEMA = "doc_id long, start int, count int, lag int"


class _Runs(NamedTuple):
    """Runs of consecutive suffixes in a byte buffer. Runs in the same bucket are adjacent."""

    buckets: np.ndarray
    positions: np.ndarray
    """Byte offset of each run in the buffer."""
    counts: np.ndarray
    """Number of suffixes in each run."""
    doc_ids: np.ndarray
    starts: np.ndarray
    """Byte offset of each run in its document."""

    def take(self, selector: np.ndarray | slice) -> "_Runs":
        return _Runs(*(column[selector] for column in self))

    def portions(self, size: int) -> Iterator["_Runs"]:
        return (
            self.take(slice(start, start + size))
            for start in range(0, len(self.buckets), size)
        )

    def singles(self) -> "_Runs":
        """Explode the runs into one run per suffix."""
        buckets = np.repeat(self.buckets, self.counts)
        doc_ids = np.repeat(self.doc_ids, self.counts)
        positions = concat_ranges(self.positions, self.counts)
        starts = concat_ranges(self.starts, self.counts)
        return _Runs(buckets, positions, np.ones_like(starts), doc_ids, starts)


class _Matches(NamedTuple):
    """Runs of suffixes that match another run and need no further sorting."""

    doc_ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    lags: np.ndarray
    """0 for repeats of an earlier document, otherwise the byte distance back to the match in the same document."""


def remove_repeats(
    documents: DataFrame,
    length: int = 50,
    block_bytes: int = 4 << 20,
    max_bucket_runs: int = 8192,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte ranges, the ``kept_bytes``
    and their decoded ``text``, with partially removed characters dropped. Repeats within a single document are
    kept. ``block_bytes`` and ``max_bucket_runs`` bound per-task memory and do not affect the result.

    Null text is treated as empty, short text is unchanged, and long text is searched in full. Rows with a null id are
    dropped, duplicate ids are deduplicated by keeping the greatest text, and other columns are ignored.
    """
    if not 8 <= length <= 4096 or not 0 < max_bucket_runs < 0xFFFF:
        raise ValueError(
            "length must lie between 8 and 4096, and crowded_runs between 1 and 65534"
        )
    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), raw_bytes("text"))
    )
    duplicates, corpus_bytes = _find_exact_duplicates(texts, length)
    num_blocks = corpus_bytes // block_bytes + 1
    num_shards = num_blocks // _BLOCKS_PER_COUNT_SHARD + 1
    block_id = salt("doc_id", ways=num_blocks)

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.withColumn("block", block_id).groupBy("block")

    counts = (
        group_by_block(texts)
        .cogroup(group_by_block(duplicates))
        .applyInArrow(
            lambda block, excluded: _count_buckets(
                _exclude_documents(block, excluded), length, num_shards
            ),
            "tally int, block int, buckets binary, counts binary",
        )
    )
    states = counts.groupBy("tally").applyInArrow(
        lambda shard: _classify_buckets(shard, max_bucket_runs),
        "tally int, block int, states binary",
    )
    block_metadata = states.unionByName(
        duplicates.select("doc_id", block_id.alias("block")), allowMissingColumns=True
    )
    runs = (
        group_by_block(texts)
        .cogroup(block_metadata.groupBy("block"))
        .applyInArrow(
            lambda block, metadata: _emit_runs(
                _exclude_documents(block, metadata), metadata, length
            ),
            f"bucket int, {_MATCH_SCHEMA}, data binary",
        )
    )
    sorted_runs = runs.repartition("bucket").sortWithinPartitions("bucket", "doc_id")
    matches = sorted_runs.mapInArrow(
        lambda batches: _sort_buckets(batches, length), _MATCH_SCHEMA
    )
    cleaned = (
        group_by_block(texts)
        .cogroup(group_by_block(matches.union(duplicates)))
        .applyInArrow(
            lambda block, block_matches: _remove_spans(block, block_matches, length),
            "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept_bytes binary, mended string",
        )
    )
    n_removed = (F.col("n_bytes") - octet_length("kept_bytes")).alias("n_removed")
    text = coalesce("mended", F.col("kept_bytes").cast("string")).alias("text")
    return cleaned.select("doc_id", "n_bytes", n_removed, "spans", "kept_bytes", text)


def _find_exact_duplicates(texts: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Return a match for each exact duplicate of an earlier document, and the corpus size in bytes."""
    digests = texts.select(
        "doc_id",
        octet_length("text").alias("size"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    with stage_temporarily(digests) as staged:
        id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        duplicates = with_group_aggregates(
            staged, ["digest"], "doc_id", *id_bounds, having=expr("first < last")
        )
        later_duplicates = duplicates.filter(f"doc_id > first AND size >= {length}")
        matches = later_duplicates.selectExpr(
            "doc_id", "0 AS start", f"size - {length - 1} AS count", "0 AS lag"
        )
        return stage(matches), staged.agg(F.sum("size")).first()[0] or 0


def _exclude_documents(block: pa.Table, excluded: pa.Table) -> pa.Table:
    """Drop the excluded documents and sort the rest by id, so that a retried task emits exactly the same runs."""
    return block.filter(
        pc.invert(pc.is_in(block["doc_id"], excluded["doc_id"]))
    ).sort_by("doc_id")


def _find_runs(block: pa.Table, length: int) -> tuple[np.ndarray, _Runs]:
    """Return a block's bytes and the runs covering all its suffixes of at least ``length`` bytes, sorted by bucket."""
    texts = Ragged.of_bytes(block["text"])
    stops = np.maximum(texts.offsets[1:] - (length - 1), texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[stops] = True
    positions = [np.zeros(0, np.int64)]
    buckets = [np.zeros(0, np.uint64)]
    for start in range(0, len(texts.values) - length + 1, _BYTES_PER_SCAN):
        overlap = min(start, 1)
        minimizers = _minimizer_hashes(
            texts.values[start - overlap : start + _BYTES_PER_SCAN + length - 1], length
        )
        offsets = np.flatnonzero(
            (
                run_starts(minimizers)
                | is_boundary[start - overlap :][: len(minimizers)]
            )[overlap:]
        )
        positions.append(start + offsets)
        buckets.append(minimizers[offsets + overlap])
    positions = np.concatenate(positions)
    buckets = mix64(np.concatenate(buckets))
    doc_idx = np.searchsorted(texts.offsets, positions, "right") - 1
    ends = np.minimum(np.append(positions[1:], len(texts.values)), stops[doc_idx])

    num_splits = np.maximum(-((positions - ends) // _SUFFIXES_PER_RUN), 0)
    run_idx = np.repeat(np.arange(len(num_splits)), num_splits)
    order = np.argsort(buckets[run_idx])
    run_idx = run_idx[order]
    split_offsets = concat_ranges(0, num_splits)[order] * _SUFFIXES_PER_RUN
    positions = positions[run_idx] + split_offsets
    doc_idx = doc_idx[run_idx]
    counts = np.minimum(ends[run_idx] - positions, _SUFFIXES_PER_RUN)
    doc_ids = block["doc_id"].to_numpy()[doc_idx]
    return texts.values, _Runs(
        buckets[run_idx], positions, counts, doc_ids, positions - texts.offsets[doc_idx]
    )


def _minimizer_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each ``length``-byte window, return the minimum hash of its substrings of about half that length."""
    width = max(length // 16, 1) * 8
    words = arrays.sliding_uint64(data) * GOLDEN_GAMMA
    words ^= words >> 32
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in range(0, width, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    covered, window = 1, length - width + 1
    while covered < window:
        step = min(covered, window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _count_buckets(block: pa.Table, length: int, num_shards: int) -> pa.Table:
    """Count a block's runs per bucket. A bucket's high 32 bits select its count shard; the low 32 are emitted."""
    _, runs = _find_runs(block, length)
    bounds = run_offsets(runs.buckets)
    buckets = runs.buckets[bounds[:-1]]
    counts = np.minimum(np.diff(bounds), 0xFFFF)
    shard_ids = ((buckets >> 32) * num_shards >> 32).astype(np.int32)
    offsets = run_offsets(shard_ids)
    return pa.table(
        {
            "tally": shard_ids[offsets[:-1]],
            "block": block["block"].take(np.zeros(len(offsets) - 1, np.int64)),
            "buckets": Ragged(buckets.astype(np.uint32), offsets).to_binary(),
            "counts": Ragged(counts.astype(np.uint16), offsets).to_binary(),
        }
    )


def _classify_buckets(shard: pa.Table, max_bucket_runs: int) -> pa.Table:
    """Classify buckets by total run count, returning each block's states in the order it listed the buckets."""
    buckets = Ragged.of_bytes(shard["buckets"])
    entries = buckets.values.view(np.uint32).astype(np.uint64) << 32
    entries |= np.arange(len(entries), dtype=np.uint64)
    entries.sort()
    order = entries.astype(np.uint32)
    bounds = run_offsets(entries >> 32)
    totals = Ragged(
        Ragged.of_bytes(shard["counts"]).values.view(np.uint16)[order], bounds
    ).sums()
    states = np.empty(len(order), np.uint8)
    states[order] = np.repeat(
        (totals > 1).astype(np.uint8) + (totals > max_bucket_runs), np.diff(bounds)
    )
    return shard.select(["tally", "block"]).append_column(
        "states", Ragged(states, buckets.offsets // 4).to_binary()
    )


def _emit_runs(block: pa.Table, metadata: pa.Table, length: int) -> pa.Table:
    """Emit a block's distinct runs in shared buckets. Matches found locally are emitted as rows with null ``data``."""
    data, runs = _find_runs(block, length)
    states = np.repeat(
        Ragged.of_bytes(metadata.sort_by("tally")["states"]).values,
        np.diff(run_offsets(runs.buckets)),
    )
    hot_buckets = np.unique(runs.buckets[states == _CROWDED])
    output_runs, all_matches = [], []
    for batch in runs.take(states != _ALONE).portions(_SUFFIXES_PER_SORT):
        distinct, matches = _deduplicate_runs(data, batch, length)
        is_hot = np.isin(distinct.buckets, hot_buckets)
        output_runs.append(distinct.take(~is_hot))
        all_matches.append(matches)
        for chunk in distinct.take(is_hot).portions(
            _SUFFIXES_PER_SORT // _SUFFIXES_PER_RUN
        ):
            suffixes = chunk.singles()
            hashes = arrays.hash_ranges(
                data, suffixes.positions, np.full(len(suffixes.positions), length)
            )
            suffixes, matches = _deduplicate_runs(
                data, suffixes._replace(buckets=hashes).take(np.argsort(hashes)), length
            )
            output_runs.append(suffixes)
            all_matches.append(matches)

    matches = _merge_adjacent_matches(all_matches)
    shuffle_keys = mix64(
        (matches["doc_id"] + matches["start"]).astype(np.uint64)
    ).astype(np.int32)
    tables = [
        pa.table(
            {
                "bucket": shuffle_keys,
                **matches,
                "data": pa.nulls(len(shuffle_keys), pa.binary()),
            }
        )
    ]
    for batch in output_runs:
        for chunk in batch.portions(_SUFFIXES_PER_SORT // 8):
            columns = _to_match_columns(
                chunk.doc_ids, chunk.starts, chunk.counts, np.zeros_like(chunk.starts)
            )
            content = arrays.gather(
                data, chunk.positions, chunk.counts + (length - 1)
            ).to_binary()
            tables.append(
                pa.table(
                    {
                        "bucket": chunk.buckets.astype(np.int32),
                        **columns,
                        "data": content,
                    }
                )
            )
    return pa.concat_tables(tables)


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield matches from runs sorted by bucket and document: duplicate runs first, then duplicate suffixes.

    When a bucket continues into the next batch, only its distinct runs need to be carried over.
    """
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        is_match = batch["data"].is_null()
        yield batch.filter(is_match).drop_columns(["bucket", "data"])
        batch = batch.filter(pc.invert(is_match))
        data = Ragged.of_bytes(batch["data"])
        columns = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("count", "doc_id", "start")
        )
        distinct, matches = _deduplicate_runs(
            data.values,
            _Runs(batch["bucket"].to_numpy(), data.offsets[:-1], *columns),
            length,
        )
        last_bucket_positions = distinct.positions[
            distinct.buckets == distinct.buckets[-1:]
        ]
        carryover = [batch.take(np.searchsorted(data.offsets, last_bucket_positions))]
        all_matches = [matches]

        bucket_sizes = np.diff(run_offsets(distinct.buckets))
        suffixes = distinct.take(np.repeat(bucket_sizes > 1, bucket_sizes)).singles()
        bounds = run_offsets(suffixes.buckets)
        for start, stop in pairwise(
            bounds[run_offsets(bounds[:-1] // _SUFFIXES_PER_SORT)].tolist()
        ):
            _, matches = _deduplicate_runs(
                data.values, suffixes.take(slice(start, stop)), length
            )
            all_matches.append(
                _Matches(*(column[matches.lags == 0] for column in matches))
            )
        yield pa.record_batch(_merge_adjacent_matches(all_matches))


def _deduplicate_runs(
    data: np.ndarray, runs: _Runs, length: int
) -> tuple[_Runs, _Matches]:
    """Sort and deduplicate runs. Return each distinct run from its earliest document, and matches for the rest."""
    ranks = rank_suffixes(
        suffix_keys(data, runs.positions, runs.counts + (length - 1)), runs.buckets
    )
    min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, runs.doc_ids)
    in_first_doc = runs.doc_ids == min_doc_ids[ranks]
    suffix_array = np.full(len(ranks), -1)
    suffix_array[ranks[in_first_doc]] = np.flatnonzero(in_first_doc)
    duplicate_idx = np.flatnonzero(suffix_array[ranks] != np.arange(len(ranks)))
    lags = (
        runs.starts[duplicate_idx] - runs.starts[suffix_array[ranks[duplicate_idx]]]
    ) * in_first_doc[duplicate_idx]
    matches = _Matches(
        runs.doc_ids[duplicate_idx],
        runs.starts[duplicate_idx],
        runs.counts[duplicate_idx],
        lags,
    )
    return runs.take(suffix_array[suffix_array >= 0]), matches


def _merge_adjacent_matches(matches: list[_Matches]) -> dict[str, np.ndarray]:
    """Merge adjacent or overlapping matches with the same document and lag, and return them as columns."""
    doc_ids, starts, counts, lags = np.concatenate(
        [np.zeros((4, 0), np.int64), *matches], axis=1
    )
    unique_doc_ids, group_idx = np.unique(doc_ids, return_inverse=True)
    group_keys, group_idx = np.unique(
        group_idx << 32 | lags & 0xFFFFFFFF, return_inverse=True
    )
    starts, stops = _merge_intervals(group_idx << 32 | starts, counts)
    group_keys = group_keys[starts >> 32]
    return _to_match_columns(
        unique_doc_ids[group_keys >> 32], starts, stops - starts, group_keys
    )


def _to_match_columns(
    doc_ids: np.ndarray, *columns: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the ``_MATCH_SCHEMA`` columns, truncating start, count and lag to their low 32 bits."""
    return {"doc_id": doc_ids} | {
        name: col.astype(np.int32)
        for name, col in zip(("start", "count", "lag"), columns)
    }


def _merge_intervals(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping intervals and return their starts and stops."""
    starts, stops = np.sort(starts), np.sort(starts + sizes)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def _flag_repeated_suffixes(
    size: int, positions: np.ndarray, counts: np.ndarray, lags: np.ndarray
) -> np.ndarray:
    """Flag which of ``size`` positions start a repeat. Within-document duplicates inherit their original's flag."""
    edges = np.column_stack(
        _merge_intervals(positions[lags == 0], counts[lags == 0])
    ).ravel()
    is_repeat = _interval_mask(edges, size)
    duplicates = concat_ranges(positions[lags != 0], counts[lags != 0])
    originals = duplicates - np.repeat(lags[lags != 0], counts[lags != 0])
    while (needs_update := is_repeat[originals] & ~is_repeat[duplicates]).any():
        is_repeat[duplicates[needs_update]] = True
    return is_repeat


def _interval_mask(edges: np.ndarray, size: int) -> np.ndarray:
    """Return a mask that is true inside each interval, given ``edges`` as alternating starts and stops."""
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def _remove_spans(block: pa.Table, matches: pa.Table, length: int) -> pa.Table:
    block = block.sort_by("doc_id")
    texts = Ragged.of_bytes(block["text"])
    doc_ids, starts, counts, lags = (
        matches[name].to_numpy() for name in ("doc_id", "start", "count", "lag")
    )
    positions = (
        texts.offsets[np.searchsorted(block["doc_id"].to_numpy(), doc_ids)] + starts
    )
    is_repeat = _flag_repeated_suffixes(len(texts.values), positions, counts, lags)
    begins, ends = (
        np.flatnonzero(np.diff(is_repeat, prepend=False, append=False)).reshape(-1, 2).T
    )
    doc_idx = np.searchsorted(texts.offsets, begins, "right") - 1
    starts, stops = _merge_intervals(
        doc_idx << 32 | begins - texts.offsets[doc_idx], ends - begins + (length - 1)
    )
    doc_idx = starts >> 32
    starts = starts & 0xFFFFFFFF
    stops = stops & 0xFFFFFFFF
    span_sizes = Ragged(
        stops - starts, np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    )

    edges = (texts.offsets[doc_idx, None] + np.column_stack([starts, stops])).ravel()
    kept_bytes = texts.values[~_interval_mask(edges, len(texts.values))]

    repaired_texts = [None] * len(texts)
    is_continuation_byte = np.append(texts.values, np.uint8(0))[edges] & 0xC0 == 0x80
    for row in np.unique(np.repeat(doc_idx, 2)[is_continuation_byte]):
        doc_edges = (
            edges[2 * span_sizes.offsets[row] : 2 * span_sizes.offsets[row + 1]]
            - texts.offsets[row]
        )
        repaired_texts[row] = "".join(
            part.tobytes().decode(errors="ignore")
            for part in np.split(texts[row], doc_edges)[::2]
        )

    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": texts.lengths,
            "spans": pa.ListArray.from_arrays(
                span_sizes.offsets.astype(np.int32), spans
            ),
            "kept_bytes": Ragged(
                kept_bytes, lengths_to_offsets(texts.lengths - span_sizes.sums())
            ).to_binary(),
            "mended": pa.array(repaired_texts, pa.string()),
        }
    )
