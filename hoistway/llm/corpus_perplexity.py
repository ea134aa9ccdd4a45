"""Leave-one-out Kneser-Ney perplexity for each document, using scratch space of roughly the corpus size.

Most higher-order n-grams occur once, so the hashes of a full model are several times larger than the corpus. This
module still computes the full model, but materializes only a subset of its hashes at a time.

Documents are written once, as *blocks* of token IDs. Then, for each order from the highest down to unigrams:

1. Each block sends its distinct hashes and partial counts to *shards*, in multiple passes over the hash range. A shard
   merges them into one sorted hash array and responds with the totals, in request order and without the hashes.
2. Each block stores its responses. They align with its sorted hash array, which it can recompute from its tokens.
   Unigram responses arrive last, when scratch usage peaks, so scoring reads them in place.

Exactly one block is the *owner* of each n-gram. Only the owner counts the n-gram toward its suffix and its context,
which yields the continuation counts and discounted mass for the next order. A final exchange aggregates the counts of
counts per language. A shard receives an n-gram at most once per block, regardless of its frequency.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from hoistway.llm.arrays import (
    CACHE_CHUNK_SIZE,
    GOLDEN_GAMMA,
    Ragged,
    factorize,
    gather,
    hash_ranges,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_starts,
    rebatch_by_size,
)
from hoistway.llm.frames import eager_shuffle_cleanup, total_bytes, to_valid_utf8
from hoistway.llm.integers import (
    compress,
    compress_sorted_hashes,
    compress_counts,
    compress_by_magnitude,
    decompress,
    decompress_sorted_hashes,
    decompress_counts,
    decompress_by_magnitude,
    stable_argsort,
    stable_sort,
)
from hoistway.llm.kneser_ney import (
    contains_alphanumeric,
    estimate_discounts,
    compute_perplexities,
    flag_memorized_ngrams,
)
from hoistway.llm.words import find_word_ranges
from hoistway.storage.folders import WorkFolder, stage

_BLOCK_SCHEMA = (
    "block long, size long, entries long, texts binary, languages binary, vocabulary binary, spellings binary,"
    " singles binary, symbols binary, owned binary, figures array<binary>, tallies array<binary>"
)
_VOCABULARY_COLUMNS = ("block", "languages", "vocabulary", "spellings", "tallies")
_COUNT_STATS_SCHEMA = "block long, languages binary, tallies array<binary>"
_REQUEST_SCHEMA = "shard long, block long, keys binary, figures binary"
_RESPONSE_SCHEMA = "shard long, block long, figures binary"
_SCORE_SCHEMA = "doc_id long, perplexity double"
# Blocks are several MB each and already compressed. By default, Parquet buffers 100 rows before checking their size.
_BLOCK_WRITE_OPTIONS = {
    "maxRecordsPerFile": 2,
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
_BLOCKS_PER_TASK = 6
# A vocabulary and its responses are about a third of a block, so this many groups fit in the space of one full group.
_GROUPS_PER_STATS_BATCH = 3
# Responses from earlier passes take up space, so each pass requests this fraction of the previous pass's volume.
_PASS_DECAY = 0.75
_SPELLING_COMPRESSION_LEVEL = 5

Block = dict[str, object]
RequestBuilder = Callable[
    [Block, Callable[[np.ndarray], np.ndarray]], tuple[np.ndarray, list[np.ndarray]]
]
ResponseHandler = Callable[..., pa.Table]


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. None of them affect scores; more passes use less space but take longer."""

    max_passes: int = 4
    least_pass_bytes: int = 32 << 20
    block_bytes: int = 6 << 20
    shard_words: int = 1 << 20
    stretch_words: int = 1 << 15
    groups_per_pass: int = 3


def score_leave_one_out(
    documents: DataFrame,
    order: int = 3,
    portions: PartitionConfig = PartitionConfig(),
    text_bytes: int | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``perplexity`` for each row, using a model of the ``counted`` rows with the same ``lang``.

    Scores match ``kneser_ney.score`` with ``leave_out``. Every input row needs an ID and produces one output row,
    including duplicates. Null text is treated as empty, long text is not truncated, a null language is treated as a
    separate language, and a null ``counted`` is false. Other columns are ignored, and empty input yields empty output.
    Passing the total ``text_bytes`` saves a scan; the value only affects partitioning.
    """
    spark = documents.sparkSession
    language = xxhash64(col("lang").cast("string")).alias("language")
    counted = coalesce("counted", lit(False)).cast("int").alias("counted")
    texts = documents.select(
        col("doc_id").cast("long"), language, counted, to_valid_utf8("text")
    )
    work_dir = WorkFolder(spark, "perplexity")
    try:
        with eager_shuffle_cleanup(spark):
            text_bytes = (
                total_bytes(texts, "text") if text_bytes is None else text_bytes
            )
            store = _BlockStore(texts, text_bytes, order, portions, work_dir)
            if not store.groups:
                return spark.createDataFrame([], _SCORE_SCHEMA)
            for size in range(order, 0, -1):
                # Use fewer passes for unigrams (fewer keys) and for the highest order (no context statistics).
                num_passes = (
                    store.passes
                    if 1 < size < order
                    else store.passes - store.passes // 4
                )
                build_request = (
                    partial(_build_ngram_request, size, size < order)
                    if size > 1
                    else partial(_build_unigram_request, size < order)
                )
                max_keys = store.words if size > 1 else 2 * store.entries
                store.exchange(
                    store.read().drop("figures", "tallies"),
                    build_request,
                    size,
                    num_passes,
                    max_keys,
                )
                if size > 1:
                    store.update(
                        partial(_store_responses, size),
                        _BLOCK_SCHEMA,
                        _BLOCK_WRITE_OPTIONS,
                    )
            store.exchange(store.tallies(), _build_language_request, 0, 1, 0)
            store.update(
                partial(_score_block, portions.stretch_words), _SCORE_SCHEMA, {}
            )
            return stage(store.read(_SCORE_SCHEMA))
    finally:
        work_dir.remove()


class _BlockStore:
    """Block storage in a work folder, partitioned by group so that an update duplicates only one group at a time."""

    def __init__(
        self,
        texts: DataFrame,
        text_bytes: int,
        order: int,
        portions: PartitionConfig,
        work_dir: WorkFolder,
    ):
        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Offset each task's starting group by one to keep the groups balanced.
            first_block_id = TaskContext.get().partitionId() * ((num_groups << 24) + 1)
            for block_id, batch in enumerate(
                rebatch_by_size(batches, "text", portions.block_bytes), first_block_id
            ):
                yield from _block_to_table(
                    {"block": block_id, **_encode(batch, order)}
                ).to_batches()

        self._spark = texts.sparkSession
        self._work = work_dir
        self._shard_words = portions.shard_words
        self._version = 0
        target_passes = text_bytes // portions.least_pass_bytes + 1
        self.passes = min(target_passes, portions.max_passes)
        self._ways = num_groups = min(
            target_passes, self.passes * portions.groups_per_pass
        )
        self._append(
            texts.mapInArrow(encode_partition, _BLOCK_SCHEMA),
            "blocks",
            _BLOCK_WRITE_OPTIONS,
        )
        blocks_df = self._spark.read.schema(
            "size long, entries long, group long"
        ).parquet(self._path("blocks"))
        group_sizes = (
            blocks_df.groupBy("group")
            .agg(F.count("*"), F.sum("size"), F.sum("entries"))
            .collect()
        )
        self.groups = sorted(row.group for row in group_sizes)
        self._count, self.words, self.entries = (
            sum(row[column] for row in group_sizes) for column in (1, 2, 3)
        )

    def read(self, schema: str = _BLOCK_SCHEMA) -> DataFrame:
        return self._read("blocks", schema, *self.groups)

    def exchange(
        self,
        blocks_df: DataFrame,
        ask: RequestBuilder,
        size: int,
        num_passes: int,
        max_keys: int,
    ) -> None:
        """Build requests with ``ask``, sum their statistics by key, and write the responses alongside the blocks.

        Responses are tagged with the n-gram ``size``, which is 0 for per-language statistics.
        """
        parallelism = self._spark.sparkContext.defaultParallelism
        pass_weights = _PASS_DECAY ** np.arange(num_passes)
        target_shards = max(max_keys / self._shard_words, parallelism * num_passes)
        shard_bounds = lengths_to_offsets(
            np.ceil(pass_weights / pass_weights.sum() * target_shards).astype(np.int64)
        ).tolist()
        blocks_df = blocks_df.coalesce(
            (self._count // (_BLOCKS_PER_TASK * parallelism) + 1) * parallelism
        )
        for start, stop in pairwise(shard_bounds):
            requests_df = blocks_df.mapInArrow(
                partial(_generate_requests, ask, range(start, stop), shard_bounds[-1]),
                _REQUEST_SCHEMA,
            )
            responses_df = requests_df.groupBy("shard").applyInArrow(
                _aggregate_requests, _RESPONSE_SCHEMA
            )
            self._append(responses_df.withColumn("size", lit(size)), "answers", {})

    def tallies(self) -> DataFrame:
        """Return each block's ``languages`` and ``tallies``, including unigrams. Blocks and responses are unchanged."""
        for groups in batched(self.groups, _GROUPS_PER_STATS_BATCH):
            vocab_df = self._read("blocks", _BLOCK_SCHEMA, *groups).select(
                *_VOCABULARY_COLUMNS
            )
            count_stats_df = self._answered(
                vocab_df, groups, _add_unigram_count_stats, _COUNT_STATS_SCHEMA
            )
            count_stats_df.write.parquet(self._path("tallies"), "append")
        return self._spark.read.schema(_COUNT_STATS_SCHEMA).parquet(
            self._path("tallies")
        )

    def update(self, handler: ResponseHandler, schema: str, options: dict) -> None:
        """Replace each block with the result of applying ``handler`` to the block and its responses."""
        for group in self.groups:
            updated_df = self._answered(
                self._read("blocks", _BLOCK_SCHEMA, group), [group], handler, schema
            )
            updated_df.write.options(**options).parquet(
                f"{self._work.path}/blocks-{self._version + 1}/group={group}"
            )
            for dataset in ("blocks", "answers"):
                self._work.remove(f"{dataset}-{self._version}", f"group={group}")
        self._version += 1

    def _answered(
        self,
        blocks_df: DataFrame,
        groups: Sequence[int],
        handler: ResponseHandler,
        schema: str,
    ) -> DataFrame:
        """Apply ``handler`` to each block in ``groups`` and its responses for each n-gram size, largest first."""

        def apply_handler(block: pa.Table, answers: pa.Table) -> pa.Table:
            answers = answers.sort_by([("size", "descending"), ("shard", "ascending")])
            size_ranges = pairwise(run_offsets(answers["size"].to_numpy()).tolist())
            return handler(
                block.to_pylist()[0],
                *(
                    _decompress_count_column(answers["figures"][start:stop])
                    for start, stop in size_ranges
                ),
            )

        responses_df = self._read("answers", f"{_RESPONSE_SCHEMA}, size int", *groups)
        return (
            blocks_df.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(apply_handler, schema)
        )

    def _path(self, dataset: str) -> str:
        return f"{self._work.path}/{dataset}-{self._version}"

    def _read(self, dataset: str, schema: str, *groups: int) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path(dataset)}/group={group}" for group in groups)
        )

    def _append(self, df: DataFrame, dataset: str, options: dict) -> None:
        grouped_df = df.withColumn("group", col("block") % self._ways)
        grouped_df.write.options(**options).parquet(
            self._path(dataset), "append", "group"
        )


def _encode(batch: pa.RecordBatch, order: int) -> Block:
    """Dictionary-encode a batch of documents as one sequence of token IDs, with boundary markers around each document.

    The vocabulary is sorted by descending frequency, language and spelling, so both it and the IDs compress well.
    *Singletons* (tokens that occur once) are appended in document order, so a bitmap of positions identifies them.
    """
    data, starts, lengths, prediction_mask = _tokenize_with_markers(
        batch["text"], max(order - 1, 1)
    )
    lang_hashes, lang_ids = np.unique(
        batch["language"].to_numpy().view(np.uint64), return_inverse=True
    )
    token_lang_ids = np.repeat(lang_ids, prediction_mask.lengths)
    codes, vocab_positions = factorize(
        hash_ranges(data, starts, lengths)
        + np.repeat(lang_hashes[lang_ids], prediction_mask.lengths)
    )
    counts = np.bincount(codes)
    is_singleton = (counts == 1).take(codes)
    repeated_codes = np.flatnonzero(counts > 1)
    frequency_key = 255 - np.minimum(counts[repeated_codes], 255)
    vocab_positions = vocab_positions[repeated_codes]
    prefixes = sliding_uint64(data)[starts[vocab_positions]].byteswap() >> 16
    sort_indices = np.argsort(
        (frequency_key << 56 | token_lang_ids[vocab_positions] % 256 << 48).view(
            np.uint64
        )
        | prefixes
    )
    ranks = np.empty(len(counts), np.uint32)
    vocab_positions = np.append(
        vocab_positions[sort_indices], np.flatnonzero(is_singleton)
    )
    ranks[repeated_codes[sort_indices]] = np.arange(len(repeated_codes))
    vocab_bytes = gather(data, starts[vocab_positions], lengths[vocab_positions])
    has_alnum = np.empty(len(counts), bool)
    has_alnum[codes[vocab_positions]] = contains_alphanumeric(
        vocab_bytes.values, vocab_bytes.offsets[:-1]
    )
    doc_ids = batch["doc_id"].to_numpy()
    alnum_counts = Ragged(has_alnum.take(codes), prediction_mask.offsets).sums()
    return {
        "size": len(codes),
        "entries": len(vocab_positions),
        "texts": compress(
            doc_ids,
            lang_ids,
            prediction_mask.lengths,
            prediction_mask.sums(),
            alnum_counts,
        ),
        "languages": compress(lang_hashes),
        "vocabulary": compress(
            token_lang_ids[vocab_positions], lengths[vocab_positions]
        ),
        "spellings": compress(vocab_bytes.values, level=_SPELLING_COMPRESSION_LEVEL),
        "singles": compress(np.packbits(is_singleton)),
        "symbols": compress(ranks.take(codes[~is_singleton])),
        "owned": compress_counts(
            np.repeat(batch["counted"].to_numpy(), prediction_mask.lengths)
            * prediction_mask.values
        ),
        "figures": [],
        "tallies": [],
    }


def _tokenize_with_markers(
    column: pa.Array, num_bos: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, Ragged]:
    """Return a byte buffer, each token's start and length in it, and a per-document mask of predicted tokens.

    Each document gets ``num_bos`` start (BOS) markers and one end (EOS) marker. Markers are encoded as whitespace, so
    they cannot collide with a word.
    """
    texts = Ragged.of_bytes(column)
    word_starts, word_stops = find_word_ranges(texts)
    word_counts = np.diff(np.searchsorted(word_starts, texts.offsets))
    offsets = lengths_to_offsets(word_counts + num_bos + 1)
    bos_offset = len(texts.values)
    starts = np.full(offsets[-1], bos_offset)
    lengths = np.ones(offsets[-1], np.int64)
    positions = concat_ranges(offsets[:-1] + num_bos, word_counts)
    starts[positions], lengths[positions], starts[offsets[1:] - 1] = (
        word_starts,
        word_stops - word_starts,
        bos_offset + 1,
    )
    data = np.concatenate([texts.values, np.frombuffer(b"\t\n", np.uint8)])
    return data, starts, lengths, Ragged(starts != bos_offset, offsets)


def _block_to_table(block: Block) -> pa.Table:
    arrow_types = {int: pa.int64(), bytes: pa.binary(), list: pa.list_(pa.binary())}
    return pa.table(
        {
            name: pa.array([value], arrow_types[type(value)])
            for name, value in block.items()
        }
    )


def _decompress_count_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [decompress_counts(payload) for payload in column.to_pylist()], axis=1
    )


def _vocabulary_hashes(block: Block) -> np.ndarray:
    """Return the hash of each vocabulary entry's language and token."""
    (lang_hashes,), (lang_ids, lengths) = decompress(
        block["languages"], np.uint64
    ), decompress(block["vocabulary"])
    token_hashes = hash_ranges(
        decompress(block["spellings"], np.uint8)[0],
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )
    return mix64(token_hashes + lang_hashes[lang_ids])


def _entries(block: Block) -> np.ndarray:
    """Decode the token ID (vocabulary index) at each position."""
    is_singleton = np.unpackbits(
        decompress(block["singles"], np.uint8)[0], count=block["size"]
    ).view(bool)
    singleton_positions = np.flatnonzero(is_singleton)
    token_ids = np.empty(block["size"], np.uint32)
    token_ids[singleton_positions] = np.arange(
        block["entries"] - len(singleton_positions), block["entries"]
    )
    token_ids[~is_singleton] = decompress(block["symbols"], np.uint32)[0]
    return token_ids


def _ngram_hashes(
    vocab_hashes: np.ndarray, token_ids: np.ndarray, size: int
) -> np.ndarray:
    """Return the hash of the n-gram ending at each position. N-grams ending in a BOS marker are never counted."""
    token_ids = np.concatenate(
        [token_ids.take(np.arange(1 - size, 0), mode="wrap"), token_ids]
    )
    hashes = np.empty(len(token_ids) + 1 - size, np.uint64)
    for start in range(0, len(hashes), CACHE_CHUNK_SIZE):
        chunk = hashes[start : start + CACHE_CHUNK_SIZE]
        token_hashes = vocab_hashes.take(
            token_ids[start : start + len(chunk) + size - 1]
        )
        chunk[:] = token_hashes[: len(chunk)]
        for offset in range(1, size):
            chunk *= GOLDEN_GAMMA
            chunk += token_hashes[offset : offset + len(chunk)]
    return hashes


def _build_ngram_request(
    size: int, are_contexts: bool, block: Block, wanted: Callable
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return sorted keys and partial statistics for n-grams of ``size``, based on owned n-grams one order higher."""
    hashes, (owned_counts,) = _ngram_hashes(
        _vocabulary_hashes(block), _entries(block), size
    ), decompress_counts(block["owned"])
    positions = wanted(hashes)
    hashes, sort_indices = stable_sort(hashes.take(positions))
    is_first = run_starts(hashes)
    key_indices = np.empty(len(positions), np.int64)
    keys, key_indices[sort_indices] = hashes[is_first], np.cumsum(is_first) - 1
    return keys, _compute_partial_stats(
        owned_counts, positions, key_indices, len(keys), are_contexts
    )


def _build_unigram_request(
    are_contexts: bool, block: Block, wanted: Callable
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Unigram version of ``_build_ngram_request`` that only needs to sort the vocabulary."""
    hashes, token_ids, (owned_counts,) = (
        _vocabulary_hashes(block),
        _entries(block),
        decompress_counts(block["owned"]),
    )
    selected_ids = wanted(hashes)
    key_indices = np.full(len(hashes), -1, np.int32)
    keys, sort_indices = stable_sort(hashes.take(selected_ids))
    key_indices[selected_ids.take(sort_indices)] = np.arange(len(keys))
    key_indices = key_indices.take(token_ids)
    positions = np.flatnonzero(key_indices >= 0)
    return keys, _compute_partial_stats(
        owned_counts,
        positions,
        key_indices.take(positions).astype(np.int64),
        len(keys),
        are_contexts,
    )


def _compute_partial_stats(
    owned_counts: np.ndarray,
    positions: np.ndarray,
    key_indices: np.ndarray,
    num_keys: int,
    are_contexts: bool,
) -> list[np.ndarray]:
    """Compute a block's statistics for ``num_keys`` keys, given the key index at each of ``positions``.

    The first statistic is the count. Contexts also get the number of distinct words that follow them once, twice and
    three or more times, and the sum of those counts in excess of three.
    """
    counts = np.zeros(num_keys, np.int64)
    np.add.at(counts, key_indices, np.minimum(owned_counts.take(positions), 1))
    if not are_contexts:
        return [counts]
    successor_counts = owned_counts.take(positions + 1, mode="wrap")
    histogram = np.bincount(
        np.minimum(successor_counts, 3) * num_keys + key_indices, minlength=4 * num_keys
    ).reshape(4, num_keys)
    frequent_indices = np.flatnonzero(successor_counts > 3)
    excess = np.zeros(num_keys, np.int64)
    np.add.at(
        excess, key_indices[frequent_indices], successor_counts[frequent_indices] - 3
    )
    return [counts, *histogram[1:], excess]


def _build_language_request(
    block: Block, wanted: Callable
) -> tuple[np.ndarray, list[np.ndarray]]:
    (lang_hashes,) = decompress(block["languages"], np.uint64)
    positions = wanted(lang_hashes)
    return lang_hashes[positions], [
        stat[positions]
        for count_stats in block["tallies"]
        for stat in decompress(count_stats)
    ]


def _generate_requests(
    ask: RequestBuilder, own: range, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one request row per block and non-empty shard in ``own``. Shards partition the hash range evenly."""
    half_width = (1 << 63) // shards + 1

    def find_keys_in_range(keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            (keys >= 2 * half_width * own.start) & (keys < 2 * half_width * own.stop)
        )

    for block in (row for batch in batches for row in batch.to_pylist()):
        keys, stats = ask(block, find_keys_in_range)
        shard_ends = [
            *np.searchsorted(
                keys, np.array(own, np.uint64)[1:] * 2 * half_width
            ).tolist(),
            len(keys),
        ]
        rows = [
            {
                "shard": shard,
                "block": block["block"],
                "keys": compress_sorted_hashes(keys[start:stop]),
                "figures": compress_counts(*(stat[start:stop] for stat in stats)),
            }
            for shard, (start, stop) in zip(
                own, pairwise([0, *shard_ends]), strict=True
            )
            if start < stop
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _aggregate_requests(questions: pa.Table) -> pa.Table:
    """Aggregate a shard's requests, returning an ownership flag and the summed statistics for each requested key."""
    request_keys = [
        decompress_sorted_hashes(payload) for payload in questions["keys"].to_pylist()
    ]
    request_ranges = pairwise(
        lengths_to_offsets([len(block_keys) for block_keys in request_keys]).tolist()
    )
    keys, sort_indices = stable_sort(np.concatenate(request_keys))
    duplicate_positions, owner_positions = _find_duplicate_positions(
        run_starts(keys), sort_indices
    )
    is_owner = np.ones(len(keys), bool)
    totals = _decompress_count_column(questions["figures"])
    is_owner[duplicate_positions] = False
    for stat in totals:
        np.add.at(stat, owner_positions, stat.take(duplicate_positions))
        stat[duplicate_positions] = stat.take(owner_positions)
    responses = [
        compress_counts(*(stat[start:stop] for stat in (is_owner, *totals)))
        for start, stop in request_ranges
    ]
    return questions.select(["shard", "block"]).append_column(
        "figures", pa.array(responses, pa.binary())
    )


def _find_duplicate_positions(
    is_first: np.ndarray, sort_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pre-sort positions of all duplicates, and the position of each duplicate's first occurrence."""
    duplicate_indices = np.flatnonzero(~is_first)
    first_indices = np.maximum.accumulate(
        (duplicate_indices - 1) * is_first.take(duplicate_indices - 1)
    )
    return sort_indices.take(duplicate_indices), sort_indices.take(first_indices)


def _store_responses(size: int, block: Block, answers: np.ndarray) -> pa.Table:
    """Store the totals, record each owned n-gram's count at its first position, and summarize those by language."""
    is_owner, counts, *context_stats = answers
    _, lang_ids, lengths, _, _ = decompress(block["texts"])
    hashes, sort_indices = stable_sort(
        _ngram_hashes(_vocabulary_hashes(block), _entries(block), size)
    )
    owned_counts = np.zeros(len(hashes), np.int64)
    owned_counts[sort_indices[run_starts(hashes)]] = counts * is_owner
    count_stats = _compute_count_stats(owned_counts, np.repeat(lang_ids, lengths))
    stats = (
        compress_by_magnitude(counts, *context_stats)
        if context_stats
        else compress_counts(counts)
    )
    appended_fields = {"figures": stats, "tallies": count_stats}
    replaced_fields = {"owned": compress_counts(owned_counts)}
    return _block_to_table(
        block
        | replaced_fields
        | {name: [*block[name], value] for name, value in appended_fields.items()}
    )


def _add_unigram_count_stats(block: Block, answers: np.ndarray) -> pa.Table:
    """Append count statistics for the owned unigrams. This needs only the vocabulary, not the token sequence."""
    (is_owner, counts, *_), (lang_ids, _) = answers, decompress(block["vocabulary"])
    hashes = _vocabulary_hashes(block)
    sort_indices = stable_argsort(hashes)
    owned_counts = np.zeros(len(hashes), np.int64)
    owned_counts[sort_indices[run_starts(hashes[sort_indices])]] = counts * is_owner
    count_stats = [*block["tallies"], _compute_count_stats(owned_counts, lang_ids)]
    return _block_to_table(
        {
            "block": block["block"],
            "languages": block["languages"],
            "tallies": count_stats,
        }
    )


def _compute_count_stats(counts: np.ndarray, lang_ids: np.ndarray) -> bytes:
    """Compute, per language, how many ``counts`` are 1, 2, 3, 4 and nonzero, along with their sum."""
    histogram = (
        np.bincount(
            lang_ids * 6 + np.minimum(counts, 5), minlength=6 * (lang_ids.max() + 1)
        )
        .reshape(-1, 6)
        .T
    )
    return compress(
        *histogram[1:5],
        histogram[1:].sum(axis=0),
        np.bincount(lang_ids, counts).astype(np.int64),
    )


class _Level(NamedTuple):
    """Lookup arrays for the n-grams of one order that end at each position in a set of documents."""

    firsts: np.ndarray
    """End position of the n-gram's first occurrence in the same document."""
    keys: np.ndarray
    """The n-gram's row index in ``figures``."""
    figures: np.ndarray
    """Model count of each distinct n-gram in the block, plus the total and reserved mass for contexts."""

    def between(self, start: int, stop: int) -> "_Level":
        return _Level(
            self.firsts[start:stop] - np.int64(start),
            self.keys[start:stop],
            self.figures,
        )


def _factorize_ngrams(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a ``_Level``'s ``firsts`` and ``keys``, and the index of a document containing each distinct n-gram."""
    hashes, sort_indices = stable_sort(hashes)
    is_new_key = run_starts(hashes)
    sorted_doc_indices = doc_indices.take(sort_indices)
    keys = np.empty(len(hashes), np.int32)
    keys[sort_indices] = np.cumsum(is_new_key, dtype=np.int32) - 1
    return (
        _first_occurrences(is_new_key | run_starts(sorted_doc_indices), sort_indices),
        keys,
        sorted_doc_indices[is_new_key],
    )


def _build_unigram_level(
    token_ids: np.ndarray, doc_indices: np.ndarray, stats: np.ndarray
) -> _Level:
    """Build the unigram level for a chunk of documents, reusing the token IDs as keys."""
    position_bits = len(token_ids).bit_length()
    packed = np.sort(
        token_ids.astype(np.int64) << position_bits | np.arange(len(token_ids))
    )
    sort_indices = packed & (1 << position_bits) - 1
    is_first = run_starts(packed >> position_bits) | run_starts(
        doc_indices.take(sort_indices)
    )
    return _Level(
        _first_occurrences(is_first, sort_indices).astype(np.int64), token_ids, stats
    )


def _first_occurrences(is_first: np.ndarray, sort_indices: np.ndarray) -> np.ndarray:
    positions, (duplicate_positions, first_positions) = np.arange(
        len(sort_indices), dtype=np.int32
    ), _find_duplicate_positions(is_first, sort_indices)
    positions[duplicate_positions] = first_positions
    return positions


def _build_lookup_matrix(
    stats: np.ndarray, lang_ids: np.ndarray, discounts: np.ndarray | None
) -> np.ndarray:
    """Build ``_Level.figures`` with one row per key for fast lookups. Contexts need the next order's ``discounts``."""
    if discounts is None:
        return stats.T
    matrix = np.empty((stats.shape[1], 3))
    for start in range(0, len(matrix), CACHE_CHUNK_SIZE):
        chunk = slice(start, start + CACHE_CHUNK_SIZE)
        (counts, n1, n2, n3_plus, excess), (_, *chunk_discounts) = stats[
            :, chunk
        ], discounts.T.take(lang_ids[chunk], axis=1)
        matrix[chunk, 0], matrix[chunk, 1] = counts, n1 + 2 * n2 + 3 * n3_plus + excess
        matrix[chunk, 2] = (
            chunk_discounts[0] * n1
            + chunk_discounts[1] * n2
            + chunk_discounts[2] * n3_plus
        )
    return matrix


def _score_block(
    stretch_words: int, block: Block, of_words: np.ndarray, of_languages: np.ndarray
) -> pa.Table:
    """Score a block in chunks of whole documents, sized so that the arrays fit in the CPU cache."""
    doc_ids, lang_ids, lengths, prediction_counts, alnum_counts = decompress(
        block["texts"]
    )
    order = len(block["figures"]) + 1
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    count_stats = of_languages[1:].reshape(order, -1, of_languages.shape[1])
    discounts = [
        None,
        *(estimate_discounts(*order_stats[:4]) for order_stats in count_stats),
    ]
    vocab_hashes = _vocabulary_hashes(block)
    token_ids = _entries(block)
    offsets = lengths_to_offsets(lengths)

    levels = []
    for size, compressed_stats, higher_order_discounts in zip(
        range(order, 1, -1), block["figures"], discounts
    ):
        stats = (
            decompress_counts(compressed_stats)
            if size == order
            else decompress_by_magnitude(compressed_stats)
        )
        first_positions, keys, key_doc_indices = _factorize_ngrams(
            _ngram_hashes(vocab_hashes, token_ids, size), doc_indices
        )
        levels.append(
            _Level(
                first_positions,
                keys,
                _build_lookup_matrix(
                    stats, lang_ids.take(key_doc_indices), higher_order_discounts
                ),
            )
        )
    ranks = np.empty(len(vocab_hashes), np.int64)
    ranks[stable_argsort(vocab_hashes)] = np.arange(len(vocab_hashes))
    unigram_lookup = _build_lookup_matrix(
        of_words[1:].take(ranks, axis=1),
        decompress(block["vocabulary"])[0],
        discounts[-2],
    )
    n1, n2, _, _, vocab_sizes, totals = count_stats[-1]
    n3_plus = vocab_sizes - n1 - n2
    of_languages = np.stack(
        [totals, n1, n2, n3_plus, totals - n1 - 2 * n2 - 3 * n3_plus]
    )
    lang_lookup = _build_lookup_matrix(
        of_languages, np.arange(len(totals)), discounts[-1]
    )
    neg_log_probs = []

    for doc_start, doc_stop in pairwise(run_offsets(offsets[:-1] // stretch_words)):
        start, stop, token_lang_ids = (
            offsets[doc_start],
            offsets[doc_stop],
            np.repeat(lang_ids[doc_start:doc_stop], lengths[doc_start:doc_stop]),
        )
        empty_context_level = _Level(
            np.repeat(offsets[doc_start:doc_stop] - start, lengths[doc_start:doc_stop]),
            token_lang_ids,
            lang_lookup,
        )
        unigram_level = _build_unigram_level(
            token_ids[start:stop], doc_indices[start:stop], unigram_lookup
        )
        doc_stats = (
            vocab_sizes[lang_ids[doc_start:doc_stop]],
            lengths[doc_start:doc_stop],
            prediction_counts[doc_start:doc_stop],
        )
        chunk_levels = [
            *(level.between(start, stop) for level in levels),
            unigram_level,
            empty_context_level,
        ]
        neg_log_probs.append(
            _compute_neg_log_probs(chunk_levels, discounts[1:], *doc_stats)
        )
    return pa.table(
        {
            "doc_id": doc_ids,
            "perplexity": compute_perplexities(
                np.concatenate(neg_log_probs), alnum_counts
            ),
        }
    )


def _compute_neg_log_probs(
    levels: list[_Level],
    discounts: list[np.ndarray],
    vocab_sizes: np.ndarray,
    lengths: np.ndarray,
    prediction_counts: np.ndarray,
) -> np.ndarray:
    """Return each document's negative log probability, with its own counts subtracted from every statistic.

    Interpolates from the highest order down. The last of ``levels`` is the empty context, keyed by language.
    """
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    positions = np.arange(lengths.sum())
    is_predicted = positions >= np.repeat(
        np.cumsum(lengths) - prediction_counts, lengths
    )
    row_offsets = levels[-1].keys * discounts[0].shape[1]

    full_count, is_held_out, prob, weight = (
        levels[0].figures.take(levels[0].keys, axis=0)[:, 0],
        is_predicted,
        0.0,
        1.0,
    )
    for (ngrams, contexts), discount_table in zip(
        pairwise(levels), discounts, strict=True
    ):
        # Account for each n-gram only at its first position in the document.
        full_count, context_positions = full_count * (
            ngrams.firsts == positions
        ), np.roll(contexts.firsts, 1)
        count = np.maximum(
            full_count - np.bincount(ngrams.firsts, is_held_out, len(positions)), 0
        )
        full_discount, discount = (
            discount_table.take(row_offsets + np.minimum(frequency, 3).astype(int))
            for frequency in (full_count, count)
        )
        lower_order_count, total, reserved_mass = contexts.figures.take(
            contexts.keys, axis=0
        ).T
        reserved_mass = (
            reserved_mass
            - np.bincount(context_positions, full_discount - discount, len(positions))
        ).take(context_positions)
        total = (
            total - np.bincount(context_positions, full_count - count, len(positions))
        ).take(context_positions)
        is_unseen = total <= 0
        denominator = np.maximum(total, 1)
        scale = ~is_unseen / denominator
        discounted_prob = ((count - discount) * scale).take(ngrams.firsts)
        backoff_weight = reserved_mass * scale + is_unseen
        if ngrams is levels[0]:
            is_memorized = flag_memorized_ngrams(
                (count / denominator).take(ngrams.firsts)[is_predicted],
                doc_indices[is_predicted],
            )
        prob = prob + weight * discounted_prob
        weight = weight * backoff_weight
        # An n-gram that is held out entirely reduces its suffix's continuation count by one.
        full_count, is_held_out = lower_order_count, (full_count > 0) & (count == 0)

    uniform_prob = np.repeat(1 / (vocab_sizes + 1), lengths)
    prob = np.where(
        is_memorized,
        (discounted_prob + backoff_weight * uniform_prob)[is_predicted],
        (prob + weight * uniform_prob)[is_predicted],
    )
    return -Ragged(np.log(prob), lengths_to_offsets(prediction_counts)).sums(np.float64)
