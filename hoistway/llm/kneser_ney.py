"""Per-language word n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts every n-gram in every document, without pruning. Each word, however rare, is represented by its own
64-bit hash, so the vocabulary is just the model's unigrams and languages are independent of each other.

The model is a table of shards, each with a sorted array of 64-bit hashes and two statistics per hash. An n-gram
stores its ``count``. For a context, ``count`` is the total count of its n-grams and ``reserved`` is the sum of their
discounts. Interpolation runs from a uniform distribution over the language's vocabulary plus one out-of-vocabulary
token, up to the longest context::

    p(word | context) = (count - discount + reserved * p(word | shorter context)) / count of the context
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count_if,
    element_at,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from hoistway.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    combine_counts,
    factorize,
    lengths_to_offsets,
    run_offsets,
    rebatch_by_size,
    xxhash64,
)
from hoistway.llm.frames import (
    BROADCAST_BYTES,
    Materializer,
    broadcast_if_small,
    salt,
    scratch_storage,
    total_bytes,
    to_valid_utf8,
)
from hoistway.llm.words import hash_words, find_word_ranges
from hoistway.storage.folders import stage

# The end-of-text token is predicted like a word; the beginning-of-text token is only used as context.
END, BEGIN = -1, -2
# Sentinels hashed in place of a word to build the keys for a language's vocabulary size and discounts.
_ALPHABET, _DISCOUNT = -3, -4
STAT_COLUMNS = ("count", "reserved")
_SHARD_SCHEMA = (
    "shard long, keys array<long>, count array<long>, reserved array<double>"
)
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MIN_PASSAGE_NGRAMS = 8
_PREDICTABLE_SHARE = 0.75
_IS_LETTER_OR_DIGIT = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)]
)
_MAX_EXPONENT = 700
_ENTRY_BYTES = 24
_NGRAMS_PER_SHARD = 1 << 17
_BLOCK_BYTES = 2 << 20

TextMetricsFn = Callable[[pa.Array], dict[str, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    order: int
    shard_bits: int
    shards: DataFrame
    """``shard``, ``keys`` and ``STAT_COLUMNS``. Keys are sharded by their high bits and sorted within each shard."""

    def size(self) -> int:
        return (self.shards.agg(F.sum(F.size("keys"))).first()[0] or 0) * _ENTRY_BYTES


def fit(
    documents_df: DataFrame, order: int = 3, materialize: Materializer = stage
) -> LanguageModel:
    """Fit one model per ``lang`` on the ``text`` of all rows. Null is treated as a separate language."""
    word_cols = [f"s{position}" for position in range(order)]
    column_names = ["language", *word_cols, "count"]

    def count_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in rebatch_by_size(batches, "text"):
            ngram_ids, hashes, ngrams = _extract_ngrams(batch, order)
            yield hashes, ngrams, np.bincount(ngram_ids.values)

    schema = ", ".join(f"{name} long" for name in column_names)
    texts_df = _prepare_documents(documents_df).select("language", "text")
    partial_counts_df = texts_df.mapInArrow(
        lambda batches: combine_counts(count_ngrams(batches), column_names), schema
    )
    with scratch_storage() as materialize_temp:
        # The highest order uses raw counts; lower orders use continuation counts (distinct preceding words).
        counts_by_order = {
            order: materialize_temp(
                partial_counts_df.groupBy("language", *word_cols).agg(
                    F.sum("count").alias("count")
                )
            )
        }
        for n in range(order - 1, 0, -1):
            counts_by_order[n] = materialize_temp(
                counts_by_order[n + 1].groupBy("language", *word_cols[-n:]).count()
            )
        shard_bits = max(
            (counts_by_order[order].count() // _NGRAMS_PER_SHARD).bit_length(), 1
        )
        vocab_sizes_df = (
            counts_by_order[1]
            .groupBy(F.xxhash64("language", lit(_ALPHABET).cast("long")).alias("keys"))
            .count()
        )
        entries_df = vocab_sizes_df.withColumn("reserved", lit(0.0))
        for n, ngrams_df in counts_by_order.items():
            entries_df = entries_df.unionByName(
                _entries(ngrams_df, word_cols[-n:], materialize_temp)
            )
        return LanguageModel(
            order, shard_bits, materialize(_aggregate_shards(entries_df, shard_bits))
        )


def score(
    documents_df: DataFrame,
    model: LanguageModel,
    metrics_fn: TextMetricsFn = lambda texts: {},
    broadcast_bytes: int = BROADCAST_BYTES,
    passthrough_cols: Sequence[str] = (),
    leave_out: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, per-word ``perplexity``, ``passthrough_cols`` (longs) and ``metrics_fn`` columns.

    Set ``leave_out`` when scoring training documents to avoid leakage. Each document is then scored without its own
    counts; only the discounts and vocabulary size are unchanged. Passages memorized from other documents are
    scored with unigram probabilities, so quotations do not get an artificially low perplexity.

    Separators (tokens with no letter or digit) add to the negative log probability but not to the word count.
    Otherwise they would lower the perplexity of a list of rare words to that of prose.

    Models of up to ``broadcast_bytes`` are broadcast. For larger models, each block of documents is joined with
    only the entries it needs. Both strategies produce the same scores.
    """
    order = model.order
    shard_bits = model.shard_bits
    texts_df = _prepare_documents(documents_df, *passthrough_cols)
    extra_fields = "".join(
        f", {name} long"
        for name in (*passthrough_cols, *metrics_fn(pa.array([], pa.string())))
    )
    schema = f"doc_id long, lang string, perplexity double{extra_fields}"

    def score_batches(
        batches: Iterator[pa.RecordBatch], model_arrays: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            ngram_ids, _, ngrams = _extract_ngrams(batch, order)
            perplexity = compute_perplexities(
                _compute_neg_log_probs(ngram_ids, ngrams, model_arrays, leave_out),
                count_alphanumeric_words(batch["text"]),
            )
            columns = {
                "doc_id": batch["doc_id"],
                "lang": batch["lang"],
                "perplexity": perplexity,
            }
            yield pa.record_batch(
                columns
                | {name: batch[name] for name in passthrough_cols}
                | metrics_fn(batch["text"])
            )

    if model.size() <= broadcast_bytes:
        broadcast_model = documents_df.sparkSession.sparkContext.broadcast(
            _unpack_shards(model.shards.toArrow().sort_by("shard"))
        )
        return texts_df.mapInArrow(
            lambda batches: score_batches(batches, broadcast_model.value), schema
        )

    def build_lookup_requests(block: pa.Table) -> pa.Table:
        required_keys = []
        for batch in rebatch_by_size(block.to_batches(), "text"):
            _, _, ngrams = _extract_ngrams(batch, order)
            required_keys += [keys for pair in _keys(ngrams) for keys in pair]
            required_keys += [
                keys.ravel() for keys in _language_keys(np.unique(ngrams[0]), order)
            ]
        keys = np.sort(np.concatenate(required_keys))
        requests = _pack_shards(shard_bits, keys[run_offsets(keys)[:-1]])
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def lookup_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys = Ragged.of_lists(requests["keys"])
        for name, stat in zip(
            STAT_COLUMNS, _lookup_stats(_unpack_shards(shard), keys.values), strict=True
        ):
            requests = requests.append_column(
                name, Ragged(stat, keys.offsets).to_lists()
            )
        return requests

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            score_batches(block.to_batches(), _unpack_shards(entries.sort_by("shard")))
        )

    num_blocks = total_bytes(texts_df, "text") // _BLOCK_BYTES + 1
    blocks = texts_df.withColumn(
        "block", salt("doc_id", "text", ways=num_blocks)
    ).groupBy("block")
    requests = blocks.applyInArrow(
        build_lookup_requests, "shard long, keys array<long>, block int"
    ).groupBy("shard")
    entries_df = requests.cogroup(model.shards.groupBy("shard")).applyInArrow(
        lookup_in_shard, f"{_SHARD_SCHEMA}, block int"
    )
    return blocks.cogroup(entries_df.groupBy("block")).applyInArrow(score_block, schema)


def _prepare_documents(documents_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    lang = col("lang").cast("string")
    language_hash = F.xxhash64(lang).alias("language")
    return documents_df.select(
        col("doc_id").cast("long"),
        lang,
        language_hash,
        to_valid_utf8("text"),
        *passthrough_cols,
    )


def _extract_ngrams(
    batch: pa.RecordBatch, order: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each document's n-gram ids, a hash per id, and a matrix with one column (language, words) per id."""
    words = hash_words(Ragged.of_bytes(batch["text"]))
    begin_padding = [BEGIN] * (order - 1)
    boundary_tokens = begin_padding + [END, *begin_padding] * len(words)
    padded = np.insert(
        words.values.view(np.int64),
        np.repeat(words.offsets, order)[1:],
        boundary_tokens,
    )
    starts = np.flatnonzero(padded[order - 1 :] != BEGIN)
    languages = np.repeat(batch["language"].to_numpy(), words.lengths + 1)
    hashes = languages.astype(np.uint64)
    for position in range(order):
        hashes = hashes * GOLDEN_GAMMA + padded[starts + position].view(np.uint64)
    ngram_ids, unique_indices = factorize(hashes)
    ngrams = np.stack(
        [
            languages[unique_indices],
            *(padded[starts[unique_indices] + position] for position in range(order)),
        ]
    )
    return (
        Ragged(ngram_ids, lengths_to_offsets(words.lengths + 1)),
        hashes[unique_indices],
        ngrams,
    )


def _entries(
    ngrams_df: DataFrame, word_cols: list[str], materialize: Materializer
) -> DataFrame:
    """Build the entries for one order: n-gram counts, partial context totals, and discounts from counts of counts."""
    count = col("count")
    counts_of_counts = (count_if(count == k).alias(f"n{k}") for k in (1, 2, 3, 4))
    scale = try_divide("n1", col("n1") + 2 * col("n2"))
    discounts = []
    for k, fallback in enumerate(_FALLBACK_DISCOUNTS, 1):
        estimate = k - (k + 1) * scale * try_divide(f"n{k + 1}", f"n{k}")
        discounts.append(
            when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    language_stats_df = ngrams_df.groupBy("language").agg(*counts_of_counts)
    language_stats_df = materialize(
        language_stats_df.select("language", array(*discounts).alias("discounts"))
    )
    discounted_df = ngrams_df.join(
        broadcast_if_small(language_stats_df), "language"
    ).select(
        F.xxhash64("language", *word_cols).alias("key"),
        bitwise_not(F.xxhash64("language", *word_cols[:-1])).alias("context"),
        count,
        element_at("discounts", least(count, lit(3)).cast("int")).alias("discount"),
    )
    entries_df = discounted_df.selectExpr(
        "stack(2, key, count, 0D, context, count, discount) AS (keys, count, reserved)"
    )
    exploded_discounts_df = language_stats_df.select(
        "language", posexplode("discounts")
    )
    return entries_df.union(
        exploded_discounts_df.selectExpr(
            f"xxhash64(language, {_DISCOUNT}L, {len(word_cols)}L, pos + 1L)",
            "0L",
            "col",
        )
    )


def _aggregate_shards(entries_df: DataFrame, shard_bits: int) -> DataFrame:
    """Sum the statistics by key. Partial sums are shuffled as arrays, with one row per batch and shard."""

    def sum_by_key(keys: np.ndarray, *stats: np.ndarray) -> pa.Table:
        sort_indices = np.argsort(keys)
        starts = run_offsets(keys[sort_indices])[:-1]
        return _pack_shards(
            shard_bits,
            keys[sort_indices[starts]],
            *(np.add.reduceat(stat[sort_indices], starts) for stat in stats),
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from sum_by_key(
                *(column.to_numpy() for column in batch.columns)
            ).to_batches()

    shards = entries_df.mapInArrow(pre_aggregate, _SHARD_SCHEMA).groupBy("shard")
    return shards.applyInArrow(
        lambda shard: sum_by_key(*_unpack_shards(shard)), _SHARD_SCHEMA
    )


def _pack_shards(shard_bits: int, keys: np.ndarray, *stats: np.ndarray) -> pa.Table:
    """Pack sorted keys and their optional statistics into one row per shard."""
    shard_ids = keys >> (64 - shard_bits)
    offsets = run_offsets(shard_ids)
    list_columns = [Ragged(values, offsets).to_lists() for values in (keys, *stats)]
    return pa.table(
        [shard_ids[offsets[:-1]], *list_columns],
        ["shard", "keys", *STAT_COLUMNS[: len(stats)]],
    )


def _unpack_shards(shards: pa.Table) -> list[np.ndarray]:
    return [Ragged.of_lists(shards[name]).values for name in ("keys", *STAT_COLUMNS)]


def _lookup_stats(
    model_arrays: list[np.ndarray], query_keys: np.ndarray
) -> list[np.ndarray]:
    """Look up the ``STAT_COLUMNS`` values for each query key, returning zeros for missing keys."""
    keys, *stats = model_arrays
    if not len(keys):
        return [np.zeros(query_keys.shape, stat.dtype) for stat in stats]
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    found = keys[indices] == query_keys
    return [stat[indices] * found for stat in stats]


def _keys(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the context keys and n-gram keys for each suffix, from longest to shortest.

    Context keys are bitwise inverted to distinguish them from n-grams with the same words.
    """
    languages, *words = ngrams
    for n in range(len(words), 0, -1):
        yield ~xxhash64(languages, *words[-n:-1]), xxhash64(languages, *words[-n:])


def _language_keys(languages: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's vocabulary size key, and discount keys by descending order, language and count (0-3)."""
    order_grid, language_grid, count_grid = np.meshgrid(
        np.arange(order, 0, -1), languages, np.arange(4), indexing="ij"
    )
    discount_keys = xxhash64(
        language_grid.ravel(),
        np.full(order_grid.size, _DISCOUNT),
        order_grid.ravel(),
        count_grid.ravel(),
    )
    return xxhash64(
        languages, np.full(len(languages), _ALPHABET)
    ), discount_keys.reshape(order_grid.shape)


def _compute_neg_log_probs(
    ngram_ids: Ragged,
    ngrams: np.ndarray,
    model_arrays: list[np.ndarray],
    leave_out: bool,
) -> np.ndarray:
    """Compute each text's negative log probability, interpolating its distinct n-grams from the longest suffix down."""
    doc_indices = ngram_ids.owners()
    pair_ids, unique_indices = factorize(
        ngram_ids.values.astype(np.int64) * len(ngram_ids) + doc_indices
    )
    ngrams = ngrams[:, ngram_ids.values[unique_indices]]
    pair_doc_indices = doc_indices[unique_indices]
    language_ids, unique_indices = factorize(ngrams[0])
    vocab_size_keys, discount_keys = _language_keys(
        ngrams[0][unique_indices], len(ngrams) - 1
    )
    held_out_counts = np.bincount(pair_ids) * leave_out
    stats_by_order = []
    for (context_keys, suffix_keys), discounts in zip(
        _keys(ngrams), _lookup_stats(model_arrays, discount_keys)[1], strict=True
    ):
        (suffix_ids, suffix_indices), (context_ids, context_indices) = factorize(
            suffix_keys + pair_doc_indices
        ), factorize(context_keys + pair_doc_indices)
        full_count, _ = _lookup_stats(model_arrays, suffix_keys[suffix_indices])
        total, reserved = _lookup_stats(model_arrays, context_keys[context_indices])
        count = np.maximum(
            full_count - np.bincount(suffix_ids, held_out_counts).astype(np.int64), 0
        )
        full_discount, discount = (
            discounts[language_ids[suffix_indices], np.minimum(k, 3)]
            for k in (full_count, count)
        )
        total = total - np.bincount(context_ids[suffix_indices], full_count - count)
        reserved = reserved - np.bincount(
            context_ids[suffix_indices], full_discount - discount
        )
        stats_by_order.append(
            (
                count[suffix_ids],
                discount[suffix_ids],
                total[context_ids],
                reserved[context_ids],
            )
        )
        # Holding out every occurrence of an n-gram reduces the continuation count of its suffix by one.
        held_out_counts = np.zeros(len(pair_doc_indices))
        held_out_counts[suffix_indices] = (full_count > 0) & (count == 0)

    probs = [1 / (_lookup_stats(model_arrays, vocab_size_keys)[0][language_ids] + 1)]
    for count, discount, total, reserved in reversed(stats_by_order):
        probs.append(
            np.divide(
                count - discount + reserved * probs[-1],
                total,
                probs[-1].copy(),
                where=total > 0,
            )
        )
    count, _, total, _ = stats_by_order[0]
    is_memorized = leave_out & flag_memorized_ngrams(
        (count / np.maximum(total, 1))[pair_ids], doc_indices
    )
    return -Ragged(
        np.log(np.where(is_memorized, probs[1][pair_ids], probs[-1][pair_ids])),
        ngram_ids.offsets,
    ).sums(np.float64)


def estimate_discounts(*counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate each language's discounts for counts 0 to 3 from the number of n-grams with counts 1 to 4."""
    counts = np.stack(counts_of_counts, axis=1)
    k = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = counts[:, :1] / (counts[:, :1] + 2 * counts[:, 1:2])
        estimates = k - (k + 1) * scale * (counts[:, 1:] / counts[:, :-1])
    return np.pad(
        np.where((estimates > 0) & (estimates < k), estimates, _FALLBACK_DISCOUNTS),
        ((0, 0), (1, 0)),
    )


def compute_perplexities(
    neg_log_probs: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute each text's per-word perplexity. The end-of-text token counts as one extra word."""
    return np.exp(np.minimum(neg_log_probs / (word_counts + 1), _MAX_EXPONENT))


def flag_memorized_ngrams(
    conditional_probs: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Flag each n-gram within a run of known n-grams, most of which are highly predictable from their context."""

    def sliding_windows(
        values: np.ndarray, padding: int = _MIN_PASSAGE_NGRAMS - 1
    ) -> np.ndarray:
        return sliding_window_view(
            np.pad(values, padding), len(values) + 2 * padding - _MIN_PASSAGE_NGRAMS + 1
        )

    num_predictable = sliding_windows(conditional_probs >= _PREDICTABLE_SHARE).sum(
        axis=0, dtype=np.uint8
    )
    doc_windows = sliding_windows(doc_indices)
    memorized_runs = (
        sliding_windows(conditional_probs > 0).all(axis=0)
        & (2 * num_predictable > _MIN_PASSAGE_NGRAMS)
        & (doc_windows[0] == doc_windows[-1])
    )
    return sliding_windows(memorized_runs, 0).any(axis=0)


def count_alphanumeric_words(column: pa.Array) -> np.ndarray:
    """Count the words in each text that contain a letter or digit. Non-ASCII characters count as letters."""
    texts = Ragged.of_bytes(column)
    starts, _ = find_word_ranges(texts)
    return Ragged(
        contains_alphanumeric(texts.values, starts),
        np.searchsorted(starts, texts.offsets),
    ).sums()


def contains_alphanumeric(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return whether each segment of ``data``, split at the ascending ``starts``, contains a letter or digit."""
    return np.logical_or.reduceat(_IS_LETTER_OR_DIGIT.take(data), starts)
