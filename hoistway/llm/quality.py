"""Quality filters: count-based heuristics for short or repetitive texts, and a perplexity band per language.

Texts above their language's band have vocabulary or word order that is atypical of prose. Texts below it are too
predictable to be prose. Scoring is leave-one-out: each text's own counts are excluded from the model.

Exact and near duplicates count once when fitting the model and the bands, but each is still checked against its band.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, log, struct, xxhash64

from hoistway.llm import corpus_perplexity, minhash, words
from hoistway.llm.arrays import (
    Ragged,
    lookup_byte_mask,
    hash_ranges,
    mix64,
    lengths_to_offsets,
    run_starts,
    rebatch_by_size,
)
from hoistway.llm.frames import (
    broadcast_if_small,
    eager_shuffle_cleanup,
    deduplicate_by_id,
    scratch_storage,
    to_valid_utf8,
    with_group_aggregates,
)
from hoistway.llm.integers import stable_sort
from hoistway.storage.folders import cleanup_staged_data, stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WINDOW_WORDS = 3
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SHORTEST_HALF_OF_NORMAL = 1.349


@dataclass(frozen=True)
class PerplexityBandConfig:
    """Limits on how far a text's perplexity may deviate from the median for its language.

    Each bound is the wider of a multiple of the median and a number of robust standard deviations of log perplexity,
    so a corpus without outliers loses nothing. The deviation is estimated from the shortest interval covering half
    of the texts, which stays stable even if a third are junk. It widens a bound to at most ``max_widening`` times
    its factor. This cap also keeps bands reasonable for languages with very few texts, so every language gets one.
    """

    low_factor: float = 0.5
    high_factor: float = 3.0
    deviations: float = 3.0
    max_widening: float = 1.5


def evaluate_quality(
    documents: DataFrame,
    ngram_order: int = 3,
    config: PerplexityBandConfig = PerplexityBandConfig(),
) -> DataFrame:
    """Return each document's counts, ``base_failed`` and ``kept`` flags, ``perplexity`` and language band.

    Counts come from ``compute_text_counts``. A document fails the base rules with fewer than ``MIN_WORDS`` words,
    or more than ``MAX_REPEATED_PERCENT`` of them in repeated trigrams. The model is fitted on one representative
    per duplicate group, and the bands on the representatives that pass the base rules. Bounds are inclusive.

    A null text is treated as empty and fails, long texts are not truncated, and a null ``lang`` is its own language.
    Each input row yields one output row, including duplicates and rows with a null id. Other columns are ignored.
    Empty input yields empty output.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | too_repetitive
    texts = documents.select(
        col("doc_id").cast("long"), col("lang").cast("string"), to_valid_utf8("text")
    )
    texts = texts.withColumn("content", xxhash64("lang", "text"))
    with eager_shuffle_cleanup(
        documents.sparkSession
    ), scratch_storage() as materialize:
        text_stats = materialize(_with_text_counts(texts))
        content_sizes = text_stats.select(col("content").alias("doc_id"), "n_bytes")
        unique_texts = deduplicate_by_id(
            texts.select(col("content").alias("doc_id"), "lang", "text"),
            ids=content_sizes,
        )
        text_bytes = content_sizes.distinct().agg(F.sum("n_bytes")).first()[0] or 0
        with cleanup_staged_data():
            duplicate_ids = broadcast_if_small(
                materialize(_find_near_duplicate_ids(unique_texts, text_stats))
            )
        flagged = unique_texts.join(
            duplicate_ids.withColumn("is_copy", lit(True)), "doc_id", "left"
        )
        flagged = flagged.withColumn("counted", isnull("is_copy"))
        perplexities = corpus_perplexity.score_leave_one_out(
            flagged, ngram_order, text_bytes=text_bytes
        )
        scored = stage(
            _with_perplexity(text_stats.drop("n_bytes"), perplexities).withColumn(
                "base_failed", base_failed
            )
        )
        passed = scored.filter("NOT base_failed").select(
            col("content").alias("doc_id"), "lang", "perplexity"
        )
        representatives = passed.dropDuplicates(["doc_id"]).join(
            duplicate_ids, "doc_id", "left_anti"
        )
        # If all of a language's passing texts are duplicates of failing ones, fit its band on those duplicates.
        covered_langs = representatives.select(
            struct("lang").alias("language")
        ).distinct()
        fallback = passed.withColumn("language", struct("lang")).join(
            materialize(covered_langs), "language", "left_anti"
        )
        band_inputs = representatives.unionByName(
            fallback.drop("language").dropDuplicates(["doc_id"])
        )
        bands = broadcast_if_small(stage(compute_language_bands(band_inputs, config)))
    with_bands = scored.withColumn("language", xxhash64("lang")).join(
        bands, "language", "left"
    )
    in_band = col("perplexity").between(col("lowest"), col("highest"))
    passes_filters = (~col("base_failed") & in_band).alias("kept")
    return with_bands.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        passes_filters,
        "perplexity",
        "lowest",
        "highest",
    )


def compute_language_bands(
    scored: DataFrame, config: PerplexityBandConfig
) -> DataFrame:
    """Compute ``lowest`` and ``highest`` perplexity bounds per ``language`` hash from a histogram of all its texts."""

    def compute_band(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("level")
        bins = histogram["level"].to_numpy()
        cumulative_counts = lengths_to_offsets(histogram["count"].to_numpy())
        num_docs = cumulative_counts[-1]
        median = np.exp(
            bins[
                np.searchsorted(
                    cumulative_counts[1:], [(num_docs + 1) // 2, num_docs // 2 + 1]
                )
            ].mean()
        )
        ends = np.searchsorted(
            cumulative_counts[1:], cumulative_counts[:-1] + num_docs // 2 + 1
        )
        shortest_half = (np.append(bins, np.inf)[ends] - bins).min()
        spread = np.exp(config.deviations * shortest_half / _SHORTEST_HALF_OF_NORMAL)
        factors = np.array([1 / config.low_factor, config.high_factor])
        lower_ratio, upper_ratio = np.clip(
            spread, factors, factors * config.max_widening
        )
        bounds = {"lowest": [median / lower_ratio], "highest": [median * upper_ratio]}
        return pa.table({"language": histogram["language"][:1], **bounds})

    log_bin = F.round(log("perplexity"), 3).alias("level")
    histograms = (
        scored.groupBy(xxhash64("lang").alias("language"), log_bin)
        .count()
        .groupBy("language")
    )
    return histograms.applyInArrow(
        compute_band, "language long, lowest double, highest double"
    )


def compute_text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Count each text's words, word characters, markup symbols, non-blank lines that duplicate an
    earlier line, and words covered by a repeated trigram."""
    texts = Ragged.of_bytes(column)
    starts, stops = words.find_word_ranges(texts)
    hashes = Ragged(
        hash_ranges(texts.values, starts, stops - starts),
        np.searchsorted(starts, texts.offsets),
    )
    space_counts = texts.lengths - Ragged(stops - starts, hashes.offsets).sums()
    return {
        "n_words": hashes.lengths,
        "word_chars": pc.utf8_length(column).to_numpy() - space_counts,
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(lookup_byte_mask(texts.values, _IS_SYMBOL)),
                texts.offsets,
            )
        ),
        "n_dup_lines": _count_duplicate_lines(texts, starts),
        "n_repeat_words": _count_repeated_words(hashes),
    }


def _with_text_counts(texts: DataFrame) -> DataFrame:
    """Replace the text column with ``n_bytes`` and the counts from ``compute_text_counts``."""

    def compute_batch_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            passthrough = {name: batch[name] for name in ("doc_id", "lang", "content")}
            size = {"n_bytes": pc.binary_length(batch["text"]).cast(pa.int64())}
            yield pa.record_batch(
                passthrough | size | compute_text_counts(batch["text"])
            )

    counts_schema = ", ".join(f"{name} long" for name in ("n_bytes", *_COUNT_COLUMNS))
    return texts.mapInArrow(
        compute_batch_counts, f"doc_id long, lang string, content long, {counts_schema}"
    )


def _with_perplexity(df: DataFrame, perplexities: DataFrame) -> DataFrame:
    """Add each row's perplexity by ``content`` hash, spreading large duplicate groups across tasks to avoid skew."""
    scores = perplexities.toDF("content", "score")
    combined = df.unionByName(scores, allowMissingColumns=True)
    scored = with_group_aggregates(
        combined, ["content"], "doc_id", F.max("score").alias("perplexity")
    )
    return scored.filter(isnull("score")).drop("score")


def _find_near_duplicate_ids(
    unique_texts: DataFrame, text_stats: DataFrame
) -> DataFrame:
    """Return the ``doc_id`` of each confirmed near duplicate, excluding one representative per group and language."""
    groups = minhash.find_near_duplicates(unique_texts, unique_ids=True).select(
        "doc_id", "component_id"
    )
    members = (
        text_stats.select(col("content").alias("doc_id"), "lang")
        .distinct()
        .join(groups, "doc_id")
    )
    representatives = members.groupBy("component_id", "lang").agg(
        F.min("doc_id").alias("doc_id")
    )
    return groups.select("doc_id").join(representatives, "doc_id", "left_anti")


def _count_duplicate_lines(texts: Ragged, word_starts: np.ndarray) -> np.ndarray:
    breaks = np.flatnonzero(texts.values == ord("\n"))
    starts = np.sort(np.append(texts.offsets[:-1], breaks + 1))
    stops = np.sort(np.append(texts.offsets[1:], breaks))
    has_words = np.searchsorted(word_starts, starts) < np.searchsorted(
        word_starts, stops
    )
    starts = starts[has_words]
    stops = stops[has_words]
    doc_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    # Only hash lines that share their length and last byte with another line in the same text.
    lengths = stops - starts
    text_keys = mix64(doc_indices.astype(np.uint64))
    candidates = np.flatnonzero(
        _flag_duplicates(
            mix64(text_keys + (lengths << 8 | texts.values[stops - 1]).view(np.uint64))
        )
    )
    hashes, sort_order = stable_sort(
        hash_ranges(texts.values, starts[candidates], lengths[candidates])
        + text_keys[candidates]
    )
    return np.bincount(
        doc_indices[candidates[sort_order[~run_starts(hashes)]]], minlength=len(texts)
    )


def _count_repeated_words(hashes: Ragged) -> np.ndarray:
    doc_indices = hashes.owners()
    ngram_hashes = words.hash_windows(hashes.values, _WINDOW_WORDS)
    valid_starts = np.flatnonzero(
        doc_indices[: len(ngram_hashes)] == doc_indices[_WINDOW_WORDS - 1 :]
    )
    ngram_hashes += np.repeat(
        mix64(np.arange(len(hashes), dtype=np.uint64)), hashes.lengths
    )[: len(ngram_hashes)]
    repeat_starts = valid_starts[_flag_duplicates(ngram_hashes[valid_starts])]
    covered = np.zeros(len(doc_indices), bool)
    for offset in range(_WINDOW_WORDS):
        covered[repeat_starts + offset] = True
    return Ragged(covered, hashes.offsets).sums()


def _flag_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once."""
    hashes, sort_order = stable_sort(hashes)
    repeat_indices = np.flatnonzero(~run_starts(hashes))
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[sort_order[repeat_indices]] = is_duplicate[
        sort_order[repeat_indices - 1]
    ] = True
    return is_duplicate
