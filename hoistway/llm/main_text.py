"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM (after Leonhardt et al., 2020).

The labeller processes all leaf blocks of a page in both directions, so it can use context to keep a short line
between paragraphs and drop a long comment. It is trained on a bounded sample and then applied to every page in a
single pass, without a shuffle.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, octet_length, xxhash64

from hoistway.llm.arrays import Ragged, rebatch_by_size
from hoistway.llm.frames import to_valid_utf8
from hoistway.llm.html_blocks import (
    FEATURE_BITS,
    BOILERPLATE_HINTS,
    Block,
    vectorize_blocks,
    extract_leaf_blocks,
)
from hoistway.llm.lstm import BiLstm
from hoistway.llm.page_layouts import generate_random_page

_OVERSAMPLING_FACTOR = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is limited to ``sample_pages`` pages of at most ``sample_page_bytes`` each."""

    sample_pages: int = 200
    sample_page_bytes: int = 128 << 10
    layouts: int = 1500
    size: int = 24
    steps: int = 400
    seed: int = 1


def fit_labeller(pages: DataFrame, config: TrainingConfig = TrainingConfig()) -> BiLstm:
    """Train on a sample of pages with an ``<article>`` tag, plus synthetic pages built from their vocabulary."""
    # Downsample first; otherwise every task would send its own top-N pages.
    modulus = pages.count() // (_OVERSAMPLING_FACTOR * config.sample_pages + 1) + 1
    downsampled = pages.select(
        xxhash64("page_id", "html").alias("draw"), to_valid_utf8("html")
    ).filter(col("draw") % modulus == 0)
    eligible = downsampled.filter(
        (octet_length("html") <= config.sample_page_bytes)
        & col("html").contains("<article")
    )
    sample = eligible.orderBy("draw").limit(config.sample_pages)
    return train_labeller([row.html for row in sample.collect()], config)


def train_labeller(
    sample: list[str], config: TrainingConfig = TrainingConfig()
) -> BiLstm:
    examples = [
        (blocks, list(map(_is_marked_main, blocks)))
        for blocks in map(extract_leaf_blocks, sample)
    ]
    examples = [(blocks, labels) for blocks, labels in examples if any(labels)]
    vocabulary = [
        word
        for blocks, _ in examples
        for block in blocks
        for word in block.text.split()
    ]
    rng = random.Random(config.seed)
    vocabulary += [
        "".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(1000)
    ]
    examples += [generate_random_page(vocabulary, rng) for _ in range(config.layouts)]

    vectors = vectorize_blocks([blocks for blocks, _ in examples])
    np_rng = np.random.default_rng(config.seed)
    labeller = BiLstm.untrained(vectors.values.shape[1], config.size, np_rng)
    labeller.fit(
        vectors,
        np.float32([label for _, labels in examples for label in labels]),
        config.steps,
        np_rng,
    )
    return labeller


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` (blocks separated by blank lines) and its length ``n_chars``.

    Null pages and pages without main text produce an empty string. Long pages are not truncated, and malformed HTML
    is parsed on a best-effort basis. Each input row produces one output row, including duplicates and rows with a
    null id. Other columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "html"):
            texts = pa.array(
                predict_main_texts(batch["html"].to_pylist(), labeller), pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    inputs = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), to_valid_utf8("html")
    )
    extracted = inputs.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def predict_main_texts(pages: list[str], labeller: BiLstm) -> list[str]:
    blocks = list(map(extract_leaf_blocks, pages))
    vectors = vectorize_blocks(blocks)
    is_main = Ragged(labeller.predict(vectors) >= 0.5, vectors.offsets)
    return [
        "\n\n".join(block.text for block in compress(*page))
        for page in zip(blocks, is_main, strict=True)
    ]


def _is_marked_main(block: Block) -> bool:
    """Return whether the block is in an article with no boilerplate hints, ignoring the header hint for an ``h1``."""
    hint_mask = (
        BOILERPLATE_HINTS & ~FEATURE_BITS["hint:header"]
        if block.path & FEATURE_BITS["h1"]
        else BOILERPLATE_HINTS
    )
    return bool(block.path & FEATURE_BITS["article"]) and not block.path & hint_mask
