"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hoistway.llm.arrays import Ragged
from hoistway.llm.frames import WorkerSingleton
from hoistway.llm.word_cache import WordCache

# Pairs each kind of word with each kind of whitespace to detect tokens that span a word boundary.
_PROBE_TEXT = "".join(
    word + separator
    for separator in (" ", "\n", "  ", "\n\n", " \n\t", "\r\n")
    for word in ("One", "of", "the", "it's", "12", "end.", "):", "é", "字")
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts without adding special tokens, truncating or padding.

    The word cache is enabled only if the tokeniser splits its input into words, and cached and uncached encoding
    agree on the probe texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokeniser parallelism because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        delimiters = "".join(
            char
            for char in string.punctuation
            if self._splits(f"a{char}") and char not in "".join(added_tokens)
        )
        self._cache = WordCache(self._encode_whole, delimiters)
        probes = [_PROBE_TEXT, *(f"a  {token}  b{token}\nc" for token in added_tokens)]
        cached_ids = self._cache.encode(Ragged.of_bytes(pa.array(probes)))
        if not self._splits("a b") or [
            ids.tolist() for ids in cached_ids
        ] != self._encode_whole(probes):
            self._cache = None

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return the token ids of each text, with ``end_id`` appended."""
        if self._cache is None:
            ids = Ragged.of_rows(self._encode_whole(texts.to_pylist()), np.int32)
        else:
            ids = self._cache.encode(Ragged.of_bytes(texts))
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def _splits(self, text: str) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            pre_tokenizer is not None and len(pre_tokenizer.pre_tokenize_str(text)) > 1
        )

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def create_shared_encoder(
    spark: SparkSession, tokenizer_file: str
) -> WorkerSingleton[TextEncoder]:
    """Create an encoder for use in Spark tasks. Executors do not need a copy of the tokeniser file."""
    return WorkerSingleton(
        spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def get_max_token_id(tokenizer_file: str) -> int:
    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values())
