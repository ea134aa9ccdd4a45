"""Detect licence notices and SPDX tags in documents with a single Aho-Corasick pass over each text.

Phrases are matched on words, ignoring case, punctuation and line breaks. When the automaton matches an
``SPDX-License-Identifier`` tag, the expression after it is parsed from the original text. No shuffle is required.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from hoistway.llm import licence_expressions as expressions
from hoistway.llm.arrays import rebatch_by_size
from hoistway.llm.frames import raw_bytes

# Notice phrases mapped to licence labels. Match positions are also reported for base phrases.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
EXTRA_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "apache 2 0 license": "apache-2",
    "apache license 2 0": "apache-2",
    "boost software license": "bsl-1",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "into the public domain": "public-domain",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "proprietary and confidential": "proprietary",
    "redistribution and use in source and binary forms": "bsd",
    "under the isc license": "isc",
}

_SPDX_TAG = "spdx license identifier"
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TAG_SEPARATOR = re.compile(rb"[ \t]*:")
_NORMALIZE_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else 0x20 for byte in range(256)
).lower()
_RESULT_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")
        ),
        *((name, pa.string()) for name in ("base_labels", "labels")),
        ("score", pa.float64()),
        ("n_tags", pa.int64()),
    ]
)


def scan_licences(
    documents: DataFrame,
    base: Mapping[str, str] = BASE_PHRASES,
    extra: Mapping[str, str] = EXTRA_PHRASES,
) -> DataFrame:
    """Detect the licences mentioned in each document and score how restrictive they are.

    A word is a run of ASCII letters, digits and non-ASCII characters. Returns ``doc_id``, ``n_words``, the number
    of base phrase matches as ``n_base``, the first and last match positions as ``first_word`` and ``last_word``,
    the sorted, comma-separated ``base_labels`` and ``labels``, ``score`` and ``n_tags``. The score is the highest
    restriction level of any notice or expression, from 0 (none or public domain) to 1 (all rights reserved). A tag
    with a malformed expression is labelled ``unknown``.

    Null text is treated as empty, and long text is not truncated. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(base, extra)
        for batch in rebatch_by_size(batches, "text"):
            rows = [
                {"doc_id": row["doc_id"], **scanner.scan(row["text"])}
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)

    texts = documents.select(col("doc_id").cast("long"), raw_bytes("text"))
    return texts.mapInArrow(scan_batches, from_arrow_schema(_RESULT_SCHEMA))


class LicenceScanner:
    def __init__(
        self,
        base: Mapping[str, str] = BASE_PHRASES,
        extra: Mapping[str, str] = EXTRA_PHRASES,
    ):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {_SPDX_TAG: None, **extra, **base}.items():
            self._automaton.add_word(
                f" {phrase} ", (phrase.count(" ") + 1, label, phrase in base)
            )
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> dict[str, object]:
        words = text.translate(_NORMALIZE_TABLE).split()
        normalized = b" ".join([b"", *words, b""]).decode("latin-1")
        base_positions = []
        base_labels = set()
        labels = set()
        score = 0.0
        n_tags = 0
        prev_end = word_count = words_consumed = expression_end = 0
        word_matches = _WORD.finditer(text)
        for end, (match_words, label, is_base) in self._automaton.iter(normalized):
            word_count = word_count + normalized.count(" ", prev_end, end)
            prev_end = end
            if is_base:
                base_positions.append(word_count - match_words)
                base_labels.add(label)
            if label is not None:
                labels.add(label)
                # A licence name inside an SPDX expression is scored by that expression, not as a separate notice.
                if word_count > expression_end:
                    score = max(score, expressions.get_restriction_level(label))
                continue
            tag = next(islice(word_matches, word_count - words_consumed - 1, None))
            words_consumed = word_count
            if colon := _TAG_SEPARATOR.match(text, tag.end()):
                expression_labels, level, match_words = _parse_expression(
                    text, colon.end()
                )
                labels |= expression_labels
                score = max(score, level)
                n_tags = n_tags + 1
                expression_end = word_count + match_words
        return {
            "n_words": len(words),
            "n_base": len(base_positions),
            "first_word": min(base_positions, default=None),
            "last_word": max(base_positions, default=None),
            "base_labels": ",".join(sorted(base_labels)),
            "labels": ",".join(sorted(labels)),
            "score": score,
            "n_tags": n_tags,
        }


def _parse_expression(text: bytes, position: int) -> tuple[set[str], float, int]:
    """Return the labels, restriction level and word count of the SPDX expression at ``position``."""
    try:
        postfix = expressions.to_postfix(expressions.tokens(text, position))
    except ValueError:
        return {"unknown"}, expressions.UNKNOWN, 0
    return *expressions.evaluate(postfix), len(
        _WORD.findall(" ".join(postfix).encode())
    )
