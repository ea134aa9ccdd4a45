import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hoistway.llm import packing, queries
from hoistway.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)

TOKENIZER_FILE = resolve_vocabulary_path("word_bpe_49k.json")


def tokenize_rows(rows):
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    return {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in rows
    }


def assert_valid_packing(chunks, token_counts, capacity):
    """Assert each token is in exactly one chunk and sequences are gapless with consecutive IDs. Return their lengths."""
    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            token_counts[chunk.doc_id],
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id] and chunk.length > 0
        seq_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == token_counts
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )
    return seq_lengths


def test_documents_are_split_at_size_class_boundaries():
    assert packing.piece_lengths(4096, 4096, 0.02) == [4096]
    assert packing.piece_lengths(2040, 4096, 0.02) == [2040]
    assert packing.piece_lengths(3000, 4096, 0.02) == [2048, 819, 133]
    assert packing.piece_lengths(8193, 4096, 0.02) == [4096, 4096, 1]
    assert packing.piece_lengths(2049, 4096, 1.0) == [2049]


def test_packs_all_sample_tokens_with_little_padding(spark):
    token_ids = tokenize_rows(read_sample_rows("documents", "doc_id", "text"))
    chunks = queries.packed_pieces(spark, get_sample_dir()).collect()
    seq_lengths = assert_valid_packing(
        chunks, {doc_id: len(ids) for doc_id, ids in token_ids.items()}, 4096
    )
    assert all(
        c.ids_crc32 == zlib.crc32(token_ids[c.doc_id][c.start : c.start + c.length])
        for c in chunks
    )
    assert sum(seq_lengths.values()) / (4096 * len(seq_lengths)) > 0.98


def test_skewed_size_class_packs_fixed_chunk_count_per_sequence(spark):
    chunks_df = spark.range(50_001).selectExpr(
        "id AS doc_id", "0L AS start", "24 + id % 2 AS length"
    )
    packed_df = packing.pack(chunks_df.selectExpr("*", "length AS doc_tokens"), 100)
    seq_lengths = assert_valid_packing(
        packed_df.collect(), {doc_id: 24 + doc_id % 2 for doc_id in range(50_001)}, 100
    )
    assert len(seq_lengths) == 12_501


def test_sequences_preserve_token_ids_of_edge_case_long_and_duplicate_rows(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(1), 20_000)]))
    token_ids = tokenize_rows(rows)
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, *rows[:6], (None, "no id")]),
        "start",
        "length",
        "ids",
        "offset",
    )
    packed_df = packing.pack(
        packing.chunk_documents(docs_df, TOKENIZER_FILE, 2, capacity=48), 48
    )
    chunks = packed_df.collect()
    seq_lengths = assert_valid_packing(
        chunks, {doc_id: len(ids) for doc_id, ids in token_ids.items()}, 48
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df, 9, 48).collect()
    }
    for c in chunks:
        assert (
            sequences[c.sequence_id][c.offset :][: c.length]
            == token_ids[c.doc_id][c.start :][: c.length]
        ).all()
    for sequence_id, length in seq_lengths.items():
        assert sequences[sequence_id][length:].tolist() == (
            [] if length.bit_count() == 1 else [9] * (48 - length)
        )


def test_empty_table(spark):
    assert queries.packing_layout(documents(spark, [])).count() == 0


def test_pack_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    def make_chunks(length):
        return spark.range(3).selectExpr(
            "id AS doc_id", "0L AS start", f"CAST({length} AS bigint) AS length"
        )

    extra_columns = ("_slots", "_lane", "_number", "_first", "piece", "a.b")
    packed_rows = packing.pack(
        with_conflicting_columns(make_chunks(5), *extra_columns), capacity=10
    ).collect()
    assert sorted((row.sequence_id, row.offset) for row in packed_rows) == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    assert {row[column] for row in packed_rows for column in extra_columns} == {"clash"}
    for length in (0, 11, "NULL"):
        with pytest.raises(ValueError, match="3 pieces"):
            packing.pack(make_chunks(length), capacity=10)
