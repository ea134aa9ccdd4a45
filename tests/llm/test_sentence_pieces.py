import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from hoistway.llm import queries, sentence_pieces
from hoistway.llm.arrays import Ragged
from hoistway.llm.normalizing import iter_protobuf_fields
from hoistway.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)

MODEL_FILE = resolve_vocabulary_path("piece_bpe_32k.model")
# A TrainerSpec message that sets only field 24, treat_whitespace_as_suffix.
WHITESPACE_AS_SUFFIX = bytes([2 << 3 | 2, 3, 24 << 3, 1, 1])


def with_normalizer(
    model: bytes, remove_extra_whitespaces: bool, add_dummy_prefix: bool
) -> bytes:
    """Append SentencePiece's built-in NFKC normalizer spec to the model; later protobuf fields override earlier ones."""
    spec = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    spec += bytes(
        [3 << 3, add_dummy_prefix, 4 << 3, remove_extra_whitespaces, 5 << 3, 1]
    )
    length_varint = bytes(
        [len(spec) & 0x7F | 0x80, len(spec) >> 7 & 0x7F | 0x80, len(spec) >> 14]
    )
    return model + bytes([3 << 3 | 2]) + length_varint + spec


def encode_with_library(
    processor: SentencePieceProcessor, text: str
) -> list[tuple[int, int, int]]:
    """Return the ID and byte span of each piece, as reported by the SentencePiece library."""
    message = processor.encode(text, out_type="serialized_proto")
    pieces = [
        dict(iter_protobuf_fields(value))
        for field, value in iter_protobuf_fields(message)
        if field == 2
    ]
    return [(piece.get(2, 0), piece.get(4, 0), piece.get(5, 0)) for piece in pieces]


def assert_matches_library(proto: bytes, *fragments: str) -> None:
    """Compare IDs and spans on the edge-case texts and on random texts built from their characters and ``fragments``."""
    model = sentence_pieces.PieceModel(proto)
    processor = SentencePieceProcessor(model_proto=proto)

    def assert_encodings_match(texts):
        ids, bounds = model.encode(Ragged.of_bytes(pa.array(texts, pa.string())))
        for text, token_ids, offsets in zip(texts, ids, bounds, strict=True):
            assert list(
                zip(token_ids.tolist(), offsets[:-1].tolist(), offsets[1:].tolist())
            ) == encode_with_library(processor, text or "")

    assert_encodings_match(EDGE_CASE_TEXTS)
    assert_encodings_match(
        [first + second for first in fragments for second in ("", " ", *fragments)]
    )
    alphabet = sorted(set("".join(EDGE_CASE_TEXTS[1:]))) + [" ", *fragments] * 10
    text_strategy = st.lists(st.sampled_from(alphabet)).map("".join)
    settings(deadline=None, database=None)(
        given(st.lists(text_strategy, max_size=4))(assert_encodings_match)
    )()


@pytest.mark.parametrize("as_suffix", [False, True])
@pytest.mark.parametrize("options", [None, (True, True), (False, True), (True, False)])
def test_ids_and_spans_match_library(options, as_suffix):
    proto = Path(MODEL_FILE).read_bytes() + (WHITESPACE_AS_SUFFIX if as_suffix else b"")
    assert_matches_library(with_normalizer(proto, *options) if options else proto)


@pytest.mark.parametrize("squeeze", [False, True])
def test_user_defined_pieces_are_not_normalized(squeeze):
    proto = Path(MODEL_FILE).read_bytes()
    pieces = ["<ﬁ>", "<ﬁ>①", "①①", "\u0301ﬁ", "ｶ"]
    for piece in map(str.encode, pieces):
        proto += bytes(
            [1 << 3 | 2, len(piece) + 4, 1 << 3 | 2, len(piece), *piece, 3 << 3, 4]
        )
    assert_matches_library(
        with_normalizer(proto, squeeze, True), *pieces, "<ﬁ", ">", "①", "e", "ﾞ"
    )


def test_round_trip_of_edge_case_long_and_duplicate_rows(spark):
    texts = [text for text in EDGE_CASE_TEXTS if "▁" not in (text or "")] + [
        generate_text(random.Random(1), 200_000)
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    encoded_df = sentence_pieces.encode(
        with_conflicting_columns(documents(spark, rows), "ids", "bounds"), MODEL_FILE
    )
    decoded_rows = sentence_pieces.decode(encoded_df, MODEL_FILE).collect()
    assert sorted(map(tuple, decoded_rows), key=str) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=str
    )


def test_empty_table_and_null_ids(spark):
    assert sentence_pieces.encode(documents(spark, []), MODEL_FILE).count() == 0
    encoded_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, array(NULL, 624)) AS t(doc_id, ids)"
    )
    assert sorted(sentence_pieces.decode(encoded_df, MODEL_FILE).collect()) == [
        (1, ""),
        (2, "one"),
    ]


def test_sample_digests_match_library(spark):
    processor = SentencePieceProcessor(model_file=MODEL_FILE)
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        ids = processor.encode(text)
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), processor.decode(ids))
        ]
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert sorted(
        queries.sentence_piece_digests(spark, get_sample_dir()).collect()
    ) == sorted(expected)
