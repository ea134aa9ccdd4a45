"""SentencePiece encoding with byte offsets into the original text, and decoding.

Text is normalised in this module, using the model's precompiled character map, so that the source offset of every
normalised byte is known. The library only performs segmentation. Piece lengths give offsets into the normalised
text, and the alignment maps those back to the original bytes. No shuffle is required.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from hoistway.llm import normalizing
from hoistway.llm.arrays import Ragged, lengths_to_offsets, rebatch_by_size
from hoistway.llm.frames import WorkerSingleton, to_valid_utf8
from hoistway.llm.normalizing import SPACE_MARK, Normalizer, iter_protobuf_fields
from hoistway.llm.word_cache import WordCache

# Protobuf field numbers and enum values in a SentencePiece model file.
_PIECE, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _BPE = 3, 2
_WHITESPACE_AS_SUFFIX = 24

# Appending this to a serialised model overrides its normaliser with a no-op.
_IDENTITY_NORMALIZER_SPEC = bytes(
    [
        *(_NORMALIZER_SPEC << 3 | 2, 6),
        *(normalizing.CHARACTER_MAP << 3 | 2, 0),
        *(normalizing.ADD_DUMMY_PREFIX << 3, 0),
        *(normalizing.REMOVE_EXTRA_WHITESPACES << 3, 0),
    ]
)
_CROSSES_WORD_BOUNDARY = re.compile(f"[^\x00-\x20{SPACE_MARK}][\n{SPACE_MARK}]")


def encode(
    documents: DataFrame, model_file: str, round_trip: bool = False
) -> DataFrame:
    """Encode each row's ``text`` as SentencePiece does, without BOS/EOS tokens or sampling.

    Returns ``doc_id``, ``ids`` and ``bounds``: piece ``i`` covers the UTF-8 bytes from ``bounds[i]`` up to
    ``bounds[i + 1]``. When several pieces share a source character, the last one spans it and the others have
    empty spans. With ``round_trip``, ``decoded`` holds the text decoded from the ids.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty text has
    no pieces, long text is not truncated, and other columns are ignored.
    """
    worker_model = WorkerSingleton(
        documents.sparkSession, PieceModel, Path(model_file).read_bytes()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            model = worker_model.get()
            ids, bounds = model.encode(Ragged.of_bytes(batch["text"]))
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids.to_lists(),
                "bounds": bounds.to_lists(),
            }
            yield pa.record_batch(
                columns | ({"decoded": model.decode(ids)} if round_trip else {})
            )

    schema = "doc_id long, ids array<int>, bounds array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return documents.select(
        col("doc_id").cast("long"), to_valid_utf8("text")
    ).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``. Null ids are skipped; a null list counts as empty."""
    worker_model = WorkerSingleton(
        encoded.sparkSession, PieceModel, Path(model_file).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = worker_model.get().decode(Ragged.of_lists(batch["ids"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    df = encoded.select(col("doc_id").cast("long"), array_compact("ids").alias("ids"))
    return df.mapInArrow(decode_batches, "doc_id long, text string")


class PieceModel:
    """A SentencePiece model with separate normalisation and segmentation steps."""

    def __init__(self, model: bytes):
        fields = list(iter_protobuf_fields(model))
        trainer_spec = dict(
            iter_protobuf_fields(
                b"".join(value for field, value in fields if field == _TRAINER_SPEC)
            )
        )
        normalizer_spec = b"".join(
            value for field, value in fields if field == _NORMALIZER_SPEC
        )
        entries = (
            dict(iter_protobuf_fields(value))
            for field, value in fields
            if field == _PIECE
        )
        user_defined = [
            entry[_PIECE_TEXT]
            for entry in entries
            if entry.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        self._normalizer = Normalizer(
            normalizer_spec, user_defined, bool(trainer_spec.get(_WHITESPACE_AS_SUFFIX))
        )

        self._decoder = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALIZER_SPEC
        )
        piece_ids = list(range(self._segmenter.get_piece_size()))
        pieces = self._segmenter.id_to_piece(piece_ids)
        is_byte = self._segmenter.is_byte(piece_ids)
        self._widths = np.where(
            is_byte, 1, [_piece_byte_length(piece) for piece in pieces]
        )
        use_word_cache = (
            trainer_spec.get(_MODEL_TYPE) == _BPE
            and any(is_byte)
            and not any(map(_CROSSES_WORD_BOUNDARY.search, pieces))
        )
        self._cache = WordCache(self._segment) if use_word_cache else None

    def encode(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        """Return each text's token ids and the byte offsets of its piece boundaries."""
        normalized, source_offsets, _, ends = self._normalizer.normalize(texts)
        if self._cache is None:
            ids = Ragged.of_rows(
                self._segment([text.tobytes().decode() for text in normalized]),
                np.int32,
            )
        else:
            ids = self._cache.encode(normalized)
        starts = source_offsets[
            lengths_to_offsets(self._piece_widths(ids, normalized))[:-1]
        ]
        bounds = Ragged(
            np.insert(starts, ids.offsets[1:], ends),
            ids.offsets + np.arange(len(ids) + 1),
        )
        bounds.values -= np.repeat(texts.offsets[:-1].astype(np.int32), bounds.lengths)
        return ids, bounds

    def decode(self, ids: Ragged) -> pa.Array:
        return pa.array(
            [self._decoder.decode(row.tolist()) if len(row) else "" for row in ids],
            pa.string(),
        )

    def _segment(self, texts: list[str]) -> list[list[int]]:
        return self._segmenter.encode(texts, num_threads=1)

    def _piece_widths(self, ids: Ragged, normalized: Ragged) -> np.ndarray:
        """Return each piece's normalised byte length. Unknown pieces vary in length, so their rows are re-segmented."""
        widths = Ragged(self._widths[ids.values], ids.offsets)
        unk_positions = np.flatnonzero(ids.values == self._segmenter.unk_id())
        for row in np.unique(np.searchsorted(ids.offsets, unk_positions, "right") - 1):
            widths[row][:] = list(
                map(
                    _piece_byte_length,
                    self._segmenter.encode_as_pieces(
                        normalized[row].tobytes().decode()
                    ),
                )
            )
        return widths.values


def _piece_byte_length(piece: str) -> int:
    return len(piece.replace(SPACE_MARK, " ").encode())
