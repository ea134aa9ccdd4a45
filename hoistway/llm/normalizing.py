"""SentencePiece text normalisation that tracks the source offset of each normalised byte."""

import re
from collections.abc import Collection, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hoistway.llm.arrays import Ragged, gather

SPACE_MARK = "▁"
_SPACE = 0x20

# Field numbers in the NormalizerSpec message of a model file.
CHARACTER_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES, ESCAPE_WHITESPACES = (
    2,
    3,
    4,
    5,
)


class Aligned(NamedTuple):
    """Normalised texts and their byte offsets into the concatenated source buffer."""

    texts: Ragged
    origins: np.ndarray
    """For each normalised byte, the start offset of the source character or rule match that produced it."""
    begins: np.ndarray
    """For each text, the offset of the first source character that does not normalise to a space."""
    ends: np.ndarray
    """For each text, the end offset of the last source character covered by the alignment."""

    def keep(self, mask: np.ndarray) -> "Aligned":
        dropped = np.flatnonzero(~mask)
        offsets = self.texts.offsets - np.searchsorted(dropped, self.texts.offsets)
        return self._replace(
            texts=Ragged(self.texts.values[mask], offsets), origins=self.origins[mask]
        )


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            position, value, shift = (
                position + 1,
                value | (byte & 0x7F) << shift,
                shift + 7,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]


class CharacterMap:
    """A compiled character map: a double-array trie of source strings, followed by null-terminated replacements.

    The ``verbatim`` strings take precedence over the map: the longest match at a position is copied unchanged.
    """

    def __init__(self, compiled: bytes, verbatim: Collection[bytes] = ()):
        longest_first = b"|".join(
            map(re.escape, sorted(verbatim, key=len, reverse=True))
        )
        self._verbatim = re.compile(longest_first) if verbatim else None
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._steps = (units >> 10) << ((units & 0x200) >> 6)
        self._accepts = (units & 0x100) > 0
        self._targets = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: Ragged) -> Aligned:
        """Replace leftmost-longest matches and copy all other characters unchanged."""
        data = texts.values
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.diff(starts, append=len(data))
        match_lengths, targets = self._longest_prefixes(texts, starts)
        verbatim_starts, verbatim_lengths = (
            np.array(list(self._verbatim_matches(texts)), np.int64).reshape(-1, 2).T
        )
        verbatim_indices = np.searchsorted(starts, verbatim_starts)
        match_lengths[verbatim_indices] = verbatim_lengths

        consumed, match_end = np.zeros(len(data), bool), 0
        is_multichar = match_lengths > widths
        for start, length in zip(
            starts[is_multichar].tolist(),
            match_lengths[is_multichar].tolist(),
            strict=True,
        ):
            if start >= match_end:
                match_end = start + length
                consumed[start + 1 : match_end] = True

        mapped = match_lengths > 0
        mapped[verbatim_indices], widths[verbatim_indices] = False, verbatim_lengths
        widths[mapped] = (
            self._terminators[np.searchsorted(self._terminators, targets[mapped])]
            - targets[mapped]
        )
        widths[consumed[starts]] = 0
        buffer = np.concatenate([data, self._replacements])
        sources = np.where(mapped, len(data) + targets, starts)
        output = gather(buffer, sources, widths)
        output.offsets = output.offsets[np.searchsorted(starts, texts.offsets)]
        begins = _first_position_per_text(
            starts[~consumed[starts] & ((widths != 1) | (buffer[sources] != _SPACE))],
            texts,
        )
        return Aligned(
            output,
            np.repeat(starts.astype(np.int32), widths),
            begins,
            texts.offsets[1:],
        )

    def _verbatim_matches(self, texts: Ragged) -> Iterator[tuple[int, int]]:
        """Yield each verbatim match's start and length, including overlaps, as a rule may consume the earlier one."""
        if self._verbatim is None:
            return
        data = texts.values.tobytes()
        for position, stop in pairwise(texts.offsets.tolist()):
            while match := self._verbatim.search(data, position, stop):
                yield match.start(), len(match[0])
                position = match.start() + 1

    def _longest_prefixes(
        self, texts: Ragged, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each start's longest match length (0 if none) and replacement offset, via a vectorised trie walk."""
        remaining_bytes = (
            texts.offsets[np.searchsorted(texts.offsets, starts, "right")] - starts
        )
        match_lengths = np.zeros_like(starts)
        targets = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._steps[0])
        depth = 0
        while len(active):
            byte = texts.values[starts[active] + depth]
            nodes, depth = nodes ^ byte, depth + 1
            has_transition = self._labels[nodes] == byte
            active = active[has_transition]
            nodes = nodes[has_transition]
            accepted = self._accepts[nodes]
            nodes ^= self._steps[nodes]
            match_lengths[active[accepted]], targets[active[accepted]] = (
                depth,
                self._targets[nodes[accepted]],
            )
            has_more = remaining_bytes[active] > depth
            active, nodes = active[has_more], nodes[has_more]
        return match_lengths, targets


class Normalizer:
    """Applies a model's NormalizerSpec. Whitespace is left as plain spaces for the segmenter to escape.

    The model's ``user_defined`` pieces are not mapped. With ``as_suffix``, the dummy space follows the text.
    """

    def __init__(
        self, spec: bytes, user_defined: Collection[bytes] = (), as_suffix: bool = False
    ):
        settings = dict(iter_protobuf_fields(spec))
        if not settings.get(ESCAPE_WHITESPACES, 1):
            raise ValueError("Models that do not escape white space are not supported")
        self._map = (
            CharacterMap(settings[CHARACTER_MAP], user_defined)
            if settings.get(CHARACTER_MAP)
            else None
        )
        self._add_dummy = bool(settings.get(ADD_DUMMY_PREFIX, 1))
        self._as_suffix = as_suffix
        self._squeeze = bool(settings.get(REMOVE_EXTRA_WHITESPACES, 1))

    def normalize(self, texts: Ragged) -> Aligned:
        aligned = self._map.apply(texts) if self._map else _identity_alignment(texts)
        if self._squeeze:
            aligned = _trim_trailing_spaces(
                _replace_space_marks(_collapse_spaces(aligned))
            )
        else:
            aligned = _replace_space_marks(aligned)
        if not self._add_dummy:
            return aligned
        begins = aligned.begins if self._squeeze else texts.offsets[:-1]
        if self._as_suffix:
            return _insert_spaces(
                aligned,
                begins < texts.offsets[1:],
                aligned.texts.offsets[1:],
                aligned.ends,
            )
        needs_prefix = (aligned.texts if self._squeeze else texts).lengths > 0
        return _insert_spaces(aligned, needs_prefix, aligned.texts.offsets[:-1], begins)


def _insert_spaces(
    aligned: Aligned, mask: np.ndarray, positions: np.ndarray, origins: np.ndarray
) -> Aligned:
    """Insert a space into each text selected by ``mask``, using the per-text ``positions`` and ``origins``."""
    offsets = aligned.texts.offsets + np.append(0, np.cumsum(mask))
    spaced = Ragged(np.insert(aligned.texts.values, positions[mask], _SPACE), offsets)
    return aligned._replace(
        texts=spaced, origins=np.insert(aligned.origins, positions[mask], origins[mask])
    )


def _identity_alignment(texts: Ragged) -> Aligned:
    """Align each byte to the start of its own character, as an empty character map would."""
    origins = np.arange(len(texts.values), dtype=np.int32)
    continuation_indices = np.flatnonzero(texts.values & 0xC0 == 0x80)
    for _ in range(3):
        origins[continuation_indices] = origins[continuation_indices - 1]
    return Aligned(
        texts,
        origins,
        _first_position_per_text(np.flatnonzero(texts.values != _SPACE), texts),
        texts.offsets[1:],
    )


def _first_position_per_text(positions: np.ndarray, texts: Ragged) -> np.ndarray:
    """Return the first of the sorted ``positions`` at or after the start of each text."""
    return np.append(positions, len(texts.values))[
        np.searchsorted(positions, texts.offsets[:-1])
    ]


def _collapse_spaces(aligned: Aligned) -> Aligned:
    is_space = aligned.texts.values == _SPACE
    follows_boundary = np.append(True, is_space)
    follows_boundary[aligned.texts.offsets] = True
    return aligned.keep(~(is_space & follows_boundary[:-1]))


def _replace_space_marks(aligned: Aligned) -> Aligned:
    """Replace each literal ``SPACE_MARK`` with a space, since the model cannot distinguish the two."""
    data, (first, second, third) = aligned.texts.values, SPACE_MARK.encode()
    marks = np.flatnonzero(data[:-2] == first)
    marks = marks[(data[marks + 1] == second) & (data[marks + 2] == third)]
    if not len(marks):
        return aligned
    data, keep_mask = data.copy(), np.ones(len(data), bool)
    data[marks] = _SPACE
    keep_mask[marks + 1] = keep_mask[marks + 2] = False
    return aligned._replace(texts=Ragged(data, aligned.texts.offsets)).keep(keep_mask)


def _trim_trailing_spaces(aligned: Aligned) -> Aligned:
    texts = aligned.texts
    nonspace_ends = np.append(0, np.flatnonzero(texts.values != _SPACE) + 1)
    stops = np.maximum(
        nonspace_ends[np.searchsorted(nonspace_ends, texts.offsets[1:], "right") - 1],
        texts.offsets[:-1],
    )
    is_trimmed = stops < texts.offsets[1:]
    ends = aligned.ends.copy()
    ends[is_trimmed] = aligned.origins[stops[is_trimmed]]
    return aligned._replace(ends=ends).keep(
        np.arange(len(texts.values)) < np.repeat(stops, texts.lengths)
    )
