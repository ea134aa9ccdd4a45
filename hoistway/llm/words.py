"""Vectorised word splitting and hashing. Words are delimited by ASCII whitespace."""

import numpy as np

from hoistway.llm.arrays import GOLDEN_GAMMA, Ragged, hash_ranges, mix64


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - 0x09 < 5)


def lower_ascii(texts: Ragged) -> Ragged:
    return Ragged(
        texts.values + (texts.values - ord("A") < 26).view(np.uint8) * 32, texts.offsets
    )


def find_word_ranges(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop offsets of each word in the flat text buffer."""
    is_word_byte = ~is_space(texts.values)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[texts.offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def hash_words(texts: Ragged) -> Ragged:
    starts, stops = find_word_ranges(texts)
    return Ragged(
        hash_ranges(texts.values, starts, stops - starts),
        np.searchsorted(starts, texts.offsets),
    )


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a hash for each sliding window of ``window_size`` consecutive hashes."""
    window_hashes = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + len(window_hashes)]
    return mix64(window_hashes)
