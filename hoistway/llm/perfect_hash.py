"""A minimal perfect hash of 64-bit keys, implemented as a cascade of bit arrays (Limasset et al., 2017).

Each key sets a bit in the first level where it has no collision. Its index is that bit's rank: the number of set
bits before it. This takes about 3.3 bits per key, and a lookup visits 1.6 levels on average.
"""

import numpy as np

from hoistway.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps ``n`` distinct keys to unique indices from 0 to ``n - 1``."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self._level_words = level_words
        self._words = words
        self._ranks = lengths_to_offsets(np.bitwise_count(words).astype(np.int64))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            num_words = len(keys) * _BITS_PER_KEY // 64 + 1
            positions = _bit_positions(keys, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=num_words * 64) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.array([len(level) for level in levels], "<u8"),
            np.concatenate([np.zeros(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))

    def to_bytes(self) -> bytes:
        """Serialise the level count, level sizes and bit arrays as little-endian 64-bit words."""
        return (
            len(self._level_words).to_bytes(8, "little")
            + self._level_words.tobytes()
            + self._words.tobytes()
        )

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self._level_words.tolist()):
            word, bit = np.divmod(
                _bit_positions(keys[pending], level, num_words) + word_offset * 64, 64
            )
            prefix_bits = self._words[word] << (63 - bit).astype(np.uint64)
            found = prefix_bits >> 63 == 1
            indices[pending[found]] = (
                self._ranks[word[found]] + np.bitwise_count(prefix_bits[found]) - 1
            )
            pending = pending[~found]
            word_offset = word_offset + num_words
            if not len(pending):
                break
        return indices


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (
        mix64(mix64(keys.astype(np.uint64)) + (level + 1) * GOLDEN_GAMMA % 2**64)
        % (num_words * 64)
    ).astype(np.int64)
