"""Word-level cache that avoids tokenising the same word repeatedly.

Subword tokenisers spend nearly all their time on repeated words. This module splits text where whitespace or
punctuation follows a word, sends only the cache misses to the tokeniser, and reassembles the token ids. The
result is exact for any tokeniser whose tokens never span such a boundary.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoistway.llm.arrays import Ragged, hash_ranges

# Second-to-last UTF-8 bytes of non-ASCII whitespace characters. Text is not split after a character that matches.
_MAY_BE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_WORDS_PER_CALL = 256


class WordCache:
    """Caches up to ``size`` bytes of words and their token ids, and evicts all entries when full.

    ``delimiters`` are the ASCII punctuation characters at which the tokeniser always splits after a letter.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        delimiters: str = "",
        size: int = 48 << 20,
    ):
        self._encode = encode
        self._is_mark = np.isin(np.arange(256), list(delimiters.encode()))
        self._size = size
        self._clear()

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 text."""
        split_offsets = _find_split_offsets(texts, self._is_mark)
        words = pc.dictionary_encode(Ragged(texts.values, split_offsets).to_binary())
        entries = self._entries(words.dictionary)
        ids = Ragged.of_lists(self._ids.take(entries).take(words.indices))
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(split_offsets, texts.offsets)]
        )

    def _clear(self) -> None:
        self._words = pa.array([b""], pa.binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._entry_at = np.zeros(self._size // 8 + 1, np.int32)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, inserting any misses. Bytes are compared to detect hash collisions."""
        if self._words.nbytes + self._ids.nbytes > self._size:
            self._clear()
        word_bytes = Ragged.of_bytes(words)
        slots = hash_ranges(
            word_bytes.values, word_bytes.offsets[:-1], word_bytes.lengths
        ) % len(self._entry_at)
        entries = self._entry_at[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        if len(misses):
            entries[misses] = self._entry_at[slots[misses]] = len(
                self._words
            ) + np.arange(len(misses))
            new_words = words.take(misses)
            texts = new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            batches = (
                texts[start : start + _WORDS_PER_CALL]
                for start in range(0, len(texts), _WORDS_PER_CALL)
            )
            ids = [
                Ragged.of_rows(self._encode(batch), np.int32).to_lists()
                for batch in batches
            ]
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, *ids])
        return entries


def _find_split_offsets(texts: Ragged, is_delimiter: np.ndarray) -> np.ndarray:
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~_MAY_BE_SPACE[data[after_multibyte - 2]]
    is_letter = (data | 0x20) - ord("a") < 26
    after_letters = (
        np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_boundary[1:-1]) + 1
    )
    is_boundary[after_letters] = is_delimiter[data[after_letters]]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
