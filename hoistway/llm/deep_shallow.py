"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), for many buckets at once.

Multikey quicksort orders the suffixes by their first few words. Suffixes that are still tied share a long prefix,
which quicksort would rescan at every level. Each tied group is inserted into a blind trie instead, which inspects
only the positions where its keys differ. Every step is vectorized across all buckets with NumPy.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hoistway.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_offsets

SHALLOW_WORDS = 2


def suffix_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Encode suffixes of ``data``, truncated to ``lengths``, as rows of 64-bit words that preserve lexicographic order.

    The last two bytes of a row hold the length, so a string sorts before the same string with trailing zero bytes.
    """
    width = (int(np.max(lengths, initial=0)) + 9) // 8 * 8
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= (
        np.arange(width, dtype=np.uint16) < np.asarray(lengths, np.uint16)[..., None]
    )
    keys = rows.view(">u8").astype(np.uint64)
    keys[:, -1] |= np.asarray(lengths, np.uint64)
    return keys


def rank_suffixes(
    keys: np.ndarray, buckets: np.ndarray, shallow_words: int = SHALLOW_WORDS
) -> np.ndarray:
    """Return each suffix's rank in the suffix array. Equal suffixes within a bucket share their lowest rank.

    Each bucket's rows must be contiguous. Suffixes are sorted within their bucket, and bucket order is preserved.
    """
    depth = min(shallow_words, keys.shape[1] - 1)
    sort_indices, starts, sizes = _multikey_quicksort(keys, run_offsets(buckets), depth)
    ranks = np.empty(len(keys), np.int64)
    ranks[sort_indices] = np.arange(len(keys))
    tied_indices = sort_indices[concat_ranges(starts, sizes)]
    ranks[tied_indices] = _BlindTries(keys[tied_indices, depth:], sizes).ranks(starts)
    return ranks


def _multikey_quicksort(
    keys: np.ndarray, bounds: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each range by its first ``max_depth`` words. Return the sort indices and tied groups' starts and sizes."""
    sort_indices = np.arange(len(keys))
    words = keys[:, :max_depth].T.ravel()
    starts = bounds[:-1]
    sizes = np.diff(bounds)
    depths = np.zeros(len(bounds) - 1, np.int64)
    tied_starts, tied_sizes = [], []
    while True:
        is_tied = (sizes > 1) & (depths == max_depth)
        is_active = (sizes > 1) & (depths < max_depth)
        tied_starts.append(starts[is_tied])
        tied_sizes.append(sizes[is_tied])
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        if not len(starts):
            return sort_indices, np.concatenate(tied_starts), np.concatenate(tied_sizes)

        key_indices = sort_indices[concat_ranges(starts, sizes)]
        group_offsets = lengths_to_offsets(sizes)[:-1]
        word = words[key_indices + np.repeat(depths * len(keys), sizes)]
        pivot_offsets = (mix64((starts + (sizes << 32)).astype(np.uint64)) >> 1).astype(
            np.int64
        ) % sizes
        pivot = np.repeat(word[group_offsets + pivot_offsets], sizes)
        partition_starts, partition_sizes = [], []
        for mask in (word < pivot, word == pivot, word > pivot):
            counts = np.add.reduceat(mask, group_offsets, dtype=np.int64)
            sort_indices[concat_ranges(starts, counts)] = key_indices[
                np.flatnonzero(mask)
            ]
            partition_starts.append(starts)
            partition_sizes.append(counts)
            starts = starts + counts
        starts = np.concatenate(partition_starts)
        sizes = np.concatenate(partition_sizes)
        depths = np.concatenate([depths, depths + 1, depths])


class _BlindTries:
    """One binary blind trie per group of keys. A node stores only the bit position at which its subtrees differ.

    ``_edges`` holds the two children of node ``i`` at ``2i`` and ``2i + 1``, followed by the root of each trie.
    A child is a node index, or ``~k`` for the leaf of key ``k``. A node takes the index of the key that created it.
    """

    def __init__(self, keys: np.ndarray, sizes: np.ndarray):
        num_keys = len(keys)
        group_offsets = lengths_to_offsets(sizes)[:-1]
        self._keys = keys
        self._bits = np.zeros(num_keys, np.int64)
        self._edges = np.concatenate([np.zeros(2 * num_keys, np.int64), ~group_offsets])
        self._roots = 2 * num_keys + np.repeat(np.arange(len(sizes)), sizes)
        self._leaves = np.arange(num_keys)
        pending = np.random.default_rng(0).permutation(
            np.delete(self._leaves, group_offsets)
        )
        while len(pending):
            pending = self._insert(pending)

    def ranks(self, starts: np.ndarray) -> np.ndarray:
        """Return each key's rank in left-to-right leaf order, offset by its trie's entry in ``starts``."""
        num_keys = len(self._keys)
        # Indexed by child: internal nodes from the front, and leaves (negative indices) from the back.
        subtree_sizes = np.zeros(2 * num_keys, np.int64)
        start_ranks = np.zeros(2 * num_keys, np.int64)
        subtree_sizes[num_keys:] = np.bincount(self._leaves, minlength=num_keys)[::-1]
        children, levels = self._edges[2 * num_keys :], []
        start_ranks[children] = starts
        while len(nodes := children[children >= 0]):
            levels.append((nodes, self._edges[2 * nodes], self._edges[2 * nodes + 1]))
            children = np.concatenate(levels[-1][1:])
        for nodes, left, right in reversed(levels):
            subtree_sizes[nodes] = subtree_sizes[left] + subtree_sizes[right]
        for nodes, left, right in levels:
            start_ranks[left], start_ranks[right] = (
                start_ranks[nodes],
                start_ranks[nodes] + subtree_sizes[left],
            )
        return start_ranks[~self._leaves]

    def _insert(self, key_indices: np.ndarray) -> np.ndarray:
        """Insert keys by comparing each with the leaf it reaches. Return those to retry after an edge conflict."""
        leaves = ~self._edges[
            self._descend(
                key_indices, np.full(len(key_indices), self._keys.shape[1] * 64)
            )
        ]
        diff = self._keys[key_indices] ^ self._keys[leaves]
        word_indices = np.argmax(diff != 0, axis=1)
        diff = diff[np.arange(len(key_indices)), word_indices]
        is_duplicate = diff == 0
        self._leaves[key_indices[is_duplicate]] = leaves[is_duplicate]

        key_indices = key_indices[~is_duplicate]
        word_indices = word_indices[~is_duplicate]
        diff = diff[~is_duplicate]
        for shift in (1, 2, 4, 8, 16, 32):
            diff |= diff >> shift
        bit_positions = word_indices * 64 + 64 - np.bitwise_count(diff)
        edges, inserted = np.unique(
            self._descend(key_indices, bit_positions), return_index=True
        )
        nodes = key_indices[inserted]
        bit_positions = bit_positions[inserted]
        side = self._bit(nodes, bit_positions)
        self._bits[nodes] = bit_positions
        self._edges[2 * nodes + side], self._edges[2 * nodes + 1 - side] = (
            ~nodes,
            self._edges[edges],
        )
        self._edges[edges] = nodes
        return np.delete(key_indices, inserted)

    def _descend(self, key_indices: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the edge each key reaches by traversing the nodes whose bit position is below its limit."""
        edges = self._roots[key_indices]
        active = np.arange(len(key_indices))
        while len(active):
            nodes = self._edges[edges[active]]
            can_descend = (nodes >= 0) & (self._bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            edges[active] = 2 * nodes + self._bit(
                key_indices[active], self._bits[nodes]
            )
        return edges

    def _bit(self, key_indices: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self._keys[key_indices, bit_positions >> 6].view(np.int64)
            >> (63 - (bit_positions & 63))
        ) & 1
