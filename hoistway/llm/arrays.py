"""NumPy and Arrow helpers for vectorized text processing in bounded-size batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
# Sized so that a few arrays of this length fit in the CPU cache at once.
CACHE_CHUNK_SIZE = 1 << 14
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Ragged:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        column = _to_contiguous(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        column = _to_contiguous(column)
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def of_rows(cls, rows: list[list[int]], dtype: type) -> "Ragged":
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        return gather(
            self.values, self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as one binary value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    return Ragged(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense integer code for each key, and the position of one occurrence of each code."""
    encoded = pc.dictionary_encode(keys)
    codes = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[codes] = np.arange(len(keys))
    return codes, positions


def combine_counts(
    chunks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    names: list[str],
    max_keys: int = 1 << 19,
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts before a shuffle (map-side combine), buffering about ``max_keys`` keys at a time.

    Each chunk holds keys, an attribute matrix with one column per key, and counts. Yields the attributes and counts.
    """

    def aggregate_buffer() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, attributes, counts = (
            np.concatenate(column, axis=-1) for column in zip(*buffer, strict=True)
        )
        codes, positions = factorize(keys)
        return (
            keys[positions],
            attributes[:, positions],
            np.bincount(codes, counts).astype(np.int64),
        )

    buffer, num_pending = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (num_pending := num_pending + len(chunk[0])) > max_keys // 2:
            buffer, num_pending = [aggregate_buffer()], 0
            if len(buffer[0][0]) > max_keys:
                _, attributes, counts = buffer.pop()
                yield pa.record_batch([*attributes, counts], names)
    if buffer:
        _, attributes, counts = aggregate_buffer()
        yield pa.record_batch([*attributes, counts], names)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    mixed = values >> 30
    mixed ^= values
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """Reproduce Spark's ``xxhash64`` for long columns, so keys computed in Python and Spark SQL match."""
    prime1, prime2, prime3, prime4, prime5 = _XXHASH_PRIMES
    state = np.full(len(columns[0]), 42, np.uint64)
    for column in columns:
        lane = column.astype(np.uint64) * prime2
        state = (state + (prime5 + 8)) ^ ((lane << 31) | (lane >> 33)) * prime1
        state = ((state << 27) | (state >> 37)) * prime1 + prime4
        state = (state ^ (state >> 33)) * prime2
        state = (state ^ (state >> 29)) * prime3
        state ^= state >> 32
    return state.view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes in each range."""
    blocks = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), CACHE_CHUNK_SIZE):
        chunk = slice(chunk_start, chunk_start + CACHE_CHUNK_SIZE)
        hashes[chunk] = _hash_uint64_ranges(blocks, starts[chunk], lengths[chunk])
    return hashes


def _hash_uint64_ranges(
    blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            blocks[positions] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
        )

    hashes = hash_blocks(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    # Few words exceed 16 bytes, so hash the second 8-byte block directly instead of expanding ranges.
    multi_block = np.flatnonzero(lengths > 8)
    starts = starts[multi_block]
    lengths = lengths[multi_block]
    extra_hashes = mix64(hash_blocks(starts + 8, lengths - 8) + 8)
    with_tail = np.flatnonzero(lengths > 16)
    counts = (lengths[with_tail] - 9) // 8
    offsets = concat_ranges(2, counts) * 8
    tail = hash_blocks(
        np.repeat(starts[with_tail], counts) + offsets,
        np.repeat(lengths[with_tail], counts) - offsets,
    )
    extra_hashes[with_tail] += Ragged(
        mix64(tail + offsets.astype(np.uint64)), lengths_to_offsets(counts)
    ).sums(np.uint64)
    hashes[multi_block] += extra_hashes
    return mix64(hashes)


def lookup_byte_mask(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Compute ``lookup_table[data]`` without upcasting the bytes to the index dtype."""
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds about ``size`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // size).tolist()
        ):
            yield batch.slice(start, stop - start)


def rebatch_on_key_boundaries(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans multiple batches. Input must be sorted by the integer column ``key``."""
    buffer = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last_run_start = int(run_offsets(keys)[-2])
        if last_run_start or (buffer and buffer[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_run_start)])
            buffer = []
        buffer.append(batch.slice(last_run_start))
    if buffer:
        yield pa.concat_batches(buffer)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct key. Input must be sorted by ``key``."""
    for batch in rebatch_on_key_boundaries(batches, key):
        for start, stop in pairwise(run_offsets(batch[key].to_numpy()).tolist()):
            yield batch.slice(start, stop - start)


def _to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
