"""Compression of 64-bit integer columns for shuffles and intermediate files, and a fast stable sort for hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

_CODEC = "zstd"
_MODE_SAMPLE_ROWS = 255


def compress(*columns: np.ndarray, level: int = 1) -> bytes:
    """Compress equal-length integer or boolean columns to bytes.

    Each column is split into only as many byte planes as its values need, least significant first. Bytes in a plane
    are similar, so small counts take one or two bits each. A higher ``level`` spends more time finding matches.
    """
    widths, planes = [], []
    for column in columns:
        values = np.ascontiguousarray(
            column, column.dtype if column.dtype.kind in "ub" else "<u8"
        )
        widths.append((int(values.max(initial=0)).bit_length() + 7) // 8)
        planes += [
            (values >> 8 * i if i else values).astype(np.uint8)
            for i in range(widths[-1])
        ]
    header = (
        len(columns[0]).to_bytes(6, "little")
        + len(widths).to_bytes(2, "little")
        + bytes(widths)
    )
    return header + pa.Codec(_CODEC, level).compress(b"".join(planes), asbytes=True)


def decompress(data: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode ``compress`` output into a matrix with one row per input column. All values must fit in ``dtype``."""
    length = int.from_bytes(data[:6], "little")
    num_columns = int.from_bytes(data[6:8], "little")
    widths = data[8 : 8 + num_columns]
    payload = pa.decompress(
        memoryview(data)[8 + num_columns :], length * sum(widths), _CODEC, asbytes=True
    )
    planes = iter(np.frombuffer(payload, np.uint8).reshape(sum(widths), length))
    columns = np.empty((num_columns, length), dtype)
    for column, width in zip(columns, widths, strict=True):
        column_planes = [next(planes) for _ in range(width)]
        values = (
            column_planes.pop().astype(
                np.min_scalar_type((1 << 8 * width) - 1), copy=False
            )
            if column_planes
            else 0
        )
        for plane in reversed(column_planes):
            values <<= 8
            values |= plane
        column[:] = values
    return columns


def compress_counts(*columns: np.ndarray) -> bytes:
    """Compress columns in which most rows are identical. That row is stored once, and a bitmap marks the exceptions."""
    samples = (np.sort(column[:_MODE_SAMPLE_ROWS]) for column in columns)
    common_row = [sample[len(sample) // 2 :][:1] for sample in samples]
    is_exception = np.logical_or.reduce(
        [column != value for column, value in zip(columns, common_row, strict=True)]
    )
    bitmap = compress(np.packbits(is_exception))
    exception_indices = np.flatnonzero(is_exception)
    rows = compress(
        *(
            np.append(value, column[exception_indices])
            for column, value in zip(columns, common_row, strict=True)
        )
    )
    return (
        len(is_exception).to_bytes(6, "little")
        + len(bitmap).to_bytes(6, "little")
        + bitmap
        + rows
    )


def decompress_counts(data: bytes) -> np.ndarray:
    """Decode ``compress_counts`` output into a matrix with one row per input column."""
    length = int.from_bytes(data[:6], "little")
    rows_offset = 12 + int.from_bytes(data[6:12], "little")
    is_exception = np.unpackbits(
        decompress(data[12:rows_offset], np.uint8)[0], count=length
    ).view(bool)
    rows = decompress(data[rows_offset:])
    exception_indices = np.flatnonzero(is_exception)
    columns = np.repeat(rows[:, :1], length, axis=1)
    for column, values in zip(columns, rows, strict=True):
        column[exception_indices] = values[1:]
    return columns


def compress_by_magnitude(*columns: np.ndarray) -> bytes:
    """Like ``compress_counts``, for long columns that scale with the first one. Rows are bucketed by its magnitude."""
    exponents = np.frexp(columns[0].astype(np.float32))[1].astype(np.uint8)
    order = np.argsort(exponents, kind="stable")
    bucket_ends = np.cumsum(np.bincount(exponents, minlength=1))
    buckets = (
        compress_counts(*(column[indices] for column in columns))
        for indices in np.split(order, bucket_ends[:-1])
    )
    return b"".join(
        len(part).to_bytes(6, "little") + part
        for part in (compress(exponents), *buckets)
    )


def decompress_by_magnitude(data: bytes) -> np.ndarray:
    """Decode ``compress_by_magnitude`` output into a matrix with one row per input column."""
    offsets = [0]
    while offsets[-1] < len(data):
        offsets.append(
            offsets[-1]
            + 6
            + int.from_bytes(data[offsets[-1] : offsets[-1] + 6], "little")
        )
    exponents, *buckets = (data[start + 6 : stop] for start, stop in pairwise(offsets))
    order = np.argsort(decompress(exponents, np.uint8)[0], kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return np.concatenate(
        [decompress_counts(bucket) for bucket in buckets], axis=1
    ).take(inverse_order, axis=1)


def compress_sorted_hashes(hashes: np.ndarray) -> bytes:
    """Compress one or more sorted unsigned hashes. High halves are delta-encoded; random low halves are stored raw."""
    high_bits = (hashes >> 32).astype(np.uint32)
    header = len(hashes).to_bytes(6, "little") + int(high_bits[0]).to_bytes(4, "little")
    return header + hashes.astype("<u4").tobytes() + compress(np.diff(high_bits))


def decompress_sorted_hashes(data: bytes) -> np.ndarray:
    """Decode ``compress_sorted_hashes`` output into the original hashes."""
    length = int.from_bytes(data[:6], "little")
    deltas = np.concatenate(
        [
            np.frombuffer(data, "<u4", 1, 6),
            decompress(data[10 + 4 * length :], np.uint64)[0],
        ]
    )
    return np.cumsum(deltas) << 32 | np.frombuffer(data, "<u4", length, 10)


def stable_sort(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unsigned hashes in ascending order, with their original indices. Equal hashes keep their input order.

    Sorting values is much faster than an argsort, so each hash's low bits are replaced with its index. A second
    sort is only needed when hashes differ in those low bits alone.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits
    packed <<= index_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    indices = packed.view(np.int64)
    sorted_hashes = hashes.take(indices)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        corrected_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes.take(corrected_order), indices.take(corrected_order)
    return sorted_hashes, indices


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return only the sort indices from ``stable_sort``."""
    return stable_sort(hashes)[1]
