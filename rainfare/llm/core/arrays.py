"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd constants with well-mixed bits, from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, one to one."""
    values ^= values >> 32
    values *= _MIX_MULTIPLIER
    values ^= values >> 29
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every run of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:-1])
    bounds = np.flatnonzero(changes)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order. For large integers, sorting is far faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[find_runs(ordered)[0]]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The stable sorting order of non-negative integers, found by a plain sort where the index fits beside the key."""
    top = int(keys.max(initial=0))
    index_bits = len(keys).bit_length()
    if top < 1 << 16:
        return np.argsort(keys.astype(np.min_scalar_type(top)), kind="stable")
    if top.bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A small code for every value, and the value of every code."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def segment_sum_rows(
    table: np.ndarray, rows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The product of a sparse 0/1 matrix and ``table``: for each run of ``rows``, the sum of those table rows."""
    sums = np.zeros((len(lengths), table.shape[1]), table.dtype)
    starts = lengths_to_offsets(lengths)
    by_length = stable_argsort(lengths)
    at_once = max(1, 2**18 // max(1, table.shape[1]))
    for first, count in zip(*find_runs(lengths[by_length])):
        length = lengths[by_length[first]]
        step = max(1, at_once // max(1, length))
        for low in range(first, first + count, step):
            chosen = by_length[low : min(low + step, first + count)]
            for done in range(0, length, at_once):
                places = (
                    starts[chosen]
                    + np.arange(done, min(done + at_once, length))[:, None]
                )
                sums[chosen] += table.take(rows[places], axis=0).sum(axis=0)
    return sums


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Unite the sets of the paired items. An item's label is the index of the first item of its set."""
    while (apart := labels[left] != labels[right]).any():
        left = labels[left[apart]]
        right = labels[right[apart]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The contents of a string or binary column as one array, and the offsets of its rows. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``unpack``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_row_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Divide rows with these offsets into stretches of about ``size``. A longer row is never cut."""
    for start, count in zip(*find_runs(offsets[:-1] // size)):
        yield slice(start, start + count)


def release_memory() -> None:
    """Hand freed memory back to the system. A Python process outlives its task and would otherwise keep its peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
