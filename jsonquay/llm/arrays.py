"""NumPy helpers for hashing and for ragged arrays, stored as flat values plus list lengths."""

from collections.abc import Iterator

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64, copy=False) + 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by the window's start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for shift in range(1, width):
        windows *= 0xD1342543DE82EF95
        windows += hashes[shift : shift + num_windows]
    return mix64(windows)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    list_offsets = offsets(counts)
    return np.repeat(starts - list_offsets[:-1], counts) + np.arange(list_offsets[-1])


def reduce_lists(ufunc: np.ufunc, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Reduce each list with ``ufunc``. Empty lists yield zero, and booleans are cast to int64."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    results = np.zeros((len(counts), *values.shape[1:]), dtype)
    non_empty = counts > 0
    results[non_empty] = ufunc.reduceat(
        values, offsets(counts)[:-1][non_empty], dtype=dtype
    )
    return results


def sum_lists(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sum of each list."""
    return reduce_lists(np.add, values, counts)


def lag_lists(
    values: np.ndarray, counts: np.ndarray, lag: int, fill_value: int = 0
) -> np.ndarray:
    """Shift each list by ``lag``, padding with ``fill_value``. A negative lag acts as a lead."""
    shifted = np.roll(values, lag)
    padding = np.minimum(counts, abs(lag))
    bounds = offsets(counts)
    shifted[
        concat_ranges(bounds[:-1] if lag > 0 else bounds[1:] - padding, padding)
    ] = fill_value
    return shifted


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def sort_lists(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sort each list in place and return a mask of each value's first occurrence in its list."""
    list_offsets = offsets(counts)
    for start, end in zip(list_offsets[:-1].tolist(), list_offsets[1:].tolist()):
        values[start:end].sort()
    is_first = is_run_start(values)
    is_first[list_offsets[:-1][counts > 0]] = True
    return is_first


def factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them."""
    # sort is much faster than argsort, so pack the index into the low bits of each hash.
    # The result is nearly sorted, which makes the fallback argsort cheap.
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    packed.sort()
    order = (packed & ((1 << index_bits) - 1)).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = np.argsort(sorted_hashes, kind="stable")
        order = order[exact_order]
        sorted_hashes = sorted_hashes[exact_order]
    is_first = is_run_start(sorted_hashes)
    codes = np.empty(len(hashes), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], codes


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. Oversized elements get their own."""
    bounds = offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end
