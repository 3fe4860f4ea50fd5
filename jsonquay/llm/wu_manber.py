"""Wu-Manber multi-pattern matching over words instead of characters."""

from dataclasses import dataclass

import numpy as np

from jsonquay.llm.arrays import mix64, concat_ranges

# Words per search lane. Each lane has one cursor, and all cursors advance in one vectorized step.
_LANE_WORDS = 64
_MAX_SHIFT = 255


@dataclass(frozen=True)
class Matcher:
    """Wu-Manber lookup tables for patterns of ``width`` words.

    ``shifts`` holds the distance the search can skip after each block of words. Patterns are
    sorted by ``keys``, whose high bits are the bucket of the last block and whose low bits hash
    the preceding words, so binary search works even within a heavily loaded bucket.
    """

    width: int
    shifts: np.ndarray
    keys: np.ndarray
    patterns: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, starts: np.ndarray, width: int) -> "Matcher":
        """Build a matcher for the patterns that begin at ``starts`` in the word ``hashes``."""
        block_size = _block_size(width)
        bits = max(12, (8 * len(starts)).bit_length())
        shifts = np.full(1 << bits, min(width - block_size + 1, _MAX_SHIFT), np.uint8)
        ends = starts + width - 1
        for shift in range(min(width - block_size, _MAX_SHIFT), -1, -1):
            shifts[_suffix_hash(hashes, ends - shift, block_size) >> 64 - bits] = shift
        keys = _lookup_keys(hashes, ends, width, bits)
        order = np.argsort(keys)
        return cls(width, shifts, keys[order], order)

    def stops(self, hashes: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the word positions where a pattern may end and the number of words visited."""
        bits = len(self.shifts).bit_length() - 1
        cursors = np.arange(self.width - 1, len(hashes), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(hashes))
        candidate_ends, num_visited = [cursors[:0]], 0
        while len(cursors):
            shifts = self.shifts[
                _suffix_hash(hashes, cursors, _block_size(self.width)) >> 64 - bits
            ]
            candidate_ends.append(cursors[shifts == 0])
            num_visited += len(cursors)
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends), num_visited

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match.

        Hash collisions may add a few false positives.
        """
        ends = self.stops(hashes)[0]
        keys = _lookup_keys(hashes, ends, self.width, len(self.shifts).bit_length() - 1)
        first = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - first
        return (
            np.repeat(ends - self.width + 1, counts),
            self.patterns[concat_ranges(first, counts)],
        )


def _block_size(width: int) -> int:
    return min(2, width)


def _suffix_hash(hashes: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Hash the ``count`` words ending at each position in ``ends``."""
    result = np.zeros(len(ends), np.uint64)
    for offset in range(count):
        result = result * 0xD1342543DE82EF95 + hashes[ends - offset]
    return result


def _lookup_keys(
    hashes: np.ndarray, ends: np.ndarray, width: int, bits: int
) -> np.ndarray:
    block_size = _block_size(width)
    bucket = _suffix_hash(hashes, ends, block_size) >> 64 - bits
    return (
        bucket << 64 - bits
        | mix64(_suffix_hash(hashes, ends - block_size, width - block_size)) >> bits
    )
