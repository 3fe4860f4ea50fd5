"""Gap-weighted subsequence kernel between words and a fixed set of landmark words.

Two words are similar if they share three-character subsequences, contiguous or not. Each skipped
character decays an occurrence's weight, and word boundaries count as characters. This keeps
``idiot`` close to ``idxiot`` and ``iddiot``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from jsonquay.llm.arrays import offsets, is_run_start, parent_indices, concat_ranges

DECAY = 0.8
# Each occurrence's skip count is packed into two bits.
MAX_SKIPPED = 3

# Subsequences are hashed into 2 ** _SLOT_BITS slots.
_SLOT_BITS = 18


@dataclass(frozen=True)
class Landmarks:
    """Inverted index: ``bounds`` splits ``landmark`` and ``weight`` into per-slot posting lists."""

    words: tuple[str, ...]
    bounds: np.ndarray
    landmark: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str]) -> "Landmarks":
        landmark_ids, slots, weights = _subsequence_vectors(words)
        order = np.argsort(slots, kind="stable")
        bounds = offsets(np.bincount(slots, minlength=1 << _SLOT_BITS)).astype(np.int32)
        return cls(tuple(words), bounds, landmark_ids[order], weights[order])

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the normalised kernel in [0, 1], one row per word and one column per landmark."""
        word_ids, slots, weights = _subsequence_vectors(words)
        starts = self.bounds[slots]
        counts = self.bounds[slots + 1] - starts
        postings = concat_ranges(starts, counts)
        kernel = np.zeros((len(words), len(self.words)), np.float32)
        flat_indices = (
            np.repeat(word_ids * len(self.words), counts) + self.landmark[postings]
        )
        np.add.at(
            kernel.ravel(),
            flat_indices,
            np.repeat(weights, counts) * self.weight[postings],
        )
        return kernel


def _subsequence_vectors(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse subsequence vectors as (word index, slot, weight) arrays."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    text = f" {'  '.join(words)} " if len(words) else ""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word_ids = parent_indices(lengths).view(np.uint64) << _SLOT_BITS + 2
    occurrences = []
    for skipped in range(MAX_SKIPPED + 1):
        span = skipped + 2
        in_same_word = word_ids[:-span] == word_ids[span:]
        outer_chars = code_points[:-span] << 42 | code_points[span:]
        for middle in range(1, span):
            trigrams = outer_chars | code_points[middle : middle - span] << 21
            slots = trigrams * 0x9E3779B97F4A7C15 >> 64 - _SLOT_BITS
            occurrences.append((word_ids[span:] | slots << 2 | skipped)[in_same_word])
    packed = np.sort(np.concatenate(occurrences)).view(np.int64)
    is_entry_start = is_run_start(packed >> 2)
    decays = DECAY ** np.arange(MAX_SKIPPED + 1)
    weights = np.bincount(np.cumsum(is_entry_start) - 1, decays[packed & 3])
    entries = packed[is_entry_start] >> 2
    word_ids = entries >> _SLOT_BITS
    slots = entries & (1 << _SLOT_BITS) - 1
    norms = np.sqrt(np.bincount(word_ids, weights * weights))
    return word_ids, slots, (weights / norms[word_ids]).astype(np.float32)
