"""Word shingling, fast similarity sketches, LSH banding and batched exact Jaccard comparison."""

from math import ceil, log

import numpy as np
import pyarrow as pa

from jsonquay.llm import arrays
from jsonquay.llm.words import encode_utf8, split_words

EMPTY_BIN = np.iinfo(np.uint64).max

_COLUMNS_PER_BATCH = 2048


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct ``width``-word shingles, and the count per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text with no words yields none.
    """
    words = split_words(encode_utf8(texts))
    counts = words.counts
    starts = arrays.offsets(np.maximum(counts, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], counts)] = words.hashes()
    window_counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    shingles = arrays.window_hashes(padded, width)[
        arrays.concat_ranges(starts[:-1], window_counts)
    ]
    is_distinct = arrays.sort_lists(shingles, window_counts)
    return shingles[is_distinct], arrays.sum_lists(is_distinct, window_counts)


def compute_sketches(
    elements: np.ndarray, counts: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute the fast similarity sketch of Dahlgaard, Knudsen and Thorup (2017), one row per set.

    Each round hashes every element into a bin, which keeps the minimum value from its earliest
    round. A set is done once all its bins are filled. Rounds ``num_bins`` to ``2 * num_bins`` each
    target one fixed bin, so none stays empty. Two sketches match in a bin with probability equal
    to the sets' Jaccard similarity, and the number of matches satisfies Chernoff bounds.
    """
    bins = np.full((len(counts), num_bins), EMPTY_BIN)
    starts = arrays.offsets(counts)
    round_bits = (2 * num_bins).bit_length()
    active_sets = np.flatnonzero(counts)
    rounds_done = 0
    while len(active_sets):
        # Batch the rounds: only small sets need many, and extra rounds do not change the result.
        rounds = np.arange(
            rounds_done,
            min(rounds_done + 1 + rounds_done // 3, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        active_elements = elements[
            arrays.concat_ranges(starts[active_sets], counts[active_sets])
        ]
        hashes = arrays.mix64(active_elements + arrays.mix64(rounds))
        target_bins = (hashes & 0xFFFFFFFF) * num_bins >> 32
        has_fixed_bin = rounds[:, 0] >= num_bins
        target_bins[has_fixed_bin] = rounds[has_fixed_bin] - num_bins
        flat_indices = np.repeat(
            active_sets * num_bins, counts[active_sets]
        ) + target_bins.view(np.int64)
        values = rounds << 64 - round_bits | hashes >> round_bits
        np.minimum.at(bins.ravel(), flat_indices.ravel(), values.ravel())
        active_sets = active_sets[bins[active_sets].max(axis=1) == EMPTY_BIN]
        rounds_done = rounds_done + len(rounds)
    return bins


def bands_needed(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the LSH band count that limits false negatives at ``similarity`` to ``miss_rate``."""
    if similarity >= 1:
        return 1
    return ceil(log(miss_rate) / log(1 - similarity**rows_per_band))


def band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash every ``rows_per_band`` bins of each sketch into one LSH band key."""
    keys = np.arange(sketches.shape[1] // rows_per_band, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = arrays.mix64(keys + sketches[:, row::rows_per_band])
    return keys.view(np.int64)


def link_similar_groups(
    elements: np.ndarray,
    counts: np.ndarray,
    groups: np.ndarray,
    split: int,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Link ``groups`` that contain sets with at least ``threshold_pct`` percent Jaccard similarity.

    Returns a forest as parallel arrays of non-root groups and their roots. Sets before index
    ``split`` are compared with the remaining sets, or with each other if none remain. Intersection
    sizes are exact, computed by multiplying the sets' incidence matrices.
    """
    group_ids, group_codes = np.unique(groups, return_inverse=True)
    left = slice(split)
    right = slice(split if split < len(counts) else 0, None)
    distinct_elements, columns = arrays.factorize(elements)
    rows = arrays.parent_indices(counts)
    # Only elements shared by at least two groups can contribute to a link.
    element_group = np.empty(len(distinct_elements), np.int64)
    element_group[columns] = group_codes[rows]
    is_shared = np.zeros(len(distinct_elements), bool)
    is_shared[columns[element_group[columns] != group_codes[rows]]] = True
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]

    intersections = np.zeros((split, len(counts[right])), np.int64)
    for start in range(0, num_columns := is_shared.sum(), _COLUMNS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (len(counts), min(_COLUMNS_PER_BATCH, num_columns - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    src, dst = np.nonzero(
        (100 + threshold_pct) * intersections
        >= threshold_pct * (counts[left, None] + counts[right])
    )
    roots = label_components(
        len(group_ids), group_codes[left][src], group_codes[right][dst]
    )
    has_parent = roots != np.arange(len(group_ids))
    return group_ids[has_parent], group_ids[roots[has_parent]]


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component.

    ``src`` and ``dst`` hold the endpoints of the undirected edges.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
