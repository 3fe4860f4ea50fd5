"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from jsonquay.llm import sketching
from jsonquay.llm.arrays import mix64
from jsonquay.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from jsonquay.llm.queries import duplicate_groups
from tests.helpers import row_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_test_df,
    lowercase_ascii,
    generate_text,
    read_sample_texts,
    words_of,
)


def brute_force_near_duplicates(rows, shingle_size, threshold_percent):
    documents = sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    )
    shingle_counts, groups, inverted_index = [], [], defaultdict(list)
    for doc_index, (_, text) in enumerate(documents):
        words = words_of(lowercase_ascii(text))
        shingles = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        overlaps = Counter(
            other_index
            for shingle in shingles
            for other_index in inverted_index[shingle]
        )
        matched_groups = {
            groups[other_index]
            for other_index, overlap in overlaps.items()
            if 100 * overlap
            >= threshold_percent
            * (len(shingles) + shingle_counts[other_index] - overlap)
        }
        merged_group = min(matched_groups, default=doc_index)
        groups = [
            merged_group if group in matched_groups else group for group in groups
        ] + [merged_group]
        shingle_counts.append(len(shingles))
        for shingle in shingles:
            inverted_index[shingle].append(doc_index)
    for doc_index, ((doc_id, _), shingle_count, group) in enumerate(
        zip(documents, shingle_counts, groups)
    ):
        yield doc_id, shingle_count, documents[group][0], group == doc_index


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "x", "x y", f"w{rng.random()}"]
        )
    return " ".join(words)


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_sketches_are_dense_and_estimate_jaccard_similarity(size):
    hashes = mix64(np.arange(200 * size)).reshape(200, size)
    counts = np.full(200, size * 9 // 10)
    left_sketches, right_sketches = (
        sketching.compute_sketches(subset.ravel(), counts, 128)
        for subset in (hashes[:, : counts[0]], hashes[:, -counts[0] :])
    )
    jaccard_estimates = (left_sketches == right_sketches).mean(axis=1)
    assert (left_sketches != sketching.EMPTY_BIN).all()
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert jaccard_estimates.std() < 1.2 * np.sqrt(0.8 * 0.2 / 128)


def test_single_element_fills_all_bins():
    sketches = sketching.compute_sketches(mix64(np.arange(1)), np.array([0, 1]), 128)
    assert (sketches != sketching.EMPTY_BIN).sum(axis=1).tolist() == [0, 128]


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_near_duplicates(read_sample_texts(sample_dir), 3, 85)
    assert row_multiset(duplicate_groups(spark, sample_dir)) == row_multiset(expected)


def test_borderline_clusters_chains_and_shared_passages_match_brute_force(spark):
    rng = Random(0)
    texts = [
        apply_random_edits(generate_text(1, 70), rng, rng.randint(1, 3))
        for _ in range(300)
    ]
    texts += [
        f"{generate_text(2, 80)} {generate_text(100 + n, rng.randint(5, 40))}"
        for n in range(200)
    ]
    texts += [generate_text(3, 50).upper()] * 250 + [generate_text(4, 100)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    texts += ["a b c d e f g h", "a b c d e f g h i", "a b", "a  b", "a b c"]
    rng.shuffle(texts)
    rows = [(n, text, "a") for n, text in enumerate(texts)] + EDGE_CASE_DOCUMENTS
    groups_df = near_duplicate_groups(
        create_test_df(spark, rows), Similarity(tile_rows=32)
    )
    assert row_multiset(groups_df) == row_multiset(
        brute_force_near_duplicates(rows, 5, 80)
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    duplicate_rows = [
        (950, generate_text(907, 89_000), "z"),
        (None, generate_text(909, 40), "z"),
        (905, "one", None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_test_df(spark, EDGE_CASE_DOCUMENTS + duplicate_rows)
    )
    assert row_multiset(deduplicated_df) == row_multiset(
        create_test_df(spark, set(EDGE_CASE_DOCUMENTS) - set(duplicate_rows))
    )


def test_empty_input_returns_no_groups(spark):
    assert not near_duplicate_groups(create_test_df(spark, [])).collect()
