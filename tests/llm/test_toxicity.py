"""Tests for the toxicity model. Insults are injected into synthetic text as test data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from jsonquay.llm.corpus import Corpus, held_out
from jsonquay.llm.queries import toxicity_scores
from jsonquay.llm.string_kernel import DECAY, MAX_SKIPPED, Landmarks
from jsonquay.llm.toxicity import Scorer, drop_toxic, train_toxicity
from tests.helpers import row_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_test_df,
    held_out_accuracy,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ("idiot", "moron", "stupid", "worthless", "pathetic")


def generate_text_with_insults(seed, *insults):
    sentences = [
        f"{generate_text(seed * 9 + n, 5)} {word} {generate_text(seed + n, 3)}"
        for n, word in enumerate(insults)
    ]
    return ". ".join(
        [generate_text(seed, 12), *sentences, generate_text(seed + 5000, 9)]
    )


def compute_subsequence_weights(word):
    weights, padded = Counter(), f" {word} "
    for indices in combinations(range(len(padded)), 3):
        if (num_skipped := indices[-1] - indices[0] - 2) <= MAX_SKIPPED:
            weights["".join(padded[index] for index in indices)] += DECAY**num_skipped
    norm = np.linalg.norm(list(weights.values()))
    return Counter(
        {subsequence: weight / norm for subsequence, weight in weights.items()}
    )


@pytest.fixture(scope="module")
def model(spark):
    insults_by_doc = [
        INSULTS[n % 5 : n % 5 + 2] if n % 3 == 0 else () for n in range(450)
    ]
    documents = [
        (n, generate_text_with_insults(n, *insults), "a")
        for n, insults in enumerate(insults_by_doc)
    ]
    labels = [(n, int(bool(insults))) for n, insults in enumerate(insults_by_doc)]
    labels += [(901, 0), (906, None), (909, 0), (909, 0), (None, 1), (5555, 1)]
    return train_toxicity(
        create_test_df(spark, documents + EDGE_CASE_DOCUMENTS),
        create_test_df(spark, labels, LABELS_SCHEMA),
    )


def test_kernel_sums_over_common_gapped_subsequences():
    words = ["idiot", "idxiot", "banana", "aaaaaa", "é😀é", "a", ""]
    feature_vectors = [compute_subsequence_weights(word) for word in words]
    expected = [
        [sum(a[key] * b[key] for key in a) for b in feature_vectors]
        for a in feature_vectors
    ]
    assert Landmarks.of(words).similarities(words) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    scores = toxicity_scores(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert held_out_accuracy(scores, sample_dir, "toxic") >= 0.95
    assert (
        Corpus(spark, sample_dir)
        .training_labels("toxic")
        .filter(held_out("toxic"))
        .isEmpty()
    )


@pytest.mark.parametrize(
    "insults",
    [
        ("IDIOT!", "Moron"),
        ("i.d.i.o.t", "m*o*r*o*n"),
        ("s t u p i d", "i d i o t"),
        ("id\u200biot", "mo·ron"),
        ("stuupid", "worthxless"),
        ("idxiot", "pathqetic"),
    ],
)
def test_detects_obfuscated_insults(model, insults):
    texts = [generate_text_with_insults(seed, *insults) for seed in range(1000, 1020)]
    assert min(Scorer(model)(pa.array(texts)).to_pylist()) >= 0.5


def test_no_false_positives_on_words_resembling_insults(model):
    texts = [
        generate_text_with_insults(seed, "idiom", "morning", "student", "worthy")
        for seed in range(1000, 1050)
    ]
    assert max(Scorer(model)(pa.array(texts)).to_pylist()) < 0.5


def test_keeps_edge_cases_and_drops_long_text_with_toxic_suffix(spark, model):
    toxic_row = (
        1,
        f"{generate_text(1, 100_000)}. {generate_text_with_insults(2, *INSULTS)}",
        "a",
    )
    filtered_df = drop_toxic(
        create_test_df(spark, [toxic_row, *EDGE_CASE_DOCUMENTS]), model
    )
    assert row_multiset(filtered_df) == row_multiset(
        create_test_df(spark, EDGE_CASE_DOCUMENTS)
    )
    assert drop_toxic(create_test_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(909, 0)], [(901, 1)]])
def test_degenerate_training_data_yields_constant_non_toxic_score(spark, labels):
    documents_df = create_test_df(spark, EDGE_CASE_DOCUMENTS)
    scores_df = documents_df.select(
        train_toxicity(
            documents_df, create_test_df(spark, labels, LABELS_SCHEMA)
        ).score()
    ).distinct()
    assert [score < 0.5 for score, in scores_df.collect()] == [True]
