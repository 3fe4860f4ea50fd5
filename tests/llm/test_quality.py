"""Tests for the document quality model."""

import numpy as np
import pyarrow as pa
import pytest

from jsonquay.llm.quality import (
    STATISTIC_NAMES,
    fit_isotonic,
    text_statistics,
    train_quality,
)
from jsonquay.llm.queries import quality_scores
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_test_df, held_out_accuracy

LABELS_SCHEMA = "doc_id bigint, label int"


def test_computes_statistics_for_short_and_null_text(spark):
    rows = [(1, "a a A b.\n\na a A b.\n#1", None), (2, None, None)]
    text_stats, null_stats = (
        row[0]
        for row in create_test_df(spark, rows).select(text_statistics()).collect()
    )
    expected = {
        "log_words": np.log(10),
        "log_word_length": np.log(12 / 9),
        "short_words": 1,
        "repeated_words": 6 / 9,
        "repeated_triples": 2 / 9,
        "doubled_words": 4 / 9,
        "commonest_word": 6 / 9,
        "log_line_length": np.log(3),
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
        "finished_words": 2 / 9,
        "symbols": 1 / 12,
        "digits": 1 / 12,
        "capitals": 2 / 12,
    }
    assert dict(zip(STATISTIC_NAMES, text_stats)) == pytest.approx(expected)
    assert not any(null_stats)


def test_isotonic_regression_matches_min_max_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, 25)
    totals = rng.binomial(counts, np.linspace(0.1, 0.9, 25))

    def pooled_mean(start, end):
        return totals[start:end].sum() / counts[start:end].sum()

    expected = [
        max(
            min(pooled_mean(start, end) for end in range(i + 1, 26))
            for start in range(i + 1)
        )
        for i in range(25)
    ]
    assert fit_isotonic(totals, counts) == pytest.approx(expected)


def test_aggregated_normal_equations_match_ridge_fit_on_nonlinear_boundary(spark):
    points = np.zeros((900, len(STATISTIC_NAMES)))
    points[:, :2] = np.random.default_rng(0).normal(size=(900, 2))
    labels = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    stats_df = create_test_df(
        spark, enumerate(points.tolist()), "doc_id bigint, statistics array<double>"
    )
    model = train_quality(
        stats_df, create_test_df(spark, enumerate(labels[:600].tolist()), LABELS_SCHEMA)
    )
    features = model.features.of(pa.array(points[:600].tolist()))
    expected_weights = np.linalg.solve(
        features.T @ features + 0.03 * np.eye(257), features.T @ labels[:600]
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    scores = (
        stats_df.filter("doc_id >= 600")
        .select("doc_id", model.score("statistics"))
        .collect()
    )
    assert np.mean([(score - labels[doc_id]) ** 2 for doc_id, score in scores]) < 0.04


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    scores = quality_scores(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    assert held_out_accuracy(scores, sample_dir, "quality") >= 0.95


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [
        (
            EDGE_CASE_DOCUMENTS,
            [(901, 1), (907, 1), (909, 1), (909, 1), (902, None), (None, 0)],
            1.0,
        ),
        (EDGE_CASE_DOCUMENTS, [], 0.5),
        ([], [(1, 1)], None),
    ],
)
def test_scores_edge_cases_with_single_class_or_no_labels(spark, rows, labels, score):
    stats_df = create_test_df(spark, rows).withColumn("statistics", text_statistics())
    model = train_quality(stats_df, create_test_df(spark, labels, LABELS_SCHEMA))
    scores = [row[0] for row in stats_df.select(model.score("statistics")).collect()]
    assert scores == [score] * len(rows)
