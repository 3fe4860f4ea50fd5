"""Tests for n-gram language model scoring, checked against a pure Python reference."""

from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from jsonquay.llm.language_model import fit_mixture_weights, score_corpus
from jsonquay.llm.queries import language_scores
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_test_df,
    lowercase_ascii,
    generate_text,
    read_sample_texts,
    words_of,
)


def trigrams(text):
    tokens = [" start", " start", *words_of(lowercase_ascii(text)), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts):
    ngrams = [
        trigram[start:]
        for text in texts
        for trigram in trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def iter_token_estimates(
    text, counts, vocabulary_size, held_out_counts=(Counter(), Counter())
):
    for trigram in trigrams(text):
        bucket, estimates = 0, [1 / (vocabulary_size + 1)]
        for context_length in range(3):
            ngram = trigram[2 - context_length :]
            context_count = counts[1][ngram[:-1]] - held_out_counts[1][ngram[:-1]]
            estimates.append(
                (counts[0][ngram] - held_out_counts[0][ngram]) / max(context_count, 1)
            )
            bucket = (
                64 * context_length + context_count.bit_length() - 1
                if context_count
                else bucket
            )
        yield bucket, estimates


def test_expectation_maximisation_recovers_a_known_mixture():
    estimates = np.array([[0.25, 0.25, 0.25, 0.25], [0.7, 0.2, 0.1, 0.0]])
    weights = fit_mixture_weights(
        np.full(4, 5), 1e6 * (np.array([0.3, 0.7]) @ estimates), estimates
    )
    assert weights[:, 5] == pytest.approx([0.3, 0.7], abs=1e-3)
    assert (weights[:, 6] == weights[:, 5]).all()


def test_weights_and_scores_match_reference_across_chunks(spark):
    rows = [
        (n, generate_text(n % 170, 300, 40) + " the same" * 99, "a") for n in range(200)
    ]
    rows += EDGE_CASE_DOCUMENTS
    scored = score_corpus(
        create_test_df(spark, rows), F.expr("doc_id % 7 != 4"), chunk_tokens=20_000
    )
    train_texts = [
        text for doc_id, text, _ in rows if doc_id is not None and doc_id % 7 != 4
    ]
    counts = count_ngrams(train_texts)
    vocabulary_size = sum(len(ngram) == 1 for ngram in counts[0])
    assert (scored.train_tokens, scored.vocabulary_size) == (
        counts[1][()],
        vocabulary_size,
    )

    leave_one_out = [
        e
        for text in train_texts
        for e in iter_token_estimates(
            text, counts, vocabulary_size, count_ngrams([text])
        )
    ]
    buckets, estimates = (np.array(column) for column in zip(*leave_one_out))
    reference_weights = fit_mixture_weights(buckets, np.ones(len(buckets)), estimates.T)
    actual_log_likelihood, expected_log_likelihood = (
        np.log((weights.T[buckets] * estimates).sum(1)).mean()
        for weights in (scored.weights, reference_weights)
    )
    assert actual_log_likelihood == pytest.approx(expected_log_likelihood, rel=0.002)
    assert scored.weights.sum(axis=0) == pytest.approx(1)

    expected = [
        sum(
            log10(scored.weights[:, bucket] @ probs)
            for bucket, probs in iter_token_estimates(text, counts, vocabulary_size)
        )
        for _, text, _ in rows
    ]
    assert sorted(row.score for row in scored.scores.collect()) == pytest.approx(
        sorted(expected)
    )


def test_scoring_avoids_shuffle_and_preserves_edge_case_and_duplicate_rows(spark):
    tables_before = spark.catalog.listTables()
    scores_df = score_corpus(
        create_test_df(spark, EDGE_CASE_DOCUMENTS), F.lit(True), chunk_tokens=20_000
    ).scores
    actual = Counter((row.doc_id, row.n_known) for row in scores_df.collect())
    assert actual == Counter(
        (doc_id, len(trigrams(text))) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert "Exchange" not in get_physical_plan(scores_df)
    assert spark.catalog.listTables() == tables_before


def test_sample_counts_match_reference_and_model_beats_unigram_baseline(
    spark, sample_dir
):
    texts = dict(read_sample_texts(sample_dir))
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        trigram[2]
        for doc_id in texts.keys() - held_out_ids
        for trigram in trigrams(texts[doc_id])
    )
    rows = language_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    total = counts.total()
    for row in rows:
        token_counts = [counts[trigram[2]] for trigram in trigrams(texts[row.doc_id])]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        expected_base_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        assert row.base_score == pytest.approx(expected_base_score)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS[:5]])
def test_empty_training_set_produces_zero_scores(spark, rows):
    scores = score_corpus(
        create_test_df(spark, rows), F.lit(False), order=2
    ).scores.collect()
    assert [(row.n_known, row.base_score, row.score) for row in scores] == [
        (0, 0, 0)
    ] * len(rows)
