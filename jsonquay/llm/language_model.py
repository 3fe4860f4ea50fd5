"""Score texts with an n-gram language model smoothed by deleted interpolation.

A token's probability interpolates the maximum-likelihood estimates of every order with a uniform
distribution. The mixture weights depend on the frequency of the token's context. They are fitted
by expectation maximisation (EM) on leave-one-out counts: each training document is predicted with
its own counts subtracted.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonquay.llm import arrays
from jsonquay.llm.tallies import CHUNK_TOKENS, Chunk, pack_corpus
from jsonquay.llm.tasks import as_text, eager_shuffle_cleanup
from jsonquay.llm.words import encode_utf8, split_words

_START, _END = arrays.mix64(np.arange(2))

# Contexts are bucketed by their length and the log2 of their count.
_FREQUENCY_BUCKETS = 64
_EM_STEPS = 100


@dataclass(frozen=True)
class ScoredCorpus:
    """Per-document ``scores`` and per-bucket mixture ``weights``, uniform component first."""

    scores: DataFrame
    weights: np.ndarray
    train_tokens: int
    vocabulary_size: int


@dataclass(frozen=True)
class _CorpusStats:
    documents: int
    tokens: int
    vocabulary: int


def score_corpus(
    docs_df: DataFrame,
    is_train: Column,
    order: int = 3,
    chunk_tokens: int = CHUNK_TOKENS,
) -> ScoredCorpus:
    """Train on the documents where ``is_train`` is true, then score every document.

    Tokens are words, with A-Z lowercased, plus an end-of-sequence (EOS) token. Each output row has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10
    probabilities: the model's ``score`` and the ``base_score`` of an add-one unigram model.

    NULL and empty texts contain only the EOS token. Duplicate rows are counted and scored each
    time, and a NULL ``is_train`` is treated as false. Without training data, every score is 0.
    """
    input_df = docs_df.select(
        "doc_id",
        F.coalesce(is_train, F.lit(False)).alias("train"),
        as_text("text").alias("text"),
    )
    with eager_shuffle_cleanup(docs_df.sparkSession):
        corpus = pack_corpus(input_df, "text", _tokenize, chunk_tokens, bucketed=True)
        ngram_counts = [
            corpus.tally(partial(_ngram_hashes, n), "train")
            for n in range(1, order + 1)
        ]
        num_train_docs = (
            corpus.chunks.selectExpr("inline(documents)").filter("train").count()
        )
        sizes = _CorpusStats(
            num_train_docs, ngram_counts[0].total, ngram_counts[0].distinct
        )
        sum_fields = ", ".join(f"sum{n} double" for n in range(order + 1))
        events_df = corpus.with_totals(
            ngram_counts,
            partial(_leave_one_out_events, sizes),
            f"cell long, bucket long, n long, {sum_fields}",
        )
        cells = (
            events_df.groupBy("cell", "bucket")
            .sum(*events_df.columns[2:])
            .toArrow()
            .sort_by("cell")
        )
    buckets, counts, *estimate_sums = (
        column.to_numpy() for column in cells.columns[1:]
    )
    weights = fit_mixture_weights(buckets, counts, np.array(estimate_sums) / counts)
    scores_df = corpus.with_totals(
        ngram_counts,
        partial(_score_chunk, sizes, weights),
        f"doc_id {input_df.schema['doc_id'].dataType.simpleString()}, held_out boolean,"
        " n_tokens long, n_known long, base_score double, score double",
    )
    return ScoredCorpus(scores_df, weights, sizes.tokens, sizes.vocabulary)


def fit_mixture_weights(
    buckets: np.ndarray, counts: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Fit weights, indexed by ``[order, bucket]``, that maximise held-out likelihood using EM.

    Each event has a frequency in ``counts`` and a column in ``estimates``. Orders with an unseen
    context get zero weight, and all others get a positive weight. Buckets without events are
    forward-filled from the nearest lower bucket with the same context length.
    """
    orders = np.arange(len(estimates))[:, None]
    bucket_ids = np.arange((len(estimates) - 1) * _FREQUENCY_BUCKETS)
    prior = (orders <= bucket_ids // _FREQUENCY_BUCKETS + 1) / (
        bucket_ids // _FREQUENCY_BUCKETS + 2
    )
    weights = prior
    for _ in range(_EM_STEPS):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= counts / responsibilities.sum(axis=0)
        expected = prior + [
            np.bincount(buckets, row, len(bucket_ids)) for row in responsibilities
        ]
        weights = expected / expected.sum(axis=0)
    has_weights = np.isin(bucket_ids, buckets) | (bucket_ids % _FREQUENCY_BUCKETS == 0)
    return weights[:, np.maximum.accumulate(bucket_ids * has_weights)]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(encode_utf8(texts))
    counts = words.counts
    return np.insert(words.hashes(), np.cumsum(counts), _END), counts + 1


def _ngram_hashes(order: int, chunk: Chunk) -> np.ndarray:
    """Return the hash of the n-gram ending at each token."""
    hashes = chunk.tokens
    for lag in range(1, order):
        hashes = arrays.mix64(hashes) + arrays.lag_lists(
            chunk.tokens, chunk.counts, lag, _START
        )
    return hashes


def _estimate_probabilities(
    chunk: Chunk,
    totals: list[np.ndarray],
    token_totals: np.ndarray,
    num_docs: int,
    vocab_size: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under each order, starting with uniform.

    A token's context is the n-gram ending at the previous token, or the start of the document.
    """
    context_counts = [
        token_totals,
        *(
            arrays.lag_lists(counts, chunk.counts, 1, num_docs)
            for counts in totals[:-1]
        ),
    ]
    buckets = np.zeros(len(token_totals), np.int32)
    estimates = [np.full(len(token_totals), 1 / (vocab_size + 1))]
    for length, (total, context_count) in enumerate(zip(totals, context_counts)):
        denominator = np.maximum(context_count, 1.0)
        buckets = np.where(
            context_count > 0, length * _FREQUENCY_BUCKETS + _log2(denominator), buckets
        )
        estimates.append(total / denominator)
    return buckets, estimates


def _log2(values: np.ndarray) -> np.ndarray:
    """Compute floor(log2) by extracting the exponent bits of float64 values."""
    return (values.view(np.int64) >> 52) - 1023


def _leave_one_out_events(
    sizes: _CorpusStats, chunk: Chunk, totals: list[np.ndarray]
) -> pa.Table:
    """Compute leave-one-document-out estimates for training tokens and aggregate them into cells.

    A cell groups the events in one bucket whose estimates agree within a factor of two, so the
    number of cells grows only logarithmically with corpus size.
    """
    doc_salt = np.repeat(arrays.mix64(np.arange(len(chunk.counts))), chunk.counts)
    is_train = np.repeat(chunk.column("train"), chunk.counts)
    for order, total in enumerate(totals, 1):
        codes = arrays.factorize(_ngram_hashes(order, chunk) + doc_salt)[1]
        total -= np.bincount(codes)[codes] * is_train
    token_totals = np.repeat(sizes.tokens - chunk.counts, chunk.counts)
    buckets, estimates = _estimate_probabilities(
        chunk, totals, token_totals, sizes.documents - 1, sizes.vocabulary
    )
    cell_keys = buckets
    for estimate in estimates[1:]:
        cell_keys = arrays.mix64(cell_keys).view(np.int64) + _log2(estimate)
    cells, codes = arrays.factorize(arrays.mix64(cell_keys[is_train]))
    cell_buckets = np.empty(len(cells), np.int64)
    cell_buckets[codes] = buckets[is_train]
    columns = {
        "cell": cells.view(np.int64),
        "bucket": cell_buckets,
        "n": np.bincount(codes),
    }
    for order, estimate in enumerate(estimates):
        columns[f"sum{order}"] = np.bincount(codes, estimate[is_train]).astype(float)
    return pa.table(columns)


def _score_chunk(
    sizes: _CorpusStats, weights: np.ndarray, chunk: Chunk, totals: list[np.ndarray]
) -> pa.Table:
    token_totals = np.full(len(chunk.tokens), sizes.tokens)
    buckets, estimates = _estimate_probabilities(
        chunk, totals, token_totals, sizes.documents, sizes.vocabulary
    )
    probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
    )
    base_probs = (totals[0] + 1) / (sizes.tokens + sizes.vocabulary + 1)
    return pa.table(
        {
            "doc_id": chunk.documents.field("doc_id"),
            "held_out": ~chunk.column("train"),
            "n_tokens": chunk.counts,
            "n_known": arrays.sum_lists(totals[0] > 0, chunk.counts),
            "base_score": arrays.sum_lists(np.log10(base_probs), chunk.counts),
            "score": arrays.sum_lists(
                np.log10(probs if sizes.tokens else base_probs), chunk.counts
            ).round(6),
        }
    )
