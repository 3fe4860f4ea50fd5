"""Tests for mixing data sources according to target weights."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from jsonquay.llm.mixing import capped_targets, mix_sources, permute, shard_draws
from jsonquay.llm.queries import source_mix
from tests.helpers import row_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_test_df,
    generate_text,
    read_sample_texts,
    words_of,
)

ROWS = [
    (n, generate_text(n, 5 + 7 * n), "abc"[n % 3]) for n in range(60)
] + EDGE_CASE_DOCUMENTS


def test_excess_from_capped_sources_is_redistributed():
    targets = capped_targets(np.array([5.0, 2, 1, 0]), 100, np.array([10, 55, 300, 9]))
    assert targets.tolist() == [10, 55, 35, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_contains_each_index_once(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (100, 200)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 16 or permutations[0] != permutations[1]


def test_independently_computed_shard_draws_sum_to_quotas():
    quotas = np.array([5000, 2000, 1003, 0])
    cumulative_counts = np.zeros(4, int)
    first_source_counts = []
    for shard in range(81):
        offsets, counts = shard_draws(quotas, shard, 100, seed=1)
        assert (offsets == cumulative_counts).all() and counts.sum() == (
            100 if shard < 80 else 3
        )
        cumulative_counts += counts
        first_source_counts.append(counts[0])
    assert (cumulative_counts == quotas).all()
    assert np.std(first_source_counts[:80]) == pytest.approx(
        np.sqrt(100 * 5 / 8 * 3 / 8), rel=0.3
    )


def test_sample_source_totals_are_close_to_targets(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    word_counts = {
        doc_id: len(words_of(text)) for doc_id, text in read_sample_texts(sample_dir)
    }
    assert row_multiset((row.doc_id, row.size) for row in rows) == row_multiset(
        word_counts.items()
    )
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(target for *_, target in sources) == pytest.approx(
        sum(word_counts.values())
    )
    uncapped_ratios = [
        t / (5, 2, 1)[n % 3] for n, (_, size, t) in enumerate(sources) if t < 3 * size
    ]
    assert uncapped_ratios == pytest.approx([uncapped_ratios[0]] * len(uncapped_ratios))
    for source, size, target in sources:
        assert size == sum(row.size for row in rows if row.source == source)
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target) <= 64
        )


def test_blocks_cover_each_document_once_per_epoch(spark, tmp_path):
    docs_df = create_test_df(spark, ROWS)
    mixture = mix_sources(
        docs_df, [1], share=2, max_epochs=2, block_words=50, shard_blocks=900
    )
    mixture.write(str(tmp_path / "mix"))
    blocks = spark.read.parquet(str(tmp_path / "mix")).orderBy("block").collect()
    assert sorted(900 * row.shard + row.slot for row in blocks) == list(
        range(len(blocks))
    )
    word_streams = defaultdict(list)
    partial_block_counts = Counter()
    for row in blocks:
        assert len(words_of(row.text)) == row.n_words <= 50
        word_streams[row.source, row.epoch] += words_of(row.text)
        partial_block_counts[row.source, row.epoch] += row.n_words < 50
    assert max(partial_block_counts.values()) == 1 and len(word_streams) == 8
    for (source, _), word_stream in word_streams.items():
        tokenized_docs = [
            words_of(text) for _, text, doc_source in set(ROWS) if doc_source == source
        ]
        assert len(word_stream) == sum(map(len, tokenized_docs))
        assert all(" ".join(words) in " ".join(word_stream) for words in tokenized_docs)


def test_mixture_is_independent_of_partitioning(spark):
    weights = {"a": 1, "b": 1, None: 1}
    docs_df = create_test_df(spark, ROWS)
    usage = mix_sources(docs_df, weights, 0.1, block_words=16).usage().collect()
    assert row_multiset(
        mix_sources(docs_df.repartition(5), weights, 0.1, block_words=16).usage()
    ) == row_multiset(usage)
    assert len(usage) == len(set(ROWS))
    assert not any(row.taken for row in usage if row.source == "c" or not row.size)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_no_blocks(spark, rows):
    mixture = mix_sources(create_test_df(spark, rows), [1])
    assert row_multiset(mixture.usage()) == row_multiset(
        [(1, 0, 0, 0.0, 0, None)] * len(rows)
    )
    assert not mixture.blocks().collect()
