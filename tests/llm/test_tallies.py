"""Tests for counting key frequencies in a packed corpus."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from jsonquay.llm.arrays import mix64, sum_lists
from jsonquay.llm.tallies import pack_corpus, decode_token_lists
from jsonquay.session import create_local_dataframe


@pytest.mark.parametrize("bucketed", [False, True])
def test_counts_join_back_to_tokens_across_integer_widths(spark, bucketed):
    frequencies = [1, 254, 255, 256, 65_534, 65_535, 200_000] + [2] * 1000
    keys = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(frequencies)), frequencies)
    )
    keys_by_doc = [*np.array_split(keys, 20), keys[:0]]
    rows = [
        (doc_id, mix64(doc_keys).tobytes())
        for doc_id, doc_keys in enumerate(keys_by_doc)
    ]
    documents_df = create_local_dataframe(spark, rows, "id bigint, keys binary")
    corpus = pack_corpus(documents_df, "keys", decode_token_lists, 30_000, bucketed)
    key_counts = corpus.tally(lambda chunk: chunk.tokens)

    def sum_counts_per_document(chunk, totals):
        return pa.table(
            {"id": chunk.column("id"), "sum": sum_lists(totals[0], chunk.counts)}
        )

    actual = corpus.with_totals(
        [key_counts], sum_counts_per_document, "id bigint, sum bigint"
    ).collect()
    assert dict(actual) == {
        doc_id: np.array(frequencies)[doc_keys].sum()
        for doc_id, doc_keys in enumerate(keys_by_doc)
    }
    assert (key_counts.distinct, key_counts.total) == (len(frequencies), len(keys))
    rows_per_range = Counter(row.key_range for row in key_counts.answers.collect())
    assert max(rows_per_range.values()) <= corpus.chunks.count() < 10


def test_bucket_count_scales_with_input_in_single_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    input_df = (
        spark.range(50, numPartitions=1)
        .mapInArrow(count_rows, "id bigint")
        .repartition(20)
    )
    corpus = pack_corpus(
        input_df.selectExpr("id", "binary('') AS keys"),
        "keys",
        decode_token_lists,
        bucketed=True,
    )
    assert (corpus.buckets.number, rows_read.value) == (20, 50)
