"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np

from jsonquay.llm import bitmap
from jsonquay.llm.arrays import mix64
from jsonquay.llm.decontamination import drop_contaminated, find_overlaps
from jsonquay.llm.queries import benchmark_overlaps
from jsonquay.llm.wu_manber import Matcher
from jsonquay.session import default_settings
from tests.helpers import row_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_test_df,
    lowercase_ascii,
    generate_text,
    read_sample_table,
    read_sample_texts,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def brute_force_contamination(rows, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in {row[:2] for row in rows}:
        words = split(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids)
        )


def test_matcher_skips_most_words():
    word_hashes = mix64(np.arange(50_000))
    matcher = Matcher.of(word_hashes, np.array([0, 777, 49_990]), 10)
    assert sorted(zip(*matcher.candidates(word_hashes))) == [
        (0, 0),
        (777, 1),
        (49_990, 2),
    ]
    assert matcher.stops(word_hashes)[1] < len(word_hashes) / 7


def test_sample_overlaps_match_brute_force(spark, sample_dir):
    items = [tuple(row.values()) for row in read_sample_table(sample_dir, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in brute_force_contamination(
            read_sample_texts(sample_dir), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert row_multiset(benchmark_overlaps(spark, sample_dir)) == row_multiset(expected)


def test_matches_short_duplicate_and_edge_case_items_across_shards(spark):
    items = [(n, generate_text(n, 3 + n % 9, 9)) for n in range(30)]
    items += [
        (30, None),
        (31, "?!"),
        (None, "ONE"),
        (32, "É, é x"),
        items[5],
        (100, items[6][1]),
    ]
    items += [(33, generate_text(907, 90_000)[-70:]), (34, "left right")]
    rows = [
        (n, generate_text(500 + n, 200, 9).replace(" ", ", ", 9).title(), "a")
        for n in range(60)
    ]
    rows += [(60, "left", "a"), (61, "right", "a"), *EDGE_CASE_DOCUMENTS]
    docs_df = create_test_df(spark, rows)
    benchmark_df = create_test_df(spark, items, ITEMS_SCHEMA)
    overlaps = find_overlaps(docs_df, benchmark_df, window=5, shard_bytes=700).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [pos for span in row.spans for pos in range(*span)],
            row.item_ids,
        )
        for row in overlaps
    ]
    assert row_multiset(actual) == row_multiset(
        brute_force_contamination(rows, items, 5)
    )
    assert [row.n_hit for row in overlaps] == [len(row[2]) for row in actual]


def test_drops_only_contaminated_rows(spark):
    docs_df = create_test_df(spark, EDGE_CASE_DOCUMENTS)
    clean_df = drop_contaminated(
        docs_df, create_test_df(spark, [(1, generate_text(911, 12))], ITEMS_SCHEMA)
    )
    expected = [row for row in EDGE_CASE_DOCUMENTS if row[1] != generate_text(911, 30)]
    assert row_multiset(clean_df) == row_multiset(create_test_df(spark, expected))
    assert row_multiset(
        drop_contaminated(docs_df, create_test_df(spark, [], ITEMS_SCHEMA))
    ) == row_multiset(docs_df)
    assert not find_overlaps(
        create_test_df(spark, []), create_test_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).collect()


def test_clean_rows_are_not_shuffled_when_matches_exceed_broadcast_threshold(
    spark, capsys
):
    docs_df = create_test_df(
        spark, [(n, generate_text(n, 20), "a") for n in range(2000)]
    )
    benchmark_df = create_test_df(
        spark, [(n, generate_text(n, 12)) for n in range(20)], ITEMS_SCHEMA
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clean_df = drop_contaminated(docs_df, benchmark_df)
        assert sorted(row.doc_id for row in clean_df.collect()) == list(range(20, 2000))
    clean_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 20 <= max(map(float, shuffle_row_counts)) < 40


def test_saturated_bitmap_does_not_drop_clean_rows(spark, monkeypatch):
    monkeypatch.setattr(bitmap, "_FILTER_WORDS", 1)
    rows = [(n, generate_text(n, 20), "a") for n in range(600)] + EDGE_CASE_DOCUMENTS
    benchmark_df = create_test_df(
        spark, [(n, generate_text(n, 12)) for n in range(500)], ITEMS_SCHEMA
    )
    assert row_multiset(
        drop_contaminated(create_test_df(spark, rows), benchmark_df)
    ) == row_multiset(create_test_df(spark, rows[500:]))
