"""Tests for exact top-k search against a brute-force reference."""

from random import Random

import duckdb
import numpy as np

from jsonquay.llm.pivot_search import top_k_by_bounds, build_pivot_table, quantize
from jsonquay.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from tests.helpers import row_multiset
from tests.llm.corpora import create_test_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, k):
    valid_vectors = {
        (vec_id, tuple(vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and None not in vector
        and sum(x * x for x in vector) < 9e18
    }
    for query_id, query in valid_vectors:
        candidates = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in valid_vectors
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def search(spark, rows, k, **options):
    vectors_df = create_test_df(spark, rows, VECTORS_SCHEMA)
    queries_df = vectors_df.withColumnRenamed("vec_id", "query_id")
    return build_pivot_table(vectors_df, pivots=8, sample_rows=50).top_k(
        queries_df, k, **options
    )


def test_sample_nearest_vectors_match_duckdb(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_VECTORS_SQL).fetchall()
    assert row_multiset(nearest_vectors(spark, sample_dir)) == row_multiset(expected)


def test_handles_ties_duplicates_and_edge_cases_across_blocks(spark):
    rng = Random(0)
    rows = [
        (n, [rng.randint(-3, 3) * (1 + n % 4) for _ in range(3)]) for n in range(200)
    ]
    rows += [(n, [9, 9, 9]) for n in range(200, 300)]
    rows += [
        (300, None),
        (301, [1, None, 1]),
        (None, [5, 5, 5]),
        (302, []),
        (303, [1] * 40),
    ]
    rows += [
        (304, [2**31 - 1, 3, 0]),
        (305, [2**31 - 1, 2, 1]),
        (306, [2**40, 0, 0]),
        rows[0],
    ]
    assert row_multiset(search(spark, rows, 4, block_rows=100)) == row_multiset(
        brute_force_top_k(rows, 4)
    )


def test_handles_fewer_than_k_candidates(spark):
    assert row_multiset(search(spark, [(1, [2]), (2, [-3])], 5)) == row_multiset(
        [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert not search(spark, [], 5).collect()


def test_quantize_maps_non_finite_and_overflowing_components_to_null(spark):
    rows = [([-0.001, 0.5, None, float("nan"), float("inf"), 1e30],)]
    quantized = (
        create_test_df(spark, rows, "vector array<float>")
        .select(quantize("vector"))
        .first()[0]
    )
    assert quantized == [-1, 128, None, None, None, None]


def test_scoring_stops_early_when_upper_bounds_cannot_reach_top_k():
    vectors = np.arange(1000.0)[:, None]
    indices, scores, num_scored = top_k_by_bounds(
        np.ones(1), vectors, vectors[:, 0] + 20, 3
    )
    assert indices.tolist() == scores.tolist() == [999, 998, 997]
    assert num_scored == 23
