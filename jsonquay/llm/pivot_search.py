"""Exact maximum inner product search, pruned with a table of pivot distances.

By the triangle inequality, the distance between two vectors is at least the difference between
their distances to any pivot. Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, the largest such
difference gives an upper bound on the score. Candidates are scored in descending bound order until
no bound reaches the k-th best score. Pruning is effective on clustered data, but saves little on
uniformly distributed vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonquay.llm.arrays import parent_indices, concat_ranges
from jsonquay.scratch import materialize, materialize_and_measure

# Distances are stored as float32, so bounds are relaxed by more than the rounding error.
_TOLERANCE = 1e-6


def quantize(vector: Column | str, scale: float = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, or NULL if that does not fit a bigint."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


@dataclass(frozen=True)
class PivotTable:
    """A search index of ``size`` rows: ``vec_id``, ``vector`` and ``distances`` to ``pivots``."""

    rows: DataFrame
    size: int
    pivots: np.ndarray

    def top_k(
        self,
        queries_df: DataFrame,
        k: int,
        skip_own: bool = True,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return the ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` matches.

        A query has a ``query_id`` and a ``vector``. Ties go to the smaller ``vec_id``, and
        ``skip_own`` excludes matches on the query's own id. Queries are validated like indexed
        vectors, and queries with the same id share one ranking. Both sides are hashed into blocks
        of about ``block_rows`` rows and a task holds one block of each, so neither side is
        broadcast and duplicate vectors do not cause skew.
        """
        valid_df, metrics = materialize_and_measure(
            _filter_valid_vectors(queries_df, "query_id"), size="count(*)"
        )
        n_query_blocks, n_index_blocks = (
            max(1, -(-size // block_rows)) for size in (metrics["size"], self.size)
        )
        valid_df = _with_distances(valid_df, self.pivots)
        cogrouped = _group_by_grid_cell(
            valid_df, "query_id", ("across", n_query_blocks), ("down", n_index_blocks)
        ).cogroup(
            _group_by_grid_cell(
                self.rows,
                "vec_id",
                ("down", n_index_blocks),
                ("across", n_query_blocks),
            )
        )
        dtypes = dict(valid_df.dtypes + self.rows.dtypes)
        matches_df = cogrouped.applyInArrow(
            lambda left, right: _search_cell(left, right, k, skip_own),
            f"query_id {dtypes['query_id']}, vec_id {dtypes['vec_id']}, score bigint",
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        )
        ranked_df = matches_df.selectExpr(
            "query_id", f"{rank_expr} AS rank", "vec_id", "score"
        )
        return ranked_df.filter(F.col("rank") <= k)


def build_pivot_table(
    vectors_df: DataFrame, pivots: int = 32, sample_rows: int = 2048
) -> PivotTable:
    """Build a search index over each ``vec_id`` and its integer ``vector``.

    Pivots are selected by farthest-first traversal of ``sample_rows`` vectors and do not affect
    the results. Rows with a NULL id, vector or component are dropped, as are vectors whose norm
    could overflow a score. Vectors with fewer dimensions are zero-padded, and duplicate rows
    count once.
    """
    valid_df, metrics = materialize_and_measure(
        _filter_valid_vectors(vectors_df, "vec_id"), size="count(*)"
    )
    sample = (
        valid_df.orderBy(F.xxhash64("vec_id", "vector")).limit(sample_rows).toArrow()
    )
    pivot_vectors = _farthest_first(
        _to_padded_matrix(sample["vector"]).astype(float), pivots
    )
    return PivotTable(
        materialize(_with_distances(valid_df, pivot_vectors)),
        metrics["size"],
        pivot_vectors,
    )


def top_k_by_bounds(
    query: np.ndarray, vectors: np.ndarray, upper_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the row indices and scores of the top ``k`` vectors, and the number scored.

    Ties go to the lower row index. Rows with an upper bound of ``-inf`` are excluded.
    """
    order = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds > -np.inf)]
    indices, scores = order[:0], np.zeros(0, np.int64)
    threshold = -np.inf
    n_scored = 0
    batch_size = 4 * k
    while len(
        batch := (candidates := order[n_scored : n_scored + batch_size])[
            upper_bounds[candidates] >= threshold
        ]
    ):
        batch_scores = (vectors.take(batch, axis=0) @ query).astype(np.int64)
        meets_threshold = batch_scores >= threshold
        indices = np.append(indices, batch[meets_threshold])
        scores = np.append(scores, batch_scores[meets_threshold])
        best = np.lexsort((indices, -scores))[:k]
        indices, scores = indices[best], scores[best]
        if len(indices) == k:
            threshold = scores[-1]
        n_scored = n_scored + len(batch)
        batch_size = 4 * batch_size
    return indices, scores, n_scored


def _filter_valid_vectors(vectors_df: DataFrame, id_col: str) -> DataFrame:
    squared_norm_expr = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    return (
        vectors_df.selectExpr(id_col, "CAST(vector AS array<bigint>) AS vector")
        .filter(f"{id_col} IS NOT NULL AND {squared_norm_expr} < 9E18")
        .distinct()
    )


def _group_by_grid_cell(
    df: DataFrame,
    id_col: str,
    hash_axis: tuple[str, int],
    replica_axis: tuple[str, int],
):
    """Group rows by grid cell, hashing them along one axis and replicating along the other."""
    n_cells = hash_axis[1] * replica_axis[1]
    replicated_df = df.selectExpr(
        "*",
        f"int(pmod(xxhash64({id_col}, vector), {hash_axis[1]})) AS {hash_axis[0]}",
        f"explode(sequence(0, {replica_axis[1] - 1})) AS {replica_axis[0]}",
    )
    n_tasks = min(n_cells, 16 * df.sparkSession.sparkContext.defaultParallelism)
    return replicated_df.repartition(2 * n_tasks, "across", "down").groupBy(
        "across", "down"
    )


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded to at least ``min_width`` columns."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _farthest_first(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _with_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(lists: pa.Array) -> pa.Array:
        vectors = _to_padded_matrix(lists, pivots.shape[1]).astype(float)
        padded_pivots = np.pad(
            pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])]
        )
        distances = np.stack(
            [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded_pivots], axis=1
        )
        offsets = len(pivots) * np.arange(len(vectors) + 1)
        return pa.ListArray.from_arrays(offsets, distances.astype(np.float32).ravel())

    return df.withColumn(
        "distances", F.arrow_udf(compute_distances, "array<float>")("vector")
    )


def _search_cell(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    if not len(candidates):
        queries = queries.slice(0, 0)
    vectors = _to_padded_matrix(candidates["vector"])
    query_vectors = _to_padded_matrix(queries["vector"], vectors.shape[1])
    sq_norms, query_sq_norms = (
        np.square(matrix, dtype=float).sum(axis=1)
        for matrix in (vectors, query_vectors)
    )
    # Use the fastest dtype that computes the inner products without rounding.
    max_sq_norm = max(sq_norms.max(initial=0), query_sq_norms.max(initial=0))
    dtype = (
        np.float32
        if max_sq_norm < 2**23
        else np.float64 if max_sq_norm < 2**52 else np.int64
    )
    vectors, query_vectors = vectors.astype(dtype), query_vectors[
        :, : vectors.shape[1]
    ].astype(dtype)

    pivot_distances = np.ascontiguousarray(_to_padded_matrix(candidates["distances"]).T)
    diffs = np.empty_like(pivot_distances)
    vec_ids = candidates["vec_id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    matches = [np.zeros((3, 0), np.int64)]
    for query_idx, query_distances in enumerate(
        _to_padded_matrix(queries["distances"])
    ):
        np.abs(
            np.subtract(pivot_distances, query_distances[:, None], out=diffs), out=diffs
        )
        min_distances = diffs.max(axis=0).astype(float) * (
            1 - _TOLERANCE
        ) - _TOLERANCE * float(query_distances.max())
        upper_bounds = (
            (sq_norms + query_sq_norms[query_idx]) * (1 + _TOLERANCE)
            - np.maximum(min_distances, 0) ** 2
        ) / 2
        if skip_own:
            upper_bounds[vec_ids == query_ids[query_idx]] = -np.inf
        vec_indices, scores, _ = top_k_by_bounds(
            query_vectors[query_idx], vectors, upper_bounds, k
        )
        matches.append(
            np.stack([np.full(len(vec_indices), query_idx), vec_indices, scores])
        )
    query_indices, vec_indices, scores = np.concatenate(matches, axis=1)
    return pa.table(
        {
            "query_id": queries["query_id"].take(query_indices),
            "vec_id": candidates["vec_id"].take(vec_indices),
            "score": scores,
        }
    )
