"""Count 64-bit keys across a corpus and join the totals back to each occurrence.

Shuffling one row per token would write many times the size of the text. Instead, documents are
packed into chunks, and each chunk pre-aggregates its keys and emits one packed row per key range.
Each range returns only the totals, in the order it received the keys. Hot keys do not cause skew,
because a key is sent to its range at most once per chunk.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonquay.llm.arrays import factorize, offsets, is_run_start
from jsonquay.llm.tasks import limit_arrow_batch_bytes, text_batch_slices
from jsonquay.scratch import (
    BucketSpec,
    materialize,
    materialize_and_measure,
    with_observation,
)
from jsonquay.session import default_settings

CHUNK_TOKENS = 1 << 19

# Fixed per-document overhead in tokens, so that short documents also fill up a chunk.
_DOCUMENT_TOKENS = 8
# Limit rows per file, because a reader loads all rows of a small file at once.
_CHUNKS_PER_FILE = 8

# Nearly all counts fit in a byte. A dtype's maximum value marks overflow into the next wider dtype.
_COUNT_DTYPES = {"small": np.uint8, "medium": np.uint16, "large": np.int64}
_COUNTS_SCHEMA = ", ".join(f"{name} binary" for name in _COUNT_DTYPES)


@dataclass(frozen=True)
class Chunk:
    """A batch of whole ``documents`` with their token ``counts`` and concatenated ``tokens``."""

    documents: pa.StructArray
    counts: np.ndarray
    tokens: np.ndarray

    def column(self, name: str) -> np.ndarray:
        """Return a packed document column as a NumPy array."""
        return self.documents.field(name).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class TokenCounts:
    """Packed per-key totals, covering ``total`` counted tokens and ``distinct`` unique keys."""

    keys_of: Callable[[Chunk], np.ndarray]
    answers: DataFrame
    distinct: int
    total: int


@dataclass(frozen=True)
class PackedCorpus:
    """A scratch table with one row per chunk and ``size`` tokens in total."""

    chunks: DataFrame
    size: int
    chunk_tokens: int
    buckets: BucketSpec | None = None

    def tally(
        self, key_func: Callable[[Chunk], np.ndarray], filter_column: str | None = None
    ) -> TokenCounts:
        """Count the keys from ``key_func``, which must return one uniformly hashed key per token.

        If ``filter_column`` is given, only documents where that column is true are counted.
        """
        num_key_ranges = self.size // self.chunk_tokens + 1

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(index, 1)
                for batch in batches
                for index in range(len(batch))
            ):
                chunk = _unpack_chunk(row)
                keys, codes = factorize(key_func(chunk))
                filtered_codes = (
                    codes[np.repeat(chunk.column(filter_column), chunk.counts)]
                    if filter_column
                    else codes
                )
                key_range = ((keys >> 32) * num_key_ranges >> 32).view(np.int64)
                bounds = np.r_[np.flatnonzero(is_run_start(key_range)), len(keys)]
                yield pa.record_batch(
                    {
                        "chunk": np.full(len(bounds) - 1, row["chunk"][0].as_py()),
                        "key_range": key_range[bounds[:-1]],
                        "keys": _split_to_binary(keys, bounds),
                        **_encode_counts(
                            np.bincount(filtered_codes, minlength=len(keys)), bounds
                        ),
                    }
                )

        def merge_partial_counts(partials: pa.Table) -> pa.Table:
            keys, codes = factorize(_decode_values(partials["keys"], np.uint64))
            totals = np.bincount(codes, _decode_counts(partials), len(keys)).astype(
                np.int64
            )
            bounds = offsets(pc.binary_length(partials["keys"]).to_numpy() // 8)
            is_first_row = np.arange(len(partials)) == 0
            return pa.table(
                {
                    "chunk": partials["chunk"],
                    "key_range": partials["key_range"],
                    **_encode_counts(totals[codes], bounds),
                    "seen": is_first_row * np.count_nonzero(totals),
                    "n": is_first_row * int(totals.sum()),
                }
            )

        totals_df = (
            self.chunks.mapInArrow(
                compute_partial_counts,
                f"chunk long, key_range long, keys binary, {_COUNTS_SCHEMA}",
            )
            .groupBy("key_range")
            .applyInArrow(
                merge_partial_counts,
                f"chunk long, key_range long, {_COUNTS_SCHEMA}, seen long, n long",
            )
        )
        if self.buckets:
            # Repartition by the bucket key, or every task would write a file for every bucket.
            totals_df = totals_df.repartition(self.buckets.number, self.buckets.key)
        totals_df, metrics = materialize_and_measure(
            totals_df,
            self.buckets,
            seen="coalesce(sum(seen), 0)",
            n="coalesce(sum(n), 0)",
        )
        return TokenCounts(
            key_func, totals_df.drop("seen", "n"), metrics["seen"], metrics["n"]
        )

    def with_totals(
        self,
        token_counts: Sequence[TokenCounts],
        function: Callable[[Chunk, list[np.ndarray]], pa.Table],
        output_schema: str,
    ) -> DataFrame:
        """Apply ``function`` to each chunk and the corpus-wide totals for its tokens.

        ``function`` receives one array of per-token totals for each entry in ``token_counts``.
        """
        key_funcs = [counts.keys_of for counts in token_counts]

        def apply_to_chunk(row: pa.Table, packed_totals: pa.Table) -> pa.Table:
            chunk, totals = _unpack_chunk(row), []
            for index, key_func in enumerate(key_funcs):
                count_rows = packed_totals.filter(
                    pc.equal(packed_totals["tally"], index)
                ).sort_by("key_range")
                totals.append(_decode_counts(count_rows)[factorize(key_func(chunk))[1]])
            return function(chunk, totals)

        # Rename the key: Spark loses bucketing in a union if the key keeps its name from the table.
        renamed_dfs = (
            counts.answers.withColumnRenamed("chunk", "asker")
            for counts in token_counts
        )
        totals_df = reduce(
            DataFrame.union,
            (
                df.withColumn("tally", F.lit(index))
                for index, df in enumerate(renamed_dfs)
            ),
        )
        cogrouped = self.chunks.groupBy("chunk").cogroup(totals_df.groupBy("asker"))
        return cogrouped.applyInArrow(apply_to_chunk, output_schema)


def pack_corpus(
    documents: DataFrame,
    column: str,
    tokenize: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    chunk_tokens: int = CHUNK_TOKENS,
    bucketed: bool = False,
) -> PackedCorpus:
    """Tokenize ``column`` and pack the token hashes into chunks with each row's other columns.

    If ``bucketed`` is true, the chunks and their counts are bucketed by chunk ID to match shuffle
    partitioning, so ``with_totals`` can be called repeatedly without a shuffle.
    """
    limit_arrow_batch_bytes(documents.sparkSession)
    buckets = _buckets_for(documents) if bucketed else None

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids = count(TaskContext.get().partitionId() << 32)
        parts, buffered_tokens = [], 0
        for rows in (
            batch[part]
            for batch in batches
            for part in text_batch_slices(batch[column])
        ):
            tokens, counts = tokenize(rows[column])
            parts.append(
                Chunk(rows.drop_columns([column]).to_struct_array(), counts, tokens)
            )
            buffered_tokens += len(tokens) + _DOCUMENT_TOKENS * len(rows)
            if buffered_tokens >= chunk_tokens:
                yield _packed(parts, next(chunk_ids))
                parts, buffered_tokens = [], 0
        if parts:
            yield _packed(parts, next(chunk_ids))

    output_schema = (
        f"chunk long, size long, documents array<{documents.drop(column).schema.simpleString()}>,"
        " counts binary, vocabulary binary, codes binary"
    )
    packed_df, observation = with_observation(
        documents.mapInArrow(build_chunks, output_schema), size="sum(size)"
    )
    materialized_df = materialize(packed_df, _CHUNKS_PER_FILE, buckets)
    return PackedCorpus(
        materialized_df, observation.get["size"] or 0, chunk_tokens, buckets
    )


def encode_token_lists(tokens: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Encode each list of 64-bit hashes as one binary value."""
    return _split_to_binary(tokens, offsets(counts))


def decode_token_lists(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_token_lists` into hashes and list lengths."""
    return (
        _decode_values(lists, np.uint64),
        pc.binary_length(lists).to_numpy().astype(np.int64) // 8,
    )


def _buckets_for(documents: DataFrame) -> BucketSpec:
    """Return a bucket spec sized to the larger of the input and shuffle partition counts."""
    spark = documents.sparkSession
    # Disable AQE, which would execute the plan's shuffles just to report the partition count.
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        num_partitions = documents.select("*").rdd.getNumPartitions()
    return BucketSpec(
        max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        "chunk",
    )


def _split_to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _decode_values(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _encode_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    columns = {}
    for name, dtype in _COUNT_DTYPES.items():
        max_value = np.iinfo(dtype).max
        columns[name] = _split_to_binary(
            np.minimum(counts, max_value).astype(dtype), bounds
        )
        overflow_indices = np.flatnonzero(counts >= max_value)
        counts = counts[overflow_indices]
        bounds = np.searchsorted(overflow_indices, bounds)
    return columns


def _decode_counts(rows: pa.Table) -> np.ndarray:
    counts = np.zeros(0, np.int64)
    for name, dtype in reversed(_COUNT_DTYPES.items()):
        overflow_counts = counts
        counts = _decode_values(rows[name], dtype).astype(np.int64)
        counts[counts == np.iinfo(dtype).max] = overflow_counts
    return counts


def _packed(parts: list[Chunk], chunk_id: int) -> pa.RecordBatch:
    vocabulary, codes = factorize(np.concatenate([part.tokens for part in parts]))
    # Give frequent tokens small codes and split the codes into byte planes to improve compression.
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    byte_planes = (
        np.argsort(by_frequency).astype("<u4")[codes].view(np.uint8).reshape(-1, 4).T
    )
    documents = pa.concat_arrays([part.documents for part in parts])
    return pa.record_batch(
        {
            "chunk": [chunk_id],
            "size": [len(codes)],
            "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
            "counts": [np.concatenate([part.counts for part in parts]).tobytes()],
            "vocabulary": [vocabulary[by_frequency].tobytes()],
            "codes": [pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)],
        }
    )


def _unpack_chunk(row: pa.RecordBatch | pa.Table) -> Chunk:
    byte_planes = pa.decompress(
        row["codes"][0].as_buffer(), 4 * row["size"][0].as_py(), "zstd"
    )
    codes = (
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1)
        .view("<u4")
        .ravel()
    )
    tokens = _decode_values(row["vocabulary"], np.uint64)[codes]
    return Chunk(
        row["documents"][0].values, _decode_values(row["counts"], np.int64), tokens
    )
