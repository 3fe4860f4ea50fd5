"""Mix the sources of a corpus to target weights, as shuffled shards of fixed-length blocks.

Each source's documents are concatenated and split into numbered blocks. Every shard samples its
slot count per source, a pseudorandom permutation maps a source's n-th draw to a block number,
and slots are joined to blocks on the source and block numbers.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonquay.functions.sql import aliased_columns
from jsonquay.llm.arrays import mix64, offsets, parent_indices, concat_ranges
from jsonquay.llm.tasks import document_key, map_texts
from jsonquay.llm.words import encode_utf8, split_words
from jsonquay.scratch import materialize
from jsonquay.session import create_local_dataframe, get_parallelism

# The source plan is built on the driver and broadcast, so the number of sources is limited.
MAX_SOURCES = 1_000_000


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for mixing ``docs``.

    ``layout`` holds each document's starting word offset (``first``) within its source. ``slots``
    maps each ``shard`` and ``slot`` to a ``source_no``, ``epoch`` and ``block``.
    """

    docs: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return the word span (``start``, ``length``) of each ``document`` in each slot."""
        return self._packed(self.layout).join(self.slots, ["source_no", "block"])

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot``, with its ``text`` and ``doc_ids``.

        Text from different documents is separated by a blank line.
        """
        block_words = self.block_words
        texts_df = self.docs.select(_document_key_column().alias("document"), "text")
        texts_df = texts_df.join(self.layout, "document")
        parts_col = map_texts(
            lambda text, offset: _split_at_block_boundaries(text, offset, block_words),
            "array<string>",
            "text",
            F.col("first"),
        )
        packed_df = self._packed(
            texts_df.withColumn("parts", parts_col), "source", "parts[part] AS text"
        )
        blocks_df = packed_df.groupBy("source_no", "block").agg(
            *aliased_columns(
                parts="sort_array(collect_set(struct(first, source, document, length, text)))"
            )
        )
        return blocks_df.join(self.slots, ["source_no", "block"]).selectExpr(
            "shard",
            "slot",
            "parts[0].source AS source",
            "epoch",
            "block",
            "parts.document.doc_id AS doc_ids",
            "aggregate(parts.length, 0L, (total, length) -> total + length) AS n_words",
            "array_join(parts.text, '\\n\\n') AS text",
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, words ``taken``, and source size and ``target``."""
        usage_df = (
            self.spans().groupBy("document").agg(*aliased_columns(taken="sum(length)"))
        )
        return self.layout.join(usage_df, "document", "left").selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "source",
        )

    def write(self, location: str) -> None:
        """Write :meth:`blocks` as Parquet, partitioned by shard and sorted by slot."""
        shards_df = (
            self.blocks().repartition("shard").sortWithinPartitions("shard", "slot")
        )
        shards_df.write.partitionBy("shard").parquet(location)

    def _packed(self, layout_df: DataFrame, *extra_exprs: str) -> DataFrame:
        block_words = self.block_words
        block_range_expr = (
            f"sequence(first DIV {block_words}, (first + size - 1) DIV {block_words})"
        )
        return (
            layout_df.filter("size > 0")
            .selectExpr("*", f"posexplode({block_range_expr}) AS (part, block)")
            .selectExpr(
                "source_no",
                "block",
                "document",
                "first",
                f"greatest(block * {block_words} - first, 0) AS start",
                f"least((block + 1) * {block_words} - first, size) - start AS length",
                *extra_exprs,
            )
        )


def mix_sources(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 128,
    shard_blocks: int = 16_384,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the corpus word count, weighted by ``source``.

    ``weights`` is either a mapping by source, where missing sources get weight 0, or a sequence
    cycled over the sources in code point order. No word is sampled more than ``max_epochs`` times;
    a small source's shortfall is redistributed to the others. Every source ends up within half a
    block of its target. The result depends on the seed but not on the partitioning.

    NULL is treated as a source and sorts last. Documents without words have size 0 and appear in
    no block, long documents span multiple blocks, and duplicate rows count once. Empty input
    produces no slots.
    """
    spark = docs_df.sparkSession
    word_count_col = map_texts(
        lambda texts: pa.array(split_words(encode_utf8(texts)).counts), "bigint", "text"
    )
    doc_sizes_df = docs_df.select(
        _document_key_column(), _source_column(), word_count_col
    ).toDF("document", "source", "size")
    doc_sizes_df = materialize(doc_sizes_df.distinct())
    source_totals_df = doc_sizes_df.groupBy("source").agg(
        *aliased_columns(size="sum(size)", documents="count(*)")
    )
    sources = source_totals_df.limit(MAX_SOURCES + 1).collect()
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    sources.sort(key=lambda row: (row.source is None, row.source))

    source_sizes = np.array([row.size for row in sources], np.int64)
    if isinstance(weights, Mapping):
        weights = [weights.get(row.source, 0) for row in sources]
    source_weights = np.resize(np.array(weights, float), len(source_sizes))
    targets = capped_targets(
        source_weights, share * source_sizes.sum(), max_epochs * source_sizes
    )
    plan_df = create_local_dataframe(
        spark,
        (
            (row.source, source_no, row.size, target, isqrt(row.documents))
            for source_no, (row, target) in enumerate(zip(sources, targets.tolist()))
        ),
        "name string, source_no bigint, source_size bigint, target double, lanes bigint",
    )
    # Materialize the slots, or Spark estimates one row per shard and broadcasts them.
    slots_df = materialize(
        _assign_slots(spark, source_sizes, targets, block_words, shard_blocks, seed)
    )
    return Mixture(
        docs_df,
        materialize(_assign_word_offsets(doc_sizes_df, plan_df, seed)),
        slots_df,
        block_words,
    )


def capped_targets(weights: np.ndarray, total: float, caps: np.ndarray) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no target exceeds its cap."""
    if (weights < 0).any():
        raise ValueError("weights must not be negative")
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weights = weights * ~is_capped
        allocations = (
            (total - caps[is_capped].sum())
            * uncapped_weights
            / (uncapped_weights.sum() or 1)
        )
        if not (allocations > caps).any():
            return np.where(is_capped, caps, allocations)
        is_capped |= allocations > caps


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, with cycle walking to stay in range.
    Out-of-range indices are returned unchanged.
    """
    permuted = indices.astype(np.uint64)
    limits = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(indices < sizes)
    while len(pending):
        shift = half_bits[pending]
        mask = (1 << shift) - 1
        left = permuted[pending] >> shift
        right = permuted[pending] & mask
        for round_idx in range(6):
            left, right = right, left ^ (
                mix64(mix64(keys[pending] + round_idx) + right) & mask
            )
        permuted[pending] = left << shift | right
        pending = pending[permuted[pending] >= limits[pending]]
    return permuted.view(np.int64)


def shard_draws(
    quotas: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts drawn by all preceding shards and by this shard.

    The shard range is bisected repeatedly, and a seeded multinomial draw splits the quotas between
    the halves. Each shard can therefore compute its counts independently, and the counts across
    shards sum to the quotas.
    """
    low = 0
    high = -(-int(quotas.sum()) // shard_blocks)
    draw_offsets = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = np.zeros_like(quotas)
        while shortfall := (middle - low) * shard_blocks - left_counts.sum():
            capacity = quotas - left_counts
            left_counts += np.minimum(
                rng.multinomial(shortfall, capacity / capacity.sum()), capacity
            )
        if shard < middle:
            high, quotas = middle, left_counts
        else:
            low = middle
            quotas = quotas - left_counts
            draw_offsets = draw_offsets + left_counts
    return draw_offsets, quotas


def _source_column() -> Column:
    return F.col("source").cast("string")


def _document_key_column() -> Column:
    return document_key(_source_column())


def _assign_word_offsets(
    doc_sizes_df: DataFrame, plan_df: DataFrame, seed: int
) -> DataFrame:
    """Compute word offsets per source with a two-level prefix sum.

    For a source with n documents, each window partition holds about sqrt(n) rows.
    """
    bucketed_df = (
        doc_sizes_df.join(F.broadcast(plan_df), F.expr("source <=> name"))
        .selectExpr("* EXCEPT (name)", f"xxhash64({seed}, document) AS chance")
        .selectExpr("*", "pmod(chance, lanes) AS lane")
    )
    bucket_offsets_df = (
        bucketed_df.groupBy("source_no", "lane")
        .agg(*aliased_columns(size="sum(size)"))
        .selectExpr(
            "source_no",
            "lane",
            "sum(size) OVER (PARTITION BY source_no ORDER BY lane) - size AS earlier",
        )
    )
    local_offset_expr = (
        "sum(size) OVER (PARTITION BY source_no, lane ORDER BY chance, document) - size"
    )
    return bucketed_df.join(bucket_offsets_df, ["source_no", "lane"]).selectExpr(
        "* EXCEPT (lane, lanes, chance, earlier)",
        f"earlier + {local_offset_expr} AS first",
    )


def _assign_slots(
    spark: SparkSession,
    source_sizes: np.ndarray,
    targets: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign a block to every slot. A source's partial block comes last in each epoch."""
    block_counts = -(-source_sizes // block_words)
    full_epochs, remainder = np.divmod(targets, np.maximum(source_sizes, 1))
    full_blocks = remainder // block_words
    midpoint = (
        full_blocks * block_words
        + np.minimum((full_blocks + 1) * block_words, source_sizes)
    ) / 2
    quotas = (full_epochs * block_counts + full_blocks + (remainder > midpoint)).astype(
        np.int64
    )

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            draw_offsets, counts = shard_draws(quotas, shard, shard_blocks, seed)
            source_no = parent_indices(counts)
            epoch, draw_idx = np.divmod(
                concat_ranges(draw_offsets, counts), block_counts[source_no]
            )
            keys = mix64(mix64(mix64(source_no) + seed) + epoch.view(np.uint64))
            yield pa.record_batch(
                {
                    "shard": np.full(len(source_no), shard),
                    "slot": np.random.default_rng([seed, shard]).permutation(
                        len(source_no)
                    ),
                    "source_no": source_no,
                    "epoch": epoch,
                    "block": permute(
                        draw_idx, source_sizes[source_no] // block_words, keys
                    ),
                }
            )

    n_shards = -(-int(quotas.sum()) // shard_blocks)
    n_partitions = max(1, min(n_shards, get_parallelism(spark)))
    return spark.range(n_shards, numPartitions=n_partitions).mapInArrow(
        generate_slots,
        "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint",
    )


def _split_at_block_boundaries(
    texts: pa.Array, word_offsets: pa.Array, block_words: int
) -> pa.Array:
    """Split each text at block boundaries, given its starting word offset within its source."""
    words = split_words(encode_utf8(texts))
    counts = words.counts
    offset_in_block = word_offsets.to_numpy() % block_words
    part_counts = np.where(
        counts > 0, (offset_in_block + counts - 1) // block_words + 1, 0
    )
    text_idx = parent_indices(part_counts)
    bounds = offsets(counts)
    block_starts = (
        bounds[text_idx]
        - offset_in_block[text_idx]
        + block_words * concat_ranges(0, part_counts)
    )
    starts = words.starts[np.maximum(block_starts, bounds[text_idx])]
    ends = words.ends[np.minimum(block_starts + block_words, bounds[text_idx + 1]) - 1]
    part_bytes = [
        words.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    strings = pa.array(part_bytes, pa.binary()).view(pa.string())
    return pa.ListArray.from_arrays(offsets(part_counts), strings)
