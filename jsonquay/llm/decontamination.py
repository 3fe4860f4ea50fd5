"""Detect n-gram overlap between a corpus and a benchmark to prevent test set contamination.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each n-gram of
``window`` words in an item is a pattern, and shorter items are matched in full. Candidate matches
are found with Wu-Manber and verified by comparing their words byte for byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from jsonquay.functions.sql import aliased_columns
from jsonquay.llm import arrays
from jsonquay.llm.bitmap import add_bitmap_flag
from jsonquay.llm.tasks import as_text, document_key, map_texts
from jsonquay.llm.words import ALPHANUMERIC, Words, encode_utf8, split_words
from jsonquay.llm.wu_manber import Matcher
from jsonquay.scratch import materialize

_OVERLAP_SCHEMA = "struct<n_words bigint, starts array<bigint>, ends array<bigint>, items array<string>>"


@dataclass(frozen=True)
class _Patterns:
    """Distinct patterns of one width, with an inverted index from pattern to benchmark items."""

    matcher: Matcher
    phrases: pa.Array
    bounds: np.ndarray
    items: np.ndarray


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``n_words``, the matched word count ``n_hit`` and the matched items per ``doc_id``.

    ``item_ids`` are sorted as strings, and ``spans`` are zero-based, end-exclusive ranges of
    matched words. ``benchmark_df`` has ``item_id`` and ``text`` columns. It is sent to tasks in
    shards of about ``shard_bytes``, so it can be any size, but each shard costs one corpus scan.

    NULL and empty texts have no words and match nothing. An item with a NULL id still matches but
    is omitted from ``item_ids``. Duplicate rows count once on both sides, and an empty benchmark
    matches nothing.
    """
    overlaps_df = reduce(
        DataFrame.union,
        _scan_shards(docs_df, benchmark_df, window, shard_bytes, "true"),
    )
    positions_expr = (
        "flatten(zip_with(starts, ends, (first, last) -> sequence(first, last - 1)))"
    )
    merged_df = overlaps_df.groupBy("document").agg(
        *aliased_columns(
            n_words="max(n_words)",
            hit=f"sort_array(array_distinct(flatten(collect_set({positions_expr}))))",
            item_ids="sort_array(array_distinct(array_compact(flatten(collect_set(items)))))",
        )
    )
    starts_expr = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    ends_expr = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    return merged_df.selectExpr(
        "document.doc_id",
        "n_words",
        "bigint(size(hit)) AS n_hit",
        "item_ids",
        f"zip_with({starts_expr}, {ends_expr}, (a, b) -> named_struct('start', a, 'end', b + 1)) AS spans",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop the rows in which :func:`find_overlaps` finds a match, preserving all columns.

    Only rows flagged by a bitmap of the contaminated documents are shuffled.
    """
    shard_dfs = _scan_shards(
        docs_df, benchmark_df, window, shard_bytes, "size(starts) > 0"
    )
    contaminated_df = reduce(DataFrame.union, shard_dfs).select("document").distinct()
    keyed_df = docs_df.select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    flagged_df = add_bitmap_flag(keyed_df, contaminated_df)
    joined_df = flagged_df.filter("listed").join(
        contaminated_df.selectExpr("*", "true AS hit"), "document", "left"
    )
    false_positives_df = joined_df.filter("hit IS NULL")
    return (
        flagged_df.filter("NOT listed")
        .select("row.*")
        .union(false_positives_df.select("row.*"))
    )


def _scan_shards(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    shard_bytes: int,
    predicate: str,
) -> Iterator[DataFrame]:
    """Yield a scratch table of the overlaps satisfying ``predicate`` for each benchmark shard."""
    for items in _shard_benchmark(benchmark_df, shard_bytes):
        matcher = _PatternMatcher(items, window)
        overlap = F.inline(F.array(map_texts(matcher, _OVERLAP_SCHEMA, "text")))
        yield materialize(
            docs_df.select(document_key().alias("document"), overlap).filter(predicate)
        )


def _shard_benchmark(benchmark_df: DataFrame, shard_bytes: int) -> Iterator[list[Row]]:
    """Yield at least one shard of items, starting a new one once ``shard_bytes`` is reached."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), as_text("text").cast("binary")
    )
    shard, size = [], 0
    for item in items_df.hint("rebalance").toLocalIterator():
        if size >= shard_bytes:
            yield shard
            shard, size = [], 0
        shard.append(item)
        size += len(item[0] or "") + len(item[1]) + 1
    yield shard


class _PatternMatcher:
    """Matches Arrow arrays of text against the n-grams of one benchmark shard."""

    def __init__(self, items: list[Row], window: int):
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = split_words([bytes(text).lower() for _, text in items], ALPHANUMERIC)
        counts, hashes = words.counts, words.hashes()
        widths = np.minimum(counts, window)
        # Build separate tables per width so short items do not limit the shifts of longer patterns.
        self.groups = []
        for width in arrays.distinct(widths[widths > 0]).tolist():
            ngram_counts = (widths == width) * (counts - width + 1)
            starts = arrays.concat_ranges(arrays.offsets(counts)[:-1], ngram_counts)
            encoded = _extract_ngrams(words, starts, width).dictionary_encode()
            pattern_ids = encoded.indices.to_numpy().astype(np.int64)
            pairs = arrays.distinct(
                pattern_ids * len(items) + arrays.parent_indices(ngram_counts)
            )
            matcher = Matcher.of(
                hashes, starts[np.unique(pattern_ids, return_index=True)[1]], width
            )
            offsets = arrays.offsets(np.bincount(pairs // len(items)))
            self.groups.append(
                _Patterns(matcher, encoded.dictionary, offsets, pairs % len(items))
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words([text.lower() for text in encode_utf8(texts)], ALPHANUMERIC)
        counts, hashes = words.counts, words.hashes()
        offsets = arrays.offsets(counts)
        is_matched = np.zeros(len(hashes), bool)
        items_by_doc: list[set[int]] = [set() for _ in counts]
        for group in self.groups:
            width = group.matcher.width
            starts, pattern_ids = group.matcher.candidates(hashes)
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            is_equal = pc.equal(
                _extract_ngrams(words, starts, width), group.phrases.take(pattern_ids)
            )
            is_valid = is_equal.to_numpy(zero_copy_only=False) & (
                starts + width <= offsets[doc_indices + 1]
            )
            is_matched[starts[is_valid, None] + np.arange(width)] = True
            for doc_index, pattern_id in set(
                zip(doc_indices[is_valid].tolist(), pattern_ids[is_valid].tolist())
            ):
                item_indices = group.items[
                    group.bounds[pattern_id] : group.bounds[pattern_id + 1]
                ]
                items_by_doc[doc_index].update(item_indices.tolist())

        span_starts = np.flatnonzero(
            is_matched & ~arrays.lag_lists(is_matched, counts, 1)
        )
        span_ends = np.flatnonzero(
            is_matched & ~arrays.lag_lists(is_matched, counts, -1)
        )
        span_offsets = np.searchsorted(span_starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        item_lists = pa.array(map(list, items_by_doc), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [
                counts,
                pa.ListArray.from_arrays(span_offsets, span_starts - doc_starts),
                pa.ListArray.from_arrays(span_offsets, span_ends + 1 - doc_starts),
                pa.ListArray.from_arrays(
                    item_lists.offsets, self.item_ids.take(item_lists.values)
                ),
            ],
            ["n_words", "starts", "ends", "items"],
        )


def _extract_ngrams(words: Words, starts: np.ndarray, width: int) -> pa.Array:
    """Return the space-joined n-gram of ``width`` words at each start position."""
    columns = [words.spelled(starts + offset) for offset in range(width)]
    return pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()))
