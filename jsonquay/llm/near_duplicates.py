"""Cluster near-duplicate documents using similarity sketches, LSH banding and exact verification.

1. Documents with identical shingle sets are collapsed into a single node.
2. Each node is assigned to one bucket per band of its sketch.
3. Every bucket member is verified against the bucket's hub (its representative node). This takes
   linear time and connects most of each near-duplicate cluster.
4. Buckets that still span several components are verified exactly, in tiles of bounded size that
   emit only a spanning forest. Nodes in the same component are not compared again.

No bucket is capped or skipped, and no step enumerates all pairs in a bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonquay.functions.sql import aliased_columns
from jsonquay.llm import arrays, sketching
from jsonquay.llm.bitmap import add_bitmap_flag
from jsonquay.llm.tallies import (
    Chunk,
    pack_corpus,
    encode_token_lists,
    decode_token_lists,
)
from jsonquay.llm.tasks import document_key, map_texts, eager_shuffle_cleanup
from jsonquay.operators.graph import connected_components
from jsonquay.scratch import materialize, materialize_and_measure

# When sizing tiles, a shingle set counts as one row, plus one per this many shingles.
_SHINGLES_PER_ROW = 512


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` percent. The number of bands, each of ``band_rows`` rows, is chosen so
    that a pair exactly at the threshold shares no bucket with probability at most ``miss_rate``.
    A tile compares two blocks of ``tile_rows`` sets.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 4
    miss_rate: float = 1e-7
    tile_rows: int = 1024

    def summary(self) -> Column:
        """Return each shingle set's ``size``, 128-bit ``fingerprint`` and LSH ``buckets``."""
        n_bands = sketching.bands_needed(
            self.percent / 100, self.band_rows, self.miss_rate
        )

        def summarise_texts(texts: pa.Array) -> pa.Array:
            shingles, counts = sketching.shingle_sets(texts, self.shingle_words)
            fingerprint_halves = [
                arrays.sum_lists(hashes, counts)
                for hashes in (shingles, arrays.mix64(shingles))
            ]
            sketches = sketching.compute_sketches(
                shingles, counts, n_bands * self.band_rows
            )
            bucket_keys = sketching.band_keys(sketches[counts > 0], self.band_rows)
            return pa.StructArray.from_arrays(
                [
                    counts,
                    encode_token_lists(
                        np.column_stack(fingerprint_halves).ravel(),
                        np.full(len(counts), 2),
                    ),
                    pa.ListArray.from_arrays(
                        arrays.offsets(n_bands * (counts > 0)), bucket_keys.ravel()
                    ),
                ],
                ["size", "fingerprint", "buckets"],
            )

        return_type = "struct<size bigint, fingerprint binary, buckets array<bigint>>"
        return map_texts(summarise_texts, return_type, "text")

    def shingles(self) -> Column:
        """Return each text's full shingle set as sorted hashes packed into a binary value."""
        shingle_words = self.shingle_words
        return map_texts(
            lambda texts: encode_token_lists(
                *sketching.shingle_sets(texts, shingle_words)
            ),
            "binary",
            "text",
        )

    def links(self, left_col: str, right_col: str) -> Column:
        """Return whether two :meth:`shingles` columns meet the Jaccard similarity threshold."""

        def is_similar(a: bytes, b: bytes) -> bool:
            merged = np.sort(np.frombuffer(a + b, np.uint64), kind="stable")
            intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
            return bool(
                100 * intersection_size
                >= self.percent * (len(merged) - intersection_size)
            )

        def verify_pairs(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array(map(is_similar, a.to_pylist(), b.to_pylist()), pa.bool_())

        return F.arrow_udf(verify_pairs, "boolean")(left_col, right_col)


def near_duplicate_groups(
    docs_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    A group is a connected component of matching documents, and ``component_id`` is its minimum
    id. The first document by id in each group is kept. NULL and empty texts match nothing.
    Duplicate rows count once, rows with the same id but different texts are distinct documents,
    and NULL ids sort last.
    """
    return _cluster_documents(docs_df, similarity).select(
        "document.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate to one row per group in :func:`near_duplicate_groups`, keeping all columns."""
    duplicates_df = _cluster_documents(docs_df, similarity).filter(
        "NOT kept OR repeats > 1"
    )
    duplicate_keys_df = materialize(duplicates_df.select("document", "kept"))
    keyed_df = docs_df.select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    flagged_df = add_bitmap_flag(keyed_df, duplicate_keys_df)
    candidates_df = flagged_df.filter("listed").join(
        duplicate_keys_df, "document", "left"
    )
    deduplicated_df = candidates_df.filter("kept IS NOT FALSE").dropDuplicates(
        ["document"]
    )
    return (
        flagged_df.filter("NOT listed")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def _cluster_documents(docs_df: DataFrame, similarity: Similarity) -> DataFrame:
    texts_df = docs_df.select(document_key().alias("document"), "text")
    with eager_shuffle_cleanup(docs_df.sparkSession):
        summaries_df = texts_df.select(
            "document", F.inline(F.array(similarity.summary()))
        )
        sketches_df = materialize(
            summaries_df.selectExpr(
                "monotonically_increasing_id() AS node",
                "struct(fingerprint, IF(size = 0, document, NULL) AS alone) AS class",
                "* EXCEPT (fingerprint)",
            )
        )
        representatives_df = materialize(
            sketches_df.groupBy("class").agg(*aliased_columns(node="min(node)"))
        )
        members_df = _bucket_members(
            sketches_df.join(representatives_df, "node", "semi")
        )
        candidates_df = materialize(
            sketches_df.join(members_df, "node", "semi").select("node", "document")
        )
        shingles_df = materialize(
            add_bitmap_flag(texts_df, candidates_df)
            .filter("listed")
            .join(candidates_df, "document")
            .dropDuplicates(["document"])
            .select("node", similarity.shingles().alias("tokens"))
            .withColumn("size", F.expr("length(tokens) DIV 8"))
        )
        hub_components_df = materialize(
            connected_components(_links_to_hubs(members_df, shingles_df, similarity))
        )
        cells_df = _unverified_cells(
            members_df, hub_components_df, shingles_df, similarity
        )
        merged_components_df = connected_components(
            _links_in_tiles(cells_df, shingles_df, similarity)
        )
        initial_labels_df = _with_component(
            representatives_df, hub_components_df
        ).selectExpr("class", "component AS node")
        labels_df = materialize(
            _with_component(initial_labels_df, merged_components_df).drop("node")
        )

        doc_counts_df = sketches_df.groupBy("document", "class", "size").agg(
            *aliased_columns(repeats="count(*)")
        )
        labelled_df = doc_counts_df.join(labels_df, "class")
        canonical_expr = "min(struct(document.doc_id IS NULL, document)).document"
        canonical_df = materialize(
            labelled_df.groupBy("component").agg(*aliased_columns(first=canonical_expr))
        )
    return labelled_df.join(canonical_df, "component").selectExpr(
        "document",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "document = first AS kept",
        "repeats",
    )


def _with_component(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each row's ``component``, defaulting to its ``node`` id for isolated nodes."""
    joined_df = nodes_df.join(components_df, "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def _bucket_members(nodes_df: DataFrame) -> DataFrame:
    """Return each ``node`` of every non-singleton ``bucket``, with that bucket's ``hub``.

    The hub is the member whose buckets have the largest total size. Among near-duplicates, that
    is the one closest to the original.
    """
    entries_df = nodes_df.selectExpr("node", "explode(buckets) AS bucket")
    bucket_sizes_df = materialize(
        entries_df.groupBy("bucket").count().filter("count > 1")
    )
    members_df = materialize(
        entries_df.join(bucket_sizes_df, "bucket").selectExpr(
            "bucket", "node", "sum(count) OVER (PARTITION BY node) AS company"
        )
    )
    hubs_df = members_df.groupBy("bucket").agg(
        *aliased_columns(hub="max(struct(company, node)).node")
    )
    return materialize(members_df.drop("company").join(materialize(hubs_df), "bucket"))


def _links_to_hubs(
    members_df: DataFrame, shingles_df: DataFrame, similarity: Similarity
) -> DataFrame:
    pairs_df = (
        members_df.selectExpr("node AS a", "hub AS b").filter("a != b").distinct()
    )
    for endpoint in ("a", "b"):
        pairs_df = pairs_df.join(
            shingles_df.selectExpr(f"node AS {endpoint}", f"tokens AS set_{endpoint}"),
            endpoint,
        )
    return pairs_df.filter(similarity.links("set_a", "set_b")).select("a", "b")


def _unverified_cells(
    members_df: DataFrame,
    components_df: DataFrame,
    shingles_df: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the members of buckets that still contain an unverified cross-component pair.

    Buckets whose hubs share a component are merged into one ``cell``, so that a large cluster is
    not compared again for each band.
    """
    labelled_df = _with_component(members_df, components_df)
    non_hub_expr = "IF(node = hub, NULL, component)"
    buckets_df = labelled_df.groupBy("bucket").agg(
        *aliased_columns(
            cell="max(IF(node = hub, component, NULL))",
            mixed=f"min({non_hub_expr}) < max({non_hub_expr})",
        )
    )
    cells_df = materialize(
        labelled_df.join(materialize(buckets_df.filter("mixed")), "bucket")
        .select("cell", "node", "component")
        .distinct()
        .join(shingles_df.select("node", "size"), "node")
        .withColumn("weight", F.expr(f"1 + size DIV {_SHINGLES_PER_ROW}"))
    )
    cell_weights_df = cells_df.groupBy("cell").agg(
        *aliased_columns(total="sum(weight)")
    )
    oversized_cells_df, metrics = materialize_and_measure(
        cell_weights_df.filter(f"total > 4 * {similarity.tile_rows}"), cells="count(*)"
    )
    if not metrics["cells"]:
        return cells_df
    oversized_members_df = cells_df.join(oversized_cells_df, "cell", "semi")
    candidates_df = _prune_candidates(
        oversized_members_df.select("node", "component")
        .distinct()
        .join(shingles_df, "node"),
        similarity,
    )
    return materialize(
        cells_df.join(oversized_cells_df, "cell", "anti").unionByName(
            oversized_members_df.join(candidates_df, "node")
        )
    )


def _prune_candidates(nodes_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep the nodes that share enough shingles with other components to possibly match one.

    This filter runs in linear time with no false negatives, and clears out cells whose members
    only share boilerplate text.
    """

    def get_component_shingle_keys(chunk: Chunk) -> np.ndarray:
        return chunk.tokens + np.repeat(
            arrays.mix64(chunk.column("component")), chunk.counts
        )

    def select_candidates(chunk: Chunk, totals: list[np.ndarray]) -> pa.Table:
        shared_counts = arrays.sum_lists(totals[0] > totals[1], chunk.counts)
        meets_threshold = 100 * shared_counts >= similarity.percent * chunk.counts
        return pa.table({"node": chunk.column("node")[meets_threshold]})

    corpus = pack_corpus(nodes_df, "tokens", decode_token_lists)
    shingle_counts = [
        corpus.tally(lambda chunk: chunk.tokens),
        corpus.tally(get_component_shingle_keys),
    ]
    return corpus.with_totals(shingle_counts, select_candidates, "node bigint")


def _links_in_tiles(
    cells_df: DataFrame, shingles_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges between components that have a matching pair of nodes within a cell.

    Each cell is split into blocks: first the external nodes (those in other components), then the
    nodes in the cell's own component. A tile pairs an external block with itself or a later block.
    """

    def build_block_count_expr(condition: str) -> str:
        return f"ceil(sum(IF({condition}, weight, 0)) / {similarity.tile_rows})"

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        split_idx = np.count_nonzero(
            tile["block"].to_numpy() == tile["across"].to_numpy()
        )
        a, b = sketching.link_similar_groups(
            *decode_token_lists(tile["tokens"]),
            tile["component"].to_numpy(),
            split_idx,
            similarity.percent,
        )
        return pa.table({"a": a, "b": b})

    block_counts_df = cells_df.groupBy("cell").agg(
        *aliased_columns(
            outside=build_block_count_expr("component != cell"),
            inside=build_block_count_expr("component = cell"),
        )
    )
    block_expr = "IF(component = cell, outside + pmod(hash(node), inside), pmod(hash(node), outside))"
    paired_blocks_expr = (
        "sequence(0, IF(block < outside, outside + inside, outside) - 1)"
    )
    return (
        cells_df.join(materialize(block_counts_df.filter("outside > 0")), "cell")
        .selectExpr(
            "cell", "node", "component", "outside", "inside", f"{block_expr} AS block"
        )
        .join(shingles_df, "node")
        .selectExpr("*", f"explode({paired_blocks_expr}) AS partner")
        .selectExpr(
            "cell",
            "least(block, partner) AS across",
            "greatest(block, partner) AS down",
            "block",
            "component",
            "tokens",
        )
        .groupBy("cell", "across", "down")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )
