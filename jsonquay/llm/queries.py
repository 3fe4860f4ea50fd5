"""Queries that run each operator on a full table in a corpus folder and return compact results."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonquay.llm.capture_index import build_archive
from jsonquay.llm.corpus import SOURCE_WEIGHTS, Corpus, held_out
from jsonquay.llm.decontamination import find_overlaps
from jsonquay.llm.language_model import score_corpus
from jsonquay.llm.mixing import mix_sources
from jsonquay.llm.near_duplicates import Similarity, near_duplicate_groups
from jsonquay.llm.pivot_search import build_pivot_table, quantize
from jsonquay.llm.quality import text_statistics, train_quality
from jsonquay.llm.secret_scan import PATTERNS, train_scanner
from jsonquay.llm.toxicity import train_toxicity
from jsonquay.scratch import materialize, scratch_location


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the sources by weight, and report the number of words sampled from each document."""
    return mix_sources(Corpus(spark, sf_dir).table("documents"), SOURCE_WEIGHTS).usage()


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five inner product matches for every 50th embedding, excluding itself."""
    embeddings_df = Corpus(spark, sf_dir).table("embeddings")
    vectors_df = embeddings_df.select("vec_id", quantize("embedding").alias("vector"))
    queries_df = vectors_df.filter("vec_id % 50 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return build_pivot_table(vectors_df).top_k(queries_df, 5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the secrets in each document, and count and hash the pattern-matched spans."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs_df = Corpus(spark, sf_dir).table("documents")
    pattern_matches_expr = format_spans("filter(found, s -> s.kind != 'tagged')")
    return docs_df.select(
        "doc_id", train_scanner(docs_df).spans().alias("found")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({pattern_matches_expr}, 256) AS base_sha256",
        f"{format_spans('found')} AS spans",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive and index every page, then look up each URL and read back its records."""
    pages_df = Corpus(spark, sf_dir).table("pages")
    records_df = build_archive(
        pages_df, scratch_location(spark), datetime.now(UTC)
    ).records(pages_df)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels, and score every document."""
    corpus = Corpus(spark, sf_dir)
    docs_df = corpus.table("documents")
    model = train_toxicity(docs_df, corpus.training_labels("toxic"))
    return _build_predictions(docs_df, "toxic", model.score(), 0.5)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality model on 75% of the labels, and score every document."""
    corpus = Corpus(spark, sf_dir)
    docs_df = corpus.table("documents")
    statistics_df = materialize(
        docs_df.select("doc_id", text_statistics().alias("statistics"))
    )
    model = train_quality(statistics_df, corpus.training_labels("quality"))
    return _build_predictions(statistics_df, "quality", model.score("statistics"), 0.7)


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on three-word shingles."""
    docs_df = Corpus(spark, sf_dir).table("documents")
    return near_duplicate_groups(docs_df, Similarity(shingle_words=3, percent=85))


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a trigram language model on 6/7 of the documents, and score every document."""
    result = score_corpus(
        Corpus(spark, sf_dir).table("documents"), ~held_out("language")
    )
    train_tokens_col = F.lit(result.train_tokens).cast("bigint").alias("train_tokens")
    return result.scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens_col,
        "base_score",
        "score",
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    corpus = Corpus(spark, sf_dir)
    return find_overlaps(
        corpus.table("documents"), corpus.table("benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _build_predictions(
    docs_df: DataFrame, task: str, score_col: Column, threshold: float
) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", held_out(task).alias("held_out"), score_col.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
