"""Build training blocks from raw documents: filter, deduplicate, decontaminate, mask and mix.

Each stage consumes the full output of the previous one. NULL and empty texts are treated as clean
and match no other document, but contribute no words to the mix. The second stage keeps one copy of
duplicate rows. Extra columns, whatever their names, pass through unchanged until the last stage.
Empty input produces no blocks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonquay.llm.corpus import SOURCE_WEIGHTS, Corpus
from jsonquay.llm.decontamination import drop_contaminated
from jsonquay.llm.mixing import mix_sources
from jsonquay.llm.near_duplicates import drop_near_duplicates
from jsonquay.llm.secret_scan import train_scanner
from jsonquay.llm.toxicity import drop_toxic, train_toxicity
from jsonquay.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled corpus and drop the documents it flags."""
    corpus = Corpus(spark, sf_dir)
    model = train_toxicity(corpus.table("documents"), corpus.training_labels("toxic"))
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars`` where the text changed. No documents are dropped."""
    masked = train_scanner(docs).masked()
    n_chars = F.when(masked != F.col("text"), F.length(masked)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": masked, "n_chars": n_chars})


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into blocks and sample the blocks for each shard by source weight."""
    return mix_sources(docs, SOURCE_WEIGHTS).blocks()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training blocks from the corpus in ``sf_dir``, materializing each stage as Parquet."""
    docs = Corpus(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
