"""Read a corpus of documents and related tables from a folder of Parquet datasets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonquay.storage import escape_glob

# Weights assigned round-robin to the sources, sorted in code point order.
SOURCE_WEIGHTS = (5, 2, 1)

# Maps each task to (number of folds, index of the fold held out from training).
_FOLDS = {"toxic": (5, 0), "quality": (4, 2), "language": (7, 2)}


def held_out(task: str) -> Column:
    """Return a predicate for whether ``doc_id`` is in the held-out evaluation fold for ``task``."""
    num_folds, held_out_fold = _FOLDS[task]
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {held_out_fold}")


@dataclass(frozen=True)
class Corpus:
    """The tables in ``folder``, each stored as ``<name>.parquet``.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
    toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding), ``pages`` (page_id,
    url, html) and ``conversations`` (conv_id, turn, role, text).
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named table without transforming it."""
        return self.spark.read.parquet(escape_glob(f"{self.folder}/{name}.parquet"))

    def training_labels(self, task: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for ``toxic`` or ``quality``, excluding held-out rows."""
        return (
            self.table("labels")
            .filter(~held_out(task))
            .selectExpr("doc_id", f"{task} AS label")
        )
