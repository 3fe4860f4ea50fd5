"""Read landing data from a single file or recursively from a folder.

Hidden files and folders are skipped, any extension is accepted, and no partition columns are
inferred from folders like ``dt=...``. ``file_path`` is relative to the source. Text that is not
valid UTF-8 is read as NULL.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from jsonquay.functions.paths import is_hidden
from jsonquay.functions.sql import literal, utf8_text
from jsonquay.sources.fetching import fetch_documents, fetch_lines
from jsonquay.sources.listing import Listing, list_files
from jsonquay.storage import Folder, escape_glob

# A file stream ignores files more than maxFileAge older than the newest one it has seen.
# This value effectively disables that limit.
_MAX_FILE_AGE = "3650000d"


def read_documents(
    spark: SparkSession, source: str, *, where: str = "true", strict: bool = False
) -> DataFrame:
    """Read one row per file, including empty files, using :func:`fetch_documents`.

    Only files whose ``file_path`` satisfies the SQL predicate ``where`` are opened.
    """
    return fetch_documents(_list_matching_files(spark, source, where), strict)


def read_lines(
    spark: SparkSession, source: str, *, where: str = "true", strict: bool = False
) -> DataFrame:
    """Read one row per line using :func:`fetch_lines`, filtering as in :func:`read_documents`."""
    return fetch_lines(_list_matching_files(spark, source, where), strict)


def stream_lines(
    spark: SparkSession, source: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from Spark's file source, processing each path once regardless of its age."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    scan = reader.text(escape_glob(source), lineSep="\n")
    return _select_visible_files(scan, source, f"{utf8_text('value')} AS line_text")


def relative_path(spark: SparkSession, source: str) -> str:
    """Return a SQL expression for a row's input file path, relative to ``source``."""
    root = Folder(spark, source)
    if root.is_file():
        return literal(root.location.rpartition("/")[2])
    # Avoid regular expressions because this is evaluated for every line.
    uri = "replace(replace(_metadata.file_path, ':///', ':/'), '+', '%2B')"
    return f"substr(url_decode({uri}), {len(root.location) + 2})"


def _list_matching_files(spark: SparkSession, source: str, where: str) -> Listing:
    listing = list_files(spark, source)
    return replace(listing, entries=listing.entries.filter(where))


def _select_visible_files(scan: DataFrame, source: str, text_expr: str) -> DataFrame:
    path_expr = relative_path(scan.sparkSession, source)
    return scan.selectExpr(f"{path_expr} AS file_path", text_expr).filter(
        f"NOT {is_hidden('file_path')}"
    )
