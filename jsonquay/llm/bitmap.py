"""Bitmap pre-filter for joins that match only a small subset of a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonquay.functions.sql import aliased_columns

# Maximum number of 64-bit words in the bitmap, which keeps it small enough to broadcast.
_FILTER_WORDS = 1 << 20


def add_bitmap_flag(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add a ``listed`` flag, true for every ``document`` in ``keys_df`` and a few false positives.

    Filtering on the flag before joining with ``keys_df`` avoids shuffling the other rows' text.
    Use an inner or outer join: Spark pushes semi and anti joins below the filter on ``listed``.
    """
    word = f"pmod(xxhash64(document), {_FILTER_WORDS}) AS word"
    bit = "hash(document) & 63"
    bitmap_df = keys_df.groupBy(F.expr(word)).agg(
        *aliased_columns(bits=f"bit_or(shiftleft(1L, {bit}))")
    )
    joined_df = rows.selectExpr("*", word).join(F.broadcast(bitmap_df), "word", "left")
    return joined_df.selectExpr(
        "* EXCEPT (word, bits)", f"bit_get(bits, {bit}) <=> 1 AS listed"
    )
