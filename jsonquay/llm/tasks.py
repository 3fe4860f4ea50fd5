"""Helpers for running NumPy code over text columns in bounded memory and building document keys."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jsonquay.llm.arrays import batch_slices
from jsonquay.session import default_settings

# Bytes of text processed at a time, small enough for the working arrays to stay in the CPU cache.
_SLICE_BYTES = 1 << 19
_ROW_BYTES = 64
_BATCH_BYTES = 4 << 20


def as_text(text: Column | str) -> Column:
    """Cast a column, given directly or by name, to string and replace NULL with an empty string."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def document_key(*extra_columns: Column) -> Column:
    """Build a composite key from ``doc_id``, which may be NULL or duplicated, and a content hash."""
    return F.struct(
        "doc_id", F.xxhash64(as_text("text"), *extra_columns).alias("content")
    )


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the user has already set a limit.

    Spark only exposes this as a session setting and reads it at execution time, so it stays set.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))


def map_texts(
    function: Callable[..., pa.Array],
    returns: str,
    text: Column | str,
    *extra_columns: Column
) -> Column:
    """Apply ``function`` as an Arrow UDF to small batches of whole texts."""
    limit_arrow_batch_bytes(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = text_batch_slices(columns[0])
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in slices]
        )

    return F.arrow_udf(apply_in_slices, returns)(as_text(text), *extra_columns)


def text_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that divide ``texts`` into small batches without splitting any text."""
    return batch_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, _SLICE_BYTES)


def map_partitions(
    frame: DataFrame,
    function: Callable[[Iterator[dict]], Iterator[dict]],
    returns: pa.Schema,
) -> DataFrame:
    """Apply ``function`` to each partition's row iterator, for work such as file I/O."""
    limit_arrow_batch_bytes(frame.sparkSession)
    binary_columns = [field.name for field in returns if field.type == pa.binary()]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in function(row for batch in batches for row in batch.to_pylist()):
            rows.append(row)
            buffered_bytes += _ROW_BYTES * len(row) + sum(
                len(row[name] or b"") for name in binary_columns
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, returns)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, returns)

    return frame.mapInArrow(process_partition, from_arrow_schema(returns))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files as soon as each action ends."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
