"""List, count and read the Parquet files of a table's partitions on the executors.

Spark's reader collects every file's status on the driver, which does not scale to tables with
millions of small files. This module keeps the listing in a DataFrame throughout.
"""

import re
from collections.abc import Iterator, Mapping
from functools import cache, partial
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from jsonquay.scratch import materialize
from jsonquay.session import create_local_dataframe, repartition_across_cores
from jsonquay.sources.footers import spark_type_name
from jsonquay.storage import open_task_filesystem

_LISTED = pa.schema(
    {
        "value": pa.string(),
        "root": pa.string(),
        "path": pa.string(),
        "size_bytes": pa.int64(),
    }
)
_INSPECTED = pa.schema(
    [*_LISTED, ("row_count", pa.int64()), ("as_declared", pa.bool_())]
)

# File names that Spark's reader ignores.
_UNREAD = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)

_BATCH_ROWS = 4096
_BATCH_BYTES = 4 << 20
_ARRAY_BYTES = 1024


def inspect_partitions(
    spark: SparkSession, locations: Mapping[str, str], declared: StructType
) -> DataFrame:
    """List the files Spark reads for each partition ``value``, with ``size_bytes`` and ``path``.

    ``row_count`` is NULL for non-Parquet files. ``as_declared`` is true if a file matches the
    declared schema without conversion and can therefore be passed to :func:`read_files`.
    """
    folders = repartition_across_cores(
        create_local_dataframe(spark, locations.items(), "value string, root string"),
        "root",
    )
    files = repartition_across_cores(
        folders.mapInArrow(_list_partition_files, from_arrow_schema(_LISTED)), "path"
    )
    return materialize(
        files.mapInArrow(
            partial(_inspect_footers, declared), from_arrow_schema(_INSPECTED)
        )
    )


def read_files(files: DataFrame, declared: StructType) -> DataFrame:
    """Read inspected files, adding the partition value (``_value``) and a path hash (``_file``).

    Declared columns missing from a file are filled with NULL.
    """
    tagged_files = files.selectExpr(
        "root", "path", "value AS _value", "xxhash64(path) AS _file"
    )
    schema = StructType([*declared, *tagged_files.schema[2:]]).toNullable()
    return repartition_across_cores(tagged_files, "path").mapInArrow(
        partial(_read_batches, to_arrow_schema(schema)), schema
    )


def _list_partition_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for folder in (folder for batch in batches for folder in batch.to_pylist()):
        filesystem, base = open_task_filesystem(folder["root"])
        files = (
            folder | {"path": info.path, "size_bytes": info.size}
            for info in filesystem.get_file_info(
                FileSelector(base, allow_not_found=True)
            )
            if info.is_file and info.size and not _UNREAD.fullmatch(info.base_name)
        )
        while chunk := list(islice(files, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, _LISTED)


def _inspect_footers(
    declared: StructType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cached_open = cache(open_task_filesystem)
    matches_schema = cache(partial(_matches_declared_schema, declared))
    for batch in batches:
        files = batch.to_pylist()
        for file in files:
            try:
                footer = pq.read_metadata(
                    file["path"], filesystem=cached_open(file["root"])[0]
                )
            except pa.ArrowInvalid:
                continue
            stored = footer.schema.to_arrow_schema()
            file["row_count"] = footer.num_rows
            file["as_declared"] = matches_schema(
                tuple(zip(stored.names, stored.types)), _is_julian(footer)
            )
        yield pa.RecordBatch.from_pylist(files, _INSPECTED)


def _matches_declared_schema(
    declared: StructType, stored: tuple[tuple[str, pa.DataType], ...], julian: bool
) -> bool:
    """Return whether each declared column matches by name and type, or is absent with no default.

    Date and timestamp columns never match if the file may use the Julian calendar.
    """
    for field in declared:
        expected_type = field.dataType.simpleString()
        matches = [
            (name, spark_type_name(dtype))
            for name, dtype in stored
            if name.lower() == field.name.lower()
        ]
        if matches != [(field.name, expected_type)] and (
            matches or "EXISTS_DEFAULT" in field.metadata
        ):
            return False
        if julian and ("date" in expected_type or "timestamp" in expected_type):
            return False
    return True


def _is_julian(footer: pq.FileMetaData) -> bool:
    """Return whether early dates may use the legacy Julian calendar, as in Spark before 3.1."""
    metadata = footer.metadata or {}
    version = re.findall(rb"\d+", metadata.get(b"org.apache.spark.version", b"3.1"))
    has_legacy_flag = any(
        key.startswith(b"org.apache.spark.legacy") for key in metadata
    )
    return has_legacy_flag or tuple(map(int, version)) < (3, 1)


def _read_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield record batches, coalescing small files and splitting large ones."""
    buffer, buffered_bytes = [], 0
    for rows in _pieces(schema, batches):
        buffer.append(rows)
        buffered_bytes += rows.get_total_buffer_size() + _ARRAY_BYTES * len(schema)
        if buffered_bytes >= _BATCH_BYTES:
            yield from pa.Table.from_batches(
                buffer, schema
            ).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    yield from pa.Table.from_batches(buffer, schema).combine_chunks().to_batches()


def _pieces(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cached_open = cache(open_task_filesystem)
    types = dict(zip(schema.names[:-2], schema.types))
    for root, path, *tags in (
        file for batch in batches for file in zip(*batch.columns)
    ):
        with cached_open(root.as_py())[0].open_input_file(path.as_py()) as source:
            file = pq.ParquetFile(
                source,
                buffer_size=1 << 16,
                pre_buffer=False,
                coerce_int96_timestamp_unit="us",
                page_checksum_verification=True,
            )
            for rows in file.iter_batches(
                _BATCH_ROWS, columns=list(types), use_threads=False
            ):
                stored_columns = dict(zip(rows.schema.names, rows.columns))
                columns = [
                    _conform_column(stored_columns.get(name), dtype, len(rows))
                    for name, dtype in types.items()
                ]
                tag_columns = [pa.repeat(tag, len(rows)) for tag in tags]
                yield pa.RecordBatch.from_arrays(columns + tag_columns, schema=schema)


def _conform_column(
    column: pa.Array | None, target_type: pa.DataType, length: int
) -> pa.Array:
    if column is None:
        return pa.nulls(length, target_type)
    return column if column.type == target_type else column.cast(target_type)
