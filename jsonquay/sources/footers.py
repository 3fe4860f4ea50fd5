"""Read Parquet footer metadata on the executors."""

from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from jsonquay.session import create_local_dataframe, repartition_across_cores
from jsonquay.sources.listing import list_files
from jsonquay.storage import open_task_filesystem

_COLUMN = pa.struct({"column_name": pa.string(), "column_type": pa.string()})
_DESCRIPTION = pa.schema(
    {
        "root": pa.string(),
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "row_count": pa.int64(),
        "codec": pa.string(),
        "stored_columns": pa.list_(_COLUMN),
    }
)


def describe_data_files(spark: SparkSession, *locations: str) -> DataFrame:
    """List the files in ``locations`` with their ``row_count``, ``codec`` and ``stored_columns``.

    Spark's reader uses a single schema per folder, which hides schema drift between files. The
    three added columns are NULL for non-Parquet files.
    """
    listing = repartition_across_cores(
        list_files(spark, *locations).entries, "file_path"
    )
    return listing.mapInArrow(_describe, from_arrow_schema(_DESCRIPTION))


def find_folders_with_rows(spark: SparkSession, locations: Iterable[str]) -> list[str]:
    """Return the folders that directly contain a non-empty Parquet file.

    Each folder's scan stops at the first match.
    """
    folders = repartition_across_cores(
        create_local_dataframe(spark, zip(locations), "root string"), "root"
    )
    return [
        row.root
        for row in folders.mapInArrow(
            _filter_folders_with_rows, folders.schema
        ).collect()
    ]


def _filter_folders_with_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(
            pa.array(map(_has_rows, batch["root"].to_pylist()), pa.bool_())
        )


def _has_rows(location: str) -> bool:
    filesystem, base = open_task_filesystem(location)
    return any(
        _read_footer(filesystem, info.path).get("row_count")
        for info in filesystem.get_file_info(FileSelector(base))
        if info.is_file and not info.base_name.startswith(("_", "."))
    )


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = batch.to_pylist()
        roots = {
            root: open_task_filesystem(root)
            for root in {file["root"] for file in files}
        }
        for file in files:
            filesystem, base = roots[file["root"]]
            file.update(_read_footer(filesystem, f"{base}/{file['file_path']}"))
        yield pa.RecordBatch.from_pylist(files, _DESCRIPTION)


def _read_footer(filesystem: FileSystem, path: str) -> dict[str, Any]:
    try:
        footer = pq.read_metadata(path, filesystem=filesystem)
    except pa.ArrowInvalid:
        return {}
    codec = (
        footer.row_group(0).column(0).compression.lower()
        if footer.num_row_groups
        else None
    )
    return {
        "row_count": footer.num_rows,
        "codec": "none" if codec == "uncompressed" else codec,
        "stored_columns": [
            {"column_name": field.name, "column_type": spark_type_name(field.type)}
            for field in footer.schema.to_arrow_schema()
        ],
    }


def spark_type_name(stored: pa.DataType) -> str:
    """Return the Spark name of an Arrow type, or the Arrow name if Spark has no equivalent."""
    # Arrow reports Spark's timezone-aware INT96 timestamps as timezone-naive nanoseconds.
    prefer_ntz = "timestamp[ns]" not in str(stored)
    try:
        return from_arrow_type(stored, prefer_timestamp_ntz=prefer_ntz).simpleString()
    except TypeError:
        return str(stored)
