"""Maintenance jobs for a table's Parquet files. None of them modifies row data."""

import posixpath
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from jsonquay.functions.sql import identifier, literal, aliased_columns
from jsonquay.operators.validation import compare_columns
from jsonquay.scratch import materialize
from jsonquay.session import (
    run_in_parallel,
    create_local_dataframe,
    small_file_settings,
    run_tasks,
    repartition_across_cores,
)
from jsonquay.sinks.files import CODECS, write_parquet
from jsonquay.sinks.partitions import get_partition_column, replace_partitions
from jsonquay.sinks.table import Table
from jsonquay.sources.footers import describe_data_files
from jsonquay.sources.partition_files import inspect_partitions, read_files
from jsonquay.storage import Folder, open_task_filesystem, escape_glob

_NULL_PARTITION = literal("__HIVE_DEFAULT_PARTITION__")


class CompactionError(RuntimeError):
    """Raised when a compaction is aborted. The table keeps its original files."""


class PartitionFileStats(NamedTuple):
    """Pre-compaction statistics. An unpartitioned table is one partition with an empty value."""

    value: str
    files: int
    rows: int
    compacted: bool


def compact(
    table: Table,
    files_per_million_rows: int = 1,
    file_bytes: int = 128 << 20,
    least_file_rows: int = 100_000,
) -> list[PartitionFileStats]:
    """Compact the partitions whose file count exceeds the ``files_per_million_rows`` limit.

    Output files target ``file_bytes`` in size, subject to that limit, and are not split below
    ``least_file_rows`` rows. The table switches to the new files only if the row counts match.

    Other partitions are untouched unless their directory is an ancestor of a compacted one. Those
    are relocated too, or Spark would list all the replaced files under them on every table read.
    """
    spark, storage = table.spark, table.storage()
    column = get_partition_column(table) if storage.partition_types else None
    values = table.partition_values() if column else []
    locations = {value: table.partition_location({column: value}) for value in values}
    max_files_sql = f"{files_per_million_rows} * ceil(sum(row_count) / 1000000)"
    target_files_sql = (
        f"least(sum(size_bytes) / {file_bytes}, sum(row_count) / {least_file_rows})"
    )
    with small_file_settings(spark):
        rows = table.read() if column else _read_all_stored_columns(table)
        if column and storage.provider == "parquet":
            files = inspect_partitions(spark, locations, rows.drop(column).schema)
            files = files.where("row_count IS DISTINCT FROM 0")
        else:
            files = _inspect_files_with_spark(rows, column)
        aggregations = aliased_columns(
            files="count(*)",
            rows="sum(row_count)",
            fragmented=f"count(*) > {max_files_sql}",
            parts=f"least(ceil({target_files_sql}), {max_files_sql})",
            as_declared="bool_and(as_declared)",
            unreadable="min(IF(row_count IS NULL, path, NULL))",
        )
        stats = files.groupBy("value").agg(*aggregations).collect()
        if unreadable := [
            partition.unreadable for partition in stats if partition.unreadable
        ]:
            raise CompactionError(f"{min(unreadable)} is not a Parquet file")
        to_rewrite = {partition.value for partition in stats if partition.fragmented}
        to_rewrite |= _find_ancestor_partitions(locations, to_rewrite)
        if selected := [
            partition for partition in stats if partition.value in to_rewrite
        ]:
            parts = {partition.value: partition.parts for partition in selected}
            compacted_df = _merged(
                _read_partition_rows(selected, rows, files, column), parts
            )
            expected_rows = sum(partition.rows for partition in selected)
            if column:
                replace_partitions(
                    table, compacted_df, list(parts), expected_rows, cluster=False
                )
            else:
                _replace_files(table, compacted_df, expected_rows)
    return sorted(
        PartitionFileStats(*partition[:3], partition.value in to_rewrite)
        for partition in stats
    )


def rewrite_drifted(table: Table) -> DataFrame:
    """Rewrite files whose column types differ from the table schema; return their ``file_path``.

    Each file is replaced in place, so rows are never missing or duplicated during the rewrite.
    The originals are backed up to the table's hidden ``_originals`` directory.
    """
    spark, storage = table.spark, table.storage()
    root = Folder(spark, storage.location)
    comparison_df = compare_columns(
        describe_data_files(spark, root.location), storage.column_types
    )
    drifted_df = materialize(
        comparison_df.where("status = 'type_mismatch'").select("file_path").distinct()
    )
    backup = f"_originals/{uuid.uuid4().hex}"
    run_tasks(
        repartition_across_cores(drifted_df, "file_path"),
        partial(
            _cast_files,
            root.location,
            backup,
            _get_arrow_column_types(table),
            storage.codec,
        ),
    )
    table.refresh()
    return drifted_df


def compare_codecs(
    rows: DataFrame, location: str, codecs: Sequence[str] = CODECS
) -> DataFrame:
    """Write ``id`` and ``name`` to one directory per codec, then read back counts and sizes."""
    spark = rows.sparkSession

    def write_and_measure(codec: str) -> DataFrame:
        folder = Folder(spark, f"{location}/{codec}")
        write_parquet(rows, folder.location, codec)
        stored_df = spark.read.schema(rows.schema).parquet(escape_glob(folder.location))
        return stored_df.selectExpr(
            f"{literal(codec)} AS codec",
            "count(*) AS row_count",
            "count(DISTINCT id) AS distinct_ids",
            "coalesce(sum(octet_length(concat_ws('', id, name))), 0) AS text_bytes",
            f"{folder.size_bytes()}L AS stored_bytes",
        )

    results = run_in_parallel(
        spark, *(partial(write_and_measure, codec) for codec in codecs)
    )
    return reduce(DataFrame.union, results)


def _read_all_stored_columns(table: Table) -> DataFrame:
    """Read an unpartitioned table, including stored columns that are not in its schema."""
    location = table.storage().location
    files = describe_data_files(table.spark, location)
    if bad_file := files.where("row_count IS NULL OR contains(file_path, '/')").first():
        problem = (
            "is not a Parquet file"
            if bad_file.row_count is None
            else "lies in a subfolder"
        )
        raise CompactionError(f"{location}/{bad_file.file_path} {problem}")
    if not table.read().inputFiles():
        return table.read()
    return table.spark.read.parquet(escape_glob(location), mergeSchema=True)


def _partition_value_sql(column: str | None) -> str:
    """Return a SQL expression for a row's partition value in the catalog's format."""
    return (
        f"coalesce(string({identifier(column)}), {_NULL_PARTITION})" if column else "''"
    )


def _inspect_files_with_spark(rows: DataFrame, column: str | None) -> DataFrame:
    """Return per-file stats like ``inspect_partitions``, for tables that need Spark's reader."""
    file_columns = aliased_columns(
        value=_partition_value_sql(column),
        path="_metadata.file_path",
        size_bytes="_metadata.file_size",
    )
    return rows.groupBy(*file_columns).agg(
        *aliased_columns(row_count="count(*)", as_declared="false")
    )


def _find_ancestor_partitions(
    locations: Mapping[str, str], values: Collection[str]
) -> set[str]:
    """Return the partitions whose directory is an ancestor of any partition in ``values``."""
    selected = (location for value, location in locations.items() if value in values)
    ancestors = {
        path
        for child in selected
        for path in accumulate(child.split("/")[:-1], "{}/{}".format)
    }
    return {value for value, location in locations.items() if location in ancestors}


def _read_partition_rows(
    partitions: list[Row], rows: DataFrame, files: DataFrame, column: str | None
) -> DataFrame:
    """Read the given partitions, adding ``_value`` (partition value) and ``_file`` (path hash).

    Spark's reader is used only for partitions that need type conversion.
    """
    converted_df = rows.selectExpr(
        "*",
        f"{_partition_value_sql(column)} AS _value",
        "xxhash64(_metadata.file_path) AS _file",
    ).where(F.col("_value").isin([p.value for p in partitions if not p.as_declared]))
    if not (conforming_values := [p.value for p in partitions if p.as_declared]):
        return converted_df
    conforming_df = read_files(
        files.where(F.col("value").isin(conforming_values)), rows.drop(column).schema
    )
    partition_key = F.expr(f"nullif(_value, {_NULL_PARTITION})").cast(
        rows.schema[column].dataType
    )
    return converted_df.unionByName(conforming_df.withColumn(column, partition_key))


def _merged(rows: DataFrame, parts: dict[str, int]) -> DataFrame:
    """Repartition the rows of each ``_value`` into at most ``parts[value]`` Spark partitions.

    Partition IDs are assigned explicitly, because range sampling would read every file twice.
    """
    id_ranges = zip(parts, parts.values(), accumulate(parts.values(), initial=0))
    id_ranges_df = create_local_dataframe(
        rows.sparkSession, id_ranges, "_value string, _parts bigint, _first bigint"
    )
    return (
        rows.join(F.broadcast(id_ranges_df), "_value")
        .repartitionById(
            sum(parts.values()), F.expr("int(_first + pmod(_file, _parts))")
        )
        .drop("_value", "_parts", "_first", "_file")
    )


def _replace_files(table: Table, rows: DataFrame, expected_rows: int) -> None:
    generation = table.storage().new_generation()
    write_parquet(rows, generation)
    if table.spark.read.parquet(escape_glob(generation)).count() != expected_rows:
        raise CompactionError("the row count changed")
    table.switch({"": generation})
    table.refresh()


def _get_arrow_column_types(table: Table) -> dict[str, pa.DataType]:
    return {
        field.name.lower(): field.type for field in to_arrow_schema(table.read().schema)
    }


def _cast_files(
    location: str,
    backup: str,
    declared: dict[str, pa.DataType],
    codec: str,
    drifted: Iterator[pa.RecordBatch],
) -> None:
    filesystem, base = open_task_filesystem(location)
    for name in (name for batch in drifted for name in batch["file_path"].to_pylist()):
        path = f"{base}/{name}"
        backup_path = f"{base}/{backup}/{name}"
        stored = pq.read_schema(path, filesystem=filesystem)
        if stored.types == _apply_declared_types(stored, declared).types:
            # Already rewritten by a previous attempt of this task.
            continue
        temp_path = _write_temp_file(
            filesystem, path, _apply_declared_types(stored, declared), codec
        )
        filesystem.create_dir(posixpath.dirname(backup_path))
        filesystem.copy_file(path, backup_path)
        # Hadoop keeps a checksum next to each local file; it must move with the original.
        if filesystem.get_file_info(_checksum_path(path)).is_file:
            filesystem.move(_checksum_path(path), _checksum_path(backup_path))
        filesystem.move(temp_path, path)


def _checksum_path(path: str) -> str:
    return "{}/.{}.crc".format(*posixpath.split(path))


def _apply_declared_types(
    stored: pa.Schema, declared: dict[str, pa.DataType]
) -> pa.Schema:
    return pa.schema(
        (field.name, declared.get(field.name.lower(), field.type)) for field in stored
    )


def _write_temp_file(
    filesystem: FileSystem, path: str, schema: pa.Schema, codec: str
) -> str:
    """Cast a file's rows to ``schema`` and write them to a hidden file in the same directory."""
    temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}.draft"
    with (
        pq.ParquetFile(path, filesystem=filesystem) as file,
        pq.ParquetWriter(
            temp_path, schema, filesystem=filesystem, compression=codec
        ) as writer,
    ):
        for row_group in range(file.num_row_groups):
            writer.write_table(
                file.read_row_group(row_group, use_threads=False).cast(schema)
            )
    return temp_path
