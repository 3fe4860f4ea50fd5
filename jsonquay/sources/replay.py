"""Restore a snapshot's data to files, so that jobs can read it as they do in production.

Files are written on the executors. Writes are idempotent: a retried task writes the same content
to the same paths.
"""

import os
import posixpath
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

from jsonquay.functions.paths import self_and_ancestors
from jsonquay.functions.sql import literal, aliased_columns, substitute
from jsonquay.scratch import materialize
from jsonquay.session import run_tasks, repartition_across_cores
from jsonquay.storage import Folder, open_task_filesystem

# Larger batches are split into multiple files, so that no single task writes the whole batch.
_LINES_PER_FILE = 20_000

_FileWriter = Callable[[FileSystem, str, Iterator[pa.RecordBatch]], None]


def encode_path(path: str) -> str:
    """Return a SQL expression that encodes an object store key as a portable file system path.

    Ordinary paths are unchanged. Special characters are percent-encoded, overlong segments are
    split with ``@/@``, and ``~`` is appended to empty or reserved names.
    """
    encoded = f"url_encode({path})"
    for escape, character in (("%2F", "/"), ("%3D", "="), ("+", " ")):
        encoded = f"replace({encoded}, '{escape}', '{character}')"
    escaped = substitute(encoded, r"((?<![^/])\.{0,2}|\._COPYING_)(?![^/])", "$1~")
    return substitute(escaped, "[^/]{200}(?=[^/])", "$0@/@")


def decode_path(path: str) -> str:
    """Return a SQL expression that reverses :func:`encode_path`.

    Any file ID suffix added by :func:`with_encoded_paths` is also removed.
    """
    return "url_decode({})".format(substitute(path, r"@/@|~-?\d*", ""))


def with_encoded_paths(files: DataFrame) -> DataFrame:
    """Add a ``destination`` column with the encoded path to restore each file to.

    If a path is duplicated or collides with a folder, the file ID is appended to it.
    """
    path_prefixes = files.selectExpr(
        "file_path AS owner", f"explode({self_and_ancestors('file_path')}) AS file_path"
    )
    collisions = (
        path_prefixes.groupBy("file_path")
        .agg(*aliased_columns(clashes="count(*) > 1 AND bool_or(owner = file_path)"))
        .filter("clashes")
    )
    destination = encode_path("file_path")
    if not collisions.isEmpty():
        files = files.join(materialize(collisions), "file_path", "left")
        destination = f"concat({destination}, IF(clashes, concat('~', file_id), ''))"
    return files.selectExpr("*", f"{destination} AS destination")


def restore_documents(files: DataFrame, location: str) -> None:
    """Write each ``body`` to its ``destination``, setting local files' mtime to ``modified_at``."""
    mtime_expr = "CAST(modified_at - TIMESTAMP_NTZ '1970-01-01' AS BIGINT)"
    content_df = files.selectExpr(
        "destination",
        "CAST(body AS BINARY) AS content",
        f"{mtime_expr} AS modified_seconds",
    )
    _write_files(content_df, location, _write_document)


def to_single_line(text: str) -> str:
    """Return a SQL expression that puts text on one line without changing how it parses as JSON.

    Newlines become tabs, which JSON treats the same way. A leading byte order mark is prefixed
    with a space so that Spark's reader does not strip it.
    """
    single_line = f"replace({text}, '\\n', '\\t')"
    return f"concat(IF(startswith({text}, '\\uFEFF'), ' ', ''), {single_line})"


def restore_batches(lines: DataFrame, location: str) -> None:
    """Write each batch's lines in order, using file names :func:`batch_id_from_path` can parse."""
    content_df = lines.selectExpr(
        f"concat('batch', batch_id, '.', line_no DIV {_LINES_PER_FILE}, '.jsonl') AS destination",
        f"CAST(concat({to_single_line('line_text')}, '\\n') AS BINARY) AS content",
        "line_no",
    )
    sorted_df = repartition_across_cores(
        content_df, "destination"
    ).sortWithinPartitions("destination", "line_no")
    _write_files(sorted_df, location, _write_text)


def batch_id_from_path(path: str) -> str:
    """Return a SQL expression for the ``batch_id`` of a file written by :func:`restore_batches`."""
    return "bigint(regexp_extract({}, {}, 1))".format(path, literal(r"\Abatch(-?\d+)"))


def restore_data_files(df: DataFrame, location: str) -> None:
    """Write one Parquet file per ``destination``, excluding that column from the output."""
    sorted_df = repartition_across_cores(df, "destination").sortWithinPartitions(
        "destination"
    )
    _write_files(sorted_df, location, _write_parquet)


def deliver_in_waves(df: DataFrame, inbox: str, waves: int = 2) -> Iterator[int]:
    """Randomly split rows into waves and deliver them to ``inbox`` as Parquet files.

    Yield each wave's index after its files have been moved into place.
    """
    spark = df.sparkSession
    landing = Folder(spark, inbox)
    bucketed_df = df.selectExpr("*", f"int(rand(0) * {waves}) AS wave")
    bucketed_df.write.partitionBy("wave").parquet(landing.child("_waiting"))
    for wave in range(waves):
        staging = Folder(spark, landing.child(f"_waiting/wave={wave}"))
        for entry in staging.entries() if staging.exists() else ():
            staging.move(entry.name, landing.child(f"{wave}-{entry.name}"))
        yield wave


def _write_files(df: DataFrame, location: str, write: _FileWriter) -> None:
    """Call ``write`` on the executors for each run of rows with the same ``destination``."""
    folder = Folder(df.sparkSession, location)
    folder.create()
    run_tasks(df, partial(_write_by_destination, folder.location, write))


def _write_by_destination(
    location: str, write: _FileWriter, batches: Iterator[pa.RecordBatch]
) -> None:
    filesystem, base = open_task_filesystem(location)
    create_folder = lru_cache(1024)(filesystem.create_dir)
    for destination, runs in groupby(_split_by_destination(batches), key=itemgetter(0)):
        path = f"{base}/{destination}"
        create_folder(posixpath.dirname(path))
        write(filesystem, path, (rows for _, rows in runs))


def _split_by_destination(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["destination"])
        rows = batch.drop_columns("destination")
        ends = runs.run_ends.to_pylist()
        for destination, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield destination, rows[start:end]


def _write_text(
    filesystem: FileSystem, path: str, runs: Iterator[pa.RecordBatch]
) -> None:
    with filesystem.open_output_stream(path, compression=None) as stream:
        for rows in runs:
            stream.write(b"".join(rows["content"].to_pylist()))


def _write_document(
    filesystem: FileSystem, path: str, runs: Iterator[pa.RecordBatch]
) -> None:
    document = next(runs)
    _write_text(filesystem, path, iter([document]))
    if isinstance(filesystem, LocalFileSystem):
        mtime = document["modified_seconds"][0].as_py()
        os.utime(path, (mtime, mtime))


def _write_parquet(
    filesystem: FileSystem, path: str, runs: Iterator[pa.RecordBatch]
) -> None:
    first_batch = next(runs)
    with pq.ParquetWriter(path, first_batch.schema, filesystem=filesystem) as writer:
        writer.write_batch(first_batch)
        for rows in runs:
            writer.write_batch(rows)
