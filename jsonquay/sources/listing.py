"""List folders recursively on the executors, so that no single node holds the full listing."""

import posixpath
import time
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from jsonquay.functions.sql import literal
from jsonquay.scratch import materialize_and_measure
from jsonquay.session import repartition_across_cores
from jsonquay.storage import Folder, open_task_filesystem

# A NULL size marks a folder that has not been listed yet.
LISTING_COLUMNS = "root string, file_path string, size_bytes bigint"
_ROW_TYPE = pa.struct(
    {"root": pa.string(), "file_path": pa.string(), "size_bytes": pa.int64()}
)
_ROWS_PER_BATCH = 10_000

LISTING_TOTALS = {
    "files": "count(size_bytes)",
    "size_bytes": "coalesce(sum(size_bytes), 0)",
}


@dataclass(frozen=True)
class Listing:
    """File entries (``root``, relative ``file_path``, ``size_bytes``) with count and total size."""

    entries: DataFrame
    files: int
    size_bytes: int


def list_files(
    spark: SparkSession, *roots: str, seconds_per_task: float = 2.0
) -> Listing:
    """Recursively list all non-hidden files at or below ``roots``.

    Each task traverses its folders until a deadline and returns any it has not visited. These are
    repartitioned for the next round, so that one large subtree does not cause skew.
    """
    root_folders = [Folder(spark, root) for root in roots]
    if missing := [folder.location for folder in root_folders if not folder.exists()]:
        raise FileNotFoundError(f"{', '.join(missing)} does not exist")
    locations = ", ".join(literal(folder.location) for folder in root_folders)
    folders = spark.range(1, numPartitions=1).selectExpr(
        f"explode(array({locations})) AS root", "'' AS file_path"
    )
    file_dfs, file_count, size_bytes = [], 0, 0
    while True:
        listing_df = folders.mapInArrow(
            partial(_list_folder_batches, seconds_per_task), LISTING_COLUMNS
        )
        entries, totals = materialize_and_measure(
            listing_df, folders="count_if(size_bytes IS NULL)", **LISTING_TOTALS
        )
        file_dfs.append(entries.filter("size_bytes IS NOT NULL"))
        file_count = file_count + totals["files"]
        size_bytes = size_bytes + totals["size_bytes"]
        if not totals["folders"]:
            return Listing(reduce(DataFrame.union, file_dfs), file_count, size_bytes)
        folders = repartition_across_cores(
            entries.filter("size_bytes IS NULL"), "file_path"
        )
        seconds_per_task *= 4


def open_root(root: str) -> tuple[FileSystem, str, FileInfo | None]:
    """Return the file system, the base for relative paths, and the root's info if it is a file."""
    filesystem, base = open_task_filesystem(root)
    info = filesystem.get_file_info(base)
    return (
        (filesystem, posixpath.dirname(base), info)
        if info.is_file
        else (filesystem, base, None)
    )


def _list_folder_batches(
    seconds: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    deadline = time.monotonic() + seconds
    cached_open = cache(open_root)
    rows = (
        (folder["root"], path, size)
        for batch in batches
        for folder in batch.to_pylist()
        for path, size in _walk_until_deadline(
            *cached_open(folder["root"]), folder["file_path"], deadline
        )
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ROW_TYPE))


def _walk_until_deadline(
    filesystem: FileSystem,
    base: str,
    root_file: FileInfo | None,
    start_path: str,
    deadline: float,
) -> Iterator[tuple[str, int | None]]:
    if root_file:
        yield root_file.base_name, root_file.size
        return
    pending_folders = deque([start_path])
    while pending_folders:
        folder = pending_folders.popleft()
        selector = FileSelector(posixpath.join(base, folder), allow_not_found=True)
        for info in filesystem.get_file_info(selector):
            if info.base_name.startswith(("_", ".")):
                continue
            path = posixpath.join(folder, info.base_name)
            if info.type == FileType.Directory:
                pending_folders.append(path)
            elif info.is_file:
                yield path, info.size
        if time.monotonic() >= deadline:
            break
    yield from ((folder, None) for folder in pending_folders)
