"""Keep a table's catalog partitions in sync with its folders."""

from collections.abc import Collection
from datetime import date
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from jsonquay.functions.paths import parent_folder
from jsonquay.sinks.files import cluster_by_partition
from jsonquay.sinks.table import RefreshError, Storage, Table, get_base_location
from jsonquay.sources.footers import find_folders_with_rows
from jsonquay.sources.listing import list_files
from jsonquay.storage import Folder, escape_glob


def repair_partitions(table: Table) -> list[str]:
    """Register partition folders missing from the catalog and return their names.

    No partition is dropped, and an unpartitioned table is only refreshed. In a date-partitioned
    table, a folder must contain rows and be named for a valid date: registering ``dt=latest``,
    as ``MSCK REPAIR TABLE`` would, makes the whole table unreadable.
    """
    try:
        added_partitions = _register_new_folders(table, table.storage())
    except (PySparkException, Py4JJavaError) as error:
        raise RefreshError(f"could not repair {table.sql_name}: {error}") from error
    table.refresh()
    return added_partitions


def replace_partitions(
    table: Table,
    df: DataFrame,
    partition_values: Collection[object],
    expected_rows: int | None = None,
    cluster: bool = True,
) -> None:
    """Overwrite the given partitions with ``df``. The table must have one partition column.

    If ``expected_rows`` is set and the written row count differs, the table is left unchanged.
    A partition left without rows is pointed at an empty folder; if it were dropped, the next
    repair would register its old folder and restore the deleted rows. If ``cluster`` is false,
    ``df`` is not rebalanced and each task writes its own files.
    """
    storage = table.storage()
    column = get_partition_column(table)
    generation = Folder(table.spark, storage.new_generation())
    storage.write(cluster_by_partition(df, [column] * cluster), generation.location)
    if expected_rows is not None:
        reader = table.spark.read.schema(df.schema).format(storage.provider)
        written_rows = reader.load(escape_glob(generation.location)).count()
        if written_rows != expected_rows:
            raise RuntimeError(f"wrote {written_rows} rows instead of {expected_rows}")
    folders = {
        unquote(entry.name.partition("=")[2]): entry.name
        for entry in generation.entries()
    }
    for value in set(map(str, partition_values)) - folders.keys():
        folders[value] = f"{column}={quote(value, safe='')}"
        generation.create(folders[value])
    table.switch(
        {
            value: generation.child(folders[value])
            for value in map(str, partition_values)
        }
    )
    table.refresh()


def get_partition_column(table: Table) -> str:
    """Return the partition column of a file-based table, which must have exactly one."""
    storage = table.storage()
    if not storage.is_plain or len(storage.partition_types) != 1:
        raise ValueError(
            f"{table.sql_name} is not a table of files partitioned by one column"
        )
    return next(iter(storage.partition_types))


def declare_folder_partitioned_table(
    table: Table, location: str, schema_ddl: str
) -> Table:
    """Create a table over a directory tree, registering each ``folder`` as a partition.

    This lets jobs rewrite one folder at a time. The partition value is the folder's relative
    path with a leading slash.
    """
    root = Folder(table.spark, location)
    table.declare(location, f"{schema_ddl}, folder string", partition_by=["folder"])
    files_df = list_files(table.spark, root.location).entries
    folder_rows = (
        files_df.selectExpr(f"concat('/', {parent_folder('file_path')})")
        .distinct()
        .collect()
    )
    if new_folders := {row[0] for row in folder_rows}.difference(
        table.partition_values()
    ):
        table.switch(
            {folder: root.location + folder.rstrip("/") for folder in new_folders}
        )
    return table


def find_unused_folders(table: Table) -> list[str]:
    """Return folders orphaned by rewrites. Call only while no job is writing to the table.

    Do not delete the base folder's hidden ``_rewrites``, even if the base folder is returned.
    """
    spark, storage = table.spark, table.storage()
    parent = Folder(spark, storage.home.rpartition("/")[0] + "/")
    siblings = (parent.child(entry.name) for entry in parent.entries())
    generations = [path for path in siblings if get_base_location(path) == storage.home]
    if not storage.partition_types:
        return sorted(path for path in generations if path != storage.location)
    if len(storage.partition_types) > 1:
        return []
    (column,) = storage.partition_types
    active_locations = {
        f"{column}={value}": table.partition_location({column: value})
        for value in table.partition_values()
    }
    # A folder with an unregistered partition value is pending repair, not orphaned.
    return sorted(
        f"{generation}/{entry.name}"
        for generation in generations
        for entry in Folder(spark, generation).entries()
        if active_locations.get(unquote(entry.name))
        not in (None, f"{generation}/{entry.name}")
    )


def get_date_partition_column(storage: Storage) -> str | None:
    """Return a Parquet table's sole partition column if it is a date, otherwise ``None``."""
    if storage.provider == "parquet" and list(storage.partition_types.values()) == [
        "date"
    ]:
        return next(iter(storage.partition_types))
    return None


def _register_new_folders(table: Table, storage: Storage) -> list[str]:
    if not storage.partition_types:
        return []
    registered = _get_registered_partitions(table)
    if not (column := get_date_partition_column(storage)):
        table.spark.catalog.recoverPartitions(table.sql_name)
        return sorted(_get_registered_partitions(table) - registered)

    root = Folder(table.spark, storage.location)
    candidates = {
        root.child(entry.name): day
        for entry in root.entries()
        if entry.is_folder
        and entry.name not in registered
        and (day := _parse_partition_date(entry.name, column))
    }
    if not candidates:
        return []
    days = sorted(
        candidates[folder] for folder in find_folders_with_rows(table.spark, candidates)
    )
    table.add_partitions({column: day} for day in days)
    return [f"{column}={day}" for day in days]


def _get_registered_partitions(table: Table) -> set[str]:
    return {row.partition for row in table.partitions().collect()}


def _parse_partition_date(folder_name: str, column: str) -> date | None:
    try:
        day = date.fromisoformat(folder_name.partition("=")[2])
    except ValueError:
        return None
    return day if folder_name == f"{column}={day}" else None
