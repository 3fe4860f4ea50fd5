"""Idempotent appends that can be retried after a failure without losing or duplicating rows."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from jsonquay.ledger import BaseLedger
from jsonquay.sinks.table import Table
from jsonquay.storage import Folder


def is_complete(ledger: BaseLedger, load_id: str) -> bool:
    """Return whether :func:`append_once` has completed this load."""
    return ledger.read(f"{load_id}.complete") is not None


def append_once(
    rows: DataFrame, table: Table, ledger: BaseLedger, load_id: str
) -> bool:
    """Append the rows to an unpartitioned table, or resume an earlier attempt.

    The load is marked complete once the table is refreshed. Returns whether ``rows`` had to be
    computed. Attempts for the same load must not run concurrently. Table formats with a
    transaction log handle their own commit, and get duplicates only if the job stops between
    that commit and the ledger write.
    """
    if is_complete(ledger, load_id):
        return False
    storage = table.storage()
    if storage.is_plain and storage.partition_types:
        raise ValueError(f"{table.sql_name} is partitioned")
    needs_write = ledger.read(f"{load_id}.written") is None
    if storage.is_plain:
        add_files_once(
            table.spark,
            lambda path: storage.write(rows, path),
            storage.location,
            ledger,
            load_id,
        )
    elif needs_write:
        table.append(storage.fitted(rows))
        ledger.write(f"{load_id}.written")
    table.refresh()
    ledger.write(f"{load_id}.complete")
    return needs_write


def stage_once(rows: DataFrame, table: Table, ledger: BaseLedger, load_id: str) -> bool:
    """Stage a load's files in a hidden folder so that :func:`append_once` only has to move them.

    Returns whether ``rows`` had to be computed. Only unpartitioned file-based tables are staged.
    """
    storage = table.storage()
    if not storage.is_plain or storage.partition_types:
        return False
    return _stage(
        lambda path: storage.write(rows, path), storage.location, ledger, load_id
    )


def add_files_once(
    spark: SparkSession,
    write_fn: Callable[[str], None],
    location: str,
    ledger: BaseLedger,
    load_id: str,
) -> None:
    """Add the files produced by ``write_fn`` to ``location`` exactly once across retries.

    The files are staged in a hidden subfolder, recorded in the ledger and then moved into place.
    """
    _stage(write_fn, location, ledger, load_id)
    move_files(Folder(spark, ledger.read(f"{load_id}.written")["staging"]), location)


def move_files(staging: Folder, location: str) -> None:
    """Move staged files to their final folder. File names are assumed unique across writes."""
    file_names = [entry.name for entry in staging.entries()]
    with ThreadPoolExecutor(max_workers=min(32, 1 + len(file_names) // 32)) as pool:
        list(
            pool.map(lambda name: staging.move(name, f"{location}/{name}"), file_names)
        )


def _stage(
    write_fn: Callable[[str], None], location: str, ledger: BaseLedger, load_id: str
) -> bool:
    if ledger.read(f"{load_id}.written"):
        return False
    staging_path = f"{location}/_staging/{uuid.uuid4().hex}"
    write_fn(staging_path)
    ledger.write(f"{load_id}.written", staging=staging_path)
    return True
