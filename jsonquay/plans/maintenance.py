"""Idempotent maintenance jobs that correct a table's data."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonquay.functions.sql import identifier, aliased_columns
from jsonquay.operators.history import current_rows, rows_as_of
from jsonquay.operators.profiling import count_row_occurrences, compare_row_occurrences
from jsonquay.operators.records import ID_AND_NAME, Field
from jsonquay.operators.runs import (
    UNSUCCESSFUL,
    SUCCEEDED,
    get_files_for_runs,
    count_rows_per_run,
)
from jsonquay.scratch import materialize
from jsonquay.sinks.partitions import get_partition_column, replace_partitions
from jsonquay.sinks.table import Table

log = logging.getLogger(__name__)


def upsert(table: Table, updates: DataFrame, key: str = "id") -> DataFrame:
    """Upsert ``updates`` (one row per non-null key), replacing all existing rows for each key.

    Only partitions with changed rows are rewritten, so a large table should be partitioned, for
    example by a bucket of the key. Returns each key's ``outcome``: ``matched``, or ``inserted``
    if the key is new.
    """
    target_df = table.read()
    row_struct = f"struct({', '.join(map(identifier, target_df.columns))})"
    existing_df = target_df.groupBy(key).agg(
        *aliased_columns(copies="count(*)", stored=f"min({row_struct})")
    )
    comparison_df = materialize(
        updates.join(existing_df, key, "left").selectExpr(
            "* EXCEPT (copies, stored)",
            "IF(copies IS NULL, 'inserted', 'matched') AS outcome",
            f"NOT (copies <=> 1 AND stored <=> {row_struct}) AS changes",
        )
    )
    changes_df = comparison_df.filter("changes").drop("outcome", "changes")
    _rewrite_affected_partitions(
        table,
        target_df.join(changes_df, key, "semi").unionByName(changes_df),
        lambda df: df.join(changes_df, key, "anti").unionByName(changes_df),
    )
    return comparison_df.select(key, "outcome")


def append_missing_rows(table: Table, df: DataFrame) -> DataFrame:
    """Append the distinct rows that are not already in the table, and return them."""
    counts_df = compare_row_occurrences(table.read(), df)
    missing_df = materialize(
        counts_df.filter("first_copies = 0").drop("first_copies", "second_copies")
    )
    table.append(missing_df)
    table.refresh()
    return missing_df


def deduplicate_table(table: Table) -> DataFrame:
    """Remove duplicate rows, and return each distinct row with its ``removed_copies`` count."""
    counts_df = materialize(count_row_occurrences(table.read()))
    table.replace(counts_df)
    return counts_df.selectExpr("* EXCEPT (copies)", "copies - 1 AS removed_copies")


def roll_back_failed_runs(
    table: Table, data_files: DataFrame, job_runs: DataFrame
) -> int:
    """Delete the rows written by failed, timed-out or cancelled runs, and return their count.

    Only the partitions that contain such rows are rewritten.
    """
    failed_files_df = materialize(
        get_files_for_runs(data_files, job_runs.filter(UNSUCCESSFUL))
    )
    removed_count = _rewrite_affected_partitions(
        table,
        table.read().join(failed_files_df, "data_file_id", "semi"),
        lambda df: df.join(failed_files_df, "data_file_id", "anti"),
    )
    log.info("removed %d rows of failed runs from %s", removed_count, table.sql_name)
    return removed_count


def backfill(
    target_table: Table,
    source_df: DataFrame,
    data_files: DataFrame,
    job_runs: DataFrame,
) -> DataFrame:
    """Append the source rows of successful runs that have no rows in the target table.

    Returns the ``data_file_id`` of those runs' files.
    """
    loaded_runs_df = count_rows_per_run({"held": target_table.read()}, data_files)
    missing_runs_df = (
        job_runs.filter(SUCCEEDED)
        .select("run_id")
        .join(loaded_runs_df, "run_id", "anti")
    )
    missing_files_df = get_files_for_runs(data_files, materialize(missing_runs_df))
    target_table.append(source_df.join(missing_files_df, "data_file_id", "semi"))
    target_table.refresh()
    return missing_files_df


def reload_changed_dates(
    table: Table,
    files: DataFrame,
    versions: DataFrame,
    fields: Sequence[Field] = ID_AND_NAME,
) -> list[date]:
    """Reload only the ``dt`` partitions with an overwritten or deleted file; return their dates."""
    dated_df = files.selectExpr("file_id", "date(landed_at) AS dt", "body")
    changed_df = dated_df.join(versions.select("file_id").distinct(), "file_id", "semi")
    dates = sorted(row.dt for row in changed_df.select("dt").distinct().collect())
    if dates:
        affected_df = dated_df.filter(
            "dt IN ({})".format(", ".join(f"DATE '{day}'" for day in dates))
        )
        replace_partitions(
            table, current_rows(affected_df, versions, fields, ["dt"]), dates
        )
    else:
        table.refresh()
    return dates


def rebuild(
    table: Table,
    files: DataFrame,
    versions: DataFrame,
    as_of: datetime,
    fields: Sequence[Field] = ID_AND_NAME,
) -> None:
    """Overwrite the table with a full load of the source's state at the ``as_of`` timestamp."""
    table.replace(rows_as_of(files, versions, fields, as_of))


def _rewrite_affected_partitions(
    table: Table, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> int:
    """Apply ``transform`` to the partitions with affected rows, and return the affected row count.

    Finding the partitions reads only the key columns. An unpartitioned table is treated as a
    single partition.
    """
    storage = table.storage()
    column = (
        get_partition_column(table)
        if storage.is_plain and storage.partition_types
        else None
    )
    partition_value = F.expr(f"string({identifier(column)})" if column else "''")
    counts = dict(affected_df.groupBy(partition_value).count().collect())
    if not counts:
        table.refresh()
    elif column:
        if None in counts:
            raise ValueError(
                f"the partition of {table.sql_name} whose key is NULL is affected"
            )
        replace_partitions(
            table, transform(table.read().filter(partition_value.isin(*counts))), counts
        )
    else:
        table.replace(transform(table.read()))
    return sum(counts.values())
