"""Find warehouse folders superseded by rewrites. Nothing is deleted."""

from pyspark.sql import DataFrame

from jsonquay.functions.paths import parent_folder, self_and_ancestors
from jsonquay.functions.sql import aliased_columns
from jsonquay.operators.stretches import find_islands
from jsonquay.scratch import materialize


def find_superseded_folders(locations: DataFrame, files: DataFrame) -> DataFrame:
    """Return each non-empty superseded ``folder`` with ``superseded_at``, file count and size.

    ``locations`` is the location change log for each ``table_id`` and partition ``dt``. Current
    locations, their ancestors and their descendants are excluded, so every returned folder is
    safe to delete.
    """
    changes = locations.selectExpr(
        "struct(table_id, dt) AS reader",
        "nullif(trim(TRAILING '/' FROM location), '') AS folder",
        "changed_at",
        "change_id",
    )
    folder_status = materialize(
        find_islands(changes, "reader", "folder", ["changed_at", "change_id"])
        .filter("folder IS NOT NULL")
        .groupBy("folder")
        .agg(
            *aliased_columns(
                superseded_at="max(next_start.changed_at)",
                live="bool_or(next_start IS NULL)",
            )
        )
    )
    ancestors_sql = f"explode({self_and_ancestors('folder')}) AS above"
    live_folders = folder_status.filter("live")
    live_ancestors = live_folders.selectExpr(ancestors_sql).distinct().toDF("folder")
    live_descendants = folder_status.selectExpr("folder", ancestors_sql).join(
        live_folders.selectExpr("folder AS above"), "above", "semi"
    )
    folder_sizes = (
        files.groupBy(*aliased_columns(folder=parent_folder("file_path")))
        .agg(*aliased_columns(files="count(*)", size_bytes="sum(size_bytes)"))
        .selectExpr(ancestors_sql, "files", "size_bytes")
        .groupBy(*aliased_columns(folder="above"))
        .agg(*aliased_columns(file_count="sum(files)", size_bytes="sum(size_bytes)"))
    )
    superseded = folder_status.join(
        live_ancestors.union(live_descendants.select("folder")), "folder", "anti"
    )
    return superseded.drop("live").join(folder_sizes, "folder")
