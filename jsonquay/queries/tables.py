"""Queries that write Parquet folders and maintain their catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from jsonquay.functions.sql import aliased_columns, substitute
from jsonquay.plans.data_files import compact, compare_codecs
from jsonquay.queries.workspace import Workspace
from jsonquay.session import create_local_dataframe
from jsonquay.sinks import files, partitions
from jsonquay.sinks.table import Table
from jsonquay.sources.replay import decode_path, restore_data_files, encode_path
from jsonquay.sources.snapshot import Snapshot

COLUMNS = "id string, name string"


def write_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the table's rows to the same folder twice and read back the combined output."""
    df = Snapshot(spark, sf_dir).pairs("stored_rows")
    workspace = Workspace(spark)
    files.write_parquet(df, workspace.path("records"))
    files.write_parquet(df, workspace.path("records"))
    return workspace.read("records", COLUMNS)


WRITE_PARQUET_SQL = (
    "SELECT id, name FROM stored_rows UNION ALL SELECT id, name FROM stored_rows"
)


def parquet_codecs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the table with each compression codec, compare sizes and verify the content."""
    df = Snapshot(spark, sf_dir).pairs("stored_rows")
    return compare_codecs(df, Workspace(spark).path("codecs"))


def external_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create an external table that exposes only two columns of an existing Parquet folder."""
    workspace = Workspace(spark)
    files.write_parquet(
        Snapshot(spark, sf_dir).table("stored_rows"), workspace.path("records")
    )
    return workspace.table("records").declare(workspace.path("records"), COLUMNS).read()


EXTERNAL_TABLE_SQL = "SELECT id, name FROM stored_rows"


def repair_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register date partitions missing from the catalog and report every partition's status."""
    snapshot = Snapshot(spark, sf_dir)
    workspace = Workspace(spark)
    restore_data_files(
        _with_destinations(snapshot, "spark_partition_id()"), workspace.path("records")
    )
    table = workspace.table("records")
    table.declare(workspace.path("records"), f"{COLUMNS}, dt date", partition_by=["dt"])
    existing_df = snapshot.table("catalog_partitions").select("dt")
    table.add_partitions(row.asDict() for row in existing_df.collect())

    partitions.repair_partitions(table)

    registered_df = table.partitions().selectExpr(
        "date(substring_index(partition, '=', -1)) AS dt"
    )
    tagged_df = (
        registered_df.selectExpr("dt", "'registered' AS seen")
        .union(existing_df.selectExpr("dt", "'known'"))
        .union(table.read().selectExpr("dt", "'row'"))
    )
    status_expr = """
        CASE WHEN NOT bool_or(seen = 'known') THEN 'added'
             WHEN bool_or(seen = 'row') THEN 'kept'
             ELSE 'stale' END"""
    return tagged_df.groupBy("dt").agg(
        *aliased_columns(status=status_expr, row_count="count_if(seen = 'row')")
    )


REPAIR_PARTITIONS_SQL = r"""
    SELECT dt, CASE WHEN known IS NULL THEN 'added' WHEN held > 0 THEN 'kept' ELSE 'stale' END
        AS status, coalesce(held, 0) AS row_count
    FROM (SELECT dt, true AS known FROM catalog_partitions) FULL JOIN (
        SELECT try_cast(regexp_extract(folder, '^dt=(\d{4}-\d\d-\d\d)$', 1) AS DATE) AS dt,
            count(*) AS held
        FROM stored_rows JOIN data_files USING (data_file_id) WHERE dt IS NOT NULL GROUP BY dt
    ) USING (dt)"""


def compact_small_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the table's small files within each folder and return per-folder metrics."""
    workspace = Workspace(spark)
    restore_data_files(
        _with_destinations(Snapshot(spark, sf_dir), "data_file_id"),
        workspace.path("records"),
    )
    table = partitions.declare_folder_partitioned_table(
        workspace.table("records"), workspace.path("records"), COLUMNS
    )
    return _compact_and_measure(table, "folder", 1).selectExpr(
        f"{decode_path('substr(folder, 2)')} AS folder", "* EXCEPT (folder, compacted)"
    )


def compact_fragmented_partitions(
    spark: SparkSession, sf_dir: str, files_per_million_rows: int = 5
) -> DataFrame:
    """Compact date partitions that exceed the file limit and return metrics for all partitions."""
    workspace = Workspace(spark)
    restore_data_files(
        _with_destinations(Snapshot(spark, sf_dir), "data_file_id"),
        workspace.path("records"),
    )
    table = workspace.table("records")
    table.declare(workspace.path("records"), f"{COLUMNS}, dt date", partition_by=["dt"])
    partitions.repair_partitions(table)
    return _compact_and_measure(table, "dt", files_per_million_rows)


COMPACT_FRAGMENTED_PARTITIONS_SQL = r"""
    SELECT try_cast(regexp_extract(folder, '^dt=(\d{4}-\d\d-\d\d)$', 1) AS DATE) AS dt,
        count(DISTINCT data_file_id) AS files_before, files_before > 5 AS compacted,
        IF(compacted, 1, files_before) AS files_after, count(*) AS row_count,
        count(DISTINCT id) AS distinct_ids
    FROM stored_rows JOIN data_files USING (data_file_id) WHERE dt IS NOT NULL GROUP BY dt"""


def _compact_and_measure(
    table: Table, key: str, files_per_million_rows: int
) -> DataFrame:
    """Compact the table, then read it back to compute per-partition metrics."""
    stats = compact(table, files_per_million_rows)
    before_df = create_local_dataframe(
        table.spark, stats, "value string, files long, n long, compacted boolean"
    )
    grouped = table.read().selectExpr(key, "id", "_metadata.file_name").groupBy(key)
    after_df = grouped.agg(
        *aliased_columns(
            files_after="count(DISTINCT file_name)",
            row_count="count(*)",
            distinct_ids="count(DISTINCT id)",
        )
    )
    return after_df.join(
        before_df, after_df[key].cast("string") == before_df.value
    ).selectExpr(key, "files AS files_before", "compacted", *after_df.columns[1:])


def _with_destinations(snapshot: Snapshot, file_number_expr: str) -> DataFrame:
    """Join rows to their data files and add a ``destination`` numbered by ``file_number_expr``."""
    # Rows in hidden folders are also table data, so prefix those folders to make them visible.
    folder_expr = substitute(encode_path("nullif(folder, '')"), r"(?<![^/])[_.]", "~$0")
    destination_expr = (
        f"concat_ws('/', {folder_expr}, concat('~', {file_number_expr}, '.parquet'))"
    )
    joined_df = snapshot.table("stored_rows").join(
        snapshot.table("data_files"), "data_file_id"
    )
    return joined_df.selectExpr("id", "name", f"{destination_expr} AS destination")
