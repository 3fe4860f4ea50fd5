"""Table maintenance: reloads, upserts, rollbacks, deduplication and backfills."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jsonquay.operators.history import latest_names, version_changes
from jsonquay.operators.records import DOCUMENTS, select_fields
from jsonquay.plans import maintenance
from jsonquay.plans.load import load_by_landing_date
from jsonquay.queries import duckdb_sql as duck
from jsonquay.queries.workspace import Workspace
from jsonquay.sources.snapshot import Snapshot

# Default timestamp for a point-in-time rebuild.
REBUILD_AT = datetime(2025, 3, 20, 2)

# Number of partitions in an upsert target, which is hash-partitioned by id.
ID_BUCKETS = 16


def _files_as_of_sql(moment: datetime) -> str:
    return f"""(
        SELECT landed_at, IF(version_id IS NULL, file.body, version.body) AS body
        FROM {duck.FILES} AS file LEFT JOIN (
            SELECT DISTINCT ON (file_id) * FROM file_versions WHERE changed_at <= '{moment}'
            ORDER BY changed_at DESC, version_id DESC
        ) AS version USING (file_id)
        WHERE landed_at <= '{moment}')"""


def reload_changed_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load files by date, then reload only the partitions with an overwritten or deleted file."""
    snapshot = Snapshot(spark, sf_dir)
    workspace = Workspace(spark)
    table = workspace.table("records")
    files = snapshot.files()
    load_by_landing_date(files, DOCUMENTS, table, workspace.path("records"))
    maintenance.reload_changed_dates(table, files, snapshot.table("file_versions"))
    return table.read()


RELOAD_CHANGED_PARTITIONS_SQL = f"""
    SELECT id, name, landed_at::DATE AS dt
    FROM {duck.file_records(_files_as_of_sql(datetime.max))}"""


def rebuild_as_of(
    spark: SparkSession, sf_dir: str, moment: datetime = REBUILD_AT
) -> DataFrame:
    """Overwrite the table with a full load of the source as of ``moment``."""
    snapshot = Snapshot(spark, sf_dir)
    table = Workspace(spark).table_of("records", snapshot.pairs("stored_rows"))
    maintenance.rebuild(
        table, snapshot.files(), snapshot.table("file_versions"), moment
    )
    return table.read()


REBUILD_AS_OF_SQL = (
    f"SELECT id, name FROM {duck.file_records(_files_as_of_sql(REBUILD_AT))}"
)


def file_version_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the row-level inserts and deletes for each file overwrite or deletion."""
    snapshot = Snapshot(spark, sf_dir)
    return version_changes(snapshot.files(), snapshot.table("file_versions"))


FILE_VERSION_CHANGES_SQL = f"""
    WITH steps AS (
        SELECT version_id, file_id, version.body AS new_body,
            IF(row_number() OVER history = 1, file.body, lag(version.body) OVER history) AS old_body
        FROM {duck.FILES} AS file JOIN file_versions AS version USING (file_id)
        WINDOW history AS (PARTITION BY file_id ORDER BY changed_at, version_id)),
    sides AS (
        SELECT version_id, file_id, new_body AS body, 1 AS sign FROM steps
        UNION ALL SELECT version_id, file_id, old_body, -1 FROM steps)
    SELECT version_id, file_id, id, name, sum(sign)::BIGINT AS row_change
    FROM {duck.file_records("sides")} GROUP BY ALL HAVING row_change != 0"""


def upsert_latest_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest name for each incoming id into the mirror table."""
    snapshot = Snapshot(spark, sf_dir)
    bucket_expr = f"pmod(xxhash64(id), {ID_BUCKETS}) AS bucket"
    existing_df = snapshot.pairs("mirror_rows").selectExpr("*", bucket_expr)
    table = Workspace(spark).partitioned_table_of("mirror", existing_df)
    outcomes = maintenance.upsert(
        table, latest_names(snapshot.lines()).selectExpr("*", bucket_expr)
    )
    return (
        table.read()
        .drop("bucket")
        .join(outcomes, "id", "left")
        .fillna({"outcome": "kept"})
    )


UPSERT_LATEST_NAMES_SQL = f"""
    WITH winners AS (
        SELECT DISTINCT ON (id) id, name FROM {duck.line_records()} WHERE id IS NOT NULL
        ORDER BY landed_at DESC, batch_id DESC, line_no DESC)
    SELECT id, name, IF(id IN (SELECT id FROM mirror_rows), 'matched', 'inserted') AS outcome
    FROM winners
    UNION ALL SELECT id, name, 'kept' FROM mirror_rows ANTI JOIN winners USING (id)"""


def append_new_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append only the (id, name) pairs missing from the table, so the load is idempotent."""
    snapshot = Snapshot(spark, sf_dir)
    table = Workspace(spark).table_of("records", snapshot.pairs("stored_rows"))
    return maintenance.append_missing_rows(
        table, select_fields(snapshot.files(), DOCUMENTS)
    )


APPEND_NEW_PAIRS_SQL = f"""
    SELECT id, name FROM {duck.file_records()} EXCEPT SELECT id, name FROM stored_rows"""


def rollback_failed_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete the rows written by failed runs, since their retries load the same rows again."""
    snapshot = Snapshot(spark, sf_dir)
    files = snapshot.table("data_files")
    runs = snapshot.table("job_runs")
    week_expr = "coalesce(string(trunc(written_at, 'week')), 'unlisted') AS week"
    joined_df = snapshot.table("stored_rows").join(files, "data_file_id", "left")
    existing_df = joined_df.selectExpr("data_file_id", "id", "name", week_expr)
    table = Workspace(spark).partitioned_table_of("records", existing_df)
    maintenance.roll_back_failed_runs(table, files, runs)
    return table.read().drop("week")


ROLLBACK_FAILED_RUNS_SQL = """
    SELECT * FROM stored_rows WHERE data_file_id NOT IN (
        SELECT data_file_id FROM data_files JOIN job_runs USING (run_id)
        WHERE run_state IN ('FAILED', 'TIMEOUT', 'CANCELLED'))"""


def drop_repeated_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the table to deduplicate (id, name) pairs left by repeated loads."""
    existing_df = Snapshot(spark, sf_dir).pairs("stored_rows")
    return maintenance.deduplicate_table(
        Workspace(spark).table_of("records", existing_df)
    )


DROP_REPEATED_ROWS_SQL = """
    SELECT id, name, count(*) - 1 AS removed_copies FROM stored_rows GROUP BY id, name"""


def backfill_second_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the mirror table from successful runs that wrote only to the primary table."""
    snapshot = Snapshot(spark, sf_dir)
    table = Workspace(spark).table_of("mirror", snapshot.table("mirror_rows"))
    files = snapshot.table("data_files")
    runs = snapshot.table("job_runs")
    backfilled_df = maintenance.backfill(
        table, snapshot.table("stored_rows"), files, runs
    )
    backfill_flags = backfilled_df.selectExpr("data_file_id", "true AS backfilled")
    return (
        table.read()
        .join(backfill_flags, "data_file_id", "left")
        .fillna({"backfilled": False})
    )


BACKFILL_SECOND_TABLE_SQL = """
    SELECT *, false AS backfilled FROM mirror_rows
    UNION ALL
    SELECT stored_rows.*, true
    FROM stored_rows JOIN data_files USING (data_file_id) JOIN job_runs USING (run_id)
    ANTI JOIN (SELECT run_id FROM mirror_rows JOIN data_files USING (data_file_id)) USING (run_id)
    WHERE run_state = 'SUCCEEDED'"""
