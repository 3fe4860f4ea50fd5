"""Read-only audit reports on the input data, job runs and both target tables."""

from pyspark.sql import DataFrame, SparkSession

from jsonquay.functions.sql import ascii_lower
from jsonquay.operators import validation
from jsonquay.operators.history import build_name_history
from jsonquay.operators.profiling import (
    find_duplicate_ids,
    profile_text_columns,
    reconcile,
)
from jsonquay.operators.runs import (
    summarize_failures_by_cause,
    find_limit_breaches,
    orphan_files,
    trace_retries,
)
from jsonquay.operators.retention import find_superseded_folders
from jsonquay.operators.screening import find_files_missed_by_mtime
from jsonquay.operators.volume import check_daily_volume
from jsonquay.queries import duckdb_sql as duck
from jsonquay.sources.snapshot import Snapshot

# The two target tables and their shared schema.
TABLE_NAMES = ("stored_rows", "mirror_rows")
DECLARED_COLUMNS = {"id": "string", "name": "string"}

_BOTH_TABLES_SQL = """(
    SELECT 'stored_rows' AS table_name, * FROM stored_rows
    UNION ALL SELECT 'mirror_rows', * FROM mirror_rows)"""


def validate_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare actual and expected row counts for each run and table."""
    snapshot = Snapshot(spark, sf_dir)
    tables = {name: snapshot.table(name) for name in TABLE_NAMES}
    runs = snapshot.table("job_runs")
    files = snapshot.table("data_files")
    return validation.validate_row_counts(runs, files, tables).findings


VALIDATE_ROW_COUNTS_SQL = f"""
    SELECT run_id, table_name, IF(run_state = 'SUCCEEDED', selected_rows, 0) AS expected_rows,
        coalesce(held, 0) AS actual_rows, expected_rows IS NOT DISTINCT FROM actual_rows AS passed
    FROM (SELECT *, unnest({list(TABLE_NAMES)}) AS table_name FROM job_runs) LEFT JOIN (
        SELECT run_id, held_rows.table_name, count(*) AS held
        FROM {_BOTH_TABLES_SQL} AS held_rows JOIN data_files USING (data_file_id) GROUP BY ALL
    ) USING (run_id, table_name)"""


def validate_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each data file's schema against the declared schema."""
    files = Snapshot(spark, sf_dir).table("data_files")
    findings = validation.validate_schemas(files, DECLARED_COLUMNS).findings
    return findings.select(
        "data_file_id", "column_name", "expected_type", "actual_type", "status"
    )


VALIDATE_SCHEMA_SQL = f"""
    SELECT data_file_id, column_name, expected_type, actual_type, CASE
        WHEN place IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'unexpected'
        WHEN expected_type = actual_type THEN 'ok' ELSE 'type_mismatch' END AS status
    FROM (
        SELECT data_file_id, unnest({list(DECLARED_COLUMNS)}) AS column_name,
            'string' AS expected_type
        FROM data_files
    ) FULL JOIN (
        SELECT DISTINCT ON (1, 2) data_file_id, {ascii_lower("entry.column_name")} AS column_name,
            {ascii_lower("entry.column_type")} AS actual_type, place
        FROM (
            SELECT data_file_id, unnest(stored_columns) AS entry,
                generate_subscripts(stored_columns, 1) AS place
            FROM data_files)
        WHERE entry.column_name IS NOT NULL ORDER BY place
    ) USING (data_file_id, column_name)"""


def reconcile_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List (id, name) mismatches between the tables, which equal row counts would hide."""
    snapshot = Snapshot(spark, sf_dir)
    return reconcile(snapshot.pairs("stored_rows"), snapshot.pairs("mirror_rows"))


RECONCILE_TABLES_SQL = f"""
    SELECT id, name, count(*) FILTER (table_name = 'stored_rows') AS stored_copies,
        count(*) FILTER (table_name = 'mirror_rows') AS mirror_copies,
        CASE WHEN mirror_copies = 0 THEN 'only_stored' WHEN stored_copies = 0 THEN 'only_mirror'
            ELSE 'count_differs' END AS status
    FROM {_BOTH_TABLES_SQL} GROUP BY id, name HAVING stored_copies != mirror_copies"""


def duplicate_id_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List duplicate ids, distinguishing exact duplicates from conflicting names."""
    snapshot = Snapshot(spark, sf_dir)
    return find_duplicate_ids(
        snapshot.table("stored_rows"), snapshot.table("data_files")
    )


DUPLICATE_ID_REPORT_SQL = """
    SELECT id, count(*) AS row_count, count(DISTINCT name) AS distinct_names,
        count(*) - count(name) AS null_names, distinct_names > 1 AS has_conflict,
        count(DISTINCT run_id) AS run_count
    FROM stored_rows LEFT JOIN data_files USING (data_file_id)
    WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


def profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and value lengths of each column in both tables."""
    snapshot = Snapshot(spark, sf_dir)
    tables = {name: snapshot.table(name) for name in TABLE_NAMES}
    return profile_text_columns(tables, list(DECLARED_COLUMNS))


PROFILE_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        count(*) FILTER (regexp_full_match({column}, ' *')) AS blank_count,
        count(DISTINCT {column}) AS distinct_count, min(length({column}))::INT AS min_length,
        max(length({column}))::INT AS max_length, avg(length({column})) AS mean_length
    FROM {table}""" for table in TABLE_NAMES for column in DECLARED_COLUMNS)


def name_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each id's name from all batches."""
    return build_name_history(Snapshot(spark, sf_dir).lines())


NAME_HISTORY_SQL = f"""
    SELECT id, row_number() OVER arrival AS version_no, name, landed_at AS valid_from,
        lead(landed_at) OVER arrival AS valid_to
    FROM (
        SELECT * FROM {duck.line_records(duck.DISTINCT_LINES)} WHERE id IS NOT NULL
        QUALIFY [name] IS DISTINCT FROM
            lag([name]) OVER (PARTITION BY id ORDER BY landed_at, batch_id, line_no))
    WINDOW arrival AS (PARTITION BY id ORDER BY landed_at, batch_id, line_no)"""


def late_files_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find late-arriving files that a daily bookmark based on modification time would miss."""
    return find_files_missed_by_mtime(Snapshot(spark, sf_dir).files())


LATE_FILES_AUDIT_SQL = f"""
    SELECT file_id, file_path,
        landed_at::DATE + to_hours(IF(hour(landed_at) < 2, 2, 26)) AS run_at,
        (epoch_us(landed_at) - epoch_us(modified_at)) // 1000000 AS late_seconds,
        coalesce(len({duck.parse_document("body")}), 0) AS record_count
    FROM {duck.FILES} WHERE modified_at < run_at - INTERVAL 24 HOURS"""


def daily_volume_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag days when a feed's record count is far above or below its trailing 7-day median."""
    return check_daily_volume(Snapshot(spark, sf_dir).lines())


DAILY_VOLUME_CHECK_SQL = f"""
    SELECT feed, landing_date, coalesce(records, 0) AS record_count,
        IF(count(*) OVER week = 7, quantile_disc(record_count, 0.5) OVER week, NULL) AS baseline,
        CASE WHEN baseline IS NULL THEN 'unknown' WHEN record_count < baseline / 2 THEN 'low'
            WHEN record_count > baseline * 2 THEN 'high' ELSE 'ok' END AS status
    FROM (
        SELECT feed, unnest((
            SELECT generate_series(min(landed_at)::DATE, max(landed_at)::DATE, INTERVAL 1 DAY)
            FROM raw_lines))::DATE AS landing_date
        FROM (SELECT DISTINCT feed FROM raw_lines)
    ) LEFT JOIN (
        SELECT feed AS sender, landed_at::DATE AS day, count(*) AS records
        FROM {duck.line_records(duck.DISTINCT_LINES)} GROUP BY ALL
    ) ON feed IS NOT DISTINCT FROM sender AND landing_date = day
    WINDOW week AS (
        PARTITION BY feed ORDER BY landing_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""


def find_orphan_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List data files that are left in hidden folders, have no successful run or are empty."""
    snapshot = Snapshot(spark, sf_dir)
    combined_df = snapshot.table("stored_rows").union(snapshot.table("mirror_rows"))
    return orphan_files(
        snapshot.table("data_files"), snapshot.table("job_runs"), combined_df
    )


FIND_ORPHAN_FILES_SQL = f"""
    SELECT data_file_id, table_name, CASE
            WHEN regexp_matches(folder, '(^|/)[_.]') THEN 'leftover'
            WHEN run_state IS NULL THEN 'unknown_run'
            WHEN run_state != 'SUCCEEDED' THEN 'failed_run'
            WHEN held IS NULL THEN 'no_rows' END AS reason,
        size_bytes, coalesce(held, 0) AS row_count
    FROM data_files LEFT JOIN job_runs USING (run_id) LEFT JOIN (
        SELECT data_file_id, count(*) AS held FROM {_BOTH_TABLES_SQL} GROUP BY ALL
    ) USING (data_file_id)
    WHERE run_state IS DISTINCT FROM 'RUNNING' AND reason IS NOT NULL"""


def retry_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each attempt back to its original run and count the rows per retry chain."""
    snapshot = Snapshot(spark, sf_dir)
    return trace_retries(
        snapshot.table("job_runs"),
        snapshot.table("data_files"),
        snapshot.table("stored_rows"),
    )


RETRY_CHAINS_SQL = """
    WITH RECURSIVE attempts AS (
        SELECT run_id, run_state, run_id AS first_run_id, 1 AS attempt_no FROM job_runs
        WHERE (previous_run_id IN (SELECT run_id FROM job_runs)) IS NOT TRUE
        UNION ALL
        SELECT retry.run_id, retry.run_state, first_run_id, attempt_no + 1
        FROM attempts JOIN job_runs AS retry ON retry.previous_run_id = attempts.run_id),
    chains AS (
        SELECT first_run_id, bool_or(run_state = 'SUCCEEDED') AS chain_succeeded,
            count(stored_rows.data_file_id) AS chain_rows
        FROM attempts LEFT JOIN data_files USING (run_id) LEFT JOIN stored_rows USING (data_file_id)
        GROUP BY first_run_id)
    SELECT run_id, first_run_id, attempt_no, chain_succeeded, chain_rows
    FROM job_runs LEFT JOIN attempts USING (run_id) LEFT JOIN chains USING (first_run_id)"""


def failure_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize unsuccessful runs by cause, with wasted worker time and rows left behind."""
    snapshot = Snapshot(spark, sf_dir)
    return summarize_failures_by_cause(
        snapshot.table("job_runs"),
        snapshot.table("data_files"),
        snapshot.table("stored_rows"),
    )


FAILURE_CAUSES_SQL = r"""
    SELECT job_id, run_state,
        regexp_replace(regexp_replace(error_text, '\r?\n[ \t].*', '', 'g'), '\d+', '#', 'g')
            AS cause,
        count(*) AS run_count, max(started_at) AS last_started_at,
        sum(greatest(workers * epoch_us(ended_at - started_at), 0)) / 1e6 AS worker_seconds,
        coalesce(sum(held), 0)::BIGINT AS rows_left
    FROM job_runs LEFT JOIN (
        SELECT run_id, count(*) AS held FROM stored_rows JOIN data_files USING (data_file_id)
        GROUP BY run_id
    ) USING (run_id)
    WHERE run_state IN ('FAILED', 'TIMEOUT', 'CANCELLED') GROUP BY ALL"""


def run_limit_breaches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List runs that exceeded their retry limit or timeout, or lost rows in the projection."""
    snapshot = Snapshot(spark, sf_dir)
    return find_limit_breaches(snapshot.table("job_runs"), snapshot.table("load_jobs"))


RUN_LIMIT_BREACHES_SQL = f"""
    WITH runs AS (
        SELECT *, epoch_us(ended_at - started_at) // 1000000 AS seconds
        FROM job_runs JOIN ({RETRY_CHAINS_SQL}) USING (run_id) LEFT JOIN load_jobs USING (job_id))
    SELECT run_id, job_id, 'rows_changed' AS breach, source_rows AS allowed, selected_rows AS actual
    FROM runs WHERE selected_rows != source_rows
    UNION ALL SELECT run_id, job_id, 'too_many_retries', max_retries, attempt_no - 1
    FROM runs WHERE attempt_no - 1 > max_retries
    UNION ALL SELECT run_id, job_id, 'over_time', 60 * timeout_minutes, seconds
    FROM runs WHERE seconds > 60 * timeout_minutes"""


def list_unused_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List warehouse folders superseded by rewrites and no longer referenced by any table."""
    snapshot = Snapshot(spark, sf_dir)
    return find_superseded_folders(
        snapshot.table("table_locations"), snapshot.table("warehouse_files")
    )


LIST_UNUSED_FOLDERS_SQL = """
    WITH steps AS (
        SELECT rtrim(location, '/') AS folder, lead(changed_at)
            OVER (PARTITION BY table_id, dt ORDER BY changed_at, change_id) AS ended_at
        FROM table_locations QUALIFY folder != ''),
    unused AS (
        SELECT folder, max(ended_at) AS superseded_at FROM steps AS old
        WHERE NOT EXISTS (
            FROM steps AS live WHERE live.ended_at IS NULL AND (
                starts_with(live.folder || '/', old.folder || '/')
                OR starts_with(old.folder, live.folder || '/')))
        GROUP BY folder)
    SELECT folder, superseded_at, count(*) AS file_count, sum(size_bytes)::BIGINT AS size_bytes
    FROM unused JOIN warehouse_files ON starts_with(file_path, folder || '/') GROUP BY ALL"""
