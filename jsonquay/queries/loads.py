"""Jobs that load raw JSON into catalog tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jsonquay.operators.records import (
    DOCUMENTS,
    ID_AND_NAME,
    LINES,
    MIXED,
    Field,
    select_fields,
)
from jsonquay.operators.reshape import select_ignoring_case
from jsonquay.plans.configured import (
    JobDefinition,
    escape_catalog_name,
    read_definitions,
    run_jobs,
)
from jsonquay.plans.conversion import convert_documents
from jsonquay.plans.incremental import ScheduledLoad
from jsonquay.plans.load import (
    append_records,
    load_by_landing_date,
    load_documents,
    load_lines,
    evolve_schema_and_load,
)
from jsonquay.plans.nightly import run_nightly
from jsonquay.plans.regression import compare_versions
from jsonquay.queries import duckdb_sql as duck
from jsonquay.queries.workspace import Workspace
from jsonquay.session import run_in_parallel, create_local_dataframe
from jsonquay.sinks.files import write_json_lines
from jsonquay.sinks.table import publish
from jsonquay.sources.landing import read_documents, read_lines
from jsonquay.sources.replay import (
    to_single_line,
    decode_path,
    restore_documents,
    encode_path,
    with_encoded_paths,
)
from jsonquay.sources.snapshot import Snapshot

# Start times of the first two incremental runs.
FIRST_RUN_AT = "2025-03-15 02:00:00"
SECOND_RUN_AT = "2025-03-16 02:00:00"


def json_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a folder tree of JSON documents into an external Parquet table of id and name."""
    workspace = Workspace(spark)
    source_path = workspace.landing_folder(
        Snapshot(spark, sf_dir).files(hidden_too=True)
    )
    load_documents(
        spark, source_path, workspace.path("records"), workspace.database, "records"
    )
    return workspace.table("records").read()


JSON_TO_TABLE_SQL = f"SELECT id, name FROM {duck.file_records()}"


def json_lines_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load JSON Lines files into an external Parquet table of id and name."""
    workspace = Workspace(spark)
    lines = Snapshot(spark, sf_dir).table("raw_lines")
    source_path = workspace.path("landing")
    write_json_lines(
        lines.selectExpr(f"{to_single_line('line_text')} AS line_text"), source_path
    )
    load_lines(
        spark, source_path, workspace.path("records"), workspace.database, "records"
    )
    return workspace.table("records").read()


JSON_LINES_TO_TABLE_SQL = f"SELECT id, name FROM {duck.line_records()}"


def run_configured_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the job definitions, run the valid jobs and report the rows loaded per job."""
    snapshot = Snapshot(spark, sf_dir)
    workspace = Workspace(spark)

    def redirect_to_workspace(job: JobDefinition) -> JobDefinition:
        return replace(
            job,
            target_path=workspace.path(
                f"targets/{escape_catalog_name(job.target_path.rstrip('/'))}.data"
            ),
            database_name=workspace.database_for(job.database_name),
            results_path=workspace.path("results"),
        )

    definitions = read_definitions(snapshot.table("load_jobs"))
    documents = read_documents(
        spark, workspace.landing_folder(snapshot.files(hidden_too=True))
    )
    outcomes = run_jobs(
        [job if job.problem else redirect_to_workspace(job) for job in definitions],
        documents.selectExpr(f"{decode_path('file_path')} AS file_path", "body"),
    )
    schema = "job_id bigint, status string, loaded_rows bigint, attempts int"
    return create_local_dataframe(spark, outcomes, schema).drop("attempts")


RUN_CONFIGURED_JOBS_SQL = f"""
    SELECT job_id, status, CASE WHEN status = 'loaded' THEN (
        SELECT count(*) FROM {duck.file_records()}
        WHERE starts_with(file_path || '/', regexp_replace(source_path, '/?$', '/'))
    ) END AS loaded_rows
    FROM (
        SELECT *, CASE
            WHEN ('' NOT IN (job_name, source_path, target_path, database_name, table_name,
                results_path)) IS NOT TRUE THEN 'missing_argument'
            WHEN environment IN ('prod', 'non-prod') THEN 'loaded'
            ELSE 'bad_environment' END AS status
        FROM load_jobs)"""


def incremental_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the incremental load mid-month, after all files have landed, and with no new files."""
    workspace = Workspace(spark)
    table = workspace.empty_table("records", "run_no int, id string, name string")
    files = with_encoded_paths(Snapshot(spark, sf_dir).files(hidden_too=True))
    before_first_run = f"landed_at < TIMESTAMP_NTZ '{FIRST_RUN_AT}'"
    source_path = workspace.path("landing")
    load = ScheduledLoad(
        source_path, [table], workspace.path("state"), describe=False, validate=False
    )
    for arrival_filter in (before_first_run, f"NOT {before_first_run}", None):
        if arrival_filter:
            restore_documents(files.filter(arrival_filter), source_path)
        load.run()
    return table.read()


INCREMENTAL_INGEST_SQL = f"""
    SELECT IF(landed_at < TIMESTAMP '{FIRST_RUN_AT}', 1, 2) AS run_no, id, name
    FROM {duck.file_records()}"""


def run_scheduled_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run three incremental loads into both tables, reporting metrics and validation per run."""
    snapshot = Snapshot(spark, sf_dir)
    workspace = Workspace(spark)
    tables = [
        workspace.table_of(name, snapshot.pairs(name))
        for name in ("stored_rows", "mirror_rows")
    ]
    load = ScheduledLoad(workspace.path("landing"), tables, workspace.path("state"))
    files = with_encoded_paths(snapshot.files(hidden_too=True))
    rows = []
    start_times = (FIRST_RUN_AT, SECOND_RUN_AT)
    missed_runs = " + ".join(
        f"int(landed_at >= TIMESTAMP_NTZ '{start}')" for start in start_times
    )
    for run_no in (1, 2, 3):
        restore_documents(files.filter(f"1 + {missed_runs} = {run_no}"), load.source)
        run = load.run()
        counts = (run.load.rejected, run.load.source_rows, run.load.selected_rows)
        check_results = (
            *(check.rows_after for check in run.validation.checks),
            run.validation.passed,
        )
        rows.append(
            (run.run_no, run.new_files, *counts, run.load.source_fields, *check_results)
        )
    return create_local_dataframe(
        spark,
        rows,
        "run_no int, new_files bigint, rejected_files bigint, source_rows bigint,"
        " selected_rows bigint, source_fields bigint, stored_after bigint, mirror_after bigint,"
        " passed boolean",
    )


def load_compressed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load compressed or plain documents and JSON Lines into a table, skipping corrupt archives."""
    workspace = Workspace(spark)
    files = Snapshot(spark, sf_dir).table("packed_files")
    # Write each file to a folder named after its id, so rows can be traced to their source file.
    destination_expr = (
        f"concat(file_id, '/', {encode_path('file_path')}) AS destination"
    )
    source_path = workspace.path("landing")
    restore_documents(
        files.selectExpr("body", "landed_at AS modified_at", destination_expr),
        source_path,
    )
    table = workspace.empty_table("records", "file_id bigint, id string, name string")
    lineage_columns = ["bigint(split_part(file_path, '/', 1)) AS file_id"]
    reports_path = workspace.path("reports")
    is_json_lines = "file_path RLIKE '^[^/]+/lines/'"
    for layout, raw_df in (
        (LINES, read_lines(spark, source_path, where=is_json_lines, strict=True)),
        (
            DOCUMENTS,
            read_documents(
                spark, source_path, where=f"NOT {is_json_lines}", strict=True
            ),
        ),
    ):
        append_records(
            raw_df, layout, table, reports=reports_path, keep=lineage_columns
        )
    return table.read()


def convert_all_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert full records to typed, nested Parquet and report per-field totals for the table."""
    workspace = Workspace(spark)
    files = Snapshot(spark, sf_dir).files()
    return convert_documents(
        files, workspace.table("records"), workspace.path("records")
    )


def publish_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the mirror table from its existing rows, then append the documents to it by name."""
    snapshot = Snapshot(spark, sf_dir)
    workspace = Workspace(spark)
    table = workspace.table("mirror")
    publish(snapshot.pairs("mirror_rows"), table, workspace.path("mirror"))
    publish(select_fields(snapshot.files(), DOCUMENTS), table, workspace.path("mirror"))
    return table.read()


PUBLISH_TABLE_SQL = f"SELECT id, name FROM mirror_rows UNION ALL {JSON_TO_TABLE_SQL}"


def load_and_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly document load into both tables, then validate row counts and schemas."""
    snapshot = Snapshot(spark, sf_dir)
    workspace = Workspace(spark)
    source_path, *tables = run_in_parallel(
        spark,
        partial(workspace.landing_folder, snapshot.files(hidden_too=True)),
        partial(workspace.table_of, "stored_rows", snapshot.pairs("stored_rows")),
        partial(workspace.table_of, "mirror_rows", snapshot.pairs("mirror_rows")),
    )
    report = run_nightly(spark, source_path, tables)
    return create_local_dataframe(
        spark,
        [(*check, report.counts_agree) for check in report.checks],
        "table_name string, rows_before bigint, source_rows bigint, rows_after bigint,"
        " count_ok boolean, schema_ok boolean, counts_agree boolean",
    )


LOAD_AND_VALIDATE_SQL = f"""
    WITH before AS (
        SELECT 'stored_rows' AS table_name, count(*) AS rows_before FROM stored_rows
        UNION ALL SELECT 'mirror_rows', count(*) FROM mirror_rows)
    SELECT *, rows_before + source_rows AS rows_after, true AS count_ok, true AS schema_ok,
        min(rows_before) OVER () = max(rows_before) OVER () AS counts_agree
    FROM (SELECT *, (SELECT count(*) FROM {duck.file_records()}) AS source_rows FROM before)"""


def regression_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the production load with its next version on each non-production job's data."""
    snapshot = Snapshot(spark, sf_dir)
    workspace = Workspace(spark)
    jobs = read_definitions(snapshot.table("load_jobs"))
    return compare_versions(
        jobs, snapshot.files(), workspace.database_for("trial"), workspace.path("trial")
    )


def stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts after the read and the projection, both collected from a single write."""
    table = Workspace(spark).empty_table("records")
    report = append_records(Snapshot(spark, sf_dir).files(), DOCUMENTS, table)
    stages = [("source", report.source_rows), ("selected", report.selected_rows)]
    return create_local_dataframe(spark, stages, "stage string, row_count bigint")


STAGE_COUNTS_SQL = f"""
    SELECT unnest(['source', 'selected']) AS stage, count(*) AS row_count
    FROM {duck.file_records()}"""


def load_mixed_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load single documents, arrays, JSON Lines and concatenated objects from one folder."""
    records = select_fields(
        Snapshot(spark, sf_dir).files(), MIXED, keep=["file_id", "record_no"]
    )
    return Workspace(spark).table_of("records", records).read()


def load_any_key_case(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load id and name by case-insensitive key, along with each record's original key names."""
    records = select_ignoring_case(
        Snapshot(spark, sf_dir).lines(), LINES, ["id", "name"]
    )
    return Workspace(spark).table_of("records", records).read()


LOAD_ANY_KEY_CASE_SQL = f"""
    SELECT {duck.text("json_extract(record, id_member)")} AS id,
        {duck.text("json_extract(record, name_member)")} AS name, id_member, name_member
    FROM (
        SELECT record,
            list_max([key FOR key IN json_keys(record) IF lower(key) = 'id']) AS id_member,
            list_max([key FOR key IN json_keys(record) IF lower(key) = 'name']) AS name_member
        FROM {duck.line_records()})"""


def add_column_and_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a ``kind`` column to the table schema and append records that populate it."""
    snapshot = Snapshot(spark, sf_dir)
    table = Workspace(spark).table_of("records", snapshot.pairs("stored_rows"))
    evolve_schema_and_load(
        snapshot.lines(), LINES, table, [*ID_AND_NAME, Field("kind")]
    )
    return table.read()


ADD_COLUMN_AND_LOAD_SQL = f"""
    SELECT id, name, NULL AS kind FROM stored_rows
    UNION ALL SELECT id, name, {duck.text(duck.member("kind"))} FROM {duck.line_records()}"""


def partitioned_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the lines into a table partitioned by landing date."""
    workspace = Workspace(spark)
    table = workspace.table("records")
    load_by_landing_date(
        Snapshot(spark, sf_dir).lines(), LINES, table, workspace.path("records")
    )
    return table.read()


PARTITIONED_LOAD_SQL = (
    f"SELECT id, name, landed_at::DATE AS dt FROM {duck.line_records()}"
)
