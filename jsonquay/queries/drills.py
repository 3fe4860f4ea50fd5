"""Fault injection drills that show an interrupted job recovers without data loss."""

import logging
from dataclasses import dataclass, field, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from jsonquay.operators.profiling import count_row_occurrences
from jsonquay.operators.records import DOCUMENTS, select_fields
from jsonquay.plans.configured import read_definitions, run_jobs
from jsonquay.plans.nightly import count_rows
from jsonquay.plans.retry import load_with_retries
from jsonquay.queries import duckdb_sql as duck
from jsonquay.queries.streams import stream_snapshot_lines
from jsonquay.queries.workspace import Workspace
from jsonquay.session import create_local_dataframe
from jsonquay.sinks.table import RefreshError, Table
from jsonquay.sources.snapshot import Snapshot
from jsonquay.streaming.loads import count_rejected_lines, stream_to_tables

log = logging.getLogger(__name__)

_OUTAGE = "drill: the catalog is unavailable"


@dataclass(frozen=True)
class _FlakyRefreshTable(Table):
    """A table whose refresh fails once per entry in ``outages``, then works normally."""

    outages: list[str] = field(default_factory=lambda: [_OUTAGE])

    def refresh(self) -> None:
        if self.outages:
            raise RefreshError(self.outages.pop())
        super().refresh()


def retry_failed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retry a load after injected write and refresh failures, then count each row's occurrences."""
    snapshot = Snapshot(spark, sf_dir)
    workspace = Workspace(spark)
    table = workspace.table_of("records", snapshot.pairs("stored_rows"))
    records = select_fields(snapshot.files(), DOCUMENTS)
    fail_after_first_row = (
        "assert_true(monotonically_increasing_id() = 0, 'drill: the write stopped')"
    )
    failing_inputs = iter([records.filter(f"{fail_after_first_row} IS NULL")])
    load_with_retries(
        lambda: next(failing_inputs, records),
        _FlakyRefreshTable(spark, table.database, table.name),
        workspace.path("state"),
        "documents",
    )
    return count_row_occurrences(table.read())


RETRY_FAILED_LOAD_SQL = f"""
    SELECT id, name, count(*) AS copies
    FROM (SELECT id, name FROM stored_rows UNION ALL SELECT id, name FROM {duck.file_records()})
    GROUP BY id, name"""


def enforce_retry_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail each job's first two refreshes, then rerun the jobs that exhausted their retries."""
    snapshot = Snapshot(spark, sf_dir)
    workspace = Workspace(spark)
    jobs = [
        replace(
            job,
            target_path=workspace.path(f"job{index}"),
            database_name=workspace.database,
            table_name=f"job{index}",
            results_path=workspace.path("results"),
        )
        for index, job in enumerate(read_definitions(snapshot.table("load_jobs")))
        if not job.problem
    ]
    files = snapshot.files()
    outcomes = run_jobs(
        jobs, files, lambda *args: _FlakyRefreshTable(*args, [_OUTAGE] * 2)
    )
    run_jobs(
        [job for job, outcome in zip(jobs, outcomes) if outcome.status == "failed"],
        files,
    )

    state_by_status = {"loaded": "SUCCEEDED", "failed": "FAILED"}
    row_counts = (
        count_rows([workspace.table(job.table_name) for job in jobs]) if jobs else []
    )
    return create_local_dataframe(
        spark,
        [
            (run.job_id, run.attempts, state_by_status[run.status], n)
            for run, n in zip(outcomes, row_counts)
        ],
        "job_id bigint, attempts int, run_state string, final_rows bigint",
    )


def stream_to_both_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream lines into two tables, resuming after a failure injected between the two writes."""
    workspace = Workspace(spark)
    first_table = workspace.empty_table("first")
    second_table = workspace.empty_table("second")
    tables = [
        _FlakyRefreshTable(spark, first_table.database, first_table.name),
        second_table,
    ]
    checkpoint = workspace.path("checkpoint")
    for lines in stream_snapshot_lines(workspace, sf_dir):
        try:
            stream_to_tables(lines, tables, checkpoint).awaitTermination()
        except StreamingQueryException as error:
            if _OUTAGE not in str(error):
                raise
            log.warning("the stream stopped with one table ahead, and resumes")
            stream_to_tables(lines, tables, checkpoint).awaitTermination()
    log.info("the stream rejected %d lines", count_rejected_lines(spark, checkpoint))
    return (
        first_table.read()
        .selectExpr("'first' AS table_name", "*")
        .union(second_table.read().selectExpr("'second'", "*"))
    )


STREAM_TO_BOTH_TABLES_SQL = f"""
    SELECT unnest(['first', 'second']) AS table_name, id, name FROM {duck.line_records()}"""
