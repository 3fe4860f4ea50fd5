"""Run load jobs from their definitions, rejecting invalid ones."""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jsonquay.functions.paths import is_within
from jsonquay.ledger import BaseLedger
from jsonquay.operators.records import (
    DOCUMENTS,
    ID_AND_NAME,
    fields_to_ddl,
    select_fields,
)
from jsonquay.plans.retry import RetriesExhausted, with_retries
from jsonquay.scratch import materialize_and_measure
from jsonquay.session import run_in_parallel
from jsonquay.sinks.exactly_once import add_files_once, append_once
from jsonquay.sinks.files import write_parquet
from jsonquay.sinks.table import Table
from jsonquay.storage import Folder

log = logging.getLogger(__name__)

# The environments in which a job may run.
ENVIRONMENTS = ("prod", "non-prod")


@dataclass(frozen=True)
class JobDefinition:
    """Configuration for a single load job."""

    job_id: int
    job_name: str | None
    environment: str | None
    source_path: str | None
    target_path: str | None
    database_name: str | None
    table_name: str | None
    results_path: str | None
    max_retries: int | None = None

    @property
    def retries(self) -> int:
        """The maximum number of retries, defaulting to 1."""
        return 1 if self.max_retries is None else max(self.max_retries, 0)

    @property
    def problem(self) -> str | None:
        """The validation error that prevents the job from running, or None if it is valid."""
        required_args = (
            self.job_name,
            self.source_path,
            self.target_path,
            self.database_name,
            self.table_name,
            self.results_path,
        )
        if not all(required_args):
            return "missing_argument"
        return None if self.environment in ENVIRONMENTS else "bad_environment"


class JobOutcome(NamedTuple):
    """A job's ``status`` (``loaded``, ``failed`` or a validation error) and run metrics."""

    job_id: int
    status: str
    loaded_rows: int | None = None
    attempts: int = 0


def escape_catalog_name(name: str) -> str:
    """Replace each character that is invalid in a catalog name with an escape such as ``_x2d_``."""
    return re.sub(r"[^A-Za-z0-9_]", lambda match: f"_x{ord(match[0]):x}_", name)


def read_definitions(load_jobs_df: DataFrame) -> list[JobDefinition]:
    """Collect job definitions to the driver. This config table does not grow with the data."""
    field_names = [field.name for field in fields(JobDefinition)]
    jobs = (
        JobDefinition(*map(row.asDict().get, field_names))
        for row in load_jobs_df.collect()
    )
    return sorted(jobs, key=lambda job: job.job_id)


def source_filter_sql(jobs: Sequence[JobDefinition]) -> str:
    """Build a SQL predicate that checks whether ``file_path`` is within any valid job's source."""
    source_paths = sorted({job.source_path for job in jobs if not job.problem})
    return " OR ".join(is_within("file_path", path) for path in source_paths) or "false"


def run_jobs(
    jobs: Sequence[JobDefinition],
    files_df: DataFrame,
    table_factory: Callable[[SparkSession, str, str], Table] = Table,
) -> list[JobOutcome]:
    """Append each valid job's source records from ``files_df`` to its target path and table.

    A missing table is created at the job's target path. A shared table located elsewhere also
    receives the rows. Each file is parsed once, however many jobs read it. A job that exhausts
    its retries does not stop the others, and its next run resumes the load from the ledger in its
    results folder without duplicating rows.
    """
    spark = files_df.sparkSession
    outcomes = [JobOutcome(job.job_id, job.problem) for job in jobs if job.problem]
    for outcome in outcomes:
        log.warning("job %s refused: %s", outcome.job_id, outcome.status)
    valid_jobs = [job for job in jobs if not job.problem]
    if not valid_jobs:
        return outcomes

    source_filters = {
        job: is_within("file_path", job.source_path) for job in valid_jobs
    }
    records_df, row_counts = materialize_and_measure(
        select_fields(
            files_df.filter(source_filter_sql(jobs)), DOCUMENTS, keep=["file_path"]
        ),
        **{
            str(job.job_id): f"count_if({predicate})"
            for job, predicate in source_filters.items()
        },
    )

    def run_sequentially(
        table: Table, table_jobs: Sequence[JobDefinition]
    ) -> list[JobOutcome]:
        records_by_job = {
            job: records_df.filter(source_filters[job]).drop("file_path")
            for job in table_jobs
        }
        return [
            _run_job(job, table, records_by_job[job], row_counts[str(job.job_id)])
            for job in table_jobs
        ]

    # Jobs that share a table run sequentially so that the first one determines its location.
    jobs_by_table = defaultdict(list)
    for job in valid_jobs:
        table_key = (
            escape_catalog_name(job.database_name).lower(),
            escape_catalog_name(job.table_name).lower(),
        )
        jobs_by_table[table_key].append(job)
    tasks = (
        partial(run_sequentially, table_factory(spark, *table_key), table_jobs)
        for table_key, table_jobs in jobs_by_table.items()
    )
    for table_outcomes in run_in_parallel(spark, *tasks):
        outcomes += table_outcomes
    return sorted(outcomes, key=lambda outcome: outcome.job_id)


def _run_job(
    job: JobDefinition, table: Table, records_df: DataFrame, row_count: int
) -> JobOutcome:
    spark = table.spark
    ledger = BaseLedger(spark, job.results_path)
    outcome_template = f"job-{job.job_id}.outcome-{{}}"
    load_id = f"_job-{job.job_id}.load-{ledger.length(outcome_template) + 1}"

    def attempt_load() -> None:
        target_location = Folder(spark, job.target_path).location
        storage = table.declare(target_location, fields_to_ddl(ID_AND_NAME)).storage()
        if target_location not in (storage.home, storage.location):
            add_files_once(
                spark,
                partial(write_parquet, records_df),
                target_location,
                ledger,
                f"{load_id}.target",
            )
        append_once(records_df, table, ledger, load_id)

    try:
        attempts = with_retries(attempt_load, ledger, load_id, job.retries)
    except RetriesExhausted as error:
        log.error("job %s gave up: %s", job.job_name, str(error).splitlines()[0])
        return JobOutcome(job.job_id, "failed", attempts=job.retries + 1)
    outcome = JobOutcome(job.job_id, "loaded", row_count, attempts)
    ledger.extend(outcome_template, table=table.sql_name, **outcome._asdict())
    log.info("job %s loaded %s: %s", job.job_name, table.sql_name, outcome)
    return outcome
