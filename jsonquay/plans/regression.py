"""Regression-test a candidate version of the load against production before promoting it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from jsonquay.functions.paths import is_within
from jsonquay.functions.sql import aliased_columns
from jsonquay.operators.profiling import compare_row_occurrences
from jsonquay.operators.records import DOCUMENTS, MIXED, select_fields
from jsonquay.operators.reshape import select_ignoring_case
from jsonquay.plans.configured import JobDefinition, source_filter_sql
from jsonquay.session import run_in_parallel, create_local_dataframe
from jsonquay.sinks.table import Table

# A load version transforms files into output rows, each with its source ``file_path``.
LoadVersion = Callable[[DataFrame], DataFrame]


def parse_single_documents(files: DataFrame) -> DataFrame:
    """Parse only files that contain a single JSON document (the production version)."""
    return select_fields(files, DOCUMENTS, keep=["file_path"])


def parse_any_layout_and_case(files: DataFrame) -> DataFrame:
    """Parse any layout, matching ``id`` and ``name`` case-insensitively (the candidate version)."""
    records_df = select_ignoring_case(files, MIXED, ["id", "name"], keep=["file_path"])
    return records_df.select("file_path", "id", "name")


def compare_versions(
    jobs: Sequence[JobDefinition],
    files: DataFrame,
    database: str,
    location: str,
    production: LoadVersion = parse_single_documents,
    candidate: LoadVersion = parse_any_layout_and_case,
) -> DataFrame:
    """Load the regression data with both versions into a test ``database``, and compare per job.

    The regression data is the input of the valid non-production jobs. No other files are parsed,
    and the jobs' own tables are not modified. The candidate may load files that production
    rejects, but ``can_promote`` is false if it changes the rows of a file that production loads,
    or if production loads no rows to compare against.
    """
    spark = files.sparkSession
    eligible_jobs = [
        job for job in jobs if not job.problem and job.environment == "non-prod"
    ]
    files = files.filter(source_filter_sql(eligible_jobs))

    def run_version(name: str, version: LoadVersion) -> DataFrame:
        table = Table(spark, database, name)
        df = version(files)
        table.declare(f"{location}/{name}", df.schema.toNullable().toDDL()).replace(df)
        return table.read()

    production_df, candidate_df = run_in_parallel(
        spark,
        lambda: run_version("production", production),
        lambda: run_version("candidate", candidate),
    )
    file_stats_df = (
        compare_row_occurrences(production_df, candidate_df)
        .groupBy("file_path")
        .agg(
            *aliased_columns(
                old="sum(first_copies)",
                new="sum(second_copies)",
                shared="sum(least(first_copies, second_copies))",
            )
        )
    )
    job_ids_sql = "".join(
        f", IF({is_within('file_path', job.source_path)}, {job.job_id}L, NULL)"
        for job in eligible_jobs
    )
    job_stats_df = (
        file_stats_df.selectExpr(
            "*", f"explode(array_compact(array(bigint(NULL){job_ids_sql}))) AS job_id"
        )
        .groupBy("job_id")
        .agg(
            *aliased_columns(
                production_rows="sum(old)",
                candidate_rows="sum(new)",
                rows_lost="sum(old - shared)",
                rows_gained="sum(new - shared)",
                files_gained="count_if(old = 0)",
                files_changed="count_if(old > 0 AND (shared < old OR shared < new))",
            )
        )
    )
    jobs_df = create_local_dataframe(
        spark,
        [(job.job_id, job.job_name, job.environment) for job in eligible_jobs],
        "job_id bigint, job_name string, environment string",
    )
    report_df = jobs_df.join(job_stats_df, "job_id", "left").fillna(0)
    return report_df.selectExpr(
        "*", "files_changed = 0 AND production_rows > 0 AS can_promote"
    )
