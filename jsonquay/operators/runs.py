"""Link table rows and data files to the job runs that wrote them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from jsonquay.functions.paths import is_hidden
from jsonquay.functions.sql import identifier, literal, aliased_columns, substitute
from jsonquay.operators.graph import find_roots
from jsonquay.scratch import materialize

SUCCEEDED = "run_state = 'SUCCEEDED'"
UNSUCCESSFUL = "run_state IN ('FAILED', 'TIMEOUT', 'CANCELLED')"
RUN_SECONDS = "CAST(ended_at - started_at AS DECIMAL(20, 6))"


def count_rows_per_file(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per ``data_file_id``, with one count column for each named table."""
    union_df = reduce(
        DataFrame.union,
        (
            table_df.selectExpr("data_file_id", f"{literal(name)} AS holder")
            for name, table_df in tables.items()
        ),
    )
    count_exprs = {name: f"count_if(holder = {literal(name)})" for name in tables}
    return union_df.groupBy("data_file_id").agg(*aliased_columns(**count_exprs))


def count_rows_per_run(
    tables: Mapping[str, DataFrame], data_files_df: DataFrame
) -> DataFrame:
    """Aggregate :func:`count_rows_per_file` by ``run_id``, omitting runs with no rows."""
    file_runs_df = data_files_df.filter("run_id IS NOT NULL").select(
        "data_file_id", "run_id"
    )
    sum_exprs = {name: f"sum({identifier(name)})" for name in tables}
    return (
        count_rows_per_file(tables)
        .join(file_runs_df, "data_file_id")
        .groupBy("run_id")
        .agg(*aliased_columns(**sum_exprs))
    )


def get_files_for_runs(data_files_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the ``data_file_id`` of every file written by the given runs."""
    return data_files_df.join(runs_df, "run_id", "semi").select("data_file_id")


def orphan_files(
    data_files_df: DataFrame, job_runs_df: DataFrame, table_df: DataFrame
) -> DataFrame:
    """Find files that are in hidden folders, have no successful run, or have no rows in ``table_df``.

    Files from runs that are still in progress are excluded.
    """
    reason_expr = f"""
        CASE WHEN {is_hidden("folder")} THEN 'leftover'
             WHEN run_state IS NULL THEN 'unknown_run'
             WHEN NOT {SUCCEEDED} THEN 'failed_run'
             WHEN held IS NULL THEN 'no_rows' END"""
    return (
        data_files_df.join(job_runs_df.select("run_id", "run_state"), "run_id", "left")
        .filter("NOT run_state <=> 'RUNNING'")
        .join(count_rows_per_file({"held": table_df}), "data_file_id", "left")
        .selectExpr(
            "data_file_id",
            "table_name",
            f"{reason_expr} AS reason",
            "size_bytes",
            "coalesce(held, 0) AS row_count",
        )
        .filter("reason IS NOT NULL")
    )


def assign_attempt_numbers(job_runs_df: DataFrame) -> DataFrame:
    """Return each ``run_id`` with the ``first_run_id`` of its retry chain and its ``attempt_no``.

    A chain starts at a run whose predecessor is not logged. Runs that lead to a cycle get NULLs.
    """
    parents_df = job_runs_df.selectExpr("run_id AS previous_run_id", "run_id AS parent")
    edges_df = job_runs_df.join(parents_df, "previous_run_id", "left").selectExpr(
        "run_id AS node", "parent"
    )
    return find_roots(edges_df).selectExpr(
        "node AS run_id", "root AS first_run_id", "int(depth + 1) AS attempt_no"
    )


def trace_retries(
    job_runs_df: DataFrame, data_files_df: DataFrame, table_df: DataFrame
) -> DataFrame:
    """Extend :func:`assign_attempt_numbers` with each retry chain's success flag and row count."""
    attempts_df = assign_attempt_numbers(job_runs_df)
    chains_df = (
        attempts_df.filter("first_run_id IS NOT NULL")
        .join(job_runs_df, "run_id")
        .join(count_rows_per_run({"held": table_df}, data_files_df), "run_id", "left")
        .groupBy("first_run_id")
        .agg(
            *aliased_columns(
                chain_succeeded=f"bool_or({SUCCEEDED})",
                chain_rows="coalesce(sum(held), 0)",
            )
        )
    )
    return attempts_df.join(materialize(chains_df), "first_run_id", "left").select(
        *attempts_df.columns, "chain_succeeded", "chain_rows"
    )


def summarize_failures_by_cause(
    job_runs_df: DataFrame, data_files_df: DataFrame, table_df: DataFrame
) -> DataFrame:
    """Summarize unsuccessful runs, their worker time and leftover rows by job, state and cause.

    The ``cause`` is the error text with indented stack frames removed and numbers masked.
    """
    message_expr = substitute("error_text", r"\r?\n[ \t][^\n]*", "")
    failed_df = job_runs_df.filter(UNSUCCESSFUL).selectExpr(
        "*", f"{substitute(message_expr, '[0-9]+', '#')} AS cause"
    )
    return (
        failed_df.join(
            count_rows_per_run({"held": table_df}, data_files_df), "run_id", "left"
        )
        .groupBy("job_id", "run_state", "cause")
        .agg(
            *aliased_columns(
                run_count="count(*)",
                last_started_at="max(started_at)",
                worker_seconds=f"double(sum(greatest(workers * {RUN_SECONDS}, 0)))",
                rows_left="coalesce(sum(held), 0)",
            )
        )
    )


def find_limit_breaches(job_runs_df: DataFrame, load_jobs_df: DataFrame) -> DataFrame:
    """Return one row per run and breached job limit, with the ``allowed`` and ``actual`` values.

    The ``breach`` is ``too_many_retries``, ``over_time`` (in whole seconds), or ``rows_changed``
    if the logged source and selected row counts differ, since projection must preserve every row.
    """
    limits_df = load_jobs_df.select("job_id", "max_retries", "timeout_minutes")
    runs_df = job_runs_df.join(assign_attempt_numbers(job_runs_df), "run_id").join(
        limits_df, "job_id", "left"
    )
    unpivot_expr = f"""
        stack(3,
            'too_many_retries', bigint(max_retries), attempt_no - 1L,
            'over_time', 60L * timeout_minutes, bigint({RUN_SECONDS}),
            'rows_changed', source_rows, selected_rows
        ) AS (breach, allowed, actual)"""
    return runs_df.selectExpr("run_id", "job_id", unpivot_expr).filter(
        "actual > allowed OR breach = 'rows_changed' AND actual < allowed"
    )
