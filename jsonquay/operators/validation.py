"""Validate loaded tables against their expected row counts and schemas."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from jsonquay.functions.sql import ascii_lower, identifier, literal, aliased_columns
from jsonquay.operators.runs import SUCCEEDED, count_rows_per_run
from jsonquay.scratch import materialize_and_measure

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Individual check results and the failure count for each table."""

    findings: DataFrame
    failures: Mapping[str, int]

    @property
    def passed(self) -> bool:
        """Whether all checks passed for every table."""
        return not any(self.failures.values())


def validate_row_counts(
    job_runs_df: DataFrame, data_files_df: DataFrame, tables: Mapping[str, DataFrame]
) -> ValidationResult:
    """Reconcile each run's row count per table with its logged count, or 0 if it did not succeed."""
    stack_args = ", ".join(
        f"{literal(name)}, coalesce({identifier(name)}, 0)" for name in tables
    )
    counts_df = job_runs_df.join(
        count_rows_per_run(tables, data_files_df), "run_id", "left"
    ).selectExpr(
        "run_id",
        f"IF({SUCCEEDED}, selected_rows, 0) AS expected_rows",
        f"stack({len(tables)}, {stack_args}) AS (table_name, actual_rows)",
    )
    findings_df, failure_counts = materialize_and_measure(
        counts_df.selectExpr(
            "run_id",
            "table_name",
            "expected_rows",
            "actual_rows",
            "expected_rows <=> actual_rows AS passed",
        ),
        **{
            name: f"count_if(NOT passed AND table_name = {literal(name)})"
            for name in tables
        },
    )
    return _log_validation("row counts", ValidationResult(findings_df, failure_counts))


def validate_schemas(
    data_files_df: DataFrame, expected_schema: Mapping[str, str]
) -> ValidationResult:
    """Run :func:`compare_columns` on files with a ``table_name`` and count failures per table."""
    # Many files share a few schemas, so compare each distinct schema once when counting failures.
    schemas_df = data_files_df.groupBy("table_name", "stored_columns").agg(
        *aliased_columns(files="count(*)")
    )
    grouped_by_table = compare_columns(schemas_df, expected_schema).groupBy(
        "table_name"
    )
    failure_counts = dict(
        grouped_by_table.agg(
            *aliased_columns(failures="sum(IF(status = 'ok', 0, files))")
        ).collect()
    )
    return _log_validation(
        "schemas",
        ValidationResult(
            compare_columns(data_files_df, expected_schema), failure_counts
        ),
    )


def compare_columns(
    data_files_df: DataFrame, expected_schema: Mapping[str, str]
) -> DataFrame:
    """Compare ``stored_columns`` with ``expected_schema``, giving a row per file and column in either.

    The ``status`` is ``ok``, ``missing``, ``unexpected`` or ``type_mismatch``. Column order and
    ASCII case are ignored. If a stored name is duplicated, its first occurrence is used.
    """
    expected_map_expr = "map({})".format(
        ", ".join(
            ascii_lower(literal(text))
            for column in expected_schema.items()
            for text in column
        )
    )
    entries_expr = "filter(coalesce(stored_columns, array()), entry -> entry.column_name IS NOT NULL)"
    normalized_df = data_files_df.selectExpr(
        "* EXCEPT (stored_columns)",
        f"transform({entries_expr}, entry -> {ascii_lower('entry.column_name')}) AS names",
        f"transform({entries_expr}, entry -> {ascii_lower('entry.column_type')}) AS types",
    )
    columns_df = normalized_df.selectExpr(
        "*",
        f"explode(array_union(map_keys({expected_map_expr}), names)) AS column_name",
    ).selectExpr(
        "*",
        f"try_element_at({expected_map_expr}, column_name) AS expected_type",
        "get(types, int(array_position(names, column_name)) - 1) AS actual_type",
    )
    status_expr = """
        CASE WHEN NOT array_contains(names, column_name) THEN 'missing'
             WHEN expected_type IS NULL THEN 'unexpected'
             WHEN expected_type = actual_type THEN 'ok'
             ELSE 'type_mismatch' END"""
    return columns_df.selectExpr("* EXCEPT (names, types)", f"{status_expr} AS status")


def _log_validation(check_name: str, result: ValidationResult) -> ValidationResult:
    summary = ", ".join(
        (
            f"{table_name} FAILED {failure_count} checks"
            if failure_count
            else f"{table_name} PASSED"
        )
        for table_name, failure_count in sorted(result.failures.items())
    )
    if result.passed:
        log.info("validation of %s PASSED: %s", check_name, summary)
    else:
        log.warning("validation of %s FAILED: %s", check_name, summary)
    return result
