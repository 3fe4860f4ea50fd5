"""Validate incoming files and lines before they are loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jsonquay.functions.json_text import (
    parse_concatenated_json,
    is_blank,
    parse_single_value,
)
from jsonquay.functions.sql import identifier, literal
from jsonquay.operators.oversized import count_oversized_values
from jsonquay.operators.records import (
    DOCUMENTS,
    ID_AND_NAME,
    LINES,
    Field,
    parse_records,
    with_record_count,
)


def find_rejected_files(files_df: DataFrame) -> DataFrame:
    """Find files that are not one valid document, with ``size_bytes`` and the first ``reason``."""
    reason_expr = f"""
        CASE WHEN {is_blank("body")} THEN 'empty'
             WHEN large_values = 1 OR {parse_single_value("body")} IS NOT NULL THEN 'wrong_shape'
             WHEN large_values > 1 OR {parse_concatenated_json("body")} IS NOT NULL THEN 'several_values'
             ELSE 'malformed' END"""
    rejected_df = with_record_count(files_df, DOCUMENTS).filter("record_count IS NULL")
    return rejected_df.withColumn(
        "large_values", count_oversized_values("body")
    ).selectExpr(
        "* EXCEPT (record_count, large_values)",
        "bigint(octet_length(body)) AS size_bytes",
        f"{reason_expr} AS reason",
    )


def validate_lines(
    lines_df: DataFrame, required_fields: Sequence[Field] = ID_AND_NAME
) -> DataFrame:
    """Parse and deduplicate non-blank lines. Invalid lines get a ``reason`` and keep their text."""
    missing_field_cases = " ".join(
        f"WHEN fields.{identifier(field.name)} IS NULL THEN {literal(f'missing_{field.name}')}"
        for field in required_fields
    )
    reason_expr = f"""
        CASE WHEN record IS NULL AND large_values = 1 THEN 'not_object'
             WHEN record IS NULL
             THEN IF({parse_single_value("line_text")} IS NULL, 'malformed', 'not_object')
             {missing_field_cases} END"""
    non_blank_df = lines_df.filter(f"{is_blank('line_text')} IS NOT TRUE")
    parsed_df = parse_records(non_blank_df, LINES, required_fields, keep_rejected=True)
    validated_df = parsed_df.withColumn(
        "large_values", count_oversized_values("line_text")
    ).selectExpr(
        "batch_id", "line_no", "fields", "line_text", f"{reason_expr} AS reason"
    )
    # Drop the text of valid lines before deduplicating to keep it out of the shuffle.
    return validated_df.selectExpr(
        "batch_id",
        "line_no",
        "fields.*",
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
    ).distinct()


def find_files_missed_by_mtime(files_df: DataFrame, run_hour: int = 2) -> DataFrame:
    """Find files that a daily incremental load based on modification time would miss.

    ``run_at`` is the first run after the file landed. That run only loads files modified since
    the previous run.
    """
    offset = f"INTERVAL {run_hour} HOURS"
    previous_run_expr = f"CAST(date(landed_at - {offset}) AS TIMESTAMP_NTZ) + {offset}"
    missed_df = files_df.filter(f"modified_at < {previous_run_expr}")
    return with_record_count(missed_df, DOCUMENTS).selectExpr(
        "file_id",
        "file_path",
        f"{previous_run_expr} + INTERVAL 24 HOURS AS run_at",
        "CAST(landed_at - modified_at AS BIGINT) AS late_seconds",
        "coalesce(record_count, 0) AS record_count",
    )
