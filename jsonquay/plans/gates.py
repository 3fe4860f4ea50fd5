"""Loads that quarantine or skip invalid or duplicate input, reporting what was excluded and why."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jsonquay.functions.json_text import is_blank
from jsonquay.functions.sql import aliased_columns
from jsonquay.operators.records import (
    DOCUMENTS,
    ID_AND_NAME,
    LINES,
    Field,
    parse_records,
    select_fields,
)
from jsonquay.operators.screening import validate_lines, find_rejected_files
from jsonquay.scratch import materialize, materialize_and_measure
from jsonquay.session import run_in_parallel
from jsonquay.sinks.files import write_parquet
from jsonquay.sinks.table import Table

# Broadcast up to this many 64-bit IDs; larger sets use a shuffle join.
_MAX_BROADCAST_IDS = 2_000_000


def quarantine_files(files: DataFrame, quarantine_path: str) -> None:
    """Quarantine files that are not a single JSON document, with their content and the reason."""
    write_parquet(find_rejected_files(files).hint("rebalance"), quarantine_path)


def load_valid_lines(
    lines: DataFrame,
    table: Table,
    quarantine_path: str,
    required_fields: Sequence[Field] = ID_AND_NAME,
) -> None:
    """Append the records that have all required fields, and quarantine the invalid lines."""
    validated_df = materialize(validate_lines(lines, required_fields))
    quarantine_columns = ["batch_id", "line_no", "reason", "line_text"]
    invalid_df = validated_df.filter("reason IS NOT NULL").select(*quarantine_columns)
    run_in_parallel(
        lines.sparkSession,
        lambda: write_parquet(invalid_df.hint("rebalance"), quarantine_path),
        lambda: table.append(
            validated_df.filter("reason IS NULL").drop(*quarantine_columns)
        ),
    )
    table.refresh()


def load_valid_batches(
    lines: DataFrame,
    table: Table,
    quarantine_path: str,
    max_bad_percent: int = 5,
    fields: Sequence[Field] = ID_AND_NAME,
) -> DataFrame:
    """Append valid records from batches within ``max_bad_percent``; quarantine the other batches.

    All batches are validated before any row is written. Returns the validation result per batch.
    Blank lines count as neither good nor bad, and duplicate lines count once.
    """
    validated_df = materialize(
        parse_records(lines, LINES, fields, keep_rejected=True)
        .selectExpr(
            "batch_id",
            "line_no",
            "fields.*",
            "record IS NOT NULL AS is_good",
            f"record IS NULL AND {is_blank('line_text')} IS NOT TRUE AS is_bad",
        )
        .distinct()
    )
    within_threshold = f"100 * bad <= {max_bad_percent} * (good + bad)"
    batch_results_df, metrics = materialize_and_measure(
        validated_df.groupBy("batch_id")
        .agg(*aliased_columns(good="count_if(is_good)", bad="count_if(is_bad)"))
        .selectExpr(
            "batch_id",
            "good + bad AS line_count",
            "bad AS bad_lines",
            f"{within_threshold} AS admitted",
            f"IF({within_threshold}, good, 0) AS published_rows",
        ),
        refused="count_if(NOT admitted)",
    )
    rejected_ids_df = batch_results_df.filter("NOT admitted").select("batch_id")
    if metrics["refused"] <= _MAX_BROADCAST_IDS:
        rejected_ids_df = rejected_ids_df.hint("broadcast")
    accepted_df = validated_df.filter("is_good").join(
        rejected_ids_df, "batch_id", "anti"
    )
    run_in_parallel(
        lines.sparkSession,
        lambda: write_parquet(
            lines.join(rejected_ids_df, "batch_id", "semi").distinct(), quarantine_path
        ),
        lambda: table.append(
            accepted_df.drop("batch_id", "line_no", "is_good", "is_bad")
        ),
    )
    table.refresh()
    return batch_results_df


def load_deduplicated_files(
    files: DataFrame, table: Table, fields: Sequence[Field] = ID_AND_NAME
) -> DataFrame:
    """Deduplicate files by content, and append the records of the earliest copy of each.

    Returns each file's ``first_file_id`` and ``loaded_rows``. Bodies are compared by their
    SHA-256 digest, and only digests and the selected fields are shuffled.
    """
    digests_df = materialize(
        files.selectExpr("file_id", "landed_at", "unhex(sha2(body, 256)) AS digest")
    )
    first_files_df = materialize(
        digests_df.groupBy("digest").agg(
            *aliased_columns(first_file_id="min(struct(landed_at, file_id)).file_id")
        )
    )
    records_df = select_fields(files, DOCUMENTS, fields, ["file_id AS first_file_id"])
    # Use an inner join: Spark would push a semi join below the parsing and shuffle the bodies.
    deduplicated_df = materialize(
        records_df.join(first_files_df.select("first_file_id"), "first_file_id")
    )
    table.append(deduplicated_df.drop("first_file_id"))
    table.refresh()

    counts_df = (
        deduplicated_df.groupBy("first_file_id").count().toDF("file_id", "records")
    )
    return (
        digests_df.join(first_files_df, "digest")
        .join(counts_df, "file_id", "left")
        .selectExpr("file_id", "first_file_id", "coalesce(records, 0) AS loaded_rows")
    )
