"""Quarantine, repair or reject input that a standard load cannot process."""

from pyspark.sql import DataFrame, SparkSession

from jsonquay.operators.records import DOCUMENTS, LINES, select_fields
from jsonquay.operators.recovery import (
    repair_rejected,
    salvage_truncated,
    unwrap_encoded,
)
from jsonquay.operators.screening import find_rejected_files
from jsonquay.plans.gates import (
    load_valid_lines,
    load_deduplicated_files,
    load_valid_batches,
    quarantine_files,
)
from jsonquay.plans.quarantine import replay_quarantine
from jsonquay.queries import duckdb_sql as duck
from jsonquay.queries.workspace import Workspace
from jsonquay.sources.snapshot import Snapshot


def quarantine_bad_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine each file that is not a single JSON document, with the rejection reason."""
    workspace = Workspace(spark)
    quarantine_files(Snapshot(spark, sf_dir).files(), workspace.path("quarantine"))
    schema = "file_id bigint, file_path string, size_bytes bigint, reason string"
    return workspace.read("quarantine", schema)


def replay_quarantined_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reprocess quarantined files that have been corrected, and release the deleted ones."""
    snapshot = Snapshot(spark, sf_dir)
    workspace = Workspace(spark)
    table = workspace.table_of("records", select_fields(snapshot.files(), DOCUMENTS))
    quarantine = workspace.table_of("quarantine", find_rejected_files(snapshot.files()))
    return replay_quarantine(
        quarantine, snapshot.table("file_versions"), table, workspace.path("state")
    )


def quarantine_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load records that have an id and a name, and quarantine invalid lines with a reason."""
    workspace = Workspace(spark)
    lines = Snapshot(spark, sf_dir).lines()
    load_valid_lines(
        lines, workspace.empty_table("records"), workspace.path("quarantine")
    )
    schema = "batch_id bigint, line_no bigint, reason string, line_text string"
    return workspace.read("quarantine", schema)


QUARANTINE_BAD_LINES_SQL = f"""
    SELECT batch_id, line_no, CASE
            WHEN record IS NULL THEN 'malformed'
            WHEN json_type(record) != 'OBJECT' THEN 'not_object'
            WHEN {duck.text(duck.member("id"))} IS NULL THEN 'missing_id'
            WHEN {duck.text(duck.member("name"))} IS NULL THEN 'missing_name' END AS reason,
        line_text
    FROM (SELECT *, try_cast(line_text AS JSON) AS record FROM {duck.DISTINCT_LINES})
    WHERE NOT {duck.is_blank("line_text")} AND reason IS NOT NULL"""


def salvage_truncated_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover the complete records from JSON arrays truncated during upload."""
    return salvage_truncated(Snapshot(spark, sf_dir).files())


def repair_malformed_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair and load rejected files and lines, listing the repairs applied to each record."""
    snapshot = Snapshot(spark, sf_dir)
    file_records = repair_rejected(snapshot.files(), DOCUMENTS, keep=["file_id"])
    line_records = repair_rejected(
        snapshot.lines(), LINES, keep=["batch_id", "line_no"]
    )
    repaired_df = file_records.unionByName(
        line_records, allowMissingColumns=True
    ).selectExpr(
        "IF(file_id IS NULL, 'line', 'file') AS origin",
        *(
            "file_id",
            "batch_id",
            "line_no",
            "record_no",
            "id",
            "name",
            "repairs",
            "is_partial",
        ),
    )
    return Workspace(spark).table_of("repaired", repaired_df).read()


def unwrap_encoded_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode records that a producer encoded as a JSON string one or more times."""
    return unwrap_encoded(Snapshot(spark, sf_dir).table("raw_lines")).distinct()


UNWRAP_ENCODED_RECORDS_SQL = f"""
    WITH RECURSIVE unwrapped AS (
        SELECT batch_id, line_no, 0 AS layers, line_text FROM {duck.DISTINCT_LINES}
        UNION ALL
        SELECT batch_id, line_no, layers + 1, json_extract_string(line_text, '$') FROM unwrapped
        WHERE json_type(try_cast(line_text AS JSON)) = 'VARCHAR')
    SELECT batch_id, line_no, layers, id, name FROM {duck.line_records("unwrapped")}
    WHERE layers > 0"""


def batch_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish batches with at most 5% invalid lines, and reject the other batches entirely."""
    workspace = Workspace(spark)
    lines = Snapshot(spark, sf_dir).lines()
    return load_valid_batches(
        lines, workspace.empty_table("records"), workspace.path("quarantine")
    )


BATCH_QUALITY_GATE_SQL = f"""
    SELECT batch_id, count(*) FILTER (NOT {duck.is_blank("line_text")}) AS line_count,
        line_count - count(*) FILTER (json_type(try_cast(line_text AS JSON)) = 'OBJECT')
            AS bad_lines,
        20 * bad_lines <= line_count AS admitted,
        IF(admitted, line_count - bad_lines, 0) AS published_rows
    FROM {duck.DISTINCT_LINES} GROUP BY batch_id"""


def skip_redelivered_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load files deduplicated by content, skipping copies redelivered under another path."""
    table = Workspace(spark).empty_table("records")
    return load_deduplicated_files(Snapshot(spark, sf_dir).files(), table)


SKIP_REDELIVERED_FILES_SQL = f"""
    SELECT file_id, first(file_id) OVER (PARTITION BY body ORDER BY landed_at, file_id)
            AS first_file_id,
        IF(file_id = first_file_id, coalesce(len({duck.parse_document("body")}), 0), 0) AS loaded_rows
    FROM {duck.FILES}"""
