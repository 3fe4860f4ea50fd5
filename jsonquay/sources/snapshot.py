"""Read a lake snapshot: the landing zone, both tables and their logs, as Parquet in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jsonquay.functions.paths import is_hidden
from jsonquay.storage import escape_glob

# Schemas of the snapshot tables, each of which is stored as <name>.parquet.
SCHEMAS = {
    "raw_files": (
        "file_id bigint, file_path string, modified_at timestamp_ntz, landed_at timestamp_ntz,"
        " body string"
    ),
    "file_versions": "version_id bigint, file_id bigint, changed_at timestamp_ntz, body string",
    "raw_lines": (
        "batch_id bigint, line_no bigint, feed string, landed_at timestamp_ntz, line_text string"
    ),
    "stored_rows": "data_file_id bigint, id string, name string",
    "mirror_rows": "data_file_id bigint, id string, name string",
    "data_files": (
        "data_file_id bigint, table_name string, run_id bigint, folder string,"
        " written_at timestamp_ntz, size_bytes bigint, codec string,"
        " stored_columns array<struct<column_name string, column_type string>>"
    ),
    "job_runs": (
        "run_id bigint, job_id bigint, previous_run_id bigint, started_by string,"
        " started_at timestamp_ntz, ended_at timestamp_ntz, run_state string, workers int,"
        " source_files bigint, source_bytes bigint, source_rows bigint, selected_rows bigint,"
        " error_text string"
    ),
    "load_jobs": (
        "job_id bigint, job_name string, environment string, source_path string,"
        " target_path string, database_name string, table_name string, results_path string,"
        " timeout_minutes int, max_retries int"
    ),
    "catalog_partitions": "dt date, registered_at timestamp_ntz",
    "packed_files": "file_id bigint, file_path string, landed_at timestamp_ntz, body binary",
    "table_locations": (
        "change_id bigint, table_id bigint, changed_at timestamp_ntz, dt date, location string"
    ),
    "warehouse_files": "file_id bigint, file_path string, size_bytes bigint",
}


@dataclass(frozen=True)
class Snapshot:
    """Reader for the snapshot tables in ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a snapshot table without transforming it."""
        location = escape_glob(f"{self.folder}/{name}.parquet")
        return self.spark.read.schema(SCHEMAS[name]).parquet(location)

    def pairs(self, name: str) -> DataFrame:
        """Return the ``id`` and ``name`` columns of ``stored_rows`` or ``mirror_rows``."""
        return self.table(name).select("id", "name")

    def files(self, hidden_too: bool = False) -> DataFrame:
        """Return the raw documents, excluding hidden files by default."""
        files = self.table("raw_files")
        return files.filter(f"{hidden_too} OR NOT {is_hidden('file_path')}")

    def lines(self) -> DataFrame:
        """Return the raw lines."""
        return self.table("raw_lines")
