"""Nightly job that loads one source into multiple tables and then validates each table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jsonquay.operators.records import DOCUMENTS, ID_AND_NAME, Field, select_fields
from jsonquay.operators.validation import validate_schemas
from jsonquay.scratch import materialize_and_measure
from jsonquay.session import run_in_parallel
from jsonquay.sinks.table import Table
from jsonquay.sources.footers import describe_data_files
from jsonquay.sources.landing import read_documents
from jsonquay.storage import escape_glob

log = logging.getLogger(__name__)


class TableCheck(NamedTuple):
    """Whether a table grew by exactly the source row count and all its files match the schema."""

    table_name: str
    rows_before: int
    source_rows: int
    rows_after: int
    count_ok: bool
    schema_ok: bool


@dataclass(frozen=True)
class NightlyReport:
    """Validation results for each table."""

    checks: Sequence[TableCheck]

    @property
    def passed(self) -> bool:
        """Whether every table passed both the row count and schema checks."""
        return all(check.count_ok and check.schema_ok for check in self.checks)

    @property
    def counts_agree(self) -> bool:
        """Whether all tables now have the same row count, which also depends on earlier runs."""
        return len({check.rows_after for check in self.checks}) == 1


def run_nightly(
    spark: SparkSession,
    source: str,
    tables: Sequence[Table],
    fields: Sequence[Field] = ID_AND_NAME,
) -> NightlyReport:
    """Parse the documents at ``source`` once, then append them to each table and validate it."""
    rows_before, (records_df, read_metrics) = run_in_parallel(
        spark,
        partial(count_rows, tables),
        lambda: materialize_and_measure(
            select_fields(read_documents(spark, source), DOCUMENTS, fields),
            records="count(*)",
        ),
    )
    run_in_parallel(spark, *(partial(table.append, records_df) for table in tables))
    for table in tables:
        table.refresh()
    return check_tables(tables, rows_before, read_metrics["records"], fields)


def count_rows(tables: Sequence[Table]) -> list[int]:
    """Return each table's current row count, refreshing Spark's cached file listing first."""

    def refresh_and_count(table: Table) -> int:
        table.spark.catalog.refreshTable(table.sql_name)
        return table.read().count()

    return run_in_parallel(
        tables[0].spark, *(partial(refresh_and_count, table) for table in tables)
    )


def check_tables(
    tables: Sequence[Table],
    rows_before: Sequence[int],
    source_rows: int,
    fields: Sequence[Field],
) -> NightlyReport:
    """Check that each table grew by ``source_rows`` and that its files match its schema exactly."""
    rows_after, *schemas_ok = run_in_parallel(
        tables[0].spark,
        partial(count_rows, tables),
        *(partial(_stored_schema_matches, table, fields) for table in tables),
    )
    report = NightlyReport(
        [
            TableCheck(
                table.name,
                before,
                source_rows,
                after,
                after == before + source_rows,
                schema_ok,
            )
            for table, before, after, schema_ok in zip(
                tables, rows_before, rows_after, schemas_ok
            )
        ]
    )
    log.info(
        "validation %s: %s", "PASSED" if report.passed else "FAILED", report.checks
    )
    return report


def _stored_schema_matches(table: Table, fields: Sequence[Field]) -> bool:
    storage = table.storage()
    expected_types = {
        **storage.column_types,
        **{field.name: field.type for field in fields},
    }
    if storage.provider == "parquet":
        files = describe_data_files(table.spark, storage.location)
        return validate_schemas(
            files.withColumnRenamed("root", "table_name"), expected_types
        ).passed
    stored_df = table.read()
    if storage.is_plain and not stored_df.isEmpty():
        location = escape_glob(storage.location)
        stored_df = table.spark.read.load(location, storage.provider, mergeSchema=True)
    return dict(stored_df.dtypes) == expected_types
