"""Batch load from a directory of JSON files into an external Parquet table.

The source is read and parsed once, and its rows are never shuffled. A load with multiple outputs
materializes the parsed data in a shared scratch table and derives each output from it.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jsonquay.functions.sql import aliased_columns
from jsonquay.operators.nested_schema import count_field_types, record_shapes
from jsonquay.operators.records import (
    DOCUMENTS,
    ID_AND_NAME,
    LINES,
    Field,
    Layout,
    fields_to_ddl,
    parse_records,
    select_fields,
)
from jsonquay.scratch import materialize, with_observation
from jsonquay.session import run_in_parallel
from jsonquay.sinks.files import write_parquet
from jsonquay.sinks.partitions import repair_partitions
from jsonquay.sinks.table import Table
from jsonquay.sources.landing import read_documents, read_lines
from jsonquay.storage import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of what a load read and wrote.

    ``source_schema`` is a Parquet directory with the ``json_types`` and ``value_count`` of each of
    the ``source_fields``, keyed by ``field_path``. ``rejects`` is a Parquet directory with the
    ``file_path`` and ``rejected`` count of each file with rejected input. Each path is None if
    that report was not requested or would be empty.
    """

    source_rows: int
    source_fields: int | None
    source_schema: str | None
    selected_rows: int
    selected_schema: str
    rejected: int
    rejects: str | None


def load_documents(
    spark: SparkSession,
    source: str,
    target: str,
    database: str,
    table: str,
    *,
    fields: Sequence[Field] = ID_AND_NAME,
    layout: Layout = DOCUMENTS,
    codec: str = "snappy",
    describe: bool = True,
    strict: bool = False,
    reports: str | None = None,
) -> LoadReport:
    """Append the records of the JSON documents at ``source`` to a table.

    The table is created at ``target`` if it does not exist. Files that do not match ``layout``
    are rejected and listed under ``reports``, by default a hidden directory in the target.
    """
    files = read_documents(spark, source, strict=strict)
    target_table = declare_target(Table(spark, database, table), target, fields, codec)
    reports = reports or f"{target.removesuffix('/')}/_reports"
    return append_records(
        files, layout, target_table, fields, describe=describe, reports=reports
    )


def load_lines(
    spark: SparkSession,
    source: str,
    target: str,
    database: str,
    table: str,
    *,
    fields: Sequence[Field] = ID_AND_NAME,
    codec: str = "snappy",
    describe: bool = True,
    strict: bool = False,
    reports: str | None = None,
) -> LoadReport:
    """Load JSON Lines like :func:`load_documents`, rejecting lines that are not a single object."""
    lines = read_lines(spark, source, strict=strict)
    target_table = declare_target(Table(spark, database, table), target, fields, codec)
    reports = reports or f"{target.removesuffix('/')}/_reports"
    return append_records(
        lines, LINES, target_table, fields, describe=describe, reports=reports
    )


def declare_target(
    table: Table,
    target: str,
    fields: Sequence[Field],
    codec: str,
    provider: str = "parquet",
) -> Table:
    """Create the table at ``target`` if missing; raise ``ValueError`` if it is stored elsewhere."""
    columns = fields_to_ddl(fields)
    storage = table.declare(target, columns, provider=provider, codec=codec).storage()
    if Folder(table.spark, target).location not in (storage.home, storage.location):
        raise ValueError(
            f"{table.sql_name} is stored at {storage.location}, not at {target}"
        )
    return table


def append_records(
    raw_df: DataFrame,
    layout: Layout,
    table: Table,
    fields: Sequence[Field] = ID_AND_NAME,
    *,
    describe: bool = False,
    reports: str | None = None,
    keep: Sequence[str] = (),
) -> LoadReport:
    """Append records to an existing table using :func:`parse_and_write`, then refresh it."""
    report = parse_and_write(
        raw_df, layout, fields, table.append, describe, reports, keep
    )
    repair_partitions(table)
    log.info("loaded %s: %s", table.sql_name, report)
    return report


def parse_and_write(
    raw_df: DataFrame,
    layout: Layout,
    fields: Sequence[Field],
    write_fn: Callable[[DataFrame], object],
    describe: bool = False,
    reports: str | None = None,
    keep: Sequence[str] = (),
) -> LoadReport:
    """Parse records, pass their ``keep`` expressions and fields to ``write_fn``; return a report.

    If ``reports`` is set, the ``file_path`` of rejected input is written to a new directory under
    it, along with the full nested schema of the records if ``describe`` is set. ``write_fn`` may
    then evaluate the DataFrame any number of times; without ``reports`` it must do so exactly once.
    """
    if describe and not reports:
        raise ValueError("the source's schema needs a folder for reports")
    columns = [
        f"struct({', '.join([*keep, 'fields.*'])}) AS row",
        "record IS NULL AS rejected",
    ]
    if reports:
        columns.append("IF(record IS NULL, file_path, NULL) AS file_path")
    if describe:
        is_first_record = "record_no = 1 AND record IS NOT NULL"
        columns.append(
            f"IF({is_first_record}, {record_shapes(layout)}, NULL) AS shapes"
        )
    records_df, read_metrics = with_observation(
        parse_records(raw_df, layout, fields, keep_rejected=True).selectExpr(*columns),
        records="count_if(NOT rejected)",
        rejected="count_if(rejected)",
    )
    parsed_df = materialize(records_df) if reports else records_df
    valid_df = parsed_df.filter("NOT rejected").select("row.*")
    schema_path = rejects_path = source_fields = None
    if reports:
        report_dir = f"{reports.removesuffix('/')}/{uuid.uuid4().hex}"
        schema_path = f"{report_dir}/schema" if describe else None
        rejects_path = (
            f"{report_dir}/rejected" if read_metrics.get["rejected"] else None
        )
        _, selected_rows, source_fields, _ = run_in_parallel(
            raw_df.sparkSession,
            lambda: write_fn(valid_df),
            valid_df.count,
            lambda: schema_path and _write_schema(parsed_df, layout, schema_path),
            lambda: rejects_path and _write_rejects(parsed_df, rejects_path),
        )
    else:
        observed_df, write_metrics = with_observation(valid_df, rows="count(*)")
        write_fn(observed_df)
        selected_rows = write_metrics.get["rows"]
    return LoadReport(
        source_rows=read_metrics.get["records"],
        source_fields=source_fields,
        source_schema=schema_path,
        selected_rows=selected_rows,
        selected_schema=valid_df.schema.simpleString(),
        rejected=read_metrics.get["rejected"],
        rejects=rejects_path,
    )


def evolve_schema_and_load(
    raw_df: DataFrame, layout: Layout, table: Table, fields: Sequence[Field]
) -> LoadReport:
    """Add missing columns to the table, then append. New columns are NULL for existing files."""
    table.add_columns({field.name: field.type for field in fields})
    return append_records(raw_df, layout, table, fields)


def load_by_landing_date(
    raw_df: DataFrame,
    layout: Layout,
    table: Table,
    location: str,
    fields: Sequence[Field] = ID_AND_NAME,
) -> None:
    """Append to a table partitioned by ``dt`` (the ``landed_at`` date); register new partitions."""
    table.declare(location, f"{fields_to_ddl(fields)}, dt date", partition_by=["dt"])
    table.append(
        select_fields(raw_df, layout, fields, ["date(landed_at) AS dt"]), ["dt"]
    )
    table.refresh()


def _write_schema(parsed_df: DataFrame, layout: Layout, location: str) -> int:
    by_field_path = count_field_types(parsed_df, layout).groupBy("field_path")
    aggregations = aliased_columns(
        json_types="sort_array(collect_set(json_type))", value_count="sum(value_count)"
    )
    schema_df, write_metrics = with_observation(
        by_field_path.agg(*aggregations), fields="count(*)"
    )
    write_parquet(schema_df, location)
    return write_metrics.get["fields"]


def _write_rejects(parsed_df: DataFrame, location: str) -> None:
    rejects_df = (
        parsed_df.filter("rejected")
        .groupBy("file_path")
        .agg(*aliased_columns(rejected="count(*)"))
    )
    write_parquet(rejects_df, location)
