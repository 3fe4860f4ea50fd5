"""The command line. Each command prints a JSON report, and exits with 0 only if all is well."""

import argparse
import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, fields, replace
from typing import Any

from jsonquay.ledger import BaseLedger
from jsonquay.operators.records import DOCUMENTS, ID_AND_NAME, LINES, MIXED, Field
from jsonquay.operators.validation import validate_schemas
from jsonquay.plans.configured import (
    ENVIRONMENTS,
    JobDefinition,
    escape_catalog_name,
    source_filter_sql,
    read_definitions,
    run_jobs,
)
from jsonquay.plans.data_files import compact
from jsonquay.plans.incremental import ScheduledLoad
from jsonquay.plans.load import declare_target
from jsonquay.plans.retry import RetriesExhausted
from jsonquay.session import build_session
from jsonquay.sinks.files import CODECS
from jsonquay.sinks.partitions import repair_partitions, find_unused_folders
from jsonquay.sinks.table import Table
from jsonquay.sources.footers import describe_data_files
from jsonquay.sources.landing import read_documents

EXIT_OK, EXIT_FAILED, EXIT_REFUSED = 0, 1, 2

_LAYOUTS = {"documents": DOCUMENTS, "lines": LINES, "mixed": MIXED}

_CommandResult = tuple[int, dict[str, Any]]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("jsonquay").setLevel(logging.INFO)
    exit_code, report = arguments.command(arguments)
    print(json.dumps(report))
    return exit_code


def _load(arguments: argparse.Namespace) -> _CommandResult:
    job = JobDefinition(
        *(getattr(arguments, field.name, 0) for field in fields(JobDefinition))
    )
    if job.problem:
        return EXIT_REFUSED, {"status": job.problem}
    if bool(arguments.second_table_name) != bool(arguments.second_target_path):
        return EXIT_REFUSED, {"status": "missing_argument"}

    spark = build_session(job.job_name)
    columns = arguments.field or ID_AND_NAME
    primary = Table(
        spark,
        escape_catalog_name(job.database_name),
        escape_catalog_name(job.table_name),
    )
    tables = [declare_target(primary, job.target_path, columns, arguments.codec)]
    if arguments.second_table_name:
        secondary = replace(
            primary, name=escape_catalog_name(arguments.second_table_name)
        )
        target_args = (
            arguments.second_target_path,
            columns,
            arguments.codec,
            arguments.second_format,
        )
        tables.append(declare_target(secondary, *target_args))
    load = ScheduledLoad(
        job.source_path,
        tables,
        arguments.bookmark
        or f"{job.results_path}/_state/{escape_catalog_name(job.job_name)}",
        fields=columns,
        layout=_LAYOUTS[arguments.layout],
        only_new=bool(arguments.bookmark),
        strict=arguments.strict,
        describe=arguments.describe,
        validate=arguments.validate,
        reports=job.results_path,
        max_retries=job.retries,
    )
    try:
        run = load.run()
    except RetriesExhausted as error:
        report = {"status": "failed", "job_name": job.job_name, "reason": str(error)}
    else:
        checks = run.validation.checks if run.validation else ()
        report = {
            "status": "invalid" if checks and not run.validation.passed else "loaded",
            "job_name": job.job_name,
            "run_no": run.run_no,
            "new_files": run.new_files,
            **asdict(run.load),
            "checks": [check._asdict() for check in checks],
        }
    BaseLedger(spark, job.results_path).write(uuid.uuid4().hex, **report)
    return EXIT_OK if report["status"] == "loaded" else EXIT_FAILED, report


def _run_jobs(arguments: argparse.Namespace) -> _CommandResult:
    spark = build_session()
    definitions = spark.read.load(arguments.definitions, format=arguments.format)

    def resolve_output_paths(job: JobDefinition) -> JobDefinition:
        return replace(
            job,
            target_path=f"{arguments.output}/{job.target_path}",
            results_path=f"{arguments.output}/{job.results_path}",
        )

    jobs = [
        job if job.problem else resolve_output_paths(job)
        for job in read_definitions(definitions)
    ]
    outcomes = run_jobs(
        jobs, read_documents(spark, arguments.landing, where=source_filter_sql(jobs))
    )
    exit_code = EXIT_REFUSED if any(job.problem for job in jobs) else EXIT_OK
    if any(outcome.status == "failed" for outcome in outcomes):
        exit_code = EXIT_FAILED
    return exit_code, {"jobs": [outcome._asdict() for outcome in outcomes]}


def _validate(arguments: argparse.Namespace) -> _CommandResult:
    files = describe_data_files(build_session(), arguments.location)
    expected_schema = {
        field.name: field.type for field in arguments.field or ID_AND_NAME
    }
    result = validate_schemas(
        files.withColumnRenamed("root", "table_name"), expected_schema
    )
    row_count = files.selectExpr("coalesce(sum(row_count), 0)").first()[0]
    checks = {
        "schema_ok": result.passed,
        "count_ok": arguments.expected_rows in (None, row_count),
    }
    return EXIT_OK if all(checks.values()) else EXIT_FAILED, {
        "row_count": row_count,
        **checks,
    }


def _repair(arguments: argparse.Namespace) -> _CommandResult:
    return EXIT_OK, {"added": repair_partitions(_table_from_args(arguments))}


def _compact(arguments: argparse.Namespace) -> _CommandResult:
    partitions = compact(_table_from_args(arguments), arguments.files_per_million_rows)
    return EXIT_OK, {
        "compacted_folders": sum(partition.compacted for partition in partitions)
    }


def _unused(arguments: argparse.Namespace) -> _CommandResult:
    return EXIT_OK, {"unused": find_unused_folders(_table_from_args(arguments))}


def _table_from_args(arguments: argparse.Namespace) -> Table:
    names = map(escape_catalog_name, (arguments.database_name, arguments.table_name))
    return Table(build_session(), *names)


def _parse_field(text: str) -> Field:
    """Parse a field spec of the form ``name[:type][=/json/pointer]``."""
    column, _, pointer = text.partition("=")
    name, _, data_type = column.partition(":")
    if pointer and not pointer.startswith("/"):
        raise argparse.ArgumentTypeError(f"{pointer!r} must start with a slash")
    path = tuple(
        token.replace("~1", "/").replace("~0", "~") for token in pointer.split("/")[1:]
    )
    try:
        return Field(name, data_type or "string", path)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jsonquay", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument("--database-name", required=True)
    table_args.add_argument("--table-name", required=True)
    field_args = argparse.ArgumentParser(add_help=False)
    field_args.add_argument(
        "--field",
        action="append",
        type=_parse_field,
        metavar="NAME[:TYPE][=/POINTER]",
        help="a column, such as amount:double or code=/site/code; by default id and name",
    )

    load_cmd = commands.add_parser(
        "load", parents=[table_args, field_args], help="load JSON into a table"
    )
    load_cmd.set_defaults(command=_load)
    load_cmd.add_argument("--job-name", required=True)
    load_cmd.add_argument(
        "--environment", required=True, help=" or ".join(ENVIRONMENTS)
    )
    load_cmd.add_argument(
        "--source-path", required=True, help="a file, or a folder of any depth"
    )
    load_cmd.add_argument(
        "--target-path", required=True, help="where a new table is created"
    )
    load_cmd.add_argument(
        "--results-path", required=True, help="a folder for the run's report"
    )
    load_cmd.add_argument("--layout", choices=list(_LAYOUTS), default="documents")
    load_cmd.add_argument(
        "--codec", choices=CODECS, default="snappy", help="of a new table"
    )
    load_cmd.add_argument(
        "--bookmark", help="a folder that remembers which files are loaded"
    )
    load_cmd.add_argument(
        "--strict", action="store_true", help="a name like .gz must be an archive"
    )
    load_cmd.add_argument(
        "--max-retries", type=int, help="after a failed attempt; by default 1"
    )
    load_cmd.add_argument(
        "--second-table-name", help="another table that gets the same rows"
    )
    load_cmd.add_argument("--second-target-path", help="where that table is created")
    load_cmd.add_argument(
        "--second-format", default="parquet", help="any that Spark can write"
    )
    for flag, help_text in (
        ("--describe", "report the schema of the source"),
        ("--validate", "check each table's row count and stored columns afterwards"),
    ):
        load_cmd.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=True, help=help_text
        )

    jobs_cmd = commands.add_parser(
        "run-jobs", help="run every sound job of a table of definitions"
    )
    jobs_cmd.set_defaults(command=_run_jobs)
    jobs_cmd.add_argument(
        "--definitions", required=True, help="a job_id and load's arguments per row"
    )
    jobs_cmd.add_argument("--format", choices=["parquet", "json"], default="parquet")
    jobs_cmd.add_argument(
        "--landing", required=True, help="the folder that source paths start from"
    )
    jobs_cmd.add_argument(
        "--output", required=True, help="the folder that other paths start from"
    )

    validate_cmd = commands.add_parser(
        "validate", parents=[field_args], help="check a table's files"
    )
    validate_cmd.set_defaults(command=_validate)
    validate_cmd.add_argument("--location", required=True)
    validate_cmd.add_argument("--expected-rows", type=int)

    compact_cmd = commands.add_parser(
        "compact", parents=[table_args], help="merge small files"
    )
    compact_cmd.set_defaults(command=_compact)
    compact_cmd.add_argument(
        "--files-per-million-rows", type=int, default=1, help="that may stay"
    )

    for name, command, help_text in (
        ("repair", _repair, "register new partitions"),
        ("unused", _unused, "list the folders that rewrites have left behind"),
    ):
        commands.add_parser(name, parents=[table_args], help=help_text).set_defaults(
            command=command
        )
    return parser
