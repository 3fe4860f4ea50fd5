"""Scheduled job that loads the source into every table exactly once and reports the result.

With a bookmark, each run loads only unprocessed files. The bookmark is a single Parquet table of
processed paths, and new files are found with an anti-join. Spark's file stream source would
instead keep every path it has ever seen in the memory of a single process.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jsonquay.ledger import BaseLedger
from jsonquay.operators.records import (
    DOCUMENTS,
    ID_AND_NAME,
    LINES,
    Field,
    Layout,
    fields_to_ddl,
)
from jsonquay.plans.load import LoadReport, parse_and_write
from jsonquay.plans.nightly import NightlyReport, check_tables, count_rows
from jsonquay.plans.retry import with_retries
from jsonquay.scratch import with_observation
from jsonquay.session import run_in_parallel
from jsonquay.sinks.exactly_once import append_once, move_files
from jsonquay.sinks.table import Table
from jsonquay.sources.fetching import fetch_documents, fetch_lines
from jsonquay.sources.listing import (
    LISTING_COLUMNS,
    LISTING_TOTALS,
    Listing,
    list_files,
)
from jsonquay.storage import Folder, escape_glob

log = logging.getLogger(__name__)

_PLAN_NAME_TEMPLATE = "run-{}.planned"


@dataclass(frozen=True)
class RunReport:
    """Summary of a run: its number, new file count, load report and optional validation report."""

    run_no: int
    new_files: int
    load: LoadReport
    validation: NightlyReport | None


@dataclass(frozen=True)
class ScheduledLoad:
    """Loads ``source`` into unpartitioned ``tables``, tracking its runs in ``state``.

    The bookmark is keyed by path, so late-arriving files are loaded but overwritten files are not
    reloaded. If ``only_new`` is false, every run loads all files. If the first table declares
    ``run_no`` or ``file_path``, they are populated as lineage columns. Rejected files are listed
    under ``reports`` (by default in ``state``), and ``describe`` also saves the source schema there.
    """

    source: str
    tables: Sequence[Table]
    state: str
    fields: Sequence[Field] = ID_AND_NAME
    layout: Layout = DOCUMENTS
    only_new: bool = True
    strict: bool = False
    describe: bool = True
    validate: bool = True
    reports: str | None = None
    max_retries: int = 0

    @property
    def spark(self) -> SparkSession:
        return self.tables[0].spark

    def run(self) -> RunReport:
        """Execute one run, first resuming any interrupted or failed run.

        A run persists its file list before writing, and the bookmark advances only after every
        table is refreshed. Without a bookmark, no new run is started after resuming one.
        """
        ledger = BaseLedger(self.spark, self.state)
        last_plan = ledger.latest(_PLAN_NAME_TEMPLATE) or {"run_no": 0}
        if (
            last_plan["run_no"]
            and ledger.read(f"run-{last_plan['run_no']}.done") is None
        ):
            report = self._complete(ledger, last_plan)
            if not self.only_new:
                return report
        plan = self._plan(last_plan["run_no"] + 1)
        ledger.write(_PLAN_NAME_TEMPLATE.format(plan["run_no"]), **plan)
        return self._complete(ledger, plan)

    def _plan(self, run_no: int) -> dict[str, Any]:
        state = Folder(self.spark, self.state)
        new_files_df = list_files(self.spark, self.source).entries
        if self.only_new and state.exists("bookmark"):
            new_files_df = new_files_df.join(
                self._listing(state.child("bookmark")), "file_path", "anti"
            )
        new_files_df, totals = with_observation(new_files_df, **LISTING_TOTALS)
        location = state.child(f"files/{uuid.uuid4().hex}")
        new_files_df.write.parquet(location)
        rows_before = count_rows(self.tables) if self.validate else None
        return {
            "run_no": run_no,
            "location": location,
            "rows_before": rows_before,
            **totals.get,
        }

    def _complete(self, ledger: BaseLedger, plan: dict[str, Any]) -> RunReport:
        run_id = f"run-{plan['run_no']}"
        if not ledger.read(f"{run_id}.loaded"):
            with_retries(
                partial(self._load, ledger, plan, run_id),
                ledger,
                run_id,
                self.max_retries,
            )
        if self.only_new and plan["files"]:
            bookmark = Folder(self.spark, f"{self.state}/bookmark")
            bookmark.create()
            move_files(Folder(self.spark, plan["location"]), bookmark.location)
        ledger.write(f"{run_id}.done")

        load_report = LoadReport(**ledger.read(f"{run_id}.loaded"))
        rows_before = plan["rows_before"]
        validation = rows_before and check_tables(
            self.tables, rows_before, load_report.source_rows, self.fields
        )
        report = RunReport(plan["run_no"], plan["files"], load_report, validation)
        log.info("%s", report)
        return report

    def _load(self, ledger: BaseLedger, plan: dict[str, Any], run_id: str) -> None:
        def append_to_all_tables(df: DataFrame) -> None:
            append_tasks = (
                partial(append_once, df, table, ledger, f"{run_id}.table-{table_no}")
                for table_no, table in enumerate(self.tables, 1)
            )
            run_in_parallel(self.spark, *append_tasks)

        if plan["files"]:
            listing = Listing(
                self._listing(plan["location"]), plan["files"], plan["size_bytes"]
            )
            raw_df = (fetch_lines if self.layout == LINES else fetch_documents)(
                listing, self.strict
            )
            extra_columns = set(self.tables[0].read().columns) - {
                field.name for field in self.fields
            }
            lineage_exprs = {
                "run_no": f"{plan['run_no']} AS run_no",
                "file_path": "file_path",
            }
            keep = [sql for name, sql in lineage_exprs.items() if name in extra_columns]
            reports = self.reports or f"{self.state}/reports"
            report = parse_and_write(
                raw_df,
                self.layout,
                self.fields,
                append_to_all_tables,
                self.describe,
                reports,
                keep,
            )
        else:
            for table in self.tables:
                table.refresh()
            selected_schema = StructType.fromDDL(
                fields_to_ddl(self.fields)
            ).simpleString()
            report = LoadReport(
                0, 0 if self.describe else None, None, 0, selected_schema, 0, None
            )
        ledger.write(f"{run_id}.loaded", **asdict(report))

    def _listing(self, location: str) -> DataFrame:
        return self.spark.read.schema(LISTING_COLUMNS).parquet(escape_glob(location))
