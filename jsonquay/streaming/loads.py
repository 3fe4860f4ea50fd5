"""Streaming jobs that append records to Parquet tables exactly once, even across restarts.

The tables remain plain Parquet directories, so batch jobs and other engines can share them.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jsonquay.ledger import BaseLedger
from jsonquay.operators.records import (
    ID_AND_NAME,
    LINES,
    Field,
    parse_records,
    select_fields,
)
from jsonquay.scratch import cached, with_observation
from jsonquay.sinks.exactly_once import append_once, stage_once
from jsonquay.sinks.table import Table
from jsonquay.storage import Folder
from jsonquay.streaming.runner import start

log = logging.getLogger(__name__)

_REJECTED_COUNT_TEMPLATE = "rejected-in-{}-batches"


def stream_to_tables(
    lines: DataFrame,
    tables: Sequence[Table],
    checkpoint: str,
    every: str | None = None,
    fields: Sequence[Field] = ID_AND_NAME,
) -> StreamingQuery:
    """Parse each incoming record once and append it to every table.

    Each micro-batch is staged for all tables before it is committed to any. If the stream stops
    between commits, the restart commits the remaining tables without rereading the input.
    """
    ledger = _open_ledger(lines.sparkSession, checkpoint)
    state_dir = Folder(lines.sparkSession, f"{checkpoint}/state")
    parsed_df = parse_records(lines, LINES, fields, keep_rejected=True).selectExpr(
        "record IS NOT NULL AS is_record", "fields"
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        tables_by_load_id = {
            f"batch-{batch_no}.{table.database}.{table.name}": table for table in tables
        }
        is_counted = (
            ledger.read(_REJECTED_COUNT_TEMPLATE.format(batch_no + 1)) is not None
        )
        with cached(batch_df):
            observed_df, observation = with_observation(
                batch_df, rejected="count_if(NOT is_record)"
            )
            valid_df = observed_df.filter("is_record").select("fields.*")
            newly_staged = [
                stage_once(valid_df, table, ledger, load_id)
                for load_id, table in tables_by_load_id.items()
            ]
            if not any(newly_staged) and (not is_counted or state_dir.exists()):
                # No write evaluated the batch; force it for the rejected count or stateful operators.
                valid_df.write.format("noop").mode("append").save()
            if not is_counted:
                _record_rejected_count(ledger, batch_no, observation.get["rejected"])
            for load_id, table in tables_by_load_id.items():
                append_once(valid_df, table, ledger, load_id)

    return start(parsed_df, write_batch, checkpoint, every)


def count_rejected_lines(spark: SparkSession, checkpoint: str) -> int:
    """Return the number of lines :func:`stream_to_tables` rejected in all runs of a checkpoint."""
    return (
        _open_ledger(spark, checkpoint).latest(_REJECTED_COUNT_TEMPLATE) or {"total": 0}
    )["total"]


def stream_distinct_lines(
    lines: DataFrame,
    table: Table,
    checkpoint: str,
    every: str | None = None,
    fields: Sequence[Field] = ID_AND_NAME,
) -> StreamingQuery:
    """Append records deduplicated on ``batch_id`` and ``line_no``, including both key columns.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state never expires.
    """
    ledger = _open_ledger(lines.sparkSession, checkpoint)
    key = ["batch_id", "line_no"]

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        if not append_once(batch_df, table, ledger, f"batch-{batch_no}"):
            # The rows are already in the table, but their keys must still reach the state store.
            batch_df.write.format("noop").mode("append").save()

    records_df = select_fields(lines, LINES, fields, key)
    partially_deduplicated_df = records_df.mapInArrow(
        partial(_deduplicate_within_batches, key), records_df.schema
    )
    return start(
        partially_deduplicated_df.dropDuplicates(key),
        write_batch,
        checkpoint,
        every,
        large_state=True,
    )


def _deduplicate_within_batches(
    key: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, which Spark does not do for streams."""
    for batch in batches:
        indexed_keys = pa.table(batch.select(key)).append_column(
            "place", [np.arange(len(batch))]
        )
        first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
            [("place", "min")]
        )
        yield batch.take(first_indices["place_min"].combine_chunks())


def _record_rejected_count(
    ledger: BaseLedger, batch_no: int, rejected_count: int
) -> None:
    previous_entry = ledger.read(_REJECTED_COUNT_TEMPLATE.format(batch_no)) or {
        "total": 0
    }
    ledger.write(
        _REJECTED_COUNT_TEMPLATE.format(batch_no + 1),
        total=previous_entry["total"] + rejected_count,
    )
    log.info("micro-batch %d has %d rejected lines", batch_no, rejected_count)


def _open_ledger(spark: SparkSession, checkpoint: str) -> BaseLedger:
    return BaseLedger(spark, f"{checkpoint}/ledger")
