"""Streaming queries. Input lines arrive in batches, and the stream is restarted for each batch."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jsonquay.queries import duckdb_sql as duck
from jsonquay.queries.workspace import Workspace
from jsonquay.sinks.table import Table
from jsonquay.sources.replay import deliver_in_waves
from jsonquay.sources.snapshot import Snapshot
from jsonquay.streaming.loads import stream_distinct_lines
from jsonquay.streaming.registers import (
    count_by_hour,
    upsert_latest_names,
    register_members,
)


def stream_snapshot_lines(workspace: Workspace, sf_dir: str) -> Iterator[DataFrame]:
    """Replay the snapshot's lines in batches, yielding a streaming DataFrame after each batch."""
    lines_df = Snapshot(workspace.spark, sf_dir).lines()
    for _ in deliver_in_waves(lines_df, workspace.path("inbox")):
        yield workspace.spark.readStream.schema(lines_df.schema).parquet(
            workspace.path("inbox")
        )


def stream_drop_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a stream with at-least-once delivery, deduplicating redelivered lines."""
    workspace = Workspace(spark)
    table = workspace.empty_table(
        "records", "batch_id bigint, line_no bigint, id string, name string"
    )
    for lines_df in stream_snapshot_lines(workspace, sf_dir):
        stream_distinct_lines(
            lines_df, table, workspace.path("checkpoint")
        ).awaitTermination()
    return table.read()


STREAM_DROP_REPEATED_LINES_SQL = f"""
    SELECT batch_id, line_no, id, name FROM {duck.line_records(duck.DISTINCT_LINES)}"""


def stream_hourly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running counts of lines, valid records and missing ids per feed and hour."""
    return _run_register_stream(spark, sf_dir, count_by_hour)


STREAM_HOURLY_COUNTS_SQL = f"""
    SELECT feed, date_trunc('hour', landed_at) AS hour_start, count(*) AS line_count,
        count(*) FILTER (json_type(record) = 'OBJECT') AS record_count,
        record_count - count({duck.text(duck.member("id"))}) AS missing_ids
    FROM (SELECT *, try_cast(line_text AS JSON) AS record FROM raw_lines)
    GROUP BY feed, hour_start"""


def stream_upsert_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest row per id from a stream whose updates may arrive out of order."""
    return _run_register_stream(spark, sf_dir, upsert_latest_names).select(
        "id", "name", "as_of"
    )


STREAM_UPSERT_NAMES_SQL = f"""
    SELECT DISTINCT ON (id) id, name,
        coalesce({duck.parse_utc_timestamp(duck.member("updated_at"))}, landed_at) AS as_of
    FROM {duck.line_records()} WHERE id IS NOT NULL
    ORDER BY as_of DESC, batch_id DESC, line_no DESC"""


def stream_new_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a registry of the fields and JSON types seen in each feed."""
    return _run_register_stream(spark, sf_dir, register_members)


STREAM_NEW_FIELDS_SQL = f"""
    SELECT feed, member_name, json_type, min(landed_at) AS first_seen_at,
        max(landed_at) AS last_seen_at, count(*) AS record_count
    FROM {duck.LINE_MEMBERS} GROUP BY ALL"""


def _run_register_stream(
    spark: SparkSession,
    sf_dir: str,
    job: Callable[[DataFrame, Table, str, str], StreamingQuery],
) -> DataFrame:
    workspace = Workspace(spark)
    table = workspace.table("register")
    for lines_df in stream_snapshot_lines(workspace, sf_dir):
        job(
            lines_df, table, workspace.path("register"), workspace.path("checkpoint")
        ).awaitTermination()
    return table.read()
