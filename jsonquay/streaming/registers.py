"""Streaming upserts that maintain one current row per key, even with late or out-of-order input.

Each job creates its table at ``location`` if it is missing. Read the result by table name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jsonquay.functions.sql import aliased_columns
from jsonquay.operators.latest import latest_per_key
from jsonquay.operators.members import member_types
from jsonquay.operators.records import (
    ID,
    ID_AND_NAME,
    LINES,
    Field,
    parse_records,
    select_fields,
)
from jsonquay.sinks.keyed import KeyedTable
from jsonquay.sinks.table import Table
from jsonquay.streaming.runner import start


def count_by_hour(
    lines: DataFrame,
    table: Table,
    location: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Count lines, valid records and records without an id, per feed and landing hour."""
    hour_start_expr = (
        "CAST(date(landed_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(landed_at))"
    )
    counts_df = (
        parse_records(lines, LINES, [ID], keep_rejected=True)
        .groupBy("feed", *aliased_columns(hour_start=hour_start_expr))
        .agg(
            *aliased_columns(
                line_count="count(*)",
                record_count="count(record)",
                missing_ids="count(record) - count(fields.id)",
            )
        )
    )
    target_table = _declare_keyed_table(
        counts_df, table, location, ["feed", "hour_start"], ["line_count"]
    )
    return start(
        counts_df,
        lambda batch_df, _: target_table.merge(batch_df),
        checkpoint,
        every,
        "update",
    )


def register_members(
    lines: DataFrame,
    table: Table,
    location: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track first/last seen times and record counts per feed, top-level member and JSON type."""
    keys = ["feed", "member_name", "json_type"]
    member_stats_df = (
        member_types(lines, ["feed", "landed_at"])
        .filter("member_name IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                first_seen_at="min(landed_at)",
                last_seen_at="max(landed_at)",
                record_count="count(*)",
            )
        )
    )
    target_table = _declare_keyed_table(
        member_stats_df, table, location, keys, ["record_count"]
    )
    return start(
        member_stats_df,
        lambda batch_df, _: target_table.merge(batch_df),
        checkpoint,
        every,
        "update",
    )


def upsert_latest_names(
    lines: DataFrame,
    table: Table,
    location: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest name for each id by ``updated_at``, falling back to ``landed_at``."""
    order_by = ["as_of", "batch_id", "line_no"]
    fields = [*ID_AND_NAME, Field("updated_at", "timestamp_ntz")]
    updates_df = (
        select_fields(lines, LINES, fields, ["landed_at", "batch_id", "line_no"])
        .filter("id IS NOT NULL")
        .selectExpr(
            "id",
            "name",
            "coalesce(updated_at, landed_at) AS as_of",
            "batch_id",
            "line_no",
        )
    )
    target_table = _declare_keyed_table(updates_df, table, location, ["id"], order_by)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        target_table.merge(latest_per_key(batch_df, ["id"], order_by))

    return start(updates_df, write_batch, checkpoint, every)


def _declare_keyed_table(
    df: DataFrame,
    table: Table,
    location: str,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> KeyedTable:
    return KeyedTable(table, keys, order_by).declare(
        location, df.schema.toNullable().toDDL()
    )
