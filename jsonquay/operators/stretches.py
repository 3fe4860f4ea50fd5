"""Gaps-and-islands detection that avoids sending all rows for a key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonquay.functions.sql import aliased_columns
from jsonquay.scratch import materialize


def find_islands(
    df: DataFrame,
    key_col: str,
    value_col: str,
    order_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per island of consecutive rows with the same non-null key and equal values.

    ``stretch_no`` numbers each key's islands from 1. ``start`` holds the ``order_cols`` of the
    island's first row, and ``next_start`` those of the next island, or NULL for the last one.

    Rows are range-partitioned into ``num_partitions`` partitions (chosen by Spark by default), so
    a hot key spans many. Islands are found per partition, then merged across partition boundaries.
    """
    local_islands_df = materialize(
        _find_islands_within_partitions(
            df, key_col, value_col, order_cols, num_partitions
        )
    )
    # Only a partition's first and last keys can cross a boundary, so broadcast two rows per partition.
    joined_df = local_islands_df.join(
        F.broadcast(_compute_boundary_adjustments(local_islands_df)),
        ["slice", "key"],
        "left",
    )
    return joined_df.filter("NOT (place = 1 AND continues <=> true)").selectExpr(
        f"key AS {key_col}",
        f"value AS {value_col}",
        "place + coalesce(earlier, 0L) AS stretch_no",
        "start",
        "coalesce(next_start, later_start) AS next_start",
    )


def _find_islands_within_partitions(
    df: DataFrame,
    key_col: str,
    value_col: str,
    order_cols: Sequence[str],
    num_partitions: int | None,
) -> DataFrame:
    distinct_df = df.selectExpr(
        f"{key_col} AS key", f"{value_col} AS value", *order_cols
    ).distinct()
    partitioned_df = distinct_df.repartitionByRange(
        *([num_partitions] if num_partitions else []), "key", *order_cols
    )
    ordered_window = "OVER (PARTITION BY slice, key ORDER BY start)"
    unbounded_window = (
        "OVER (PARTITION BY slice, key ORDER BY start"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    is_island_start = f"row_number() {ordered_window} = 1 OR NOT value <=> lag(value) {ordered_window}"
    return (
        partitioned_df.selectExpr(
            "spark_partition_id() AS slice",
            "key",
            "value",
            f"struct({', '.join(order_cols)}) AS start",
        )
        .selectExpr("*", f"{is_island_start} AS opens")
        .filter("opens")
        .selectExpr(
            "* EXCEPT (opens)",
            f"row_number() {ordered_window} AS place",
            f"lead(start) {ordered_window} AS next_start",
            f"count(*) {unbounded_window} AS places",
            f"last(value) {unbounded_window} AS last_value",
        )
    )


def _compute_boundary_adjustments(local_islands_df: DataFrame) -> DataFrame:
    """Compute the continuation flag, island offset and next start for partition boundary keys."""
    summary_expr = "struct(key, value, start, next_start, places, last_value)"
    boundaries_df = (
        local_islands_df.filter("place = 1")
        .groupBy("slice")
        .agg(
            *aliased_columns(
                ends=f"array_distinct(array(min({summary_expr}), max({summary_expr})))"
            )
        )
        .selectExpr("slice", "inline(ends)")
    )
    ordered_window = "OVER (PARTITION BY key ORDER BY slice)"
    lookahead_window = (
        "OVER (PARTITION BY key ORDER BY slice DESC"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return boundaries_df.selectExpr(
        "*",
        f"row_number() {ordered_window} > 1 AND value <=> lag(last_value) {ordered_window} AS continues",
    ).selectExpr(
        "slice",
        "key",
        "continues",
        f"sum(places - int(continues)) {ordered_window} - places AS earlier",
        f"last(IF(continues, next_start, start), true) {lookahead_window} AS later_start",
    )
