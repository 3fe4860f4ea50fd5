"""Profile and reconcile table contents.

Each report uses partial aggregation before the shuffle, so hot ids do not cause skew.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from jsonquay.functions.sql import identifier, literal, aliased_columns


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``. NULLs compare as equal."""
    return df.groupBy(*map(identifier, df.columns)).agg(
        *aliased_columns(copies="count(*)")
    )


def compare_row_occurrences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Count each distinct row of either DataFrame, as ``first_copies`` and ``second_copies``."""
    combined = first.selectExpr("*", "true AS in_first").unionByName(
        second.selectExpr("*", "false AS in_first")
    )
    return combined.groupBy(*map(identifier, first.columns)).agg(
        *aliased_columns(
            first_copies="count_if(in_first)", second_copies="count_if(NOT in_first)"
        )
    )


def reconcile(stored: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between the two tables."""
    status = """
        CASE WHEN second_copies = 0 THEN 'only_stored'
             WHEN first_copies = 0 THEN 'only_mirror'
             ELSE 'count_differs' END"""
    return (
        compare_row_occurrences(stored, mirror)
        .filter("first_copies != second_copies")
        .selectExpr(
            *map(identifier, stored.columns),
            "first_copies AS stored_copies",
            "second_copies AS mirror_copies",
            f"{status} AS status",
        )
    )


def find_duplicate_ids(df: DataFrame, data_files: DataFrame) -> DataFrame:
    """Return duplicate ids with counts of their distinct names and of the runs that wrote them."""
    runs = data_files.select("data_file_id", "run_id")
    id_stats = (
        df.filter("id IS NOT NULL")
        .join(runs, "data_file_id", "left")
        .groupBy("id")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                distinct_names="count(DISTINCT name)",
                null_names="count_if(name IS NULL)",
                has_conflict="count(DISTINCT name) > 1",
                run_count="count(DISTINCT run_id)",
            )
        )
    )
    return id_stats.filter("row_count > 1")


def profile_text_columns(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute completeness, cardinality and length statistics per table and string column."""
    value_counts = reduce(
        DataFrame.union,
        (_value_counts(name, df, columns) for name, df in tables.items()),
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        *aliased_columns(
            row_count="sum(copies)",
            null_count="sum(IF(value IS NULL, copies, 0))",
            blank_count="sum(IF(trim(value) = '', copies, 0))",
            distinct_count="count(value)",
            min_length="min(length(value))",
            max_length="max(length(value))",
            mean_length="sum(length(value) * copies) / sum(IF(value IS NULL, NULL, copies))",
        )
    )


def _value_counts(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"{literal(name)}, {identifier(name)}" for name in columns)
    counts = count_row_occurrences(
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, value)")
    )
    # Add a zero-count row per column so that empty tables still appear in the report.
    placeholders = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array({', '.join(map(literal, columns))}))", "NULL", "0L"
    )
    return counts.union(placeholders).selectExpr(
        f"{literal(table_name)} AS table_name", "*"
    )
