"""Deduplicate rows, keeping the latest per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jsonquay.functions.sql import identifier


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    query = latest_per_key_sql("{rows}", df.columns, keys, order_by)
    return df.sparkSession.sql(query, rows=df)


def latest_per_key_sql(
    relation: str, columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build the :func:`latest_per_key` query over ``relation``, preserving column order."""
    value_columns = [name for name in columns if name not in (*keys, *order_by)]
    latest_row = (
        f"max(struct({', '.join(map(identifier, [*order_by, *value_columns]))}))"
    )
    select_exprs = [
        (
            identifier(name)
            if name in keys
            else f"{latest_row}.{identifier(name)} AS {identifier(name)}"
        )
        for name in columns
    ]
    return f"SELECT {', '.join(select_exprs)} FROM {relation} GROUP BY {', '.join(map(identifier, keys))}"
