"""Profile top-level JSON members and how they vary by feed, day and record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsonquay.functions.json_values import (
    json_type,
    members,
    type_bit,
    format_type_mask,
)
from jsonquay.functions.sql import aliased_columns
from jsonquay.operators.records import LINES, parse_records
from jsonquay.scratch import materialize


def member_types(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each record into one ``member_name`` and ``json_type`` row per member.

    A record with no members produces one row with a NULL name.
    """
    exploded = parse_records(lines, LINES, whole=True).selectExpr(
        *keep, f"explode_outer({members('record')}) AS (member_name, member_value)"
    )
    return exploded.selectExpr(
        "* EXCEPT (member_value)",
        f"{json_type('member_value', protected=False)} AS json_type",
    )


def sampled_member_types(
    lines: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate how many records have each member and type, parsing only a random sample."""
    sampled = member_types(lines.sample(fraction, seed)).filter(
        "member_name IS NOT NULL"
    )
    return sampled.groupBy("member_name", "json_type").agg(
        *aliased_columns(est_records=f"bigint(round(count(*) / {fraction}))")
    )


def daily_schema_drift(lines: DataFrame) -> DataFrame:
    """Detect members that each feed added, removed or retyped since its previous day with data."""
    daily_types = materialize(
        member_types(lines, ["feed", "date(landed_at) AS landing_date"])
        .groupBy("feed", "landing_date", "member_name")
        .agg(*aliased_columns(types=f"bit_or({type_bit('json_type')})"))
    )
    # Window partitions stay small: one row per feed and day, regardless of the member count.
    window_sql = "OVER (PARTITION BY feed ORDER BY landing_date)"
    days = (
        daily_types.select("feed", "landing_date")
        .distinct()
        .selectExpr(
            "feed AS day_feed",
            "landing_date AS day",
            f"lag(landing_date) {window_sql} IS NOT NULL AS has_previous",
            f"lead(landing_date) {window_sql} AS next_day",
        )
    )
    # Emit each day's types twice: as the new types for that day and the old types for the next.
    stacked = daily_types.join(
        days, F.expr("feed <=> day_feed AND landing_date = day")
    ).selectExpr(
        "feed",
        "member_name",
        "stack(2, IF(has_previous, day, NULL), 0, types, next_day, types, 0)"
        " AS (landing_date, old, new)",
    )
    compared = (
        stacked.filter("landing_date IS NOT NULL")
        .groupBy("feed", "landing_date", "member_name")
        .agg(*aliased_columns(old="bit_or(old)", new="bit_or(new)"))
    )
    return compared.filter("old != new").selectExpr(
        "feed",
        "landing_date",
        "member_name",
        "CASE WHEN old = 0 THEN 'added' WHEN new = 0 THEN 'removed' ELSE 'retyped' END AS drift",
        f"{format_type_mask('old')} AS old_types",
        f"{format_type_mask('new')} AS new_types",
    )


def first_of_each_shape(lines: DataFrame, lines_per_shape: int = 3) -> DataFrame:
    """Return the earliest lines for each record shape (its set of member names and types).

    Ranking shuffles only a hash of the shape. The selected lines are then joined to their text.
    """
    member_type_sql = f"(key, value) -> {json_type('value', protected=False)}"
    shape = f"transform_values({members('record')}, {member_type_sql})"
    shapes = parse_records(lines, LINES, whole=True).selectExpr(
        "batch_id",
        "line_no",
        "landed_at",
        f"unhex(sha2(to_json({shape}), 256)) AS shape",
    )
    # Spark applies the rank limit in each task before the shuffle, so common shapes cause no skew.
    arrival_window = Window.partitionBy("shape").orderBy(
        "landed_at", "batch_id", "line_no"
    )
    records = materialize(shapes.distinct())
    ranked = records.withColumn("pick_no", F.row_number().over(arrival_window))
    shape_counts = records.groupBy("shape").agg(
        *aliased_columns(shape_records="count(*)")
    )
    selected = materialize(
        ranked.filter(f"pick_no <= {lines_per_shape}").join(shape_counts, "shape")
    )
    # Deduplicating on one struct forces a separate shuffle, which lets Spark split a skewed join.
    row_struct = (
        "struct(batch_id, line_no, line_text, pick_no, shape_records) AS picked"
    )
    with_duplicates = lines.join(selected, ["batch_id", "line_no"]).selectExpr(
        row_struct
    )
    return with_duplicates.distinct().select("picked.*")
