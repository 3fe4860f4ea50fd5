"""Single-pass approximate input statistics that shuffle only fixed-size sketches."""

from pyspark.sql import DataFrame

from jsonquay.functions.sql import aliased_columns
from jsonquay.operators.records import ID, LINES, select_fields

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# Number of per-partition sketches each task merges before the final merge.
_MERGE_FAN_IN = 512


def estimate_distinct_ids_by_day(lines: DataFrame) -> DataFrame:
    """Return each date's record count and approximate daily and cumulative distinct ID counts."""
    ids_df = select_fields(lines, LINES, [ID], ["date(landed_at) AS landing_date"])
    # Hash the IDs first because the sketch ignores the empty string, which is a valid ID.
    sketch_expr = (
        f"hll_sketch_agg(IF(id IS NULL, NULL, xxhash64(id)), {_HLL_PRECISION})"
    )
    daily_df = ids_df.groupBy("landing_date").agg(
        *aliased_columns(record_count="count(*)", sketch=sketch_expr)
    )
    # The unpartitioned window is safe because it has only one row per calendar date.
    return daily_df.selectExpr(
        "landing_date",
        "record_count",
        "hll_sketch_estimate(sketch) AS day_ids",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY landing_date)) AS total_ids",
    )


def estimate_line_sizes_by_feed(lines: DataFrame) -> DataFrame:
    """Return each feed's line count, with maximum and approximate p50/p95/p99 sizes in bytes."""
    sizes_df = lines.selectExpr("feed", "bigint(octet_length(line_text)) AS size")
    feed_stats_df = sizes_df.groupBy("feed").agg(
        *aliased_columns(
            line_count="count(*)",
            max_bytes="max(size)",
            p="percentile_approx(size, array(0.5, 0.95, 0.99), 5000)",
        )
    )
    return feed_stats_df.selectExpr(
        "* EXCEPT (p)", "p[0] AS p50_bytes", "p[1] AS p95_bytes", "p[2] AS p99_bytes"
    )


def estimate_frequent_ids(lines: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Estimate counts for IDs found in at least ``1 / inverse_support`` of the records with an ID.

    The sketch never undercounts, and overcounts by less than a fifth of that threshold.
    """
    ids_df = select_fields(lines, LINES, [ID]).filter("id IS NOT NULL")
    max_tracked = 20 * inverse_support
    partial_sketches_df = (
        ids_df.selectExpr("id", f"spark_partition_id() DIV {_MERGE_FAN_IN} AS part")
        .groupBy("part")
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_accumulate(id, {max_tracked})", records="count(*)"
            )
        )
    )
    # Group by a constant: a global aggregate would try to combine zero sketches on empty input and fail.
    merged_sketch_df = partial_sketches_df.groupBy(
        *aliased_columns(everything="true")
    ).agg(
        *aliased_columns(
            sketch=f"approx_top_k_combine(sketch, {max_tracked})",
            total_records="sum(records)",
        )
    )
    return merged_sketch_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (id, est_records)",
        "total_records",
    ).filter(f"est_records * {inverse_support} >= total_records")
