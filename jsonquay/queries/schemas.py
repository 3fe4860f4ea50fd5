"""Queries for schema inference, type profiling and schema drift detection."""

from pyspark.sql import DataFrame, SparkSession

from jsonquay.operators.feed_groups import group_feeds
from jsonquay.operators.members import (
    daily_schema_drift,
    first_of_each_shape,
    sampled_member_types,
)
from jsonquay.operators.nested_schema import infer_merged_schema, profile_types
from jsonquay.queries import duckdb_sql as duck
from jsonquay.queries.workspace import Workspace
from jsonquay.scratch import materialize
from jsonquay.sinks.files import write_json_lines
from jsonquay.sources.replay import to_single_line
from jsonquay.sources.snapshot import Snapshot


def _nested_values_sql(records: str) -> str:
    """Build the recursive CTE ``nested`` of each record's values and paths (the root is '')."""
    return f"""
        WITH RECURSIVE nested AS (
            SELECT row_number() OVER () AS record_key, '' AS field_path, record AS node
            FROM {records}
            UNION ALL
            SELECT record_key, field_path || '/' || IF(json_type(node) = 'ARRAY', '*',
                replace(replace(key, '~', '~0'), '/', '~1')), coalesce(value, 'null')
            FROM nested, json_each(node) WHERE json_type(node) IN ('ARRAY', 'OBJECT'))"""


def infer_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer a merged nested schema from all documents and return one row per field."""
    return infer_merged_schema(Snapshot(spark, sf_dir).files())


INFER_SCHEMA_SQL = rf"""
    {_nested_values_sql(duck.file_records())},
    fields AS (
        SELECT field_path AS column_name, CASE string_agg(DISTINCT nullif(kind, 'null'))
            WHEN 'boolean' THEN 'boolean' WHEN 'object' THEN 'struct' WHEN 'array' THEN 'array'
            WHEN 'number' THEN ['bigint', 'decimal', 'double'][max(CASE
                WHEN kind = 'null' THEN 1 WHEN NOT regexp_full_match(node, '-?\d{{1,38}}') THEN 3
                WHEN try_cast(node::VARCHAR AS BIGINT) IS NULL THEN 2 ELSE 1 END)]
            ELSE 'string' END AS data_type
        FROM (SELECT *, {duck.json_type("node")} AS kind FROM nested WHERE field_path != '')
        GROUP BY field_path)
    SELECT * FROM fields AS field WHERE NOT EXISTS (
        FROM fields AS above WHERE above.data_type = 'string'
            AND starts_with(field.column_name, above.column_name || '/'))"""


def field_type_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines' JSON types per field path to find fields that need a cast."""
    return profile_types(Snapshot(spark, sf_dir).lines())


FIELD_TYPE_CENSUS_SQL = f"""
    {_nested_values_sql(duck.line_records())}
    SELECT field_path, json_type, count(*) AS value_count,
        count(DISTINCT record_key) AS record_count,
        count(nullif(json_type, 'null')) OVER (PARTITION BY field_path) > 1 AS is_mixed
    FROM (SELECT *, {duck.json_type("node")} AS json_type FROM nested WHERE field_path != '')
    GROUP BY field_path, json_type"""


def infer_schema_sampled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer fields and types cheaply from a 10% sample of the lines, with estimated counts."""
    return sampled_member_types(Snapshot(spark, sf_dir).table("raw_lines"))


def schema_drift_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily schema drift per feed: added fields, removed fields and type changes."""
    return daily_schema_drift(Snapshot(spark, sf_dir).lines())


SCHEMA_DRIFT_BY_DAY_SQL = f"""
    WITH seen AS (
        SELECT feed, landed_at::DATE AS day, member_name,
            string_agg(DISTINCT json_type, ',' ORDER BY json_type) AS types
        FROM {duck.LINE_MEMBERS} WHERE json_type != 'null' GROUP BY ALL),
    days AS (
        SELECT *, lag(landing_date) OVER (PARTITION BY feed ORDER BY landing_date) AS previous
        FROM (SELECT DISTINCT feed, landed_at::DATE AS landing_date FROM {duck.line_records()})),
    compared AS (
        SELECT days.feed, landing_date, member_name,
            max(types) FILTER (day = previous) AS old_types,
            max(types) FILTER (day = landing_date) AS new_types
        FROM days JOIN seen ON seen.feed IS NOT DISTINCT FROM days.feed
            AND day IN (landing_date, previous)
        WHERE previous IS NOT NULL GROUP BY ALL)
    SELECT feed, landing_date, member_name,
        IF(old_types IS NULL, 'added', IF(new_types IS NULL, 'removed', 'retyped')) AS drift,
        old_types, new_types
    FROM compared WHERE old_types IS DISTINCT FROM new_types"""


def sample_regression_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a small regression dataset with the first three records of each distinct schema."""
    sample_df = materialize(first_of_each_shape(Snapshot(spark, sf_dir).lines()))
    lines_df = sample_df.selectExpr(f"{to_single_line('line_text')} AS line_text").hint(
        "rebalance"
    )
    write_json_lines(lines_df, Workspace(spark).path("regression"))
    return sample_df


SAMPLE_REGRESSION_RECORDS_SQL = f"""
    SELECT batch_id, line_no, line_text,
        row_number() OVER (PARTITION BY shape ORDER BY landed_at, batch_id, line_no)::INT
            AS pick_no,
        count(*) OVER (PARTITION BY shape) AS shape_records
    FROM {duck.line_records(duck.DISTINCT_LINES)} LEFT JOIN (
        SELECT batch_id, line_no, list_sort(list(DISTINCT [member_name, json_type])) AS shape
        FROM {duck.LINE_MEMBERS} GROUP BY ALL
    ) USING (batch_id, line_no)
    QUALIFY pick_no <= 3"""


def group_feeds_by_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group feeds whose frequent fields overlap enough to share one wide table."""
    return group_feeds(Snapshot(spark, sf_dir).lines())


GROUP_FEEDS_BY_SCHEMA_SQL = f"""
    WITH RECURSIVE feeds AS (
        SELECT feed, coalesce(list(member_name) FILTER (2 * records >= total), []) AS names
        FROM (SELECT feed, count(*) AS total FROM {duck.line_records()} GROUP BY feed)
        LEFT JOIN (
            SELECT feed, member_name, count(*) AS records FROM {duck.LINE_MEMBERS} GROUP BY ALL
        ) USING (feed)
        WHERE feed IS NOT NULL GROUP BY feed),
    links AS (
        SELECT a.feed AS near, b.feed AS far FROM feeds AS a JOIN feeds AS b
        ON list_has_any(a.names, b.names) AND 10 * len(list_intersect(a.names, b.names))
            >= 7 * len(list_distinct(a.names || b.names))),
    reached AS (
        SELECT feed, feed AS near FROM feeds
        UNION SELECT feed, far FROM reached JOIN links USING (near))
    SELECT feed, len(names)::INT AS usual_members, min(near) AS group_feed, count(*) AS group_size
    FROM feeds JOIN reached USING (feed) GROUP BY ALL"""
