"""Queries that read raw JSON into typed columns."""

from pyspark.sql import DataFrame, SparkSession

from jsonquay.functions.paths import depth
from jsonquay.operators.casts import (
    find_id_collisions,
    resolve_to_numbers,
    resolve_to_text,
)
from jsonquay.operators.records import (
    DOCUMENTS,
    ID,
    ID_AND_NAME,
    LINES,
    Field,
    select_fields,
    with_record_count,
)
from jsonquay.operators.reshape import (
    explode_child_rows,
    select_with_extras,
    to_json_lines,
)
from jsonquay.queries import duckdb_sql as duck
from jsonquay.queries.workspace import Workspace
from jsonquay.scratch import materialize
from jsonquay.sinks.files import write_json_lines
from jsonquay.sources.landing import read_documents, read_lines
from jsonquay.sources.replay import batch_id_from_path, decode_path, restore_batches
from jsonquay.sources.snapshot import Snapshot

AMOUNT = Field("amount", "double")
ACTIVE = Field("active", "boolean")
LINE_KEY = ("batch_id", "line_no")

_AMOUNT_AND_ACTIVE_SQL = f"""
    {duck.cast_if_type(duck.member("amount"), "number", "DOUBLE")} AS amount,
    {duck.cast_if_type(duck.member("active"), "boolean", "BOOLEAN")} AS active"""


def scan_json_multiline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read multiline JSON files with an explicit schema, including each record's source path."""
    landing_path = Workspace(spark).landing_folder(
        Snapshot(spark, sf_dir).files(hidden_too=True)
    )
    schema = [
        *ID_AND_NAME,
        Field("kind"),
        AMOUNT,
        ACTIVE,
        Field("tags", "array<string>"),
    ]
    file_path_expr = f"{decode_path('file_path')} AS file_path"
    files_df = read_documents(spark, landing_path).selectExpr(file_path_expr, "body")
    return select_fields(files_df, DOCUMENTS, schema, ["file_path"])


SCAN_JSON_MULTILINE_SQL = f"""
    SELECT file_path, id, name, {duck.text(duck.member("kind"))} AS kind, {_AMOUNT_AND_ACTIVE_SQL},
        CASE WHEN json_type(record, '$.tags') = 'ARRAY'
            THEN [{duck.text("tag")} FOR tag IN json_extract(record, '$.tags[*]')] END AS tags
    FROM {duck.file_records()}"""


def scan_json_recursive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan the landing folder recursively and report each file's depth, size and record count."""
    landing_path = Workspace(spark).landing_folder(
        Snapshot(spark, sf_dir).files(hidden_too=True)
    )
    file_path_expr = f"{decode_path('file_path')} AS file_path"
    files_df = read_documents(spark, landing_path).selectExpr(file_path_expr, "body")
    return with_record_count(files_df, DOCUMENTS).selectExpr(
        "file_path",
        f"{depth('file_path')} AS depth",
        "bigint(octet_length(body)) AS size_bytes",
        "record_count",
    )


SCAN_JSON_RECURSIVE_SQL = f"""
    SELECT file_path, (len(string_split(file_path, '/')) - 1)::INT AS depth,
        strlen(body) AS size_bytes, len({duck.parse_document("body")}) AS record_count
    FROM {duck.FILES}"""


def scan_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read JSON Lines files with an explicit schema. A type mismatch nulls only that field."""
    landing_path = Workspace(spark).path("landing")
    restore_batches(Snapshot(spark, sf_dir).table("raw_lines"), landing_path)
    schema = [*ID_AND_NAME, Field("updated_at", "timestamp_ntz"), AMOUNT, ACTIVE]
    batch_id_expr = f"{batch_id_from_path('file_path')} AS batch_id"
    return select_fields(
        read_lines(spark, landing_path), LINES, schema, [batch_id_expr]
    )


SCAN_JSON_LINES_SQL = f"""
    SELECT batch_id, id, name, {duck.parse_utc_timestamp(duck.member("updated_at"))} AS updated_at,
        {_AMOUNT_AND_ACTIVE_SQL}
    FROM {duck.line_records()}"""


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select fields in order, including a nested field and one with a dot in its name."""
    fields = [
        Field("name"),
        Field("id"),
        Field("site_code", path=("site", "code")),
        Field("cost_center", path=("cost.center",)),
    ]
    return select_fields(Snapshot(spark, sf_dir).lines(), LINES, fields)


PROJECT_COLUMNS_SQL = f"""
    SELECT name, id, {duck.text(duck.member("code", duck.member("site")))} AS site_code,
        {duck.text(duck.member("cost.center"))} AS cost_center
    FROM {duck.line_records()}"""


def resolve_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the mixed-type id and name losslessly to strings and report their source JSON types."""
    return resolve_to_text(
        Snapshot(spark, sf_dir).lines(), LINES, ["id", "name"], LINE_KEY
    )


RESOLVE_TYPES_SQL = f"""
    SELECT batch_id, line_no, id, name, {duck.json_type(duck.member("id"))} AS id_type,
        {duck.json_type(duck.member("name"))} AS name_type
    FROM {duck.line_records()}"""


def resolve_types_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast id and amount to numeric types and flag failed casts."""
    lines_df = Snapshot(spark, sf_dir).lines()
    numeric_df = resolve_to_numbers(
        lines_df, LINES, [Field("id", "bigint"), AMOUNT], LINE_KEY
    )
    return numeric_df.withColumnRenamed("id", "id_long")


RESOLVE_TYPES_NUMERIC_SQL = rf"""
    SELECT batch_id, line_no,
        try_cast(regexp_extract(id, '^-?\d+$') AS BIGINT) AS id_long,
        IF(id IS NULL, 'missing', IF(id_long IS NULL, 'failed', 'ok')) AS id_status,
        coalesce({duck.cast_if_type(duck.member("amount"), "number", "DOUBLE")},
            try_cast(regexp_extract(spelled, '^-?\d+(\.\d+)?$') AS DOUBLE)) AS amount,
        IF(spelled IS NULL, 'missing', IF(amount IS NULL, 'failed', 'ok')) AS amount_status
    FROM (SELECT *, {duck.text(duck.member("amount"))} AS spelled FROM {duck.line_records()})"""


def id_cast_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ids with different source JSON types that collide when cast to string."""
    return find_id_collisions(Snapshot(spark, sf_dir).lines())


ID_CAST_COLLISIONS_SQL = f"""
    SELECT id, string_agg(DISTINCT id_type, ',' ORDER BY id_type) AS json_types,
        count(*) AS record_count, count(DISTINCT feed) AS feed_count
    FROM (SELECT *, {duck.json_type(duck.member("id"))} AS id_type FROM {duck.line_records()})
    WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT id_type) > 1"""


def keep_unselected_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load id and name, preserving all unselected fields in a single JSON column."""
    records_df = select_with_extras(
        Snapshot(spark, sf_dir).lines(), LINES, keep=LINE_KEY
    )
    return Workspace(spark).table_of("records", records_df).read()


def flatten_nested_arrays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the readings array into a child table with one row per element."""
    fields = [Field("unit"), Field("reading_value", "double", ("value",))]
    exploded_df = explode_child_rows(
        Snapshot(spark, sf_dir).lines(), LINES, "readings", [ID], fields, LINE_KEY
    )
    readings_df = exploded_df.withColumnRenamed("element_no", "reading_no").distinct()
    return Workspace(spark).table_of("readings", readings_df).read()


FLATTEN_NESTED_ARRAYS_SQL = f"""
    SELECT batch_id, line_no, place::INT AS reading_no, id,
        {duck.text(duck.member("unit", "reading"))} AS unit,
        {duck.cast_if_type(duck.member("value", "reading"), "number", "DOUBLE")} AS reading_value
    FROM (
        SELECT *, unnest(json_extract(record, '$.readings[*]')) AS reading,
            generate_subscripts(json_extract(record, '$.readings[*]'), 1) AS place
        FROM {duck.line_records(duck.DISTINCT_LINES)})"""


def documents_to_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert JSON documents to splittable JSON Lines files for downstream loads."""
    lines_df = materialize(
        to_json_lines(Snapshot(spark, sf_dir).files(), DOCUMENTS, ["file_id"])
    )
    write_json_lines(lines_df, Workspace(spark).path("lines"))
    return lines_df
