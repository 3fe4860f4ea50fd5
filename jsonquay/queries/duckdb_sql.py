"""Shared fragments of the DuckDB reference SQL that the tests use to verify the queries.

DuckDB's JSON parser differs from this library's in edge cases: it accepts trailing commas and
NaN, keeps the first value of a duplicate key, and rounds high-precision decimals. The SQL is
only valid for input that avoids these cases.
"""

IS_VISIBLE = "NOT regexp_matches(file_path, '(^|/)[_.]')"


def is_blank(expr: str) -> str:
    """Return SQL that checks whether a string is empty or contains only JSON whitespace."""
    return rf"regexp_full_match({expr}, '[ \t\r\n]*')"


def member(name: str, object_expr: str = "record") -> str:
    """Return SQL that extracts a member of a JSON object, or NULL if it is missing."""
    return f"""json_extract({object_expr}, '$."{name}"')"""


def text(expr: str) -> str:
    """Return SQL that renders JSON as text, decoding strings and dropping .0 from whole numbers."""
    string_or_zero_pattern = r'("(?:[^"\\]|\\.)*")|\.0\b'
    normalized = rf"regexp_replace(json_normalize({expr}), '{string_or_zero_pattern}', '\1', 'g')"
    return f"""
        CASE json_type({expr}) WHEN 'NULL' THEN NULL
            WHEN 'VARCHAR' THEN json_extract_string({expr}, '$') ELSE {normalized} END"""


def json_type(expr: str) -> str:
    """Return SQL for the lowercase name of a value's JSON type."""
    return f"""
        CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(replace(lower(json_type({expr})), 'varchar', 'string'), 'absent') END"""


def cast_if_type(expr: str, expected_type: str, sql_type: str) -> str:
    """Return SQL that casts a value to ``sql_type`` if its JSON type is ``expected_type``."""
    return f"CASE WHEN {json_type(expr)} = '{expected_type}' THEN try_cast({expr} AS {sql_type}) END"


def parse_utc_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 UTC timestamp such as 2025-03-04T05:06:07Z."""
    pattern = r"^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z$"
    return f"try_cast(regexp_extract(json_extract_string({expr}, '$'), '{pattern}') AS TIMESTAMP)"


def parse_document(body: str) -> str:
    """Return SQL for a document's list of records, or NULL if the body is not a single document."""
    document = f"try_cast({body} AS JSON)"
    return f"""
        CASE WHEN json_type({document}) = 'OBJECT' THEN [{document}]
            WHEN json_type({document}) = 'ARRAY'
                AND list_has_all(['OBJECT'], json_type({document}, '$[*]'))
            THEN json_extract({document}, '$[*]') END"""


ID_AND_NAME = f"{text(member('id'))} AS id, {text(member('name'))} AS name"

FILES = f"(SELECT * FROM raw_files WHERE {IS_VISIBLE})"

DISTINCT_LINES = "(SELECT DISTINCT * FROM raw_lines)"


def file_records(files: str = FILES) -> str:
    """Return SQL that explodes files, adding ``record``, ``record_no``, ``id`` and ``name``."""
    return f"""(
        SELECT *, {ID_AND_NAME} FROM (
            SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
            FROM (SELECT * EXCLUDE (body), {parse_document("body")} AS records FROM {files})))"""


def line_records(lines: str = "raw_lines") -> str:
    """Return SQL that selects JSON object lines, adding ``record``, ``id`` and ``name``."""
    return f"""(
        SELECT *, {ID_AND_NAME}
        FROM (SELECT *, try_cast(line_text AS JSON) AS record FROM {lines})
        WHERE json_type(record) = 'OBJECT')"""


LINE_MEMBERS = f"""(
    SELECT batch_id, line_no, feed, landed_at, key AS member_name,
        {json_type("coalesce(value, 'null')")} AS json_type
    FROM {line_records()}, json_each(record))"""
