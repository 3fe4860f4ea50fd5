"""Parse JSON text into records and project them to typed columns. Neither step shuffles."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from jsonquay.functions import json_text, json_values
from jsonquay.functions.json_text import (
    SENTINEL,
    FULL_RECORD_TYPE,
    protect_wide_numbers,
    projected_record_type,
)
from jsonquay.functions.json_values import (
    may_be_out_of_order,
    may_be_rounded,
    get_member,
)
from jsonquay.functions.sql import identifier, let, literal
from jsonquay.operators import oversized
from jsonquay.session import allow_duplicate_json_keys

# Supported field types, each mapped to its conversion from a JSON value.
_CONVERSIONS = {
    "string": json_values.as_text,
    "bigint": json_values.as_long,
    "double": json_values.as_double,
    "boolean": json_values.as_boolean,
    "timestamp_ntz": json_values.as_timestamp,
    "array<string>": json_values.as_text_array,
}


@dataclass(frozen=True)
class Field:
    """A column extracted from each record.

    ``path`` lists the member names that lead to the value. It defaults to the top-level member
    called ``name``.
    """

    name: str
    type: str = "string"
    path: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.type not in _CONVERSIONS:
            raise ValueError(
                f"{self.name}: type must be one of {', '.join(_CONVERSIONS)}"
            )

    @property
    def steps(self) -> tuple[str, ...]:
        """The path segments from the record root to the value."""
        return self.path or (self.name,)

    def convert(self, value: str) -> str:
        """Build SQL that converts a JSON value to the field's type."""
        return _CONVERSIONS[self.type](value)


@dataclass(frozen=True)
class Layout:
    """A JSON input format: its text column and its SQL and Python record extractors."""

    text_column: str
    parse: Callable[[str, str], str]
    records_in: Callable[[list[Any]], list[Any] | None]


LINES = Layout("line_text", json_text.line_layout, oversized.extract_line_records)
DOCUMENTS = Layout(
    "body", json_text.document_layout, oversized.extract_document_records
)
MIXED = Layout("body", json_text.mixed_layout, oversized.documents)

ID = Field("id")
ID_AND_NAME = (ID, Field("name"))


def fields_to_ddl(fields: Sequence[Field]) -> str:
    """Format the fields as a DDL column list."""
    return ", ".join(f"{identifier(field.name)} {field.type}" for field in fields)


def select_fields(
    texts: DataFrame,
    layout: Layout,
    fields: Sequence[Field] = ID_AND_NAME,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record with the ``keep`` expressions followed by the fields.

    The ``keep`` expressions may reference ``record_no``.
    """
    records = parse_records(texts, layout, fields)
    return records.selectExpr(*keep, "fields.*")


def parse_records(
    texts: DataFrame,
    layout: Layout,
    fields: Sequence[Field] = (),
    *,
    whole: bool = False,
    all_exact: bool = False,
    keep_rejected: bool = False,
) -> DataFrame:
    """Return one row per record with the input columns, ``record_no``, ``record`` and ``fields``.

    ``record_no`` is 1-based within each text, and ``fields`` is a struct of the typed fields.
    ``record`` is a struct of their JSON values or, with ``whole``, a variant of the full record.
    Numbers in the fields are always exact. Those elsewhere in a full record may be rounded to a
    double unless ``all_exact`` is set, which costs another pass over the text.
    With ``keep_rejected``, text that does not match the layout yields one row with a NULL record.
    """
    allow_duplicate_json_keys(texts.sparkSession)
    projection = _RecordProjection(fields, whole)
    input_columns = [identifier(name) for name in texts.columns]
    protected = all_exact or bool(fields)
    texts = texts.withColumn(
        "oversized",
        oversized.parse_oversized_records(
            layout.text_column, layout.records_in, protected
        ),
    )
    if layout == LINES:
        texts, rows_sql = _build_line_rows(texts, projection, all_exact)
    else:
        rows_sql = _document_rows_sql(layout, projection, all_exact)
    fallback = f"transform(oversized, entry -> {projection.row('entry', FULL_RECORD_TYPE, quick=False)})"
    rows_sql = (
        f"coalesce({rows_sql}, {fallback}{', array(NULL)' if keep_rejected else ''})"
    )
    # The generator blocks predicate pushdown, so Spark does not repeat the parsing in each filter.
    exploded = texts.selectExpr(
        *input_columns, f"posexplode({rows_sql}) AS (found_at, found)"
    )
    return exploded.selectExpr(*input_columns, "found_at + 1L AS record_no", "found.*")


def with_record_count(texts: DataFrame, layout: Layout) -> DataFrame:
    """Add ``record_count``, which is NULL for text that does not match the layout."""
    allow_duplicate_json_keys(texts.sparkSession)
    records = layout.parse(layout.text_column, projected_record_type([SENTINEL]))
    fallback = oversized.parse_oversized_records(
        layout.text_column, layout.records_in, protected=True
    )
    count = f"bigint(coalesce(array_size({records}), array_size(oversized)))"
    return texts.withColumn("oversized", fallback).selectExpr(
        "* EXCEPT (oversized)", f"explode(array({count})) AS record_count"
    )


@dataclass(frozen=True)
class _RecordProjection:
    """The fields to extract from each record, with builders for the extraction SQL."""

    fields: Sequence[Field]
    whole: bool

    @property
    def record_type(self) -> str:
        """The minimal schema that the parser needs for this projection."""
        names = sorted({field.steps[0] for field in self.fields})
        # Spark confuses struct fields that differ only in case, and expands ${...} in their names.
        has_unsafe_names = len(set(map(str.lower, names))) < len(
            names
        ) or "${" in "".join(names)
        return (
            FULL_RECORD_TYPE
            if self.whole or has_unsafe_names
            else projected_record_type(names or [SENTINEL])
        )

    def row(self, entry: str, entry_type: str, quick: bool) -> str:
        """Build SQL for a ``record`` and ``fields`` struct from an entry of type ``entry_type``."""
        raw_values, typed_values = {}, {}
        for field in self.fields:
            first, *rest = field.steps
            if entry_type == FULL_RECORD_TYPE:
                raw_values[field.name] = get_member(entry, first, *rest)
            else:
                raw_values[field.name] = get_member(
                    f"{entry}.{identifier(first)}", *rest
                )
            if quick and field.type == "string":
                typed_values[field.name] = f"string({raw_values[field.name]})"
            else:
                typed_values[field.name] = field.convert(raw_values[field.name])
        record = entry if self.whole else _named_struct_sql(raw_values)
        return _named_struct_sql(
            {"record": record, "fields": _named_struct_sql(typed_values)}
        )

    def doubt(self, row: str) -> str | None:
        """Build a SQL predicate that is true if the quick parse may have left a field inexact.

        Returns None if no field can be affected.
        """
        string_exprs = []
        for field in self.fields:
            name = identifier(field.name)
            if field.type in ("string", "array<string>"):
                string_exprs.append(f"{row}.fields.{name}")
            elif field.type == "bigint" and self.whole:
                string_exprs.append(
                    f"string({get_member(f'{row}.record', *field.steps)})"
                )
            elif field.type == "bigint":
                string_exprs.append(f"string({row}.record.{name})")
        if not string_exprs:
            return None
        combined = f"concat_ws(' ', {', '.join(string_exprs)})"
        lost_surrogate = f"contains({combined}, '?')"
        return f"{may_be_rounded(combined)} OR {may_be_out_of_order(combined)} OR {lost_surrogate}"


def _build_line_rows(
    lines: DataFrame, projection: _RecordProjection, all_exact: bool
) -> tuple[DataFrame, str]:
    """Return the lines with helper columns, and SQL that builds each line's row array from them.

    A line has at most one record, so no higher-order function is needed and Spark can use codegen.
    """
    protected = protect_wide_numbers(LINES.text_column)
    helper_exprs = [
        f"{protected if all_exact else LINES.text_column} AS json_source",
        f"get({LINES.parse('json_source', projection.record_type)}, 0) AS quick_entry",
        f"{projection.row('quick_entry', projection.record_type, quick=not all_exact)} AS quick_row",
    ]
    row = "quick_row"
    if not all_exact and (needs_reparse := projection.doubt(row)):
        helper_exprs.append(
            f"IF({needs_reparse}, try_parse_json({protected}), NULL) AS exact_entry"
        )
        exact_row = projection.row("exact_entry", FULL_RECORD_TYPE, quick=False)
        row = f"IF(exact_entry IS NULL, quick_row, {exact_row})"
    return (
        lines.selectExpr("*", *helper_exprs),
        f"IF(quick_entry IS NULL, NULL, array({row}))",
    )


def _document_rows_sql(
    layout: Layout, projection: _RecordProjection, all_exact: bool
) -> str:
    """Build SQL for the rows of a multi-record text, reparsing it if any row may be inexact."""

    def build_rows_sql(text: str, quick: bool) -> str:
        entries = layout.parse(text, projection.record_type)
        return f"transform({entries}, entry -> {projection.row('entry', projection.record_type, quick)})"

    body = layout.text_column
    quick_sql = build_rows_sql(body, quick=True)
    exact_sql = let(
        "protected",
        protect_wide_numbers(body),
        build_rows_sql("protected", quick=False),
    )
    if all_exact:
        return exact_sql
    if needs_reparse := projection.doubt("found"):
        return let(
            "quick",
            quick_sql,
            f"IF(exists(quick, found -> {needs_reparse}), {exact_sql}, quick)",
        )
    return quick_sql


def _named_struct_sql(values: Mapping[str, str]) -> str:
    return "named_struct({})".format(
        ", ".join(f"{literal(k)}, {v}" for k, v in values.items())
    )
