"""Parse complete records into typed, nested columns using their merged schema."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from jsonquay.functions import json_values
from jsonquay.functions.json_text import is_object
from jsonquay.functions.paths import depth
from jsonquay.functions.sql import identifier, let, literal
from jsonquay.operators.deep_totals import compute_nested_totals
from jsonquay.operators.records import DOCUMENTS, parse_records
from jsonquay.session import create_local_dataframe

# Wider schemas are rejected because a table's schema is part of every query plan that reads it.
MAX_FIELDS = 10_000
# Spark and Parquet recurse over a schema, so objects and arrays at this depth are stored as JSON.
MAX_DEPTH = 64

_MAX_NAME_LENGTH = 64

# Maps each leaf type to its kind and a SQL template for a value's contribution to the control total.
_MEASURES = {
    "boolean": ("boolean", "double({})"),
    "bigint": ("number", "abs(double({}))"),
    "decimal": ("number", "abs(double({}))"),
    "double": ("number", "abs({})"),
    "string": ("text", "double(octet_length({}))"),
}
_CONVERSIONS = {
    "boolean": "boolean(leaf)",
    "bigint": json_values.as_long("leaf"),
    "decimal": f"CAST({json_values.as_text('leaf')} AS DECIMAL(38, 0))",
    "double": json_values.as_double("leaf"),
    "string": json_values.as_text("leaf"),
    "json": json_values.as_text("leaf"),
}
_TOTALS_SCHEMA = (
    "field_path string, field_kind string, value_count bigint, value_total double"
)


@dataclass(frozen=True)
class NestedField:
    """A schema node at ``path``, with its child fields in ``below``, keyed by stored name."""

    path: str
    data_type: str
    below: dict[str, "NestedField"]

    @property
    def element(self) -> "NestedField":
        """The array's element field, defaulting to string if no element was observed."""
        return next(
            iter(self.below.values()), NestedField(f"{self.path}/*", "string", {})
        )


def build_storage_schema(merged_schema_df: DataFrame) -> NestedField:
    """Build the root struct for all records from the output of ``infer_merged_schema``.

    Raises ``ValueError`` if the merged schema has more than :data:`MAX_FIELDS` fields, for
    example when IDs are used as object keys. Fields are never dropped.
    """
    stored_fields_df = merged_schema_df.filter(f"{depth('column_name')} <= {MAX_DEPTH}")
    types_by_path = dict(stored_fields_df.limit(MAX_FIELDS + 1).collect())
    if len(types_by_path) > MAX_FIELDS:
        raise ValueError(
            f"over {MAX_FIELDS} fields; load chosen ones, open objects as strings"
        )
    child_paths = defaultdict(list)
    for path in types_by_path:
        child_paths[path.rpartition("/")[0]].append(path)

    def build_field(path: str) -> NestedField:
        if path.count("/") == MAX_DEPTH and types_by_path[path] in ("struct", "array"):
            return NestedField(path, "json", {})
        children = {
            name: build_field(child_path)
            for name, child_path in _assign_column_names(child_paths[path])
        }
        return NestedField(path, types_by_path.get(path, "struct"), children)

    return build_field("")


def parse_typed_records(files_df: DataFrame, schema: NestedField) -> DataFrame:
    """Return one row per record and one column per top-level field.

    Duplicates are preserved and no shuffle is required.
    """
    _allow_deep_plans(files_df.sparkSession)
    records_df = parse_records(
        files_df.select("body"), DOCUMENTS, whole=True, all_exact=True
    )
    column_exprs = _member_expressions("record", schema)
    return records_df.selectExpr(
        *(f"{expr} AS {identifier(name)}" for name, expr in column_exprs.items())
    )


def compute_control_totals(
    records_df: DataFrame, schema: NestedField, merged_schema_df: DataFrame
) -> DataFrame:
    """Compute control totals of :func:`parse_typed_records` for each populated field at any depth.

    ``value_total`` is the count of true booleans, the sum of absolute numeric values, or the
    total string length in bytes.
    """
    _allow_deep_plans(records_df.sparkSession)
    total_exprs, json_exprs = [], []
    for name, column in schema.below.items():
        for values_expr, field, repeated in _iter_leaf_fields(
            identifier(name), column, repeated=False
        ):
            if field.data_type == "json":
                non_null_expr = f"array_compact({values_expr if repeated else f'array({values_expr})'})"
                json_exprs.append(
                    f"struct({literal(field.path)} AS path, {non_null_expr} AS texts)"
                )
            else:
                total_exprs.append(_control_total_sql(values_expr, field, repeated))
    totals_df = create_local_dataframe(records_df.sparkSession, [], _TOTALS_SCHEMA)
    if total_exprs:
        aggregated_df = records_df.selectExpr(
            f"array({', '.join(total_exprs)}) AS figures"
        )
        totals_df = aggregated_df.selectExpr("inline(figures)").filter(
            "value_count > 0"
        )
    if json_exprs:
        json_df = records_df.selectExpr(f"inline(array({', '.join(json_exprs)}))")
        totals_df = totals_df.union(
            compute_nested_totals(
                json_df.selectExpr("path", "explode(texts) json"), merged_schema_df
            )
        )
    return totals_df


def _allow_deep_plans(spark: SparkSession) -> None:
    """Raise the analyzer's iteration limit, unless the user has already set one.

    Spark needs a few passes per nested array. The setting is session-wide and is not restored,
    because other jobs may be planning concurrently.
    """
    if spark.conf.get("spark.sql.analyzer.maxIterations", None) is None:
        spark.conf.set("spark.sql.analyzer.maxIterations", str(8 * MAX_DEPTH))


def _member_name(path: str) -> str:
    return path.rpartition("/")[2].replace("~1", "/").replace("~0", "~")


def _assign_column_names(paths: Iterable[str]) -> list[tuple[str, str]]:
    """Assign unique, catalog-safe names to sibling paths, preserving names that are already safe."""
    base_names = {
        path: re.sub("[^a-z0-9]", "_", _member_name(path).lower())[:_MAX_NAME_LENGTH]
        or "_"
        for path in paths
    }
    paths_by_name = {
        name: path for path, name in base_names.items() if name == _member_name(path)
    }
    for path in sorted(base_names.keys() - paths_by_name.values()):
        candidates = chain(
            [base_names[path]], (f"{base_names[path]}_{suffix}" for suffix in count(2))
        )
        paths_by_name[
            next(name for name in candidates if name not in paths_by_name)
        ] = path
    return sorted(paths_by_name.items())


def _member_expressions(value_expr: str, field: NestedField) -> dict[str, str]:
    cast_exprs = {
        name: _cast_sql(
            json_values.get_member(value_expr, _member_name(child.path)), child
        )
        for name, child in field.below.items()
    }
    # Parquet cannot store a struct without fields.
    return cast_exprs or {"no_members": "boolean(NULL)"}


def _cast_sql(value_expr: str, field: NestedField) -> str:
    if field.data_type == "struct":
        struct_args = (
            f"{literal(name)}, {expr}"
            for name, expr in _member_expressions(value_expr, field).items()
        )
        return (
            f"IF({is_object(value_expr)}, named_struct({', '.join(struct_args)}), NULL)"
        )
    if field.data_type == "array":
        return f"transform({json_values.array_elements(value_expr)}, item -> {_cast_sql('item', field.element)})"
    return let("leaf", value_expr, _CONVERSIONS[field.data_type])


def _iter_leaf_fields(
    values_expr: str, field: NestedField, repeated: bool
) -> Iterator[tuple[str, NestedField, bool]]:
    """Yield each leaf field with a SQL expression for its values (an array if ``repeated``)."""
    if field.data_type == "struct":
        for name, child in field.below.items():
            yield from _iter_leaf_fields(
                f"{values_expr}.{identifier(name)}", child, repeated
            )
    elif field.data_type == "array":
        elements_expr = (
            f"flatten(array_compact({values_expr}))" if repeated else values_expr
        )
        yield from _iter_leaf_fields(elements_expr, field.element, repeated=True)
    else:
        yield values_expr, field, repeated


def _control_total_sql(values_expr: str, field: NestedField, repeated: bool) -> str:
    kind, measure_template = _MEASURES[field.data_type]
    count_expr = f"count({values_expr})"
    total_expr = measure_template.format(values_expr)
    if repeated:
        non_null_expr = f"array_compact({values_expr})"
        count_expr = f"sum(array_size({non_null_expr}))"
        total_expr = f"aggregate({non_null_expr}, 0D, (total, item) -> total + {measure_template.format('item')})"
    return (
        f"struct({literal(field.path)} AS field_path, '{kind}' AS field_kind,"
        f" {count_expr} AS value_count, sum({total_expr}) AS value_total)"
    )
