"""Infer the field paths and types of arbitrarily nested records.

Spark normalizes each record to its *shape*, the text without its values, and counts the shapes. SQL
cannot recurse over a value, so tasks then traverse each distinct shape once in Python.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jsonquay.functions.deep_json import Number, decode_all, replace_lone_surrogates
from jsonquay.functions.json_text import (
    array_layout,
    starts_with_token,
    normalize_to_shape,
)
from jsonquay.functions.paths import depth
from jsonquay.functions.sql import let, aliased_columns
from jsonquay.operators.records import DOCUMENTS, LINES, Layout
from jsonquay.scratch import materialize_and_measure

_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    Number: "number",
    str: "string",
    list: "array",
    dict: "object",
}

# Numeric column types, narrowest first.
_NUMBER_TYPES = ("bigint", "decimal", "double")
_BIGINT, _DECIMAL, _DOUBLE = range(3)

_ROWS_PER_BATCH = 1000
_TYPE_COUNTS_SCHEMA = pa.schema(
    {
        "field_path": pa.string(),
        "json_type": pa.string(),
        "value_count": pa.int64(),
        "record_count": pa.int64(),
        "number_width": pa.int32(),
    }
)


def record_shapes(layout: Layout) -> str:
    """Build SQL for a text's array of record shapes, falling back to the whole text's shape."""
    shape = normalize_to_shape(layout.text_column)
    if layout == LINES:
        return f"array({shape})"
    parts = f"IF({starts_with_token('shape', '[')}, {array_layout('shape', 'STRING')}, NULL)"
    records = "IF(forall(parts, part -> startswith(part, '{')), parts, array(shape))"
    return let("shape", shape, let("parts", parts, records))


def profile_types(texts: DataFrame, layout: Layout = LINES) -> DataFrame:
    """Count values and records per path and JSON type, and flag paths with mixed types.

    A path is a JSON Pointer with ``*`` for every array index.
    """
    counts = count_field_types(
        texts.selectExpr(f"{record_shapes(layout)} AS shapes"), layout
    )
    num_types = F.expr("count_if(json_type != 'null')").over(
        Window.partitionBy("field_path")
    )
    return counts.drop("number_width").withColumn("is_mixed", num_types > 1)


def count_field_types(df: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate a :func:`record_shapes` column into counts by ``field_path`` and ``json_type``."""
    shapes = df.selectExpr("explode(shapes) AS shape").groupBy("shape").count()
    return (
        shapes.mapInArrow(
            partial(_count_types_in_batches, layout.records_in),
            from_arrow_schema(_TYPE_COUNTS_SCHEMA),
        )
        .groupBy("field_path", "json_type")
        .agg(
            *aliased_columns(
                value_count="sum(value_count)",
                record_count="sum(record_count)",
                number_width="max(number_width)",
            )
        )
    )


def infer_merged_schema(files: DataFrame) -> DataFrame:
    """Infer a common ``data_type`` for each path across the records of all documents.

    A path with mixed types falls back to string, and its descendants are omitted.
    """
    path_types = (
        count_field_types(
            files.selectExpr(f"{record_shapes(DOCUMENTS)} AS shapes"), DOCUMENTS
        )
        .groupBy("field_path")
        .agg(
            *aliased_columns(
                types="collect_set(nullif(json_type, 'null'))",
                width="max(number_width)",
            )
        )
    )
    data_type = f"""
        CASE IF(array_size(types) = 1, types[0], NULL)
             WHEN 'boolean' THEN 'boolean'
             WHEN 'object' THEN 'struct'
             WHEN 'array' THEN 'array'
             WHEN 'number' THEN array{_NUMBER_TYPES}[width]
             ELSE 'string' END"""
    fields, metrics = materialize_and_measure(
        path_types.selectExpr(
            "field_path AS column_name",
            f"{data_type} AS data_type",
            "array_size(types) > 1 AND arrays_overlap(types, array('array', 'object')) AS mixed",
        ),
        depths=f"collect_set(IF(mixed, {depth('column_name')}, NULL))",
    )
    levels = ", ".join(map(str, [0, *metrics["depths"]]))
    mixed_descendants = (
        fields.selectExpr("column_name", f"explode(array({levels})) AS level")
        .where(f"level < {depth('column_name')}")
        .selectExpr(
            "column_name", "substring_index(column_name, '/', level + 1) AS above"
        )
        .join(fields.where("mixed").selectExpr("column_name AS above"), "above", "semi")
    )
    return fields.join(mixed_descendants, "column_name", "anti").drop("mixed")


def _count_types_in_batches(
    records_in: Callable[[list[Any]], list[Any] | None],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_counts, record_counts, numeric_ranks = Counter(), Counter(), Counter()
        for shape, occurrences in zip(*batch.to_pydict().values()):
            try:
                records = records_in(decode_all(shape or ""))
            except ValueError:
                continue
            for record in records or ():
                for typed_path, count in Counter(
                    _walk_record(record, numeric_ranks)
                ).items():
                    value_counts[typed_path] += count * occurrences
                    record_counts[typed_path] += occurrences
        rows = [
            (
                replace_lone_surrogates(path),
                json_type,
                count,
                record_counts[path, json_type],
                numeric_ranks[path],
            )
            for (path, json_type), count in value_counts.items()
        ]
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            chunk = pa.array(
                rows[start : start + _ROWS_PER_BATCH], pa.struct(_TYPE_COUNTS_SCHEMA)
            )
            yield pa.RecordBatch.from_struct_array(chunk)


def _numeric_type_rank(number_text: str) -> int:
    digits = number_text.removeprefix("-")
    if len(digits) > 38 or not digits.isdigit():
        return _DOUBLE
    return _BIGINT if -(2**63) <= int(number_text) < 2**63 else _DECIMAL


def _walk_record(
    record: dict[str, Any], numeric_ranks: Counter[str]
) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of every value in the record.

    Updates ``numeric_ranks`` in place with the widest numeric type seen at each path.
    """
    containers = [("", record)]
    for parent, container in containers:
        is_object = type(container) is dict
        for name, value in (
            container.items() if is_object else (("*", item) for item in container)
        ):
            path = f"{parent}/{name.replace('~', '~0').replace('/', '~1')}"
            json_type = _JSON_TYPES[type(value)]
            yield path, json_type
            if json_type == "number":
                numeric_ranks[path] = max(
                    numeric_ranks[path], _numeric_type_rank(value)
                )
            elif json_type in ("object", "array"):
                containers.append((path, value))
