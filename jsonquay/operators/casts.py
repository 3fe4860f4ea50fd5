"""Resolve JSON fields that producers send with mixed types to a single type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jsonquay.functions.json_values import (
    coerce_double,
    coerce_long,
    json_type,
    type_bit,
    format_type_mask,
)
from jsonquay.functions.sql import identifier, aliased_columns
from jsonquay.operators.records import ID, LINES, Field, Layout, parse_records

_COERCIONS = {"bigint": coerce_long, "double": coerce_double}


def resolve_to_text(
    texts: DataFrame,
    layout: Layout,
    names: Sequence[str],
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Extract each named field as exact text, with its original JSON type in ``<name>_type``."""
    records = parse_records(texts, layout, [Field(name) for name in names])
    type_exprs = [
        f"{json_type(f'record.{identifier(name)}')} AS {identifier(f'{name}_type')}"
        for name in names
    ]
    return records.selectExpr(*keep_columns, "fields.*", *type_exprs)


def resolve_to_numbers(
    texts: DataFrame,
    layout: Layout,
    fields: Sequence[Field],
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Cast each field to its ``bigint`` or ``double`` type, accepting quoted numbers.

    The ``<name>_status`` column is ``ok``, ``missing`` for a null or absent field, or ``failed``.
    """
    cast_exprs, output_exprs = [], []
    for field in fields:
        name = identifier(field.name)
        status_expr = f"""
            CASE WHEN {name} IS NOT NULL THEN 'ok'
                 WHEN record.{name} IS NULL OR is_variant_null(record.{name}) THEN 'missing'
                 ELSE 'failed' END"""
        cast_exprs.append(f"{_COERCIONS[field.type](f'record.{name}')} AS {name}")
        output_exprs += [name, f"{status_expr} AS {identifier(f'{field.name}_status')}"]
    records = parse_records(texts, layout, fields)
    return records.selectExpr(*keep_columns, "record", *cast_exprs).selectExpr(
        *keep_columns, *output_exprs
    )


def find_id_collisions(lines: DataFrame) -> DataFrame:
    """Find ids of different JSON types that collide as text, such as ``7`` and ``"7"``."""
    ids = parse_records(lines, LINES, [ID]).filter("fields.id IS NOT NULL")
    typed_ids = ids.selectExpr(
        "fields.id", "feed", f"{json_type('record.id')} AS json_type"
    )
    per_feed = typed_ids.groupBy("id", "feed").agg(
        *aliased_columns(types=f"bit_or({type_bit('json_type')})", records="count(*)")
    )
    per_id = per_feed.groupBy("id").agg(
        *aliased_columns(
            types="bit_or(types)", record_count="sum(records)", feed_count="count(feed)"
        )
    )
    return per_id.filter("bit_count(types) > 1").selectExpr(
        "id", f"{format_type_mask('types')} AS json_types", "record_count", "feed_count"
    )
