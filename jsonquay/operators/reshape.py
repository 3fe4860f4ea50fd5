"""Record projections that go beyond fixed top-level members. None requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jsonquay.functions.json_values import (
    as_json,
    as_text,
    array_elements,
    get_member,
    members,
)
from jsonquay.functions.sql import ascii_lower, identifier, literal
from jsonquay.operators.records import ID_AND_NAME, Field, Layout, parse_records


def to_json_lines(
    texts: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize each record to JSON in ``line_text``, with ``record_no`` and ``member_count``."""
    return parse_records(texts, layout, whole=True, all_exact=True).selectExpr(
        *keep,
        "record_no",
        f"cardinality({members('record')}) AS member_count",
        f"{as_json('record')} AS line_text",
    )


def select_with_extras(
    texts: DataFrame,
    layout: Layout,
    fields: Sequence[Field] = ID_AND_NAME,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the fields, plus other top-level members as ``extra_names`` and JSON ``extras``."""
    selected_names = ", ".join(
        literal(field.name) for field in fields if not field.path
    )
    is_extra = f"(key, value) -> NOT array_contains(array({selected_names}), key)"
    extras = f"map_filter({members('record')}, {is_extra})"
    records = parse_records(texts, layout, fields, whole=True, all_exact=True)
    return records.selectExpr(*keep, "fields", f"{extras} AS others").selectExpr(
        *keep,
        "fields.*",
        "sort_array(map_keys(others)) AS extra_names",
        f"{as_json('others')} AS extras",
    )


def select_ignoring_case(
    texts: DataFrame, layout: Layout, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select members case-insensitively, reporting each matched key in ``<name>_member``.

    ``names`` must be lowercase. If several keys in a record match, the lexicographically greatest
    is used, which favours lowercase.
    """
    key_exprs = []
    value_exprs = []
    for name in names:
        key_column = identifier(f"{name}_member")
        matches_name = f"key -> {ascii_lower('key')} = {literal(name)}"
        max_key = f"array_max(filter(map_keys({members('record')}), {matches_name}))"
        key_exprs.append(
            f"IF({get_member('record', name)} IS NULL, {max_key}, {literal(name)}) AS {key_column}"
        )
        fallback = as_text(f"try_element_at({members('record')}, {key_column})")
        value_exprs.append(
            f"IF({key_column} = {literal(name)}, fields.{identifier(name)}, {fallback})"
            f" AS {identifier(name)}"
        )
    fields = [Field(name) for name in names]
    records = parse_records(texts, layout, fields, whole=True, all_exact=True)
    return records.selectExpr("record", "fields", *key_exprs, *keep).selectExpr(
        *value_exprs, "* EXCEPT (record, fields)"
    )


def explode_child_rows(
    texts: DataFrame,
    layout: Layout,
    array_name: str,
    parent_fields: Sequence[Field],
    child_fields: Sequence[Field],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode a top-level array into one row per element, with a 1-based ``element_no``."""
    records = parse_records(texts, layout, parent_fields, whole=True, all_exact=True)
    children = records.selectExpr(
        *keep,
        "fields",
        f"posexplode({array_elements(get_member('record', array_name))}) AS (place, child)",
    )
    child_exprs = [
        f"{field.convert(get_member('child', *field.steps))} AS {identifier(field.name)}"
        for field in child_fields
    ]
    return children.selectExpr(
        *keep, "place + 1 AS element_no", "fields.*", *child_exprs
    )
