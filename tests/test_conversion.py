"""Tests for converting complete JSON records to typed, nested Parquet."""

from decimal import Decimal

import pytest

from jsonquay.operators.typed_records import MAX_FIELDS, MAX_DEPTH
from jsonquay.plans.conversion import convert_documents
from jsonquay.session import create_local_dataframe
from tests.helpers import row_multiset, to_local_path


def convert(work, *bodies):
    files_df = create_local_dataframe(
        work.spark, [(body,) for body in bodies], "body string"
    )
    table = work.table("records")
    return convert_documents(files_df, table, work.path("records")), table.read()


def test_preserves_types_precision_and_fields_with_colliding_names(work):
    max_decimal = "9" * 38
    _, records_df = convert(
        work,
        f'{{"id": {max_decimal}, "ID": true, "id_2": 7.50, "a/b": [[1], null], "site": {{"x": {{}}}}}}',
        '[{"id": -1, "id_2": {"z": 1, "y": []}, "site": null}]',
        '{"cut": ',
        None,
    )
    assert records_df.dtypes == [
        ("a_b", "array<array<bigint>>"),
        ("id", "decimal(38,0)"),
        ("id_2", "string"),
        ("id_3", "boolean"),
        ("site", "struct<x:struct<no_members:boolean>>"),
    ]
    assert records_df.orderBy("id").collect() == [
        (None, Decimal(-1), '{"y":[],"z":1}', None, None),
        ([[1], None], Decimal(max_decimal), "7.5", True, ((None,),)),
    ]


def test_keeps_empty_records_and_rejects_existing_table(work):
    totals_df, records_df = convert(work, "[{}, {}]")
    assert (totals_df.count(), records_df.count()) == (0, 2)
    with pytest.raises(ValueError, match="exists"):
        convert(work, '{"id": 1}')


def test_computes_field_totals_at_and_beyond_max_depth(work):
    repeats = MAX_DEPTH // 2
    max_depth_json = '{"a":[' * repeats + "-2" + "]}" * repeats
    inner_json = '{"n": [-1.50, 2, null], "f": true, "mixed": ["é", {"k/": [1.0, "x"], "e": {}}]}'
    totals_df, _ = convert(work, max_depth_json, '{"b":' * 700 + inner_json + "}" * 700)
    assert row_multiset(totals_df) == row_multiset(
        [
            ("/a/*" * repeats, "number", 1, 2.0),
            ("/b" * 700 + "/n/*", "number", 2, 3.5),
            ("/b" * 700 + "/f", "boolean", 1, 1.0),
            ("/b" * 700 + "/mixed/*", "text", 2, 2.0 + len('{"e":{},"k/":[1,"x"]}')),
        ]
    )


def test_rejects_too_many_fields_before_writing(work):
    members = ", ".join(f'"k{i}": 1' for i in range(MAX_FIELDS + 1))
    with pytest.raises(ValueError, match="fields"):
        convert(work, f"{{{members}}}")
    assert not to_local_path(work.path("records")).exists()
