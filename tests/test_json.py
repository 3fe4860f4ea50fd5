"""Test strict JSON parsing against Python's parser. The corrupted inputs are synthetic."""

import json
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jsonquay.functions.json_text import MAX_DEPTH
from jsonquay.operators.nested_schema import infer_merged_schema, profile_types
from jsonquay.operators.records import DOCUMENTS, LINES, MIXED, Field, select_fields
from jsonquay.operators.recovery import salvage_truncated
from jsonquay.operators.reshape import to_json_lines
from jsonquay.operators.screening import validate_lines, find_rejected_files
from jsonquay.session import create_local_dataframe
from tests import awkward, model
from tests.helpers import row_multiset, create_lines_df

SEED_TEXTS = [
    *(
        f'{{"id": {value}, "name": [{value}]}}'
        for value in awkward.VALUES
        if len(value) < 80
    ),
    *(text for text in awkward.RECORDS + awkward.BODIES if len(text) < 200),
    '[{"id": 1.50, "name": "a\\"}]"},\n {"id": -2e-3, "name": {"b": null, "a": true}}]',
]


def generate_corrupted_texts(count):
    """Yield seed texts with a few random mutations, so that many are nearly valid JSON."""
    rng = random.Random(3)
    for _ in range(count):
        text = "".join(rng.choices(SEED_TEXTS, k=rng.choice([1, 1, 2])))
        text = rng.choice(["{}", "{}", "[{}]", "[{0},{0}]"]).format(text)
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'[]{}",:\\ \n01e.-'])
            text = (
                text[:offset] + inserted + text[offset + rng.choice([0, 1, 1, 999]) :]
            )
        yield text


def create_files_df(spark, bodies):
    return create_local_dataframe(
        spark, enumerate(bodies), "file_id bigint, body string"
    ).repartition(4)


def parse_reference_records(body, layout):
    if layout is MIXED:
        return model.records_in(*model.parse_concatenated_json(body) or ()) or []
    value = model.parse(body)
    return model.records_in([value] if layout is LINES else value) or []


def is_unambiguous(body):
    """Return whether the parsed body can be compared exactly across parsers.

    Lone surrogates have no UTF-8 encoding, and the sign of zero is not preserved.
    """
    parsed_values = model.parse_concatenated_json(
        body
    ) or model.recover_truncated_array(body)
    serialized = model.to_compact_json(parsed_values)
    return (
        serialized.encode(errors="replace").decode() == serialized
        and "-0" not in serialized
    )


@pytest.fixture(scope="module")
def bodies():
    return list(filter(is_unambiguous, generate_corrupted_texts(20_000)))


@pytest.mark.parametrize(
    "layout", [LINES, DOCUMENTS, MIXED], ids=["lines", "documents", "mixed"]
)
def test_records_from_corrupted_json_match_python_parser(spark, bodies, layout):
    files_df = create_files_df(spark, bodies).withColumnRenamed(
        "body", layout.text_column
    )
    expected = [
        (file_id, record_no, record)
        for file_id, body in enumerate(bodies)
        for record_no, record in enumerate(parse_reference_records(body, layout), 1)
    ]
    assert len(expected) > 1000

    selected_df = select_fields(files_df, layout, keep=["file_id", "record_no"])
    assert row_multiset(selected_df) == row_multiset(
        (*key, *model.extract_id_and_name(record)) for *key, record in expected
    )

    lines = to_json_lines(files_df, layout, ["file_id"]).collect()
    full_records = [
        (row[0], row[1], model.to_compact_json(model.parse(row.line_text)))
        for row in lines
    ]
    assert row_multiset(full_records) == row_multiset(
        (*key, model.to_compact_json(record)) for *key, record in expected
    )


@pytest.mark.parametrize(
    "layout", [LINES, DOCUMENTS, MIXED], ids=["lines", "documents", "mixed"]
)
def test_type_profile_of_corrupted_json_matches_python_parser(spark, bodies, layout):
    records = [
        record for body in bodies for record in parse_reference_records(body, layout)
    ]
    expected = Counter(
        model.get_json_type(record["id"]) for record in records if "id" in record
    )
    files_df = create_files_df(spark, bodies).withColumnRenamed(
        "body", layout.text_column
    )
    id_types_df = profile_types(files_df, layout).filter("field_path = '/id'")
    assert dict(id_types_df.select("json_type", "record_count").collect()) == expected


def test_truncated_array_recovery_matches_reference_model(spark, bodies):
    expected = [
        (file_id, record_no, *model.extract_id_and_name(element))
        for file_id, body in enumerate(bodies)
        for record_no, element in enumerate(model.recover_truncated_array(body), 1)
        if isinstance(element, dict)
    ]
    assert len(expected) > 100
    assert row_multiset(
        salvage_truncated(create_files_df(spark, bodies))
    ) == row_multiset(expected)


VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**50), 10**50) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=6,
)
RECORDS = st.fixed_dictionaries(
    {}, optional={"id": VALUES, "name": VALUES, "other": VALUES}
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(records=st.lists(RECORDS, min_size=20, max_size=40))
def test_parsed_rows_are_independent_of_layout(spark, records):
    json_lines = [json.dumps(record, ensure_ascii=False) for record in records]
    expected = row_multiset(select_fields(create_lines_df(spark, json_lines), LINES))
    assert expected.total() == len(records)
    for body in (
        json.dumps(records, indent=2),
        "\r\n".join(json_lines),
        "".join(json_lines),
    ):
        assert (
            row_multiset(select_fields(create_files_df(spark, [body]), MIXED))
            == expected
        )


@pytest.mark.parametrize(
    "name", ["a.b", "a /b", "größe", "a'b\"c`", "a\\b", "$[0]?", "${x}"]
)
def test_field_paths_support_special_characters(spark, name):
    lines_df = create_lines_df(spark, [json.dumps({name: {name: 1}, "a": {"b": 2}})])
    fields = [Field("outer", path=(name,)), Field("inner", "bigint", (name, name))]
    assert row_multiset(select_fields(lines_df, LINES, fields)) == row_multiset(
        [(model.to_compact_json({name: 1}), 1)]
    )


@pytest.mark.parametrize(
    ("spelling", "expected"),
    [
        ("7.0", 7),
        ("100e-2", 1),
        ("15e-1", None),
        ("0.0e99999999999999", 0),
        ("1e99999999999999", None),
        ("9.223372036854775807e18", 2**63 - 1),
        ("9.223372036854775808e18", None),
        ("1." + "0" * 50, 1),
        ("1." + "0" * 50 + "1", None),
        ('"7"', None),
    ],
)
def test_bigint_field_is_never_rounded(spark, spelling, expected):
    lines_df = create_lines_df(spark, [f'{{"n": {spelling}}}'])
    assert select_fields(lines_df, LINES, [Field("n", "bigint")]).first().n == expected


def test_rejects_unsupported_field_type():
    with pytest.raises(ValueError, match="type must be one of"):
        Field("id", "uuid")


def test_parses_deeply_nested_and_long_records_without_truncation(spark):
    nested_json = '{"a":' * 600 + "1.5" + "}" * 600
    long_string = '\\"x' * 1_000_000
    lines_df = create_lines_df(
        spark,
        [
            f'{{"id": {nested_json}}}',
            f'{{"name": "{long_string}", "id": {"1" * 5000}}}',
        ],
    )
    lines_df = lines_df.repartition(2)
    expected = [(nested_json, None), ("1" * 5000, '"x' * 1_000_000)]
    assert row_multiset(select_fields(lines_df, LINES)) == row_multiset(expected)
    assert profile_types(lines_df).count() == 603


def build_nested_json(depth):
    return '{"z":1,"a":[' * depth + '1.50,"q\\"\\\\"' + "]}" * depth


def build_normalized_nested_json(depth):
    return '{"a":[' * depth + '1.5,"q\\"\\\\"' + '],"z":1}' * depth


DEPTHS = [MAX_DEPTH // 2 - 2, MAX_DEPTH // 2 - 1, 350, 6000, 50_000]
LONG_NAME = "n" * 60_000
OVERSIZED_DOCUMENTS = [
    *(f'{{"id": 7.0, "name": {build_nested_json(depth)}}}' for depth in DEPTHS),
    f'{{"id": {"1" * 50}, "{LONG_NAME}": 1e400, "name": -2.50}}',
]


@pytest.mark.parametrize(
    ("layout", "wrapping"), [(LINES, "{}"), (DOCUMENTS, "[{}]"), (MIXED, "[] {}")]
)
def test_preserves_records_with_any_depth_or_key_length(spark, layout, wrapping):
    texts = [
        wrapping.format(text)
        for text in (
            *OVERSIZED_DOCUMENTS,
            OVERSIZED_DOCUMENTS[3][:-1],
            OVERSIZED_DOCUMENTS[5] + "x",
        )
    ]
    files_df = create_files_df(spark, texts).withColumnRenamed(
        "body", layout.text_column
    )
    expected = [
        *(("7", build_normalized_nested_json(depth)) for depth in DEPTHS),
        ("1" * 50, "-2.5"),
    ]
    assert row_multiset(select_fields(files_df, layout)) == row_multiset(expected)
    expected_lines = [
        f'{{"id":7,"name":{build_normalized_nested_json(depth)}}}' for depth in DEPTHS
    ]
    expected_lines.append(f'{{"id":{"1" * 50},"name":-2.5,"{LONG_NAME}":1e400}}')
    assert {row.line_text for row in to_json_lines(files_df, layout).collect()} == set(
        expected_lines
    )


def test_oversized_inputs_are_quarantined_only_when_invalid(spark):
    texts = [
        *OVERSIZED_DOCUMENTS,
        f"[{build_nested_json(6000)}, 1]",
        build_nested_json(6000) * 2,
        build_nested_json(6000)[:-1],
    ]
    rejected_df = find_rejected_files(create_files_df(spark, texts)).select(
        "file_id", "reason"
    )
    assert row_multiset(rejected_df) == row_multiset(
        [(6, "wrong_shape"), (7, "several_values"), (8, "malformed")]
    )
    validated_rows = (
        validate_lines(create_lines_df(spark, texts).repartition(2))
        .orderBy("line_no")
        .collect()
    )
    assert [row.reason for row in validated_rows] == [None] * 6 + [
        "not_object",
        "malformed",
        "malformed",
    ]
    truncated_df = create_files_df(
        spark,
        [
            f'[{{"id": 1, "trace": {build_nested_json(50_000)}}}, {build_nested_json(50_000)[:-9]}'
        ],
    )
    assert row_multiset(salvage_truncated(truncated_df)) == row_multiset(
        [(0, 1, "1", None)]
    )


def test_type_profile_and_merged_schema_include_oversized_records(spark):
    texts = [
        '{"id": 1, "t": ' + "[" * 12_000 + "]" * 12_000 + "}",
        OVERSIZED_DOCUMENTS[-1],
    ]
    assert profile_types(create_lines_df(spark, texts).repartition(2)).count() == 12_003
    assert (
        infer_merged_schema(
            create_files_df(
                spark, [f"[{OVERSIZED_DOCUMENTS[2]}, {OVERSIZED_DOCUMENTS[-1]}]"]
            )
        ).count()
        == 3
    )


def test_lone_surrogate_becomes_unicode_replacement_character(spark):
    lines_df = create_lines_df(
        spark, [r'{"id": "?\ud800", "name": "\\ud800\ud83d\ude00\uDC00"}']
    )
    assert row_multiset(select_fields(lines_df, LINES)) == row_multiset(
        [("?\ufffd", "\\ud800😀\ufffd")]
    )
