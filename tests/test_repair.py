"""Tests for repairing malformed JSON. The corrupted inputs are synthetic."""

import json

import pytest

from jsonquay.functions.damaged_json import repair_records
from jsonquay.queries.damaged import repair_malformed_json
from tests.model import ReferenceModel, get_json_type, extract_id_and_name, parse

RECORD = {
    "id": 1234,
    "name": 'O\'Neil "x" }]',
    "site": {"id": 9, "geo": [1.5, None]},
    "ok": True,
}
RECORD_JSON = json.dumps(RECORD)


@pytest.mark.parametrize(
    ("text", "records", "repairs"),
    [
        (repr(RECORD), [RECORD], ["foreign_words", "single_quotes"]),
        ("{'name': 'O'Neil'}", [{"name": "O'Neil"}], ["single_quotes"]),
        ('{"id": [1, 2,],}', [{"id": [1, 2]}], ["trailing_commas"]),
        (
            '{id: 1, /* } */ "a": 2 // x\n}',
            [{"id": 1, "a": 2}],
            ["bare_names", "comments"],
        ),
        ('{"name": "a\tb\nc"}', [{"name": "a\tb\nc"}], ["control_characters"]),
        ('{"amount": NaN}', [{"amount": None}], ["foreign_words"]),
        (f"\ufeff{RECORD_JSON}", [RECORD], ["stray_text"]),
        (f"[INFO] sent {RECORD_JSON} it's done", [RECORD], ["stray_text"]),
        (f"{RECORD_JSON}\n{RECORD_JSON}", [RECORD, RECORD], ["several_values"]),
        (f"[null, {RECORD_JSON}, 3]", [RECORD], ["stray_elements"]),
        (f"[{RECORD_JSON}]", [RECORD], ["wrong_layout"]),
        (json.dumps(json.dumps(RECORD_JSON)), [RECORD], ["encoded"]),
        (f'[{RECORD_JSON}, {{"id": 5, "na', [RECORD, {"id": 5}], ["unfinished"]),
    ],
)
def test_repairs_and_reports_each_corruption_type(text, records, repairs):
    repaired = repair_records(text)
    assert [json.loads(record.line_text) for record in repaired] == records
    assert all(record.repairs == repairs for record in repaired)


@pytest.mark.parametrize(
    "text",
    [
        *(
            "id,name\n1,x",
            "null",
            '"nothing"',
            "<html>{{title}}</html>",
            "{",
            '{"id": 12',
        ),
        *('{"id": oops, "site": {"id": 9}}', '{"id": 1 2}', '{"id": tr ue}'),
    ],
)
def test_unrecoverable_input_returns_no_records(text):
    assert repair_records(text) == []


def test_truncation_at_any_offset_does_not_alter_recovered_values():
    full_json = json.dumps([RECORD, RECORD], indent=1)
    for offset in range(len(full_json)):
        for record in repair_records(full_json[:offset]):
            recovered = json.loads(record.line_text)
            assert recovered and all(
                RECORD[name] == value for name, value in recovered.items()
            )
            assert record.is_partial or recovered == RECORD


def test_repair_skips_valid_input_and_recovers_most_rejected_input(spark, sample_dir):
    rows = repair_malformed_json(spark, sample_dir).collect()
    model = ReferenceModel(sample_dir)

    file_records = {
        (row.file_id, row.id, row.name) for row in rows if row.origin == "file"
    }
    valid_file_ids = {file.file_id for file in model.files if file.records is not None}
    assert not valid_file_ids & {file_id for file_id, *_ in file_records}
    for file_id, _, *values in (
        *model.salvage_truncated_files(),
        *model.load_mixed_layouts(),
    ):
        assert file_id in valid_file_ids or (file_id, *values) in file_records

    line_records = {(row.batch_id, row.line_no): (row.id, row.name) for row in rows}
    for line in model.raw_lines:
        requoted = parse(line.line_text.replace("'", '"'))
        if get_json_type(line.value) == "object":
            assert (line.batch_id, line.line_no) not in line_records
        elif get_json_type(requoted) == "object":
            assert line_records[line.batch_id, line.line_no] == extract_id_and_name(
                requoted
            )


def test_repair_handles_edge_cases_and_empty_input(spark, awkward_dir, empty_dir):
    assert repair_malformed_json(spark, awkward_dir).count() > 50
    assert repair_malformed_json(spark, empty_dir).count() == 0
