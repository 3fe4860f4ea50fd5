"""Test batch loads and file sources against real directories."""

import bz2
import gzip
import json
import zlib

import pytest

from jsonquay.operators.records import ID_AND_NAME, LINES, MIXED, Field
from jsonquay.plans.load import (
    append_records,
    load_documents,
    load_lines,
    evolve_schema_and_load,
)
from jsonquay.plans.nightly import run_nightly
from jsonquay.sinks.files import write_parquet
from jsonquay.sinks.table import Table
from jsonquay.sources.fetching import fetch_lines
from jsonquay.sources.landing import read_documents
from jsonquay.sources.listing import list_files
from tests.helpers import (
    row_multiset,
    get_parquet_codecs,
    data_files,
    create_lines_df,
    create_pairs_df,
    write_tree,
)

# The corrupted file contents are synthetic.
SOURCE_FILES = {
    "a.json": '[\n {"id": 1, "name": "a", "site": {"code": 2}},\n {"id": 2.50}\n]',
    "dt=1/deep/b.txt": '{\n "id": "007",\n "name": true\n}',
    "none.json": "[]",
    "lines.json": '{"id": 3}\n{"id": 4}',
    "cut.json": '[{"id": 5}, {"id":',
    "empty.json": "",
    "latin.json": b'{"id": "caf\xe9"}',
    "_hidden.json": '{"id": 6}',
    "_k=v/c.json": '{"id": 7}',
    ".cache/d.json": '{"id": 8}',
}
EXPECTED_ROWS = [("1", "a"), ("2.5", None), ("007", "true")]


def test_load_reports_counts_schemas_and_rejected_files(spark, tmp_path):
    source = write_tree(tmp_path / "in [1] a+b%20", SOURCE_FILES)
    target = str(tmp_path / "o'ut put%20")
    table = Table(spark, "select", "order")
    table.drop()

    report = load_documents(spark, source, target, "select", "order")

    assert row_multiset(table.read()) == row_multiset(EXPECTED_ROWS)
    assert spark.catalog.getTable(table.sql_name).tableType == "EXTERNAL"
    assert table.storage().location == f"file:{target}"
    assert get_parquet_codecs(target) == {"SNAPPY"}
    assert (report.source_rows, report.selected_rows, report.rejected) == (3, 3, 4)
    assert sorted(map(tuple, spark.read.parquet(report.source_schema).collect())) == [
        ("/id", ["number", "string"], 3),
        ("/name", ["boolean", "string"], 2),
        ("/site", ["object"], 1),
        ("/site/code", ["number"], 1),
    ]
    assert report.selected_schema == "struct<id:string,name:string>"
    rejected_paths = {
        row.file_path for row in spark.read.parquet(report.rejects).collect()
    }
    assert rejected_paths == {"lines.json", "cut.json", "empty.json", "latin.json"}


def test_second_load_appends_to_existing_table(spark, work, tmp_path):
    load_args = (
        spark,
        write_tree(tmp_path, SOURCE_FILES),
        work.path("t"),
        work.database,
        "t",
    )
    load_documents(*load_args)
    initial_files = data_files(work.path("t"))
    assert work.table("t").read().count() == 3

    load_documents(*load_args, layout=MIXED)

    assert row_multiset(work.table("t").read()) == row_multiset(
        EXPECTED_ROWS * 2 + [("3", None), ("4", None)]
    )
    assert initial_files.items() <= data_files(work.path("t")).items()


@pytest.mark.parametrize(
    ("codec", "stored"), [("gzip", "GZIP"), ("none", "UNCOMPRESSED")]
)
def test_loads_single_compressed_file_with_requested_output_codec(
    spark, work, tmp_path, codec, stored
):
    write_tree(
        tmp_path,
        {"a.json.gz": gzip.compress(SOURCE_FILES["a.json"].encode()), **SOURCE_FILES},
    )
    source = str(tmp_path / "a.json.gz")
    target = work.path("t")
    load_documents(spark, source, target, work.database, "t", codec=codec)
    assert row_multiset(work.table("t").read()) == row_multiset(EXPECTED_ROWS[:2])
    assert get_parquet_codecs(target) == {stored}


@pytest.mark.parametrize("load", [load_documents, load_lines])
def test_empty_source_loads_no_rows_and_missing_source_fails(
    spark, work, tmp_path, load
):
    with pytest.raises(Exception, match="does not exist"):
        load(spark, str(tmp_path / "missing"), work.path("t"), work.database, "t")
    assert not spark.catalog.tableExists(work.table("t").sql_name)

    assert (
        load(spark, str(tmp_path), work.path("t"), work.database, "t").source_rows == 0
    )
    assert work.table("t").read().dtypes == [("id", "string"), ("name", "string")]


def test_rejects_target_that_differs_from_table_location(spark, work, tmp_path):
    table = work.empty_table("t")
    source = write_tree(tmp_path, SOURCE_FILES)
    with pytest.raises(ValueError, match="not at"):
        load_documents(spark, source, work.path("other"), work.database, "t")

    table.replace(create_pairs_df(spark, [("0", "rewritten")]))
    load_documents(spark, source, work.path("t"), work.database, "t")
    assert row_multiset(table.read()) == row_multiset(
        [("0", "rewritten"), *EXPECTED_ROWS]
    )


def test_counts_invalid_lines_without_failing_load(spark, work, tmp_path):
    bodies = {
        "a": '\ufeff{"id": 1}\r\n\n[{"id": 2}]\n{"id"\n\ufeff{}\n{}',
        "b/c.gz": gzip.compress(b'{"id": "caf\xe9"}\n{"id": 3}\n'),
        "empty": "",
    }
    report = load_lines(
        spark, write_tree(tmp_path, bodies), work.path("t"), work.database, "t"
    )
    assert (report.source_rows, report.rejected) == (3, 5)
    assert row_multiset(work.table("t").read()) == row_multiset(
        [("1", None), (None, None), ("3", None)]
    )


def test_source_schema_includes_all_fields_of_deep_and_wide_records(
    spark, work, tmp_path
):
    nested_json = '{"id": 1, "trace": ' + '{"via":' * 700 + "1" + "}" * 701
    wide_record = {f"member{n}": n for n in range(250)} | {
        "site": {"geo": {"lat": 1.5}},
        "tags": ["a"],
    }
    dynamic_key_lines = [json.dumps({"attrs": {f"k{n}": 1}}) for n in range(5000)]
    source = write_tree(
        tmp_path,
        {"a": "\n".join([nested_json, json.dumps(wide_record), *dynamic_key_lines])},
    )
    report = load_lines(spark, source, work.path("t"), work.database, "t")
    assert (report.selected_rows, report.source_fields) == (5002, 702 + 255 + 5001)
    field_paths = {
        row.field_path for row in spark.read.parquet(report.source_schema).collect()
    }
    assert {"/site/geo/lat", "/tags/*", "/trace" + "/via" * 700} <= field_paths


@pytest.mark.parametrize("load", [load_documents, load_lines])
def test_loads_any_file_name_and_codec_but_rejects_corrupt_archives(
    spark, work, tmp_path, load
):
    bodies = {
        "a.jsonl.deflate": zlib.compress(b'{"id"') + zlib.compress(b": 1}"),
        "b.bz2": bz2.compress(b'{"id"') + bz2.compress(b": 2}"),
        "c.json._COPYING_": '{"id": 3}',
        "2025-03-01T02:00:00.json": '{"id": 4}',
        "plain.gz": '{"id": 5}',
        "cut.gz": gzip.compress(b'{"id": 6}\n')[:-1],
        "checksum.gz": gzip.compress(b'{"id": 7}\n')[:-8] + bytes(8),
    }
    report = load(
        spark, write_tree(tmp_path, bodies), work.path("t"), work.database, "t"
    )
    assert sorted(row.id for row in work.table("t").read().collect()) == list("12345")
    assert row_multiset(spark.read.parquet(report.rejects)) == row_multiset(
        [("cut.gz", 1), ("checksum.gz", 1)]
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_reads_each_line_once_regardless_of_split_size(spark, tmp_path, split_bytes):
    lines = ["", *("é" * (n % 9) for n in range(30)), "last"]
    text = "\n".join(lines)
    root = write_tree(
        tmp_path, {"a": text, "b": text + "\n", "c.gz": gzip.compress(text.encode())}
    )
    lines_df = fetch_lines(list_files(spark, root), split_bytes=split_bytes)
    assert row_multiset(lines_df) == row_multiset(
        (path, line) for path in ("a", "b", "c.gz") for line in lines
    )


def test_load_leaves_session_config_unchanged(spark, work, tmp_path):
    load_documents(
        spark, write_tree(tmp_path, SOURCE_FILES), work.path("t"), work.database, "t"
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_single_file_source_uses_basename_as_file_path(spark, tmp_path):
    write_tree(tmp_path, SOURCE_FILES)
    for name in ("a.json", "empty.json"):
        assert row_multiset(
            read_documents(spark, str(tmp_path / name))
        ) == row_multiset([(name, SOURCE_FILES[name])])


@pytest.mark.parametrize("seconds_per_task", [0, 5])
def test_listing_is_complete_regardless_of_task_time_budget(
    spark, tmp_path, seconds_per_task
):
    bodies = {
        f"{a}/{b}/{c}/f": "x" * c for a in "ab" for b in range(5) for c in range(3)
    }
    root = write_tree(tmp_path, bodies | {"top": "", "a/_x/f": "", "a/.f": ""})
    listing_df = list_files(
        spark, root, seconds_per_task=seconds_per_task
    ).entries.drop("root")
    assert row_multiset(listing_df) == row_multiset(
        [("top", 0), *((path, len(body)) for path, body in bodies.items())]
    )


def test_schema_evolution_does_not_rewrite_existing_files(spark, work):
    table = work.table_of("t", create_pairs_df(spark, [("1", "a")]))
    initial_files = data_files(work.path("t"))
    for _ in range(2):
        lines_df = create_lines_df(spark, ['{"id": 2, "kind": "k"}'])
        evolve_schema_and_load(lines_df, LINES, table, [*ID_AND_NAME, Field("kind")])
    assert row_multiset(table.read()) == row_multiset(
        [("1", "a", None), ("2", None, "k"), ("2", None, "k")]
    )
    assert initial_files.items() <= data_files(work.path("t")).items()


def test_load_allows_missing_columns_but_rejects_undeclared_columns(spark, work):
    table = work.empty_table("t", "kind string, id string, name string")
    lines_df = create_lines_df(spark, ['{"id": 1, "amount": 2}'])
    append_records(lines_df, LINES, table)
    with pytest.raises(ValueError, match="no column amount"):
        append_records(lines_df, LINES, table, [*ID_AND_NAME, Field("amount")])
    assert row_multiset(table.read()) == row_multiset([(None, "1", None)])


def test_nightly_run_detects_schema_drift_missed_by_row_count_check(
    spark, work, tmp_path
):
    valid_table = work.empty_table("sound")
    drifted_table = work.empty_table("drifted")
    write_parquet(spark.range(2).selectExpr("id", "'a' AS name"), work.path("drifted"))

    report = run_nightly(
        spark, write_tree(tmp_path, SOURCE_FILES), [valid_table, drifted_table]
    )

    assert report.checks == [
        ("sound", 0, 3, 3, True, True),
        ("drifted", 2, 3, 5, True, False),
    ]
    assert not report.passed and not report.counts_agree
