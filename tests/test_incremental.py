"""Tests for bookmark-based incremental loads."""

import os

import pytest

from jsonquay.ledger import BaseLedger
from jsonquay.plans.incremental import ScheduledLoad
from jsonquay.plans.retry import RetriesExhausted
from jsonquay.sinks.table import Storage, Table
from jsonquay.storage import Folder
from tests.helpers import (
    row_multiset,
    get_parquet_codecs,
    data_files,
    create_pairs_df,
    write_tree,
)


def load_new_documents(source, table, state_path):
    return (
        ScheduledLoad(source, [table], state_path, describe=False, validate=False)
        .run()
        .new_files
    )


def test_loads_each_path_once_regardless_of_modification_time(spark, work, tmp_path):
    table = work.empty_table("t")
    source = tmp_path / "in put"

    def run_load():
        new_files = load_new_documents(str(source), table, work.path("bookmark"))
        return new_files, sorted(row.id for row in table.read().collect())

    with pytest.raises(FileNotFoundError):
        run_load()
    write_tree(source, {})
    assert run_load() == (0, [])
    write_tree(
        source, {"a.json": '{"id": 1}', "_tmp/b.json": '{"id": 9}', "empty.gz": ""}
    )
    assert run_load() == (2, ["1"])
    initial_files = data_files(work.path("t"))

    table.append(create_pairs_df(spark, [("batch", None)]))
    write_tree(source, {"a.json": '{"id": "rewritten"}', "dt=1/late.json": '{"id": 2}'})
    os.utime(source / "dt=1/late.json", (0, 0))
    assert run_load() == (1, ["1", "2", "batch"])
    assert run_load() == (0, ["1", "2", "batch"])
    assert initial_files.items() <= data_files(work.path("t")).items()
    assert get_parquet_codecs(work.path("t")) == {"SNAPPY"}


@pytest.mark.parametrize("step", [(Storage, "write"), (Table, "refresh")])
def test_next_run_completes_interrupted_run(work, tmp_path, monkeypatch, step):
    table = work.empty_table("t", "run_no int, file_path string, id string")
    load_args = write_tree(tmp_path, {"a": '{"id": 1}'}), table, work.path("bookmark")

    def raise_io_error(*_):
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        RetriesExhausted, match="connection lost"
    ):
        patch.setattr(*step, raise_io_error)
        load_new_documents(*load_args)
    write_tree(tmp_path, {"b": '{"id": 2}'})
    load_new_documents(*load_args)

    assert row_multiset(table.read()) == row_multiset([(1, "a", "1"), (2, "b", "2")])


def test_accepts_single_file_source(work, tmp_path):
    write_tree(tmp_path, {"a": '{"id": 1}', "b": '{"id": 2}'})
    table = work.empty_table("t")
    load_new_documents(str(tmp_path / "a"), table, work.path("bookmark"))
    assert row_multiset(table.read()) == row_multiset([("1", None)])


def test_rejects_column_type_mismatch(work, tmp_path):
    table = work.empty_table("t", "id bigint")
    with pytest.raises(RetriesExhausted, match="declares bigint"):
        load_new_documents(
            write_tree(tmp_path, {"a": '{"id": 1}'}), table, work.path("bookmark")
        )


def test_ledger_latest_reads_only_last_entry(spark, tmp_path, monkeypatch):
    entries = {f"run-{n}.json": f'{{"no": {n}}}' for n in range(1, 301)}
    ledger = BaseLedger(spark, write_tree(tmp_path, entries))
    files_read = []
    read_text = Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda *args: files_read.append(args[1]) or read_text(*args),
    )
    assert ledger.latest("run-{}") == {"no": 300} and files_read == ["run-300.json"]
    assert ledger.latest("other-{}") is None
