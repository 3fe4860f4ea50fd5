"""Tests for the command-line interface."""

import json

import pytest

from jsonquay.cli import main
from jsonquay.sinks.files import write_parquet
from jsonquay.sinks.table import RefreshError, Table
from tests.helpers import row_multiset, data_files, create_pairs_df, write_tree


@pytest.fixture
def run(capsys):
    def run_command(command, *flags, **options):
        option_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        exit_code = main([command, *flags, *option_args])
        return exit_code, json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def job(work, tmp_path):
    body = '{"id": 1, "name": "a", "site": {"a/b": 2.5}}'
    return {
        "job_name": "daily",
        "environment": "prod",
        "source_path": write_tree(
            tmp_path / "in", {"a/1.json": body, "b/1.json": "[]"}
        ),
        "target_path": tmp_path / "out",
        "database_name": work.database,
        "table_name": "t",
        "results_path": tmp_path / "results",
    }


@pytest.mark.parametrize(
    ("layout", "rejected"), [("documents", 0), ("lines", 1), ("mixed", 0)]
)
def test_load_selects_fields_and_writes_report(run, job, work, layout, rejected):
    exit_code, report = run(
        "load", "--field=id", "--field=x:double=/site/a~1b", layout=layout, **job
    )
    assert (exit_code, report["selected_rows"], report["rejected"]) == (0, 1, rejected)
    assert row_multiset(work.table("t").read()) == row_multiset([("1", 2.5)])
    (report_path,) = job["results_path"].glob("*.json")
    assert json.loads(report_path.read_text()) == report


@pytest.mark.parametrize("layout", ["documents", "lines"])
def test_load_with_bookmark_is_idempotent(run, job, work, tmp_path, layout):
    for _ in range(2):
        assert run("load", layout=layout, bookmark=tmp_path / "bookmark", **job)[0] == 0
    assert row_multiset(work.table("t").read()) == row_multiset([("1", "a")])


@pytest.mark.parametrize(
    ("change", "problem"),
    [
        ({"environment": "Prod"}, "bad_environment"),
        ({"job_name": ""}, "missing_argument"),
    ],
)
def test_load_rejects_invalid_job_definition_before_writing(run, job, change, problem):
    assert run("load", **job | change) == (2, {"status": problem})
    assert not job["target_path"].exists() and not job["results_path"].exists()


def test_run_jobs_continues_after_invalid_job(run, job, work, tmp_path):
    base_job = job | {"source_path": "a/", "target_path": "t", "results_path": "r"}
    jobs = [base_job | {"job_id": 1, "environment": "test"}, base_job | {"job_id": 2}]
    definitions = write_tree(
        tmp_path / "jobs", {"all.json": "\n".join(map(json.dumps, jobs))}
    )
    path_options = {"landing": job["source_path"], "output": tmp_path}
    exit_code, report = run(
        "run-jobs", definitions=definitions, format="json", **path_options
    )
    outcomes = [tuple(outcome.values()) for outcome in report["jobs"]]
    assert (exit_code, outcomes) == (
        2,
        [(1, "bad_environment", None, 0), (2, "loaded", 1, 1)],
    )
    assert row_multiset(work.table("t").read()) == row_multiset([("1", "a")])
    assert data_files(tmp_path / "t") and len(data_files(tmp_path / "r")) == 1


def test_jobs_sharing_escaped_table_name_write_to_separate_targets(
    run, job, work, tmp_path
):
    base_job = job | {"source_path": "a", "results_path": "r", "table_name": "my-table"}
    jobs = [base_job | {"job_id": n, "target_path": f"t{n}"} for n in (1, 2)]
    definitions = write_tree(
        tmp_path / "jobs", {"all.json": "\n".join(map(json.dumps, jobs))}
    )
    path_options = {"landing": job["source_path"], "output": tmp_path}
    assert (
        run("run-jobs", definitions=definitions, format="json", **path_options)[0] == 0
    )
    assert row_multiset(work.table("my_x2d_table").read()) == row_multiset(
        [("1", "a")] * 2
    )
    assert row_multiset(work.spark.read.parquet(str(tmp_path / "t2"))) == row_multiset(
        [("1", "a")]
    )


def test_load_writes_and_validates_both_tables_and_reports_results(
    run, job, work, tmp_path
):
    # The truncated upload is synthetic test data.
    write_tree(tmp_path / "in", {"cut.json": '[{"id": 2'})
    second_table_options = {
        "second_table_name": "u",
        "second_target_path": tmp_path / "u",
    }
    exit_code, report = run(
        "load",
        bookmark=tmp_path / "b",
        second_format="orc",
        **job,
        **second_table_options,
    )
    counts = [report[name] for name in ("new_files", "source_rows", "source_fields")]
    assert (exit_code, counts) == (0, [3, 1, 4])
    assert row_multiset(work.spark.read.parquet(report["rejects"])) == row_multiset(
        [("cut.json", 1)]
    )
    assert [check["count_ok"] and check["schema_ok"] for check in report["checks"]] == [
        True,
        True,
    ]
    assert (
        row_multiset(work.table("u").read())
        == row_multiset(work.table("t").read())
        == row_multiset([("1", "a")])
    )
    assert all(name.endswith(".orc") for name in data_files(tmp_path / "u"))


def test_load_resumes_on_next_run_after_exhausting_retries(run, job, work, monkeypatch):
    refresh_calls = []

    def fail_refresh(table):
        refresh_calls.append(table)
        raise RefreshError("no catalog")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "refresh", fail_refresh)
        exit_code, report = run("load", max_retries=2, **job)
    assert (exit_code, report["status"], len(refresh_calls)) == (1, "failed", 3)
    assert run("load", **job)[0] == 0
    assert row_multiset(work.table("t").read()) == row_multiset([("1", "a")])


def test_validate_fails_on_row_count_or_type_mismatch(run, spark, tmp_path):
    write_parquet(create_pairs_df(spark, [("1", "a")]), str(tmp_path))
    assert run("validate", location=tmp_path, expected_rows=1)[0] == 0
    assert run("validate", location=tmp_path, expected_rows=2)[0] == 1
    assert (
        run("validate", "--field=id:bigint", "--field=name", location=tmp_path)[0] == 1
    )
    with pytest.raises(FileNotFoundError):
        run("validate", location=tmp_path / "missing")


def test_unused_lists_previous_location_after_compaction(run, spark, work):
    table = work.table_of("t", create_pairs_df(spark, [("1", "a"), ("2", "b")]))
    previous_location = table.storage().location
    table_options = {"database_name": work.database, "table_name": "t"}
    assert run("compact", **table_options) == (0, {"compacted_folders": 1})
    assert run("unused", **table_options) == (0, {"unused": [previous_location]})
    assert len(table.read().inputFiles()) == 1


def test_repair_reports_added_partitions(run, spark, work):
    write_parquet(create_pairs_df(spark, [("1", "a")]), work.path("t/dt=2025-01-05"))
    work.table("t").declare(work.path("t"), "id string, dt date", partition_by=["dt"])
    result = run("repair", database_name=work.database, table_name="t")
    assert result == (0, {"added": ["dt=2025-01-05"]})
