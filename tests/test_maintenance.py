"""Test the table and quarantine output of jobs, and that reruns are idempotent."""

from datetime import date, datetime

import pytest

from jsonquay.operators.records import DOCUMENTS
from jsonquay.operators.validation import validate_row_counts, validate_schemas
from jsonquay.plans import gates, maintenance
from jsonquay.plans.configured import JobDefinition
from jsonquay.plans.load import load_by_landing_date
from jsonquay.plans.quarantine import replay_quarantine
from jsonquay.plans.regression import compare_versions, parse_single_documents
from jsonquay.queries.loads import regression_run
from jsonquay.session import create_local_dataframe
from jsonquay.sources.snapshot import SCHEMAS, Snapshot
from tests.helpers import (
    row_multiset,
    get_parquet_codecs,
    data_files,
    create_pairs_df,
    write_snapshot,
)
from tests.model import ReferenceModel, extract_id_and_name


@pytest.fixture
def snapshot(spark, awkward_dir):
    return Snapshot(spark, awkward_dir)


@pytest.fixture(scope="module")
def model(awkward_dir):
    return ReferenceModel(awkward_dir)


def test_upsert_is_idempotent(spark, work):
    table = work.table_of(
        "t", create_pairs_df(spark, [("1", "a"), ("1", "b"), (None, "c")])
    )
    updates_df = create_pairs_df(spark, [("1", None), ("2", "d")])
    assert row_multiset(maintenance.upsert(table, updates_df)) == row_multiset(
        [("1", "matched"), ("2", "inserted")]
    )
    assert row_multiset(maintenance.upsert(table, updates_df)) == row_multiset(
        [("1", "matched"), ("2", "matched")]
    )
    assert row_multiset(table.read()) == row_multiset(
        [("1", None), ("2", "d"), (None, "c")]
    )


def test_upsert_rewrites_only_changed_partitions(spark, work):
    schema = "id string, name string, bucket int"
    rows = [("1", "a", 1), ("2", "b", 2), ("3", "c", 3)]
    table = work.partitioned_table_of("t", create_local_dataframe(spark, rows, schema))
    files_before = set(table.read().inputFiles())
    updates_df = create_local_dataframe(spark, [rows[0], ("2", "new", 2)], schema)
    maintenance.upsert(table, updates_df)
    files_after = set(table.read().inputFiles())
    assert ["bucket=2" in path for path in files_before - files_after] == [True]
    maintenance.upsert(table, updates_df)
    assert set(table.read().inputFiles()) == files_after
    assert row_multiset(table.read()) == row_multiset(
        [rows[0], ("2", "new", 2), rows[2]]
    )


def test_rollback_rewrites_only_partitions_of_failed_runs(spark, work):
    input_df = create_local_dataframe(
        spark, [(1, 1), (2, 2), (3, 2)], "data_file_id bigint, week int"
    )
    table = work.partitioned_table_of("t", input_df)
    files_before = set(table.read().inputFiles())
    files_df = create_local_dataframe(
        spark, [(2, 7)], "data_file_id bigint, run_id bigint"
    )
    runs_df = create_local_dataframe(
        spark, [(7, "FAILED")], "run_id bigint, run_state string"
    )
    assert maintenance.roll_back_failed_runs(table, files_df, runs_df) == 1
    assert [
        "week=1" in path for path in files_before & set(table.read().inputFiles())
    ] == [True]
    assert row_multiset(table.read()) == row_multiset([(1, 1), (3, 2)])


def test_quarantine_replay_is_idempotent(spark, work):
    table = work.empty_table("t")
    quarantine = work.table_of("q", spark.range(3).toDF("file_id"))
    changes = [
        (1, 0, datetime(2025, 3, 1), '{"id": 1}'),
        (2, 1, datetime(2025, 3, 1), None),
    ]
    versions_df = create_local_dataframe(spark, changes, SCHEMAS["file_versions"])
    for _ in range(2):
        replay_quarantine(quarantine, versions_df, table, work.path("state"))
        assert (row_multiset(table.read()), row_multiset(quarantine.read())) == (
            row_multiset([("1", None)]),
            row_multiset([(2,)]),
        )


def test_append_missing_rows_is_idempotent(spark, work):
    table = work.table_of("t", create_pairs_df(spark, [(None, "a"), (None, "a")]))
    initial_files = data_files(work.path("t"))
    incoming_df = create_pairs_df(spark, [(None, "a"), ("", "a"), ("", "a")])
    assert row_multiset(
        maintenance.append_missing_rows(table, incoming_df)
    ) == row_multiset([("", "a")])
    assert maintenance.append_missing_rows(table, incoming_df).count() == 0
    assert row_multiset(table.read()) == row_multiset(
        [(None, "a"), (None, "a"), ("", "a")]
    )
    assert initial_files.items() <= data_files(work.path("t")).items()


def test_deduplicate_table_keeps_distinct_rows(snapshot, work, model):
    table = work.table_of("t", snapshot.pairs("stored_rows"))
    maintenance.deduplicate_table(table)
    assert row_multiset(table.read()) == row_multiset(set(model.stored))


def test_rollback_is_idempotent(snapshot, work, model):
    table = work.table_of("t", snapshot.table("stored_rows"))
    log_dfs = snapshot.table("data_files"), snapshot.table("job_runs")
    removed_count = maintenance.roll_back_failed_runs(table, *log_dfs)
    assert 0 < removed_count == len(model.stored) - table.read().count()
    assert maintenance.roll_back_failed_runs(table, *log_dfs) == 0


def test_backfill_is_idempotent(snapshot, work, model):
    table = work.table_of("t", snapshot.table("mirror_rows"))
    source_dfs = [
        snapshot.table(name) for name in ("stored_rows", "data_files", "job_runs")
    ]
    maintenance.backfill(table, *source_dfs)
    rows_after_backfill = row_multiset(table.read())
    maintenance.backfill(table, *source_dfs)
    assert row_multiset(
        table.read()
    ) == rows_after_backfill and rows_after_backfill.total() > len(model.mirror)


def test_reloads_only_date_partitions_with_changed_files(spark, work):
    days = [datetime(2025, 3, day) for day in (1, 2, 3)]
    raw_files = [
        (file_id, f"{file_id}.json", day, day, '{"id": "old"}')
        for file_id, day in enumerate(days)
    ]
    files_df = create_local_dataframe(spark, raw_files, SCHEMAS["raw_files"])
    changes = [(1, 1, days[2], '{"id": "new"}'), (2, 2, days[2], None)]
    table = work.table("t")
    load_by_landing_date(files_df, DOCUMENTS, table, work.path("t"))
    assert get_parquet_codecs(work.path("t")) == {"SNAPPY"}
    files_before = set(table.read().inputFiles())

    versions_df = create_local_dataframe(spark, changes, SCHEMAS["file_versions"])
    reloaded_dates = maintenance.reload_changed_dates(table, files_df, versions_df)

    assert reloaded_dates == [date(2025, 3, 2), date(2025, 3, 3)]
    assert row_multiset(table.read().selectExpr("id", "day(dt)")) == row_multiset(
        [("old", 1), ("new", 2)]
    )
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "dt=2025-03-01" in unchanged_file


def test_quarantine_preserves_file_contents(spark, snapshot, work, model):
    gates.quarantine_files(snapshot.files(), work.path("q"))
    expected = [
        (file.file_path, file.body) for file in model.files if file.records is None
    ]
    assert row_multiset(
        spark.read.parquet(work.path("q")).select("file_path", "body")
    ) == row_multiset(expected)


def test_valid_lines_are_loaded_once(snapshot, work, model):
    table = work.empty_table("t")
    gates.load_valid_lines(snapshot.lines(), table, work.path("q"))
    pairs = [extract_id_and_name(line.value) for line in model.records_once]
    assert row_multiset(table.read()) == row_multiset(
        row for row in pairs if None not in row
    )


def test_rejected_batches_are_quarantined_in_full(spark, snapshot, work, model):
    table = work.empty_table("t")
    gates.load_valid_batches(snapshot.lines(), table, work.path("q"))
    rejected_ids = {row[0] for row in model.batch_quality_gate() if not row[3]}
    expected_loaded = [
        extract_id_and_name(line.value)
        for line in model.records_once
        if line.batch_id not in rejected_ids
    ]
    expected_quarantined = [
        (line.batch_id, line.line_text)
        for line in model.once
        if line.batch_id in rejected_ids
    ]
    assert row_multiset(table.read()) == row_multiset(expected_loaded)
    assert row_multiset(
        spark.read.parquet(work.path("q")).select("batch_id", "line_text")
    ) == row_multiset(expected_quarantined)


def test_deduplicates_redelivered_files_by_content(snapshot, work, model):
    table = work.empty_table("t")
    gates.load_deduplicated_files(snapshot.files(), table)
    records_by_body = {file.body: file.records or () for file in model.files}
    assert row_multiset(table.read()) == row_multiset(
        extract_id_and_name(row) for rows in records_by_body.values() for row in rows
    )


def test_validation_reports_failures_per_table(snapshot):
    files_df = snapshot.table("data_files")
    runs_df = snapshot.table("job_runs")
    declared_schema = {"id": "string", "name": "string"}
    valid_predicate = 'to_json(stored_columns.column_name) = \'["id","name"]\''
    schema_result = validate_schemas(
        files_df.filter(f"{valid_predicate} OR table_name = 'mirror_rows'"),
        declared_schema,
    )
    assert not schema_result.passed and schema_result.failures["stored_rows"] == 0
    assert validate_schemas(files_df.filter(valid_predicate), declared_schema).passed

    stored_df = snapshot.table("stored_rows")
    failed_runs_df = runs_df.filter("run_state = 'FAILED'")
    count_result = validate_row_counts(
        failed_runs_df,
        files_df,
        {"dirty": stored_df, "clean": stored_df.filter("false")},
    )
    assert not count_result.passed and count_result.failures["clean"] == 0


def test_candidate_version_that_changes_rows_is_not_promoted(spark, work):
    bodies = [
        ("a/1", '{"id": 1, "name": " padded "}'),
        ("b/1", '{"id": 2, "name": "plain"}'),
    ]
    jobs = [
        JobDefinition(ord(name), name, "non-prod", name, "t", "d", "t", "r")
        for name in "ab"
    ]

    def parse_and_trim_names(files_df):
        return parse_single_documents(files_df).selectExpr(
            "file_path", "id", "trim(name) AS name"
        )

    files_df = create_local_dataframe(spark, bodies, "file_path string, body string")
    report_df = compare_versions(
        jobs,
        files_df,
        work.database,
        work.path("trial"),
        candidate=parse_and_trim_names,
    )
    promotion_df = report_df.select(
        "job_name", "rows_lost", "rows_gained", "can_promote"
    )
    assert row_multiset(promotion_df) == row_multiset(
        [("a", 1, 1, False), ("b", 0, 0, True)]
    )


def test_regression_run_blocks_promotion_when_production_rows_would_change(
    spark, tmp_path
):
    day = datetime(2025, 3, 1)
    bodies = {"a/1": '{"ID": 1}', "b/1": '{"id": 2}', "b/2": "{}{}", "p/1": '{"ID": 3}'}
    files = [(n, path, day, day, body) for n, (path, body) in enumerate(bodies.items())]
    env_by_job = {"a": "non-prod", "b": "non-prod", "c": "non-prod", "p": "prod"}
    jobs = [
        (ord(name), name, env, name, "t", "d", "t", "r")
        for name, env in env_by_job.items()
    ]
    report_df = regression_run(
        spark, write_snapshot(tmp_path, raw_files=files, load_jobs=jobs)
    )
    promotion_df = report_df.select(
        "job_name", "files_gained", "files_changed", "can_promote"
    )
    assert row_multiset(promotion_df) == row_multiset(
        [("a", 0, 1, False), ("b", 1, 0, True), ("c", 0, 0, False)]
    )
