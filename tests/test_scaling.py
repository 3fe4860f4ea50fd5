"""Tests for the physical plan properties that let jobs scale to large, skewed input."""

import re
from itertools import pairwise
from types import SimpleNamespace

import pytest

from jsonquay.functions.json_text import may_exceed_limits
from jsonquay.operators.history import current_rows
from jsonquay.operators.members import first_of_each_shape
from jsonquay.operators.records import DOCUMENTS, ID_AND_NAME, LINES, select_fields
from jsonquay.queries import audits, scans
from jsonquay.scratch import BucketSpec, materialize, scratch_location
from jsonquay.sources.snapshot import Snapshot
from tests.helpers import QUERIES, to_local_path, get_physical_plan


@pytest.fixture
def cluster_like(spark):
    """Return a session that simulates large tables: no auto-broadcast and low skew thresholds."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.files.maxRecordsPerFile": "5000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write a skewed snapshot where a single id, file, body and run each cover a third of rows."""
    snapshot_dir = tmp_path_factory.mktemp("skewed")
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "id AS n",
        "IF(id % 3 = 0, 0, id) AS hot",
        "TIMESTAMP_NTZ '2025-03-01' AS landed_at",
    )
    body = "to_json(named_struct('id', hot))"
    name = "md5(string(n)) AS name"
    tables = {
        "raw_files": [
            "n AS file_id",
            "string(n) AS file_path",
            "landed_at",
            f"{body} AS body",
        ],
        "raw_lines": [
            "hot AS batch_id",
            "n AS line_no",
            "landed_at",
            f"{body} AS line_text",
        ],
        "stored_rows": ["hot AS data_file_id", "string(hot) AS id", name],
        "mirror_rows": ["hot AS data_file_id", "string(nullif(hot, 0)) AS id", name],
        "data_files": ["n AS data_file_id", "hot AS run_id", "'' AS folder"],
        "job_runs": [
            "n AS run_id",
            "nullif(hot, n) AS previous_run_id",
            "'x' AS run_state",
        ],
    }
    for table, columns in tables.items():
        df.selectExpr(*columns).write.parquet(str(snapshot_dir / f"{table}.parquet"))
    return str(snapshot_dir)


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_id_report",
        "find_orphan_files",
        "retry_chains",
        "skip_redelivered_files",
        "upsert_latest_names",
    ],
)
def test_aqe_applies_skew_join_on_hot_key(cluster_like, skewed_dir, name):
    result_df = QUERIES[name](cluster_like, skewed_dir)
    assert result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "name", ["project_columns", "resolve_types", "resolve_types_numeric"]
)
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_projection_uses_single_scan_without_shuffle(spark, sample_dir, name, scale):
    plan = get_physical_plan(
        QUERIES[name](spark, str(to_local_path(sample_dir).with_name(scale)))
    )
    assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_valid_sample_json_needs_no_python_fallback(spark, sample_dir):
    snapshot = Snapshot(spark, sample_dir)
    for raw_df, layout in ((snapshot.lines(), LINES), (snapshot.files(), DOCUMENTS)):
        fallback_df = raw_df.filter(may_exceed_limits(layout.text_column))
        assert select_fields(fallback_df, layout).isEmpty()


def test_field_filter_does_not_reparse_json(spark, sample_dir):
    df = scans.project_columns(spark, sample_dir)
    filtered_plan = get_physical_plan(df.filter("id IS NOT NULL AND name != ''"))
    assert filtered_plan.count("from_json") == get_physical_plan(df).count("from_json")
    assert "ReadSchema: struct<line_text:string>" in filtered_plan


def test_applying_file_versions_does_not_shuffle_file_bodies(cluster_like, sample_dir):
    snapshot = Snapshot(cluster_like, sample_dir)
    df = current_rows(snapshot.files(), snapshot.table("file_versions"), ID_AND_NAME)
    nodes = re.findall("Generate|Exchange|FileScan", get_physical_plan(df))
    assert [child for node, child in pairwise(nodes) if node == "Generate"] == [
        "FileScan"
    ] * 2


def test_reconciliation_uses_single_shuffle_of_partial_counts(spark, sample_dir):
    plan = get_physical_plan(audits.reconcile_tables(spark, sample_dir))
    assert (
        plan.count("Exchange") == 1 and "partial_count" in plan and "Join" not in plan
    )


def test_per_shape_limit_is_applied_before_shuffle(spark, skewed_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "jsonquay.operators.members.materialize",
        lambda df: plans.append(get_physical_plan(df)) or df,
    )
    first_of_each_shape(spark.read.parquet(f"{skewed_dir}/raw_lines.parquet"))
    assert "row_number(), 3, Partial" in plans[-1]


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    (output_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert to_local_path(output_file).is_relative_to(checkpoint_dir)
    assert scratch_location(spark) != scratch_location(spark)


def test_bucketed_scratch_table_aggregates_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "jsonquay.scratch.scratch_location", lambda _: f"{tmp_path}/odd [1]%41/t"
    )
    df = spark.range(9, numPartitions=2).selectExpr("nullif(id % 3, 0) AS k")
    counts_df = materialize(df, buckets=BucketSpec(4, "k")).groupBy("k").count()
    assert dict(counts_df.collect()) == {None: 3, 1: 3, 2: 3}
    assert "Exchange" not in get_physical_plan(counts_df)


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_location(cluster_session)
