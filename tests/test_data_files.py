"""Tests for file compaction, schema drift repair and compression codecs."""

from collections import defaultdict
from datetime import date

import pytest

from jsonquay.plans import data_files as jobs
from jsonquay.queries.tables import compact_small_files, parquet_codecs
from jsonquay.session import default_settings, get_parallelism, run_tasks
from jsonquay.sinks.files import write_parquet
from jsonquay.sinks.partitions import (
    declare_folder_partitioned_table,
    repair_partitions,
    find_unused_folders,
)
from jsonquay.sources import footers, partition_files
from jsonquay.sources.footers import describe_data_files
from tests.helpers import (
    row_multiset,
    get_parquet_codecs,
    data_files,
    to_local_path,
    create_pairs_df,
    write_tree,
)
from tests.model import ReferenceModel

SNAPSHOT_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


def create_sequential_df(spark, num_rows, num_partitions):
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "string(id) AS id", "'x' AS name"
    )


def get_discovered_file_count(spark):
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    return metrics.METRIC_FILES_DISCOVERED().getCount()


def create_date_partitioned_table(work, columns="id string, name string"):
    table = work.table("t").declare(
        work.path("t"), f"{columns}, dt date", partition_by=["dt"]
    )
    repair_partitions(table)
    return table


@pytest.mark.parametrize("snapshot", SNAPSHOT_FIXTURES)
def test_compaction_merges_each_small_folder_into_one_file(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    model = ReferenceModel(data_dir)
    rows_by_folder = defaultdict(list)
    folder_by_file_id = {file.data_file_id: file.folder for file in model.data_files}
    for row in model.stored_rows:
        if row.data_file_id in folder_by_file_id:
            rows_by_folder[folder_by_file_id[row.data_file_id]].append(row)
    expected = []
    for folder, rows in rows_by_folder.items():
        file_ids = {row.data_file_id for row in rows}
        ids = {row.id for row in rows} - {None}
        expected.append((folder, len(file_ids), 1, len(rows), len(ids)))
    assert row_multiset(compact_small_files(spark, data_dir)) == row_multiset(expected)


def test_compaction_splits_large_folder_across_files_and_preserves_values(spark, work):
    df = create_sequential_df(spark, 4000, 40).selectExpr(
        "*",
        "timestamp_micros(bigint(id)) AS at",
        "array(named_struct('a', id)) AS nested",
    )
    table = work.table_of("t", df)
    (folder,) = jobs.compact(table, 5, file_bytes=1, least_file_rows=1000)
    assert folder.files == 40 and 1 < len(table.read().inputFiles()) <= 4
    assert get_parquet_codecs(table.storage().location) == {"SNAPPY"}
    assert row_multiset(table.read()) == row_multiset(df)


def test_compaction_keeps_undeclared_columns(spark, work):
    table = work.table_of("t", create_sequential_df(spark, 10, 2))
    write_parquet(
        create_sequential_df(spark, 10, 2).selectExpr("*", "1.5D AS amount"),
        work.path("t"),
    )
    jobs.compact(table)
    compacted_df = spark.read.parquet(table.storage().location, mergeSchema=True)
    assert row_multiset(compacted_df.select("amount")) == {(1.5,): 10, (None,): 10}


def test_compaction_keeps_original_files_on_row_count_mismatch(
    spark, work, monkeypatch
):
    table = work.table_of("t", create_sequential_df(spark, 100, 4))
    location = table.storage().location
    original_merge = jobs._merged
    monkeypatch.setattr(jobs, "_merged", lambda *args: original_merge(*args).limit(3))
    with pytest.raises(jobs.CompactionError, match="row count"):
        jobs.compact(table)
    assert table.storage().location == location and table.read().count() == 100


def test_non_parquet_file_has_null_metadata_and_fails_compaction(spark, work):
    table = work.table_of("t", create_sequential_df(spark, 5, 1))
    write_tree(to_local_path(work.path("t")), {"notes.txt": "not parquet", "empty": ""})
    metadata_df = describe_data_files(spark, work.path("t")).selectExpr(
        "row_count", "codec", "stored_columns.column_type"
    )
    assert row_multiset(metadata_df) == {
        (5, "snappy", ("string", "string")): 1,
        (None, None, None): 2,
    }
    with pytest.raises(jobs.CompactionError, match="not a Parquet file"):
        jobs.compact(table)


def test_only_fragmented_partitions_are_compacted(spark, work):
    for day, num_files in ((1, 1), (2, 5), (3, 2)):
        write_parquet(
            create_sequential_df(spark, 50, num_files),
            work.path(f"t/dt=2025-01-0{day}"),
        )
    table = work.table("t")
    table.declare(
        work.path("t"), "id string, name string, dt date", partition_by=["dt"]
    )
    table.add_partitions({"dt": date(2025, 1, day)} for day in (1, 2))
    expected_rows = row_multiset(table.read())

    assert jobs.compact(table) == [
        ("2025-01-01", 1, 50, False),
        ("2025-01-02", 5, 50, True),
    ]

    assert (
        row_multiset(table.read()) == expected_rows
        and len(table.read().inputFiles()) == 2
    )
    assert find_unused_folders(table) == [f"{table.storage().location}/dt=2025-01-02"]
    files_after_compaction = data_files(work.path(""))
    assert not any(partition.compacted for partition in jobs.compact(table))
    assert data_files(work.path("")) == files_after_compaction


@pytest.mark.parametrize("top_files", [1, 3])
def test_compaction_does_not_list_small_files_on_driver(spark, work, top_files):
    write_parquet(create_sequential_df(spark, 2, 1), work.path("one"))
    (body,) = data_files(work.path("one")).values()
    write_tree(to_local_path(work.path("t")), {f"f{n}": body for n in range(top_files)})
    write_tree(to_local_path(work.path("t/a/b")), {f"f{n}": body for n in range(500)})
    discovered_before = get_discovered_file_count(spark)
    table = declare_folder_partitioned_table(
        work.table("t"), work.path("t"), "id string, name string"
    )

    assert [result[:2] for result in jobs.compact(table)] == [
        ("/", top_files),
        ("/a/b", 500),
    ]

    assert row_multiset(table.read().select("folder")) == {
        ("/",): 2 * top_files,
        ("/a/b",): 1000,
    }
    # Spark still lists the compacted files and one temporary file per task.
    assert get_discovered_file_count(spark) - discovered_before < 10 + get_parallelism(
        spark
    )
    assert not any(partition.compacted for partition in jobs.compact(table))


def test_repair_reads_one_footer_per_partition_and_compaction_reads_rows_once(
    spark, work, monkeypatch
):
    footers_read, rows_read = (spark.sparkContext.accumulator(0) for _ in range(2))
    read_footer = footers._read_footer
    read_batches = partition_files._pieces

    def read_footer_spy(*args):
        footers_read.add(1)
        return read_footer(*args)

    def read_batches_spy(*args):
        for batch in read_batches(*args):
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(footers, "_read_footer", read_footer_spy)
    monkeypatch.setattr(partition_files, "_pieces", read_batches_spy)
    for day in (1, 2):
        write_parquet(
            create_sequential_df(spark, 60, 30), work.path(f"t/dt=2025-01-0{day}")
        )
    table = create_date_partitioned_table(work)

    jobs.compact(table, 3, file_bytes=1, least_file_rows=1)

    assert (footers_read.value, rows_read.value) == (2, 120)
    files_df = table.read().select("dt", "_metadata.file_path").distinct()
    assert (
        set(row_multiset(files_df.select("dt")).values()) <= {2, 3}
        and table.read().count() == 120
    )


@pytest.mark.parametrize(
    ("stored", "declared", "calendar"),
    [
        ("id AS other", "string", "CORRECTED"),
        ("id AS other", "int DEFAULT 7", "CORRECTED"),
        ("id AS V", "bigint", "CORRECTED"),
        ("int(id) AS v", "bigint", "CORRECTED"),
        ("named_struct('a', id) AS v", "struct<b int, a bigint>", "CORRECTED"),
        (
            "map(id, array(1.25, NULL)) AS v",
            "map<bigint, array<decimal(3, 2)>>",
            "CORRECTED",
        ),
        (
            "array(TIMESTAMP '1000-01-01 01:02:03.000004') AS v",
            "array<timestamp>",
            "CORRECTED",
        ),
        ("TIMESTAMP_NTZ '2025-03-09 02:30:00' AS v", "timestamp_ntz", "CORRECTED"),
        ("DATE '1000-01-01' AS v", "date", "LEGACY"),
    ],
)
def test_compaction_preserves_partition_query_results(
    spark, work, stored, declared, calendar
):
    df = spark.range(4, numPartitions=2).selectExpr(stored)
    with default_settings(
        spark, {"spark.sql.parquet.datetimeRebaseModeInWrite": calendar}
    ):
        write_parquet(df, work.path("t/dt=2025-01-01"))
    table = create_date_partitioned_table(work, f"v {declared}")
    expected_rows = row_multiset(table.read().selectExpr("string(v)", "dt"))
    assert jobs.compact(table) == [("2025-01-01", 2, 4, True)]
    assert row_multiset(table.read().selectExpr("string(v)", "dt")) == expected_rows


@pytest.mark.parametrize("provider", ["parquet", "orc"])
def test_compaction_handles_null_and_special_character_partition_values(
    spark, work, provider
):
    table = work.table("t")
    table.declare(
        work.path("t"), "id bigint, k string", partition_by=["k"], provider=provider
    )
    df = spark.range(4, numPartitions=2).selectExpr(
        "id", "explode(array('a/%41 é', NULL)) AS k"
    )
    table.append(df)
    assert [result[1:] for result in jobs.compact(table)] == [(2, 4, True)] * 2
    assert (
        row_multiset(table.read()) == row_multiset(df)
        and len(table.read().inputFiles()) == 2
    )


def test_compaction_includes_only_files_visible_to_partition_scan(spark, work):
    write_parquet(create_sequential_df(spark, 5, 1), work.path("one"))
    (body,) = data_files(work.path("one")).values()
    file_names = ("a", "_b=c", "_hidden", ".hidden", "d._COPYING_", "below/e")
    write_tree(
        to_local_path(work.path("t/dt=2025-01-01")),
        dict.fromkeys(file_names, body) | {"empty": ""},
    )
    table = create_date_partitioned_table(work)
    expected_rows = row_multiset(table.read())
    assert jobs.compact(table) == [("2025-01-01", 2, 10, True)]
    assert row_multiset(table.read()) == expected_rows

    write_tree(
        to_local_path(table.partition_location({"dt": "2025-01-01"})),
        {"notes.txt": "not parquet"},
    )
    with pytest.raises(jobs.CompactionError, match="notes.txt is not a Parquet file"):
        jobs.compact(table)


def test_rewrites_only_drifted_files_and_backs_up_originals(spark, work):
    table = work.table_of("t", create_pairs_df(spark, [("007", "sound")]))
    valid_files = data_files(work.path("t"))
    bigint_df = spark.range(2**62, 2**62 + 4, numPartitions=2)
    write_parquet(bigint_df.selectExpr("id", "'x' AS name"), work.path("t"))
    drifted_files = dict(data_files(work.path("t")).items() - valid_files.items())

    assert {row.file_path for row in jobs.rewrite_drifted(table).collect()} == set(
        drifted_files
    )

    assert row_multiset(table.read()) == row_multiset(
        [("007", "sound"), *((str(2**62 + n), "x") for n in range(4))]
    )
    files_after_repair = data_files(work.path("t"))
    assert valid_files.items() <= files_after_repair.items()
    (backup,) = to_local_path(work.path("t/_originals")).iterdir()
    assert data_files(backup) == drifted_files
    assert jobs.rewrite_drifted(table).count() == 0
    assert data_files(work.path("t")) == files_after_repair


def test_file_write_tasks_are_idempotent(spark, work, monkeypatch):
    def run_twice(df, task):
        run_tasks(df, task)
        run_tasks(df, task)

    monkeypatch.setattr(jobs, "run_tasks", run_twice)
    table = work.empty_table("t")
    write_parquet(
        spark.range(20, numPartitions=4).selectExpr("id", "'x' AS name"), work.path("t")
    )
    original_files = data_files(work.path("t"))

    jobs.rewrite_drifted(table)
    jobs.compact(table)

    assert row_multiset(table.read()) == row_multiset(
        create_sequential_df(spark, 20, 1)
    )
    (backup,) = to_local_path(work.path("t/_originals")).iterdir()
    assert data_files(backup) == original_files


def test_compare_codecs_writes_each_folder_with_requested_codec(spark, work):
    jobs.compare_codecs(create_sequential_df(spark, 100, 1), work.path("c"))
    actual_codecs = [
        get_parquet_codecs(work.path(f"c/{codec}"))
        for codec in ("snappy", "gzip", "none")
    ]
    assert actual_codecs == [{"SNAPPY"}, {"GZIP"}, {"UNCOMPRESSED"}]


@pytest.mark.parametrize("snapshot", SNAPSHOT_FIXTURES)
def test_data_round_trips_with_every_codec(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    pairs = ReferenceModel(data_dir).stored
    text_bytes = sum(len(value.encode()) for pair in pairs for value in pair if value)
    expected_stats = (len(pairs), len(dict(pairs).keys() - {None}), text_bytes)
    rows = parquet_codecs(spark, data_dir).collect()
    assert row_multiset(row[:4] for row in rows) == row_multiset(
        (c, *expected_stats) for c in ("snappy", "gzip", "none")
    )
    assert all(row.stored_bytes > 0 for row in rows)
